"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import os
import re
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketsignals.sources.tables import SCHEMAS, table_path

with_edge_case_tables = pytest.mark.parametrize(
    "tables", ["given", "odd"], indirect=True
)


def data_dir(scale_factor: str) -> str:
    """Return the test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def moment(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or mappings (missing keys become null). ``schema`` is DDL or a table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    if not records:
        return spark.createDataFrame([], spark_schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def plan_text(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of every shuffle exchange in the physical plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text(df))
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def write_test_tables(
    spark: SparkSession, folder: Path, **tables: Iterable[tuple | Mapping]
) -> str:
    """Write each named table as Parquet under ``folder`` and return the folder path."""
    for name, rows in tables.items():
        make_df(spark, name, rows).coalesce(1).write.parquet(
            table_path(str(folder), name)
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, statement: str) -> pa.Table:
    return pa.table(connection.sql(statement))


def _to_arrow(data: DataFrame | pa.Table | pd.DataFrame) -> pa.Table:
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data.toArrow() if isinstance(data, DataFrame) else data


def assert_same_rows(
    actual: DataFrame | pa.Table | pd.DataFrame,
    expected: DataFrame | pa.Table | pd.DataFrame,
    rtol: float = 1e-9,
    atol: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. Tolerances apply only to floating-point columns."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_columns:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), f"nulls of {name}"
            actual_values, expected_values = (
                table[name].cast(pa.float64()).fill_null(0).to_numpy()
                for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=rtol,
                atol=atol,
                equal_nan=False,
                err_msg=name,
            )
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            assert [(left, right) for left, right in pairs if left != right][
                :3
            ] == [], name
