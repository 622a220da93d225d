"""Tests that queries handle empty input tables without errors."""

import pytest

from marketsignals.plans.catalog import QUERIES
from marketsignals.sources.tables import SCHEMAS, table_path
from tests.support import make_df


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        make_df(spark, name, []).write.parquet(table_path(tables_dir, name))
    return tables_dir


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(spark, empty_tables, name):
    rows = QUERIES[name](spark, empty_tables).collect()
    if name == "news_gain_by_model":
        assert [tuple(row)[2:] for row in rows] == [(0, 0, 0, None, None)] * 6
    else:
        assert rows == []


@pytest.mark.parametrize(
    "name", ["collect_api_articles", "collect_web_articles", "build_news_corpus"]
)
def test_empty_csv_output_includes_header(spark, empty_tables, tmp_path, name):
    columns = QUERIES[name](spark, empty_tables, str(tmp_path)).columns
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        ",".join(columns) + "\n"
    ]
