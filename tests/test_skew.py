import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from marketsignals.operators import skew
from tests.support import assert_same_rows, make_df, plan_text, values


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame of 3,000 rows, half of which share one hot key."""
    return spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 'hot', string(id % 7)) AS key", "id % 5 AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_over_broadcast_limit_uses_salted_join(spark, rows, monkeypatch, how):
    lookup = make_df(
        spark,
        "key string, name string",
        [("hot", "a"), ("hot", "b"), ("3", "c"), ("unused", "d")],
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 300)
    joined = skew.join_lookup(rows, lookup, ["key"], how, salt_by=["id"])
    assert "_salt" in plan_text(joined)
    assert_same_rows(joined, rows.join(lookup, "key", how))


def test_salted_left_join_preserves_null_key_rows(spark, rows, monkeypatch):
    lookup = make_df(
        spark, "key string, name string", [(None, "a"), ("3", "c"), ("unused", "d")]
    )
    with_null_keys = rows.withColumn("key", nullif("key", lit("hot")))
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 300)
    joined = skew.salted_join(with_null_keys, lookup, ["key"], "left", salt_by=["id"])
    assert_same_rows(joined, with_null_keys.join(lookup, "key", "left"))


@pytest.mark.parametrize(
    ("rows_per_salt", "salts"), [(1500, []), (500, [("hot", 3)]), (250, [("hot", 6)])]
)
def test_only_hot_keys_are_salted_in_proportion_to_row_count(
    rows, monkeypatch, rows_per_salt, salts
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    assert values(skew.estimate_hot_key_salts(rows, ["key"]), "key", "_salts") == salts


def test_broadcast_check_uses_row_size_not_file_size(spark, tmp_path):
    assert skew.fits_broadcast(
        spark.createDataFrame([("a", 1)], "word string, rating int")
    )
    spark.range(40).selectExpr("repeat('a', 500000) AS text").write.parquet(
        str(tmp_path / "packed")
    )
    compressed = spark.read.parquet(str(tmp_path / "packed"))
    assert skew.estimate_input_bytes(compressed) < skew.MAX_BROADCAST_BYTES
    assert not skew.fits_broadcast(compressed)


def test_group_aggregates_match_window_result_without_window_operator(rows):
    with_totals = skew.with_group_aggregates(
        rows, ["key"], F.sum("id").alias("total"), salt_by=["id"]
    )
    assert "Window" not in plan_text(with_totals)
    assert_same_rows(
        with_totals,
        rows.selectExpr(
            "key", "id", "value", "sum(id) OVER (PARTITION BY key) AS total"
        ),
    )


@pytest.mark.parametrize("max_keys", [0, 100])
def test_split_isolates_all_rows_of_skewed_groups(rows, monkeypatch, max_keys):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_keys)
    non_skewed, skewed = skew.split_crowded(rows, ["key"], 1499)
    assert (
        non_skewed.count(),
        skewed.count(),
        values(skewed.select("key").distinct(), "key"),
    ) == (1500, 1500, ["hot"])
    assert skew.split_crowded(rows, ["key"], 1500)[1] is None


def test_row_numbering_handles_ties_across_range_partitions(rows):
    tied = rows.drop("id")
    expected = tied.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY key ORDER BY value)) AS row_no"
    )
    assert_same_rows(skew.with_row_number(tied, ["key"], ["value"]), expected)


@pytest.mark.parametrize("max_values", [0, 2, 1_000])
def test_exact_medians(spark, monkeypatch, max_values):
    monkeypatch.setattr(skew, "MAX_VALUES_PER_MEDIAN", max_values)
    rng = random.Random(1)
    groups = {size: [rng.random() for _ in range(size)] for size in (1, 2, 7, 500)}
    rows = make_df(
        spark,
        "size_of int, x double",
        [(size, x) for size, samples in groups.items() for x in samples],
    )
    medians = dict(
        values(skew.compute_exact_medians(rows, ["size_of"], "x"), "size_of", "median")
    )
    assert medians == pytest.approx(
        {size: statistics.median(samples) for size, samples in groups.items()}
    )
