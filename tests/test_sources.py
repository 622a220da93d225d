from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from marketsignals.jobs.prices import load_price_files
from marketsignals.operators.feeds import API_FEED, WEB_FEED
from marketsignals.sources.csv_files import scan_csv_layouts, write_news_csv
from marketsignals.sources.keyed_table import KeyedTable
from marketsignals.sources.news_files import read_feed
from marketsignals.sources.price_files import scan_price_files
from marketsignals.sources.scratch import materialize, scratch_scope
from marketsignals.sources.tables import (
    MissingColumnsError,
    read_validated_parquet,
    write_table,
)
from tests.support import parse_date, make_df, moment, values

FLAT_HEADER = "symbol,trade_date,open_price,high_price,low_price,close_price,volume\n"


def write_files(directory, **texts):
    directory.mkdir(exist_ok=True)
    for name, text in texts.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path):
    # Synthetic values that tend to break CSV readers.
    texts = ["a,b", '"q"', '""', "a\nb", "a\r\nb", "\r", "end\\", '\\"', "NA", "null"]
    texts += [" x ", '"\x00"', "#", "岚 🚀\u2028", "x" * 50_000]
    write_news_csv(
        make_df(spark, "text string, id int", zip(texts, count())),
        str(tmp_path),
        ["id"],
    )
    (reloaded,) = scan_csv_layouts(spark, str(tmp_path))
    assert values(
        reloaded.withColumn("id", col("id").cast("int")), "id", "text"
    ) == list(enumerate(texts))


def test_feed_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "old": 'ingest_seq,symbol,headline,snippet,web_url,pub_date\n1,A,"two\nlines",NA,u1,2023-01-05\n',
        "new [2024] 100%": "\ufeffPub_Date,url,symbol,extra,headline,ingest_seq\r\nsoon, u2 ,A,x,,2\r\n",
        "header only": "symbol,headline,url,pub_date\n",
        "empty": "",
    }
    rows = read_feed(spark, write_files(tmp_path / "feed files", **files), API_FEED)
    assert values(rows, "ingest_seq", "title", "summary", "url", "published_at") == [
        (1, "two\nlines", "NA", "u1", moment("2023-01-05")),
        (2, "", "", "u2", None),
    ]


@pytest.mark.parametrize(
    "header", ["symbol,title,date", "symbol,url,date", "symbol,title,url"]
)
def test_rejects_feed_file_missing_url_title_or_date(spark, tmp_path, header):
    with pytest.raises(MissingColumnsError):
        read_feed(
            spark,
            write_files(tmp_path, good="symbol,title,url,date\n", bad=f"{header}\n"),
            WEB_FEED,
        )


def test_parquet_feed_supports_timestamp_column(spark, tmp_path):
    feed = spark.sql(
        "SELECT 'A' symbol, 't' title, 'u' url, TIMESTAMP '2023-01-05 23:00:00-05:00' date"
    )
    feed.write.parquet(str(tmp_path / "t"))
    assert values(read_feed(spark, str(tmp_path / "t"), WEB_FEED), "published_at") == [
        moment("2023-01-06 04:00:00")
    ]


def test_loads_price_files_with_flat_and_two_level_headers(spark, tmp_path):
    duplicate_row = "A,2023-01-03,1,NaN,-Infinity,0.1,3000000000\n"
    input_dir = write_files(
        tmp_path / "downloads",
        flat=FLAT_HEADER
        + duplicate_row * 2
        + "A,2022-12-30,1,1,1,1,1\nC,2023-01-03,,,,,\n",
        two_level="Date,Close,High,Low,Open,Volume,Ticker\n,B,B,B,B,B,\n2023-01-04,4,5,,2,7.0,B\n",
    )
    loaded = load_price_files(
        spark, input_dir, str(tmp_path / "bars"), symbols=["A", "B"]
    )
    assert values(loaded.rows, *loaded.rows.columns) == [
        ("A", parse_date("2023-01-03"), 1.0, None, None, 0.1, 3_000_000_000),
        ("B", parse_date("2023-01-04"), 2.0, 5.0, None, 4.0, 7),
    ]
    assert load_price_files(
        spark, input_dir, str(tmp_path / "bars"), symbols=["C"]
    ).report == {"rows": 1}
    assert values(spark.read.parquet(str(tmp_path / "bars")), "symbol") == ["C"]


def test_single_stock_price_files_require_explicit_symbol(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        flat="Date,Open,High,Low,Close,Adj Close,Volume\n2023-01-03,1,2,1,2,1.9,10\n",
        indexed="Price,Close,High,Low,Open,Volume\nTicker,A,A,A,A,A\nDate,,,,,\n2023-01-04,3,3,2,2,20\n",
    )
    bars = scan_price_files(spark, input_dir, "A")
    assert values(bars, "symbol", "trade_date", "close_price") == [
        ("A", parse_date(f"2023-01-0{n}"), n - 1) for n in (3, 4)
    ]
    with pytest.raises(MissingColumnsError, match="symbol"):
        scan_price_files(spark, input_dir)


@pytest.mark.parametrize("date_text", ["soon", "2023", "2023-02-30", ""])
def test_invalid_trade_date_fails_load_and_preserves_previous_output(
    spark, tmp_path, date_text
):
    output = str(tmp_path / "bars")
    load_price_files(
        spark,
        write_files(tmp_path / "good", bars=FLAT_HEADER + "A,2023-01-03,1,1,1,1,1\n"),
        output,
    )
    with pytest.raises(PySparkException, match="unreadable trade date"):
        load_price_files(
            spark,
            write_files(
                tmp_path / "bad", bars=f"{FLAT_HEADER}A,{date_text},1,1,1,1,1\n"
            ),
            output,
        )
    assert spark.read.parquet(output).count() == 1


def test_rejects_table_with_missing_column(spark, tmp_path):
    spark.sql("SELECT 'A' AS symbol, 'company' AS topic").write.parquet(
        str(tmp_path / "keywords")
    )
    with pytest.raises(MissingColumnsError, match="lacks keyword"):
        read_validated_parquet(spark, str(tmp_path / "keywords"), "topic_keywords")


@pytest.mark.parametrize("write", [write_table, write_news_csv])
def test_writers_overwrite_only_previous_output(spark, tmp_path, write):
    for _ in range(2):
        write(spark.range(3), str(tmp_path))
    (tmp_path / "prices.txt").write_text("kept")
    for path in (tmp_path, tmp_path / "prices.txt"):
        with pytest.raises(FileExistsError, match="not an earlier output"):
            write(spark.range(3), str(path))
    assert (tmp_path / "prices.txt").read_text() == "kept"


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert all(
        checkpoint_dir in file and "/marketsignals-" in file
        for file in materialize(spark.range(3), "ids").inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_table = materialize(spark.range(3), "ids")
    with scratch_scope(spark):
        files = [
            Path(urlparse(file).path)
            for file in materialize(outer_table, "ids").inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialize(outer_table, "ids").count() == 3


class TestKeyedTable:
    SCHEMA = "key int, value string"

    def test_upserts_replace_matching_keys_across_compactions(self, spark, tmp_path):
        table = KeyedTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], max_changes=2, buckets=1
        )
        expected = {}
        assert table.read().isEmpty()
        for batch in range(6):
            rows = {batch: f"new in {batch}", batch // 2: f"changed in {batch}"}
            table.upsert(batch, make_df(spark, self.SCHEMA, rows.items()))
            expected |= rows
            assert values(table.read(), "key", "value") == sorted(expected.items())
        assert len(list(tmp_path.glob("*-full-*"))) == 2

    def test_failed_or_partial_batch_is_ignored_and_can_be_retried(
        self, spark, tmp_path
    ):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["key"])
        table.upsert("first", make_df(spark, self.SCHEMA, [(1, "old")]))
        failing_batch = spark.range(8).selectExpr(
            "id AS key", "IF(id = 7, raise_error('lost'), '') AS value"
        )
        with pytest.raises(PySparkException, match="lost"):
            table.upsert("second", failing_batch)
        table.upsert("second", make_df(spark, self.SCHEMA, [(1, "half written")]))
        next(tmp_path.glob("*-second-*/_SUCCESS")).unlink()
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["key"])
        assert (table.applied_batches(), values(table.read(), "value")) == (
            ["first"],
            ["old"],
        )

        for value in ("new", "repeated"):
            table.upsert("second", make_df(spark, self.SCHEMA, [(1, value)]))
        assert (table.applied_batches(), values(table.read(), "value")) == (
            ["first", "second"],
            ["new"],
        )

    def test_small_batch_reads_and_compacts_only_affected_bucket(self, spark, tmp_path):
        table = KeyedTable(
            spark,
            str(tmp_path),
            "key string, value int",
            ["key"],
            max_changes=1,
            buckets=4,
        )
        table.upsert(
            "first", spark.range(40).selectExpr("string(id) AS key", "0 AS value")
        )
        for batch_id in (1, 2):
            batch = make_df(spark, "key string, value int", [("7", batch_id)])
            table.upsert(batch_id, batch)
        bucket_rows = table.read(near=batch)
        assert {
            file.split("/")[-3].split("-")[1] for file in bucket_rows.inputFiles()
        } == {"full"}
        assert ("7", 2) in values(bucket_rows, "key", "value")
        assert bucket_rows.count() < table.read().count() == 40
        assert [
            len(list(directory.glob("bucket=*")))
            for directory in sorted(tmp_path.glob("0*"))
        ] == [4, 1, 1, 1]
