"""Integration tests for the jobs run by the CLI."""

import json

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from marketsignals import cli
from marketsignals.jobs.end_to_end import STAGE_FILE, run_all
from marketsignals.jobs.study import WordLists, run_study
from marketsignals.plans import collection, corpus_sql, study
from marketsignals.plans.catalog import QUERIES
from marketsignals.sources.tables import SCHEMAS, read_validated_parquet, table_path
from tests.builders import api_row
from tests.support import (
    assert_same_rows,
    data_dir,
    run_sql,
    connect_duckdb,
    values,
    write_test_tables,
)


def read_csv_files(directory):
    parts = [
        pd.read_csv(file, dtype=str, keep_default_na=False)
        for file in sorted(directory.glob("*.csv"))
    ]
    return pd.concat(parts, ignore_index=True)


@pytest.fixture
def command(spark, capsys):
    def run_cli(name, *args, **options):
        flags = [
            str(part)
            for option, value in options.items()
            for part in (f"--{option.replace('_', '-')}", value)
        ]
        cli.run_command(spark, cli.build_parser().parse_args([name, *args, *flags]))
        return capsys.readouterr().out

    return run_cli


def test_build_corpus_writes_sorted_rows_and_reports_counts(
    tables, database, command, tmp_path
):
    inputs = {name: table_path(tables, name) for name in ("api_feed", "web_feed")}
    inputs["keywords"] = table_path(tables, "topic_keywords")
    for period in ("2023-05-01/2023-06-01", "2023-01-01/2024-02-01"):
        stdout = command("build-corpus", **inputs, output=tmp_path, period=period)

    expected = run_sql(
        database, f"{corpus_sql.NEWS_CORPUS} ORDER BY symbol, published_at, url"
    ).to_pandas()
    pd.testing.assert_frame_equal(read_csv_files(tmp_path), expected.astype(str))
    outcomes = run_sql(database, corpus_sql.FEED_ROW_OUTCOMES).to_pandas().outcome
    assert json.loads(stdout) == {
        "rows_before_keyword_filter": outcomes.isin(["kept", "off_topic"]).sum(),
        "rows": len(expected),
        "api_rows": (expected.source == "api").sum(),
        "web_rows": (expected.source == "web").sum(),
    }


@pytest.fixture(scope="module")
def finished_run(spark, tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stages")
    return output_dir, run_all(spark, tables, str(output_dir)).rows.toArrow()


def test_intermediate_files_preserve_data_between_stages(
    spark, tables, finished_run, tmp_path
):
    database = connect_duckdb(tables)
    database.register("api", collection.collect_api_articles(spark, tables).toArrow())
    database.register("web", collection.collect_web_articles(spark, tables).toArrow())
    database.execute(f"""
        CREATE OR REPLACE VIEW api_feed AS
        SELECT * REPLACE (pub_date::VARCHAR AS pub_date), row_number() OVER (ORDER BY pub_date, web_url) AS ingest_seq
        FROM api;
        CREATE OR REPLACE VIEW web_feed AS
        SELECT *, row_number() OVER (ORDER BY published_at, url) AS ingest_seq FROM web;
        COPY (SELECT *, row_number() OVER (ORDER BY url) AS article_id FROM ({corpus_sql.NEWS_CORPUS}))
        TO '{tmp_path / "news.parquet"}'
    """)
    prices_path = table_path(tables, "price_bars")
    word_lists = WordLists.in_folder(tables)
    direct_result = run_study(
        spark,
        prices_path,
        str(tmp_path / "news.parquet"),
        word_lists,
        str(tmp_path / "study"),
    )
    expected = direct_result.rows.toArrow().to_pandas()
    article_counts = pd.read_parquet(tmp_path / "news.parquet").symbol.value_counts()
    expected["corpus_articles"] = (
        expected.symbol.map(article_counts).fillna(0).astype(int)
    )
    assert_same_rows(finished_run[1], expected[finished_run[1].column_names], rtol=1e-6)


def test_restart_reruns_only_incomplete_and_downstream_stages(
    spark, tables, finished_run
):
    output_dir, expected = finished_run

    def read_run_ids():
        return {
            file.parent.name: json.loads(file.read_text())["run_id"]
            for file in output_dir.glob(f"*/{STAGE_FILE}")
        }

    initial_run_ids = read_run_ids()
    # Simulate a crash during the corpus write.
    (output_dir / "corpus" / STAGE_FILE).unlink()
    next((output_dir / "corpus").glob("*.csv")).unlink()
    resumed_result = run_all(spark, tables, str(output_dir))
    assert {
        stage
        for stage, run_id in read_run_ids().items()
        if run_id != initial_run_ids[stage]
    } == {"corpus", "study"}
    assert_same_rows(resumed_result.rows, expected)
    row_counts = {
        f"{stage}_rows": len(read_csv_files(output_dir / stage))
        for stage in ("api_feed", "web_feed", "corpus")
    }
    assert resumed_result.report == row_counts | {"study_rows": expected.num_rows}


def test_single_symbol_study_accepts_files_without_symbol_column(
    spark, tables, database, command, tmp_path
):
    symbol = run_sql(database, "SELECT mode(symbol) FROM api_feed")[0][0].as_py()
    for name in ("api_feed", "web_feed", "topic_keywords", "price_bars"):
        query = f"SELECT * EXCLUDE (symbol) FROM {name} WHERE symbol = '{symbol}'"
        database.execute(f"COPY ({query}) TO '{tmp_path / name}.csv'")
    feed_paths = {name: tmp_path / f"{name}.csv" for name in ("api_feed", "web_feed")}
    keywords_path = tmp_path / "topic_keywords.csv"
    command(
        "build-corpus",
        **feed_paths,
        keywords=keywords_path,
        symbol=symbol,
        output=tmp_path / "corpus",
    )
    expected = run_sql(
        database,
        f"SELECT url FROM ({corpus_sql.NEWS_CORPUS}) WHERE symbol = '{symbol}' ORDER BY url",
    )
    assert (
        sorted(read_csv_files(tmp_path / "corpus").url) == expected["url"].to_pylist()
    )

    command(
        "load-prices",
        files=tmp_path / "price_bars.csv",
        symbols=symbol,
        output=tmp_path / "bars",
    )
    inputs = {
        "prices": tmp_path / "bars",
        "news": tmp_path / "corpus",
        "word_lists": tables,
    }
    assert json.loads(command("study", **inputs, output=tmp_path / "study")) == {
        "rows": 9
    }
    with pytest.raises(FileNotFoundError, match="no models"):
        command(
            "score-models",
            **inputs,
            models=tmp_path / "models",
            output=tmp_path / "scored",
        )
    command("fit-models", **inputs, models=tmp_path / "models")
    command(
        "score-models", **inputs, models=tmp_path / "models", output=tmp_path / "scored"
    )
    study_df, scored_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("study/predictions", "scored")
    )
    assert_same_rows(scored_df, study_df.drop("train_rows"))


def test_import_word_lists_writes_lexicon_and_stop_word_tables(
    spark, command, tmp_path
):
    # Synthetic entries in the published file formats.
    (tmp_path / "valences.txt").write_text(
        "good\t1.9\t0.9\t[2, 1]\n:D\t2\t0\n:d\t1\t0\nvery\t1\n\nbroken line\n"
    )
    (tmp_path / "polarities.xml").write_text("""<?xml version="1.0" encoding="utf-8"?>
        <sentiment>
        <word form="good" pos="JJ" polarity="0.5" intensity="1.0" /> <word form="Good" pos="JJ" polarity="1.0" />
        <word form="very" pos="RB" polarity="0.2" intensity="1.3" sense="to a high degree" />
        </sentiment>""")
    files = {
        "polarities": tmp_path / "polarities.xml",
        "valences": tmp_path / "valences.txt",
    }
    command("import-word-lists", **files, output=tmp_path)

    def read_entries(name, *words):
        path = table_path(str(tmp_path), name)
        assert spark.read.parquet(path).schema == StructType.fromDDL(SCHEMAS[name])
        df = read_validated_parquet(spark, path, name)
        return values(df.where(df[0].isin(*words)), *df.columns)

    assert read_entries(
        "valence_lexicon", ":d", "broken line", "good", "not", "very"
    ) == [
        (":d", 1.5, None, False),
        ("good", 1.9, None, False),
        ("not", None, None, True),
        ("very", None, 0.293, False),
    ]
    assert read_entries("polarity_lexicon", "good", "not", "very") == [
        ("good", 0.75, 1.0, False, False),
        ("not", None, None, False, True),
        ("very", 0.2, 1.3, True, False),
    ]
    assert read_entries("stop_words", "good", "the") == ["the"]


def test_runs_stream_by_name(spark, tables, database, command, tmp_path):
    (tmp_path / "bar_revisions").mkdir()
    database.execute(
        f"COPY bar_revisions TO '{tmp_path / 'bar_revisions' / 'all.parquet'}'"
    )
    command(
        "stream", "revisions", landing=tmp_path, data=tables, output=tmp_path / "output"
    )
    expected_sql = "SELECT DISTINCT symbol, trade_date FROM bar_revisions WHERE isfinite(close_price) AND close_price > 0"
    bars_df = spark.read.parquet(str(tmp_path / "output" / "bars" / "*"))
    assert_same_rows(
        bars_df.select("symbol", "trade_date"), run_sql(database, expected_sql)
    )


def test_runs_query_by_name(spark, command, tmp_path):
    command("query", "audit_price_bars", data=data_dir("sf0.001"), output=tmp_path)
    assert "missing_days" in spark.read.parquet(str(tmp_path / "result")).columns
    assert "reasons" in spark.read.parquet(str(tmp_path / "stored")).columns


def test_lists_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_build_corpus_accepts_custom_topics_and_time_formats(spark, command, tmp_path):
    api = [api_row(1, "u1", "Zed wins", "1/5/2023 3:04 PM"), api_row(2, "u2", "Acme")]
    keyword_rows = [("A", "main rival", "zed"), ("A", "company", "acme")]
    tables_dir = write_test_tables(
        spark, tmp_path / "data", api_feed=api, web_feed=[], topic_keywords=keyword_rows
    )
    inputs = {name: table_path(tables_dir, name) for name in ("api_feed", "web_feed")}
    options = {
        "keywords": table_path(tables_dir, "topic_keywords"),
        "topics": "main rival",
        "time_formats": "clock",
    }
    command("build-corpus", **inputs, **options, output=tmp_path / "corpus")
    actual = read_csv_files(tmp_path / "corpus")[
        ["url", "published_at", "is_main_rival_related"]
    ]
    assert actual.values.tolist() == [["u1", "2023-01-05 15:04:00", "1"]]


def test_tuning_metrics_match_study_with_same_hyperparameters(spark, command, tmp_path):
    tables_dir = data_dir("sf0.001")
    inputs = {
        "prices": table_path(tables_dir, "price_bars"),
        "news": table_path(tables_dir, "news_articles"),
    }
    command("tune-text", **inputs, word_lists=tables_dir, output=tmp_path / "tuned")
    options = {"max_terms": 600, "components": 5, "word_lists": tables_dir}
    command(
        "study", "--ngrams", "1", "1", **inputs, **options, output=tmp_path / "study"
    )

    trials_df = spark.read.parquet(str(tmp_path / "tuned" / "trials"))
    metrics_by_params = {
        "(2, 300, 10)": study.tfidf_model_metrics(spark, tables_dir),
        "(1, 600, 5)": spark.read.parquet(str(tmp_path / "study" / "metrics")),
    }
    columns = ["symbol", "test_mse", "holdout_mse"]
    for params, metrics_df in metrics_by_params.items():
        matching_trials_df = trials_df.where(
            f"(max_ngram, max_terms, components) = {params}"
        )
        assert_same_rows(
            matching_trials_df.select(columns),
            metrics_df.where("model = 'tfidf_ema'").select(columns),
            rtol=1e-6,
        )
    min_mse_df = trials_df.groupBy("symbol").min("test_mse").toDF("symbol", "test_mse")
    assert_same_rows(
        trials_df.where("is_chosen").select(min_mse_df.columns), min_mse_df, rtol=1.1e-4
    )
    assert (
        spark.read.parquet(str(tmp_path / "tuned" / "chosen")).count()
        == min_mse_df.count()
        > 0
    )
