"""Resumable end-to-end pipeline that runs all four jobs, from stored responses and pages to the model study."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import count

from marketsignals.jobs.collect import collect_api_articles, collect_web_articles
from marketsignals.jobs.corpus import build_news_corpus
from marketsignals.jobs.reporting import JobResult, finish_job
from marketsignals.jobs.study import WordLists, run_study
from marketsignals.settings import DEFAULT_STUDY, StudySettings
from marketsignals.sources.folders import Folder
from marketsignals.sources.news_files import read_articles
from marketsignals.sources.tables import table_path

STAGE_FILE = "_stage.json"

_log = logging.getLogger("marketsignals.jobs")


@dataclass(frozen=True)
class _StageResult:
    """Output path, run id and row count of a completed stage."""

    output: str
    run_id: str
    rows: int


def _run_stage(
    spark: SparkSession,
    job: Callable[..., JobResult],
    output: str,
    after: Sequence[_StageResult] = (),
    **kwargs: Any,
) -> _StageResult:
    """Run ``job`` unless ``output`` already has a completed result for the same arguments and upstream runs."""
    folder = Folder(spark, output)
    lineage = {name: str(value) for name, value in kwargs.items()} | {
        "after": [stage.run_id for stage in after]
    }
    metadata = folder.read_json(STAGE_FILE) or {}
    if metadata.get("made_from") == lineage:
        _log.info("%s is finished, skipping it", output)
    else:
        if metadata:
            folder.write_json(STAGE_FILE, {})
        row_count = job(spark, output=output, **kwargs).report["rows"]
        metadata = {"made_from": lineage, "run_id": uuid4().hex, "rows": row_count}
        folder.write_json(STAGE_FILE, metadata)
    return _StageResult(output, metadata["run_id"], metadata["rows"])


def run_all(
    spark: SparkSession,
    data_dir: str,
    output: str,
    settings: StudySettings = DEFAULT_STUDY,
) -> JobResult:
    """Collect both feeds, build the corpus and run the study, with each stage reading its upstream outputs.

    Rerunning with the same ``output`` skips completed stages. A stage with partial output or changed arguments
    is rerun, along with all downstream stages. New input data requires a new ``output``.
    """
    api = _run_stage(
        spark,
        collect_api_articles,
        f"{output}/api_feed",
        responses=table_path(data_dir, "api_responses"),
        queries=table_path(data_dir, "search_queries"),
    )
    web = _run_stage(
        spark,
        collect_web_articles,
        f"{output}/web_feed",
        pages=table_path(data_dir, "web_pages"),
        period=settings.period,
    )
    corpus = _run_stage(
        spark,
        build_news_corpus,
        f"{output}/corpus",
        after=[api, web],
        api_feed=api.output,
        web_feed=web.output,
        keywords=table_path(data_dir, "topic_keywords"),
        period=settings.period,
    )
    study = _run_stage(
        spark,
        run_study,
        f"{output}/study",
        after=[corpus],
        prices=table_path(data_dir, "price_bars"),
        news=corpus.output,
        words=WordLists.in_folder(data_dir),
        settings=settings,
    )

    corpus_sizes = (
        read_articles(spark, corpus.output)
        .groupBy("symbol")
        .agg(count("*").alias("corpus_articles"))
    )
    summary = (
        spark.read.parquet(f"{study.output}/metrics")
        .join(corpus_sizes, "symbol", "left")
        .fillna(0, subset=["corpus_articles"])
        .select(
            "symbol",
            "model",
            "model_no",
            "corpus_articles",
            "test_r2",
            "test_mse",
            "holdout_r2",
            "holdout_mse",
        )
    )
    stages = {"api_feed": api, "web_feed": web, "corpus": corpus, "study": study}
    return finish_job(
        output, summary, {f"{name}_rows": stage.rows for name, stage in stages.items()}
    )
