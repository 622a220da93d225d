"""Corpus preprocessing pipeline: language and toxicity filtering, deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. The underlying
operators define how null, empty and duplicate values are handled. Empty input produces empty output.

The stages share executors, so memory usage would accumulate across them. Stages that run Python therefore lower the
session's Arrow batch size, and ``run`` restores it on exit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketsignals.llm.decontamination import drop_contaminated
from marketsignals.llm.jaccard_join import drop_near_duplicates
from marketsignals.llm.language_id import fit_language_model, filter_by_language
from marketsignals.llm.queries import load_piece_model, read
from marketsignals.llm.sentence_pieces import tokenize_documents
from marketsignals.llm.toxicity import drop_toxic, fit_toxicity_model
from marketsignals.sources.scratch import materialize

ARROW_BATCH_BYTES = 1_500_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set(_BATCH_SETTING, ARROW_BATCH_BYTES)


def _release_executor_memory(spark: SparkSession) -> None:
    """Trigger JVM garbage collection on the executors to free shuffle heap memory for the Python workers."""
    num_tasks = spark.sparkContext.defaultParallelism
    gc_df = spark.range(0, num_tasks, 1, num_tasks).selectExpr(
        "java_method('java.lang.System', 'gc')"
    )
    gc_df.write.format("noop").mode("overwrite").save()


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop texts that are null, have no letters or match no language."""
    _limit_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest neighbours in ``labels`` are toxic. Keep all rows if there are no labels."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, fit_toxicity_model(docs, read(spark, sf_dir, "labels")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each group. Rows with no words or a null id are kept."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece ids, with a round-trip check. Null or empty text yields no ids."""
    _limit_arrow_batch_size(spark)
    _release_executor_memory(spark)
    return tokenize_documents(docs, load_piece_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(_BATCH_SETTING)
    try:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    finally:
        spark.conf.set(_BATCH_SETTING, original_batch_bytes)
    return docs
