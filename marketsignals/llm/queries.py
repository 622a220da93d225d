"""Queries that run each operator with its default settings on a full table in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from marketsignals.llm.decontamination import find_contamination
from marketsignals.llm.embedding_dedup import group_embedding_duplicates
from marketsignals.llm.jaccard_join import JaccardSettings, group_jaccard_duplicates
from marketsignals.llm.language_id import fit_language_model, identify_languages
from marketsignals.llm.licenses import scan_licenses
from marketsignals.llm.lm_scoring import fit_and_score
from marketsignals.llm.quality import fit_quality_model, score_quality
from marketsignals.llm.sampling import in_fold
from marketsignals.llm.sentence_pieces import PieceModel, tokenize_documents
from marketsignals.llm.toxicity import fit_toxicity_model, score_toxicity
from marketsignals.llm.url_filter import (
    fit_url_model,
    classify_urls,
    label_by_words,
    page_word_counts,
)
from marketsignals.llm.url_words import tokenize_urls
from marketsignals.sources.tables import small_table, table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def piece_model_path() -> str:
    """Return the default SentencePiece model path: ``PIECE_MODEL_FILE`` under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a SentencePiece model, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model from a local file, defaulting to ``piece_model_path()``."""
    return PieceModel(Path(path or piece_model_path()).read_bytes())


def _with_held_out_flag(df: DataFrame, held_out: Column) -> DataFrame:
    return df.select("doc_id", held_out.alias("held_out"), *df.columns[1:])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained only on heuristic labels."""
    docs = read(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label into connected components at cosine similarity >= 0.93."""
    return group_embedding_duplicates(read(spark, data_dir, "embeddings"))


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return tokenize_documents(
        read(spark, data_dir, "documents"), load_piece_model(model_path)
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.8 on five-word shingles.

    ``n_links`` is the number of other documents that each document matches directly.
    """
    return group_jaccard_duplicates(
        read(spark, data_dir, "documents"), JaccardSettings(count_links=True)
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model. One of seven folds is ``held_out`` from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, of=7)
    return _with_held_out_flag(fit_and_score(docs, ~held_out), held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in each document, either verbatim or with different numbers, names and units."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and notices in each document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``.

    URLs that match no rule fall back to a model trained on labels derived from blocklisted words in hostnames.
    """
    pages_df = read(spark, data_dir, "pages")
    urls_df = tokenize_urls(pages_df, page_word_counts(pages_df))
    rules_df = small_table(spark, URL_RULES, "host string, path string, verdict string")
    return classify_urls(urls_df, fit_url_model(label_by_words(urls_df)), rules_df)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. One of five folds is ``held_out`` from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, of=5)
    return _with_held_out_flag(
        identify_languages(docs, fit_language_model(docs.filter(~held_out))), held_out
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with supporting evidence. Labels in one of five folds are ``held_out``."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, of=5)
    model = fit_toxicity_model(docs, read(spark, data_dir, "labels").filter(~held_out))
    return _with_held_out_flag(score_toxicity(docs, model), held_out)


QUERIES = (
    document_quality,
    embedding_duplicates,
    document_pieces,
    document_duplicates,
    document_likelihoods,
    benchmark_contamination,
    document_licenses,
    url_verdicts,
    document_languages,
    document_toxicity,
)
