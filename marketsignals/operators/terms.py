"""Build documents and count their n-grams.

A daily document concatenates one symbol's articles for one day, in article order. Stop words are removed before
n-grams are built, so an n-gram can span stop words, punctuation and article boundaries, but never two days.
Articles are shuffled once, as text; terms are generated after the shuffle because they are many times larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    collect_set,
    desc,
    expr,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from marketsignals.functions.text import normalize_words, sql_is_in
from marketsignals.functions.times import floor_month
from marketsignals.operators.articles import (
    NEWS_DAY_KEY,
    ARTICLE_SORT_COLUMNS,
    select_dated_articles,
    with_news_date,
)
from marketsignals.operators.matrices import to_sparse_vectors
from marketsignals.operators.rows import with_columns_evaluated_once, top_n_per_group
from marketsignals.operators.skew import (
    collect_bounded,
    split_crowded,
    repartition_small_input,
    with_exclusive_prefix_sum,
)
from marketsignals.operators.term_batches import (
    MIN_WORD_LENGTH,
    count_terms,
    slice_text_batches,
)
from marketsignals.settings import DEFAULT_TEXT, TextSettings
from marketsignals.sources.scratch import materialize

MAX_STOP_WORDS = 20_000
MAX_VOCABULARY_SIZE = 100_000

# Per-article overhead on top of the text size, so that a group of many short articles is also split.
_ARTICLE_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Documents:
    """One row per document in ``rows``, identified by ``keys``, with the output of ``normalize_words`` in ``text``.

    A document that is too long for one task has a null text. Its terms are in ``long_counts`` instead,
    with the key columns, ``term`` and ``term_count``. ``long_counts`` is None if there is no such document.
    """

    rows: DataFrame
    keys: Sequence[str]
    stop_words: Sequence[str] = ()
    long_counts: DataFrame | None = None
    ngrams: tuple[int, int] = DEFAULT_TEXT.ngrams

    @property
    def texts(self) -> DataFrame:
        """The rows with non-null text."""
        return (
            self.rows
            if self.long_counts is None
            else self.rows.filter("text IS NOT NULL")
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Documents:
        """Apply a transformation that depends only on the key columns, such as a filter or join, to both tables."""
        long_counts = None if self.long_counts is None else func(self.long_counts)
        return replace(self, rows=func(self.rows), long_counts=long_counts)

    def stored(self) -> Documents:
        """Materialize the documents to scratch tables for reuse."""
        return self.transform(lambda df: materialize(df, "documents"))


def collect_stop_words(stop_words: DataFrame) -> list[str]:
    """Collect the stop words to the driver as a sorted list, for use in task closures."""
    return sorted(
        row.word
        for row in collect_bounded(
            stop_words.select("word"), MAX_STOP_WORDS, "stop words"
        )
    )


def tokenize_articles(news: DataFrame) -> DataFrame:
    """Select each dated article's day key and sort columns, and apply ``normalize_words`` to its ``text_for_nlp``."""
    return select_dated_articles(news).select(
        *NEWS_DAY_KEY,
        *ARTICLE_SORT_COLUMNS,
        normalize_words("text_for_nlp").alias("text_for_nlp"),
    )


def article_bytes(*texts: str) -> Column:
    """Estimate an article's size in bytes from the given text columns plus a fixed overhead."""
    return sum(
        (zeroifnull(octet_length(text)) for text in texts),
        lit(_ARTICLE_OVERHEAD_BYTES).cast("bigint"),
    )


def concat_article_texts(articles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate and concatenate each group's articles into ``text`` and ``article_count`` in one aggregation.

    The caller must ensure that group sizes are bounded.
    """
    sorted_articles = sort_array(
        collect_set(struct(*ARTICLE_SORT_COLUMNS, "text_for_nlp"))
    )
    return articles.groupBy(*keys).agg(
        F.size(sorted_articles).cast("bigint").alias("article_count"),
        array_join(sorted_articles["text_for_nlp"], " ").alias("text"),
    )


def _cross_passage_terms(
    passages: DataFrame, stop_words: Sequence[str], ngrams: tuple[int, int]
) -> DataFrame:
    """Return the n-grams that span passage boundaries within a day."""
    overlap = max(ngrams[1] - 1, 1)
    word_predicate = (
        f"length(piece) >= {MIN_WORD_LENGTH} AND NOT {sql_is_in('piece', stop_words)}"
    )
    boundary_words = (
        with_columns_evaluated_once(
            passages, words=expr(f"filter(split(text, ' '), piece -> {word_predicate})")
        )
        .filter("size(words) > 0")
        .withColumn("head", F.slice("words", 1, overlap))
        .withColumn("tail", F.slice("words", -F.size("head"), overlap))
    )
    lookback_window = (
        Window.partitionBy(*NEWS_DAY_KEY).orderBy("passage").rowsBetween(-overlap, -1)
    )
    return (
        boundary_words.select(
            *NEWS_DAY_KEY,
            "head",
            flatten(collect_list("tail").over(lookback_window)).alias("lead"),
        )
        .selectExpr("*", f"explode(sequence(1, {overlap})) AS back")
        .selectExpr("*", "explode(sequence(1, size(head))) AS forth")
        .filter(
            f"back <= size(lead) AND back + forth BETWEEN {ngrams[0]} AND {ngrams[1]}"
        )
        .selectExpr(
            *NEWS_DAY_KEY,
            "concat_ws(' ', slice(lead, -back, back), slice(head, 1, forth)) AS term",
        )
        .withColumn("term_count", lit(1))
    )


def build_daily_documents(
    news: DataFrame, stop_words: Sequence[str], settings: TextSettings = DEFAULT_TEXT
) -> Documents:
    """Build one document per symbol and news day, with its ``article_count``.

    Day sizes are computed first. A day over ``settings.max_bytes`` is split at article boundaries into passages of
    about that size, across multiple tasks, and the passages' term counts are summed.
    """
    max_bytes = settings.max_bytes
    ngrams = settings.ngrams
    regular_news, skewed_news = split_crowded(
        with_news_date(news), NEWS_DAY_KEY, max_bytes, article_bytes("title", "summary")
    )
    regular_days = concat_article_texts(
        repartition_small_input(tokenize_articles(regular_news), *NEWS_DAY_KEY),
        NEWS_DAY_KEY,
    )
    if skewed_news is None:
        return Documents(regular_days, NEWS_DAY_KEY, stop_words, ngrams=ngrams)

    with_offsets = with_exclusive_prefix_sum(
        tokenize_articles(skewed_news).distinct(),
        NEWS_DAY_KEY,
        ARTICLE_SORT_COLUMNS,
        article_bytes("text_for_nlp"),
    )
    with_passage_ids = with_offsets.withColumn(
        "passage", expr(f"size_before DIV {max_bytes}")
    )
    passages = materialize(
        concat_article_texts(with_passage_ids, [*NEWS_DAY_KEY, "passage"]), "passages"
    )
    long_counts = (
        term_counts(Documents(passages, NEWS_DAY_KEY, stop_words, ngrams=ngrams))
        .unionByName(_cross_passage_terms(passages, stop_words, ngrams))
        .groupBy(*NEWS_DAY_KEY, "term")
        .agg(F.sum("term_count").alias("term_count"))
    )
    long_days = passages.groupBy(*NEWS_DAY_KEY).agg(
        F.sum("article_count").alias("article_count")
    )
    days = regular_days.unionByName(long_days, allowMissingColumns=True)
    return Documents(days, NEWS_DAY_KEY, stop_words, long_counts, ngrams)


def _schema_with(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    return StructType([*df.select(*columns).schema, *StructType.fromDDL(extra_ddl)])


def term_counts(documents: Documents) -> DataFrame:
    """Count the occurrences of each ``term`` in each document, without an additional shuffle."""
    keys = list(documents.keys)
    stop_words = documents.stop_words
    ngrams = documents.ngrams

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            matrix = count_terms(batch["text"], stop_words, ngrams)
            term_columns = {
                "term": matrix.terms().take(matrix.columns),
                "term_count": matrix.counts,
            }
            yield pa.record_batch(
                {key: batch[key].take(matrix.rows) for key in keys} | term_columns
            )

    texts = documents.texts.select(*keys, "text")
    counts = texts.mapInArrow(
        count_batch_terms, _schema_with(texts, keys, "term string, term_count bigint")
    )
    return (
        counts
        if documents.long_counts is None
        else counts.union(documents.long_counts.select(counts.columns))
    )


def aggregate_term_counts(documents: Documents, group_col: str) -> DataFrame:
    """Compute ``total_count`` and ``document_count`` per group and ``term``. ``group_col`` must not contain nulls."""
    stop_words = documents.stop_words
    ngrams = documents.ngrams

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for value in batch[group_col].unique():
                matrix = count_terms(
                    batch["text"].filter(pc.equal(batch[group_col], value)),
                    stop_words,
                    ngrams,
                )
                terms = matrix.terms()
                yield pa.record_batch(
                    [
                        pa.repeat(value, len(terms)),
                        terms,
                        matrix.totals(),
                        np.bincount(matrix.columns),
                    ],
                    names=[group_col, "term", "term_count", "documents"],
                )

    texts = documents.texts.select(group_col, "text")
    partial_counts = texts.mapInArrow(
        aggregate_batches,
        _schema_with(
            texts, [group_col], "term string, term_count bigint, documents bigint"
        ),
    )
    if documents.long_counts is not None:
        partial_counts = partial_counts.union(
            documents.long_counts.select(group_col, "term", "term_count", lit(1))
        )
    return partial_counts.groupBy(group_col, "term").agg(
        F.sum("term_count").alias("total_count"),
        F.sum("documents").alias("document_count"),
    )


def collect_frequent_terms(documents: Documents, size: int) -> list[Row]:
    """Collect the most frequent terms with their ``document_count``, sorted by ``term``. Ties are broken by term."""
    if size > MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"a shared vocabulary holds at most {MAX_VOCABULARY_SIZE:,} terms"
        )
    totals = aggregate_term_counts(
        documents.transform(lambda df: df.withColumn("corpus", lit(0))), "corpus"
    )
    return sorted(
        totals.orderBy(desc("total_count"), "term")
        .select("term", "document_count")
        .take(size)
    )


def count_vectors(documents: Documents, vocabulary: Sequence[str]) -> DataFrame:
    """Replace each document's text with ``features``, an MLlib vector of term counts over the vocabulary."""
    metadata = documents.rows.drop("text")
    schema = StructType([*metadata.schema, StructField("features", VectorUDT())])
    metadata_cols = metadata.columns
    vocab_array = pa.array(vocabulary, pa.string())
    stop_words = documents.stop_words
    ngrams = documents.ngrams

    def build_vectors(
        size: int, rows: np.ndarray, vocab_indices: pa.Array, counts: np.ndarray
    ) -> pa.Array:
        columns = vocab_indices.fill_null(-1).to_numpy()
        in_vocab = columns >= 0
        return to_sparse_vectors(
            rows[in_vocab],
            columns[in_vocab],
            counts[in_vocab],
            (size, len(vocab_array)),
        )

    def vectorize_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            matrix = count_terms(batch["text"], stop_words, ngrams)
            vocab_indices = pc.index_in(matrix.terms(), vocab_array).take(
                matrix.columns
            )
            yield batch.select(metadata_cols).append_column(
                "features",
                build_vectors(len(batch), matrix.rows, vocab_indices, matrix.counts),
            )

    def vectorize_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, (terms, counts) = (
                batch["cells"].value_parent_indices().to_numpy(),
                batch["cells"].flatten().flatten(),
            )
            features = build_vectors(
                len(batch), rows, pc.index_in(terms, vocab_array), counts.to_numpy()
            )
            yield batch.select(metadata_cols).append_column("features", features)

    short_doc_vectors = documents.texts.mapInArrow(vectorize_texts, schema)
    if documents.long_counts is None:
        return short_doc_vectors
    # Collect only vocabulary terms, so the list size is bounded regardless of document length.
    vocab_counts = documents.long_counts.filter(sql_is_in("term", vocabulary))
    counts_by_doc = vocab_counts.groupBy(*documents.keys).agg(
        collect_list(struct("term", "term_count")).alias("cells")
    )
    long_docs = documents.rows.filter("text IS NULL").join(
        counts_by_doc, list(documents.keys), "left"
    )
    return short_doc_vectors.union(long_docs.mapInArrow(vectorize_counts, schema))


def compute_monthly_top_terms(documents: Documents, size: int = 300) -> DataFrame:
    """Return each month's most frequent terms across all symbols, with the month's total term count."""
    by_month = documents.transform(
        lambda df: df.withColumn("month_start", floor_month("news_date"))
    )
    counts = materialize(aggregate_term_counts(by_month, "month_start"), "terms")
    totals = counts.groupBy("month_start").agg(
        F.sum("total_count").alias("month_total")
    )
    top_terms = top_n_per_group(
        counts, ["month_start"], [desc("total_count"), "term"], size, "term_rank"
    )
    return top_terms.join(totals, "month_start")
