"""Per-symbol vocabularies and daily TF-IDF weights.

Regardless of news volume, a symbol's counts fit in a document-term matrix with one row per calendar day and
one column per vocabulary term. Spark aggregates the articles into that matrix, and all derived values are
computed locally in the task that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, lit, sqrt, struct

from marketsignals.operators.articles import NEWS_DAY_KEY
from marketsignals.operators.matrices import to_ragged_lists, normalize_rows
from marketsignals.operators.rows import top_n_per_group
from marketsignals.operators.skew import split_crowded, repartition_small_input
from marketsignals.operators.term_batches import count_terms
from marketsignals.operators.terms import (
    Documents,
    article_bytes,
    tokenize_articles,
    build_daily_documents,
    concat_article_texts,
    term_counts,
)
from marketsignals.settings import DEFAULT_TEXT, TextSettings
from marketsignals.sources.scratch import materialize

# Daily counts per symbol and term. Each symbol also has one null-term row with all its news days and article counts.
_POSTINGS_SCHEMA = (
    "symbol string, term string, total bigint, dates array<date>, counts array<bigint>"
)


def smooth_idf(documents: int, document_frequency: np.ndarray) -> np.ndarray:
    """Compute ``ln((1 + N) / (1 + d)) + 1``. Unlike MLlib's IDF, this is nonzero for a term found in every document."""
    return np.log((documents + 1) / (document_frequency + 1)) + 1


@dataclass(frozen=True)
class SymbolMatrix:
    """One symbol's document-term matrix: ``counts`` has a row per news day and a column per term, both sorted."""

    news_dates: np.ndarray
    article_counts: np.ndarray
    terms: pa.Array
    counts: np.ndarray

    @property
    def idf(self) -> np.ndarray:
        return smooth_idf(len(self.counts), np.count_nonzero(self.counts, axis=0))

    @property
    def weights(self) -> np.ndarray:
        """The TF-IDF weights, L2-normalized per day."""
        return normalize_rows(self.counts * self.idf)

    def narrowed(self, max_ngram: int, max_terms: int) -> SymbolMatrix:
        """Select the ``max_terms`` most frequent terms of at most ``max_ngram`` words. Ties are broken by term."""
        candidates = np.flatnonzero(
            np.asarray(pc.count_substring(self.terms, " ")) < max_ngram
        )
        top_indices = np.sort(
            candidates[
                np.argsort(-self.counts.sum(axis=0)[candidates], kind="stable")[
                    :max_terms
                ]
            ]
        )
        return replace(
            self,
            terms=self.terms.take(top_indices),
            counts=self.counts.take(top_indices, axis=1),
        )


def _small_symbol_postings(
    news: DataFrame, stop_words: Sequence[str], settings: TextSettings, per_length: bool
) -> DataFrame:
    """Build postings (``_POSTINGS_SCHEMA``) for symbols whose text fits in one task.

    The task's totals are final, so terms that cannot reach the top ``settings.max_terms`` are pruned before ranking.
    """

    def build_postings(days: pa.Table) -> pa.Table:
        matrix = count_terms(days["text"].combine_chunks(), stop_words, settings.ngrams)
        totals = matrix.totals()
        dates = days["news_date"].to_numpy()
        rank_groups = (matrix.spellings >= 0).sum(axis=1) * per_length
        is_candidate = np.zeros(len(totals), bool)
        for group in np.flatnonzero(np.bincount(rank_groups)):
            group_totals = totals[rank_groups == group]
            is_candidate[rank_groups == group] = (
                group_totals >= np.sort(group_totals)[-settings.max_terms :][0]
            )
        entry_mask = is_candidate[matrix.columns]
        lengths = np.append(len(dates), np.bincount(matrix.columns)[is_candidate])
        return pa.table(
            {
                "symbol": pa.repeat(days["symbol"][0], len(lengths)),
                "term": pa.concat_arrays(
                    [pa.nulls(1, pa.string()), matrix.terms(is_candidate)]
                ),
                "total": np.append(0, totals[is_candidate]),
                "dates": to_ragged_lists(
                    lengths, np.append(dates, dates[matrix.rows[entry_mask]])
                ),
                "counts": to_ragged_lists(
                    lengths, np.append(days["article_count"], matrix.counts[entry_mask])
                ),
            }
        )

    days = concat_article_texts(
        repartition_small_input(
            tokenize_articles(news).repartition("symbol"), "symbol"
        ),
        NEWS_DAY_KEY,
    )
    return days.groupBy("symbol").applyInArrow(build_postings, _POSTINGS_SCHEMA)


def _large_symbol_postings(
    news: DataFrame, stop_words: Sequence[str], settings: TextSettings
) -> DataFrame:
    """Build postings (``_POSTINGS_SCHEMA``) for large symbols day by day. A term has at most one count per day."""
    documents = build_daily_documents(news, stop_words, settings).stored()
    counts = term_counts(documents).union(
        documents.rows.select(*NEWS_DAY_KEY, lit(None), "article_count")
    )
    entries = collect_list(struct("news_date", "term_count"))
    return counts.groupBy("symbol", "term").agg(
        F.sum("term_count").alias("total"),
        entries["news_date"].alias("dates"),
        entries["term_count"].alias("counts"),
    )


def _to_symbol_matrix(postings: pa.Table) -> SymbolMatrix:
    postings = postings.sort_by("term")
    dates = postings["dates"].combine_chunks()
    counts = postings["counts"].combine_chunks()
    news_dates, day_idx = np.unique_inverse(np.asarray(dates.flatten()))
    matrix = np.zeros((len(news_dates), postings.num_rows), np.int64)
    matrix[day_idx, dates.value_parent_indices().to_numpy()] = (
        counts.flatten().to_numpy()
    )
    return SymbolMatrix(
        news_dates,
        matrix[:, -1],
        postings["term"].combine_chunks()[:-1],
        matrix[:, :-1],
    )


@dataclass(frozen=True)
class SymbolMatrices:
    """One ``SymbolMatrix`` per symbol in the article store ``news``, limited to the symbol's most frequent terms.

    Spark deduplicates and concatenates each day's articles. Terms are counted in chunks of about
    ``settings.max_bytes``: a whole symbol if it fits, otherwise a day or part of a day. Spark then merges the counts
    and ranks the terms.

    With ``per_length``, the ``settings.max_terms`` limit applies separately to each n-gram length, so that a matrix
    can be ``narrowed`` to any vocabulary of fewer or shorter terms.
    """

    news: DataFrame
    stop_words: Sequence[str]
    settings: TextSettings = DEFAULT_TEXT
    stored_postings: DataFrame | None = None
    per_length: bool = False

    def stored(self) -> SymbolMatrices:
        """Materialize the postings to a scratch table, so repeated ``describe`` calls do not recount terms."""
        return replace(self, stored_postings=materialize(self._postings(), "postings"))

    def describe(
        self, columns: Callable[[SymbolMatrix], Mapping[str, ArrayLike]], schema: str
    ) -> DataFrame:
        """Apply ``columns`` to each symbol's matrix and return ``symbol`` plus the columns declared in ``schema``."""

        def describe_symbol(postings: pa.Table) -> pa.Table:
            table = pa.table(columns(_to_symbol_matrix(postings)))
            return table.add_column(
                0, "symbol", pa.repeat(postings["symbol"][0], table.num_rows)
            )

        return (
            self._postings()
            .groupBy("symbol")
            .applyInArrow(describe_symbol, f"symbol string, {schema}")
        )

    def _postings(self) -> DataFrame:
        """Return the postings (``_POSTINGS_SCHEMA`` without ``total``) for each symbol's vocabulary."""
        if self.stored_postings is not None:
            return self.stored_postings
        row_bytes = article_bytes("title", "summary")
        regular_news, skewed_news = split_crowded(
            self.news, ["symbol"], self.settings.max_bytes, row_bytes
        )
        postings = _small_symbol_postings(
            regular_news, self.stop_words, self.settings, self.per_length
        )
        if skewed_news is not None:
            skewed_postings = _large_symbol_postings(
                skewed_news, self.stop_words, self.settings
            )
            postings = postings.union(
                self._most_frequent(skewed_postings)
                if self.per_length
                else skewed_postings
            )
        # With the skewed symbols' terms also bounded, per-length ranking and ``describe`` share one shuffle by symbol.
        return self._most_frequent(
            postings.repartition("symbol") if self.per_length else postings
        ).drop("total")

    def _most_frequent(self, postings: DataFrame) -> DataFrame:
        order = [col("term").isNotNull(), desc("total"), "term"]
        if not self.per_length:
            return top_n_per_group(
                postings, ["symbol"], order, self.settings.max_terms + 1, "rank"
            ).drop("rank")
        with_space_count = postings.withColumn(
            "gaps", expr("length(term) - length(replace(term, ' '))")
        )
        return top_n_per_group(
            with_space_count, ["symbol", "gaps"], order, self.settings.max_terms, "rank"
        ).drop("gaps", "rank")


def top_vocabulary(matrices: SymbolMatrices) -> DataFrame:
    """Return each symbol's vocabulary with its ``idf``, ranked by total count and then by term."""

    def rank_terms(matrix: SymbolMatrix) -> Mapping[str, ArrayLike]:
        totals = matrix.counts.sum(axis=0)
        return {
            "term": matrix.terms,
            "term_rank": np.argsort(np.argsort(-totals, kind="stable")).astype(np.int32)
            + 1,
            "total_count": totals,
            "day_count": np.count_nonzero(matrix.counts, axis=0),
            "idf": matrix.idf,
        }

    return matrices.describe(
        rank_terms,
        "term string, term_rank int, total_count bigint, day_count bigint, idf double",
    )


def tfidf(matrices: SymbolMatrices) -> DataFrame:
    """Compute one TF-IDF ``weight`` per symbol, news day and vocabulary term that occurs on that day."""

    def extract_nonzero_weights(matrix: SymbolMatrix) -> Mapping[str, ArrayLike]:
        day_idx, term_idx = np.nonzero(matrix.counts)
        weight = matrix.weights[day_idx, term_idx]
        return {
            "news_date": matrix.news_dates[day_idx],
            "term": matrix.terms.take(term_idx),
            "weight": weight,
        }

    return matrices.describe(
        extract_nonzero_weights, "news_date date, term string, weight double"
    )


def apply_vocabulary(documents: Documents, vocabulary: DataFrame) -> DataFrame:
    """Compute TF-IDF weights for other news days from a fitted ``top_vocabulary``, ignoring out-of-vocabulary terms."""
    vocab_counts = term_counts(documents).join(
        vocabulary.select("symbol", "term", "idf"), ["symbol", "term"]
    )
    weight = col("term_count") * col("idf")
    # Each window partition is bounded by the vocabulary size.
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*NEWS_DAY_KEY)))
    return vocab_counts.select(
        *NEWS_DAY_KEY, "term", (weight / l2_norm).alias("weight")
    )
