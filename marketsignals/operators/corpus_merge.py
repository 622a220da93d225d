"""Incrementally merge late and out-of-order feed rows so that the corpus matches a full rebuild.

The corpus alone is not enough state: a late row can replace the existing row for a URL, which
restores a row previously dropped as a title duplicate of the replaced one. The state therefore holds
the first complete row for every URL, whether or not it is in the corpus. ``since_batch`` is the batch
that added the row to the corpus, or null while the row is excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from marketsignals.operators.corpus import (
    LINK_KEYS,
    STORY_KEYS,
    dedup_by_title_time,
    dedup_by_url,
    drop_incomplete,
    flag_topics,
    is_on_topic,
    topic_flag_names,
)
from marketsignals.operators.feeds import INGEST_ORDER
from marketsignals.settings import STUDY_PERIOD, Period
from marketsignals.sources.scratch import materialize

LINK_STATE_SCHEMA = (
    "symbol string, url string, source string, ingest_seq bigint, published_at timestamp_ntz, title string, "
    f"summary string, {', '.join(f'{flag} int' for flag in topic_flag_names().values())}, since_batch int, raw_url string"
)


def select_corpus_rows(link_state: DataFrame) -> DataFrame:
    """Return the link state rows that are in the corpus."""
    return link_state.filter(col("since_batch").isNotNull()).drop("raw_url")


def compute_link_upserts(
    link_state: DataFrame,
    batch: DataFrame,
    keywords: DataFrame,
    batch_no: int,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Return the link state rows to upsert for a batch of standardized feed rows.

    Only titles affected by the batch are re-evaluated. The state is filtered with semi joins first,
    so a small batch does not shuffle it. ``link_state`` only needs to contain the batch's symbols.
    """
    flagged = flag_topics(dedup_by_url(drop_incomplete(batch)), keywords).drop(
        "text_for_nlp"
    )
    incoming = materialize(flagged, "arrived-links").withColumn("is_new", lit(True))
    existing = link_state.join(incoming, list(LINK_KEYS), "left_semi")
    affected_keys = materialize(
        incoming.select(*STORY_KEYS).union(existing.select(*STORY_KEYS)).distinct(),
        "touched-stories",
    )
    candidates = link_state.join(
        affected_keys, list(STORY_KEYS), "left_semi"
    ).unionByName(incoming, allowMissingColumns=True)
    # A redelivered row ties with its stored copy on ingest order; prefer the stored copy.
    deduped = dedup_by_url(candidates, [*INGEST_ORDER, "is_new"])

    is_eligible = period.contains("published_at") & is_on_topic()
    members = (
        dedup_by_title_time(deduped)
        .filter(is_eligible)
        .select(*LINK_KEYS, lit(True).alias("is_member"))
    )
    since_batch = when(col("is_member"), coalesce("since_batch", lit(batch_no)))
    return (
        deduped.join(members, list(LINK_KEYS), "left")
        .filter(col("is_new") | ~since_batch.eqNullSafe(col("since_batch")))
        .withColumn("since_batch", since_batch)
        .select(*link_state.columns)
    )
