"""A substring join ("text contains phrase") that avoids a cross join of texts and phrases."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from marketsignals.operators.rows import union_all
from marketsignals.sources.scratch import materialize

MAX_AUTOMATON_PHRASES = 500_000
MAX_AUTOMATON_BYTES = 8 << 20

# Hash partitioning gives uneven shard sizes, so leave headroom below the limits.
_SHARD_FILL_RATIO = 0.8


def find_phrases(
    df: DataFrame,
    text_cols: Sequence[str],
    phrases: DataFrame,
    max_automaton_phrases: int = MAX_AUTOMATON_PHRASES,
) -> DataFrame:
    """Join each row to every non-empty ``phrases.phrase`` that is a literal substring of one of its ``text_cols``.

    The result has the remaining columns of ``df`` plus ``phrase``. The phrases are broadcast as an Aho-Corasick
    automaton, so no text data is shuffled. A phrase list over the size limits is hash-partitioned into shards that
    fit. The texts are then materialized and scanned once per shard, destroying each broadcast before the next.
    """
    phrases = phrases.select("phrase").filter(col("phrase") != "").distinct()
    num_phrases, total_bytes = phrases.agg(
        count("*"), F.sum(octet_length("phrase"))
    ).first()
    if num_phrases == 0:
        return df.drop(*text_cols).withColumn("phrase", lit("")).limit(0)
    load_factor = max(
        num_phrases / max_automaton_phrases, total_bytes / MAX_AUTOMATON_BYTES
    )
    if load_factor <= 1:
        return _scan_texts(df, list(text_cols), _broadcast_automaton(phrases))

    num_shards = ceil(load_factor / _SHARD_FILL_RATIO)
    shard_matches = []
    phrases = materialize(
        phrases.withColumn("shard", pmod(xxhash64("phrase"), lit(num_shards))),
        "phrases",
    )
    df = materialize(df, "texts")
    for shard in sorted(phrases.agg(collect_set("shard")).first()[0]):
        automaton_broadcast = _broadcast_automaton(
            phrases.filter(col("shard") == shard)
        )
        shard_matches.append(
            materialize(
                _scan_texts(df, list(text_cols), automaton_broadcast), "found-phrases"
            )
        )
        automaton_broadcast.destroy()
    return union_all(shard_matches)


def _broadcast_automaton(phrases: DataFrame) -> Broadcast:
    automaton = ahocorasick.Automaton()
    for phrase in phrases.toArrow()["phrase"].to_pylist():
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    return phrases.sparkSession.sparkContext.broadcast(automaton)


def _scan_texts(
    df: DataFrame, text_cols: list[str], automaton_broadcast: Broadcast
) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        iter_matches = automaton_broadcast.value.iter
        for batch in batches:
            row_indices, matched_phrases = [], []
            for row_index, texts in enumerate(
                zip(*(batch[name].to_pylist() for name in text_cols), strict=True)
            ):
                row_matches = {
                    phrase for text in texts if text for _, phrase in iter_matches(text)
                }
                row_indices += [row_index] * len(row_matches)
                matched_phrases += sorted(row_matches)
            matched_rows = batch.drop_columns(text_cols).take(
                pa.array(row_indices, pa.int32())
            )
            yield matched_rows.append_column(
                "phrase", pa.array(matched_phrases, pa.string())
            )

    return df.mapInArrow(
        scan_batches,
        df.drop(*text_cols).withColumn("phrase", lit(None).cast("string")).schema,
    )
