"""Build document shingle sets and count unshared shingles to prune near-duplicate candidates."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    run_starts,
    mix_hash,
    positions_within_rows,
    to_lists,
)
from marketsignals.llm.texts import hash_words, plain_words, row_slices

SHINGLES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 64

_MULTIPLE_OWNERS = 0


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text in a batch, with each set's size and identifying digest."""

    hashes: np.ndarray
    sizes: np.ndarray
    digests: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the ``width``-word shingles of each text. A shorter text has one shingle, or none if it has no words."""
    words = plain_words(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_starts = lengths_to_offsets(words.lengths + width - 1)
    padded = np.zeros(padded_starts[-1] + width, np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * (width - 1)] = hash_words(
        words.distinct
    )[words.codes]
    factors = mix_hash(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    window_sums = sum(
        padded[shift : len(padded) - width + shift] * factor
        for shift, factor in enumerate(factors)
    )

    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    hashes = mix_hash(
        window_sums[
            np.repeat(padded_starts[:-1], counts) + positions_within_rows(counts)
        ]
    ).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    hashes = hashes[is_first]
    offsets = lengths_to_offsets(is_first)[offsets]
    return ShingleSets(
        hashes, np.diff(offsets), np.diff(lengths_to_offsets(hashes)[offsets])
    )


def describe_sets(
    docs: DataFrame, width: int, with_shingles: bool = False
) -> DataFrame:
    """Summarise the shingle set of each row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the set's digest as ``node``, its ``size`` and, if ``with_shingles`` is set, its ``shingles``.
    """

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            sets = shingle_sets(rows["text"], width)
            summary = pa.record_batch(
                {"doc_id": rows["doc_id"], "node": sets.digests, "size": sets.sizes}
            )
            yield (
                summary.append_column("shingles", to_lists(sets.hashes, sets.sizes))
                if with_shingles
                else summary
            )

    return docs.mapInArrow(
        describe_batches,
        "doc_id long, node long, size long" + ", shingles array<long>" * with_shingles,
    )


def _find_unique_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes and the set that owns each, or ``_MULTIPLE_OWNERS`` if it is shared."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    starts = run_starts(hashes)
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    return hashes[starts], np.where(
        min_owners == max_owners, min_owners, _MULTIPLE_OWNERS
    )


def count_private_shingles(
    docs: DataFrame, width: int, sample_fraction: float, n_shingles: int
) -> DataFrame:
    """Return ``private``, a lower bound on the number of shingles unique to each distinct set (``node``).

    Shingles that hash into ``sample_fraction`` of the range are counted exactly and the rest are assumed shared, so
    only that fraction of the corpus's ``n_shingles`` is shuffled. Shingles are deduplicated within each slice of
    texts and shuffled as arrays, one per slice and hash bucket.
    """
    n_buckets = max(
        MIN_BUCKETS, round(n_shingles * sample_fraction / SHINGLES_PER_BUCKET)
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            sets = shingle_sets(rows["text"], width)
            sampled = (sets.hashes & 0xFFFF) < sample_fraction * 0x10000
            hashes, owners = _find_unique_owners(
                sets.hashes[sampled], np.repeat(sets.digests, sets.sizes)[sampled]
            )
            bucket = (hashes >> 32) * n_buckets >> 32
            starts = run_starts(bucket)
            lengths = np.diff(starts, append=len(hashes))
            yield pa.record_batch(
                {
                    "bucket": bucket[starts],
                    "hashes": to_lists(hashes, lengths),
                    "holders": to_lists(owners, lengths),
                }
            )

    def count_private(group: pa.Table) -> pa.Table:
        _, owners = _find_unique_owners(
            from_lists(group["hashes"])[0], from_lists(group["holders"])[0]
        )
        nodes, private_counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table({"node": nodes, "private": private_counts})

    buckets_df = docs.select("text").mapInArrow(
        bucket_shingles, "bucket long, hashes array<long>, holders array<long>"
    )
    counts_df = buckets_df.groupBy("bucket").applyInArrow(
        count_private, "node long, private long"
    )
    return counts_df.groupBy("node").agg(F.sum("private").alias("private"))
