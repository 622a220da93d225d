"""A merge-on-read Parquet table with idempotent batch upserts, for restartable jobs.

Each batch writes only its changed rows to a new folder. Spark's ``_SUCCESS`` file is the commit
marker: readers ignore folders without one, so they always see the last committed state. Folder
names record the applied batches, which makes replaying a batch a no-op. Only one writer at a time
is supported, and nothing is ever deleted. Each folder is partitioned by a hash of the first key
column, so a batch reads and compacts only the affected buckets.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from marketsignals.sources.folders import Folder
from marketsignals.sources.tables import empty_table

_BATCH_NAME_PATTERN = r"[\w.-]+"
_FOLDER_NAME_PATTERN = re.compile(
    rf"\d+-(?P<kind>full|changes)-(?P<batch>{_BATCH_NAME_PATTERN})-[0-9a-f]{{8}}"
)
_BUCKET_FOLDER_PREFIX = "bucket="
_LAYOUT_FILE = "_layout.json"


class _Commit(NamedTuple):
    path: str
    batch: str
    is_full: bool
    buckets: frozenset[int]


class KeyedTable:
    """A table in which each batch replaces all existing rows with matching ``keys``, which must be non-null.

    A bucket with more than ``max_changes`` delta commits is compacted into a full snapshot to keep reads fast. The
    first batch fixes the number of ``buckets``, which defaults to ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
        buckets: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._max_changes = max_changes
        self._first_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._committed: dict[str, _Commit] = {}

    def applied_batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return list(dict.fromkeys(commit.batch for commit in self._commits()))

    def has_applied(self, batch_id: str | int) -> bool:
        return str(batch_id) in self.applied_batches()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the last committed state. If ``near`` is given, prune buckets by its values of the first key column."""
        if near is None or not self._commits():
            return self._read(range(self._buckets()))
        return self._read(
            near.agg(collect_set(self._bucket(self._buckets()))).first()[0]
        )

    def upsert(self, batch_id: str | int, df: DataFrame) -> None:
        """Upsert ``df`` as batch ``batch_id``. Do nothing if that batch is already committed."""
        if not re.fullmatch(_BATCH_NAME_PATTERN, str(batch_id)):
            raise ValueError(
                f"a batch name may hold letters, digits, '_', '.' and '-', got {batch_id!r}"
            )
        if self.has_applied(batch_id):
            return
        if not self._commits():
            self._folder.write_json(_LAYOUT_FILE, {"buckets": self._first_buckets})
        self._commit("changes" if self._commits() else "full", batch_id, df)
        commit_counts = Counter(
            bucket
            for commit in self._live_commits(range(self._buckets()))
            for bucket in commit.buckets
        )
        if buckets_to_compact := [
            bucket
            for bucket, count in commit_counts.items()
            if count > self._max_changes + 1
        ]:
            self._commit("full", batch_id, self._read(buckets_to_compact))

    def _buckets(self) -> int:
        """Return the bucket count. A single-bucket table is unpartitioned and needs no layout file."""
        return (self._folder.read_json(_LAYOUT_FILE) or {"buckets": 1})["buckets"]

    def _bucket(self, buckets: int) -> Column:
        key_field = StructType.fromDDL(self._schema)[self._keys[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(buckets)
        )

    def _read(self, buckets: Collection[int]) -> DataFrame:
        """Read ``buckets``, taking each key's rows from the latest commit that contains the key."""
        commit_dfs = []
        is_partitioned = self._buckets() > 1
        for commit in self._live_commits(buckets):
            paths = [
                f"{commit.path}/{_BUCKET_FOLDER_PREFIX}{bucket}"
                for bucket in sorted(commit.buckets)
            ]
            commit_dfs.append(
                self._spark.read.schema(self._schema).parquet(
                    *paths if is_partitioned else [commit.path]
                )
            )
        if len(commit_dfs) < 2:
            return (
                commit_dfs[0] if commit_dfs else empty_table(self._spark, self._schema)
            )
        versioned_dfs = [
            df.withColumn("_layer", lit(version))
            for version, df in enumerate(commit_dfs)
        ]
        latest_versions_df = (
            reduce(DataFrame.union, versioned_dfs[1:])
            .groupBy(*self._keys)
            .agg(F.max("_layer").alias("_newest"))
        )
        older_df = reduce(DataFrame.union, versioned_dfs[:-1]).join(
            latest_versions_df, self._keys, "left"
        )
        return (
            older_df.filter("_layer = coalesce(_newest, 0)")
            .select(*commit_dfs[-1].columns)
            .union(commit_dfs[-1])
        )

    def _commit(self, commit_type: str, batch_id: str | int, df: DataFrame) -> None:
        schema = StructType.fromDDL(self._schema)
        typed_df = df.selectExpr(
            *(
                f"{field.name}::{field.dataType.simpleString()} AS {field.name}"
                for field in schema
            )
        )
        writer = typed_df.write
        if (num_buckets := self._buckets()) > 1:
            bucketed_df = typed_df.withColumn("bucket", self._bucket(num_buckets))
            writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self._folder.path}/{len(self._commits()):08d}-{commit_type}-{batch_id}-{uuid4().hex[:8]}"
        )

    def _commits(self) -> list[_Commit]:
        for name in set(self._folder.names()) - set(self._committed):
            path = f"{self._folder.path}/{name}"
            match = _FOLDER_NAME_PATTERN.fullmatch(name)
            if match and "_SUCCESS" in (entries := Folder(self._spark, path).names()):
                buckets = {
                    int(entry[len(_BUCKET_FOLDER_PREFIX) :])
                    for entry in entries
                    if entry.startswith(_BUCKET_FOLDER_PREFIX)
                }
                buckets |= {0 for entry in entries if entry.startswith("part-")}
                self._committed[name] = _Commit(
                    path, match["batch"], match["kind"] == "full", frozenset(buckets)
                )
        return [self._committed[name] for name in sorted(self._committed)]

    def _live_commits(self, buckets: Collection[int]) -> list[_Commit]:
        """Return each bucket's latest full snapshot and subsequent delta commits, oldest first.

        Each commit lists only the requested buckets that a later snapshot has not superseded.
        """
        live_commits, pending_buckets = [], set(buckets)
        for commit in reversed(self._commits()):
            if live_buckets := commit.buckets & pending_buckets:
                live_commits.append(commit._replace(buckets=live_buckets))
                pending_buckets -= live_buckets if commit.is_full else set()
        return live_commits[::-1]
