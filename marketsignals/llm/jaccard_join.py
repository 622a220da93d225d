"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets collapse into one node. Sets with too many unshared shingles to match any other
are pruned. The rest are partitioned into shards of an inverted index, with likely matches co-located. Each set is
queried against its own shard, then routed to the other shards that could still contain a match. Routing uses the
prefix filter (Xiao, Wang, Lin and Yu, WWW 2008) and has no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketsignals.llm.components import (
    MATCH_SCHEMA,
    summarize_duplicate_classes,
    connected_components,
)
from marketsignals.llm.divide_skip import match_sets
from marketsignals.llm.shingles import count_private_shingles, describe_sets
from marketsignals.llm.texts import select_id_and_text
from marketsignals.llm.tiles import search_tiles
from marketsignals.operators.skew import (
    join_lookup,
    repartition_small_input,
    with_group_aggregates,
)
from marketsignals.sources.scratch import materialize

# The prefilter samples this multiple of the maximum fraction of unshared shingles allowed in a set.
_SCREEN_MARGIN = 1.75
_SET_COLUMNS = ("shard", "node", "size", "copies", "rarity", "component", "shingles")


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity and sharding settings for the Jaccard self-join.

    Attributes:
        width: Number of words per shingle.
        percent: Similarity threshold. Documents are linked if 100 * intersection >= ``percent`` * union.
        count_links: Also return ``n_links``. This is quadratic in the size of a near-duplicate group, and is
            distributed across the cluster. If disabled, sets that are already connected are not compared.
        shard_size: Number of shingles a task indexes at once. Does not affect the result.
    """

    width: int = 5
    percent: int = 80
    count_links: bool = False
    shard_size: int = 200_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent within 1 to 100")

    def slack(self) -> Column:
        """Return the maximum number of a set's shingles that a matching set may lack, given its ``size``."""
        return expr(f"size * {100 - self.percent} DIV 100")

    def slack_to_larger(self) -> Column:
        """Return the tighter ``slack`` bound for a matching set of equal or larger size."""
        return expr(f"size * {100 - self.percent} DIV {100 + self.percent}")


def _build_candidate_sets(
    docs: DataFrame, classes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the shingles of each distinct set that passes the prefilter."""
    fraction = min(1.0, _SCREEN_MARGIN * (100 - settings.percent) / 100)
    unshared = count_private_shingles(
        docs, settings.width, fraction, classes.agg(F.sum("size")).first()[0] or 0
    )
    filtered = classes.join(unshared, "node", "left").filter(
        coalesce("private", lit(0)) <= settings.slack()
    )
    candidates = materialize(
        filtered.select("node", col("first").alias("doc_id"), "copies"), "screened-sets"
    )
    candidate_docs = join_lookup(
        docs, candidates.select("doc_id"), ["doc_id"], "left_semi", salt_by=["text"]
    )
    sets = (
        describe_sets(candidate_docs, settings.width, with_shingles=True)
        .drop("doc_id")
        .dropDuplicates(["node"])
    )
    return materialize(sets.join(candidates.drop("doc_id"), "node"), "candidate-sets")


def _build_prefixes(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each set's prefix: enough of its rarest shared shingles that matching sets always have one in common.

    That common shingle is also flagged ``early`` in the smaller set. ``rarity`` is low for a set that is
    representative of its neighbours, such as the original of many near-duplicates.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shared = materialize(
        postings.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    shared_postings = join_lookup(postings, shared, ["shingle"], salt_by=["node"])
    ranked = shared_postings.groupBy("node", "size").agg(
        sort_array(collect_list(struct("count", "shingle"))).alias("ranked"),
        F.sum(1 / col("count")).alias("weight"),
    )
    n_unshared = col("size") - size("ranked")
    entries = ranked.filter(n_unshared <= settings.slack()).select(
        "node",
        F.round((n_unshared + col("weight")) / col("size"), 9).alias("rarity"),
        (settings.slack_to_larger() - n_unshared).alias("last_early"),
        posexplode(
            F.slice(
                "ranked.shingle", 1, (settings.slack() - n_unshared + 1).cast("int")
            )
        ),
    )
    return materialize(
        entries.selectExpr(
            "node", "rarity", "col AS shingle", "pos <= last_early AS early"
        ),
        "prefixes",
    )


def _assign_shards(sets: DataFrame, prefixes: DataFrame, shard_size: int) -> DataFrame:
    """Assign each set a ``shard`` and a ``leader``, the lowest-rarity set that shares a prefix shingle with it.

    Sets with the same leader are co-located in one shard, or salted across several if the group is too large.
    """
    min_by_rarity = F.min(struct("rarity", "node")).alias("best")
    leader_candidates = with_group_aggregates(
        prefixes, ["shingle"], min_by_rarity, salt_by=["node"]
    )
    members = leader_candidates.groupBy("node", "rarity").agg(
        F.min("best")["node"].alias("leader")
    )
    members = materialize(
        members.join(sets.select("node", "size"), "node"), "followers"
    )
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    n_shards = max(
        sets.sparkSession.sparkContext.defaultParallelism,
        4 * total_shingles // shard_size,
    )
    n_salts = ceil(2 * F.sum("size") / shard_size).alias("parts")
    grouped = with_group_aggregates(members, ["leader"], n_salts, salt_by=["node"])
    shard = pmod(xxhash64("leader", pmod("node", col("parts"))), lit(n_shards))
    return materialize(
        sets.join(
            grouped.select("node", "rarity", "leader", shard.alias("shard")), "node"
        ),
        "shards",
    )


def _build_shard_routes(
    prefixes: DataFrame, sharded: DataFrame, count_links: bool
) -> DataFrame:
    """Return the additional shards that each set (``node``) must be queried against.

    If only connectivity is needed, a posting list adds no routes for the sets in its main component: any link to
    another component through that list is found when the set at the other end is routed.
    """
    entries = materialize(
        prefixes.join(sharded.select("node", "shard", "component"), "node"),
        "prefix-entries",
    )
    shard_lookup = entries.groupBy("shingle", col("shard").alias("target")).agg(
        F.max("early").alias("any_early")
    )
    if not count_links:
        main = F.min(struct("rarity", "component"))["component"].alias("main")
        entries = with_group_aggregates(
            entries, ["shingle"], main, salt_by=["node"]
        ).filter("component != main")
        entries = materialize(entries, "open-entries")
    routes = join_lookup(
        entries, materialize(shard_lookup, "directory"), ["shingle"], salt_by=["node"]
    )
    return routes.filter("shard != target AND (early OR any_early)").select(
        "node", col("target").alias("shard")
    )


def _build_shard_queries(sharded: DataFrame, routes: DataFrame) -> DataFrame:
    return (
        materialize(routes.distinct(), "routes")
        .join(sharded.drop("shard"), "node")
        .select(*_SET_COLUMNS)
    )


def _search(
    sharded: DataFrame, queries: DataFrame, settings: JaccardSettings
) -> DataFrame:
    match_fn = partial(
        match_sets, percent=settings.percent, count_links=settings.count_links
    )
    matches = search_tiles(
        sharded.select(*_SET_COLUMNS),
        queries,
        match_fn,
        MATCH_SCHEMA,
        settings.shard_size,
    )
    return materialize(matches, "set-matches")


def _find_matches(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return edges that preserve the similarity graph's connected components, with link counts if requested."""
    prefixes = _build_prefixes(sets, settings)
    sharded = _assign_shards(sets, prefixes, settings.shard_size).withColumn(
        "component", col("node")
    )
    queries = sharded.select(*_SET_COLUMNS)
    if not settings.count_links:
        # Query each leader against all its group's shards, so large groups are connected before the cross-shard pass.
        leader_routes = sharded.select(col("leader").alias("node"), "shard").subtract(
            sharded.select("node", "shard")
        )
        queries = queries.unionByName(_build_shard_queries(sharded, leader_routes))
    local_matches = _search(sharded, queries, settings)
    sharded = sharded.drop("component").join(
        connected_components(local_matches), "node", "left"
    )
    sharded = sharded.withColumn("component", coalesce("component", "node"))
    return local_matches.union(
        _search(
            sharded,
            _build_shard_queries(
                sharded, _build_shard_routes(prefixes, sharded, settings.count_links)
            ),
            settings,
        )
    )


def group_jaccard_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Group the exact and near-duplicates in ``docs(doc_id, text)``; other columns are ignored.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the row's connected
    component) and, if requested, ``n_links`` (the number of other rows linked directly, including exact duplicates).

    Texts are tokenized on ASCII whitespace, with A-Z lowercased, and are never truncated. A text shorter than the
    shingle width forms one shingle. A null or blank text has no shingles and is never linked. A row with a null id
    is never linked and has a null component. Repeated rows count as duplicates of each other, and rows that share
    only an id are matched on their own texts. The threshold is inclusive. Shingles and sets are compared by
    64-bit hashes. Empty input gives an empty result.
    """
    docs = repartition_small_input(select_id_and_text(docs))
    rows = materialize(describe_sets(docs, settings.width), "set-digests")
    is_valid = col("doc_id").isNotNull() & (col("size") > 0)
    classes = rows.filter(is_valid).groupBy("node", "size")
    classes = materialize(
        classes.agg(F.min("doc_id").alias("first"), count("*").alias("copies")),
        "set-classes",
    )
    summaries = summarize_duplicate_classes(
        classes, _find_matches(_build_candidate_sets(docs, classes, settings), settings)
    )
    joined = join_lookup(rows, summaries, ["node", "size"], "left", salt_by=["doc_id"])
    result = joined.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce(when(is_valid, col("first")), "doc_id").alias("component_id"),
        coalesce(when(is_valid, col("n_links")), lit(0)).alias("n_links"),
    )
    return result if settings.count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the lowest-id document of each group from ``group_jaccard_duplicates``, with all its columns.

    If several rows share a retained id, the one with the lowest content hash is kept. All null-id rows are kept.
    """
    ids = (
        group_jaccard_duplicates(docs, settings)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    ids = ids.agg(
        bool_or(col("doc_id") == col("component_id")).alias("kept"),
        count("*").alias("rows"),
    )
    dup_ids = materialize(ids.filter("NOT kept OR rows > 1"), "copy-ids")
    rows = docs.select("doc_id", struct("*").alias("row"))
    rows = rows.withColumn("content", xxhash64(col("row").cast("string")))
    unique = join_lookup(
        rows, dup_ids.select("doc_id"), ["doc_id"], "left_anti", salt_by=["content"]
    ).select("row.*")
    repeated_ids = dup_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique
    repeated = join_lookup(
        rows, repeated_ids, ["doc_id"], "left_semi", salt_by=["content"]
    )
    return unique.union(
        repeated.groupBy("doc_id")
        .agg(min_by("row", "content").alias("row"))
        .select("row.*")
    )
