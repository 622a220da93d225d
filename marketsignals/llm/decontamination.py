"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Documents and items are split into sliding token windows, in both literal and template form, and joined on the window
hash. Matches with the same offset between item and document form an alignment. An alignment counts only if its
placeholders are bound consistently: each value in the item must map to a single value in the document.

Only DataFrame functions are used, and document windows are prefiltered so that only candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    bool_or,
    broadcast,
    col,
    collect_set,
    explode_outer,
    expr,
    flatten,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from marketsignals.llm.templates import (
    NAME,
    NUMBER,
    PRONOUN,
    UNIT,
    literal_form,
    template_form,
    extract_tokens,
)
from marketsignals.llm.texts import sanitize_text
from marketsignals.operators.skew import join_lookup, repartition_small_input
from marketsignals.sources.scratch import materialize

# Maximum number of 64-bit words in the bitmap filter of benchmark windows, regardless of benchmark size.
FILTER_WORDS = 1 << 20

_PLACEHOLDERS_SQL = f"('{NUMBER}', '{NAME}', '{UNIT}')"


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        min_fixed_tokens: Minimum number of non-placeholder tokens in a window. Windows with fewer are too generic and
            are skipped, so items shorter than this never match.
        min_tokens: A document contains an item if consistent windows cover at least this many of the item's tokens.
        min_coverage: Fraction of an item's tokens that also counts as a match, so short items can be detected.
    """

    window: int = 8
    min_fixed_tokens: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.8


def _row_key() -> Column:
    """Build a row key from the id and text hash, so null and duplicate ids need no special handling."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def _tokenize(rows: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Split ``text`` into ``tokens`` and add their ``literal`` and ``template`` forms."""
    tokenized = rows.select(
        *passthrough_cols, extract_tokens(sanitize_text("text")).alias("tokens")
    )
    spaced = tokenized.withColumn("spaced", array_join("tokens", " "))
    forms = {
        "literal": literal_form(col("spaced")),
        "template": template_form(col("spaced")),
    }
    return spaced.withColumns(forms).drop("spaced")


def _windows(tokenized: DataFrame, widths: Column) -> DataFrame:
    """Explode into one row per form, width and ``start``, with the window hash in ``window``.

    ``explode_outer`` stops Spark from adding a non-empty filter on each array, which would tokenise the text again.
    """
    starts = "IF(size(tokens) >= width, sequence(1, size(tokens) - width + 1), NULL)"
    return (
        tokenized.withColumn("form", explode_outer(array("literal", "template")))
        .withColumn("width", explode_outer(widths))
        .withColumn("start", explode_outer(expr(starts)))
        .withColumn("window", xxhash64(F.slice("form", "start", "width")))
    )


def _build_item_windows(items: DataFrame, settings: ContaminationSettings) -> DataFrame:
    """Return the item windows that have enough fixed tokens, with the ``kinds`` and ``values`` of their tokens."""
    windows = _windows(
        _tokenize(items, "item"), array(least(size("tokens"), lit(settings.window)))
    )
    n_fixed_tokens = expr(
        f"size(filter(slice(form, start, width), token -> token NOT IN {_PLACEHOLDERS_SQL} AND token != '{PRONOUN}'))"
    )
    informative_windows = windows.filter(
        n_fixed_tokens >= settings.min_fixed_tokens
    ).selectExpr(
        "window",
        "item",
        "size(tokens) AS item_tokens",
        "start AS item_start",
        "slice(template, start, width) AS kinds",
        "slice(literal, start, width) AS values",
    )
    return materialize(informative_windows.distinct(), "item-windows")


def _match_windows(
    docs: DataFrame, item_windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Join document windows to item windows. A fixed-size bitmap filters out most non-matches before the shuffle."""
    word = expr(f"pmod(window >> 6, {FILTER_WORDS})")
    bit = expr("shiftleft(1L, int(window & 63))")
    bitmap = item_windows.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    windows = _windows(_tokenize(docs, _row_key().alias("row")), lit(list(widths)))
    windows = windows.select(
        "row", "window", "start", F.slice("literal", "start", "width").alias("found")
    )
    candidates = windows.join(
        broadcast(bitmap), (word == col("word")) & (bit.bitwiseAND(col("bits")) != 0)
    )
    candidates = materialize(candidates.select(*windows.columns), "likely-windows")
    return join_lookup(candidates, item_windows, ["window"], salt_by=["row", "start"])


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Group matches by document, item and offset, collecting covered positions and checking placeholder bindings."""
    bindings = f"filter(arrays_zip(kinds, values, found), token -> token.kinds IN {_PLACEHOLDERS_SQL})"
    aligned = matches.groupBy(
        "row", "item", "item_tokens", expr("start - item_start")
    ).agg(
        expr(
            "array_distinct(flatten(collect_set(sequence(item_start, item_start + size(kinds) - 1)))) AS places"
        ),
        expr(f"array_distinct(flatten(collect_set({bindings}))) AS bindings"),
    )
    name_bindings = f"filter(bindings, slot -> slot.kinds = '{NAME}')"
    one_binding_per_value = "size(array_distinct(arrays_zip(bindings.kinds, bindings.values))) = size(bindings)"
    names_are_distinct = (
        f"size(array_distinct({name_bindings}.found)) = size({name_bindings})"
    )
    return aligned.selectExpr(
        "row",
        "item",
        "item_tokens",
        "places",
        f"{one_binding_per_value} AND {names_are_distinct} AS is_consistent",
        "exists(bindings, slot -> slot.values != slot.found) AS is_changed",
    )


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return the ``matches`` for each contaminated ``row``. Items are deduplicated by text before searching."""
    items = benchmark.select("item_id", "text", xxhash64("text").alias("item"))
    item_windows = _build_item_windows(
        items.select("item", "text").distinct(), settings
    )
    widths = item_windows.agg(collect_set(size("kinds"))).first()[0] or [
        settings.window
    ]
    alignments = _aggregate_alignments(
        _match_windows(
            repartition_small_input(docs.select("doc_id", "text")),
            item_windows,
            sorted(widths),
        )
    )
    matches = (
        alignments.filter("is_consistent")
        .groupBy("row", "item", "item_tokens")
        .agg(
            size(array_distinct(flatten(collect_set("places")))).alias(
                "matched_tokens"
            ),
            bool_or("is_changed").alias("reparameterised"),
        )
        .withColumn("coverage", col("matched_tokens") / col("item_tokens"))
        .filter(
            (col("matched_tokens") >= settings.min_tokens)
            | (col("coverage") >= settings.min_coverage)
        )
    )
    matches = join_lookup(
        matches,
        items.groupBy("item").agg(F.min("item_id").alias("item_id")),
        ["item"],
        salt_by=["row"],
    )
    match = struct("item_id", "matched_tokens", "coverage", "reparameterised")
    return materialize(
        matches.groupBy("row").agg(sort_array(collect_set(match)).alias("matches")),
        "leaks",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Search the full text of each row in ``docs(doc_id, text)`` for the items in ``benchmark(item_id, text)``.

    Returns one row per input row: ``doc_id``, ``contaminated``, the matched ``item_ids``, and ``matches`` with each
    item's ``matched_tokens``, ``coverage`` and ``reparameterised`` flag. Matching ignores case, punctuation and
    whitespace. Items with identical text are reported under their lowest id. Null and empty texts on either side never
    match, and an empty benchmark produces no matches. Rows with null or duplicate ids are evaluated on their own text.
    Other columns are ignored.
    """
    row_keys = docs.select(_row_key().alias("row"))
    joined = join_lookup(
        row_keys,
        _find_contaminated_rows(docs, benchmark, settings),
        ["row"],
        "left",
        salt_by=["row"],
    )
    return joined.selectExpr(
        "row.doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches.item_id, array()) AS item_ids",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    keyed_docs = docs.select(_row_key().alias("row"), struct("*").alias("whole"))
    contaminated_keys = _find_contaminated_rows(docs, benchmark, settings).select("row")
    return join_lookup(
        keyed_docs, contaminated_keys, ["row"], "left_anti", salt_by=["row"]
    ).select("whole.*")
