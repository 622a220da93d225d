"""Load, audit and revise daily bars, and refresh their features incrementally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketsignals.jobs.reporting import JobResult, finish_job
from marketsignals.operators.bars import (
    BAR_KEYS,
    PRICE_FEATURE_COLUMNS,
    PRICE_FEATURES,
    audit_bars,
    compute_bar_upserts,
    find_invalid_bars,
    get_first_changed_dates,
    is_valid_revision,
    compute_price_features,
    recompute_stale_features,
    select_bars,
)
from marketsignals.settings import STUDY_PERIOD, Period
from marketsignals.sources.keyed_table import KeyedTable
from marketsignals.sources.price_files import scan_price_files
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import SCHEMAS, write_table

FEATURE_SCHEMA = (
    f"{SCHEMAS['price_bars']}, {', '.join(f'{name} double' for name in PRICE_FEATURES)}"
)

_INITIAL = "initial"


def load_price_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    period: Period = STUDY_PERIOD,
    symbols: Sequence[str] | None = None,
) -> JobResult:
    """Load downloaded price files into a typed table with one row per bar, overwriting the previous load.

    The input is materialized first, so an unparseable date leaves the previous load intact. If ``symbols``
    contains exactly one symbol, it is the default for files without a symbol column.
    """
    default_symbol = symbols[0] if symbols and len(symbols) == 1 else None
    bars = materialize(
        select_bars(
            scan_price_files(spark, input_path, default_symbol), period, symbols
        ),
        "bars",
    )
    return finish_job(output, write_table(bars, output), {"rows": bars.count()})


def quarantine_invalid_bars(bars: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine incomplete or invalid bars with their failure reasons, and return the per-symbol audit."""
    write_table(find_invalid_bars(bars), quarantine_path)
    return audit_bars(bars)


class PriceStore:
    """Keyed tables for price bars (updated by later downloads), rejected revisions and price features."""

    def __init__(
        self, spark: SparkSession, path: str, period: Period = STUDY_PERIOD
    ) -> None:
        provenance_schema = (
            "revision_id bigint, fetched_at timestamp_ntz, outcome string"
        )
        self.bars = KeyedTable(
            spark,
            f"{path}/bars",
            f"{SCHEMAS['price_bars']}, {provenance_schema}",
            BAR_KEYS,
        )
        self.rejected = KeyedTable(
            spark,
            f"{path}/rejected",
            SCHEMAS["bar_revisions"],
            ["revision_id"],
            buckets=1,
        )
        self.features = KeyedTable(
            spark, f"{path}/features", f"{FEATURE_SCHEMA}, revision_id bigint", BAR_KEYS
        )
        self._period = period

    def initialize(self, bars: DataFrame) -> None:
        """Load the initial bars. Does nothing if the store is already initialized."""
        if not self.bars.applied_batches():
            default_provenance = {
                "revision_id": lit(None),
                "fetched_at": lit(None),
                "outcome": lit("kept"),
            }
            self.bars.upsert(
                _INITIAL, select_bars(bars).withColumns(default_provenance)
            )

    def apply_revisions(self, batch_id: str, revisions: DataFrame) -> None:
        """Upsert a batch of revisions. Replayed or out-of-order batches produce the same bars."""
        self.rejected.upsert(batch_id, revisions.filter(~is_valid_revision()))
        self.bars.upsert(
            batch_id, compute_bar_upserts(self.bars.read(near=revisions), revisions)
        )

    def refresh_features(self) -> None:
        """Recompute each symbol's features from its earliest changed bar onward.

        Each feature row records its source revision. Stale rows are detected by comparing the bar and
        feature tables, so the next refresh catches up after an interrupted or skipped one.
        """
        batch_ids = self.bars.applied_batches()
        if not batch_ids or self.features.has_applied(batch_ids[-1]):
            return
        bars = self.bars.read().drop("fetched_at", "outcome")
        if not self.features.applied_batches():
            self.features.upsert(
                batch_ids[-1], compute_price_features(bars, self._period)
            )
            return
        is_revised = col("revision_id").isNotNull() & self._period.contains(
            "trade_date"
        )
        changed_bars = bars.filter(is_revised).join(
            self.features.read(), [*BAR_KEYS, "revision_id"], "left_anti"
        )
        stale_symbols = materialize(
            get_first_changed_dates(changed_bars), "stale-symbols"
        )
        self.features.upsert(
            batch_ids[-1], recompute_stale_features(bars, stale_symbols, self._period)
        )

    def read_features(self) -> DataFrame:
        """Return the stored features with ``stale_from``, the date of each symbol's earliest revised bar."""
        features = self.features.read()
        first_revised_dates = get_first_changed_dates(
            features.filter(col("revision_id").isNotNull())
        )
        return features.join(first_revised_dates, "symbol", "left").select(
            *PRICE_FEATURE_COLUMNS, "stale_from"
        )
