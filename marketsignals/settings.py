"""Date ranges and model study settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Period:
    """The half-open date range ``[start, end)``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"a period must start before it ends, got {self}")

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read the ISO 8601 interval form, ``2023-01-01/2024-02-01``."""
        start, _, end = text.partition("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def months(self) -> list[date]:
        """The first day of each calendar month that overlaps the period."""
        years = range(self.start.year, self.end.year + 1)
        month_starts = (
            date(year, month, 1) for year in years for month in range(1, 13)
        )
        return [
            month_start
            for month_start in month_starts
            if self.start.replace(day=1) <= month_start < self.end
        ]

    def contains(self, column: str) -> Column:
        """Return a predicate that is true when a date or ``timestamp_ntz`` column falls within the period."""
        return expr(f"{column} >= DATE '{self.start}' AND {column} < DATE '{self.end}'")


STUDY_PERIOD = Period(date(2023, 1, 1), date(2024, 2, 1))
FIT_PERIOD = Period(date(2023, 1, 1), date(2024, 1, 1))
HOLDOUT_PERIOD = Period(date(2024, 1, 1), date(2024, 2, 1))
SHUFFLE_METHODS = ("hash", "permutation")


@dataclass(frozen=True)
class TextSettings:
    """Settings for extracting latent features from a symbol's news.

    Attributes:
        ngrams: The minimum and maximum n-gram length, in words.
        max_terms: The size of each symbol's vocabulary.
        components: The number of latent features.
        max_bytes: The approximate chunk size for term counting. Bounds memory use without affecting the result.
    """

    ngrams: tuple[int, int] = (1, 2)
    max_terms: int = 300
    components: int = 10
    max_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 0 < self.ngrams[0] <= self.ngrams[1]:
            raise ValueError(
                f"ngrams must be a rising range from 1 up, got {self.ngrams}"
            )
        if min(self.max_terms, self.components, self.max_bytes) < 1:
            raise ValueError("max_terms, components and max_bytes must be positive")


DEFAULT_TEXT = TextSettings()


@dataclass(frozen=True)
class StudySettings:
    """Settings for training models on ``fit``, excluding a seeded ``test_fraction``, and evaluating on ``holdout``.

    ``shuffle`` selects the train/test split method. ``hash`` orders a symbol's days by a hash of seed, symbol and
    date. ``permutation`` applies NumPy's seeded legacy permutation to the days in date order, as single-machine
    tools commonly do, so that their studies can be reproduced with the same split.
    """

    fit: Period = FIT_PERIOD
    holdout: Period = HOLDOUT_PERIOD
    seed: int = 42
    test_fraction: float = 0.2
    shuffle: str = "hash"
    text: TextSettings = DEFAULT_TEXT

    def __post_init__(self) -> None:
        if self.holdout.start < self.fit.end:
            raise ValueError("the holdout period must come after the fit period")
        if not 0 < self.test_fraction < 1:
            raise ValueError("test_fraction must lie strictly between 0 and 1")
        if self.shuffle not in SHUFFLE_METHODS:
            raise ValueError(
                f"shuffle must be one of {SHUFFLE_METHODS}, got {self.shuffle!r}"
            )

    @property
    def period(self) -> Period:
        """The date range of the bars used to compute price features."""
        return Period(self.fit.start, self.holdout.end)


DEFAULT_STUDY = StudySettings()
