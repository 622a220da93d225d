"""Heuristic labelling functions for text quality. They are noisy, overlap and may abstain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from marketsignals.llm.arrays import (
    build_count_matrix,
    lengths_to_offsets,
    row_sums,
    positions_within_rows,
)
from marketsignals.llm.texts import TokenizedTexts

BAD, ABSTAIN, GOOD = 0, 1, 2

# Below this word count the ratios are mostly noise, so all labellers abstain.
MIN_WORDS = 12

# Word shape features. Each sets one bit of a word's bitmask, and the fraction of matching words in a text is a signal.
_WORD_SHAPE_PATTERNS = {
    "plain": r"^[\p{Ps}\p{Pi}\"'¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*[\p{Pe}\p{Pf}\"']?[.,;:!?]?$",
    "short": r"^\pL{1,3}[.,]?$",
    "letterless": r"^\PL*$",
    "symbol": r"[\pS#%&*]",
    "shouted": r"^\p{Lu}{2}\P{Ll}*$",
    "piled_marks": r"[\pS#%&*!?]{2}",
    "sentence_end": r"[.!?。]$",
}
SHAPE_BITS = (*_WORD_SHAPE_PATTERNS, "repeat")


@dataclass(frozen=True)
class Labeller:
    """Votes good if a signal lies within ``good``, bad if it lies outside ``tolerable``, and abstains otherwise."""

    signal: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, values: np.ndarray) -> np.ndarray:
        """Return ``BAD``, ``ABSTAIN`` or ``GOOD`` for each value."""
        is_good, is_tolerable = (
            (low <= values) & (values <= high)
            for low, high in (self.good, self.tolerable)
        )
        return np.where(is_good, GOOD, np.where(is_tolerable, ABSTAIN, BAD))


# Thresholds for prose in languages with whitespace-delimited words.
PROSE_LABELLERS = (
    Labeller("variety", good=(0.85, 1), tolerable=(0.7, 1)),
    Labeller("used_once", good=(0.15, 1), tolerable=(0.08, 1)),
    Labeller("top_word", good=(0, 0.15), tolerable=(0, 0.3)),
    Labeller("repeat", good=(0, 0.05), tolerable=(0, 0.25)),
    Labeller("plain", good=(0.85, 1), tolerable=(0.65, 1)),
    Labeller("short", good=(0.15, 0.65), tolerable=(0.05, 0.85)),
    Labeller("letterless", good=(0, 0.05), tolerable=(0, 0.25)),
    Labeller("symbol", good=(0, 0.02), tolerable=(0, 0.15)),
    Labeller("shouted", good=(0, 0.05), tolerable=(0, 0.3)),
    Labeller("piled_marks", good=(0, 0.01), tolerable=(0, 0.1)),
    Labeller("sentence_end", good=(0.02, 0.2), tolerable=(0.004, 0.5)),
)


def word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Return each word's ``SHAPE_BITS`` bitmask. The last bit is set if the word repeats the previous one."""
    shapes = np.zeros(len(words.distinct), np.uint8)
    for bit, pattern in enumerate(_WORD_SHAPE_PATTERNS.values()):
        shapes |= (
            np.asarray(pc.match_substring_regex(words.distinct, pattern)).astype(
                np.uint8
            )
            << bit
        )
    is_repeat = (words.codes == np.roll(words.codes, 1)) & (
        positions_within_rows(words.lengths) > 0
    )
    return shapes[words.codes] | is_repeat.astype(np.uint8) << len(_WORD_SHAPE_PATTERNS)


def measure_signals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the quality signals of each text, keyed by signal name. Ratios are 0 for texts with no words."""
    shapes = word_shapes(words)
    n_words = np.maximum(words.lengths, 1)
    signals = {
        name: row_sums(shapes >> bit & 1, words.lengths) / n_words
        for bit, name in enumerate(SHAPE_BITS)
    }
    counts = build_count_matrix(
        words.rows, words.codes, len(n_words), max(len(words.distinct), 1)
    )
    max_counts = np.maximum.reduceat(
        np.append(counts.values, 0), lengths_to_offsets(counts.lengths)[:-1]
    ) * (counts.lengths > 0)
    return signals | {
        "top_word": max_counts / n_words,
        "used_once": row_sums(counts.values == 1, counts.lengths) / n_words,
        # Vocabulary size follows Heaps' law, so unlike the type-token ratio, this barely depends on text length.
        "variety": np.log1p(counts.lengths) / np.log1p(n_words),
    }


def cast_votes(words: TokenizedTexts, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    signals = measure_signals(words)
    votes = np.column_stack(
        [labeller.vote(signals[labeller.signal]) for labeller in labellers]
    )
    return np.where(words.lengths[:, None] >= MIN_WORDS, votes, ABSTAIN)
