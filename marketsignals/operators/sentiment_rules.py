"""Rules for the lexicon-based sentiment scorers, expressed as SQL for ``score_articles``.

``polarity`` follows De Smedt and Daelemans, "Pattern for Python" (JMLR 2012), and ``compound`` follows
Hutto and Gilbert, "A Parsimonious Rule-based Model for Sentiment Analysis" (ICWSM 2014).
"""

from __future__ import annotations

import re
import string
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketsignals.functions.stats import VARIATION_TOLERANCE
from marketsignals.functions.text import WHITE_SPACE_CLASS, sql_is_in, sql_string
from marketsignals.operators.sentiment import (
    LOOKBACK_STEPS,
    TOKEN_COLUMN_BY_OFFSET,
    WORD_COLUMN_BY_OFFSET,
    Scorer,
)
from marketsignals.operators.skew import collect_bounded

# Constants for the polarity rules.
POLARITY_NEGATION_FACTOR = -0.5
POLARITY_EXCLAMATION_FACTOR = 1.25

# Constants for the compound rules, as published.
ALL_CAPS_GAIN = 0.733
BOOSTER_DECAY = {1: 1.0, 2: 0.95, 3: 0.9}
COMPOUND_NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_GAIN, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_GAIN, MANY_QUESTIONS_GAIN = 0.18, 0.96
NORMALIZATION_ALPHA = 15

# Idioms override the valence of a rated word they contain; hedges dampen the next word.
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}
HEDGES = ("just enough", "kind of", "sort of")
HEDGE_GAIN = -0.293
# 'never so good' and 'never this good' intensify rather than negate. Keyed by token distance back to 'never'.
NEVER_SO_FACTORS = {2: 1.5, 3: 1.25}

_POLARITY_TOKEN = r"[\p{L}\p{N}']+|!"
# Match whitespace-delimited tokens of two or more characters, excluding leading and trailing ASCII punctuation.
_TOKEN_END = f"[^{re.escape(string.punctuation)}{WHITE_SPACE_CLASS}]"
_COMPOUND_TOKEN = f"{_TOKEN_END}[^{WHITE_SPACE_CLASS}]*{_TOKEN_END}"
_BUT_CASE_VARIANTS = ["".join(letters) for letters in product("bB", "uU", "tT")]
_CONTRAST_WEIGHT = f"CASE WHEN place < but_place THEN {BEFORE_BUT}D WHEN place > but_place THEN {AFTER_BUT}D ELSE 1 END"
_MAX_EMOTICONS = 5_000


def _regexp_extract_all(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, {sql_string(pattern)}, 0)"


def polarity_scorer(lexicon: DataFrame) -> Scorer:
    """Build a scorer that averages the polarity of hits, adjusted for modifiers, negation and a following '!'."""
    adjusted_polarity = f"""rating * coalesce(shift_1, 1)
        * IF(is_negation_1 OR (shift_1 IS NOT NULL AND is_negation_2), {POLARITY_NEGATION_FACTOR}D, 1)
        * IF(next_1 = '!', {POLARITY_EXCLAMATION_FACTOR}D, 1)"""
    return Scorer(
        name="polarity",
        lexicon=lexicon.selectExpr(
            "token",
            "IF(is_modifier OR is_negation, NULL, polarity) AS rating",
            "IF(is_modifier, coalesce(intensity, 1), NULL) AS shift",
            "is_negation",
        ),
        tokens=_regexp_extract_all("lower(text_for_nlp)", _POLARITY_TOKEN),
        hit_score=f"greatest(-1, least(1, {adjusted_polarity}))",
        article_score="coalesce(try_divide({total}, {hits}), 0)",
    )


def _punctuation_emphasis() -> str:
    exclamation_count, question_count = (
        f"(octet_length(text_for_nlp) - octet_length(replace(text_for_nlp, '{mark}')))"
        for mark in "!?"
    )
    question_gain = f"array(0, 0, {2 * QUESTION_GAIN}D, {3 * QUESTION_GAIN}D, {MANY_QUESTIONS_GAIN}D)[least({question_count}, 4)]"
    return f"least({exclamation_count}, {MAX_EXCLAMATIONS}) * {EXCLAMATION_GAIN}D + {question_gain}"


def _first_but_position() -> str:
    positions = ", ".join(
        f"nullif(array_position(tokens, '{variant}'), 0)"
        for variant in _BUT_CASE_VARIANTS
    )
    return f"least({positions}) - 1"


def _all_caps_gain(offset: int) -> str:
    """Return SQL for the intensity gain of an all-caps token in mixed-case text."""
    token = TOKEN_COLUMN_BY_OFFSET[offset]
    is_caps_emphasis = rf"has_small_letters AND {token} NOT RLIKE r'\p{{Ll}}' AND {token} RLIKE r'\p{{Lu}}'"
    return f"IF({is_caps_emphasis}, {ALL_CAPS_GAIN}D, 0)"


def compound_scorer(lexicon: DataFrame) -> Scorer:
    """Build a scorer that sums valences and normalises the result to (-1, 1).

    The sum is adjusted for boosters, negations, all-caps words, 'but' and punctuation.
    """
    boosts = " + ".join(
        f"coalesce(shift_{steps}, 0) * {BOOSTER_DECAY[steps]}D"
        for steps in LOOKBACK_STEPS
    )
    negations = " * ".join(
        f"IF(is_negation_{steps}, {COMPOUND_NEGATION_FACTOR}D, 1)"
        for steps in LOOKBACK_STEPS
    )
    magnitude = f"(abs(rating) + {_all_caps_gain(0)} + {boosts})"
    raw_score = "({total} + signum({total}) * {emphasis})"
    normalized_score = (
        f"round({raw_score} / sqrt(pow({raw_score}, 2) + {NORMALIZATION_ALPHA}), 4)"
    )
    return Scorer(
        name="compound",
        lexicon=lexicon.selectExpr(
            "token", "nullif(valence, 0) AS rating", "booster AS shift", "is_negation"
        ),
        tokens=_regexp_extract_all("text_for_nlp", _COMPOUND_TOKEN),
        hit_score=f"{magnitude} * signum(rating) * {negations} * {_CONTRAST_WEIGHT}",
        article_score=f"IF(abs({{total}}) >= {VARIATION_TOLERANCE}, {normalized_score}, 0)",
        emphasis=_punctuation_emphasis(),
        text_facts={
            "but_place": _first_but_position(),
            "has_small_letters": r"text_for_nlp RLIKE r'\p{Ll}'",
        },
    )


def _phrase(start: int, end: int) -> str:
    """Return SQL that joins the words in an inclusive offset range with spaces; null if any is out of bounds."""
    return " || ' ' || ".join(
        WORD_COLUMN_BY_OFFSET[offset] for offset in range(start, end + 1)
    )


def _is_hedge_start(offset: int) -> str:
    return sql_is_in(_phrase(offset, offset + 1), HEDGES)


def _idiom_valence() -> str:
    """Return SQL for the valence of the longest idiom containing the hit, falling back to the hit's rating."""
    idioms = ", ".join(
        f"{sql_string(idiom)}, {valence}D" for idiom, valence in IDIOMS.items()
    )
    ngrams = [
        _phrase(start, start + length - 1)
        for length in (3, 2)
        for start in range(1 - length, 1)
    ]
    return f"coalesce({', '.join(f'try_element_at(map({idioms}), {ngram})' for ngram in ngrams)}, rating)"


def _negation_factor(steps: int) -> str:
    contraction = sql_string("n['’]t")
    factor = f"IF(is_negation_{steps} OR {WORD_COLUMN_BY_OFFSET[-steps]} RLIKE {contraction}, {COMPOUND_NEGATION_FACTOR}D, 1)"
    if steps not in NEVER_SO_FACTORS:
        return factor
    has_intensifier = " OR ".join(
        f"{WORD_COLUMN_BY_OFFSET[-step]} IN ('so', 'this')" for step in range(1, steps)
    )
    return f"IF({WORD_COLUMN_BY_OFFSET[-steps]} = 'never' AND ({has_intensifier}), {NEVER_SO_FACTORS[steps]}D, {factor})"


def _pattern_with_emoticons(lexicon: DataFrame) -> str:
    """Build a token regex that preserves standalone lexicon entries with leading or trailing punctuation, like ':)'."""
    punctuated = lexicon.select("token").filter(
        col("token").rlike(r"\A\p{Punct}|\p{Punct}\z")
    )
    emoticons = sorted(
        row.token for row in collect_bounded(punctuated, _MAX_EMOTICONS, "emoticons")
    )
    if not emoticons:
        return _COMPOUND_TOKEN
    emoticon_pattern = "|".join(
        r"\Q" + emoticon.replace(r"\E", r"\E\\E\Q") + r"\E" for emoticon in emoticons
    )
    return rf"(?<![^{WHITE_SPACE_CLASS}])(?iu:{emoticon_pattern})(?![^{WHITE_SPACE_CLASS}])|{_COMPOUND_TOKEN}"


def full_compound_scorer(lexicon: DataFrame) -> Scorer:
    """Extend ``compound_scorer`` with the special cases below. Texts that trigger none score the same in both.

    * Emoticons in the lexicon are treated as tokens.
    * An all-caps booster has a stronger effect. A hedge such as 'kind of' dampens and has no valence itself.
    * Any n't contraction negates, and so does 'least' except in 'at least' and 'very least'.
    * 'never so' and 'never this' intensify instead of negating.
    * An idiom overrides the valence of a rated word it contains.
    """
    boosts = " + ".join(
        f"coalesce(shift_{steps} + signum(shift_{steps}) * {_all_caps_gain(-steps)}, 0) * {BOOSTER_DECAY[steps]}D"
        for steps in LOOKBACK_STEPS
    )
    hedge_gain = f"IF({_is_hedge_start(-2)} OR {_is_hedge_start(-3)}, {HEDGE_GAIN}D, 0)"
    after_least = "back_1 = 'least' AND coalesce(back_2, '') NOT IN ('at', 'very')"
    negations = " * ".join(
        [
            f"IF({after_least}, {COMPOUND_NEGATION_FACTOR}D, 1)",
            *map(_negation_factor, LOOKBACK_STEPS),
        ]
    )
    magnitude = f"(abs(rating) + {_all_caps_gain(0)} + {hedge_gain} + {boosts})"
    return replace(
        compound_scorer(lexicon),
        tokens=_regexp_extract_all("text_for_nlp", _pattern_with_emoticons(lexicon)),
        rating=f"IF(rating IS NULL OR {_is_hedge_start(0)}, NULL, {_idiom_valence()})",
        hit_score=f"{magnitude} * signum(rating) * {negations} * {_CONTRAST_WEIGHT}",
    )
