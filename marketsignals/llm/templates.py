"""Tokenize text and build templates that replace the variable parts of a question with typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    split,
)

NUMBER, NAME, UNIT, PRONOUN = "#", "@", "~", "^"

# English number words, units that follow a number, and gendered pronouns, which can change when a name does.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
_UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter millilitre liter litre cup
    pint quart gallon second sec minute min hour hr h day week month year mph kph degree percent cent penny pence
    dollar euro yen rupee
""".split()
_PRONOUNS = "he she him her his hers himself herself".split()

# Kana and ideographs are written without spaces, so each character is a token.
_CJK_RANGE = r"\x{3041}-\x{9FFF}"
_TOKEN = (
    rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]+|\d+(?:[.,]\d+)*+|[\p{{Sc}}%°{_CJK_RANGE}]"
)


def extract_tokens(text: Column) -> Column:
    """Extract words, numbers and unit symbols verbatim. Other punctuation and whitespace act as delimiters."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def literal_form(joined_tokens: Column) -> Column:
    """Split a string of space-separated tokens into a lowercase array."""
    return split(lower(joined_tokens), " ")


def template_form(joined_tokens: Column) -> Column:
    """Return the ``literal_form`` with numbers, names, units and gendered pronouns replaced by placeholders.

    Any capitalised word is treated as a name, since the two are indistinguishable at the start of a sentence.
    """
    text = concat(lit(" "), joined_tokens)
    for pattern, placeholder in (
        (rf" (?:\d\S*|(?i:{'|'.join(_NUMBER_WORDS)})(?!\S))", NUMBER),
        (rf" {NUMBER} (?i:{'|'.join(_UNITS)})s?(?!\S)", f"{NUMBER} {UNIT}"),
        (r" [\p{Sc}%°]", UNIT),
        (rf" (?i:{'|'.join(_PRONOUNS)})(?!\S)", PRONOUN),
        (r" \p{Lu}\p{Ll}\S*", NAME),
    ):
        text = regexp_replace(text, pattern, f" {placeholder}")
    return literal_form(ltrim(text))
