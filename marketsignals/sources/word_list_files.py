"""Read sentiment lexicons and stop words from their commonly published file formats."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, col, expr, lower, split

from marketsignals.sources.tables import small_table

# The lexicon files score words but do not list English intensifiers, dampeners or negations.
# These are from Hutto and Gilbert, "A Parsimonious Rule-based Model for Sentiment Analysis" (ICWSM 2014).
BOOSTER_INCREMENT = 0.293
INTENSIFIERS = """
    absolutely amazingly awfully completely considerably decidedly deeply enormously entirely especially
    exceptionally extremely fabulously fully greatly highly hugely incredibly intensely majorly more most
    particularly purely quite really remarkably so substantially thoroughly totally tremendously unbelievably
    unusually utterly very
""".split()
DAMPENERS = """
    almost barely hardly kinda less little marginally occasionally partly scarcely slightly somewhat sorta
""".split()
NEGATIONS = """
    ain't aren't can't cannot couldn't daren't despite didn't doesn't don't hadn't hasn't haven't isn't mightn't
    mustn't needn't neither never none nope nor not nothing nowhere oughtn't rarely seldom shan't shouldn't
    wasn't weren't without won't wouldn't
""".split()
POLARITY_NEGATIONS = ("never", "no", "not")


def read_valence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``valence_lexicon`` from a tab-separated file whose first two fields are token and mean valence.

    Tokens are lowercased, and the valences of duplicate tokens are averaged.
    """
    fields_df = spark.read.text(path).select(split("value", "\t").alias("fields"))
    entries_df = fields_df.selectExpr(
        "lower(fields[0]) AS token", "try_cast(get(fields, 1) AS double) AS valence"
    ).dropna()
    modifiers = [
        *((word, BOOSTER_INCREMENT, False) for word in INTENSIFIERS),
        *((word, -BOOSTER_INCREMENT, False) for word in DAMPENERS),
        *((word, None, True) for word in NEGATIONS),
    ]
    return (
        entries_df.groupBy("token")
        .agg(avg("valence").alias("valence"))
        .join(
            small_table(
                spark, modifiers, "token string, booster double, is_negation boolean"
            ),
            "token",
            "full",
        )
        .withColumn("valence", expr("IF(booster IS NULL, valence, NULL)"))
        .fillna(False)
    )


def read_polarity_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``polarity_lexicon`` from XML with one ``<word form pos polarity intensity>`` element per word sense.

    Scores are averaged across a word's senses. A word is flagged as a modifier if any sense is an adverb.
    """
    schema = "_form string, _pos string, _polarity double, _intensity double"
    words_df = (
        spark.read.xml(path, rowTag="word", schema=schema)
        .dropna(subset=["_form"])
        .groupBy(lower("_form").alias("token"))
        .agg(
            avg("_polarity").alias("polarity"),
            avg("_intensity").alias("intensity"),
            bool_or(col("_pos") == "RB").alias("is_modifier"),
        )
    )
    negations_df = small_table(
        spark,
        [(word, True) for word in POLARITY_NEGATIONS],
        "token string, is_negation boolean",
    )
    return words_df.join(negations_df, "token", "full").fillna(False)


def read_stop_word_file(spark: SparkSession, path: str | None) -> DataFrame:
    """Read ``stop_words`` from a file with one word per line, or use Spark's English list if ``path`` is None."""
    if path is None:
        default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
        return small_table(
            spark, [(word,) for word in sorted(set(default_stop_words))], "word string"
        )
    return (
        spark.read.text(path)
        .selectExpr("lower(trim(value)) AS word")
        .filter("word != ''")
        .distinct()
    )
