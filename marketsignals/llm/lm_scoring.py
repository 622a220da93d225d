"""Full-document scoring with a recurrent language model trained on the corpus.

Texts are tokenised by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. The network
predicts symbols. The end token and each frequent word have a dedicated symbol. Other words are hashed by prefix and
suffix into shared symbols, whose probability is split among their words in proportion to add-one smoothed counts.
Each shared symbol reserves one pseudocount for unseen words. The model therefore defines a distribution over the
full vocabulary and uses each word's count in its score, while the network size stays fixed.

Texts are scanned twice: to count words, then to materialise the encoded symbols used for training and scoring.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from marketsignals.llm.arrays import lengths_to_offsets, row_sums, mix_hash, to_lists
from marketsignals.llm.gru import Network, NetworkShape, Trainer
from marketsignals.llm.texts import (
    BATCH_BYTES,
    TokenizedTexts,
    count_words,
    select_id_and_text,
    lookup_word_indices,
    plain_words,
    row_slices,
    utf8_bytes,
)
from marketsignals.operators.skew import join_lookup, repartition_small_input
from marketsignals.sources.scratch import materialize

_MAX_BROADCAST_WORD_BYTES = 64
_SYMBOL_DTYPE = np.dtype("<u2")
_MIN_TOKENS_PER_TRAINER = 4_000_000
_ENCODED_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, log_parts double, rare array<string>, symbols binary"


@dataclass(frozen=True)
class RecurrentSettings:
    """Network dimensions and training schedule.

    Attributes:
        units: Hidden state size.
        classes: Number of classes in the output layer.
        class_size: Number of symbols per class.
        shared_symbols: Number of symbols used as hash buckets for less frequent words.
        window: Number of steps for truncated backpropagation through time.
        lanes: Batch size, in sequences per task.
        min_updates: Tasks with little text reduce their batch size to make roughly this many updates.
        phases: The (relative size, learning rate) of each phase. Training runs for one epoch, with documents
            assigned to phases by hash. In each phase, tasks train on their own partitions and their weights are
            then averaged.
        carried_words: Number of frequent words whose counts are sent to every task; the remaining counts are
            joined. Does not affect the result.
    """

    units: int = 16
    classes: int = 32
    class_size: int = 32
    shared_symbols: int = 640
    window: int = 16
    lanes: int = 512
    min_updates: int = 100
    phases: Sequence[tuple[int, float]] = ((1, 0.03), (3, 0.02), (12, 0.01))
    carried_words: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.shared_symbols < self.classes * self.class_size <= 1 << 15:
            raise ValueError(
                "expected 0 < shared_symbols < classes * class_size <= 32,768"
            )


@dataclass(frozen=True)
class Alphabet:
    """Maps words to symbol ids.

    ``numbers`` holds the ids of the end token, the ``shared`` hash buckets and the words in ``own``, in that order.
    """

    own: pa.Array
    shared: int
    numbers: np.ndarray

    @property
    def end(self) -> int:
        """The symbol id of the end token."""
        return int(self.numbers[0])

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Return each word's symbol id. Words without a dedicated id are hashed on their first two and last bytes."""
        data, lengths = utf8_bytes(words)
        starts = lengths_to_offsets(lengths)[:-1]
        keys = data[
            np.stack([starts, starts + (lengths > 1), starts + lengths - 1], axis=1)
        ] @ [1 << 16, 1 << 8, 1]
        buckets = (mix_hash(keys.astype(np.uint64)) % np.uint64(self.shared)).astype(
            np.int64
        )
        indices = lookup_word_indices(words, self.own)
        return self.numbers[1 + np.where(indices < 0, buckets, self.shared + indices)]

    def spell(self, words: TokenizedTexts) -> np.ndarray:
        """Encode texts as one flat array of symbol ids, with the end symbol after each text."""
        return np.insert(
            self.symbols(words.distinct)[words.codes],
            np.cumsum(words.lengths),
            self.end,
        )


@dataclass(frozen=True)
class Vocabulary:
    """Training corpus statistics, including all word ``counts`` and each symbol's total smoothed count (``parts``)."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    alphabet: Alphabet
    parts: np.ndarray


@dataclass(frozen=True)
class RecurrentModel:
    """A fitted language model. The vocabulary grows with the corpus, while the network size is fixed."""

    settings: RecurrentSettings
    vocabulary: Vocabulary
    shape: NetworkShape
    parameters: np.ndarray


def _most_frequent(counts_df: DataFrame, n: int) -> pa.Table:
    short_words_df = counts_df.filter(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    return short_words_df.orderBy(desc("count"), "word").limit(n).toArrow()


def _fit_alphabet(
    counts_df: DataFrame, n_texts: int, settings: RecurrentSettings
) -> tuple[Alphabet, np.ndarray]:
    """Return the alphabet and each symbol's total smoothed count.

    Symbol ids are assigned by descending frequency, which determines the output classes.
    """
    n_symbols = settings.classes * settings.class_size
    top_words = _most_frequent(counts_df, n_symbols - settings.shared_symbols - 1)[
        "word"
    ].combine_chunks()
    alphabet = Alphabet(
        top_words, settings.shared_symbols, np.arange(n_symbols, dtype=np.int32)
    )

    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(alphabet.symbols(words))

    by_symbol = counts_df.groupBy(
        arrow_udf(encode_words, "int")("word").alias("symbol")
    )
    totals = by_symbol.agg(F.sum(col("count") + 1).alias("parts")).toArrow()
    symbol_counts = np.zeros(n_symbols)
    symbol_counts[0], symbol_counts[1 : 1 + settings.shared_symbols] = n_texts + 1, 1
    symbol_counts[np.asarray(totals["symbol"])] += np.asarray(totals["parts"])
    order = np.argsort(-symbol_counts, kind="stable")
    # Symbols left unused by a small vocabulary get near-zero probability.
    return replace(alphabet, numbers=np.argsort(order).astype(np.int32)), symbol_counts[
        order
    ].clip(min=1e-6)


def _fit_vocabulary(docs: DataFrame, settings: RecurrentSettings) -> Vocabulary:
    counts_df = materialize(
        count_words(repartition_small_input(docs.select("text")), plain_words),
        "word-counts",
    )
    n_texts = docs.count()
    n_words, n_distinct = counts_df.agg(zeroifnull(F.sum("count")), count("*")).first()
    alphabet, symbol_counts = _fit_alphabet(counts_df, n_texts, settings)
    return Vocabulary(
        counts_df,
        n_texts,
        n_words + n_texts,
        n_distinct + (n_texts > 0),
        alphabet,
        symbol_counts,
    )


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_broadcast_words: int
) -> DataFrame:
    """Materialise each text's ``symbols``, the summed log counts of its frequent words, and its ``rare`` words."""
    top_counts = _most_frequent(vocabulary.counts, max_broadcast_words)
    top_words = top_counts["word"].combine_chunks()
    log_counts = np.append(np.log10(np.asarray(top_counts["count"]) + 1), 0)
    alphabet = vocabulary.alphabet
    n_texts = vocabulary.n_texts
    log_symbol_counts = np.log10(vocabulary.parts)

    def encode_slice(
        doc_ids: pa.Array, words: TokenizedTexts, indices: np.ndarray
    ) -> pa.RecordBatch:
        is_rare = (indices < 0)[words.codes]
        symbols = alphabet.spell(words).astype(_SYMBOL_DTYPE)
        n_tokens = words.lengths + 1
        n_rare = row_sums(is_rare, words.lengths).astype(np.int64)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": n_tokens,
                "n_known": words.lengths - n_rare + (n_texts > 0),
                "log_counts": row_sums(log_counts[indices][words.codes], words.lengths)
                + log10(n_texts + 1),
                "log_parts": row_sums(log_symbol_counts[symbols], n_tokens),
                "rare": to_lists(words.distinct.take(words.codes[is_rare]), n_rare),
                "symbols": [
                    sequence.tobytes()
                    for sequence in np.split(symbols, np.cumsum(n_tokens)[:-1])
                ],
            }
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, BATCH_BYTES):
            slices = list(row_slices([batch]))
            tokenized = [plain_words(rows["text"]) for rows in slices]
            # Each lookup builds a table of the frequent words, so run a single lookup for all slices.
            indices = lookup_word_indices(
                pa.chunked_array([words.distinct for words in tokenized]), top_words
            )
            indices_by_slice = np.split(
                indices, np.cumsum([len(words.distinct) for words in tokenized])
            )
            yield from map(
                encode_slice,
                (rows["doc_id"] for rows in slices),
                tokenized,
                indices_by_slice,
            )

    encoded_df = repartition_small_input(select_id_and_text(docs)).mapInArrow(
        encode_partition, _ENCODED_SCHEMA
    )
    return materialize(
        encoded_df.withColumn("row", monotonically_increasing_id()), "symbols"
    )


def _unpack(symbols: pa.Array) -> np.ndarray:
    return utf8_bytes(symbols)[0].view(_SYMBOL_DTYPE)


def _train_phase(
    encoded_df: DataFrame,
    shape: NetworkShape,
    init_params: np.ndarray,
    lr: float,
    settings: RecurrentSettings,
) -> np.ndarray:
    """Train on each partition from ``init_params``, then apply the token-weighted mean of the parameter deltas."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(shape, init_params.copy())
        n_tokens = 0
        trainer = Trainer(
            network, lr, settings.window, settings.lanes, settings.min_updates
        )
        for symbols in (_unpack(batch["symbols"]) for batch in batches):
            trainer.learn(symbols)
            n_tokens += len(symbols)
        if n_tokens:
            indices = np.arange(len(init_params))
            delta = network.parameters - init_params
            yield pa.record_batch(
                {
                    "place": indices,
                    "change": delta,
                    "tokens": np.full(len(init_params), n_tokens),
                }
            )

    deltas_df = encoded_df.select("symbols").mapInArrow(
        train_partition, "place long, change float, tokens long"
    )
    means = (
        deltas_df.groupBy("place")
        .agg(expr("sum(double(change) * tokens) / sum(tokens) AS change"))
        .toArrow()
    )
    updated_params = init_params.copy()
    updated_params[np.asarray(means["place"])] += np.asarray(means["change"])
    return updated_params


def _train(
    encoded_df: DataFrame, vocabulary: Vocabulary, settings: RecurrentSettings
) -> RecurrentModel:
    shape = NetworkShape(
        settings.units, settings.classes, settings.class_size, vocabulary.alphabet.end
    )
    parameters = Network.initial(shape, vocabulary.parts).parameters
    bounds = [0, *accumulate(size for size, _ in settings.phases)]
    bucket = pmod(xxhash64("doc_id"), lit(bounds[-1]))
    for (low, high), (size, lr) in zip(pairwise(bounds), settings.phases, strict=True):
        # Limit parallelism: averaging many short training runs is less effective than one long run.
        n_partitions = (
            1 + vocabulary.n_tokens * size // bounds[-1] // _MIN_TOKENS_PER_TRAINER
        )
        phase_df = encoded_df.filter(bucket.between(low, high - 1)).coalesce(
            n_partitions
        )
        parameters = _train_phase(phase_df, shape, parameters, lr, settings)
    return RecurrentModel(settings, vocabulary, shape, parameters)


def _score(encoded_df: DataFrame, model: RecurrentModel) -> DataFrame:
    vocabulary = model.vocabulary
    shape = model.shape
    parameters = model.parameters

    def score_symbols(packed: pa.Array) -> pa.Array:
        symbols = _unpack(packed)
        lengths = utf8_bytes(packed)[1] // _SYMBOL_DTYPE.itemsize
        return pa.array(
            Network(shape, parameters).log_likelihoods(symbols, lengths) / log(10)
        )

    symbol_scores_df = encoded_df.withColumn(
        "by_symbol", arrow_udf(score_symbols, "double")("symbols")
    )
    rare_words_df = encoded_df.select("row", explode("rare").alias("word"))
    rare_stats_df = join_lookup(
        rare_words_df, vocabulary.counts, ["word"], salt_by=["row"]
    ).groupBy("row")
    rare_stats_df = rare_stats_df.agg(
        count("*").alias("rare_known"),
        F.sum(F.log10(col("count") + 1)).alias("rare_logs"),
    )
    log_counts = col("log_counts") + zeroifnull("rare_logs")
    scored_df = symbol_scores_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - col("n_tokens") * log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
        ).alias("base_score"),
        (col("by_symbol") + log_counts - col("log_parts")).alias("score"),
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


def fit_recurrent_model(
    docs: DataFrame, settings: RecurrentSettings = RecurrentSettings()
) -> RecurrentModel:
    """Build the vocabulary and train the network on every full text in ``docs(doc_id, text)``.

    Null texts are treated as empty, and rows are not deduplicated. Word counts are exact, but the weights vary
    slightly with partitioning.
    """
    vocabulary = _fit_vocabulary(docs, settings)
    return _train(
        _encode_documents(docs, vocabulary, settings.carried_words),
        vocabulary,
        settings,
    )


def score_documents(docs: DataFrame, model: RecurrentModel) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``, including duplicates and null ids. Other columns are ignored.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under an add-one smoothed unigram model), ``score`` (log10 probability under ``model``) and
    ``perplexity``. The hidden state is preserved across the full text, regardless of length. Null and blank texts
    consist of only the end token. Without training data, no tokens are known and ``base_score`` is 0.
    """
    return _score(
        _encode_documents(docs, model.vocabulary, model.settings.carried_words), model
    )


def fit_and_score(
    docs: DataFrame, is_train: Column, settings: RecurrentSettings = RecurrentSettings()
) -> DataFrame:
    """Fit on rows matching ``is_train``, a predicate on ``doc_id``, and score all rows, encoding them only once."""
    vocabulary = _fit_vocabulary(docs.filter(is_train), settings)
    encoded_df = _encode_documents(docs, vocabulary, settings.carried_words)
    return _score(encoded_df, _train(encoded_df.filter(is_train), vocabulary, settings))
