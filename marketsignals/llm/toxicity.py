"""Score toxicity by a k-nearest-neighbour vote over labelled examples, returning the neighbours as evidence.

A few insults make a long text toxic but barely affect cosine similarity over all words. So in the TF-IDF space each
word of the examples is also weighted by its association with the toxic label, and one background term holds the total
word count. Cosine similarity then reflects which discriminative words two texts use, and at what density. A word that
is no more common in toxic texts than in clean ones has weight 0, so its counts need not be stored.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expm1,
    lit,
    log,
    min_by,
    size,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from marketsignals.llm.arrays import (
    SparseRows,
    build_count_matrix,
    from_lists,
    lengths_to_offsets,
    row_sums,
    sigmoid,
    to_lists,
)
from marketsignals.llm.block_max import BlockMaxIndex, Weighting
from marketsignals.llm.sampling import sample_rows
from marketsignals.llm.texts import (
    COUNTING_SLICE_BYTES,
    select_id_and_text,
    letter_words,
    lookup_word_indices,
    releasing_memory,
    row_slices,
    make_text_udf,
    sanitize_text,
)
from marketsignals.operators.skew import join_lookup, repartition_small_input
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import empty_table

THRESHOLD = 0.5

_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)
_NEWTON_STEPS = 25
_MIN_SLOPE = 0.01
_MIN_DISTANCE = 0.01
_VOTE_FLOOR = 0.02
_UNPACK_BATCH_SIZE = 512


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for term weighting, neighbour voting and index size.

    Attributes:
        neighbours: Number of nearest neighbours that vote.
        evidence: Number of those neighbours included in each result.
        max_examples: Maximum number of labelled texts to index, sampled uniformly.
        max_example_bytes: Size limit for the example vectors. Above it, fitting fails rather than dropping examples.
        min_significance: Minimum likelihood-ratio statistic for a word to get its full weight; 10.83 is p = 0.001.
            A word below it stays in the vocabulary, down-weighted according to its likelihood ratio.
        background_weight: Weight of the background term, used in place of an inverse document frequency.
    """

    neighbours: int = 15
    evidence: int = 3
    max_examples: int = 50_000
    max_example_bytes: int = 512 << 20
    min_significance: float = 10.83
    background_weight: float = 0.3


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Count each vocabulary word per text, with the total word count in an extra background column."""
    words = letter_words(texts)
    # A slice has far fewer words than the vocabulary, so build the lookup table from the slice's words.
    term_indices = np.full(len(words.distinct) + 1, -1, np.int32)
    term_indices[lookup_word_indices(vocabulary, words.distinct)] = np.arange(
        len(vocabulary)
    )
    rows = words.rows
    columns = term_indices.take(words.codes)
    known = np.flatnonzero(columns >= 0)
    nonempty_rows = np.flatnonzero(words.lengths)
    columns = np.append(
        columns.take(known), np.full(len(nonempty_rows), len(vocabulary), columns.dtype)
    )
    counts = build_count_matrix(
        np.append(rows.take(known), nonempty_rows),
        columns,
        len(texts),
        len(vocabulary) + 1,
    )
    counts.values[counts.columns == len(vocabulary)] = words.lengths[nonempty_rows]
    return counts


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Take the square root of the counts, which keeps cosine similarity independent of text length."""
    return np.sqrt(counts, dtype=np.float64)


def _compute_tfidf(counts: SparseRows, term_weights: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors."""
    return counts.normalised(
        _sublinear_tf(counts.values) * term_weights[counts.columns]
    )


def _read_counts(batch: pa.RecordBatch) -> SparseRows:
    return SparseRows(from_lists(batch["terms"])[0], *from_lists(batch["counts"]))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _unpack_counts(
    packed: bytes, term_weights: np.ndarray
) -> tuple[SparseRows, Weighting]:
    """Return the entries' counts in the smallest dtypes that fit, and a weighting that matches ``_compute_tfidf``."""
    chunks = [
        (
            np.empty(0, np.uint8),
            np.empty(0, np.uint8),
            np.empty(0, np.int64),
            np.empty(0),
        )
    ]
    for batch in pq.ParquetFile(pa.BufferReader(packed)).iter_batches(
        _UNPACK_BATCH_SIZE, use_threads=False
    ):
        terms, counts, lengths = _read_counts(batch)
        weights = _sublinear_tf(counts) * term_weights[terms]
        chunks.append(
            (
                _downcast(terms),
                _downcast(counts),
                lengths,
                np.sqrt(row_sums(weights * weights, lengths)),
            )
        )
    terms, counts, lengths, norms = map(np.concatenate, zip(*chunks, strict=True))
    return SparseRows(terms, counts, lengths), Weighting(
        _sublinear_tf, term_weights, norms
    )


def _log_odds(
    cosines: np.ndarray, toxic_counts: np.ndarray, example_counts: np.ndarray
) -> float:
    """Return the neighbours' vote as log odds, weighting each by inverse cosine distance and log example count."""
    toxic_rate = 0.0
    if np.count_nonzero(toxic_counts):
        weights = np.log2(1 + example_counts) * cosines / (1 - cosines + _MIN_DISTANCE)
        toxic_rate = (toxic_counts / example_counts) @ weights / weights.sum()
    return math.log((toxic_rate + _VOTE_FLOOR) / (1 - toxic_rate + _VOTE_FLOOR))


def _deduplicate_vectors(vectors: SparseRows) -> tuple[SparseRows, np.ndarray]:
    """Return the distinct rows and the inverse indices that reconstruct the input."""
    seen: dict[bytes, int] = {}
    keys = (terms.tobytes() + weights.tobytes() for terms, weights in vectors.each())
    inverse = np.array([seen.setdefault(key, len(seen)) for key in keys], np.int64)
    return vectors.take(np.unique(inverse, return_index=True)[1]), inverse


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples. Examples with the same vector share one entry, identified by their lowest id.

    The entries are sent to the executors as ``packed_counts``, a Parquet table that is far smaller than their index.
    """

    settings: ToxicitySettings
    vocabulary: pa.Array
    term_weights: np.ndarray
    packed_counts: bytes
    doc_ids: np.ndarray
    toxic: np.ndarray
    examples: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    @property
    def index(self) -> BlockMaxIndex:
        """The search index, built lazily. Each worker has its own copy, so it stores counts to save memory."""
        if "_index" not in vars(self):
            with releasing_memory():
                counts, weighting = _unpack_counts(
                    self.packed_counts, self.term_weights
                )
            with releasing_memory():
                vars(self)["_index"] = BlockMaxIndex(
                    counts, len(self.term_weights), weighting=weighting
                )
        return vars(self)["_index"]

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Vectorise the texts in the TF-IDF space of the index."""
        return _compute_tfidf(_count_terms(texts, self.vocabulary), self.term_weights)

    def _judge_vector(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        rows: np.ndarray,
        cosines: np.ndarray,
    ) -> tuple:
        """Return the neighbours' vote, the terms by descending weight, and the entries and cosines to report."""
        if not len(rows):
            return -math.inf, terms[:0], rows, cosines
        # Exclude the background term, which comes last.
        ranked_terms = terms[(-weights[:-1]).argsort(kind="stable")]
        top_n = self.settings.evidence
        return (
            _log_odds(cosines, self.toxic[rows], self.examples[rows]),
            ranked_terms,
            rows[:top_n],
            cosines[:top_n],
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        """Score a batch of texts, querying the index once per distinct vector."""
        distinct, inverse = _deduplicate_vectors(self.vectors(texts))
        matches = zip(
            distinct.each(),
            self.index.nearest_to_each(distinct, self.settings.neighbours),
            strict=True,
        )
        predictions = (
            self._judge_vector(*vector, *nearest) for vector, nearest in matches
        )
        votes, terms, entries, cosines = zip(*predictions, strict=True)
        rows = np.concatenate(entries)
        cosines = np.concatenate(cosines, dtype=np.float64).clip(max=1)
        evidence = [self.doc_ids[rows], cosines, self.toxic[rows] / self.examples[rows]]
        neighbours = pa.StructArray.from_arrays(evidence, fields=list(_NEIGHBOUR_TYPE))
        columns = [
            sigmoid(self.slope * np.array(votes) + self.offset),
            to_lists(
                self.vocabulary.take(np.concatenate(terms)),
                np.fromiter(map(len, terms), np.int64),
            ),
            to_lists(neighbours, np.fromiter(map(len, entries), np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE)).take(
            inverse
        )

    def judge(self, text: Column | str) -> Column:
        """Return a struct of a whole text's calibrated ``score``, its ``terms`` by weight, and its ``neighbours``.

        Each neighbour has a ``doc_id``, a ``cosine`` similarity and ``toxic``, the toxic fraction of its examples. Ties
        go to the earlier entry. A text that is null or has no letters has no neighbours and scores 0, as does every
        text if the model was fitted without labels.
        """
        return make_text_udf(self._judge, from_arrow_type(_PREDICTION_TYPE))(text)


def _count_words(texts: pa.Array) -> tuple[pa.Array, SparseRows]:
    """Return the distinct words of a slice and their counts per text."""
    words = letter_words(texts)
    return words.distinct, build_count_matrix(
        words.rows, words.codes, len(texts), max(len(words.distinct), 1)
    )


def _deduplicate_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct labelled ``text`` with its lowest ``doc_id`` and the ``toxic`` fraction of its documents.

    Texts are compared by 64-bit hashes, so only those duplicated under the same id have to be shuffled.
    """
    docs = docs.withColumn("digest", xxhash64("text"))
    labelled = join_lookup(docs.drop("text"), labels, ["doc_id"], salt_by=["digest"])
    digests = labelled.groupBy("digest", "doc_id", "toxic").count().groupBy("digest")
    first_doc_aggs = F.min("doc_id").alias("doc_id"), min_by("count", "doc_id").alias(
        "rows"
    )
    digests = materialize(
        digests.agg(*first_doc_aggs, avg("toxic").alias("toxic")), "labelled-texts"
    )

    def join_texts(selected: DataFrame) -> DataFrame:
        return join_lookup(
            docs, selected, ["doc_id", "digest"], salt_by=["text"]
        ).select("doc_id", "text", "toxic")

    unique_texts = join_texts(digests.where("rows = 1"))
    duplicates = digests.where("rows > 1")
    return (
        unique_texts
        if duplicates.isEmpty()
        else unique_texts.union(join_texts(duplicates).distinct())
    )


def _compute_word_weights(labelled: DataFrame, min_significance: float) -> DataFrame:
    """Compute a ``weight`` of up to 1 for each ``word`` that is more common in toxic texts, using all labelled texts.

    The weight is the word's toxic rate in excess of the base rate, times a confidence factor. That factor grows with
    the likelihood ratio, which down-weights rare words that merely co-occur with an insult.
    """

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, COUNTING_SLICE_BYTES):
            words, counts = _count_words(batch["text"])
            doc_freqs = np.bincount(counts.columns).astype(np.float64)
            toxic = np.bincount(
                counts.columns, np.repeat(np.asarray(batch["toxic"]), counts.lengths)
            ).astype(np.float64)
            yield pa.record_batch(
                {"word": words, "toxic": toxic, "clean": doc_freqs - toxic}
            )
            # The empty string is a sentinel key for the totals.
            yield pa.record_batch(
                {
                    "word": [""],
                    "toxic": [toxic.sum()],
                    "clean": [(doc_freqs - toxic).sum()],
                }
            )

    counts = labelled.mapInArrow(
        count_by_label, "word string, toxic double, clean double"
    ).groupBy("word")
    counts = counts.agg(*(F.sum(label).alias(label) for label in ("toxic", "clean")))
    counts = materialize(counts.where("toxic > 0"), "toxic-words")
    totals = counts.where("word = ''").first()
    if totals is None or not totals.clean:
        return empty_table(labelled.sparkSession, "word string, weight double")
    toxic = col("toxic")
    clean = col("clean")
    base_rate = totals.toxic / (totals.toxic + totals.clean)
    rate = toxic / (toxic + clean)
    significance = 2 * (
        toxic * log(rate / base_rate)
        + zeroifnull(clean * log((1 - rate) / (1 - base_rate)))
    )
    ratio = try_divide(expm1(significance / 2), expm1(lit(min_significance / 2)))
    weight = (
        (rate - base_rate)
        / (1 - base_rate)
        * when(significance >= min_significance, 1.0).otherwise(ratio)
    )
    return (
        counts.where("word != ''")
        .select("word", weight.alias("weight"))
        .where("weight > 0")
    )


def _collect_example_words(examples: DataFrame, word_weights: DataFrame) -> pa.Table:
    """Collect the rows of ``word_weights`` whose word occurs in an example, sorted by descending weight."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, COUNTING_SLICE_BYTES):
            yield pa.record_batch({"word": letter_words(batch["text"]).distinct})

    example_words = (
        examples.select("text").mapInArrow(extract_words, "word string").distinct()
    )
    words = word_weights.join(example_words.hint("merge"), "word").toArrow()
    return words.sort_by([("weight", "descending"), ("word", "ascending")])


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed inverse document frequencies over all documents, labelled or not."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An extra slot after the background term holds the total document count.
        doc_freqs = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in row_slices(batches):
            doc_freqs += np.bincount(
                _count_terms(batch["text"], vocabulary).columns,
                minlength=len(doc_freqs),
            )
            doc_freqs[-1] += batch.num_rows
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "count": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "term long, count long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    doc_freqs = np.zeros(len(vocabulary) + 2)
    doc_freqs[np.asarray(totals["term"])] = np.asarray(totals["count"])
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-2]))


def _build_index_entries(
    examples: DataFrame, vocabulary: pa.Array, term_weights: np.ndarray
) -> DataFrame:
    """Return one row per distinct vector, with a hash ``key``, ``examples`` and ``toxic`` counts, and the lowest id."""

    def vectorise(texts: pa.Array) -> pa.Array:
        terms, counts, lengths = _count_terms(texts, vocabulary)
        # Proportional counts give the same unit vector, so divide each row by its GCD.
        counts //= np.repeat(
            np.gcd.reduceat(counts, lengths_to_offsets(lengths)[:-1][lengths > 0]),
            lengths[lengths > 0],
        )
        background = _compute_tfidf(
            SparseRows(terms, counts, lengths), term_weights
        ).dot(is_background)
        columns = [
            to_lists(terms, lengths),
            to_lists(counts.astype(np.int32), lengths),
            pa.array(background),
        ]
        return pa.StructArray.from_arrays(columns, ["terms", "counts", "background"])

    is_background = np.arange(len(term_weights)) == len(vocabulary)
    vector = make_text_udf(
        vectorise, "terms array<int>, counts array<int>, background double"
    )("text")
    vectors = examples.withColumn("text", vector).select("doc_id", "toxic", "text.*")
    aggs = (
        F.min("doc_id").alias("doc_id"),
        F.sum("toxic").alias("toxic"),
        count("*").alias("examples"),
    )
    entries = vectors.groupBy("terms", "counts", "background").agg(*aggs)
    return materialize(
        entries.withColumn("key", xxhash64("terms", "counts")), "toxic-entries"
    )


@releasing_memory()
def _collect_index_entries(
    entries: DataFrame, max_bytes: int
) -> tuple[bytes, dict[str, np.ndarray]]:
    """Collect the packed counts and the other columns of ``_build_index_entries``, in index order."""
    if (entries.agg(F.sum(12 * size("terms"))).first()[0] or 0) > max_bytes:
        raise ValueError(
            f"expected at most {max_bytes:,} bytes of example vectors; raise max_example_bytes"
        )
    # Sort examples with a similar background weight into the same blocks to tighten the block-max bounds.
    table = entries.orderBy(desc("background"), "doc_id", "key").toArrow()
    packed = pa.BufferOutputStream()
    pq.write_table(table.select(["terms", "counts"]), packed, compression="zstd")
    columns = {
        name: np.array(table[name]) for name in ("key", "doc_id", "toxic", "examples")
    }
    return packed.getvalue().to_pybytes(), columns


def _calibrate(
    model: ToxicityModel, entries: DataFrame, keys: np.ndarray
) -> ToxicityModel:
    """Fit Platt scaling on leave-one-out votes, regularised towards slope 1 and offset 0."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = model.settings.neighbours
        index_by_key = {key: index for index, key in enumerate(keys.tolist())}
        chunks = (
            batch.slice(i, _UNPACK_BATCH_SIZE)
            for batch in batches
            for i in range(0, len(batch), _UNPACK_BATCH_SIZE)
        )
        for chunk in chunks:
            samples = []
            matches = model.index.nearest_to_each(
                _compute_tfidf(_read_counts(chunk), model.term_weights), k + 1
            )
            for key, (rows, cosines) in zip(
                chunk["key"].to_pylist(), matches, strict=True
            ):
                entry = index_by_key[key]
                examples = model.examples[rows] - (rows == entry)
                voters = np.flatnonzero(examples)[:k]
                for label, weight in (
                    (1, model.toxic[entry]),
                    (0, model.examples[entry] - model.toxic[entry]),
                ):
                    if weight and len(voters):
                        toxic = (model.toxic[rows] - label * (rows == entry)).clip(
                            0, examples
                        )
                        samples.append(
                            (
                                _log_odds(
                                    cosines[voters], toxic[voters], examples[voters]
                                ),
                                label,
                                weight,
                            )
                        )
            yield pa.record_batch(
                list(np.array(samples).reshape(-1, 3).T),
                names=["vote", "label", "copies"],
            )

    samples = entries.mapInArrow(
        compute_votes, "vote double, label double, copies double"
    ).collect()
    votes, labels, weights = np.array(sorted(samples)).reshape(-1, 3).T
    features = np.column_stack([votes, np.ones(len(votes))])
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ coefs)
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + np.eye(2)
        coefs -= np.linalg.solve(
            hessian, features.T @ (weights * (probabilities - labels)) + coefs - prior
        )
    return replace(
        model, slope=max(float(coefs[0]), _MIN_SLOPE), offset=float(coefs[1])
    )


@releasing_memory()
def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the texts of ``docs(doc_id, text)`` that are labelled 0 or 1 in ``labels(doc_id, toxic)``.

    Null and unmatched labels are ignored, and a document with conflicting labels counts as toxic. Word weights use all
    labelled texts, and document frequencies use all texts. The index holds a sample limited by ``settings``.

    Duplicates add no evidence: a labelled text counts once in the word weights, the sample and the calibration,
    under its lowest id and with the fraction of its documents that are toxic.
    """
    docs = repartition_small_input(select_id_and_text(docs))
    targets = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("toxic").cast("boolean").alias("toxic"),
    )
    targets = (
        targets.dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("toxic"))
    )
    labelled = _deduplicate_texts(docs, materialize(targets, "toxic-labels"))

    sampled_ids = sample_rows(
        labelled.select("doc_id").distinct(), ["doc_id"], settings.max_examples
    )
    sampled_ids = materialize(
        sampled_ids.orderBy("turn").limit(settings.max_examples).select("doc_id"),
        "drawn",
    )
    examples = join_lookup(
        labelled, sampled_ids, ["doc_id"], "left_semi", salt_by=["text"]
    )
    words = _collect_example_words(
        examples, _compute_word_weights(labelled, settings.min_significance)
    )
    vocabulary = words["word"].combine_chunks()
    term_weights = np.asarray(words["weight"]) * _compute_idf(docs, vocabulary)
    term_weights = np.append(term_weights, settings.background_weight)

    entries = _build_index_entries(examples, vocabulary, term_weights)
    packed, columns = _collect_index_entries(entries, settings.max_example_bytes)
    model = ToxicityModel(
        settings,
        vocabulary,
        term_weights,
        packed,
        columns["doc_id"],
        columns["toxic"],
        columns["examples"],
    )
    return _calibrate(model, repartition_small_input(entries), columns["key"])


@dataclass(frozen=True)
class _ModelPickleWrapper:
    """Wrapper that unpickles as ``model``. A plain broadcast would need this package installed on the executors."""

    model: ToxicityModel

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (0 or 1) and the ``judge`` evidence per row, keeping duplicates."""
    # A Python worker caches a broadcast across tasks, so it builds the index only once.
    model_bc = docs.sparkSession.sparkContext.broadcast(_ModelPickleWrapper(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with releasing_memory():
            for batch in row_slices(batches):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "verdict": model_bc.value._judge(batch["text"]),
                    }
                )

    texts = repartition_small_input(
        docs.select("doc_id", sanitize_text("text").alias("text"))
    )
    # With a scalar UDF, the executor would also buffer each text until its prediction is returned.
    scored = texts.mapInArrow(
        score_batches,
        StructType([texts.schema["doc_id"]]).add(
            "verdict", from_arrow_type(_PREDICTION_TYPE)
        ),
    )
    predicted = (col("verdict.score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "verdict.score", predicted, "verdict.terms", "verdict.neighbours"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below ``threshold``, preserving all columns."""
    return repartition_small_input(docs).where(model.judge("text")["score"] < threshold)
