"""Encode text with a SentencePiece vocabulary using streaming Viterbi, and decode token ids back to text.

For a unigram model, the best path is the most probable segmentation (Kudo, ACL 2018). A BPE model has a merge order
instead of probabilities. Its segmentation is the only one in which every pair of adjacent pieces is reproduced by
applying the merges to that pair's characters (Berglund and van der Merwe, 2023). All BPE pieces therefore get the same
score, and the lattice only allows transitions between such pairs. In both cases the ids match the model's own encoder.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from marketsignals.llm.arrays import lengths_to_offsets, to_lists
from marketsignals.llm.texts import make_text_udf, utf8_bytes
from marketsignals.operators.skew import repartition_small_input

# SentencePiece conventions: the space marker, the decoded form of an unknown id, and the penalty that scores an
# unknown character below every piece.
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10

_MAX_CACHE_SIZE = 400_000
_DECODE_BATCH_SIZE = 256


class _Path:
    """The best Viterbi path to a character boundary, stored as its last piece and a backpointer."""

    def __init__(
        self,
        boundary: int,
        score: float,
        piece: str,
        ids: tuple[int, ...],
        before: _Path | None,
    ) -> None:
        self.boundary = boundary
        self.score = score
        self.piece = piece
        self.ids = ids
        self.before = before

    def trace(self) -> list[int]:
        """Follow the backpointers and return the token ids that have not been emitted yet."""
        piece_ids, node = [], self
        while node.before is not None:
            piece_ids.append(node.ids)
            node = node.before
        return [token_id for ids in reversed(piece_ids) for token_id in ids]


# Piece prefixes that can still be extended, each paired with the best path to its start.
_Window = list[tuple[str, _Path]]


def _find_common_ancestor(paths: Iterable[_Path]) -> _Path:
    """Return the most recent node shared by all paths."""
    frontier = {path.boundary: path for path in paths}
    while len(frontier) > 1:
        parent = frontier.pop(max(frontier)).before
        frontier[parent.boundary] = parent
    return frontier.popitem()[1]


class PieceModel:
    """A SentencePiece vocabulary loaded from the bytes of a ``.model`` file.

    The model is serialised with the tasks, so executors do not need the file.

    Input is not normalised: apply Unicode normalisation first if the model was trained with it. A literal space
    marker in the input is treated as an ordinary unknown character, so that it also survives a round trip.
    """

    def __init__(self, model_file: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_file)
        self.unknown_id = processor.unk_id()
        self.lead = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        self.byte_ids: dict[int, int] = {}
        surfaces, pieces = [], {}
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(token_id):
                self.byte_ids[byte_value := int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes([byte_value]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(
                    _UNKNOWN_SURFACE.encode() if token_id == self.unknown_id else b""
                )
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(token_id):
                    pieces[piece] = token_id
        self.surfaces = pa.array(surfaces, pa.binary())

        scores = [processor.get_score(token_id) for token_id in pieces.values()]
        # BPE scores are integer merge priorities: pieces with higher scores are merged first.
        self.merge_order = (
            dict(zip(pieces, scores, strict=True))
            if all(map(float.is_integer, scores))
            else {}
        )
        if self.merge_order:
            scores = [0.0] * len(scores)
        self.unknown_score = min(scores) - _UNKNOWN_PENALTY
        self.max_length = max(map(len, pieces))
        # Map each piece prefix to (score, ids, can_extend). Only complete pieces have a finite score and ids.
        self.prefixes = {
            piece[:end]: (-inf, (), True)
            for piece in pieces
            for end in range(1, len(piece))
        }
        for (piece, token_id), score in zip(pieces.items(), scores, strict=True):
            self.prefixes[piece] = (score, (token_id,), piece in self.prefixes)
        self._is_inner_pair = np.zeros(1 << 16, bool)
        self._is_inner_pair[
            [a << 8 | b for piece in pieces for a, b in pairwise(piece.encode())]
        ] = True
        self._remembered: dict[str, bytes] = {}
        self._steps: dict[tuple[str, str], bool] = {}

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        """Return whether applying the BPE merges to the characters of two pieces reproduces exactly those pieces."""
        if (allowed := self._steps.get((prev_piece, piece))) is None:
            parts = [*prev_piece, *piece]
            score = self.merge_order.get
            while (
                max(
                    scores := [
                        score(left + right, -inf) for left, right in pairwise(parts)
                    ],
                    default=-inf,
                )
                > -inf
            ):
                merge_index = scores.index(max(scores))
                parts[merge_index] += parts.pop(merge_index + 1)
            if len(self._steps) >= _MAX_CACHE_SIZE:
                self._steps.clear()
            allowed = self._steps[prev_piece, piece] = parts in (
                [prev_piece, piece],
                [piece],
            )
        return allowed

    def _fallback(self, character: str) -> tuple[int, ...]:
        return (
            tuple(self.byte_ids[byte] for byte in character.encode())
            if self.byte_ids
            else (self.unknown_id,)
        )

    def _advance(
        self, window: _Window, path: _Path, character: str
    ) -> tuple[_Window, _Path]:
        """Run one Viterbi step, breaking ties in favour of the path with the longer last piece."""
        next_window = []
        best_score = -inf
        best_edge = None
        for prefix, start in (*window, ("", path)):
            if entry := self.prefixes.get(piece := prefix + character):
                score, ids, can_extend = entry
                if can_extend:
                    next_window.append((piece, start))
                if start.score + score > best_score and (
                    not self.merge_order or self._may_follow(start.piece, piece)
                ):
                    best_score = start.score + score
                    best_edge = (piece, ids, start)
        if path.score + self.unknown_score > best_score:
            best_score = path.score + self.unknown_score
            best_edge = (character, self._fallback(character), path)
        return next_window, _Path(path.boundary + 1, best_score, *best_edge)

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of the best segmentation incrementally as characters are read.

        The window holds at most ``max_length`` prefixes, and only the paths to their starts remain candidates.
        Everything up to the common ancestor of those paths is final, so it is emitted and released.
        """
        window, path, next_check = [], _Path(0, 0.0, "", (), None), self.max_length
        for character in characters:
            window, path = self._advance(window, path, character)
            if path.boundary >= next_check:
                ancestor = _find_common_ancestor(
                    [path, *(start for _, start in window)]
                )
                yield from ancestor.trace()
                ancestor.before = None
                # Back off the check interval while paths do not converge, e.g. in a long run of one letter.
                next_check = path.boundary + max(
                    self.max_length, path.boundary - ancestor.boundary
                )
        yield from path.trace()

    def _encode_runs(self, runs: Sequence[str]) -> list[bytes]:
        """Encode distinct runs as packed token ids, caching runs of up to ``max_length`` characters.

        New cache entries are encoded in sorted order, reusing the states of the prefix shared with the previous run.
        """
        if len(self._remembered) >= _MAX_CACHE_SIZE:
            self._remembered.clear()
        states = [([], _Path(0, 0.0, "", (), None))]
        prev_run = ""
        for run in sorted(
            run
            for run in runs
            if run not in self._remembered and len(run) <= self.max_length
        ):
            while not run.startswith(prev_run[: len(states) - 1]):
                states.pop()
            for character in run[len(states) - 1 :]:
                states.append(self._advance(*states[-1], character))
            self._remembered[run], prev_run = (
                array("i", states[-1][1].trace()).tobytes(),
                run,
            )
        return [
            self._remembered.get(run) or array("i", self.stream(run)).tobytes()
            for run in runs
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as a list of token ids.

        All paths converge between two characters that are never adjacent in a piece, so texts are split into runs
        at those points. The runs are mostly words and repeat often, so each distinct run is encoded only once.
        """
        prefixed = pc.binary_join_element_wise(self.lead, texts.cast(pa.string()), "")
        data, lengths = utf8_bytes(pc.if_else(pc.equal(texts, ""), "", prefixed))
        text_starts = lengths_to_offsets(lengths)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self._is_inner_pair[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ] & (data[1:] & 0xC0 != 0x80)
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        runs = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        runs = runs.dictionary_encode()
        packed_ids = pa.array(
            self._encode_runs(np.asarray(runs.dictionary).tolist()), pa.binary()
        )
        ids, sizes = utf8_bytes(packed_ids.take(runs.indices))
        return to_lists(
            ids.view(np.int32),
            np.diff(lengths_to_offsets(sizes)[np.searchsorted(starts, text_starts)])
            // 4,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = np.asarray(pc.list_flatten(ids).fill_null(-1))
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        lengths = np.asarray(pc.list_value_length(ids).fill_null(0))
        joined = pc.binary_join(
            to_lists(self.surfaces.take(valid_ids), lengths), b""
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace").removeprefix(self.lead) for text in joined],
            pa.string(),
        )


def encode_text(text: Column | str, model: PieceModel) -> Column:
    """Encode the full text as token ids, without control ids. Null or empty text gives an empty array.

    An out-of-vocabulary character is encoded as byte ids, or as the unknown id if the model has no byte fallback.
    """
    return make_text_udf(model.encode, "array<int>")(text)


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    A null array decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids decode as
    the unknown token. Invalid UTF-8 bytes become replacement characters.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                yield model.decode(id_lists[start : start + _DECODE_BATCH_SIZE])

    return arrow_udf(run, "string")(ids)


def tokenize_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row of ``docs(doc_id, text)`` as ``encode_text`` does, then decode it to check the round trip.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to exactly the input
    text, treating null as empty. It is always true for a model with byte fallback. Rows are processed independently,
    so duplicates and null document ids pass through. Other columns are ignored.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(model.decode(ids), texts)], ["ids", "round_trip"]
        )

    encoded_col = make_text_udf(
        encode_and_verify, "ids array<int>, round_trip boolean"
    )("text")
    encoded_df = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", encoded_col.alias("coded")
    )
    return encoded_df.selectExpr(
        "doc_id", "coded.ids", "bigint(size(coded.ids)) AS n_tokens", "coded.round_trip"
    )
