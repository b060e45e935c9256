"""SentencePiece encoding with unigram Viterbi search (Kudo, 2018), and decoding. Neither needs a shuffle.

Text is not normalised and out-of-vocabulary characters fall back to byte pieces, so the round trip is
lossless, even for a literal whitespace marker.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor

from stopgauge.frames import with_column_no_pushdown
from stopgauge.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    concat_selected_lists,
    lengths_to_offsets,
    slices_by_weight,
    text_slices,
)
from stopgauge.llm.documents import unwrap_documents, wrap_documents, input_text
from stopgauge.llm.trie import DoubleArrayTrie

SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
FALLBACK_PENALTY = 10.0
LATTICE_BYTES = 1 << 17
DECODE_BATCH_IDS = 1 << 20


class UnigramModel:
    """A vocabulary of pieces with log probabilities. Its size is independent of the corpus.

    ``surfaces`` holds the decoded bytes of each id, ``scores`` the log probability of each id that
    can match text, and ``byte_ids`` the fallback id for each of the 256 byte values.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
    ) -> None:
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lengths = np.array([len(surface) for surface in surfaces], np.int32)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._trie = DoubleArrayTrie.of({surfaces[piece]: piece for piece in scores})

        # Apply the byte fallback penalty once per character, on its leading byte.
        self.scores = np.full(len(surfaces), min(scores.values()) - FALLBACK_PENALTY)
        self.scores[self._byte_ids[0x80:0xC0]] = 0
        self.scores[list(scores)] = list(scores.values())

        self._in_one_piece = np.zeros(1 << 16, bool)
        byte_pairs = [
            a << 8 | b
            for piece in scores
            for a, b in zip(surfaces[piece], surfaces[piece][1:])
        ]
        self._in_one_piece[byte_pairs] = True

    @classmethod
    def from_file(cls, model_file: str | os.PathLike) -> UnigramModel:
        """Load the vocabulary of a SentencePiece model, which must have byte fallback enabled.

        BPE models have piece ranks instead of probabilities, so probabilities are estimated with Zipf's
        law. The ids still match the model's, but the segmentation may differ from that of its merges.
        """
        model = SentencePieceProcessor(model_file=os.fspath(model_file))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte pieces to fall back on")
        surfaces, scores = [], {}
        for piece in range(model.get_piece_size()):
            if model.is_byte(piece):
                surfaces.append(bytes([byte_ids.index(piece)]))
            elif model.is_unknown(piece):
                surfaces.append(UNKNOWN_SURFACE.encode())
            elif model.is_control(piece) or model.is_unused(piece):
                surfaces.append(b"")
            else:
                surfaces.append(
                    model.id_to_piece(piece).replace(SPACE_MARKER, " ").encode()
                )
                scores[piece] = model.get_score(piece)
        if all(score.is_integer() for score in scores.values()):
            weights = 1 / np.arange(1, len(scores) + 1)
            scores = dict(zip(scores, np.log(weights / weights.sum())))
        return cls(surfaces, scores, byte_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the most probable token ids for each text, after prefixing non-empty texts with a space.

        Texts are split between any two bytes that are never adjacent within a piece. No piece can span such
        a boundary, so segments are deduplicated and searched independently.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = to_flat_bytes(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._in_one_piece[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_flat_bytes(data, boundaries).dictionary_encode()
        chunks = slices_by_weight(
            pc.binary_length(segments.dictionary).to_numpy(), LATTICE_BYTES
        )
        empty_paths = pa.array([], pa.list_(pa.int32()))
        paths = pa.concat_arrays(
            [
                empty_paths,
                *(self._best_paths(segments.dictionary[chunk]) for chunk in chunks),
            ]
        )
        return concat_selected_lists(
            paths, segments.indices, np.searchsorted(boundaries, offsets)
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of ids and strip the leading space. Invalid UTF-8 is replaced with U+FFFD."""
        data, piece_offsets = to_flat_bytes(self._surfaces.take(token_ids.flatten()))
        offsets = piece_offsets[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            text.decode(errors="replace").removeprefix(" ")
            for text in from_flat_bytes(data, offsets).to_pylist()
        ]

    def _best_paths(self, segments: pa.Array) -> pa.ListArray:
        """Run a vectorised backward Viterbi search over all segments, preferring the longer piece on ties."""
        data, offsets = to_flat_bytes(segments)
        if len(segments) == 1:
            return pa.array([self._best_long_path(data)], pa.list_(pa.int32()))
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        remaining = remaining.astype(np.min_scalar_type(remaining.max()))
        starts, pieces = self._lattice(data, remaining)

        order = np.argsort(remaining[starts], kind="stable")
        starts, pieces = starts[order], pieces[order]
        end_node = len(data)
        ends = np.where(
            self._lengths[pieces] == remaining[starts],
            end_node,
            starts + self._lengths[pieces],
        )
        best_score = np.append(np.full(len(data), -np.inf), 0)
        best_edge = np.zeros(len(data), np.int64)
        steps = lengths_to_offsets(np.bincount(remaining[starts])[1:])
        for low, high in zip(steps, steps[1:]):
            positions = starts[low:high]
            totals = self.scores[pieces[low:high]] + best_score[ends[low:high]]
            np.maximum.at(best_score, positions, totals)
            best_indices = np.flatnonzero(totals == best_score[positions])
            np.maximum.at(best_edge, positions[best_indices], best_indices + low)

        on_path = np.zeros(len(data), bool)
        frontier = offsets[:-1]
        while len(frontier):
            on_path[frontier] = True
            frontier = ends[best_edge[frontier]]
            frontier = frontier[frontier != end_node]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(on_path)[offsets].astype(np.int32),
            pieces[best_edge[on_path]],
        )

    def _best_long_path(self, data: np.ndarray) -> list[int]:
        """Run the Viterbi search on a single segment of any length, building its lattice in chunks."""
        best_score = array("d", [-np.inf]) * len(data) + array("d", [0])
        best_piece = array("i", [0]) * len(data)
        scores = self.scores.tolist()
        lengths = self._lengths.tolist()
        for offset in reversed(range(0, len(data), LATTICE_BYTES)):
            chunk = data[offset : offset + LATTICE_BYTES + max(lengths)]
            starts, pieces = self._lattice(chunk, np.arange(len(chunk), 0, -1))
            order = np.argsort(-starts, kind="stable")[
                np.count_nonzero(starts >= LATTICE_BYTES) :
            ]
            for start, piece in zip(
                (offset + starts[order]).tolist(), pieces[order].tolist()
            ):
                if (
                    total := scores[piece] + best_score[start + lengths[piece]]
                ) >= best_score[start]:
                    best_score[start], best_piece[start] = total, piece
        path, position = [], 0
        while position < len(data):
            path.append(best_piece[position])
            position += lengths[path[-1]]
        return path

    def _lattice(
        self, data: np.ndarray, room: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of each matching piece, shortest first, with a byte fallback at every position."""
        fallback = np.arange(len(data), dtype=np.int32), self._byte_ids[data]
        return tuple(
            map(np.concatenate, zip(fallback, *self._trie.matches(data, room)))
        )


def encode_pieces(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``token_ids``, the most probable segmentation of each full text, and its length ``n_tokens``.

    A null or empty text produces no tokens. Rows are encoded independently, regardless of document id.
    See the ``documents`` module for other edge cases.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            model.encode(texts[chunk])
            for texts in batches
            for chunk in text_slices(texts)
        )

    encoded = with_column_no_pushdown(
        wrap_documents(documents), "ids", encode(input_text())
    )
    return unwrap_documents(
        encoded, token_ids=col("ids"), n_tokens=size("ids").cast("long")
    )


def decode_pieces(df: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from each row's ``token_ids``.

    Null lists, null ids and control pieces decode to an empty string. An out-of-range id raises an
    error, since it means the ids came from a different model.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            for chunk in slices_by_weight(
                token_ids.value_lengths().fill_null(0).to_numpy(), DECODE_BATCH_IDS
            ):
                yield pa.array(model.decode(token_ids[chunk]), pa.string())

    return df.withColumn("decoded", decode(col("token_ids").cast("array<int>")))
