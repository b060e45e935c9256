"""Executor-side logic for ``near_dedup``: sketch texts and compare shingle sets within a bounded tile."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stopgauge.llm.batches import (
    to_flat_bytes,
    lengths_to_offsets,
    split_words,
    text_slices,
)
from stopgauge.llm.set_sketch import REGISTER_DTYPE, SetSketch

_WORD_ORDER_FACTOR = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_words`` words.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    words, codes, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[codes]
    sets = []
    for word_hashes in np.split(hashes, offsets[1:-1]):
        n_shingles = max(1, len(word_hashes) - shingle_words + 1)
        shingles = word_hashes[:n_shingles]
        for offset in range(1, min(shingle_words, len(word_hashes))):
            shingles = (
                shingles * np.uint64(_WORD_ORDER_FACTOR)
                + word_hashes[offset : offset + n_shingles]
            )
        shingles = np.sort(shingles)
        sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return sets


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A tile is a table of shingle sets. Two of its rows are compared only if they differ in both ``side``
    and ``component``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch: SetSketch = SetSketch()

    def sketch_texts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with the ``size``, ``digest`` and ``registers`` of its shingle set."""
        for chunk in (
            batch[part] for batch in batches for part in text_slices(batch["text"])
        ):
            sets = shingle_sets(chunk["text"], self.shingle_words)
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name]
                        for name in chunk.column_names
                        if name != "text"
                    },
                    "size": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "registers": [
                        registers.tobytes() for registers in self.sketch.registers(sets)
                    ],
                }
            )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows whose sketches indicate at least one candidate match within the tile."""
        sketches = _TileSketches(self, tile)
        has_candidate = np.zeros(len(tile), bool)
        for row in range(len(tile) - 1):
            candidates = sketches.partners(
                row, among=~(has_candidate & has_candidate[row])
            )
            has_candidate[candidates] = True
            has_candidate[row] |= len(candidates) > 0
        return tile.filter(has_candidate)

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges (``src``, ``dst``) between components that form a spanning forest of the tile's matches.

        Each edge is verified against the full shingle sets. Rows that are already connected are not compared.
        """
        sketches = _TileSketches(self, tile)
        sizes = sketches.sizes
        components = sketches.components
        texts = tile["text"].combine_chunks()
        sets = [
            hashes
            for part in text_slices(texts)
            for hashes in shingle_sets(texts[part], self.shingle_words)
        ]
        shingles = pa.array(np.concatenate(sets)).dictionary_encode()
        shingle_ids = pa.LargeListArray.from_arrays(
            lengths_to_offsets(sizes), shingles.indices
        )
        in_query = np.zeros(len(shingles.dictionary), bool)
        sources, targets = [], []
        for row in range(len(tile) - 1):
            candidates = sketches.partners(row)
            if not len(candidates):
                continue
            query_set = shingle_ids[row].values.to_numpy()
            candidate_sets = shingle_ids.take(candidates)
            in_query[query_set] = True
            overlap = np.add.reduceat(
                in_query[candidate_sets.values.to_numpy()],
                candidate_sets.offsets.to_numpy()[:-1],
                dtype=np.int64,
            )
            in_query[query_set] = False
            matches = candidates[
                100 * overlap
                >= self.percent * (sizes[row] + sizes[candidates] - overlap)
            ]
            matched_components = np.unique(components[matches])
            sources += [components[row]] * len(matched_components)
            targets += matched_components.tolist()
            components[np.isin(components, matched_components)] = components[row]
        return pa.table(
            {"src": pa.array(sources, pa.int64()), "dst": pa.array(targets, pa.int64())}
        )


class _TileSketches:
    def __init__(self, similarity: Similarity, tile: pa.Table) -> None:
        self._percent = similarity.percent
        self._sketch = similarity.sketch
        self._sides = tile["side"].to_numpy()
        self._registers = (
            to_flat_bytes(tile["registers"].combine_chunks())[0]
            .view(REGISTER_DTYPE)
            .reshape(len(tile), -1)
        )
        self.sizes = tile["size"].to_numpy()
        self.components = tile["component"].to_numpy().copy()

    def partners(self, row: int, among: np.ndarray | bool = True) -> np.ndarray:
        """Return the indices of candidate matches after ``row`` that pass the set size and sketch filters."""
        size, sizes = self.sizes[row], self.sizes
        eligible = (
            among
            & (self._sides != self._sides[row])
            & (self.components != self.components[row])
        )
        rows = row + 1 + np.flatnonzero(eligible[row + 1 :])
        rows = rows[
            100 * np.minimum(size, sizes[rows])
            >= self._percent * np.maximum(size, sizes[rows])
        ]
        if not len(rows):
            return rows
        size_ratios = size / (size + sizes[rows])
        return rows[
            self._sketch.may_reach(
                self._percent / 100,
                self._registers[row],
                self._registers[rows],
                size_ratios,
            )
        ]
