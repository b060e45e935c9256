"""A double-array trie (Aoe, 1989) with vectorised prefix search from every position of a text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ABSENT = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``. The root is state 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\x01")
        stack = [(0, 0, sorted(values))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[state] = _allocate_slots(occupied, list(children))
            for byte, group in children.items():
                check[base[state] + byte] = state
                stack.append((base[state] + byte, depth + 1, group))

        def to_dense(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied) + 256, default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, ABSENT), to_dense(value, ABSENT))

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and values of all keys found in ``data``, shortest keys first.

        A match starting at ``i`` is limited to ``max_lengths[i]`` bytes, which must be at least one.
        """
        starts = np.arange(len(data), dtype=np.int32)
        states = np.zeros(len(data), np.int32)
        depth = 0
        while len(starts):
            targets = self.base[states] + data[starts + depth]
            has_transition = self.check[targets] == states
            starts = starts[has_transition]
            states = targets[has_transition]
            depth = depth + 1
            values = self.value[states]
            yield starts[values != ABSENT], values[values != ABSENT]
            can_extend = max_lengths[starts] > depth
            starts = starts[can_extend]
            states = states[can_extend]


def _allocate_slots(occupied: bytearray, labels: list[int]) -> int:
    """Find a base that maps all ``labels`` (sorted ascending) to free slots, and mark those slots occupied.

    Only the last few hundred slots are searched, since earlier ones are nearly all occupied.
    """
    slot = max(labels[0], occupied.rfind(1) - 512)
    occupied.extend(bytes(max(0, occupied.rfind(1) + 1024 - len(occupied))))
    while True:
        slot = occupied.index(0, slot)
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            break
        slot += 1
    for label in labels:
        occupied[base + label] = 1
    return base
