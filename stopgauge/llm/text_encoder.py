"""A ``tokenizers`` wrapper that caches token ids per word when doing so does not change the output."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stopgauge.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    concat_selected_lists,
    lengths_to_offsets,
    split_words,
)

MAX_CACHED_WORDS = 400_000
WORDS_PER_CALL = 500

_PROBE_TEXT = (
    " It's  one\ttext,\n\nwith 12 kinds of\r\nunheardofspace... and, e.g., Stops."
)


class TextEncoder:
    """Encodes word by word if that matches full-text encoding on a probe, and otherwise encodes full texts."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[bytes, bytes] = {}
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *added_tokens])
        self.by_word = self._encode_words(probe).equals(self._encode_texts(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encode_words(texts) if self.by_word else self._encode_texts(texts)

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return unpack_token_ids([self._ids(text) for text in texts.to_pylist()])

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        cache = self._remembered
        # Evict the newest entries first, since frequent words tend to be cached early.
        while len(cache) > MAX_CACHED_WORDS:
            cache.popitem()
        distinct, codes, offsets = split_words(_separate_punctuation(texts))
        words = distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        plain_words, other_words = [], []
        for word in itertools.filterfalse(cache.__contains__, words):
            (plain_words if word.isalpha() and word.islower() else other_words).append(
                word
            )
        for uncached, encode in (
            (plain_words, self._ids_of_plain_words),
            (other_words, self._ids_of_words),
        ):
            for start in range(0, len(uncached), WORDS_PER_CALL):
                cache.update(encode(uncached[start : start + WORDS_PER_CALL]))
        return concat_selected_lists(
            unpack_token_ids(list(map(cache.__getitem__, words))), codes, offsets
        )

    def _ids(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, "<i4"
        ).tobytes()

    def _ids_of_plain_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Encode lowercase ASCII words directly with the model; they need no normalisation or pre-tokenization."""
        tokens = list(map(self._tokenizer.model.tokenize, map(bytes.decode, words)))
        return _pair_words_with_ids(
            words,
            [token.id for word_tokens in tokens for token in word_tokens],
            lengths_to_offsets(map(len, tokens)),
        )

    def _ids_of_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Encode words as a single text to amortise the tokenizer's per-call overhead."""
        text = b" ".join(words).decode()
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_starts = lengths_to_offsets(
            np.fromiter(map(len, text.split(" ")), np.int64) + 1
        )
        token_starts = np.array(
            [*(start for start, _ in encoding.offsets), word_starts[-1]]
        )
        bounds = np.searchsorted(token_starts, word_starts)
        if not np.array_equal(token_starts[bounds], word_starts):
            # Normalisation misaligned the token offsets, so encode each word separately.
            return zip(words, (self._ids(word.decode()) for word in words))
        return _pair_words_with_ids(words, encoding.ids, bounds)


def unpack_token_ids(records: list[bytes]) -> pa.ListArray:
    """Unpack records of little-endian 32-bit integers into an Arrow list array."""
    offsets = lengths_to_offsets(map(len, records)) // 4
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(records), "<i4")
    )


def _pair_words_with_ids(
    words: list[bytes], ids: list[int], bounds: np.ndarray
) -> Iterator[tuple[bytes, bytes]]:
    records = from_flat_bytes(np.array(ids, "<i4").view(np.uint8), 4 * bounds)
    return zip(words, records.to_numpy(zero_copy_only=False).tolist())


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before a full stop or comma that follows a-z, to reduce the number of distinct words."""
    data, offsets = to_flat_bytes(texts)
    positions = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    spaced = from_flat_bytes(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    )
    return spaced.view(pa.large_string())
