"""Brute-force reference implementations that compute each operator's expected output."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests import brute_force
from tests.llm.corpora import Corpus, id_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def runs(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def without_shared_lines(corpus: Corpus) -> list[tuple]:
    """Deduplicate lines across documents.

    Return each document's ID, original line count, removed line count and remaining text.
    """

    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in corpus:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    result = []
    for doc_id, text in corpus:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return result


def compute_quality_metrics(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    counts = Counter(ngrams := runs(words, 5))
    n_repeated_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    is_low_quality = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        is_low_quality,
    )


def find_generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    spans = [
        (secret_type, *match.span())
        for secret_type, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_near_duplicate_groups(corpus: Corpus, shingle_size: int) -> list[tuple]:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least 0.8.

    Return each document's ID, its shingle count, its cluster's smallest ID and whether the two IDs match.
    """
    tokenized_docs = [WORD.findall(lower(text)) for _, text in corpus]
    shingle_sets = [
        set(runs(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized_docs
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 4 * len(b) <= 5 * len(a)
        and 4 * len(a) <= 5 * len(b)
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    roots = brute_force.components(range(len(corpus)), edges)
    members = defaultdict(list)
    for index, root in roots.items():
        members[root].append(corpus[index][0])
    cluster_ids = [
        min(members[roots[index]], key=id_order) for index in range(len(corpus))
    ]
    return [
        (doc_id, len(shingles), cluster_id, doc_id == cluster_id)
        for (doc_id, _), shingles, cluster_id in zip(corpus, shingle_sets, cluster_ids)
    ]


def without_repeats(corpus: Corpus, window: int, keep_first: bool) -> list[tuple]:
    """Remove duplicate substrings and return each document's ID, removed spans and remaining bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    counts, first_occurrences = Counter(), {}
    for doc_id, text in sorted(encoded_docs, key=lambda row: id_order(row[0])):
        for start in range(len(text) - window + 1):
            counts[ngram_hash := hash(text[start : start + window])] += 1
            if keep_first:
                first_occurrences.setdefault(ngram_hash, (doc_id, start))
    result = []
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            ngram_hash = hash(text[start : start + window])
            if counts[ngram_hash] > 1 and first_occurrences.get(ngram_hash) != (
                doc_id,
                start,
            ):
                removal_mask[start : start + window] = b"\x01" * window
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        result.append(
            (
                doc_id,
                spans,
                b"".join(
                    text[slice(*match.span())]
                    for match in re.finditer(b"\x00+", removal_mask)
                ),
            )
        )
    return result


def contamination(corpus: Corpus, benchmark: Corpus) -> list[tuple]:
    """Return each document's ID, word count, contaminated word count and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = TERM.findall(lower(text))
        for ngram in runs(words, min(10, len(words))) if words else ():
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    result = []
    for doc_id, text in corpus:
        words = TERM.findall(lower(text))
        matched_positions = set()
        matched_item_ids = set()
        for ngram_size in ngram_sizes:
            for start, ngram in enumerate(runs(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids.update(item_ids_by_ngram[ngram])
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return result


def compute_conversation_digests(turns: list[tuple]) -> list[tuple]:
    """Return each conversation's ID, turn count, transcript digest, and assistant text length and digest."""
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn_index, role, text in turns:
        turns_by_conv_id[conv_id].append((id_order(turn_index), role or "", text or ""))
    result = []
    for conv_id, conv_turns in turns_by_conv_id.items():
        transcript = "".join(
            f"{role}\n{text}\n" for _, role, text in sorted(conv_turns)
        )
        target_text = "".join(
            text for _, role, text in sorted(conv_turns) if role == "assistant"
        )
        result.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(target_text),
                sha256(target_text),
            )
        )
    return result
