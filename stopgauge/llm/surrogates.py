"""Generate keyed surrogates that preserve an entity's kind, script, gender and format."""

import hashlib
import hmac
import itertools
import string
import unicodedata
from collections.abc import Iterator, Sequence

from stopgauge.llm.entities import GIVEN_NAMES

# After this many collisions, treat the format as exhausted and generate surrogates longer than the original.
FORMAT_PRESERVING_ATTEMPTS = 6
NUMBER_KINDS = ("iban", "card", "national_id", "phone")

# Vowels and consonants used in generated words, by Unicode script.
LETTERS = {
    "LATIN": ("aeiou", "bcdfghklmnprstvwz"),
    "CYRILLIC": ("аеиоуыя", "бвгдзклмнпрстфхчш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνπρτφχ"),
}
# Family name suffixes that are preserved because they indicate gender.
GENDERED_ENDINGS = (
    "dóttir",
    "ová",
    "ova",
    "ska",
    "ski",
    "son",
    "ов",
    "ова",
    "ев",
    "ева",
    "ин",
    "ина",
    "ος",
    "ου",
)


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate an entity's surrogate, which is deterministic for a given ``key`` and ``attempt``."""
    if kind == "given_name":
        return _next_given_name(key, value)
    rng = _KeyedRandom(key, f"{kind}\0{value}\0{attempt}")
    padding = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
    if kind == "email":
        mailbox, _, tld = value.rpartition(".")
        return f"{rng.respell('a' * padding + mailbox)}.{tld}"
    if kind == "family_name":
        suffix = next(
            (suffix for suffix in GENDERED_ENDINGS if value[2:].endswith(suffix)), ""
        )
        return rng.respell(value.removesuffix(suffix) + "an" * padding) + suffix
    if kind == "ip_address":
        return (
            "2001:db8::" + rng.respell("0000:0000:0000:0000")
            if padding
            else _generate_ip_address(rng, value)
        )
    if kind == "card":
        payload = value[0] + rng.respell(value[1:-1] + "0" * padding)
        return payload + _luhn_digit(payload)
    if kind == "iban":
        account = rng.respell(value[4:] + "0" * padding)
        remainder = (
            int("".join(str(int(c, 36)) for c in f"{account}{value[:2]}00")) % 97
        )
        return f"{value[:2]}{98 - remainder:02}{account}"
    prefix_length = _country_code_length(value) if value.startswith("+") else 0
    return value[:prefix_length] + rng.respell(value[prefix_length:] + "0" * padding)


def lay_out_like(kind: str, surrogate: str, mention: str) -> str:
    """Format ``surrogate`` to match the separators or letter case of ``mention``."""
    if kind in NUMBER_KINDS:
        characters = iter(surrogate)
        return "".join(
            next(characters) if c.isalnum() or c == "+" else c for c in mention
        ) + "".join(characters)
    if kind == "email":
        pairs = itertools.zip_longest(surrogate, mention, fillvalue="")
        return "".join(new.upper() if old.isupper() else new for new, old in pairs)
    return surrogate


class _KeyedRandom:
    """Pseudorandom generator using HMAC-SHA256 in counter mode, unpredictable without the key."""

    def __init__(self, key: bytes, context: str) -> None:
        self._numbers = self._stream(key, context.encode())

    def pick(self, options: Sequence):
        return options[next(self._numbers) % len(options)]

    def respell(self, text: str) -> str:
        """Randomise digits and letters, preserving each letter's script, case and vowel/consonant class."""
        return "".join(map(self._like, text))

    def _like(self, character: str) -> str:
        if character.isdigit():
            return self.pick(string.digits)
        if not character.isalpha():
            return character
        script = _unicode_script(character)
        if script not in LETTERS:
            page = map(chr, range(ord(character) & ~0xFF, (ord(character) | 0xFF) + 1))
            return self.pick(
                [c for c in page if c.isalpha() and _unicode_script(c) == script]
            )
        vowels, consonants = LETTERS[script]
        letter = self.pick(
            vowels
            if unicodedata.normalize("NFD", character.lower())[0] in vowels
            else consonants
        )
        return letter.upper() if character.isupper() else letter

    @staticmethod
    def _stream(key: bytes, context: bytes) -> Iterator[int]:
        for counter in itertools.count():
            block = hmac.digest(key, b"%d\0%b" % (counter, context), hashlib.sha256)
            yield from (
                int.from_bytes(block[i : i + 4]) for i in range(0, len(block), 4)
            )


def _unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _next_given_name(key: bytes, name: str) -> str:
    """Return the next name in a keyed cyclic permutation of the names with the same script and gender."""
    candidates = next(
        names.split() for names in GIVEN_NAMES.values() if name in names.split()
    )
    candidates.sort(
        key=lambda candidate: hmac.digest(key, candidate.encode(), hashlib.sha256)
    )
    return candidates[(candidates.index(name) + 1) % len(candidates)]


def _generate_ip_address(rng: _KeyedRandom, address: str) -> str:
    ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(rng.pick(ranges_by_length[len(octet)])) for octet in address.split(".")
    )


def _luhn_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _country_code_length(number: str) -> int:
    """Return the length of "+" and the country code, counting only the region digits of three-digit codes."""
    return 2 if number[1] in "17" else 3
