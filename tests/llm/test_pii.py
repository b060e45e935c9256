"""All names, addresses and numbers in these tests are synthetic."""

import re

import pytest

from stopgauge.llm.entities import GIVEN_NAMES
from stopgauge.llm.pii import replace_personal_data
from stopgauge.llm.surrogates import generate_surrogate
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    assert_handles_empty_input,
    documents,
)

KEY = b"a key for tests"
PII_SAMPLES = {
    "Zoé.b75@mail8.example.com": "email",
    "+1 (621) 555-0174": "phone",
    "+31 20 555 01 23": "phone",
    "4000 1234 5678 9010": "card",
    "9436346619525194": "card",
    "203.0.113.71": "ip_address",
    "000-12-3456": "national_id",
    "NL00 TEST 0123 4567 89": "iban",
}
TEXTS = [
    "😀 " + ", then ".join(PII_SAMPLES) + ".",
    "Call +1-621-555-0174 or ZOÉ.B75@mail8.example.com, card 4000123456789010!!",
    "Mary Testwood met Dr. Madeup. Later Testwood wrote to Mary, not to Maryland. Иван Тестов и Анна Тестова.",
    "Version 1.2.3.4.5 of 2024-01-15 cost 1,000,000.00; see 999.1.1.1, Mary, deadbeef1234567890123456 or a@b.",
]


def outline(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


@pytest.fixture(scope="module")
def result(spark):
    return replace_personal_data(
        documents(spark, [*enumerate(TEXTS), (1, TEXTS[1]), *EDGE_CASE_ROWS]), KEY
    )


@pytest.fixture(scope="module")
def rows(result) -> dict:
    return {row.doc_id: row for row in result.collect()}


def test_surrogates_preserve_entity_type_and_format(rows):
    entities = rows[0].entities
    assert {TEXTS[0][e.start : e.end]: e.kind for e in entities} == PII_SAMPLES
    assert (
        outline(rows[0].text) == outline(TEXTS[0])
        and rows[0].text.count(", then ") == len(PII_SAMPLES) - 1
    )
    assert not any(mention in rows[0].text for mention in PII_SAMPLES)
    card, iban = (entities[index].surrogate.replace(" ", "") for index in (3, 7))
    assert (
        sum(
            sum(divmod(int(d) * (1 + position % 2), 10))
            for position, d in enumerate(reversed(card))
        )
        % 10
        == 0
    )
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_surrogate_is_consistent_across_case_and_formatting(rows):
    def get_normalized_surrogates(doc_id: int) -> set[str]:
        return {
            re.sub("[ ()-]", "", entity.surrogate.lower())
            for entity in rows[doc_id].entities
        }

    assert len(get_normalized_surrogates(1)) == 3 and get_normalized_surrogates(
        1
    ) < get_normalized_surrogates(0)
    assert outline(rows[1].text) == outline(TEXTS[1])


def test_name_surrogates_preserve_gender_script_and_coreference(rows):
    pattern = r"(\w+) (\w+) met Dr\. (\w+)\. Later \2 wrote to \1, not to Maryland\. "
    pattern += r"(\w+) ([А-я]+ов) и (\w+) ([А-я]+ова)\."
    names = re.fullmatch(pattern, rows[2].text).groups()
    assert not any(
        new == old for new, old in zip(names, re.fullmatch(pattern, TEXTS[2]).groups())
    )
    for index, group in {
        0: ("latin", "female"),
        3: ("cyrillic", "male"),
        5: ("cyrillic", "female"),
    }.items():
        assert names[index] in GIVEN_NAMES[group].split()


def test_clean_and_edge_case_rows_are_unchanged(result):
    assert_same_rows(
        result.filter("size(entities) = 0").select("doc_id", "text"),
        [(3, TEXTS[3]), *EDGE_CASE_ROWS],
    )
    assert result.filter("doc_id = 1").count() == 2
    assert_preserves_extra_columns(result)


def test_surrogates_are_unique_and_disjoint_from_inputs_in_small_value_space(spark):
    addresses = [f"{a}@{b}.example" for a in range(10) for b in range(7)]
    replaced_df = replace_personal_data(
        documents(spark, list(enumerate(addresses * 2))), KEY
    )
    texts = dict(replaced_df.select("doc_id", "text").collect())
    assert len(set(texts.values())) == len(addresses) and not set(texts.values()) & set(
        addresses
    )
    assert all(texts[n] == texts[n + len(addresses)] for n in range(len(addresses)))


def test_surrogates_are_deterministic_per_key():
    first, second, with_other_key = (
        generate_surrogate(key, "card", "4000123456789010", 0)
        for key in (KEY, KEY, b"another")
    )
    assert first == second != with_other_key
    for names in map(str.split, GIVEN_NAMES.values()):
        assert sorted(
            generate_surrogate(KEY, "given_name", name, 0) for name in names
        ) == sorted(names)


def test_empty_table(spark):
    assert_handles_empty_input(spark, lambda df: replace_personal_data(df, KEY))
