import ipaddress
import re

import pytest

from perilune.llm.pii import replace_personal_data
from perilune.llm.pii_entities import GIVEN_NAMES
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# All names, numbers and credentials in this file are synthetic test data.
PII_SAMPLES = {
    "email": "jo.doe42@mail.example.com",
    "email again": "Jo.Doe42@MAIL.example.com",
    "other email": "jo.doe43@mail.example.com",
    "phone": "+1 (319) 555-0132",
    "phone again": "319.555.0132",
    "foreign phone": "+49 30 5550123",
    "card": "4111111111111111",
    "card again": "4111 1111 1111 1111",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "address": "192.0.2.17",
    "social security": "078-05-1120",
    "access key": "AKIA" + "MADEUP2TEST3ONLY",
    "password": "password=e3b3ed3cc85489",
    "token": 'token = "0641917ea4e9feb9"',
    "people": "Maria Lopez met Dr. Quist and John. Later Lopez thanked Maria, and Ms. Lopez left with Quist.",
    "cyrillic": "Ольга Петрова",
}
PII_FREE_TEXT = """Version 2.0.1 of 2024-03-09 costs 1,250.75; see RFC 1234, 1.2.3.4.5, 999.1.1.1 and @home.
The secret: patience. Order 4111111111111112 has shipped."""


def pseudonymize_texts(spark, texts, key="made-up key"):
    result_df = replace_personal_data(documents(spark, enumerate(texts)), key)
    return [row.text for row in result_df.orderBy("doc_id").collect()]


def layout(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def surrogates(spark):
    *texts, pii_free_output = pseudonymize_texts(
        spark,
        [
            *(f"Before: {mention}. After" for mention in PII_SAMPLES.values()),
            PII_FREE_TEXT,
        ],
    )
    assert pii_free_output == PII_FREE_TEXT
    return {
        name: re.fullmatch(r"Before: (.*)\. After", text)[1]
        for name, text in zip(PII_SAMPLES, texts)
    }


def test_replaces_every_value_and_preserves_format(surrogates):
    for name in PII_SAMPLES.keys() - {"people", "cyrillic"}:
        assert surrogates[name] != PII_SAMPLES[name] and layout(
            surrogates[name]
        ) == layout(PII_SAMPLES[name]), name
    prefixes = {
        "phone": "+1 (",
        "foreign phone": "+49 ",
        "access key": "AKIA",
        "password": "password=",
    }
    assert all(surrogates[name].startswith(prefix) for name, prefix in prefixes.items())


def test_surrogates_are_valid(surrogates):
    ipaddress.ip_address(surrogates["address"])
    int(surrogates["token"].split('"')[1], 16)
    luhn_terms = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(surrogates["card"]))
    ]
    assert sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    iban = surrogates["iban"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_format_variants_of_same_entity_share_surrogate(surrogates):
    assert (
        surrogates["email"]
        == surrogates["email again"].lower()
        != surrogates["other email"]
    )
    assert extract_digits(surrogates["phone"]) == "1" + extract_digits(
        surrogates["phone again"]
    )
    assert surrogates["card"] == extract_digits(surrogates["card again"])


def test_name_surrogates_preserve_gender_script_and_coreference(surrogates):
    pattern = r"(\w+) (\w+) met Dr\. (\w+) and (\w+)\. Later \2 thanked \1, and Ms\. \2 left with \3\."
    names = re.fullmatch(pattern, surrogates["people"]).groups()
    assert len({*names, "Maria", "Lopez", "Quist", "John"}) == 8
    assert (
        names[0] in GIVEN_NAMES["latin", "female"].split()
        and names[3] in GIVEN_NAMES["latin", "male"].split()
    )
    given_name, family_name = surrogates["cyrillic"].split()
    assert (
        given_name in GIVEN_NAMES["cyrillic", "female"].split()
        and given_name != "Ольга"
    )
    assert re.fullmatch("[А-Я][а-я]{3}ова", family_name) and family_name != "Петрова"


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    original_ips = [".".join(f"{number:04d}") for number in range(0, 10_000, 10)]
    surrogate_ips = pseudonymize_texts(spark, [" ".join(original_ips)])[0].split()
    assert len(set(surrogate_ips) - set(original_ips)) == len(original_ips) and set(
        map(layout, surrogate_ips)
    ) == {"9.9.9.9"}


def test_handles_edge_case_rows_and_surrogate_depends_on_key(spark, surrogates):
    email = PII_SAMPLES["email"]
    pii_rows = [
        (None, email),
        (905, email),
        (905, email),
        (1, f"{generate_text(30_000, 'long')} {email}"),
    ]
    result_df = replace_personal_data(
        with_conflicting_columns(documents(spark, edge_case_rows() + pii_rows)),
        "another key",
    )
    assert_input_columns_preserved(result_df)
    unchanged_texts = [row.text for row in result_df.filter("n_replaced = 0").collect()]
    assert sorted(unchanged_texts, key=repr) == sorted(
        (row[1] for row in edge_case_rows()), key=repr
    )
    changed_rows = result_df.filter(
        "n_replaced = 1 AND replaced_kinds = array('email')"
    ).collect()
    (surrogate,) = {row.text.split()[-1] for row in changed_rows}
    assert len(changed_rows) == len(pii_rows) and surrogate not in (
        email,
        surrogates["email"],
    )


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize_texts(spark, []) == []
