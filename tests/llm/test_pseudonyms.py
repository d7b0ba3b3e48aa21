"""Pseudonymization is format-preserving, consistent and reversible. All numbers, addresses and keys are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from closequarters.llm import queries
from closequarters.llm.documents import read_table
from closequarters.llm.feistel import permuted
from closequarters.llm.pseudonyms import pseudonymize
from tests.comparison import assert_same_rows, sorted_column_values, to_records
from tests.llm.corpus import make_documents, make_edge_case_rows, uses_python_udf

KEY = "a key for tests"
VALID_PII_TYPES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "DE89370400440532013000": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "1-202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip_address",
    "10.255.100.9": "ip_address",
    "2020-03-25": "date",
    "25.03.2020": "date",
    "03/25/2020": "date",
    "25/03/2020": "date",
    "25 March 2020": "date",
    "March 25, 2020": "date",
    "2000-02-29": "date",
    "Jo.Doe7@mail.example.com": "email",
    "jo.doe7@mail.example.com": "email",
}
INVALID_PII_VALUES = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-45-6789",
    "123-00-6789",
    "256.1.1.1",
    "1.2.3.4.5",
    "2021-02-29",
    "2020-13-01",
    "31.04.2020",
    "00/00/2020",
    "1899-12-31",
    "x4111111111111111",
    "version 2.0.",
    "12345",
    "+12",
    "a@b",
]


def run_pseudonymization(spark, texts, key=KEY, inverse=False):
    rows = to_records(
        pseudonymize(make_documents(spark, enumerate(texts)), key, inverse)
    )
    return sorted(rows, key=lambda row: row["doc_id"])


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = run_pseudonymization(
        spark, [f"see ({value}), twice: {value}." for value in VALID_PII_TYPES]
    )
    assert [row["kinds"] for row in rows] == [
        [pii_type, pii_type] for pii_type in VALID_PII_TYPES.values()
    ]
    return {
        value: re.fullmatch(r"see \((.+)\), twice: \1\.", row["text"])[1]
        for value, row in zip(VALID_PII_TYPES, rows)
    }


def digits(value):
    return re.sub(r"\D", "", value)


def test_pseudonyms_change_values_and_preserve_format(pseudonyms):
    def get_format_mask(value):
        return re.sub(
            "[a-z]",
            "a",
            re.sub(
                "[A-Z]",
                "A",
                re.sub(r"\d", "9", re.sub("[A-Z][a-z]{2,} ", "May ", value)),
            ),
        )

    assert all(
        value != pseudonym and get_format_mask(value) == get_format_mask(pseudonym)
        for value, pseudonym in pseudonyms.items()
    )


def test_pseudonyms_are_valid(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        if VALID_PII_TYPES[value] == "card":
            luhn_terms = (
                int(digit) * (1 + i % 2)
                for i, digit in enumerate(reversed(digits(pseudonym)))
            )
            assert (
                sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
                and pseudonym[0] == value[0]
            )
        elif VALID_PII_TYPES[value] == "iban":
            rotated = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert (
                int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1
            )
        elif VALID_PII_TYPES[value] == "ip_address":
            assert ipaddress.ip_address(pseudonym).version == 4


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    def have_same_pseudonym(normalize, *values):
        return len({normalize(pseudonyms[value]) for value in values}) == 1

    assert have_same_pseudonym(
        digits, "4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"
    )
    assert have_same_pseudonym(
        digits, "DE89370400440532013000", "DE89 3704 0044 0532 0130 00"
    )
    assert have_same_pseudonym(
        lambda number: digits(number)[-10:],
        "+1 (202) 555-0143",
        "202.555.0143",
        "1-202-555-0143",
    )
    assert have_same_pseudonym(
        str.lower, "Jo.Doe7@mail.example.com", "jo.doe7@mail.example.com"
    )
    date_formats = (
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d %B %Y",
        "%B %d, %Y",
    )
    assert (
        len(
            {
                datetime.strptime(pseudonyms[date(2020, 3, 25).strftime(fmt)], fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


def test_reversal_requires_the_original_key(spark, pseudonyms):
    text = " ".join([*VALID_PII_TYPES, *INVALID_PII_VALUES, "2020-03-25T10:30"])
    (pseudonymized_row,) = run_pseudonymization(spark, [text])
    assert pseudonymized_row["text"] == " ".join(
        [*pseudonyms.values(), *INVALID_PII_VALUES, f"{pseudonyms['2020-03-25']}T10:30"]
    )
    assert (
        run_pseudonymization(spark, [pseudonymized_row["text"]], inverse=True)[0][
            "text"
        ]
        == text
    )
    (wrong_key_row,) = run_pseudonymization(
        spark, [pseudonymized_row["text"]], "another key", inverse=True
    )
    assert sum(value in wrong_key_row["text"] for value in VALID_PII_TYPES) <= 1


def test_distinct_dates_map_to_distinct_valid_dates(spark):
    dates = [str(date(1999, 1, 1) + timedelta(days=offset)) for offset in range(800)]
    assert len(
        {date.fromisoformat(row["text"]) for row in run_pseudonymization(spark, dates)}
    ) == len(dates)


def test_feistel_network_permutes_entire_domain(spark):
    values = F.expr("array(int(id % 3) + 1, int(id div 3 % 7) * 10, int(id div 21))")
    alphabets = F.expr("array(array(1, 2, 3), sequence(0, 60, 10), sequence(0, 9))")
    rows = to_records(
        spark.range(210).select(
            values.alias("old"), permuted(values, alphabets, F.lit(KEY)).alias("new")
        )
    )
    assert sorted_column_values(rows, "new") == sorted_column_values(rows, "old")
    assert sum(row["new"] == row["old"] for row in rows) < 6


def test_rows_without_pii_are_unchanged(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "7" * 100_000),
        (21, "a." * 50_000 + "@"),
        (22, "1 " * 50_000),
    ]
    expected = [
        {"doc_id": doc_id, "text": text, "n_replaced": 0, "kinds": []}
        for doc_id, text in rows
    ]
    assert_same_rows(pseudonymize(make_documents(spark, rows), KEY), expected)
    assert pseudonymize(make_documents(spark, []), KEY).isEmpty()


def test_query_replaces_sample_pii_and_is_reversible(spark, sample_dir, configure):
    configure(queries.PSEUDONYM_KEY_SETTING, KEY)
    docs_df = read_table(spark, sample_dir, "documents")
    pseudonymized_df = queries.pseudonymized_documents(spark, sample_dir)
    assert not uses_python_udf(pseudonymized_df)
    pii_pattern = r"[\w.]+@[\w.]+\.com|\+1 \(\d+\) \d+-\d+|\b\d+\.\d+\.\d+\.\d+\b"
    before, after = (
        set(re.findall(pii_pattern, " ".join(sorted_column_values(df, "text"))))
        for df in (docs_df, pseudonymized_df)
    )
    assert len(before) == len(after) > 20 and not before & after
    assert_same_rows(
        pseudonymize(pseudonymized_df, KEY, inverse=True).select("doc_id", "text"),
        docs_df.select("doc_id", "text"),
    )
