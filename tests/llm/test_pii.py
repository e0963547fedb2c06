"""Tests for PII detection against a regex baseline. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from shelfmatch.llm import queries
from shelfmatch.llm.pii import (
    IBAN_COUNTRIES_BY_LENGTH,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpora import to_sorted_tuples, table, with_edge_case_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_scores(spark, texts):
    pii_rows = find_personal_data(table(spark, list(enumerate(texts)))).collect()
    return [
        {(span.kind, row.text[span.start : span.end]): span.score for span in row.spans}
        for row in sorted(pii_rows, key=lambda row: row.doc_id)
    ]


def test_base_pii_types_match_baseline_on_random_and_edge_case_texts(spark):
    parts = [
        *"@@..-- ++()1234",
        "😀",
        "é",
        "\n",
        "a",
        "b_c",
        "256",
        "0000000000007",
        "sample ",
    ]
    parts += [
        "x@y.z",
        "4111 1111 1111 1111",
        "10.0.0.1",
        "+49 30 1234567",
        "99999999999999",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(600)]
    rows = with_edge_case_rows(
        [*texts, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "300.1.2.3.4"]
    )
    actual = find_personal_data(table(spark, rows)).collect()
    assert to_sorted_tuples(
        (r.doc_id, [s[:3] for s in r.spans if s.kind in BASELINE_DETECTORS])
        for r in actual
    ) == to_sorted_tuples((doc_id, find_baseline_spans(text)) for doc_id, text in rows)


def test_validates_checksums_and_scores_by_context(spark):
    (
        valid_iban,
        invalid_iban,
        no_context,
        with_context,
        invalid_ssn,
        credentials,
        server_ip,
        version_ip,
        bare_ip,
    ) = collect_pii_scores(
        spark,
        [
            "pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000",
            "pay GB83 WEST 1234 5698 7654 32",
            f"219-09-9999, 555-123-4567 and {'a1' * 20}",
            "Call 555-123-4567. SSN: 219-09-9999",
            "SSN 000-12-3456",
            f'AKIA{"A1" * 8} api_token = "{"a1" * 20}"',
            "server 10.0.0.1",
            "version 10.0.0.1",
            "10.0.0.1",
        ],
    )
    assert [value for kind, value in valid_iban if kind == "iban"] == [
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
    ]
    assert invalid_iban == no_context == invalid_ssn == {}
    assert with_context == {
        ("ssn", "219-09-9999"): 0.75,
        ("local_phone", "555-123-4567"): 0.65,
    }
    assert [kind for kind, _ in credentials] == ["access_key", "secret"]
    assert [*server_ip.values(), *bare_ip.values(), *version_ip.values()] == [
        1.0,
        0.75,
        0.55,
    ]


def test_ibans_of_every_length_exclude_trailing_bic_or_amount(spark):
    def make_iban(country, length):
        bban = "1234567890" * 3
        number = int(
            "".join(str(int(char, 36)) for char in f"{bban[: length - 4]}{country}00")
        )
        return f"{country}{98 - number % 97:02}{bban}"[:length]

    compact_ibans = [
        make_iban(countries[:2], length)
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    ibans = compact_ibans + [
        " ".join(re.findall("..?.?.?", value)) for value in compact_ibans
    ]
    cases = [
        (value, suffix) for value in ibans for suffix in (" BIC ABCDEFGH", " 250 EUR")
    ]
    cases.append((make_iban("ZZ", 21), " of an unlisted country"))
    actual = collect_pii_scores(
        spark, [f"to {value}{suffix}" for value, suffix in cases]
    )
    assert [[value for kind, value in spans if kind == "iban"] for spans in actual] == [
        [value] for value, _ in cases
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 500_000 + "@",
        "1 " * 250_000,
        "1" * 500_000 + ".1",
        "é a@b.co" * 30_000,
    ]
    masked_df = mask_personal_data(
        find_personal_data(table(spark, list(enumerate(texts)))), "#"
    )
    rows = sorted(masked_df.selectExpr("doc_id", "size(spans)", "text").collect())
    assert [row[1] for row in rows] == [0, 0, 0, 30_000]
    assert [row[2] for row in rows] == [*texts[:3], "é #" * 30_000]


def test_masking_merges_overlapping_spans(spark):
    rows = [(1, "😀 10.0.0.1@example.org, +1 555 010 0199!"), (2, None), (3, "a@b.co")]
    masked_df = mask_personal_data(find_personal_data(table(spark, rows)), "#")
    assert to_sorted_tuples(masked_df.select("doc_id", "text")) == [
        (1, "😀 #, #!"),
        (2, None),
        (3, "#"),
    ]


def test_empty_table(spark):
    assert find_personal_data(table(spark, [])).collect() == []


def test_report_on_sample_data(spark, data_root):
    expected = []
    for doc in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        spans = find_baseline_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASELINE_DETECTORS]
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    report_df = queries.personal_data(spark, str(data_root / "sf0.01"))
    assert to_sorted_tuples(report_df.drop("spans")) == to_sorted_tuples(expected)
