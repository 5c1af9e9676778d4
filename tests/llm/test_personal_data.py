"""Tests for anchor-based PII detection, checked against a full regex scan. All PII and secrets are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    ascii_lower,
)
from tillbook.llm.personal_data import BASE_KINDS, find_spans, redact_personal_data

FRAGMENTS = [
    *"@.+- ()a0é\n:",
    "12",
    "255.",
    "256",
    "1.2.3.4",
    "x@y.z",
    "4111111111111111",
    "+1 (555) 010-9999",
    "tel ",
]


def passes_luhn(digits):
    doubled = [(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2]]
    return (sum(doubled) + sum(digits[::-2])) % 10 == 0


def reference_find_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], list(map(int, re.findall("[0-9]", match[0]))))
    ]


def find_pii_values(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_spans(text, ascii_lower(text))
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_base_spans_match_regex_scan(text):
    assert [
        span for span in find_spans(text, ascii_lower(text)) if span.kind in BASE_KINDS
    ] == reference_find_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Account no. 12-345678 is open", [("account", "12-345678")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("İ SSN 078-05-1120", [("ssn", "078-05-1120")]),
        ("see ftp://ann:s3cret@files/x", [("login", "ann:s3cret")]),
        (
            'db_password=ab12cd34 token = "0f0f0f0f"',
            [("secret", "ab12cd34"), ("secret", "0f0f0f0f")],
        ),
        ("2001:db8::8a2e:7334 answered", [("ipv6", "2001:db8::8a2e:7334")]),
        ("Telephone: (555) 010-9999.", [("local_phone", "(555) 010-9999")]),
        ("at 12 Old Mill Road, upstairs", [("street", "12 Old Mill Road")]),
        (
            "+1 555 010 9999 4111111111111111",
            [
                ("adjoined_card", "4111111111111111"),
                ("adjoined_phone", "+1 555 010 9999"),
            ],
        ),
        (
            "IBAN GB83 WEST 1234 5698 7654 32, hotel 555 010 999, at 10:30:45 the secret: nothing",
            [],
        ),
        (
            "version 1.2.3, 999.1.1.1, 4111111111111112, me@home, 2 Broad Streets, a+1",
            [],
        ),
    ],
)
def test_extended_pii_kinds_require_context_and_validation(text, expected):
    assert find_pii_values(text) == expected


@pytest.mark.parametrize("unit", ["1", "1.", "a@", "a", "+1 ", "token", ":"])
def test_handles_long_runs_of_anchors(unit):
    assert len(find_pii_values(unit * 50_000 + "@")) <= 12_500


def test_redaction_changes_only_detected_spans(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 ann@example.com, 10.0.0.1@example.org or +1 (555) 010-9999.",
    ]
    result = collect_sorted_by_id(
        redact_personal_data(
            make_documents_df(spark, texts).withColumn("n_chars", F.lit(-1))
        )
    )
    expected = [*EDGE_CASE_TEXTS, "😀 [EMAIL], [EMAIL] or [PHONE]."]
    assert [row.text for row in result] == expected
    assert [row.n_chars for row in result] == [
        -1 if text is None else len(text) for text in expected
    ]
