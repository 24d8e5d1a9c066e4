# All addresses, numbers and credentials in this file are synthetic test data.
import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimwright.llm.pii import (
    build_anchor_automaton,
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from claimwright.llm.queries import BASE_KINDS, personal_data_spans, read_corpus_table
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_input_columns_preserved, documents

AUTOMATON = build_anchor_automaton()

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"@.+- ()_aZİ😀٣\n019"]
FRAGMENTS += [
    "255",
    "256",
    "0007",
    "1.2",
    "10.0.",
    "4242 4242",
    "00000",
    "+1 (555",
    "x@y",
    ".Org",
]


def is_valid(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    if kind == "card":
        luhn_values = [
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        ]
        return (
            12 <= len(digits) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_values) % 10 == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def find_spans_by_regex(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_anchor_expansion_matches_regex_reference(text):
    assert [
        span for span in find_spans(AUTOMATON, text) if span[0] in BASE_KINDS
    ] == find_spans_by_regex(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("999.1.2.3.4 but 1.2.3.4.5.6.7.8", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        (
            "4242-4242-4242-4242, not 4242 4242 4242 4241",
            [("card", "4242-4242-4242-4242")],
        ),
        ("(+1 (555) 010-0000).", [("phone", "+1 (555) 010-0000")]),
        ("host 2001:DB8::7, at 12:30:45, add::face", [("ipv6", "2001:DB8::7")]),
        ("ftp://ann:pw1@host/ and https://host/a", [("url_login", "ann:pw1")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is mine",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83 WEST 1234 5698 7654 32", []),
        (
            "Account no.: 12-345678; Member ID M000000042",
            [("account", "12-345678"), ("account", "M000000042")],
        ),
        (
            '"api_key": "k3y-0001" password=hunter22.',
            [("secret", "k3y-0001"), ("secret", "hunter22")],
        ),
        ("the secret: patience. An account of 1999, accounting 1234567", []),
        ("tel: 555-010-0000. 2024 was good", [("local_phone", "555-010-0000")]),
        (
            "Phone no. (555) 010 0000; fax 555.0100",
            [("local_phone", "(555) 010 0000"), ("local_phone", "555.0100")],
        ),
        (
            "hotel 5550100000, call 911, call 2024-05-17, tel +1 555 010 0000",
            [("phone", "+1 555 010 0000")],
        ),
        (
            "Authorization: Bearer abc123def456ghi789",
            [("access_token", "abc123def456ghi789")],
        ),
        ('"authorization": "Basic YTpi"', [("access_token", "YTpi")]),
        ("use bearer aaa.bbb-ccc_000.", [("access_token", "aaa.bbb-ccc_000")]),
        ("the bearer of news, bearer certificates, basic 101-introduction", []),
        (
            'password=correcthorse, "secret": "batterystaple"',
            [("secret", "correcthorse"), ("secret", "batterystaple")],
        ),
        ("GB82WEST12345698765432", [("iban", "GB82WEST12345698765432")]),
        ("pay NL91 ABNA 0417 1643 00 today", [("iban", "NL91 ABNA 0417 1643 00")]),
        ("GB83WEST12345698765432 XGB82WEST12345698765432 GB82WEST12345698765432X", []),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_spans(AUTOMATON, text)
    ] == expected


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "a@",
        "@a",
        "+1",
        ":",
        "://",
        "token=",
        "ssn-",
        "iban ",
        "gb1 ",
        "gb1",
        "bearer ",
        "1" * 5_000 + ".",
    ],
)
def test_handles_long_runs_of_repeated_anchors(unit):
    assert {
        span[0] for span in find_spans(AUTOMATON, unit * (100_000 // len(unit)))
    } <= {"ip", "secret"}


def test_redaction_handles_edge_case_rows(spark):
    row = (None, "İ😀 4242424242424242@Example.com or 10.0.0.1")
    actual = redact_personal_data(
        documents(spark, [row, row, *EDGE_CASE_TEXTS])
    ).collect()
    assert [row.text for row in actual] == ["İ😀 [EMAIL] or [IP]"] * 2 + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert_input_columns_preserved(actual)
    assert find_personal_data(documents(spark, [])).collect() == []


def test_redacts_values_detected_by_context_keyword_or_checksum(spark):
    expected = {
        "tel: 555-010-0000": "tel: [LOCAL_PHONE]",
        "Authorization: Bearer abc123def456ghi789": "Authorization: Bearer [ACCESS_TOKEN]",
        "password=correcthorse": "password=[SECRET]",
        "to GB82 WEST 1234 5698 7654 32.": "to [IBAN].",
    }
    assert [
        row.text for row in redact_personal_data(documents(spark, expected)).collect()
    ] == list(expected.values())


def test_query_matches_regex_reference(spark, small_dir):
    report = {
        row.doc_id: row for row in personal_data_spans(spark, small_dir).collect()
    }
    for doc in read_corpus_table(spark, small_dir).collect():
        spans, row = find_spans_by_regex(doc.text), report.pop(doc.doc_id)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            set(span_strings) <= set(row.spans.split(","))
            and row.n_spans == row.spans.count(":") // 2
        )
    assert not report
