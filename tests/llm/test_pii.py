"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
import time

import pytest

from fleetcells.llm import pii, queries
from tests.llm.support import (
    make_invalid_utf8_document,
    documents,
    make_edge_case_documents,
    collect_rows,
    sha256,
)
from tests.support.compare import assert_same_rows

SCANNER = pii.PiiScanner()


def is_card(text):
    digits = re.sub(r"\D", "", text)[::-1]
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(re.sub(r"\D", "", text)) <= 15,
    ),
}


def reference_pii_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_basic_pii_types_match_reference():
    fragments = [
        *"@@..  -+()_aZé😀İ٣\n:0125",
        "4111",
        "4111111111111111",
        "255",
        "256",
        "007.",
        "1.2.3",
        "+49 30",
        "x.org",
    ]
    rng, seen_kinds = random.Random(1), set()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        expected = reference_pii_matches(text)
        assert [
            span for span in SCANNER.spans(text) if span.kind in pii.PLAIN_KINDS
        ] == expected, text
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(pii.PLAIN_KINDS)


@pytest.mark.parametrize(
    ("text", "kind", "item"),
    [
        (
            "write to Ann.B [at] example [dot] org.",
            "masked_email",
            "Ann.B [at] example [dot] org",
        ),
        ("ann(AT)example.org", "masked_email", "ann(AT)example.org"),
        ("from 2001:DB8::8a2e:7334, today", "ipv6", "2001:DB8::8a2e:7334"),
        ("Tel.: (030) 555-0100 or", "local_phone", "(030) 555-0100"),
        ("see ftp://ann:made-up@host/x", "login", "ann:made-up"),
        ("pay GB82 WEST 1234 5698 7654 32 now", "iban", "GB82 WEST 1234 5698 7654 32"),
        ("pay BE68 5390 0754 7034 very soon", "iban", "BE68 5390 0754 7034"),
        ("Account no.: 0012345678.", "account", "0012345678"),
        ("the SSN is 123-45-6789", "ssn", "123-45-6789"),
        ('MY_API_KEY = "made0up1value"', "secret", "made0up1value"),
    ],
)
def test_detects_pii_by_context_and_format(text, kind, item):
    assert [
        (span.kind, text[span.start : span.end]) for span in SCANNER.spans(text)
    ] == [(kind, item)]


@pytest.mark.parametrize(
    "text",
    [
        "at 12:30:45 std::vector a::b meet (at) noon",
        "hotel 5550100123, version 1.2.3, 300.1.1.1",
        "https://example.org:8080/a@b",
        "GB82 WEST 1234 5698 7654 33",
        "ssn 000-45-6789, account 12",
        "the password: forgotten, token = 12345678",
    ],
)
def test_pii_like_text_has_no_false_positives(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit", "1|1.|1 |a@|@a.|+1|+1 (|:|a:|://|tel |token=|a[at]".split("|")
)
def test_scans_repeated_anchors_in_linear_time(unit):
    start = time.process_time()
    SCANNER.spans(unit * 100_000)
    assert time.process_time() - start < 10


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "none"])
def test_edge_cases_without_pii_are_not_redacted(spark, rows):
    result_df = pii.find_personal_data(documents(spark, rows), redact=True)
    assert_same_rows(result_df, [(doc_id, [], text or "") for doc_id, text in rows])


def test_invalid_utf8_is_read_as_replacement_character(spark):
    assert (
        pii.find_personal_data(make_invalid_utf8_document(spark), redact=True)
        .first()
        .text
        == "a\ufffd"
    )


def test_spans_use_code_point_offsets_and_overlaps_are_redacted_once(spark):
    result_df = pii.find_personal_data(
        documents(spark, [(1, "😀é ann@10.0.0.1 and +1 555 555 0100.")]), redact=True
    )
    assert_same_rows(
        result_df,
        [
            (
                1,
                [("email", 3, 15), ("ip", 7, 15), ("phone", 20, 35)],
                "😀é <EMAIL> and <PHONE>.",
            )
        ],
    )


def test_query_matches_reference(spark, corpus_dir):
    texts = dict(collect_rows(spark, corpus_dir))
    results = queries.personal_data(spark, corpus_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        spans = reference_pii_matches(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert row.spans.startswith(",".join(serialized_spans))
