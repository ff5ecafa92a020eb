"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import random
import time
from itertools import accumulate

import pytest

from fleetcells.llm import queries, queries_sql, warc, warc_records
from fleetcells.llm.warc_records import (
    Gap,
    Record,
    encode_record_member,
    recover_records,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_rows,
)
from tests.support.compare import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"
PAYLOADS = [generate_text(seed, 40).encode() for seed in range(6)]
GZIP_MEMBERS = [
    encode_record_member({"WARC-Type": "resource"}, payload, level=6)
    for payload in PAYLOADS
]
RECORDS_BY_FORMAT = {
    "gzip": GZIP_MEMBERS,
    "plain": [gzip.decompress(member) for member in GZIP_MEMBERS],
}


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload
            and other_id is not None
            and len(payload) >= 1000
        ]
        type_and_ref = (
            ("revisit", max(ids)) if ids and max(ids) != page_id else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


def recover_payloads_and_gaps(data):
    items = list(recover_records([bytes(data)]))
    gaps = [item for item in items if isinstance(item, Gap)]
    return [item.payload for item in items if isinstance(item, Record)], gaps


@pytest.mark.parametrize("form", RECORDS_BY_FORMAT)
def test_truncation_at_any_offset_loses_only_the_truncated_record(form):
    records = RECORDS_BY_FORMAT[form]
    start = len(b"".join(records[:2]))
    for truncated_len in range(1, len(records[2])):
        payloads, gaps = recover_payloads_and_gaps(
            b"".join([*records[:2], records[2][:truncated_len], *records[3:]])
        )
        assert payloads == PAYLOADS[:2] + PAYLOADS[3:]
        assert [gap[:2] for gap in gaps] == [(start, start + truncated_len)]


@pytest.mark.parametrize("form", RECORDS_BY_FORMAT)
def test_corrupt_byte_never_yields_wrong_payload_or_affects_other_records(form):
    bounds = list(accumulate(map(len, RECORDS_BY_FORMAT[form]), initial=0))
    for record_index in (0, 3, 5):
        for offset in range(bounds[record_index], bounds[record_index + 1]):
            data = bytearray(b"".join(RECORDS_BY_FORMAT[form]))
            data[offset] ^= 0x55
            payloads, gaps = recover_payloads_and_gaps(data)
            assert payloads == [
                payload
                for i, payload in enumerate(PAYLOADS)
                if i != record_index or not gaps
            ]
            assert [gap[:2] for gap in gaps] in (
                [],
                [(bounds[record_index], bounds[record_index + 1])],
            )


def test_gaps_report_failure_reason():
    plain = RECORDS_BY_FORMAT["plain"]
    noise = random.Random(1).randbytes(50) + b"\x1f\x8b\x08WARC/1.0\r\n"
    corrupt_by_reason = {
        "no_record": noise,
        "bad_header": plain[0].replace(b"Content-Length", b"Length"),
        "bad_length": plain[0].replace(PAYLOADS[0], PAYLOADS[0][5:]),
        "digest_mismatch": gzip.compress(
            plain[0].replace(PAYLOADS[0], PAYLOADS[0].upper())
        ),
        "bad_gzip": GZIP_MEMBERS[0][:-8] + bytes(8),
    }
    payloads, gaps = recover_payloads_and_gaps(
        GZIP_MEMBERS[1].join([*corrupt_by_reason.values(), GZIP_MEMBERS[0][:-20]])
    )
    assert payloads == [PAYLOADS[1]] * 5
    assert [gap.reason for gap in gaps] == [*corrupt_by_reason, "truncated"]


def test_consecutive_truncated_headers_form_one_gap_without_rescanning():
    bad_headers = b"WARC/1.1\r\nWARC-Type: resource\r\n" * 5000
    start = time.thread_time()
    assert recover_payloads_and_gaps(bad_headers + RECORDS_BY_FORMAT["plain"][0]) == (
        [PAYLOADS[0]],
        [Gap(0, len(bad_headers), "bad_header")],
    )
    assert time.thread_time() - start < 2


def test_recovery_is_independent_of_chunk_size(monkeypatch):
    monkeypatch.setattr(warc_records, "MAX_HEADER_BYTES", 150)
    rng = random.Random(2)
    nested = encode_record_member(
        {"WARC-Type": "resource"}, RECORDS_BY_FORMAT["plain"][0] * 3, level=0
    )
    parts = rng.choices(
        [
            *GZIP_MEMBERS,
            *RECORDS_BY_FORMAT["plain"],
            nested,
            gzip.decompress(nested),
            b"W" * 700,
        ],
        k=60,
    )
    data = b"".join(
        part[: rng.choice([None, None, rng.randrange(len(part))])] for part in parts
    )
    expected = list(recover_records([data]))
    assert {type(item) for item in expected} == {Record, Gap}
    for chunk_size in (1, 7, 160, 1000):
        assert (
            list(
                recover_records(
                    data[start : start + chunk_size]
                    for start in range(0, len(data), chunk_size)
                )
            )
            == expected
        )


def test_reads_whole_file_gzip_and_does_not_unpack_nested_archives():
    nested = encode_record_member(
        {"WARC-Type": "resource"}, RECORDS_BY_FORMAT["plain"][0], level=0
    )
    assert recover_payloads_and_gaps(
        gzip.compress(b"".join(RECORDS_BY_FORMAT["plain"])) + nested
    ) == ([*PAYLOADS, RECORDS_BY_FORMAT["plain"][0]], [])


def test_written_archives_are_gzipped_and_recoverable_after_corruption(spark, tmp_path):
    pages = [
        (
            page_id,
            f"http://example.org/{page_id} é\r\nX: WARC/1.1",
            generate_text(page_id, 300),
        )
        for page_id in range(30)
    ]
    warc.write_archives(documents(spark, pages, SCHEMA), str(tmp_path / "sound"))
    files = sorted((tmp_path / "sound").glob("part-*"))
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(
                b"WARC/1.1\r\nWARC-Type: response\r\n"
            )
            for file in files
        )
        == 30
    )

    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "empty.warc").touch()
    for index, file in enumerate(files):
        (tmp_path / "damaged" / f"{index} é%20.warc.gz").write_bytes(
            file.read_bytes()[100:]
        )
    archives = warc.read_archives(spark, str(tmp_path / "damaged"))
    recovered = archives.records.select(
        warc.extract_page_id("record_id"), "url", "payload"
    ).collect()
    assert len(recovered) == 30 - len(files)
    for index, url, payload in recovered:
        assert url == f"http://example.org/{index}%20%C3%A9%0D%0AX:%20WARC/1%2E1"
        assert payload == pages[index][2].encode()
    assert_same_rows(
        archives.gaps.select("start", "reason"), [(0, "no_record")] * len(files)
    )
    assert_same_rows(
        warc.read_archives(spark, str(tmp_path / "damaged"), piece_bytes=500).items,
        archives.items,
    )


def test_file_rollover_does_not_split_large_pages(spark, tmp_path):
    pages = [
        (page_id, None, f"{page_id} " * (9_000_000 if page_id == 2 else 600_000))
        for page_id in range(4)
    ]
    warc.write_archives(
        documents(spark, pages, SCHEMA).coalesce(1), str(tmp_path / "out"), file_bytes=1
    )
    archives = warc.read_archives(spark, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) == 4 and archives.gaps.isEmpty()
    assert_same_rows(
        archives.records.select("payload_bytes"), [(len(html),) for _, _, html in pages]
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "none"])
def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path, rows):
    large, small = "é" * 500, "x" * 999
    duplicates = [
        (20, large),
        (22, large),
        (22, large),
        (21, large),
        (None, large),
        (23, small),
        (24, small),
    ]
    pages = [
        (page_id, None, html)
        for page_id, html in rows + (rows and duplicates + [(None, "y" * 1000)] * 2)
    ]
    documents(spark, pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)), expected_records(pages)
    )


def test_archived_pages_query_returns_all_pages(spark, corpus_dir, assert_matches_sql):
    pages = collect_rows(spark, corpus_dir, "page_id", "url", "html", table="pages")
    result_df = queries.archived_pages(spark, corpus_dir)
    assert_same_rows(result_df, expected_records(pages))
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES)
