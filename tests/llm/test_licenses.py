import math
import random
import re

import pytest

from fleetcells.llm import queries
from fleetcells.llm.licenses import TEMPLATES, Template, compute_idf, scan_licenses
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    collect_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.events import read_event_log_metrics, named_work

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_license_matches(text):
    words, matches = tokenize(text), []
    for template_index, template in enumerate(TEMPLATES):
        keywords = [
            (offset, word)
            for offset, (word, is_key) in enumerate(template.words())
            if is_key
        ]
        starts = (
            pos - keywords[0][0]
            for pos, word in enumerate(words)
            if word == keywords[0][1]
        )
        starts = (
            start
            for start in starts
            if all(
                words[start + offset : start + offset + 1] == [keyword]
                for offset, keyword in keywords
            )
        )
        matches += [(start + keywords[0][0], template_index) for start in starts]
    return [pos for pos, _ in sorted(matches)], [
        TEMPLATES[template_index].name for _, template_index in sorted(matches)
    ]


def assert_matches_reference(spark, rows):
    result_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "n_words", "matches.first_word", "matches.template"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, len(tokenize(text)), *reference_license_matches(text))
            for doc_id, text in rows
        ],
    )


def test_indexed_search_matches_brute_force(spark):
    rng = random.Random(1)
    notices = [re.sub("[{}]", "", template.text).split() for template in TEMPLATES]

    def generate_fragment():
        words = rng.choice(notices)
        sampled_words = [
            word for word in words[rng.randrange(3) :] if rng.random() < 0.93
        ]
        return rng.choice([" ", "\n", "_", " - "]).join(sampled_words)

    separators = rng.choices([" ", " ", "é", ". "], k=400)
    texts = [
        separator.join(generate_fragment() for _ in range(rng.randrange(6)))
        for separator in separators
    ]
    assert_matches_reference(
        spark,
        list(enumerate([*texts, "CC cc BY cc by", "MİT license", "cc by " * 5000])),
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "none"])
def test_edge_cases_have_no_matches(spark, rows):
    assert_matches_reference(spark, rows)


@pytest.mark.parametrize("language", ["en", "tr"])
def test_case_folding_is_ascii_only_and_locale_independent(spark, language):
    templates = [
        Template("ascii", "own", "{KIT terms}"),
        Template("accented", "own", "{École libre}"),
    ]
    texts = [
        "é KIT TERMS",
        "\N{KELVIN SIGN}IT terms",
        "KİT terms",
        "ÉCOLE LIBRE",
        "école libre",
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag(language))
    try:
        for n_templates, matching_ids in ((1, {0}), (2, {0, 3})):
            result_df = scan_licenses(docs_df, templates[:n_templates]).selectExpr(
                "doc_id", "n_words", "size(matches) > 0"
            )
            assert_same_rows(
                result_df,
                [
                    (doc_id, len(text.split()), doc_id in matching_ids)
                    for doc_id, text in enumerate(texts)
                ],
            )
    finally:
        locale.setDefault(original_locale)


def test_words_split_only_on_non_alphanumeric_ascii(spark):
    chars = [
        *map(chr, range(0x180)),
        "\N{KELVIN SIGN}",
        "\uffff",
        "\U0001f600",
        "\U0010ffff",
    ]
    assert_matches_reference(
        spark,
        [(doc_id, f"MIT{char}License {char}") for doc_id, char in enumerate(chars)],
    )


def test_invalid_utf8_bytes_are_word_characters(spark):
    # These synthetic byte sequences are intentionally invalid UTF-8.
    invalid_sequences = [
        b"\xff",
        b"\x80",
        b"\xc3",
        b"\xe2\x84",
        b"\xf0",
        b"\xed\xa0\x80",
        b"\xf0\xe2\x84\xaa",
    ]
    rows = [
        (doc_id, seq + b" MIT License " + seq + b"CC BY " + seq)
        for doc_id, seq in enumerate(invalid_sequences)
    ]
    result_df = scan_licenses(documents(spark, rows, "doc_id bigint, text binary"))
    assert_same_rows(
        result_df.select("doc_id", "n_words", "matches.first_word"),
        [(doc_id, 6, [1]) for doc_id, _ in rows],
    )


def test_preserves_rows_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "x MIT license"),
        (None, None),
        (1, "cc by"),
        (1, "cc by"),
        (1, "by x cc"),
        (1, "cc x by"),
    ]
    assert_matches_reference(spark, rows)


def test_query_scans_and_tokenizes_once_without_translate(spark, corpus_dir):
    with named_work(spark, "license notices"):
        queries.license_notices(spark, corpus_dir).collect()
    [scan_plan] = [
        plan
        for plan in read_event_log_metrics(spark)["license notices"].plans
        if "Scan parquet" in plan
    ]
    assert "translate(" not in scan_plan and scan_plan.count("regexp_extract_all(") == 1


def test_score_is_idf_weighted_template_coverage(spark):
    docs_df = documents(
        spark,
        [
            (1, "rare own terms common"),
            (2, "own terms common"),
            (3, "terms own common"),
            (4, None),
        ],
    )
    idf = compute_idf(docs_df, ["rare", "own", "terms", "common", "absent"])
    assert (
        idf["rare"] == pytest.approx(1 + math.log(5 / 2))
        and idf["absent"] > idf["rare"] > idf["own"]
    )
    result_df = scan_licenses(
        docs_df, [Template("own", "own", "rare {own terms} common")]
    ).select("doc_id", "matches.score")
    coverage = 3 * idf["own"] / (3 * idf["own"] + idf["rare"])
    assert dict(result_df.collect()) == {
        1: [1.0],
        2: [pytest.approx(coverage)],
        3: [],
        4: [],
    }


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(spark, []), [Template("own", "own", "no braces")])


def test_query_finds_all_license_names_without_python_udfs_or_shuffle(
    spark, corpus_dir
):
    expected = []
    for doc_id, text in collect_rows(spark, corpus_dir):
        words = tokenize(text)
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for n in (2, 4)
            for pos in range(len(words) - n + 1)
        )
        labels_by_pos = {
            pos: LICENSE_PHRASES[ngram]
            for pos, ngram in ngrams
            if ngram in LICENSE_PHRASES
        }
        pos_bounds = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_pos),
                *pos_bounds,
                ",".join(sorted(set(labels_by_pos.values()))),
            )
        )
    result_df = queries.license_notices(spark, corpus_dir)
    rows = result_df.collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow", "Pandas")
    )
