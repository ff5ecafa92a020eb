"""License detection using a positional index of rare words, implemented as pure Spark SQL expressions.

A first pass computes the document frequency of every word in the license templates. Each template is then
indexed by the two key-phrase words with the highest inverse document frequency (IDF). Each occurrence of an
indexed word implies a candidate start position for the template. When both words imply the same position,
the key phrases are verified and the remaining template words determine the score.

Texts are read and tokenized once. The extracted template words are materialized to shared storage and reused
for both counting and matching. The index is only as large as the templates and is embedded in the query plan,
so only the word counts are shuffled.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collate,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from fleetcells.functions.literals import typed_literal
from fleetcells.llm.corpus import document_id, text_or_empty
from fleetcells.llm.expressions import let
from fleetcells.runtime import materialize

# Matches runs of lowercase letters, digits and non-ASCII characters. The equivalent negated class is far slower in Java.
_WORD = "[a-z0-9\x80-\U0010ffff]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_SCHEMA = "struct<name: string, label: string, words: array<struct<word: string, is_key: boolean, share: double>>>"


@dataclass(frozen=True)
class Template:
    """A license notice pattern for `label`. Key phrases, in braces, must all match by position; other words may differ."""

    name: str
    label: str
    text: str

    def words(self) -> list[tuple[str, bool]]:
        """Tokenize the template into `(word, is_key)` pairs, where `is_key` marks key-phrase words."""
        parts = re.split("[{}]", self.text.translate(_LOWER_CASE))
        return [
            (word, idx % 2 == 1)
            for idx, part in enumerate(parts)
            for word in re.findall(_WORD, part)
        ]


# Names of the most common licenses, with their typical surrounding wording.
NAMED_LICENSES = (
    Template(
        "gpl name", "gpl", "licensed under the {GNU General Public License}, version"
    ),
    Template(
        "apache name", "apache", "Licensed under the {Apache License}, Version 2.0"
    ),
    Template("cc-by name", "cc-by", "Licensed under {CC BY} 4.0"),
    Template("mit name", "mit", "Released under the {MIT License}"),
)
# Adds more license names, opening phrases of license texts, and SPDX tags.
TEMPLATES = (
    *NAMED_LICENSES,
    Template(
        "lgpl name",
        "lgpl",
        "under the terms of the {GNU Lesser General Public License} as published",
    ),
    Template(
        "agpl name",
        "agpl",
        "under the terms of the {GNU Affero General Public License} as published",
    ),
    Template(
        "gfdl name",
        "gfdl",
        "under the terms of the {GNU Free Documentation License}, Version",
    ),
    Template(
        "mpl name",
        "mpl",
        "subject to the terms of the {Mozilla Public License}, v. 2.0",
    ),
    Template("epl name", "epl", "under the terms of the {Eclipse Public License}"),
    Template(
        "cc-by long name",
        "cc-by",
        "licensed under a {Creative Commons Attribution} 4.0 International License",
    ),
    Template("cc-by-nc name", "cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    Template("cc-by-nd name", "cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    Template("cc-by-sa name", "cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    Template("cc0 name", "cc0", "{CC0 1.0} Universal"),
    Template(
        "mit text",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy}",
    ),
    Template(
        "bsd text",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided",
    ),
    Template(
        "isc text",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee}",
    ),
    Template(
        "unlicense text",
        "unlicense",
        "{free and unencumbered software} released into the {public domain}",
    ),
    Template("gpl tag", "gpl", "{SPDX-License-Identifier: GPL}"),
    Template("apache tag", "apache", "{SPDX-License-Identifier: Apache}-2.0"),
    Template("mit tag", "mit", "{SPDX-License-Identifier: MIT}"),
    Template("bsd tag", "bsd", "{SPDX-License-Identifier: BSD}"),
    Template("reservation", "all-rights-reserved", "{All rights reserved}"),
)


def _normalize_case(vocabulary: Sequence[str]) -> Column:
    """Lowercase the text so that matching against `vocabulary` is case-insensitive for ASCII letters only."""
    if not all(word.isascii() for word in vocabulary):
        return translate(
            text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
        )
    # `lower` is much cheaper than `translate`, and the Kelvin sign is the only non-ASCII letter it maps to ASCII.
    # The explicit collation makes the result independent of the system locale.
    text = replace(
        text_or_empty(), lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}")
    )
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def _tokenize(vocabulary: Sequence[str]) -> Column:
    return regexp_extract_all(_normalize_case(vocabulary), lit(_WORD), 0)


def _distinct_vocabulary_words(words: Column, vocabulary: Sequence[str]) -> Column:
    return array_distinct(F.filter(words, lambda word: word.isin(*vocabulary)))


def compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each word in `vocabulary` across `docs`."""
    doc_words = _distinct_vocabulary_words(_tokenize(vocabulary), vocabulary)
    doc_freqs = dict(
        docs.select(explode(array_append(doc_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _extract_template_words(
    docs: DataFrame, templates: Sequence[Template], vocabulary: Sequence[str]
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, distinct `vocabulary` words (as `text`) and `outline`.

    `outline` replaces out-of-vocabulary words with empty strings, preserving word positions. It is left empty
    when the text cannot match because it lacks at least one key-phrase word from every template.
    """
    key_words = [
        [word for word, is_key in template.words() if is_key] for template in templates
    ]
    may_match = exists(
        typed_literal(key_words, "array<array<string>>"),
        lambda required_words: forall(
            required_words, lambda word: array_contains("present", word)
        ),
    )
    masked_words = transform(
        "words", lambda word: when(word.isin(*vocabulary), word).otherwise("")
    )
    return (
        docs.select(document_id(), _tokenize(vocabulary).alias("words"))
        .withColumn("present", _distinct_vocabulary_words(col("words"), vocabulary))
        .select(
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            array_join("present", " ").alias("text"),
            when(may_match, array_join(masked_words, " "))
            .otherwise("")
            .alias("outline"),
        )
    )


class _TemplateIndex:
    """An inverted index of templates, stored as literals. A match's position is that of its first key-phrase word."""

    def __init__(self, templates: Sequence[Template], idf: Mapping[str, float]) -> None:
        entries = []
        first_key_positions = []
        postings = (defaultdict(list), defaultdict(list))
        for template_idx, template in enumerate(templates):
            words = template.words()
            key_positions = [pos for pos, (_, is_key) in enumerate(words) if is_key]
            rarest_positions = sorted(
                key_positions, key=lambda pos: -idf[words[pos][0]]
            )[:2]
            for posting_map, pos in zip(
                postings, (rarest_positions[0], rarest_positions[-1])
            ):
                posting_map[words[pos][0]].append(
                    {"template": template_idx, "offset": pos - key_positions[0]}
                )
            total_idf = sum(idf[word] for word, _ in words)
            weighted_words = [
                {"word": word, "is_key": is_key, "share": idf[word] / total_idf}
                for word, is_key in words
            ]
            entries.append(
                {
                    "name": template.name,
                    "label": template.label,
                    "words": weighted_words,
                }
            )
            first_key_positions.append(key_positions[0])
        self._n_templates = len(templates)
        self._rare_words = sorted({*postings[0], *postings[1]})
        self._entries = typed_literal(entries, f"array<{_TEMPLATE_SCHEMA}>")
        self._leads = typed_literal(first_key_positions, "array<int>")
        self._postings = [
            typed_literal(
                posting_map, "map<string, array<struct<template: int, offset: int>>>"
            )
            for posting_map in postings
        ]

    def matches(self, words: Column) -> Column:
        """Return the template matches in `words`, ordered by position."""
        hits = array_compact(
            transform(words, lambda word, pos: when(word.isin(*self._rare_words), pos))
        )
        candidates = let(
            hits,
            lambda positions: array_intersect(
                *(
                    self._votes(words, positions, postings)
                    for postings in self._postings
                )
            ),
        )
        return array_compact(
            transform(
                sort_array(candidates),
                lambda candidate: self._verified(words, candidate),
            )
        )

    def _votes(self, words: Column, hits: Column, postings: Column) -> Column:
        """Return a candidate for each posting of each hit, encoding its position and template index as one integer."""

        def encode_candidates(pos: Column) -> Column:
            posting_list = coalesce(try_element_at(postings, words[pos]), array())
            return transform(
                posting_list,
                lambda posting: (pos - posting.offset).cast("bigint")
                * self._n_templates
                + posting.template,
            )

        return F.filter(
            flatten(transform(hits, encode_candidates)),
            lambda candidate: candidate >= 0,
        )

    def _verified(self, words: Column, candidate: Column) -> Column:
        template_idx = (candidate % self._n_templates).cast("int")
        position = floor(candidate / self._n_templates)
        entry = self._entries[template_idx]
        start = position.cast("int") - self._leads[template_idx]

        def build_match(missing_words: Column) -> Column:
            score = 1 - aggregate(
                missing_words, lit(0.0), lambda acc, word: acc + word.share
            )
            columns = {
                "template": entry["name"],
                "label": entry["label"],
                "first_word": position,
                "score": score,
            }
            match_struct = struct(
                *(value.alias(name) for name, value in columns.items())
            )
            return when(~exists(missing_words, lambda word: word.is_key), match_struct)

        return let(
            F.filter(
                entry["words"],
                lambda expected, offset: ~expected.word.eqNullSafe(
                    get(words, start + offset)
                ),
            ),
            build_match,
        )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `matches`, which lists every occurrence of a template's key phrases.

    Each match holds the `template` name, its `label`, the zero-based position of its first key phrase (`first_word`)
    and the IDF-weighted fraction of template words matched (`score`). Matching ignores ASCII case and punctuation.
    Matches may overlap; those at the same position follow the order of `templates`.

    Null and empty texts have no matches. Null IDs and duplicate rows pass through; other columns are ignored.
    """
    if not templates or not all(
        any(is_key for _, is_key in template.words()) for template in templates
    ):
        raise ValueError("there must be templates, each with a key phrase in braces")
    vocabulary = sorted(
        {word for template in templates for word, _ in template.words()}
    )
    extracted = materialize(_extract_template_words(docs, templates, vocabulary))
    index = _TemplateIndex(templates, compute_idf(extracted, vocabulary))
    return extracted.select(
        "doc_id", "n_words", let(split("outline", " "), index.matches).alias("matches")
    )
