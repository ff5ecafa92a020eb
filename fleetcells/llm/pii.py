"""PII detection by anchor matching and expansion.

A single Aho-Corasick pass finds the candidate positions (anchors): at-signs, plus signs, digits,
URL schemes and keywords such as "IBAN". A small parser expands each anchor to the boundaries of the
match and validates it. A parser never rescans a range, so run time is linear in the text length.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetcells.llm.batches import split_batches
from fleetcells.llm.corpus import select_valid_texts

# PII kinds detected by format alone, regardless of context.
PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *PLAIN_KINDS,
    "masked_email",
    "ipv6",
    "local_phone",
    "login",
    "iban",
    "account",
    "ssn",
    "secret",
)

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[a-z0-9-]+(?:\.[a-z0-9-]+)++")
_MASKED_DOMAIN = re.compile(
    r" ?[\[(]at[\])] ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)++"
)
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:(?:\.[0-9]+){3})?")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HEXADECIMAL_GROUPS = re.compile(r"[0-9a-f:]++(?:(?:\.[0-9]{1,3}){3})?")
_IBAN = re.compile(
    r"[a-z]{2}[0-9]{2}(?:[a-z0-9]{11,30}|(?: [a-z0-9]{4}){2,7}(?: [a-z0-9]{1,3})?)(?![a-z0-9])"
)
# Text allowed between a keyword and its value, as in "account no.: 1234".
_KEYWORD_SUFFIX = r"\.?(?: (?:number|no|nr)\.?)?(?: is)?[ :#=]{1,3}"


class Span(NamedTuple):
    """A PII match with zero-based code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The range a parser consumed and whether it passed validation."""

    start: int
    end: int
    is_valid: bool


# Parser arguments: the lowercased text, the anchor's start and end offsets, and the end offset of its previous parse.
_Parser = Callable[[str, int, int, int], _ParseResult | None]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    return (
        len(iban) >= 15
        and int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
        % 97
        == 1
    )


def _expand_left(
    text: str, start: int, limit: int, characters: frozenset[str] | str
) -> int:
    while start > limit and text[start - 1] in characters:
        start -= 1
    return start


def _is_word_start(text: str, start: int) -> bool:
    return start == 0 or not text[start - 1].isalnum()


def _make_email_parser(domain_pattern: re.Pattern) -> _Parser:
    def parse(text: str, at: int, _end: int, read_until: int) -> _ParseResult | None:
        start = _expand_left(text, at, read_until, _MAILBOX_CHARACTERS)
        match = domain_pattern.match(text, at) if start < at else None
        return match and _ParseResult(start, match.end(), True)

    return parse


def _parse_ip(text: str, at: int, _end: int, _read_until: int) -> _ParseResult:
    match = _DOTTED_NUMBERS.match(text, at)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return _ParseResult(
        at,
        match.end(),
        len(octets) == 4 and all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def _parse_card(text: str, at: int, _end: int, _read_until: int) -> _ParseResult:
    match = _DIGIT_GROUPS.match(text, at)
    digits = _extract_digits(match[0])
    return _ParseResult(
        at, match.end(), 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone(
    text: str, at: int, _end: int, _read_until: int
) -> _ParseResult | None:
    match = _INTERNATIONAL_NUMBER.match(text, at)
    return match and _ParseResult(
        at, match.end(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_ipv6(text: str, at: int, _end: int, read_until: int) -> _ParseResult:
    """Parse an IPv6 address, requiring at least three groups to avoid false positives in source code."""
    start = _expand_left(text, at, read_until, string.hexdigits)
    end = _HEXADECIMAL_GROUPS.match(text, start).end()
    address = text[start:end]
    if (
        not _is_word_start(text, start)
        or text[end : end + 1].isalnum()
        or len(address.replace(":", " ").split()) < 3
    ):
        return _ParseResult(start, end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return _ParseResult(start, end, False)
    return _ParseResult(start, end, True)


def _parse_iban(text: str, at: int, _end: int, _read_until: int) -> _ParseResult | None:
    """Parse an IBAN anchored at its first check digit. Trailing groups may be short words, so retry without them."""
    match = (
        _IBAN.match(text, at - 2) if at >= 2 and _is_word_start(text, at - 2) else None
    )
    groups = match[0].split(" ") if match else []
    while groups and not _passes_mod_97("".join(groups)):
        groups.pop()
    return (
        _ParseResult(at - 2, at - 2 + len(" ".join(groups)), True) if groups else None
    )


def _make_keyword_parser(
    separator: str, value: str, is_valid: Callable[[str], bool], whole_word: bool = True
) -> _Parser:
    pattern = re.compile(f"{separator}({value})")

    def parse(text: str, at: int, end: int, _read_until: int) -> _ParseResult | None:
        match = (
            pattern.match(text, end)
            if not whole_word or _is_word_start(text, at)
            else None
        )
        return match and _ParseResult(*match.span(1), is_valid(match[1]))

    return parse


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, re.split("[ -]", number))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_like_secret(value: str) -> bool:
    return 0 < len(_extract_digits(value)) < len(value) and len(set(value)) >= 6


def _build_rules() -> list[tuple[str, list[str], _Parser]]:
    """Return a (kind, anchors, parser) rule for each PII kind."""
    digits = list(string.digits)
    masked_at = [space + sign for space in ("", " ") for sign in ("[at]", "(at)")]
    local_phone = _make_keyword_parser(
        _KEYWORD_SUFFIX,
        r"\(?[0-9][ ()./0-9-]{5,22}[0-9]",
        lambda n: 7 <= len(_extract_digits(n)) <= 15,
    )
    login = _make_keyword_parser(
        "", r"[^\s/:@]{1,128}:[^\s/@]{1,256}(?=@[a-z0-9\[])", bool, whole_word=False
    )
    account = _make_keyword_parser(
        _KEYWORD_SUFFIX,
        _DIGIT_GROUPS.pattern,
        lambda number: 8 <= len(_extract_digits(number)) <= 20,
    )
    ssn = _make_keyword_parser(
        _KEYWORD_SUFFIX,
        r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])",
        _is_social_security_number,
    )
    secret = _make_keyword_parser(
        r"""["']? {0,2}[:=] {0,2}["']?""",
        r"[a-z0-9_+/=~!@#$%^&*-]{8,}",
        _looks_like_secret,
    )
    return [
        ("email", ["@"], _make_email_parser(_DOMAIN)),
        ("ip", digits, _parse_ip),
        ("card", digits, _parse_card),
        ("phone", ["+"], _parse_phone),
        ("masked_email", masked_at, _make_email_parser(_MASKED_DOMAIN)),
        ("ipv6", [":"], _parse_ipv6),
        ("local_phone", ["tel", "phone", "telephone", "mobile", "fax"], local_phone),
        ("login", ["://"], login),
        ("iban", digits, _parse_iban),
        ("account", ["account", "acct"], account),
        ("ssn", ["ssn", "social security"], ssn),
        (
            "secret",
            [
                "password",
                "passwd",
                "secret",
                "token",
                "apikey",
                "api_key",
                "api-key",
                "access_key",
            ],
            secret,
        ),
    ]


class PiiScanner:
    """Scans one text at a time for PII spans."""

    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for kind, anchors, parse in _build_rules():
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind, parse))
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in `text`, sorted by `KINDS` order and then by start offset."""
        text = text.encode().lower().decode()
        matches, read_until = [], dict.fromkeys(KINDS, 0)
        for last_index, (length, parsers) in self._automaton.iter(text):
            start = last_index + 1 - length
            for kind, parse in parsers:
                if start >= read_until[kind] and (
                    result := parse(text, start, last_index + 1, read_until[kind])
                ):
                    read_until[kind] = result.end
                    if result.is_valid:
                        matches.append(Span(kind, result.start, result.end))
        return sorted(matches, key=lambda span: (KINDS.index(span.kind), span.start))


def redacted(text: str, spans: list[Span]) -> str:
    """Replace each span in `text` with a tag such as `<EMAIL>`. Overlapping spans merge under the first one's tag."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (`kind`, `start`, `end`), plus redacted `text` if `redact` is set.

    Spans of the same kind are leftmost, non-overlapping matches, and a candidate that fails validation is
    not searched for a shorter match. Spans of different kinds may overlap. Requires no shuffle.

    Null and empty texts have no spans. Null ids and duplicate rows pass through; other columns are ignored.
    """
    span_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = PiiScanner()
        for batch in split_batches(batches):
            texts = batch["text"].to_pylist()
            spans = [scanner.spans(text) for text in texts]
            result = pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, span_type)}
            )
            yield (
                result.append_column(
                    "text", pa.array(map(redacted, texts, spans), pa.string())
                )
                if redact
                else result
            )

    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return select_valid_texts(docs).mapInArrow(
        scan_batches, f"{schema}, text string" if redact else schema
    )
