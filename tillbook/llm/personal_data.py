"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick scan finds the anchors: at-signs, plus signs, digits, URL schemes and keywords such as ``iban``.
At each anchor a small parser expands to the boundaries of the value and validates it. Only text around an anchor is
parsed, and no parser rescans text it has already consumed.
"""

import functools
import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import Columns, annotate_documents, replace_text

# Detected by format alone: for each kind, take the leftmost non-overlapping candidates and keep the valid ones.
BASE_KINDS = ("email", "ip", "card", "phone")
# These require a URL scheme or keyword, or are extracted from a longer digit sequence that is invalid as a whole.
EXTENDED_KINDS = (
    "account",
    "adjoined_card",
    "adjoined_phone",
    "iban",
    "ipv6",
    "local_phone",
    "login",
    "secret",
    "ssn",
    "street",
)
KINDS = BASE_KINDS + EXTENDED_KINDS

_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_FORMATTED_CARD = re.compile(
    r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
)
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HEX_GROUPS = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?!\w|:\w)"
)
_USER_AND_PASSWORD = re.compile(r"[^\s/:@]{1,128}:[^\s/@]{1,256}(?=@)")
_STREET_PREFIX = re.compile(r"(?<!\w)[0-9]{1,5}[A-Za-z]? (?:[A-Z0-9][\w.'-]* ){1,3}$")
_MAX_STREET_PREFIX_LENGTH = 64
# Separators allowed between a keyword and its value: a label such as "number:", or an assignment.
_LABEL = r"(?i:\.? ?(?:number|no\.?|#))?(?: is)?[ \t:=#]{1,4}"
_ASSIGNMENT = r"""["']?[ \t]{0,4}[=:][ \t]{0,4}["']?"""
_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint>>, redacted string"
)


class Span(NamedTuple):
    """A PII match. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# Takes the text, the anchor's start and end, and the offset this parser has already consumed up to (``floor``).
# Returns the new consumed offset and any matched spans.
type Parser = Callable[[str, int, int, int], tuple[int, list[Span]]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, sorted in ``KINDS`` order and then by start, and ``redacted``, the text with PII placeholders.

    Spans of different kinds may overlap. Null and empty texts have no spans and are left unchanged. Rows are
    processed independently, regardless of id, with no shuffle.
    """
    return annotate_documents(docs, _describe, _FINDINGS_SCHEMA).withColumn(
        "redacted", F.coalesce("redacted", "text")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, preserving all rows and columns."""
    annotated = find_personal_data(docs.select("text", F.struct("*").alias("record")))
    redacted = annotated.select(
        F.col("record").withField("text", F.col("redacted")).alias("record")
    )
    return replace_text(redacted.select("record.*"), F.col("text"))


def find_spans(text: str, lowered: str) -> list[Span]:
    """Return the PII spans in ``text``. ``lowered`` must be the same text after ASCII lowercasing."""
    spans, consumed_offsets = [], {}
    for last_index, (length, parsers) in _build_anchor_automaton().iter(lowered):
        start = last_index + 1 - length
        for parser in parsers:
            if start >= (floor := consumed_offsets.get(parser, 0)):
                consumed_offsets[parser], new_spans = parser(
                    text, start, last_index + 1, floor
                )
                spans += new_spans
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.rpartition('_')[2].upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _describe(texts: pa.Array) -> Columns:
    originals = texts.to_pylist()
    spans = list(map(find_spans, originals, pc.ascii_lower(texts).to_pylist()))
    redacted = [
        redact(text, text_spans) if text_spans else None
        for text, text_spans in zip(originals, spans)
    ]
    return {"spans": spans, "redacted": redacted}


def _parse_email(text: str, start: int, end: int, floor: int) -> tuple[int, list[Span]]:
    email_start = start
    while email_start > floor and text[email_start - 1] in _LOCAL_PART_CHARACTERS:
        email_start -= 1
    domain = _DOMAIN.match(text, end) if email_start < start else None
    return (
        (domain.end(), [Span("email", email_start, domain.end())])
        if domain
        else (end, [])
    )


def _parse_ipv4(
    text: str, start: int, _end: int, _floor: int
) -> tuple[int, list[Span]]:
    match = _DOTTED_QUAD.match(text, start)
    if not match:
        return _DIGITS.match(text, start).end(), []
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    is_valid = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    return match.end(), [Span("ip", *match.span())] if is_valid else []


def _parse_card(
    text: str, start: int, _end: int, _floor: int
) -> tuple[int, list[Span]]:
    match = _DIGIT_GROUPS.match(text, start)
    if _is_card_number(match[0]):
        return match.end(), [Span("card", *match.span())]
    candidates = _FORMATTED_CARD.finditer(text, *match.span())
    return match.end(), [
        Span("adjoined_card", *card.span())
        for card in candidates
        if _is_card_number(card[0])
    ]


def _parse_phone(
    text: str, start: int, end: int, _floor: int
) -> tuple[int, list[Span]]:
    match = _INTERNATIONAL_PHONE.match(text, start)
    if not match:
        return end, []
    num_digits = 0
    for group in _DIGITS.finditer(text, *match.span()):
        if num_digits + len(group[0]) > 15:
            break
        num_digits = num_digits + len(group[0])
        end = group.end()
    return match.end(), (
        [Span("phone" if end == match.end() else "adjoined_phone", start, end)]
        if num_digits >= 9
        else []
    )


def _parse_ipv6(text: str, start: int, end: int, _floor: int) -> tuple[int, list[Span]]:
    match = _HEX_GROUPS.match(text, start - 4)
    if not match:
        return end, []
    try:
        address = ipaddress.IPv6Address(match[0])
    except ValueError:
        return match.end(), []
    return match.end(), [] if address.is_reserved else [Span("ipv6", *match.span())]


def _parse_login(
    text: str, _start: int, end: int, _floor: int
) -> tuple[int, list[Span]]:
    match = _USER_AND_PASSWORD.match(text, end)
    return (match.end(), [Span("login", *match.span())]) if match else (end, [])


def _parse_street(
    text: str, start: int, end: int, floor: int
) -> tuple[int, list[Span]]:
    is_suffix = text[start].isupper() and not text[end : end + 1].isalnum()
    prefix = (
        _STREET_PREFIX.search(
            text, max(floor, start - _MAX_STREET_PREFIX_LENGTH), start
        )
        if is_suffix
        else None
    )
    return (end, [Span("street", prefix.start(), end)]) if prefix else (floor, [])


def _make_keyword_parser(
    kind: str, pattern: str, is_valid: Callable[[str], bool]
) -> Parser:
    """Build a parser for the value (group 1 of ``pattern``) after a keyword. The keyword must start a word."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, floor: int) -> tuple[int, list[Span]]:
        match = None if text[start - 1 : start].isalpha() else regex.match(text, end)
        return (
            (match.end(), [Span(kind, *match.span(1))])
            if match and is_valid(match[1])
            else (floor, [])
        )

    return parse


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    weighted = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0
    )


def _is_iban(value: str) -> bool:
    """Validate the ISO 13616 checksum.

    Moves the country code and check digits to the end, maps letters to 10-35, and checks that the result mod 97 is 1.
    """
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_ssn(value: str) -> bool:
    """Return whether the value is within the issued ranges for US Social Security numbers."""
    digits = _extract_digits(value)
    return (
        "000" < digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


# Maps each parser to the lowercase anchors that trigger it.
_ANCHORS: dict[Parser, tuple[str, ...]] = {
    _parse_email: ("@",),
    _parse_ipv4: tuple(string.digits),
    _parse_card: tuple(string.digits),
    _parse_phone: ("+",),
    _parse_ipv6: (":",),
    _parse_login: ("://",),
    _parse_street: ("avenue", "boulevard", "drive", "lane", "road", "street"),
    _make_keyword_parser(
        "account",
        _LABEL + r"([0-9][0-9-]{4,22}[0-9])\b",
        lambda value: len(_extract_digits(value)) >= 6,
    ): (
        "account",
        "acct",
    ),
    _make_keyword_parser(
        "iban",
        _LABEL + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        _is_iban,
    ): ("iban",),
    _make_keyword_parser(
        "local_phone",
        _LABEL + r"(\(?[0-9][ ().0-9-]{5,18}[0-9])",
        lambda value: len(_extract_digits(value)) >= 7,
    ): (
        "fax",
        "mobile",
        "phone",
        "tel",
        "telephone",
    ),
    _make_keyword_parser(
        "secret",
        _ASSIGNMENT + r"""([^\s"',;]{6,}+)""",
        lambda value: not value.strip("[].!?").isalpha(),
    ): (
        "access_key",
        "api-key",
        "api_key",
        "apikey",
        "passwd",
        "password",
        "secret",
        "secret_key",
        "token",
    ),
    _make_keyword_parser(
        "ssn", _LABEL + r"([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})\b", _is_ssn
    ): ("social security", "ssn"),
}


@functools.cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for parser, anchors in _ANCHORS.items():
        for anchor in anchors:
            _, parsers = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*parsers, parser)))
    automaton.make_automaton()
    return automaton
