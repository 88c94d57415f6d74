"""PII detection and redaction by anchor expansion.

A single case-insensitive Aho-Corasick pass finds anchors that may indicate an identifier: at-signs,
plus signs, colons, digits, URL schemes, API key prefixes and keywords. A small parser for each PII
type then expands the anchor to the identifier's boundaries and validates it. Text between anchors
is scanned only by the automaton.
"""

import functools
import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from seatcast.llm.batches import apply_text_udf
from seatcast.llm.rows import pack_row, unpack_row


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char in string.digits]


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(found: str) -> bool:
    code = found.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in code[4:] + code[:4])
    return int(number) % 97 == 1


def _is_ipv6(found: str) -> bool:
    """Validate an IPv6 address, rejecting short forms like ``a::b`` that are usually source code."""
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return len(found) >= 7 and bool(_extract_digits(found))


def _is_secret(found: str) -> bool:
    """Require both a digit and a letter, to exclude prose and plain numbers after a keyword."""
    return bool(_extract_digits(found)) and any(char.isalpha() for char in found)


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda found: min_digits <= len(_extract_digits(found)) <= max_digits


class Parser(NamedTuple):
    """Rules for expanding an anchor into a span of one PII type.

    ``anchors`` must be lowercase. ``ahead`` must match at the start of the anchor; a group named
    ``value`` excludes the keyword from the span. If ``behind`` is non-empty, the span also extends
    backwards from the anchor over those characters, and at least one is required.
    """

    kind: str
    anchors: Sequence[str]
    ahead: re.Pattern
    valid: Callable[[str], bool] = bool
    behind: frozenset[str] = frozenset()

    def expand(self, text: str, anchor_pos: int, min_start: int) -> Span | None:
        """Return the candidate span around ``anchor_pos``, starting at or after ``min_start``."""
        start = anchor_pos
        while start > min_start and text[start - 1] in self.behind:
            start -= 1
        if self.behind and start == anchor_pos:
            return None
        match = self.ahead.match(text, anchor_pos)
        if match is None:
            return None
        return Span(
            self.kind, match.start("value") if match.lastgroup else start, match.end()
        )


def _keyword_parser(
    kind: str,
    keywords: Sequence[str],
    value_pattern: str,
    validator: Callable[[str], bool],
) -> Parser:
    """Build a parser for values that count as PII only when preceded by a keyword."""
    keyword_pattern = rf"\b(?i:(?:{'|'.join(keywords)})\.?(?: (?:number|no|nr)\.?)?)"
    pattern = re.compile(rf"{keyword_pattern}[ :#=]{{1,4}}(?P<value>{value_pattern})\b")
    return Parser(kind, keywords, pattern, validator)


_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]++"
_NUMBER_PATTERN = "[0-9](?:[ -]?[0-9])++"
_HEX_GROUP_PATTERN = "[0-9A-Fa-f]{0,4}+"

# Country codes, grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_IBAN_PREFIXES = [
    country + digit
    for country in " ".join(_IBAN_COUNTRIES_BY_LENGTH.values()).lower().split()
    for digit in string.digits
]

# Keywords used in secret assignments, and known API key prefixes with their suffix patterns.
_SECRET_KEYWORDS = [
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "apikey",
    "api key",
    "_key",
    "-key",
]
_API_KEY_PATTERNS = {
    "AKIA": "[A-Z0-9]{16}",
    "ghp_": "[A-Za-z0-9]{36}",
    "sk-": "[A-Za-z0-9_-]{20,}+",
    "sk_live_": "[A-Za-z0-9]{20,}+",
    "xoxb-": "[A-Za-z0-9-]{20,}+",
}

# Street types: English ones follow the street name, French and Spanish ones precede it, and German
# ones are suffixes of it.
_ENGLISH_STREETS = (
    "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Court|Place|Way"
)
_FRENCH_STREETS = "rue|avenue|boulevard|chemin|impasse|quai"
_SPANISH_STREETS = ["calle ", "avenida ", "paseo "]
_GERMAN_STREETS = ["straße ", "strasse ", "str. ", "gasse ", "allee "]
_STREET_NAME_PATTERN = r"[A-ZÀ-Þ][\w'-]*+"
_PARTICLES_PATTERN = "(?:(?:de|del|des|du|la|las|los) |[ld]'){0,2}"
_HOUSE_NUMBER_PATTERN = r"[0-9]{1,5}[a-zA-Z]?\b"

PARSERS = (
    Parser(
        "email",
        ["@"],
        re.compile(rf"@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++"),
        behind=_EMAIL_LOCAL_CHARS,
    ),
    Parser(
        "ip", string.digits, re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip
    ),
    Parser("card", string.digits, re.compile(_NUMBER_PATTERN), _is_card),
    Parser(
        "phone",
        ["+"],
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _digit_count_validator(9, 15),
    ),
    Parser(
        "masked_email",
        ["[at]", "(at)", " [at]", " (at)"],
        re.compile(
            rf"(?ai) ?[(\[]at[)\]] ?{_DOMAIN_LABEL_PATTERN}(?:(?:\.| ?[(\[]dot[)\]] ?){_DOMAIN_LABEL_PATTERN})++"
        ),
        behind=_EMAIL_LOCAL_CHARS,
    ),
    Parser(
        "login_url",
        ["://"],
        re.compile(
            rf"://[^\s/@]++@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})*+"
        ),
        behind=frozenset(string.ascii_letters + string.digits),
    ),
    _keyword_parser(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        r"\(?[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(7, 15),
    ),
    Parser("iban", _IBAN_PREFIXES, re.compile(rf"\b(?:{_IBAN_PATTERN})\b"), _is_iban),
    _keyword_parser(
        "account",
        ["account", "acct", "konto", "compte", "cuenta"],
        _NUMBER_PATTERN,
        _digit_count_validator(8, 20),
    ),
    _keyword_parser(
        "national_id",
        ["ssn", "social security"],
        _NUMBER_PATTERN,
        _digit_count_validator(9, 9),
    ),
    Parser(
        "ipv6",
        [":"],
        re.compile(rf"(?::{_HEX_GROUP_PATTERN}){{2,7}}(?<=[0-9A-Fa-f])(?!:?\w)"),
        _is_ipv6,
        behind=frozenset(string.ascii_letters + string.digits),
    ),
    Parser(
        "secret",
        _SECRET_KEYWORDS,
        re.compile(
            rf"""(?i:{"|".join(_SECRET_KEYWORDS)})["']? ?[:=] ?["']?(?P<value>[^\s"',;()<>]{{8,}}+)"""
        ),
        _is_secret,
    ),
    _keyword_parser("bearer_token", ["bearer"], r"[\w.~+/-]{20,}", _is_secret),
    Parser(
        "service_key",
        [prefix.lower() for prefix in _API_KEY_PATTERNS],
        re.compile(rf"\b(?:{'|'.join(map(''.join, _API_KEY_PATTERNS.items()))})"),
    ),
    Parser(
        "street_address",
        string.digits,
        re.compile(
            rf"\b{_HOUSE_NUMBER_PATTERN},? (?:(?:{_STREET_NAME_PATTERN} ){{1,3}}(?:{_ENGLISH_STREETS})\b"
            rf"|(?i:{_FRENCH_STREETS}) {_PARTICLES_PATTERN}{_STREET_NAME_PATTERN}(?: {_STREET_NAME_PATTERN})?)"
        ),
    ),
    Parser(
        "street_address",
        _SPANISH_STREETS,
        re.compile(
            rf"\b\w+ {_PARTICLES_PATTERN}{_STREET_NAME_PATTERN}(?: {_STREET_NAME_PATTERN}){{0,2}},? {_HOUSE_NUMBER_PATTERN}"
        ),
    ),
    Parser(
        "street_address",
        _GERMAN_STREETS,
        re.compile(rf"\S+ {_HOUSE_NUMBER_PATTERN}"),
        lambda found: found[0].isupper(),
        behind=frozenset(string.ascii_letters + "ÄÖÜäöüß-"),
    ),
)
PII_TYPES = tuple(dict.fromkeys(parser.kind for parser in PARSERS))

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for parser in PARSERS:
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(parser)
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def find_pii_spans(text: str) -> list[Span]:
    """Return the validated PII spans in ``text``, in ``PII_TYPES`` order and then by start."""
    min_start_by_kind = dict.fromkeys(PII_TYPES, 0)
    spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in PII_TYPES}
    # Lowercase only ASCII so that character offsets are preserved.
    for last_pos, (length, parsers) in _automaton().iter(
        text.encode().lower().decode()
    ):
        anchor_pos = last_pos + 1 - length
        for parser in parsers:
            min_start = min_start_by_kind[parser.kind]
            if anchor_pos >= min_start and (
                span := parser.expand(text, anchor_pos, min_start)
            ):
                min_start_by_kind[parser.kind] = span.end
                if parser.valid(text[span.start : span.end]):
                    spans_by_kind[parser.kind].append(span)
    return [span for kind in PII_TYPES for span in spans_by_kind[kind]]


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(find_pii_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the kind, start and end of each PII match in ``text``.

    Candidates of the same type are matched leftmost-first and do not overlap. A candidate that
    fails validation is discarded, and none of its substrings are retried. Spans of different types
    may overlap. Null or empty text has no spans. Rows are processed independently without a
    shuffle, so duplicate rows are preserved, and runtime is linear in text length. Empty input
    returns an empty result. Other columns pass through; an existing ``spans`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text) for text in texts.to_pylist()], pa.list_(_SPAN_TYPE)
        )

    spans = apply_text_udf(
        detect_batch, "array<struct<kind: string, start: long, end: long>>"
    )
    return unpack_row(pack_row(docs, spans=spans), "spans")


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, labelled with the earliest span's type (the
    longest breaks ties). Null text becomes an empty string, and long text is never truncated.
    Duplicate rows are preserved, other columns are unchanged, and empty input returns an empty
    result.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array([_redact_text(text) for text in texts.to_pylist()], pa.string())

    return docs.withColumn("text", apply_text_udf(redact_batch, "string"))
