"""Detect and redact plain or obfuscated PII, with exact offsets into the source text.

A chain of transducers normalizes homoglyphs, spelled-out digits and at/dot obfuscation. Each records an alignment
between its input and output, so identifiers detected in the normalized text can be mapped back to source offsets.
Identifiers that appear in plain form are always reported as they are.

A null or empty text has no spans and is unchanged by redaction. Texts are scanned in full, in linear time. Rows are
processed independently, so duplicate rows and null ids are preserved, and an empty table stays empty. Spans may
overlap, and spans with the same start are ordered by ``KINDS``. Other columns pass through unless an output column has
the same name.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts, with_fields

KINDS = ("email", "ip", "card", "phone")

# Maps Cyrillic and Greek letters, dashes and full stops to the ASCII characters they resemble.
LOOKALIKES = str.maketrans(
    "аеіјорсѕухАВЕІЈКМНОРСЅТХ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–—−。｡",
    "aeijopcsyxABEIJKMHOPCSTX" "aikvopuABEZHIKMNOPTYX" "------..",
)
INVISIBLE = "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZWNJ}\N{ZWJ}\N{LRM}\N{RLM}\N{WORD JOINER}\N{BOM}"
# Zero to nine in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
REPEAT_NAMES = {"double": 2, "triple": 3}
# Lowercase letters that resemble digits within a number.
DIGIT_LOOKALIKES = str.maketrans("oil", "011")
AT_NAMES = "at|arobase|arroba"
DOT_NAMES = "dot|punkt|point|punto"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)
_SPANS_SCHEMA = pa.schema({"pii": pa.list_(_SPAN_TYPE)})
_REDACTED_SCHEMA = pa.schema({"text": pa.string()})


class Span(NamedTuple):
    """An identifier at code points ``[start, end)``. ``disguised`` is true if detection required normalization."""

    kind: str
    start: int
    end: int
    disguised: bool = False


class Edit(NamedTuple):
    """A length-changing replacement, with its range in the output and the input range it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites every match of a pattern and records the edits that shift later offsets."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that align it with the input."""
        edits = []

        def replace_and_record(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


def source_range(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Return the input range that produced a transducer's output character at ``offset``."""
    n_preceding = bisect_right(edits, offset, key=lambda edit: edit.start)
    edit = edits[n_preceding - 1] if n_preceding else Edit(0, 0, 0, 0)
    if offset < edit.end:
        return edit.source_start, edit.source_end
    source_offset = edit.source_end + offset - edit.end
    return source_offset, source_offset + 1


def _build_homoglyph_map() -> dict[int, int]:
    """Map ``LOOKALIKES``, Unicode decimal digits and NFKC equivalents of single ASCII characters to ASCII."""
    table = {}
    for code_point in range(0xA0, 0x20000):
        digit = unicodedata.decimal(chr(code_point), None)
        normalized = (
            unicodedata.normalize("NFKC", chr(code_point))
            if digit is None
            else str(digit)
        )
        if len(normalized) == 1 and normalized.isascii():
            table[code_point] = ord(normalized)
    return table | LOOKALIKES


_HOMOGLYPHS = _build_homoglyph_map()
_DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_DIGIT = rf"(?:({'|'.join(REPEAT_NAMES)})[ -])?({'|'.join(_DIGITS)})\b"
_NUMBER_CONTINUATION = re.compile(
    rf"[ ()\[-]{{0,3}}(?:[0-9]|\.\w|{_DIGIT}|(?:{DOT_NAMES})\b)"
)
_AFTER_DOT = re.compile(rf"(?:\w\.|(?:{DOT_NAMES})[ )\]]{{1,2}})\Z")
_ACCOUNT_NAME = re.compile(r"(?:[0-9_]|[a-z][._][a-z]{2,30})\Z")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _normalize_spelled_digits(match: re.Match) -> str:
    """Convert spelled-out digits to numerals. A single digit word is left unchanged unless it is part of a number."""
    names = re.findall(_DIGIT, match[0])
    text = match.string
    start = match.start()
    if (
        len(names) > 1
        or _NUMBER_CONTINUATION.match(text, match.end())
        or _AFTER_DOT.search(text, max(start - 8, 0), start)
    ):
        return "".join(
            _DIGITS[name] * REPEAT_NAMES.get(repeat, 1) for repeat, name in names
        )
    return match[0]


def _collapse_spaced_address(match: re.Match) -> str:
    """Remove the spaces from a run of spaced-out characters if it could be an email address."""
    return match[0].replace(" ", "") if "@" in match[0] else match[0]


def _normalize_at_after_account(match: re.Match) -> str:
    """Replace "at" before a plain domain with ``@`` if the preceding text looks like an account name."""
    return (
        "@"
        if _ACCOUNT_NAME.search(match.string, max(match.start() - 32, 0), match.start())
        else match[0]
    )


def _bracketed_pattern(names: str) -> str:
    """Build a regex matching any of ``names`` in brackets or dashes, excluding compounds such as stay-at-home."""
    return rf"[\[({{<_-](?<!\w-) ?(?:{names}) ?[\])}}>_-] ?"


# A bare "at" is treated as an ordinary word unless an obfuscated domain follows it.
_DISGUISED_DOMAIN = rf"[a-z0-9.-]{{1,253}}+(?: (?:dot|punkt) | ?{_bracketed_pattern(DOT_NAMES + r'|\.')})[a-z]"
_BARE_AT = rf" (?:(?:{AT_NAMES}) (?={_DISGUISED_DOMAIN})|@ (?=[a-z0-9-]{{1,63}}+(?:\.| \. | dot )[a-z]))"
_ESCAPED = r"[&%](?:(?<=&)(?:#[0-9]{2,3}|#[xX][0-9a-fA-F]{2}|commat|period);|(?<=%)(?:40|2[eE]))"
# Matches the space between two numbers that would otherwise be parsed as one, leaving both undetected.
_BETWEEN_NUMBERS = r" (?=[0-9])(?:(?<=[0-9]{12} )|(?<=[0-9] )(?=[0-9]{12}|(?:[0-9]{1,3}\.){3}[0-9]++(?!\.[0-9])))"

TRANSDUCERS = (
    Transducer(re.compile(_ESCAPED), lambda match: unescape(unquote(match[0]))),
    Transducer(re.compile(f"[{INVISIBLE}][{INVISIBLE}]*"), lambda match: ""),
    Transducer(
        re.compile(r"[^\x00-\x9f\xa1-\xff][^\x00-\xff]*"),
        lambda match: match[0].translate(_HOMOGLYPHS),
    ),
    Transducer(
        re.compile("[A-Z][\x00-\x7f]*"), lambda match: match[0].translate(_ASCII_LOWER)
    ),
    Transducer(
        re.compile(r"  (?<!   )(?:(?<=[\])}>@]  ) *+| *+(?=[\[({<@]))"),
        lambda match: " ",
    ),
    Transducer(
        re.compile(r" (?<=\w )(?<!\w\w )(?:\S (?=\S(?!\w))){4,}+"),
        _collapse_spaced_address,
    ),
    Transducer(
        re.compile(r"\b[oil]*+[0-9][0-9oil]*+\b"),
        lambda match: match[0].translate(DIGIT_LOOKALIKES),
    ),
    Transducer(
        re.compile(rf"\b{_DIGIT}(?:(?:,? |-){_DIGIT})*+"), _normalize_spelled_digits
    ),
    Transducer(re.compile(r"plus(?<!\wplus) ?(?=[0-9])"), lambda match: "+"),
    Transducer(re.compile(_BARE_AT), lambda match: "@"),
    Transducer(
        re.compile(r" at (?=[a-z0-9-]{1,63}+\.[a-z])"), _normalize_at_after_account
    ),
    Transducer(re.compile(_bracketed_pattern(AT_NAMES + "|@")), lambda match: "@"),
    Transducer(re.compile(_bracketed_pattern(DOT_NAMES + r"|\.")), lambda match: "."),
    Transducer(
        re.compile(rf" (?<=[a-z0-9] )(?:{DOT_NAMES}|\.) (?=[a-z0-9])"),
        lambda match: ".",
    ),
    Transducer(re.compile(r" (?=[@.][a-z0-9])"), lambda match: ""),
    Transducer(re.compile(_BETWEEN_NUMBERS), lambda match: ","),
)

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")


def passes_luhn(digits: str) -> bool:
    """Return whether the digits have a valid Luhn checksum."""
    values = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def detect(text: str) -> Iterator[Span]:
    """Yield the identifiers that appear in plain form. Each kind is matched leftmost without overlaps, then validated.

    Email addresses are scanned outwards from the ``@``, because searching for the local part takes quadratic time.
    """
    last_end = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            last_end = match.end()
            yield Span("email", start, last_end)
    for match in _IP.finditer(text):
        if all(map(_OCTET.fullmatch, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield Span("phone", *match.span())


def find_spans(text: str) -> list[Span]:
    """Return plain and obfuscated PII spans, sorted by start offset and then by ``KINDS`` order.

    An obfuscated span is dropped if an earlier span of the same kind already covers it.
    """
    normalized, alignments = text, []
    for transducer in TRANSDUCERS:
        normalized, edits = transducer.apply(normalized)
        alignments.append(edits)
    candidates = list(detect(text))
    for kind, start, end, _ in detect(normalized):
        for edits in reversed(alignments):
            start = source_range(edits, start)[0]
            end = source_range(edits, end - 1)[1]
        candidates.append(Span(kind, start, end, disguised=True))

    spans = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for span in sorted(
        candidates,
        key=lambda span: (span.start, KINDS.index(span.kind), span.disguised),
    ):
        if not span.disguised or span.end > max_end_by_kind[span.kind]:
            spans.append(span)
            max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return spans


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans share the first one's placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` column with the array of spans found in ``text``, replacing any existing column of that name."""
    return with_fields(
        docs, lambda texts: [list(map(find_spans, texts.to_pylist()))], _SPANS_SCHEMA
    )


def redact_pii(docs: DataFrame, length_column: str | None = None) -> DataFrame:
    """Replace the PII in ``text`` with placeholders, and update ``length_column`` for the modified rows.

    Only modified texts are sent back from the Python workers.
    """

    def redact_batch(texts: pa.Array) -> list:
        return [
            [
                redact(text, spans) if (spans := find_spans(text)) else None
                for text in texts.to_pylist()
            ]
        ]

    redacted = map_texts(redact_batch, _REDACTED_SCHEMA)["text"]
    updates = {"text": redacted} | (
        {length_column: F.length(redacted)} if length_column else {}
    )
    return docs.withColumns(
        {name: F.coalesce(value, name) for name, value in updates.items()}
    )
