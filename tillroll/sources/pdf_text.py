"""Extract the text layer of simple point-of-sale and web shop PDFs: plain or Flate-encoded pages in Windows-1252."""

import itertools
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress

CHUNK_BYTES = 1024**2

_OBJECT = re.compile(
    rb"(?<!\d)(\d{1,10}+)\s++\d++\s++obj\b(.*?)(\bstream\r?\n|\bendobj\b|\Z)", re.DOTALL
)
_LENGTH = re.compile(rb"/Length\s++(\d{1,12}+)(?!\s++\d++\s++R)")
_STREAM_END = re.compile(rb"\s*endstream")
_INDIRECT_REF = re.compile(rb"(\d{1,10}+)\s++\d++\s++R")
_INDIRECT_REF_ENTRY = re.compile(
    rb"/(Pages|Kids|Contents)\s*(\[[^\]]*\]|\d+\s+\d+\s+R)"
)
_PAGE = re.compile(rb"/Type\s*/Page\b")
_FORM = re.compile(rb"/Subtype\s*/Form\b")
_UNSUPPORTED_FILTER = re.compile(rb"/(?!Flate)(\w+Decode)\b")
_TOKEN = re.compile(
    rb"""
    \( (?P<plain_line> [^()\\]*+ ) \) \s* Tj (?: \s* T\* )?   # by far the most common way to show a line
    | (?P<string> \( )
    | << | % [^\r\n]* | / [^\s/<>\[\]()%]*                    # dictionaries, comments and names are passed over
    | < (?P<hex> [0-9A-Fa-f\s]*+ ) (?: > | \Z )
    | (?P<operator> [A-Za-z'"] [A-Za-z*]* )
    """,
    re.VERBOSE,
)
_STRING_DELIMITER_OR_ESCAPE = re.compile(rb"\\.|[()]", re.DOTALL)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.DOTALL)

# PDF string escape sequences. A backslash before a line break is a line continuation.
_ESCAPE_MAP = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}
_SHOW_OPERATORS = {b"Tj", b"TJ", b"'", b'"'}

PdfObjects = dict[int, tuple[bytes, bytes]]


class UnsupportedPdf(Exception):
    """Raised when a PDF stores its text in a format that this reader does not support."""


def read_pages(pdf: bytes) -> list[list[str]] | None:
    """Return each page's text strings in drawing order, or None if the file is truncated or has no text.

    For a corrupt page, the strings read before the error are returned.
    """
    if not pdf.startswith(b"%PDF-") or b"%%EOF" not in pdf:
        return None
    objects, pages = _read_objects(pdf), []
    for page in _iter_pages(objects):
        pages.append([])
        with suppress(KeyError, ValueError, zlib.error):
            for line in _extract_text_strings(_iter_page_chunks(objects, page)):
                pages[-1].append(line.decode("cp1252", "replace"))
    if not any(pages) and any(_FORM.search(head) for head, _ in objects.values()):
        raise UnsupportedPdf("text in form XObjects is not read")
    return pages if any(pages) else None


def _read_objects(pdf: bytes) -> PdfObjects:
    objects, position = {}, 0
    while object_match := _OBJECT.search(pdf, position):
        obj_num, head, terminator = object_match.groups()
        start = position = object_match.end()
        if terminator.startswith(b"stream"):
            length_match = _LENGTH.search(head)
            declared_end = length_match and _STREAM_END.match(
                pdf, start + int(length_match[1])
            )
            position = (
                declared_end.start()
                if declared_end
                else max(pdf.find(b"endstream", start), start)
            )
        objects[int(obj_num)] = (head, pdf[start:position])
    return objects


def _parse_indirect_refs(head: bytes, key: bytes) -> list[int]:
    entry = dict(_INDIRECT_REF_ENTRY.findall(head)).get(key, b"")
    return [int(obj_num) for obj_num in _INDIRECT_REF.findall(entry)]


def _iter_pages(objects: PdfObjects) -> Iterator[bytes]:
    """Yield page dictionaries in page tree order, or in file order if there is no page tree."""
    roots = [
        root
        for head, _ in objects.values()
        if b"/Catalog" in head
        for root in _parse_indirect_refs(head, b"Pages")
    ]
    stack = roots[-1:] or list(reversed(objects))
    visited = set()
    while stack:
        obj_num = stack.pop()
        if obj_num not in visited:
            visited.add(obj_num)
            head, _ = objects.get(obj_num, (b"", b""))
            stack.extend(reversed(_parse_indirect_refs(head, b"Kids")))
            if _PAGE.search(head):
                yield head


def _iter_page_chunks(objects: PdfObjects, page: bytes) -> Iterator[bytes]:
    """Yield a page's decompressed content in chunks. ``/Contents`` references streams or an array object of streams."""
    content_refs = [
        (obj_num, objects[obj_num][0].lstrip())
        for obj_num in _parse_indirect_refs(page, b"Contents")
    ]
    stream_refs = (
        map(int, _INDIRECT_REF.findall(head)) if head.startswith(b"[") else [obj_num]
        for obj_num, head in content_refs
    )
    for obj_num in itertools.chain.from_iterable(stream_refs):
        head, data = objects[obj_num]
        if unsupported_filter := _UNSUPPORTED_FILTER.search(head):
            raise UnsupportedPdf(
                f"pages encoded by {unsupported_filter[1].decode()} are not read"
            )
        if b"/FlateDecode" in head:
            decompressor = zlib.decompressobj()
            while not decompressor.eof and (
                chunk := decompressor.decompress(data, CHUNK_BYTES)
            ):
                data = decompressor.unconsumed_tail
                yield chunk
        else:
            yield data
        yield b"\n"


def _extract_text_strings(chunks: Iterable[bytes]) -> Iterator[bytes]:
    operands = []
    for kind, text in _tokenize(chunks):
        match kind:
            case "plain_line":
                yield text
            case "string":
                operands.append(_ESCAPE.sub(_unescape, text))
            case "hex":
                digits = b"".join(text.split()).decode()
                operands.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
            case "operator":
                if operands and text in _SHOW_OPERATORS:
                    yield b"".join(operands)
                operands = []


def _tokenize(chunks: Iterable[bytes]) -> Iterator[tuple[str, bytes]]:
    """Yield ``(kind, text)`` tokens from a chunked content stream.

    Only a token that may continue in the next chunk is buffered. It is retried once the buffer has doubled in size.
    """
    content, carryover_bytes = bytearray(), 0
    for chunk in itertools.chain(chunks, [b""]):
        content += chunk
        if chunk and len(content) < 2 * carryover_bytes:
            continue
        position = 0
        while token := _TOKEN.search(content, position):
            kind = token.lastgroup
            position = (
                _find_string_end(content, token.end())
                if kind == "string"
                else token.end()
            )
            if position >= len(content):
                break
            if kind:
                yield kind, bytes(
                    content[token.end() : position - 1]
                    if kind == "string"
                    else token[kind]
                )
        content = content[token.start() :] if token else bytearray()
        carryover_bytes = len(content)


def _find_string_end(content: bytearray, start: int) -> int:
    paren_depth = 1
    for token in _STRING_DELIMITER_OR_ESCAPE.finditer(content, start):
        paren_depth += (token[0] == b"(") - (token[0] == b")")
        if paren_depth == 0:
            return token.end()
    return len(content)


def _unescape(escape: re.Match[bytes]) -> bytes:
    octal, character = escape.groups()
    return (
        bytes([int(octal, 8) % 256]) if octal else _ESCAPE_MAP.get(character, character)
    )
