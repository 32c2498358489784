"""Parse raw HTTP responses and extract the page text, title and links."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from typing import NamedTuple

from rowproof.llm.warc import parse_fields

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(r"(HTTP/[\d.]+) +(\d{3})\b *([^\r\n]*)")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?(\r?\n|\Z)")
_LINE_END = re.compile(rb"\r?\n")
_TRAILER = re.compile(rb"(?:[\w-]+:[^\n]*\n)*\s*")
_CHARSET = re.compile(r"""(?i)charset\s*=\s*["']?([\w.:-]+)""")
# Default limit on decompressed body size, since a few kilobytes can expand to gigabytes.
MAX_DECOMPRESSED_BYTES = 256 * 1024 * 1024

_HIDDEN_ELEMENTS = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z))"
)
_TITLE = re.compile(r"(?is)<title\b[^<>]*>([^<]*)(?:</title\s*>)?")
_LINK = re.compile(
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))"""
)
# The HTML elements that start a new line of text.
_BLOCK_TAG_NAMES = (
    "address article aside blockquote br dd div dl dt figcaption footer form h[1-6] header hr li main nav ol p pre "
    "section table td th title tr ul"
).split()
_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+>"""
_BLOCK_TAG = re.compile(rf"(?i)</?(?:{'|'.join(_BLOCK_TAG_NAMES)})\b{_ATTRIBUTES}")
_OTHER_TAG = re.compile(rf"<[A-Za-z/!?]{_ATTRIBUTES}")


class Response(NamedTuple):
    """A parsed HTTP response. ``payload`` is the raw body, before transfer or content decoding."""

    version: str
    status: int
    reason: str
    headers: list[tuple[str, str]]
    payload: bytes

    def header(self, name: str) -> str:
        return next(
            (value.lower() for key, value in self.headers if key.lower() == name), ""
        )


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[str]


def parse_response(block: bytes) -> Response | None:
    """Parse an HTTP response, or return None if the block does not start with a status line."""
    head, payload = (*_HEADER_END.split(block, 1), b"")[:2]
    status_line, _, header_text = head.decode("latin-1").partition("\n")
    status_match = _STATUS_LINE.match(status_line)
    return status_match and Response(
        status_match[1],
        int(status_match[2]),
        status_match[3],
        parse_fields(header_text),
        payload,
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body that doesn't start with a chunk is returned unchanged.
    """
    chunks = []
    offset = 0
    first_match = _CHUNK_SIZE.match(body)
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if (
            end == size_match.end()
            and _TRAILER.fullmatch(body, end)
            and (chunks or size_match[2])
        ):
            return b"".join(chunks)
        if end == size_match.end() or not (terminator := _LINE_END.match(body, end)):
            break
        chunks.append(body[size_match.end() : end])
        offset = terminator.end()
    if chunks or (first_match and first_match[2] == b"\r\n"):
        raise ValueError("chunked body is damaged")
    return body


def _decompress(body: bytes, max_bytes: int | None) -> bytes:
    """Decompress all members of a gzip or zlib body. Only NUL bytes and whitespace may follow the last member."""
    decompressed = bytearray()
    while body := body.lstrip(b"\0\r\n\t "):
        inflater = zlib.decompressobj(wbits=47)
        try:
            decompressed += inflater.decompress(
                body, 0 if max_bytes is None else max_bytes + 1 - len(decompressed)
            )
        except zlib.error:
            raise ValueError("compressed body is damaged") from None
        if max_bytes is not None and len(decompressed) > max_bytes:
            raise ValueError("compressed body is too large to be a page")
        if not inflater.eof:
            raise ValueError("compressed body is cut short")
        body = inflater.unused_data
    return bytes(decompressed)


def _extract_entity_body(
    response: Response, max_decompressed_bytes: int | None
) -> bytes:
    body = (
        _decode_chunked(response.payload)
        if "chunked" in response.header("transfer-encoding")
        else response.payload
    )
    content_encoding = response.header("content-encoding")
    if content_encoding in ("", "identity"):
        return body
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {content_encoding}")
    return _decompress(body, max_decompressed_bytes)


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode the body. Charset precedence is byte-order mark, Content-Type header, in-page declaration, then UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        return body.decode(
            (
                charset_match[1]
                if charset_match and not body.startswith(codecs.BOM_UTF8)
                else "utf-8-sig"
            ),
            "replace",
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def _normalize_text(text: str) -> str:
    """Unescape HTML entities and collapse whitespace. Most lines need neither and take a fast path."""
    text = html.unescape(text)
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def parse_page(
    response: Response, max_decompressed_bytes: int | None = MAX_DECOMPRESSED_BYTES
) -> Page:
    """Extract the page from a 2xx HTML or plain-text response. Raise ValueError with the reason otherwise."""
    content_type = response.header("content-type")
    media_type = content_type.partition(";")[0].strip()
    if response.status // 100 != 2:
        raise ValueError(f"status {response.status}")
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        raise ValueError("not text")
    source = _decode_text(
        _extract_entity_body(response, max_decompressed_bytes), content_type
    )
    if media_type == "text/plain":
        return Page(source, None, [])
    visible_html = _HIDDEN_ELEMENTS.sub("", source)
    title = _TITLE.search(visible_html)
    lines = _OTHER_TAG.sub(
        "", _BLOCK_TAG.sub("\n", visible_html.replace("\n", " "))
    ).split("\n")
    links = [html.unescape("".join(groups)) for groups in _LINK.findall(visible_html)]
    return Page(
        "\n".join(filter(None, map(_normalize_text, filter(None, lines)))),
        title and _normalize_text(title[1]),
        links,
    )
