"""Tests for WARC processing. All archives are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import http.client
import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from rowproof.llm.warc import (
    RECORD_SCHEMA,
    list_archives,
    parse_fields,
    read_records,
    write_records,
)
from rowproof.llm.warc_derivatives import build_derivatives, derive_records
from rowproof.llm.web_pages import parse_response, parse_page
from tests.llm.support import generate_words
from tests.support import assert_same_rows, create_df, collect_sorted_rows

PAGE_HTML = (
    '<html><head><title>Caf&eacute;</title><script>var t="</p>";</script></head><body><!-- ad -->'
    '<p title="a > b">One <b>two</b>\n three<br>1 < 2</p><a class=x href="/next?a=1&amp;b=2">Süd</a></body></html>'
)


def _build_http_response(body: bytes, *headers: str, status: str = "200 OK") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + body


def _build_warc_record(
    record_id: str, block: bytes, *extra_headers: str, kind: str = "response"
) -> bytes:
    headers = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:{record_id}>",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def _sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_derivatives_reference_source_record_and_preserve_headers(spark, tmp_path, out):
    block = _build_http_response(
        PAGE_HTML.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    source_headers = [
        "WARC-Target-URI: http://a.example/",
        "WARC-Date: 2025-01-02T03:04:05Z",
        f"WARC-Block-Digest: {_sha1_digest(block)}",
    ]
    page_record = _build_warc_record(
        "good", block, *source_headers, f"WARC-Payload-Digest: {_sha1_digest(b'other')}"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(_build_warc_record("ask", b"GET /", kind="request"))
        + gzip.compress(page_record)
    )
    not_found = _build_http_response(b"", "Content-Type: text/html", status="404 No")
    image = _build_http_response(b"\x89", "Content-Type: image/png")
    (tmp_path / "b.warc").write_bytes(
        _build_warc_record("gone", not_found)
        + b"junk\n"
        + _build_warc_record("image", image)
        + _build_warc_record("cut", block)[:-30]
    )

    files_df = build_derivatives(list_archives(spark, f"{tmp_path}/*.warc*"), out)
    records = [
        (dict(parse_fields(row["header"])), row["block"])
        for row in read_records(files_df).collect()
    ]
    assert all(
        headers["WARC-Block-Digest"] == _sha1_digest(content)
        for headers, content in records
    )
    metadata_by_source = {
        headers["WARC-Refers-To"]: json.loads(content)
        for headers, content in records
        if headers["WARC-Type"] == "metadata"
    }
    assert {
        source: metadata["not_converted"]
        for source, metadata in metadata_by_source.items()
    } == {
        "<urn:good>": None,
        "<urn:gone>": "status 404",
        "<urn:image>": "not text",
        "<urn:cut>": "block cut short",
    }
    [(conversion, text)], metadata = [
        r for r in records if r[0]["WARC-Type"] == "conversion"
    ], metadata_by_source["<urn:good>"]
    assert text.decode() == "Café\nOne two three\n1 < 2\nSüd"
    assert (conversion["WARC-Refers-To"], conversion["WARC-Record-ID"]) == (
        "<urn:good>",
        metadata["conversion"],
    )
    assert all(
        f"{name}: {conversion[name]}" in source_headers
        for name in ("WARC-Target-URI", "WARC-Date")
    )
    assert [
        ": ".join(pair) for pair in metadata["warc_fields"][2:5]
    ] == source_headers and len(metadata["http"]["fields"]) == 3
    assert (metadata["block_digest_holds"], metadata["payload_digest_holds"]) == (
        True,
        False,
    )
    assert (metadata["title"], metadata["links"]) == ("Café", ["/next?a=1&b=2"])


@pytest.mark.parametrize(
    ("body", "fields"),
    [
        ("é€".encode("cp1252"), ["Content-Type: text/html; charset=Windows-1252"]),
        (
            "<meta charset='iso-8859-15'>é€".encode("iso-8859-15"),
            ["content-type: TEXT/HTML"],
        ),
        ("é€".encode("utf-16"), ["Content-Type: text/plain; charset=utf-8"]),
        ("é€".encode(), ["Content-Type: text/html; charset=unheard-of"]),
        (
            gzip.compress("é€".encode()),
            ["Content-Type: text/html", "Content-Encoding: gzip"],
        ),
        (
            b"1\r\n\xc3\r\n4\r\n\xa9\xe2\x82\xac\r\n0\r\n\r\n",
            ["Content-Type: text/html", "Transfer-Encoding: chunked"],
        ),
    ],
)
def test_decodes_body_using_response_charset_and_encoding(body, fields):
    assert parse_page(parse_response(_build_http_response(body, *fields))).text == "é€"


GZIP = "Content-Encoding: gzip"
CHUNKED = "Transfer-Encoding: chunked"


@pytest.mark.parametrize(
    ("body", "field", "text"),
    [
        (gzip.compress(b"one ") + gzip.compress(b"two") + b"\0\r\n", GZIP, "one two"),
        (
            b"A plain page\nwith a second line",
            CHUNKED,
            "A plain page\nwith a second line",
        ),
        (
            b"A\nsecond line, longer than ten",
            CHUNKED,
            "A\nsecond line, longer than ten",
        ),
        (b"0\nand more", CHUNKED, "0\nand more"),
        (b"3;x=y\r\none\r\n0\r\nExpires: never\r\n\r\n", CHUNKED, "one"),
    ],
)
def test_decodes_multi_member_gzip_chunked_and_dechunked_bodies(body, field, text):
    assert (
        parse_page(
            parse_response(
                _build_http_response(body, "Content-Type: text/plain", field)
            )
        ).text
        == text
    )


@pytest.mark.parametrize(
    ("body", "field"),
    [
        (gzip.compress(b"one two"), GZIP),
        (b"4\r\none \r\n3\r\ntwo\r\n0\r\n\r\n", CHUNKED),
    ],
)
def test_truncated_body_returns_full_text_or_raises(body, field):
    for end in range(3, len(body) + 1):
        try:
            assert (
                parse_page(
                    parse_response(
                        _build_http_response(
                            body[:end], "Content-Type: text/plain", field
                        )
                    )
                ).text
                == "one two"
            )
        except ValueError as error:
            assert end < len(body) and str(error) in (
                "compressed body is cut short",
                "chunked body is damaged",
            )


def test_decompression_limit_is_enforced_unless_disabled():
    response = parse_response(
        _build_http_response(
            gzip.compress(b"x" * 600) * 2, "Content-Type: text/plain", GZIP
        )
    )
    assert (
        parse_page(response, 1200).text == parse_page(response, None).text == "x" * 1200
    )
    with pytest.raises(ValueError, match="too large"):
        parse_page(response, 1199)


def test_records_round_trip_through_rolling_files(spark, out):
    rows = [
        ("A: 1", b"WARC/1.1\r\n\r\n"),
        ("A: é", b""),
        ("A: 3", b"x" * 3_000_000),
        ("A: 1", b"WARC/1.1\r\n\r\n"),
    ]
    records_df = create_df(
        spark,
        "header string, block binary, kind int",
        *[(*r, 0) for r in rows],
        ("A: 4", None, 0),
        (None, b"", 0),
    )
    files_df = write_records(records_df.coalesce(1), out, lit("warc"), file_bytes=100)
    assert files_df.count() > 1
    assert_same_rows(
        collect_sorted_rows(read_records(files_df), "header", "block"),
        [*rows, ("A: 4", b"")],
    )


def test_recovers_complete_records_from_truncated_gzip(spark, tmp_path):
    Path(path := f"{tmp_path}/a.gz").write_bytes(
        gzip.compress(_build_warc_record("a", b"1"))
        + gzip.compress(_build_warc_record("b", b"2"))[:30]
    )
    records_df = read_records(create_df(spark, "path string", (path,), (None,)))
    assert collect_sorted_rows(records_df, "block", "error") == [
        (None, "compressed data is damaged"),
        (b"1", None),
    ]


def test_handles_null_empty_and_duplicate_responses(spark, out):
    empty = (
        None,
        "WARC-Type: response",
        _build_http_response(b"", "Content-Type: text/html"),
        None,
    )
    derived_df = derive_records(
        create_df(
            spark,
            RECORD_SCHEMA,
            empty,
            empty,
            (None, "warc-type: response", None, None),
            (None,) * 4,
        )
    )
    assert derived_df.count() == 5 and derived_df.distinct().count() == 3
    assert (
        read_records(build_derivatives(create_df(spark, "path string"), out)).count()
        == 0
    )


def _parse_warc_with_stdlib(path: Path) -> list[tuple[http.client.HTTPMessage, bytes]]:
    records = []
    with gzip.open(path) as file:
        while version := file.readline():
            headers = http.client.parse_headers(file)
            records.append((headers, file.read(int(headers["Content-Length"]))))
            assert version.startswith(b"WARC/1.") and file.read(4) == b"\r\n\r\n"
    return records


def _generate_random_response(text: str, rng: random.Random) -> bytes:
    """Build an HTML response with one paragraph per line and random charset, compression and chunking."""
    charset = rng.choice(["utf-8", "iso-8859-1"])
    body = "".join(f"<p>{html.escape(line)}</p>" for line in text.split("\n")).encode(
        charset
    )
    headers = [f"Content-Type: text/html; charset={charset}"]
    if rng.random() < 0.5:
        split_at = rng.randrange(len(body))
        body, headers = gzip.compress(body[:split_at]) + gzip.compress(
            body[split_at:]
        ), [*headers, "Content-Encoding: gzip"]
    if rng.random() < 0.5:
        chunks = [*(body[start : start + 26] for start in range(0, len(body), 26)), b""]
        body = b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
        headers.append("Transfer-Encoding: chunked")
    return _build_http_response(body, *headers)


def test_stdlib_parser_reads_expected_wet_text_across_encodings(spark, tmp_path, out):
    texts = {
        f"page{n}": "\n".join(
            " <&> ".join(generate_words(n + k, 9)) for k in range(1 + n % 7)
        )
        for n in range(80)
    }
    archive = b"".join(
        _build_warc_record(name, _generate_random_response(text, random.Random(name)))
        for name, text in texts.items()
    )
    (tmp_path / "a.warc").write_bytes(archive)
    build_derivatives(list_archives(spark, f"{tmp_path}/*.warc"), out).collect()
    records = [
        record
        for path in Path(out).rglob("*.wet.gz")
        for record in _parse_warc_with_stdlib(path)
    ]
    assert all(
        headers["WARC-Block-Digest"] == _sha1_digest(block)
        for headers, block in records
    )
    actual = [(headers["WARC-Refers-To"], block.decode()) for headers, block in records]
    assert_same_rows(actual, [(f"<urn:{name}>", text) for name, text in texts.items()])
