"""Derive a metadata record (WAT) and a plain-text conversion record (WET) from each response in a web crawl.

Both reference the source record in ``WARC-Refers-To`` and copy its target URI and date. The metadata contains all WARC
and HTTP headers of the source, the digest verification results and the conversion record's id. Record ids are derived
deterministically from the source id, so reruns produce the same records. Files are converted without a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, lower, trim, when

from rowproof.llm.batches import iter_chunks
from rowproof.llm.warc import (
    RECORD_SCHEMA,
    field,
    parse_fields,
    read_records,
    to_record_batches,
    write_records,
)
from rowproof.llm.web_pages import MAX_DECOMPRESSED_BYTES, parse_response, parse_page

_COPIED_FIELDS = ("WARC-Target-URI", "WARC-Date")


def _compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Check a base32 or hex digest (both are in use). Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _derive_from_response(
    archive: str | None,
    header: str,
    block: bytes,
    error: str | None,
    max_decompressed_bytes: int | None,
) -> Iterator[tuple]:
    fields = parse_fields(header)
    source_fields = {name.lower(): value for name, value in reversed(fields)}
    source_id = (
        source_fields.get("warc-record-id")
        or f"<urn:{_compute_digest(header.encode() + block)}>"
    )
    record_ids = {
        kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + source_id)}>"
        for kind in ("metadata", "conversion")
    }

    def build_record(kind: str, content_type: str, text: str) -> tuple:
        content = text.encode(errors="replace")
        record_fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_ids[kind],
            "WARC-Refers-To": source_id,
        }
        record_fields |= {
            name: source_fields[name.lower()]
            for name in _COPIED_FIELDS
            if name.lower() in source_fields
        }
        record_fields |= {
            "WARC-Block-Digest": _compute_digest(content),
            "Content-Type": content_type,
        }
        return (
            archive,
            "\r\n".join(f"{name}: {value}" for name, value in record_fields.items()),
            content,
            None,
        )

    response = parse_response(block)
    page = None
    skip_reason = error
    if not skip_reason:
        try:
            page = parse_page(response, max_decompressed_bytes) if response else None
            skip_reason = None if response else "not an HTTP response"
        except ValueError as exc:
            skip_reason = str(exc)
    metadata = {
        "archive": archive,
        "warc_fields": fields,
        "block_length": len(block),
        "block_digest_holds": _verify_digest(
            source_fields.get("warc-block-digest"), block
        ),
        "payload_digest_holds": response
        and _verify_digest(source_fields.get("warc-payload-digest"), response.payload),
        "http": response
        and {
            "version": response.version,
            "status": response.status,
            "fields": response.headers,
        },
        "title": page and page.title,
        "links": page and page.links,
        "conversion": page and record_ids["conversion"],
        "not_converted": skip_reason,
    }
    yield build_record(
        "metadata", "application/json", json.dumps(metadata, ensure_ascii=False)
    )
    if page:
        yield build_record("conversion", "text/plain; charset=utf-8", page.text)


def derive_records(
    records: DataFrame, max_decompressed_bytes: int | None = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Derive WAT and WET records from all ``response`` records, in the same schema. Other record types are skipped.

    Every response produces a metadata record. Corrupt, non-2xx and non-text responses produce no conversion, and the
    metadata gives the reason. An empty page produces an empty conversion, a null block is treated as empty, a response
    without an id is identified by its digest, and duplicate responses produce duplicate records. Extra columns are
    ignored.

    Conversions are never partial. ``max_decompressed_bytes`` protects tasks from decompression bombs: a body that
    exceeds it is reported the same way as a corrupt one. Pass None to disable the limit.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in iter_chunks(batches, "block")
            for row in zip(*(values.to_pylist() for values in chunk.columns))
        )
        return to_record_batches(
            derived
            for row in rows
            for derived in _derive_from_response(*row, max_decompressed_bytes)
        )

    responses = records.where(lower(trim(field("WARC-Type"))) == "response")
    rows = responses.select(
        "archive", "header", coalesce("block", lit(b"")).alias("block"), "error"
    )
    return rows.mapInArrow(derive_partition, RECORD_SCHEMA)


def build_derivatives(
    files: DataFrame,
    folder: str,
    max_decompressed_bytes: int | None = MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Convert the archives in the ``path`` column to ``.warc.wat.gz`` and ``.warc.wet.gz`` files and return the manifest."""
    kind = when(field("WARC-Type") == "metadata", "warc.wat").otherwise("warc.wet")
    return write_records(
        derive_records(read_records(files), max_decompressed_bytes), folder, kind
    )
