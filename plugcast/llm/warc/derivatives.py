"""Derive a metadata record and a plain-text conversion record from each archived response."""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from plugcast.llm.batches import iter_text_slices
from plugcast.llm.warc.html_text import Page, read_page
from plugcast.llm.warc.records import (
    MalformedRecordError,
    Message,
    decode_payload,
    digest,
    format_record,
    matches_digest,
    parse_record,
    parse_response,
)

HTML_TYPES = ("text/html", "application/xhtml+xml")

_STRING_FIELDS = "record_type record_id refers_to concurrent_to target_uri date source_payload_digest block_digest"
_SCHEMA = pa.schema(
    dict.fromkeys(_STRING_FIELDS.split(), pa.string())
    | {"record": pa.binary(), "problem": pa.string()}
)


def derive_records(records: DataFrame) -> DataFrame:
    """Build derived records from the complete WARC records in the `record` column, in one pass without a shuffle.

    Each response produces a `metadata` record: JSON with all its WARC and HTTP headers, including digests, and the
    page title and links. HTML and plain-text responses also produce a `conversion` record with the extracted text,
    which is empty for an empty page. Both refer to the response and copy its target URI and date, and the metadata
    record links to the conversion through WARC-Concurrent-To. Record ids are derived from the response id, so
    retries and duplicate rows produce identical records. The main header fields are returned as columns alongside
    `record`.

    Other record types are skipped. A null, empty or malformed record produces one row with only `problem` set.
    If only the payload is unreadable or the block digest does not match, the metadata row reports the `problem` and
    no conversion record is produced. Extra columns are dropped, and empty input returns no rows.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record_slice in iter_text_slices(batch["record"]):
                rows = [
                    row
                    for record in record_slice.to_pylist()
                    for row in _build_derivatives(record)
                ]
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return records.select(col("record").cast("binary")).mapInArrow(
        derive_batches, from_arrow_schema(_SCHEMA)
    )


def _build_derivatives(record: bytes) -> list[dict]:
    try:
        source = parse_record(record)
    except MalformedRecordError as error:
        return [{"problem": str(error)}]
    if (source.get("warc-type") or "").lower() != "response":
        return []
    provenance = {
        "refers_to": source.get("warc-record-id"),
        "target_uri": source.get("warc-target-uri"),
        "date": source.get("warc-date"),
        "source_payload_digest": source.get("warc-payload-digest"),
    }
    if not provenance["refers_to"]:
        return [{"problem": "the response has no identifier"}]

    metadata = {"warc_headers": source.headers}
    page = None
    error_message = None
    try:
        response = parse_response(source.body)
        provenance["source_payload_digest"] = provenance[
            "source_payload_digest"
        ] or digest(response.body)
        metadata |= {
            "http_status": response.first_line,
            "http_headers": response.headers,
        }
        metadata |= {
            "payload_digest": provenance["source_payload_digest"],
            "payload_bytes": len(response.body),
        }
        if matches_digest(source.body, source.get("warc-block-digest")) is False:
            raise MalformedRecordError("the block does not match its digest")
        page = _page(response)
    except ValueError as error:
        error_message = metadata["problem"] = str(error)

    conversions = (
        [
            _build_derived_record(
                "conversion", "text/plain; charset=utf-8", page.text, provenance
            )
        ]
        if page
        else []
    )
    if page:
        metadata |= {"title": page.title, "links": page.links}
        provenance["concurrent_to"] = conversions[0]["record_id"]
    return [
        _build_derived_record(
            "metadata", "application/json", json.dumps(metadata), provenance
        )
        | {"problem": error_message},
        *conversions,
    ]


def _page(response: Message) -> Page | None:
    media_type = (response.get("content-type") or "").partition(";")[0].strip().lower()
    if media_type in HTML_TYPES:
        return read_page(decode_payload(response))
    return (
        Page(None, decode_payload(response), []) if media_type == "text/plain" else None
    )


def _build_derived_record(
    record_type: str, content_type: str, content: str, provenance: dict
) -> dict:
    block = content.encode()
    record_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, provenance['refers_to'] + record_type).urn}>"
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": provenance["date"],
        "WARC-Target-URI": provenance["target_uri"],
        "WARC-Refers-To": provenance["refers_to"],
        "WARC-Concurrent-To": provenance.get("concurrent_to"),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
    }
    record_fields = {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": headers["WARC-Block-Digest"],
    }
    return provenance | record_fields | {"record": format_record(headers, block)}
