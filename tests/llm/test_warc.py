"""Tests for WARC processing. All records, including the malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest

from plugcast.llm.warc.derivatives import derive_records
from plugcast.llm.warc.files import read_records, write_records
from plugcast.llm.warc.html_text import read_page
from plugcast.llm.warc.records import digest, format_record
from plugcast.runtime import create_small_dataframe

PAGE = (
    '<!DOCTYPE html><title>Caf&eacute;</title><script>var t="</p>";</script><style>p{}</style><!-- <p>no</p> -->'
    '<h1>One\n  line</h1><p title="a>b">Tw<b>o</b> &lt; drei é<br><A HREF="/a?x=1&amp;y=2">link</A> 1 < 2'
)
TEXT = "Café\nOne line\nTwo < drei é\nlink 1 < 2"


def make_response_record(
    number: int,
    body: bytes,
    http_headers: str = "Content-Type: text/html",
    **header_overrides: str,
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2020-01-02T03:04:05Z",
        "WARC-Target-URI": f"https://example.com/{number}",
        "WARC-Block-Digest": digest(block),
    }
    return format_record(headers | header_overrides, block)


def collect_derived_records(spark, records: list[bytes | None]) -> list[dict]:
    records_df = create_small_dataframe(
        spark,
        [(record, "other") for record in records],
        "record binary, problem string",
    )
    return derive_records(records_df).toArrow().to_pylist()


def unpack_record(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:-4]
    assert (
        head.startswith(b"WARC/1.1")
        and rest.endswith(b"\r\n\r\n")
        and int(headers["Content-Length"]) == len(block)
    )
    assert (
        headers["WARC-Block-Digest"]
        == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    )
    return headers, block


def test_derived_records_are_linked_and_preserve_source_metadata(spark):
    http_headers = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b;\r\n c"
    source = make_response_record(
        1, PAGE.encode(), http_headers, **{"WARC-Payload-Digest": "sha1:KEPT"}
    )
    rows = collect_derived_records(spark, [source, source])
    (metadata_headers, metadata), (conversion_headers, text) = (
        unpack_record(row["record"]) for row in rows[:2]
    )
    assert rows[:2] == rows[2:] and text.decode() == TEXT
    assert (metadata_headers["WARC-Type"], conversion_headers["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )
    source_headers = unpack_record(source)[0]
    for headers in (metadata_headers, conversion_headers):
        assert headers["WARC-Refers-To"] == source_headers["WARC-Record-ID"]
        assert all(
            headers[name] == source_headers[name]
            for name in ("WARC-Date", "WARC-Target-URI")
        )
    metadata = json.loads(metadata)
    assert (
        dict(metadata["warc_headers"]) == source_headers
        and metadata["payload_digest"] == "sha1:KEPT"
    )
    assert metadata["http_headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b; c"]]
    assert (metadata["title"], metadata["links"]) == ("Café", ["/a?x=1&y=2"])


def test_decodes_payload_charset_chunking_and_compression(spark):
    compressed = gzip.compress(PAGE.encode())
    chunked_body = b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:20], compressed[20:], b"")
    )
    sources = [
        make_response_record(
            1, PAGE.encode("latin-1"), "content-type: TEXT/HTML; charset=ISO-8859-1"
        ),
        make_response_record(2, f"<meta charset=cp1252>{PAGE}".encode("cp1252")),
        make_response_record(
            3, PAGE.encode(), "Content-Type: text/html; charset=unheard-of"
        ),
        make_response_record(
            4,
            chunked_body,
            "Content-Type: text/html\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip",
        ),
        make_response_record(5, TEXT.encode(), "Content-Type: text/plain"),
    ]
    assert [
        unpack_record(row["record"])[1].decode()
        for row in collect_derived_records(spark, sources)[1::2]
    ] == [TEXT] * 5


def test_malformed_records_are_reported_without_failing_the_job(spark):
    valid_record = make_response_record(1, b"<p>fine")
    expected = {
        None: [(None, True)],
        b"": [(None, True)],
        b"\xff\xfe not a record": [(None, True)],
        valid_record[:-10]: [(None, True)],
        make_response_record(2, b"", **{"WARC-Record-ID": ""}): [(None, True)],
        make_response_record(3, b"", **{"WARC-Type": "request"}): [],
        valid_record.replace(b"fine", b"fake"): [("metadata", True)],
        make_response_record(
            4, b"\xff", "Content-Type: text/html\r\nContent-Encoding: gzip"
        ): [("metadata", True)],
        make_response_record(5, b"\x89PNG", "Content-Type: image/png"): [
            ("metadata", False)
        ],
        make_response_record(6, b"", **{"WARC-Target-URI": ""}): [
            ("metadata", False),
            ("conversion", False),
        ],
        make_response_record(7, b"<p>word " * 400_000): [
            ("metadata", False),
            ("conversion", False),
        ],
    }
    rows = collect_derived_records(spark, list(expected))
    assert [(row["record_type"], bool(row["problem"])) for row in rows] == sum(
        expected.values(), []
    )
    assert unpack_record(rows[-1]["record"])[1].count(b"word") == 400_000
    assert collect_derived_records(spark, []) == []


@pytest.mark.parametrize("opening", ["<!--", "<script>", "<a ", '<a b="', "<a b= "])
def test_unclosed_markup_consumes_rest_of_input(opening):
    assert read_page("seen" + opening * 50_000).text == "seen"


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_write_read_round_trip_preserves_records(spark, tmp_path, compression):
    records = sorted(
        make_response_record(number, bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\r\n")
        for number in range(150)
    )
    records_df = create_small_dataframe(spark, zip([*records, None]), "record binary")
    write_records(records_df.repartition(2), f"{tmp_path}/a", compression)
    assert (
        sorted(row.record for row in read_records(spark, f"{tmp_path}/a").collect())
        == records
    )


def test_truncated_file_yields_complete_records_and_error_row(spark, tmp_path):
    gzip_members = b"".join(
        gzip.compress(make_response_record(number, PAGE.encode()))
        for number in range(3)
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip_members[:-60])
    rows = derive_records(read_records(spark, str(tmp_path))).collect()
    assert [row.record_type for row in rows] == [
        "metadata",
        "conversion",
        "metadata",
        "conversion",
        None,
    ]
