"""Parse and serialize WARC records, and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

RECORD_END = b"\r\n\r\n"
MAX_PAYLOAD_BYTES = 256 << 20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


class MalformedRecordError(ValueError):
    """Raised when a record cannot be parsed or decoded. The message gives the reason."""


@dataclass(frozen=True)
class Message:
    """A parsed WARC record or HTTP response: a start line, ordered headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header, or None if it is absent. `name` must be lowercase."""
        return next(
            (value for field, value in self.headers if field.lower() == name), None
        )


def digest(data: bytes) -> str:
    """Return the Base32 SHA-1 digest in the `sha1:<value>` format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def matches_digest(data: bytes, expected_digest: str | None) -> bool | None:
    """Verify `data` against a Base32 or hex digest. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and replacing line breaks in header values with spaces."""
    fields = (
        f"{name}: {value}".replace("\r", " ").replace("\n", " ")
        for name, value in headers.items()
        if value
    )
    return (
        "\r\n".join(
            ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def parse_record(record: bytes) -> Message:
    message = _parse_message(record, "WARC/")
    length = message.get("content-length") or ""
    if not re.fullmatch("[0-9]{1,18}", length) or int(length) > len(message.body):
        raise MalformedRecordError("the block is cut off or has no length")
    return Message(message.first_line, message.headers, message.body[: int(length)])


def parse_response(block: bytes) -> Message:
    return _parse_message(block, "HTTP/")


def decode_payload(response: Message) -> str:
    """Dechunk and decompress a response body, then decode it with its declared charset, falling back to UTF-8."""
    payload = response.body
    if "chunked" in (response.get("transfer-encoding") or "").lower():
        payload = _decode_chunked(payload)
    if (
        encoding := (response.get("content-encoding") or "identity").lower()
    ) != "identity":
        payload = _decompress(payload, encoding)
    charset_match = _CHARSET.search(
        (response.get("content-type") or "").encode()
    ) or _CHARSET.search(payload, 0, 1024)
    if charset_match and not payload.startswith(codecs.BOM_UTF8):
        try:
            return (
                payload.decode(charset_match[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            pass
    return payload.decode("utf-8-sig", "replace")


def _parse_message(data: bytes, protocol: str) -> Message:
    separator = _BLANK_LINE.search(data)
    if not separator or not data.startswith(protocol.encode()):
        raise MalformedRecordError(f"no {protocol.rstrip('/')} header")
    first_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", data[: separator.start()].decode(errors="replace")
    ).split("\n")
    fields = [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
    return Message(first_line.strip(), fields, data[separator.end() :])


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store the dechunked body but keep the header, so a body without chunks is returned unchanged.
    """
    chunks, offset = [], 0
    while header := _CHUNK_SIZE.match(body, min(offset, len(body))):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        offset = header.end() + size
        chunks.append(body[header.end() : offset])
    return b"".join(chunks) if chunks else body


def _decompress(payload: bytes, encoding: str) -> bytes:
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecordError(f"unsupported content encoding {encoding}")
    auto_detect_wbits = zlib.MAX_WBITS | 32
    raw_deflate_wbits = -zlib.MAX_WBITS
    for wbits in (auto_detect_wbits, raw_deflate_wbits):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(payload, MAX_PAYLOAD_BYTES + 1)
        except zlib.error:
            continue
        if len(decompressed) > MAX_PAYLOAD_BYTES:
            raise MalformedRecordError(
                f"the payload inflates to over {MAX_PAYLOAD_BYTES} bytes"
            )
        if decompressed or decompressor.eof or not payload:
            return decompressed
    raise MalformedRecordError(f"the payload is not in {encoding} encoding")
