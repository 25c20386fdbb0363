"""Serialise and parse WARC 1.1 ``.warc.zst`` files: a dictionary in a skippable frame, then one frame per record."""

from __future__ import annotations

import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PLACEHOLDER_URL = "about:blank"
_FRAME_HEADER_FORMAT = "<II"
_RECORD_TERMINATOR = b"\r\n\r\n"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {_target_uri(url)} {digest}')}>"


def build_record(page: dict, date: str) -> bytes:
    """Serialise ``page`` as a response record, or as a revisit record if it has an ``original``.

    A revisit keeps the HTTP headers, including the payload length. Page ids are stored in extension fields.
    """
    original = page.get("original")
    digest = page["digest"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = (
        http_headers.encode()
        + _RECORD_TERMINATOR
        + (b"" if original else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Return the skippable frame that stores the dictionary at the start of a file, or empty bytes if there is none."""
    return (
        dictionary
        and struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(dictionary))
        + dictionary
    )


def to_zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().decode().rstrip("\r\n"):
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_record(fields: dict[str, str], block: BinaryIO) -> dict:
    http_headers = _read_header_fields(block)
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    payload = block.read() if fields["warc-type"] == "response" else None
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id = fields.get("warc-page-id")
    refers_to = fields.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if fields["warc-target-uri"] == PLACEHOLDER_URL
            else fields["warc-target-uri"]
        ),
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            int(http_headers["content-length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest,
        "payload": payload,
    }


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Yield a file's records in order. Raises ``ValueError`` on a truncated record or a digest mismatch."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    dictionary = file.read(size) if magic == DICTIONARY_MAGIC else b""
    file.seek(len(build_dictionary_frame(dictionary)))
    decompressor = zstandard.ZstdDecompressor(to_zstd_dictionary(dictionary))
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True, closefd=False)
    )
    while stream.readline():
        fields = _read_header_fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut off")
        yield _parse_record(fields, io.BytesIO(block))
