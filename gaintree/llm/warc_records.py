"""WARC records in Zstandard frames: the byte formats, without Spark.

An archive starts with a skippable frame that holds a dictionary.  Every record is
one frame compressed with it, so records can be read one by one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import zstandard

#: Frames that decoders skip: the first bytes of the dictionary's, and an empty one.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"
SKIPPABLE = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"
HEADER_END = b"\r\n\r\n"


def train_dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for the samples, or None if they are too few or too small for one."""
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return None


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    data = dictionary.as_bytes()
    return DICTIONARY_MAGIC + len(data).to_bytes(4, "little") + data


def build_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One record; a revisit keeps the HTTP header, with the payload's length, and no payload."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"{ID_PREFIX}{page_id}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <{ID_PREFIX}{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
              f"WARC-Payload-Digest: sha1:{sha1}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    if refers_to is not None:
        header += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(header).encode() + HEADER_END + block + HEADER_END


def frame_end(data: memoryview, start: int) -> int:
    """Where the frame at ``start`` ends, read from the sizes of its blocks."""
    head = bytes(data[start:start + 18])
    at = start + zstandard.frame_header_size(head)
    while True:
        block = int.from_bytes(data[at:at + 3], "little")
        at += 3 + (1 if (block >> 1) & 3 == 1 else block >> 3)
        if at > len(data):
            raise ValueError(f"the frame at byte {start} is cut off")
        if block & 1:
            return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def read_frames(content: bytes) -> Iterator[bytes]:
    """Decoded records of one archive, one frame at a time."""
    data, at, decoder = memoryview(content), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if SKIPPABLE.match(data[at:at + 4]):
            end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
            if end > len(data):
                raise ValueError(f"the skippable frame at byte {at} is cut off")
            if at == 0 and data[:4] == DICTIONARY_MAGIC:
                held = bytes(data[8:end])
                if held[:4] == zstandard.FRAME_HEADER:
                    held = decoder.decompress(held)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
        else:
            end = frame_end(data, at)
            yield decoder.decompress(data[at:end])
        at = end


def fields(header: bytes) -> dict[str, str]:
    """Named fields below the first line, names in lower case."""
    named = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in named}


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record whose lengths hold."""
    if not record.startswith(b"WARC/1."):
        raise ValueError("a record does not start with a WARC version")
    header, _, rest = record.partition(HEADER_END)
    named = fields(header)
    size = int(named["content-length"])
    if len(rest) != size + len(HEADER_END) or not rest.endswith(HEADER_END):
        raise ValueError(f"{named.get('warc-record-id')}: its block is not {size} bytes long")
    http, _, payload = rest[:size].partition(HEADER_END)
    return named, fields(http), payload
