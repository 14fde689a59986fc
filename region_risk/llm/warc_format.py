"""WARC 1.1 records and the IIPC Zstandard archive format.

An archive starts with a skippable frame containing its compression dictionary. Each record is a
separate frame so it can be read independently, while the dictionary captures the shared markup.
"""

import io
import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# The magic number of the skippable frame that the format reserves for the dictionary.
_DICTIONARY_MAGIC = 0x184D2A5D
# Dictionary training needs a minimum number of samples and does not benefit from longer ones.
_MIN_SAMPLES = 8
_SAMPLE_BYTES = 2**17
_MIN_DICTIONARY_BYTES = 1024


class WarcRecord(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record in uncompressed WARC format."""
        fields = self.fields | {"Content-Length": len(self.block)}
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header.encode(), self.block)


def write_dictionary_frame(
    sink: BinaryIO, samples: Sequence[bytes], dictionary_bytes: int, level: int
) -> zstandard.ZstdCompressor:
    """Train a dictionary on one or more records, write its frame, and return its compressor."""
    samples = [sample[:_SAMPLE_BYTES] for sample in samples]
    dict_size = max(
        _MIN_DICTIONARY_BYTES, min(dictionary_bytes, sum(map(len, samples)) // 32)
    )
    if len(samples) < _MIN_SAMPLES:
        samples *= _MIN_SAMPLES
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, f=17, level=level
    )
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    sink.write(
        struct.pack("<II", _DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
    )
    return zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )


def read_dictionary_frame(source: BinaryIO) -> zstandard.ZstdDecompressor:
    """Consume the dictionary frame, if present, and return a decompressor for the records."""
    magic, length = struct.unpack("<II", source.read(8))
    if magic != _DICTIONARY_MAGIC:
        source.seek(0)
        return zstandard.ZstdDecompressor()
    dict_data = source.read(length)
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = zstandard.decompress(dict_data)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_data)
    )


def read_records(source: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records, decompressing them as a stream."""
    stream = read_dictionary_frame(source).stream_reader(
        source, read_across_frames=True, closefd=False
    )
    reader = io.BufferedReader(stream, 2**16)
    while version := reader.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = {}
        while line := reader.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.lstrip(" ")
        block = reader.read(int(fields["Content-Length"]))
        if reader.read(4) != b"\r\n\r\n":
            raise ValueError(f"WARC record {fields.get('WARC-Record-ID')} is cut off")
        yield WarcRecord(fields, block)
