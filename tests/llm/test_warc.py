"""Records of web archives wherever they start."""

import random

import pyarrow as pa
import pytest

from tallyhouse.llm import warc


def test_a_record_just_before_the_end_of_a_read_is_found(monkeypatch):
    payload = random.Random(4).randbytes(20_000)  # doesn't shrink, so the record spans many reads
    member = warc.record({"WARC-Type": "resource"}, payload)
    before = b"." * 5000  # the end of a record that belongs to the range before
    for held in (1, 2, 3, 5, 10, 11, 60, 4096):
        monkeypatch.setattr(warc, "READ_BYTES", len(before) + held)
        file = pa.BufferReader(before + member + member)
        found = [warc.parse(m)[-1] for m in warc._members(file, 1, len(before) + 1)]
        assert found == [payload]


def read_in_ranges(archive: bytes, size: int) -> list[bytes]:
    file = pa.BufferReader(archive)
    return [warc.parse(m)[-1] for begin in range(0, len(archive), size)
            for m in warc._members(file, begin, min(begin + size, len(archive)))]


def test_archives_inside_payloads_are_left_alone(monkeypatch):
    draw = random.Random(7)
    inner = [warc.record({"WARC-Type": "resource"}, draw.randbytes(draw.choice([10, 900, 9_000]))) for _ in range(60)]
    monkeypatch.setattr(warc, "LEVEL", 0)  # stores payloads as they are, so a search comes across the inner records
    payloads = [b"".join(inner), b"", draw.randbytes(70_000), inner[0], b"".join(inner[:9]), b"text" * 9_000]
    archive = b"".join(warc.record({"WARC-Type": "resource"}, p) for p in payloads)
    assert archive.count(inner[0]) == 3
    for size in (997, 5_000, 40_000, 65_536, len(archive)):
        assert read_in_ranges(archive, size) == payloads


def test_a_damaged_archive_fails():
    draw = random.Random(9)
    members = [warc.record({"WARC-Type": "resource"}, draw.randbytes(5_000)) for _ in range(20)]
    archive = bytearray(b"".join(members))
    archive[52_000] ^= 255
    for size in (3_000, 20_000, 50_500, len(archive)):
        with pytest.raises((ValueError, EOFError, warc.zlib.error)):
            read_in_ranges(bytes(archive), size)
