"""Vectorised text kernels over Arrow string columns.

Words, lines and their 64-bit hashes are found with numpy over the bytes of a
whole block of texts, so no Python object is made per word. Every function
takes a block as ``data`` (UTF-8 bytes, uint8) and ``offsets`` (where each text
starts, plus the end of the last). A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.session import ship_package

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so every power has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def outside(separators: bytes) -> np.ndarray:
    """Table of the bytes that belong to words, given those that separate them."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


WORD_BYTES = outside(WHITE_SPACE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def unmix(values: np.ndarray) -> np.ndarray:
    """The values that ``mix`` spread."""
    values = values ^ (values >> np.uint64(31)) ^ (values >> np.uint64(62))
    values = values * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    values = values ^ (values >> np.uint64(27)) ^ (values >> np.uint64(54))
    values = values * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return values ^ (values >> np.uint64(30)) ^ (values >> np.uint64(60))


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(_MULTIPLIER) + right)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=4)
def _byte_codes(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER) + np.uint64(seed))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length()) + 1
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes(seed)[data] * _powers(_MULTIPLIER, size)[:len(data)], out=prefix[1:])
    found = (prefix[ends] - prefix[starts]) * _powers(_INVERSE, size)[starts]
    return mix(found + (ends - starts).astype(np.uint64))


PRIMES = {2**31 - 1: 1_103_515_245, 2**31 - 19: 1_822_381_061}  # with the base of each


@lru_cache(maxsize=8)
def _prime_powers(prime: int, base: int, size: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < size:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)])
    return found


def firm_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span for texts by strangers, slower than ``span_hashes``.

    Powers modulo 2**64 let anyone make long spans that collide whatever the base;
    modulo primes they don't.
    """
    out = np.zeros(len(starts), np.uint64)
    size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length()) + 1
    for prime, base in PRIMES.items():
        p, prefix = np.uint64(prime), np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _prime_powers(prime, base, size)[:len(data)] % p, out=prefix[1:])
        part = (prefix[ends] - prefix[starts]) % p * _prime_powers(prime, pow(base, -1, prime), size)[starts] % p
        out = (out << np.uint64(32)) | part
    return mix(out)


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts, about ``most`` bytes at a time: first text, end, data, offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = WORD_BYTES) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and how many words stand before each text."""
    flags = np.zeros(len(data) + 2, dtype=bool)
    flags[1:-1] = inside[data]
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    starts, ends = edges[::2], edges[1::2]
    cut = np.unique(offsets[1:-1])
    cut = cut[flags[cut] & flags[cut + 1]]  # a word at the end of one text, another right after it
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return starts, ends, np.searchsorted(starts, offsets)


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans' items one after the other, and where each span begins there."""
    sizes = ends - starts
    at = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes)], at


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per text; ``first`` says how many values stand before each."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def ranked_bits(flags: np.ndarray) -> dict[str, np.ndarray]:
    """Flags as packed ``bits``, with the number of set ones ``before`` each 64 of them."""
    padded = np.zeros(64 * (len(flags) // 64 + 1), dtype=bool)
    padded[:len(flags)] = flags
    bits = np.packbits(padded, bitorder="little").view(np.uint64)
    return {"bits": bits, "before": (np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits))}


def bit_and_rank(ranked: dict[str, np.ndarray], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each place's flag is set, and how many set flags stand before it."""
    word, bit = ranked["bits"][at >> 6], (at & 63).astype(np.uint64)
    lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
    return (word >> bit) & np.uint64(1) == 1, ranked["before"][at >> 6] + lower


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts from their bytes."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def map_arrow(table: DataFrame, work: Callable, schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` for functions that need this package in the tasks."""
    ship_package(table.sparkSession)
    return table.mapInArrow(work, schema)


def with_found(docs: DataFrame, text: str, make: Callable, found: str, keep: list[str] | None = None,
               beside: tuple[Column, ...] = ()) -> DataFrame:
    """Run a function over the texts, batch by batch, beside the rows they came from.

    ``make()`` runs once per task and returns a function from an Arrow string
    column, and one for each of ``beside``, to the columns that ``found`` (a DDL
    string) declares. The result has
    two struct columns, so no names clash: ``row`` with the columns in ``keep``
    (default: all), and ``found``.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)])
    packed = docs.select(kept.alias("row"), F.col(f"`{text}`").cast("string").alias("text"),
                         *(c.alias(f"beside_{i}") for i, c in enumerate(beside)))
    kind = T._parse_datatype_string(found)
    schema = T.StructType([packed.schema["row"], T.StructField("found", kind)])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        target = to_arrow_type(kind)
        function = make()
        for batch in batches:
            if batch.num_rows:
                columns = function(*batch.columns[1:])
                arrays = [(x if isinstance(x := columns[f.name], pa.Array) else pa.array(x)).cast(f.type) for f in target]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.StructArray.from_arrays(arrays, fields=list(target))], ["row", "found"])

    return map_arrow(packed, work, schema)
