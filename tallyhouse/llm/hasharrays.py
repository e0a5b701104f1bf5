"""Sorted hash arrays in shared storage, memory-mapped by the tasks that read them.

A table of 64-bit keys is dealt into shards by the keys' leading bits. One task
writes each shard as one file of plain arrays under a new name and reports that
name; only names that Spark reports back are used, so a task that is run again
leaves no half-written shard in use. Readers map the files they need; where the
shared folder is no mounted one, they read them through its file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import textarrays

ROWS_PER_SHARD = 1 << 20


def save(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays to a new file in ``folder``; returns the file's address."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.arrow"
    fields = [pa.field(k, pa.large_binary(), metadata={"dtype": v.dtype.str}) for k, v in arrays.items()]
    columns = [pa.Array.from_buffers(pa.large_binary(), 1, [
        None, pa.py_buffer(np.array([0, v.nbytes], np.int64)), pa.py_buffer(np.ascontiguousarray(v))])
        for v in arrays.values()]
    with store.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, pa.schema(fields)) as writer:
        writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields)))
    return f"{folder}/{name}"


def load(address: str) -> dict[str, np.ndarray]:
    """The arrays of a file, memory-mapped where its folder is mounted."""
    store, path = fs.FileSystem.from_uri(address)
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    batch = pa.ipc.open_file(source).get_batch(0)
    return {f.name: np.frombuffer(c.buffers()[2] or b"", np.dtype(f.metadata[b"dtype"].decode()))
            for f, c in zip(batch.schema, batch.columns)}


def index(keys: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """Sorted distinct ``keys`` with a directory of where each range of them starts.

    ``bits`` leading bits are the same in all keys.
    """
    size = max(1, int(len(keys)).bit_length())
    heads = (keys << np.uint64(bits)) >> np.uint64(64 - size)
    heads = np.searchsorted(heads, np.arange(1 << size, dtype=np.uint64)).astype(np.uint32)
    return {"keys": np.append(keys, np.uint64(2**64 - 1)), "heads": heads}


def find(arrays: dict[str, np.ndarray], bits: int, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted key, or -1."""
    keys, heads = arrays["keys"], arrays["heads"]
    size = len(heads).bit_length() - 1
    at = heads[(wanted << np.uint64(bits)) >> np.uint64(64 - size)].astype(np.int64)
    found = np.full(len(wanted), -1, np.int64)
    left = np.arange(len(wanted))
    while len(left):
        here, want = at[left], wanted[left]
        there = keys[here]
        hit = (there == want) & (here < len(keys) - 1)
        found[left[hit]] = here[hit]
        left = left[(there < want)]
        at[left] += 1
    return found


class Shards:
    """The files of one sharded table."""

    def __init__(self, bits: int, files: dict[int, str]):
        self.bits, self.files, self.open = bits, files, {}

    def __getstate__(self) -> dict:
        return {"bits": self.bits, "files": self.files, "open": {}}

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(keys), np.int64)

    def parts(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        """For each shard that holds some of ``keys``: which of them, and its arrays."""
        shards = self.shard_of(keys)
        for shard in np.flatnonzero(np.bincount(shards)) if len(keys) else ():
            if address := self.files.get(int(shard)):
                if shard not in self.open:
                    self.open[shard] = load(address)
                yield np.flatnonzero(shards == shard), self.open[shard]

    def values(self, keys: np.ndarray, **missing: float) -> dict[str, np.ndarray]:
        """Values of each key from the arrays named in ``missing``, which gives those of absent keys."""
        out = {k: np.full(len(keys), v) for k, v in missing.items()}
        for which, arrays in self.parts(keys):
            at = find(arrays, self.bits, keys[which])
            which, at = which[at >= 0], at[at >= 0]
            for name, values in out.items():
                values[which] = arrays[name][at]
        return out


def shard_bits(rows: int, per_shard: int = ROWS_PER_SHARD) -> int:
    return max(0, (max(1, rows) - 1) // per_shard).bit_length()


def write_parts(table: DataFrame, shard: Column, parts: int, folder: str,
                pack: Callable[[pa.Table], dict[str, np.ndarray]]) -> dict[int, str]:
    """Write the rows of each value of ``shard`` as one file of the arrays that ``pack`` makes; returns the files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            return pa.RecordBatch.from_pydict({"shard": [rows["_shard"][0].as_py()], "file": [save(folder, pack(rows))]})

        for batch in batches:
            shards = batch.column("_shard").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
            for a, b in zip(edges, edges[1:]):
                if b > a:
                    if held and held[-1].column("_shard")[0].as_py() != shards[a]:
                        yield done()
                        held.clear()
                    held.append(batch.slice(a, b - a))
        if held:
            yield done()

    dealt = table.withColumn("_shard", shard).repartitionById(parts, F.pmod("_shard", F.lit(parts)).cast("int")) \
        .sortWithinPartitions("_shard")
    return {r.shard: r.file for r in textarrays.map_arrow(dealt, write, "shard long, file string").collect()}


def write_shards(table: DataFrame, key: str, rows: int, folder: str,
                 pack: Callable[[pa.Table, int], dict[str, np.ndarray]], per_shard: int = ROWS_PER_SHARD) -> Shards:
    """Write ``table`` (``rows`` rows with distinct long keys) as one file per shard.

    ``pack`` turns a shard's rows, and the number of leading bits that its keys
    share, into its arrays. A shard holds about ``per_shard`` rows however large
    the table is; only file names reach the driver.
    """
    bits = shard_bits(rows, per_shard)
    shard = F.shiftrightunsigned(F.col(key), 64 - bits) if bits else F.lit(0).cast("long")
    return Shards(bits, write_parts(table, shard, 1 << bits, folder, lambda x: pack(x, bits)))


def sorted_rows(rows: pa.Table, key: str) -> tuple[np.ndarray, np.ndarray]:
    """The rows' keys in unsigned order, and the order that brings them there."""
    keys = rows[key].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys, kind="stable")
    return keys[order], order


def lookup(table: DataFrame, folder: str) -> Callable[[Column], Column]:
    """Write ``table`` (distinct longs ``key``, longs ``value``) to ``folder``; returns a function from keys to values.

    It turns a column of longs into each one's value, or null. Rows are looked
    up in the task that holds them, so a key with very many rows gathers nowhere
    and the other columns of wide rows aren't moved.
    """
    spark = table.sparkSession
    hashed = F.xxhash64("key")  # one to one for longs
    table.select(hashed.alias("key"), "value").write.parquet(f"{folder}/rows")
    rows = spark.read.schema("key long, value long").parquet(f"{folder}/rows")

    def pack(part: pa.Table, bits: int) -> dict[str, np.ndarray]:
        keys, order = sorted_rows(part, "key")
        return index(keys, bits) | {"value": part["value"].to_numpy()[order], "there": np.ones(len(keys), np.int8)}

    shards = write_shards(rows, "key", rows.count(), f"{folder}/arrays", pack)

    @F.arrow_udf("long")
    def value_of(keys: pa.Array) -> pa.Array:
        found = shards.values(keys.to_numpy().view(np.uint64), value=0, there=0)
        return pa.array(found["value"], mask=found["there"] == 0)

    return lambda key: F.when(key.isNotNull(), value_of(F.xxhash64(key.cast("long"))))
