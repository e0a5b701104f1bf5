"""Archives, shards and sequences: exact round trips and gapless places."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import balance, hasharrays, packing, warc


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "http://a/ü b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c", None), (4, "http://d", ""),
             (5, "http://e", "\x1f\x8b\x08 no record é\r\n\r\n" * 9), (6, "http://f", "y" * 300_000), (7, "http://g", "z")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table.repartition(2), scratch_dir)
    for split in (64, 1000, 1 << 25):
        rows = {r.record_id: r for r in warc.read_archives(spark, files, split).collect() if r.record_type != "warcinfo"}
        assert len(rows) == len(pages)
        for page, _, html in pages:
            row, payload = rows[f"<urn:page:{page}>"], (html or "").encode()
            original = max(p for p, _, h in pages if (h or "") == (html or ""))
            assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.sha1_base32(payload))
            if original == page:
                assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
            else:
                assert (row.record_type, row.refers_to, row.payload) == ("revisit", f"<urn:page:{original}>", None)
    kept = warc.write_archives(table, scratch_dir, min_revisit_bytes=9)
    assert warc.read_archives(spark, kept).filter("record_type = 'revisit'").count() == 0
    assert warc.write_archives(table.limit(0), scratch_dir) == [] and warc.read_archives(spark, []).count() == 0


def test_shards_are_even_and_keep_copies_together(odd_docs, odd_texts, no_docs):
    rows = balance.deal_by_bytes(odd_docs, shards=3).collect()
    assert Counter(r.id for r in rows) == Counter(i for i, *_ in odd_texts)
    texts, slots = {}, defaultdict(list)
    for r in rows:
        text = (odd_texts[r.id][1] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert texts.setdefault(text, r.shard) == r.shard
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert balance.deal_by_bytes(no_docs).count() == 0


def test_shards_stay_even_when_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(balance, "GROUPS_AT_ONCE", 50)
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('x', int(if(id % 3 = 0, 7, id % 997))) text")
    rows = balance.deal_by_bytes(docs.repartition(3), shards=5).collect()
    sizes, shards = Counter(), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r["size"]
        shards[r["size"]].add(r.shard)  # here texts of one size are equal
    assert len(rows) == 3000 and all(len(s) == 1 for s in shards.values())
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) < 1000


def test_lookup_finds_values_of_any_long(spark, scratch_dir):
    values = {0: 5, -1: 6, 2**63 - 1: -7, -2**63: 0}
    table = spark.createDataFrame(list(values.items()), "key long, value long")
    value_of = hasharrays.lookup(table, f"{scratch_dir}/some")
    asked = spark.createDataFrame([(k,) for k in (*values, 1, None, 0)], "k long")
    found = asked.select("k", value_of(F.col("k")).alias("v")).collect()
    assert [r.v for r in found] == [values.get(r.k) for r in found]
    nothing = hasharrays.lookup(table.limit(0), f"{scratch_dir}/none")
    assert asked.filter(nothing(F.col("k")).isNull()).count() == 7


def test_differencing_beats_the_largest_size():
    sizes = np.random.default_rng(1).integers(1, 1000, 500)
    part = balance.difference([[int(s)] for s in sizes], 7)[:, 0]
    assert np.ptp(np.bincount(part, sizes)) <= 3


def test_best_fit_keeps_every_capacity():
    counts = {900: 5, 500: 9, 300: 20, 70: 40, 3: 100}
    plan = packing.best_fit(counts, 1000, 12, 600_000 + 900**2)
    bins = defaultdict(list)
    ends = packing._next({k: v[np.lexsort((plan["number"], plan["length"]))] for k, v in plan.items()})
    rows = sorted(zip(*(plan[k].tolist() for k in ("length", "number", "sequence", "each", "offset"))))
    for (length, number, sequence, each, offset), end in zip(rows, ends.tolist()):
        for k in range(min(end, counts[length]) - number):
            bins[sequence + k // each].append((offset + k % each * length, length))
    assert sum(map(len, bins.values())) == sum(counts.values())
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1000 and len(places) <= 12


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_packed_ids_are_the_tokenizers(odd_docs, odd_texts, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(odd_docs, path, tokens=256).select("row.doc_id", "found.*", "sequence_id", "offset").collect()
    expected = Counter()
    for i, text, *_ in odd_texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.update((i, k // 256, k, len(ids[k:k + 256]), zlib.crc32(ids[k:k + 256].tobytes()))
                        for k in range(0, len(ids), 256))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 256 and [o for o, _ in sorted(places)] == [0, *ends[:-1]]
    assert packing.pack(no_docs, path).count() == 0
