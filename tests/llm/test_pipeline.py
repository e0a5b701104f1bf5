"""The stages in a row, and those that no other test covers."""

import os
from collections import defaultdict

import pytest

import corpus_pipeline
from tests.llm.conftest import prose


def test_passages_of_benchmarks_go_and_the_rest_stays(spark, scratch_dir):
    item = "which of these seven rivers runs north through the old town before it meets the sea"
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    texts = [f"Before it. {item} And after it.", item, prose(3, 60), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.remove_benchmarks(spark, docs, scratch_dir).collect()}
    assert sorted(found) == [0, 2] and found[2] == texts[2]
    assert found[0].split() == "Before it. And after it.".split()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_from_documents_to_sequences(spark, sf_tiny):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    places, pieces = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.run(spark, sf_tiny).collect():
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    assert pieces.keys() <= docs.keys() and len(pieces) > len(docs) / 2
    texts = [docs[i] for i in pieces]
    assert len(set(texts)) == len(texts)
    for taken in [*places.values(), *pieces.values()]:  # one after the other, without a gap
        taken.sort()
        assert [at for at, _ in taken] == [sum(n for _, n in taken[:k]) for k in range(len(taken))]
    assert max(sum(n for _, n in taken) for taken in places.values()) <= 2048
