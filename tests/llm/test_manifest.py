"""Manifests against a tree built node by node."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tallyhouse.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_roots_and_proofs(spark):
    rows = [(i if i % 50 else None, ["a", "a", "a", "b", None, ""][i % 6], None if i % 7 == 0 else f"é {i}\n", "clash") for i in range(400)]
    rows += [rows[5]] * 2 + [(1, f"lone {i}", "x", "clash") for i in range(9)]
    table = spark.createDataFrame(rows, "key long, tree string, text string, node string").repartition(5)
    columns = ["key", "tree", "text"]
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = defaultdict(list)
    for row in rows:
        leaves[row[1]].append((row[0] is not None, row[0] or 0, sha("".join(map(text, row[:3])))))
    roots = {name: root_of([x[2] for x in sorted(of)]) for name, of in leaves.items()}
    root = root_of([roots[k] for k in sorted(roots, key=lambda k: (k is not None, (k or "").encode()))])

    made = manifest.build(table, columns, "tree", "key")
    proofs = manifest.prove(made).withColumn("again", manifest.fold(F.col("leaf"), F.col("siblings"))) \
        .withColumn("other", manifest.fold(manifest.digest(F.col("leaf")), F.col("siblings")))
    found = proofs.collect()
    assert made.root == root and len(found) == len(rows)
    assert all(r.subroot == roots[r.row.tree] and r.again == r.root == root != r.other for r in found)
    assert sorted(r.leaf for r in found) == sorted(x[2] for of in leaves.values() for x in of)
    assert proofs.select("row.*").columns == table.columns


def test_small_tables(spark):
    table = spark.createDataFrame([(1, "a", "x")], "id long, source string, text string")
    one = manifest.build(table, ["text"], "source", "id")
    assert one.root == sha("1:x") and manifest.prove(one).first().siblings == []
    none = manifest.build(table.limit(0), ["text"], "source", "id")
    assert none.root == sha("") and manifest.prove(none).count() == 0
