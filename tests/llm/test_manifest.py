"""Merkle proofs against a plain recursive version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spindex.llm.manifest import fold_proof, manifest_proofs, row_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root of the nodes and, for each, the siblings on its way up."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(spots):
            first = at // 8 * 8
            paths[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 8])))
            spots[leaf] = at // 8
        nodes = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 9, None: 65, "b": 1, "é": 8}, {"big": 4700, "a": 513, "": 512}])
def test_proofs_equal_plain_hashing(spark, sizes):
    rows = [(i * 7 % 5003, lang, f"text {lang} {i}") for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(7)
    leaves = table.withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    proofs = manifest_proofs(leaves, "lang", ["doc_id"]).withColumn("folded", fold_proof("leaf", "proof"))
    found = {(r.lang, r.doc_id): r for r in proofs.collect()}
    assert len(found) == len(rows)

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    langs = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(r for r in rows if r[1] == lang)
        trees[lang] = own, [digest("".join(map(field, r))) for r in own]
    root, above = climb([climb(leaves)[0] for _, leaves in trees.values()])
    for lang, top in zip(langs, above):
        own, leaves = trees[lang]
        subroot, paths = climb(leaves)
        for row, leaf, path in zip(own, leaves, paths):
            got = found[lang, row[0]]
            assert (got.leaf, got.subroot, got.root, got.folded) == (leaf, subroot, root, root)
            assert [tuple(step) for step in got.proof] == path + top


def test_odd_tables_and_changed_rows(odd_docs, no_docs):
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    leaves = odd_docs.select("doc_id", "lang", "score", leaf.alias("leaf"), F.lit("x").alias("root0"))
    assert manifest_proofs(leaves.limit(0), "lang", ["doc_id"]).count() == 0
    rows = manifest_proofs(leaves, "lang", ["doc_id"]).select("*", fold_proof("leaf", "proof").alias("folded")).collect()
    assert len(rows) == odd_docs.count() and {r.folded for r in rows} == {rows[0].root}
    wrong = manifest_proofs(leaves, "lang", ["doc_id"]).select("root", fold_proof("root0", "proof").alias("folded"))
    assert wrong.where("folded = root").count() == 0
