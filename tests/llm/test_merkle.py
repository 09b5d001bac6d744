"""Merkle manifest: subroots, root and proofs equal those of a plain tree, and a changed row no longer fits."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm.merkle import fold, merkle_manifest, row_digest


def join(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def plain_tree(leaves):
    """The root of ``leaves`` and each one's (before, after) digests, by hashing runs of 16."""
    proofs, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for k, (_, members) in enumerate(run):
                for i in members:
                    proofs[i].append(("".join(x for x, _ in run[:k]), "".join(x for x, _ in run[k + 1 :])))
            above.append((join(*[x for x, _ in run]), [i for _, members in run for i in members]))
        nodes = above
    return nodes[0][0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 16, "a": 17, "b": 300, "": 1, "é": 2}, {f"s{i:02}": 1 for i in range(17)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1009 - 500, name, f"{name}{i}", "x") for name, size in sizes.items() for i in range(size)]
    frame = spark.createDataFrame(rows, "id bigint, name string, text string, root string").repartition(5)
    found = merkle_manifest(frame.withColumn("digest", row_digest(F.col("id"), F.col("text"))), "name", "id")
    got = {(x.name, x.id): x for x in found.withColumn("folded", fold(F.col("digest"), F.col("proof"))).collect()}
    tops = []
    for name in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        members = sorted(x for x in got if x[0] == name)
        leaves = [got[x].digest for x in members]
        for (_, i), leaf in zip(members, leaves, strict=True):
            text = next(x[2] for x in rows if x[:2] == (i, name))
            assert leaf == join(f"{len(str(i))}:{i}{len(text.encode())}:{text}")
        tops.append((*plain_tree(leaves), members))
    root, over = plain_tree([top for top, _, _ in tops])
    for (subroot, proofs, members), rest in zip(tops, over, strict=True):
        for member, proof in zip(members, proofs, strict=True):
            row = got[member]
            assert (row.subroot, row.root, row.folded) == (subroot, root, root)
            assert [tuple(step) for step in row.proof] == proof + rest
    assert len(got) == len(rows)


def test_odd_rows(spark):
    rows = [(None, None, None)] * 3 + [(1, "a", "x")] * 40 + [(1, "a", "X")]
    frame = spark.createDataFrame(rows, "id bigint, name string, text string").withColumn("digest", row_digest(F.col("text")))
    found = merkle_manifest(frame, "name", "id")
    changed = fold(row_digest(F.lower("text")), F.col("proof")) == F.col("root")
    assert {(x.text, x.fits): x.n for x in found.groupBy("text", changed.alias("fits")).agg(F.count("*").alias("n")).collect()} == {
        (None, True): 3, ("x", True): 40, ("X", False): 1,
    }
    assert frame.filter("text is null").first().digest == sha256(b"-").hexdigest()
    assert merkle_manifest(frame.limit(0), "name", "id").collect() == []
