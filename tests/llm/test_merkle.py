"""The manifest against trees folded by hand, over made-up documents."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from callscope.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, pos long"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars, *_ = row
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def fold(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and for each first node the hashes beside its path at each level."""
    beside: list[list[list[str]]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place - place % 8 : place - place % 8 + 8]
            beside[k].append([run[: place % 8], run[place % 8 + 1 :]])
            at[k] = place // 8
        nodes = [h(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], beside


def checked(rows: list[tuple], changed: dict) -> dict:
    trees = {}
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], leaf(r)))
        trees[lang] = (own, *fold([leaf(r) for r in own]))
    root, tops = fold([t[1] for t in trees.values()])
    out = {}
    for (own, subroot, beside), top in zip(trees.values(), tops):
        for row, path in zip(own, beside):
            new = list(row)
            new[1] = changed.get(row[0], row[1])
            node = leaf(tuple(new))
            for before, after in path + top:
                node = h(*before, node, *after)
            out[row[0]] = (leaf(row), subroot, root, h(*(x for step in path + top for side in step for x in side)), node, node == root)
    return out


@pytest.mark.parametrize("levels", [1, 4])
def test_every_version_has_its_root(spark, levels):
    # With one level to a block, most of each tree is built above the blocks.
    langs = ["en"] * 400 + ["é"] * 65 + ["fr"] * 9 + [None] * 8 + ["", "zz"] + [f"x{k}" for k in range(7)]
    rows = [(k * 7 % 1009, [None, "", f"Text {k}", "É"][k % 4], lang, [None, "a"][k % 2], k or None, "t", 1) for k, lang in enumerate(langs)]
    rows.append((None, "No id", "en", None, None, None, None))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.manifest_versions(docs, {"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}, levels).collect()
    want = checked(rows, {r[0]: r[1] and r[1].lower() for r in rows if r[0] is not None and r[0] % 3 == 0})
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == want
    assert {r.verified for r in found} == {True, False}


def test_single_and_repeated_documents(spark):
    one = spark.createDataFrame([(1, "A", None, None, 1, "t", 1)], SCHEMA)
    row = merkle.manifest_versions(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == h()
    twice = merkle.manifest_versions(one.unionAll(one)).collect()
    assert len(twice) == 2 and all(r.verified for r in twice)
    assert merkle.manifest_versions(one.limit(0)).count() == 0
