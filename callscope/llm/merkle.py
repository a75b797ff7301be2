"""A Merkle manifest of a dataset, and the versions that changed rows would give it.

Each document is a leaf; the leaves of a language form a tree in order of doc_id, and
the languages' roots form the tree above. A node is the hash of up to eight nodes. With
the hashes beside its path to the root, one document can be checked without the others.

The tree is persistent: a changed document gives a new version of it, which shares
every node that the change doesn't touch. Only the nodes on the way up are copied.
Leaves are dealt into aligned blocks of 4096, the lowest four levels, and a task copies
the paths within its block. What lies above has one node for each block: those levels
are built by Spark one at a time, and each block gets its way up through them, on which
its versions continue to the root.

Hashes are SHA-256 in lower-case hexadecimal digits, taken of such digits.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.checkpoints import checkpointed

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8


def leaf_hash(fields: list[Column]) -> Column:
    """A row's hash: each field as its UTF-8 length, a colon and its value, or a dash for null."""
    texts = [c.cast("string") for c in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their position in their tree (``pos``, from 0) and its ``size``.

    Rows are sorted over all tasks by ranges, so a tree of any size is spread out.
    """
    ordered = checkpointed(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    numbered = ordered.withColumns({"range": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    parts = numbered.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return numbered.join(starts, ["tree", "range"]).withColumn("pos", F.col("row") + F.col("shift")).drop("range", "row", "shift")


def _runs(nodes: DataFrame) -> list[DataFrame]:
    """The levels above ``nodes`` (tree, pos, size, digest) up to one node for each tree.

    A level has tree, up (the position of the new node), size, run (the hashes below
    it) and digest. Trees that are down to one node are left as they are, without run.
    """
    levels = []
    while (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        below = F.array_sort(F.collect_list(F.struct("pos", "digest")))
        grouped = nodes.groupBy("tree", F.floor(F.col("pos") / ARITY).alias("up"), "size").agg(below.alias("below"))
        run = F.when(F.col("size") > 1, F.col("below.digest"))
        digest = F.coalesce(F.sha2(F.array_join(run, ""), 256), F.element_at("below.digest", 1))
        level = grouped.select("tree", "up", F.ceil(F.col("size") / ARITY).alias("size"), run.alias("run"), digest.alias("digest"))
        levels.append(checkpointed(level))
        nodes = levels[-1].withColumnRenamed("up", "pos")
    return levels


def _ways_up(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``nodes`` (tree, pos, digest) with their tree's root, and the ``way`` to it: place and run at each level."""
    none = F.array().cast("array<struct<place:long,run:array<string>>>")
    way = nodes.select("tree", "pos", F.col("digest").alias("top"), F.col("pos").alias("at"), none.alias("way"))
    for level in levels:
        joined = way.withColumn("up", F.floor(F.col("at") / ARITY)).join(level.select("tree", "up", "run", "digest"), ["tree", "up"])
        step = F.array(F.struct((F.col("at") % ARITY).alias("place"), "run"))
        way = joined.select("tree", "pos", F.col("digest").alias("top"), F.col("up").alias("at"), F.when(F.col("run").isNull(), F.col("way")).otherwise(F.concat("way", step)).alias("way"))
    return way.drop("at")


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(leaves: list[str], size: int, most: int) -> list[list[str]]:
    """The nodes of a block, ``most`` levels high at most; ``size`` is the number of leaves in the whole tree."""
    levels = [leaves]
    while len(levels) <= most and ARITY ** (len(levels) - 1) < size:
        below = levels[-1]
        levels.append([_hash("".join(below[k : k + ARITY])) for k in range(0, len(below), ARITY)])
    return levels


def _block_digest(block: pa.Table, block_levels: int) -> pa.Table:
    tree, number, size = (block[c][0].as_py() for c in ("tree", "block", "size"))
    digest = _levels(block.sort_by("pos")["leaf"].to_pylist(), size, block_levels)[-1][0]
    return pa.table({"tree": [tree], "pos": pa.array([number], pa.int64()), "size": pa.array([-(-size // ARITY**block_levels)], pa.int64()), "digest": [digest]})


def _beside(run: list[str], place: int) -> tuple[str, str]:
    return "".join(run[:place]), "".join(run[place + 1 :])


def _block_versions(leaves: pa.Table, above: pa.Table, block_levels: int) -> pa.Table:
    """Each leaf's proof, and the root of the version in which it is replaced by ``found``."""
    leaves = leaves.sort_by("pos")
    levels = _levels(leaves["leaf"].to_pylist(), leaves["size"][0].as_py(), block_levels)
    # What stands before and after each node in its run, and the proof from there up.
    outside = [_beside(step["run"], step["place"]) for step in above["way"][0].as_py()]
    proofs = ["".join(a + b for a, b in outside)]
    beside: list[list[tuple[str, str]]] = []
    for nodes in reversed(levels[:-1]):
        pairs = [_beside(nodes[k - k % ARITY : k - k % ARITY + ARITY], k % ARITY) for k in range(len(nodes))]
        proofs = [a + b + proofs[k // ARITY] for k, (a, b) in enumerate(pairs)]
        beside.insert(0, pairs)
    roots = []
    for at, node in enumerate(leaves["found"].to_pylist()):
        for pairs in beside:
            before, after = pairs[at]
            node, at = _hash(before + node + after), at // ARITY
        for before, after in outside:
            node = _hash(before + node + after)
        roots.append(node)
    n = len(leaves)
    return pa.table({
        "doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": pa.array([above["subroot"][0].as_py()] * n), "root": pa.array([above["root"][0].as_py()] * n),
        "proof_sha256": pa.array([_hash(p) for p in proofs]), "folded_root": pa.array(roots),
    })


def manifest_versions(docs: DataFrame, found: dict[str, Column] | None = None, block_levels: int = 4) -> DataFrame:
    """The manifest of ``docs``, and for each document the root with its row as ``found``.

    ``found`` gives the columns that may have changed, as expressions on ``docs``; the
    others are as they were. Returns doc_id; leaf, subroot (of the language) and root of
    the manifest; proof_sha256, the hash of all hashes beside the document's path, from
    the leaf upwards and left to right; folded_root, the root of the version with the
    found row; and verified, whether both roots are equal.

    Documents without language are a tree of their own, before the others. Rows with
    equal doc_id, or none (they come first), are ordered by their hash. A block has
    ``block_levels`` levels.
    """
    now = {c: F.col(c) for c in FIELDS} | (found or {})
    tree = F.coalesce(F.concat(F.lit("l"), "lang"), F.lit("")).alias("tree")
    leaves = docs.select(tree, "doc_id", leaf_hash([F.col(c) for c in FIELDS]).alias("leaf"), leaf_hash([now[c] for c in FIELDS]).alias("found"))
    placed = _ranked(checkpointed(leaves), ["doc_id", "leaf"]).withColumn("block", F.floor(F.col("pos") / ARITY**block_levels))

    dealt = placed.select("tree", "block", "pos", "size", "leaf").groupBy("tree", "block")
    blocks = checkpointed(dealt.applyInArrow(lambda t: _block_digest(t, block_levels), "tree string, pos long, size long, digest string"))
    ways = _ways_up(blocks, _runs(blocks)).withColumnRenamed("top", "subroot")
    tops = _ranked(ways.where("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("subroot").alias("digest")), ["of"])
    tops = checkpointed(tops)
    last = _ways_up(tops, _runs(tops)).join(tops.select("pos", "of"), "pos").select(F.col("of").alias("tree"), F.col("top").alias("root"), F.col("way").alias("rest"))
    above = ways.join(last, "tree").select("tree", F.col("pos").alias("block"), "subroot", "root", F.concat("way", "rest").alias("way"))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proved = placed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(lambda a, b: _block_versions(a, b, block_levels), columns)
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
