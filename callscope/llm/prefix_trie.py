"""The prefix trie of a table of conversations, by grouping over turn columns.

Conversations that start with the same turns share work when they are trained on
or served: each distinct prefix is a node, its conversations are the node's members,
and all members but one save what the prefix costs.

A conversation is laid out in blocks of eight columns, one per turn. One ROLLUP over
these columns aggregates the prefixes of all lengths at once. Longer conversations
continue in further blocks, each keyed by the node that the block before it ended in,
so the number of steps doesn't depend on the longest conversation.

Sums over whole subtrees need no walk either. A node is counted with the smallest of
its members. A member's own nodes are the end of its path, so the subtree of a node
holds all nodes of all its members, except those that the smallest member has further up.

Turns and nodes are told apart by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.checkpoints import checkpointed

COLUMNS = 8
CHUNK = 4096
_TURNS = [f"t{k}" for k in range(1, COLUMNS + 1)]


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns without their text: conv_id, pos (from 1), a and b (a hash of place and content), bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = [F.xxhash64(F.lit(k), role, text).alias(c) for k, c in enumerate("ab")]
    short = turns.where("conv_id is not null").select("conv_id", "turn", *content, F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = short.withColumn("pos", F.row_number().over(order))
    return placed.select("conv_id", "pos", F.xxhash64("pos", "a", "b").alias("a"), F.xxhash64("b", "a", "pos").alias("b"), "bytes")


def _blocks(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Eight turns a row: conv_id, block, prior (the node before it) and a column for each turn."""
    everyone = conv_ids.select("conv_id").where("conv_id is not null").distinct().selectExpr("conv_id", "0 as pos", "0L as a", "0L as b", "0L as bytes")
    slot = F.when(F.col("pos") > 0, (F.col("pos") - 1) % COLUMNS)
    columns = [F.max(F.when(slot == k, F.struct("a", "b", "bytes"))).alias(t) for k, t in enumerate(_TURNS)]
    block = F.floor(F.greatest(F.col("pos") - 1, F.lit(0)) / COLUMNS)
    rows = turns.unionByName(everyone).groupBy("conv_id", block.alias("block")).agg(*columns, F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.struct(*(F.coalesce(F.bit_xor(c).over(before), F.lit(0).cast("long")).alias(c) for c in "ab"))
    return rows.select("conv_id", "block", prior.alias("prior"), *_TURNS)


def _prefixes(blocks: DataFrame, measures: str) -> DataFrame:
    """One row per node: node (a, b), parent, depth, bytes (of its last text) and ``measures`` over its members."""
    last = f"coalesce({', '.join(reversed(_TURNS))})"
    joined = {c: " ^ ".join([f"prior.{c}", *(f"coalesce({t}.{c}, 0L)" for t in _TURNS)]) for c in "ab"}
    grouped = blocks.sparkSession.sql(
        f"""
        SELECT block, prior, {', '.join(_TURNS)}, {COLUMNS} - bit_count(grouping_id()) AS live, {measures}
        FROM {{blocks}} GROUP BY block, prior, ROLLUP ({', '.join(_TURNS)})
        """,
        blocks=blocks,
    )
    # A conversation that ends within the block has no turn in the last live column.
    real = " OR ".join(["live = 0 AND block = 0", *(f"live = {k} AND {t} IS NOT NULL" for k, t in enumerate(_TURNS, 1))])
    nodes = grouped.where(real).selectExpr("*", f"struct({joined['a']} AS a, {joined['b']} AS b) AS node", f"{last} AS last")
    parent = F.when(F.col("last").isNotNull(), F.struct(*(F.col(f"node.{c}").bitwiseXOR(F.col(f"last.{c}")).alias(c) for c in "ab")))
    depth = (F.col("block") * COLUMNS + F.col("live")).cast("long")
    return nodes.select("*", parent.alias("parent"), depth.alias("depth"), F.coalesce("last.bytes", F.lit(0)).alias("bytes")).drop("block", "prior", "live", "last", *_TURNS)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from rows (a, b, ids) in order; a node may span batches."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b",")
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _rows(done)
    yield _rows([(*node, digest.hexdigest())] if node else [])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], ["a", "b", "ends_sha256"])


def _ends(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Nodes where conversations end, with the SHA-256 of these conversations' ids: end, ends_sha256.

    Ids are joined in chunks by many tasks. Only the hash itself, which has to read
    them in order, takes the chunks of a node one after the other.
    """
    everyone = conv_ids.select("conv_id").where("conv_id is not null").distinct().selectExpr("conv_id", "0L as a", "0L as b")
    final = turns.select("conv_id", "a", "b").unionByName(everyone).groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    chunks = final.groupBy("a", "b", F.floor(F.col("conv_id") / CHUNK).alias("chunk")).agg(ids.alias("ids"))
    ordered = chunks.repartition("a", "b").sortWithinPartitions("a", "b", "chunk").select("a", "b", "ids")
    return ordered.mapInArrow(_hashed, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("end"), "ends_sha256")


def prefix_nodes(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, from turns (conv_id, turn, role, text) in order of ``turn``.

    conv_id: the smallest member; depth: number of turns; parent_conv_id (null for the
    root); n_convs: members; n_children; n_leaves: childless nodes in the subtree;
    saved_tokens: over the subtree, each node's members but one times the UTF-8 bytes of
    its last text; ends_sha256: SHA-256 of the ids of the conversations that end here,
    ascending and joined by commas.

    ``conv_ids`` names conversations that may have no turn; they end in the root. Null
    roles and texts count as empty. A null ``turn`` comes first; turns with the same
    number are ordered by a hash of their content. Rows without conv_id belong to no
    conversation. Without any conversation there is no node.
    """
    numbered = checkpointed(_numbered_turns(turns))
    ids = turns.select("conv_id") if conv_ids is None else turns.select("conv_id").unionByName(conv_ids.select("conv_id"))
    blocks = checkpointed(_blocks(numbered, ids))
    nodes = checkpointed(_prefixes(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs"))

    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    own = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    own = own.withColumn("leaf", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    further_up = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    own = checkpointed(own.withColumns({f"{c}_above": F.coalesce(F.sum(c).over(further_up), F.lit(0)) for c in ("leaf", "saved")}))

    totals = own.groupBy("conv_id").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    members = blocks.join(totals, "conv_id", "left")
    below = _prefixes(members, "coalesce(sum(leaf), 0) AS leaves_of_members, coalesce(sum(saved), 0) AS saved_by_members")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = own.join(below.select("node", "leaves_of_members", "saved_by_members"), "node").join(parents, "parent", "left")
    ended = found.join(_ends(numbered, ids), F.col("node") == F.col("end"), "left")
    return ended.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("leaves_of_members") - F.col("leaf_above")).alias("n_leaves"),
        (F.col("saved_by_members") - F.col("saved_above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
