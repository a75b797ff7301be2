"""Near duplicates by Order MinHash, confirmed by banded alignment.

A text's k-mers are its runs of five words, each labelled with how often it has
occurred before. A sketch takes the few k-mers with the smallest hashes and
keeps them in text order, so two texts agree in it when they have the same
parts in the same order. Every text has several sketches under different
hashes.

Texts that share a sketch are first compared with one of them, and linked when
an alignment within a diagonal band finds enough k-mers in common. Where that
leaves the texts of a sketch in several groups, every pair across the groups is
settled: the texts are dealt into blocks, and each pair of blocks is a unit of
work of its own. Counting common k-mers for a whole block at once rules out most
pairs; the others are aligned. Groups are the connected components of the links.
Exact copies are one text throughout.

Texts are told apart by a 64-bit hash: among ten billion distinct texts about
three pairs share one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from callscope.llm.checkpoints import checkpointed
from callscope.llm.exact_dedup import drop_copies
from callscope.llm.textblocks import mixed, slices, utf8, windows, words

KMER_WORDS = 5
SKETCHES = 12
SKETCH_KMERS = 3
SIMILARITY = 0.8
BLOCK_TEXTS = 256
BLOCK_CHARS = 2 << 20
COLUMNS = 1 << 12

_seeds = np.random.default_rng(11)
_FLIPS = _seeds.integers(0, 1 << 63, SKETCHES, dtype=np.uint64)
_FACTORS = _seeds.integers(0, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)
_PLACES = _seeds.integers(0, 1 << 63, SKETCH_KMERS, dtype=np.uint64) | np.uint64(1)


def labelled_kmers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's k-mers with their occurrence, in text order, and each text's first one.

    A text of fewer than five words has one k-mer, the whole text.
    """
    data, bounds = utf8(texts)
    found = words(data, bounds)
    kmers, first = windows(found, KMER_WORDS)
    text_of = np.searchsorted(found.bounds, first, "right") - 1
    short = np.flatnonzero(found.counts < KMER_WORDS)
    if len(short):
        whole = [hash(tuple(found.hashes[found.bounds[k] : found.bounds[k + 1]].tolist())) for k in short]
        kmers, text_of = np.r_[kmers, np.array(whole, np.int64).view(np.uint64)], np.r_[text_of, short]
        order = np.argsort(text_of, kind="stable")
        kmers, text_of = kmers[order], text_of[order]
    keys = kmers ^ mixed(text_of.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    fresh = np.r_[True, keys[order][1:] != keys[order][:-1]][: len(keys)]
    place = np.arange(len(keys))
    times = np.empty(len(keys), np.uint64)
    times[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mixed(kmers + times * np.uint64(0x9E3779B97F4A7C15)), np.searchsorted(text_of, np.arange(len(texts) + 1))


def order_sketches(texts: pa.Array) -> np.ndarray:
    """One row of sketches per text."""
    kmers, bounds = labelled_kmers(texts)
    starts, counts = bounds[:-1], np.diff(bounds)
    out = np.empty((len(texts), SKETCHES), np.int64)
    for k in range(SKETCHES):
        values = (kmers ^ _FLIPS[k]) * _FACTORS[k]
        rest = values.copy()
        for turn in range(SKETCH_KMERS):
            least = np.repeat(np.minimum.reduceat(rest, starts), counts)
            if turn < SKETCH_KMERS - 1:
                rest[rest == least] = np.iinfo(np.uint64).max
        chosen = np.flatnonzero((values <= least) | (np.repeat(counts, counts) <= SKETCH_KMERS))
        first = np.searchsorted(chosen, starts)
        place = np.arange(len(chosen)) - np.repeat(first, np.diff(np.r_[first, len(chosen)]))
        out[:, k] = mixed(np.add.reduceat(kmers[chosen] * _PLACES[place % SKETCH_KMERS], first)).view(np.int64)
    return out


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """K-mers that two texts have in common in the same order, as a share of all they have.

    The alignment stays in the diagonal band outside of which no share of
    ``least`` can be reached. Shares below ``least`` may come out as 0.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at - to) <= (1 - least) * (len(a) + len(b))
    order = np.argsort(at[near])
    path = to[near][order]
    if len(path) < least * (len(a) + len(b) - len(path)):
        return 0.0
    length = len(path)
    if np.any(path[1:] < path[:-1]):
        ends: list[int] = []  # the smallest end of a rising sequence of each length
        for x in path.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        length = len(ends)
    return length / (len(a) + len(b) - length)


def common_kmers(kmers: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many k-mers each text of ``left`` has in common with each other text of ``right``, order aside."""
    _, column, times = np.unique(kmers, return_inverse=True, return_counts=True)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    shared = times[column] > 1
    column, text_of = (np.cumsum(times > 1) - 1)[column[shared]], text_of[shared]
    order = np.argsort(column, kind="stable")
    column, text_of = column[order], text_of[order]
    out = np.zeros((len(left), len(right)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        first, last = np.searchsorted(column, (low, low + COLUMNS))
        has = np.zeros((len(bounds) - 1, min(COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        has[text_of[first:last], column[first:last] - low] = 1
        out += has[left] @ has[right].T
    return out


def block_links(block: pa.Table) -> pa.Table:
    """Links (a, b) between the roots of groups that meet in a pair of blocks: root, text, in_left, in_right.

    Pairs that are in one group already, by ``root`` or by a link just found, need no
    alignment.
    """
    roots = block["root"].to_numpy()
    kmers, bounds = labelled_kmers(block["text"].combine_chunks())
    left, right = (np.flatnonzero(block[side].to_numpy()) for side in ("in_left", "in_right"))
    common, sizes = common_kmers(kmers, bounds, left, right), np.diff(bounds)
    possible = common / (sizes[left][:, None] + sizes[right] - common) >= SIMILARITY
    parent = {root: root for root in roots.tolist()}

    def top(root: int) -> int:
        while parent[root] != root:
            parent[root] = root = parent[parent[root]]
        return root

    links = []
    for i, j in np.argwhere(possible & (roots[left][:, None] != roots[right])):
        i, j = left[i], right[j]
        a, b = top(int(roots[i])), top(int(roots[j]))
        if a != b and aligned_share(kmers[bounds[i] : bounds[i + 1]], kmers[bounds[j] : bounds[j + 1]]) >= SIMILARITY:
            parent[a] = b
            links.append((roots[i], roots[j]))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


@F.arrow_udf(ArrayType(LongType()))
def _sketches(texts: pa.Array) -> pa.Array:
    rows = np.concatenate([np.empty((0, SKETCHES), np.int64), *(order_sketches(part) for part in slices(texts))])
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * SKETCHES, rows.ravel())


@F.arrow_udf(BooleanType())
def _alike(left: pa.Array, right: pa.Array) -> pa.Array:
    out, done = [], 0
    for part in slices(left):
        (a, a_at), (b, b_at) = labelled_kmers(part), labelled_kmers(right.slice(done, len(part)))
        out += [aligned_share(a[i:j], b[k:m]) >= SIMILARITY for i, j, k, m in zip(a_at, a_at[1:], b_at, b_at[1:])]
        done += len(part)
    return pa.array(out, pa.bool_())


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (node, root) from each node to the smallest one that the task's links lead to, a batch of links at a time."""
    for batch in batches:
        parent: dict[int, int] = {}

        def top(node: int) -> int:
            above = parent.setdefault(node, node)
            while above != parent[above]:
                parent[node] = above = parent[above]
            return above

        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
        nodes = [node for node in parent if parent[node] != node]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([top(n) for n in nodes], pa.int64())], ["node", "root"])


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, from links (a, b) of longs: node, root.

    Tasks first contract the links they hold. Then stars around ever smaller nodes
    are contracted in turn; the number of turns grows with the logarithm of the
    longest chain. Nodes that are their component's root are left out.
    """
    edges = checkpointed(links.select("a", "b").mapInArrow(_contracted, "node long, root long").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
        outer = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        outer = outer.unionAll(least.where("least < node"))
        least = outer.groupBy("node").agg(F.min("root").alias("least"))
        inner = outer.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = checkpointed(inner.unionAll(least).distinct())


def _stars(rows: DataFrame, by: list[str]) -> DataFrame:
    """Each row with the smallest text of its group, for groups of several texts."""
    centers = rows.groupBy(by).agg(F.min("key").alias("center"), F.max("key").alias("last")).where("center < last").drop("last")
    return rows.join(centers, by).where("key != center")


def _block_pairs(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs of blocks in which texts of one sketch, but of several groups, meet.

    Returns a row for each text of each pair: pair, key, root, in_left, in_right. A
    group that fills a block has blocks of its own, which are not compared with each
    other; the smaller groups of a sketch share theirs.
    """
    sketch = ["n", "value"]
    rooted = rows.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    several = rooted.groupBy(sketch).agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("texts")).where("least < most and texts > 2")
    rooted = checkpointed(rooted.join(several.select(sketch), sketch))
    fill = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)
    groups = rooted.groupBy(*sketch, "root").agg(fill.alias("fill")).withColumn("own", F.when(F.col("fill") > 1, F.col("root")))
    blocks = groups.groupBy(*sketch, "own").agg(F.ceil(F.sum("fill")).alias("blocks"))
    dealt = groups.select(*sketch, "root", "own").where("own is not null")
    placed = rooted.join(dealt, [*sketch, "root"], "left").alias("t").join(
        blocks.alias("b"), [F.col(f"t.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*sketch, "own")]
    ).select("t.n", "t.value", "key", "root", F.struct("t.own", F.pmod(F.xxhash64("key"), "blocks").alias("part")).alias("block"))

    every = blocks.select(*sketch, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"), "own").select(*sketch, F.struct("own", "part").alias("block"))
    met = every.withColumnRenamed("block", "left").join(every.withColumnRenamed("block", "right"), sketch)
    met = met.where("left <= right and (left.own is null or right.own is null or left.own != right.own)")
    sides = F.when(F.col("left") == F.col("right"), F.array("left")).otherwise(F.array("left", "right"))
    turns = met.select(*sketch, F.xxhash64(*sketch, "left", "right").alias("pair"), "left", "right", F.explode(sides).alias("block"))
    turns = turns.select(*sketch, "pair", "block", (F.col("block") == F.col("left")).alias("in_left"), (F.col("block") == F.col("right")).alias("in_right"))
    return placed.join(turns, [*sketch, "block"]).select("pair", "key", "root", "in_left", "in_right")


def near_roots(docs: DataFrame) -> DataFrame:
    """The smallest of each text's near duplicates, both by their hash: node, root."""
    text = F.coalesce("text", F.lit(""))
    sketched = docs.select(F.xxhash64(text).alias("key"), F.length(text).alias("chars"), _sketches(text).alias("sketches"))
    rows = checkpointed(sketched.select("key", "chars", F.posexplode("sketches").alias("n", "value")).distinct())
    first = checkpointed(_stars(rows, ["n", "value"]).select("key", "center").distinct())

    wanted = first.select("key").unionAll(first.select(F.col("center").alias("key"))).distinct()
    chosen = docs.select("doc_id", F.xxhash64(text).alias("key")).groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(wanted, "key")
    same = F.struct("key", "doc_id").alias("row")
    texts = docs.select("doc_id", F.xxhash64(text).alias("key"), text.alias("text")).select(same, "text").join(chosen.select(same), "row")
    texts = checkpointed(texts.select("row.key", "text").dropDuplicates(["key"]))

    centers = texts.select(F.col("key").alias("center"), F.col("text").alias("center_text"))
    compared = first.join(texts, "key").join(centers, "center").select("key", "center", _alike("center_text", "text").alias("alike"))
    roots = connected_groups(compared.where("alike").select(F.col("center").alias("a"), F.col("key").alias("b")))
    # Texts unlike the first one of their sketch may be like any other there.
    blocks = _block_pairs(rows, roots).join(texts, "key").groupBy("pair")
    joined = connected_groups(blocks.applyInArrow(block_links, "a long, b long"))
    later = joined.select(F.col("node").alias("root"), F.col("root").alias("last"))
    moved = roots.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return moved.unionAll(joined)


def _decided(docs: DataFrame) -> DataFrame:
    """Every document with its group and whether its text is the one kept: doc_id, node (the text's hash), group_id, kept."""
    roots = near_roots(docs)
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"))
    rooted = rows.join(roots, "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    groups = rooted.groupBy("root").agg(F.min(row).alias("first"))
    return rooted.join(groups, "root").select("doc_id", "node", F.col("first.doc_id").alias("group_id"), (row == F.col("first")).alias("kept"))


def near_groups(docs: DataFrame) -> DataFrame:
    """Every document with its group of near duplicates: doc_id, group_id, kept.

    ``group_id`` is the smallest doc_id of the group, and that document is kept.
    Texts are near duplicates when at least 0.8 of their runs of five words are
    in common and in order; groups also join texts linked through others. Null
    texts count as empty, and all empty texts are one group. Rows without doc_id
    are kept only where the whole group has none. Of different texts with the
    same doc_id, or none, one is kept; rows alike in both can't be told apart
    and get the same answer.
    """
    return _decided(docs).select("doc_id", "group_id", "kept")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Documents are told apart by doc_id and text, so those without doc_id, or
    with a repeated one, stay or go by their own text. Of rows alike in both,
    one stays, as among exact copies.
    """
    alike = _decided(docs).groupBy("doc_id", "node").agg(F.first("kept").alias("kept"), F.count("*").alias("copies"))
    marked = checkpointed(alike.where("not kept or copies > 1").select(F.struct("doc_id", "node").alias("marked"), "kept"))
    again = marked.where("kept")
    row = F.struct(docs["doc_id"], F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("node"))
    single = docs.join(marked, row == marked["marked"], "left_anti")
    return single.unionAll(drop_copies(docs.join(again, row == again["marked"], "left_semi")))
