"""Mixing sources to target weights, by blocks of words.

Each source's documents are laid out in a random order and cut into blocks of
equal length. The mix draws blocks: every source has as many draws as its
target needs, and the draws fall at random on the output shards, so that each
shard holds a multinomial sample of the sources. The draws of a source run
through its blocks in a pseudorandom permutation, once around before any block
is taken again, and are joined with the blocks by their index.

No step gathers a source: layout works on bounded groups of documents, and
every block index is a join key of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.checkpoints import checkpointed

BLANKS = r"[\x20\x09-\x0D]+"
GROUP_DOCUMENTS = 20_000
NUMBERS_PER_ROW = 10_000
STEP = (1 << 61) - 31  # a prime beyond any number of blocks of one source


def _counted_out(rows: DataFrame, count: str, number: str) -> DataFrame:
    """Each row once for every ``number`` from 0 up to its ``count``, a bounded part of them at a time."""
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count) - 1) / NUMBERS_PER_ROW))).alias("part")
    low = F.col("part") * NUMBERS_PER_ROW
    numbers = F.explode(F.sequence(low, F.least(low + NUMBERS_PER_ROW, count) - 1)).alias(number)
    return rows.select("*", part).repartition(*rows.columns, "part").select(*rows.columns, numbers)


def _sized(docs: DataFrame) -> DataFrame:
    """The documents without their text; ``key`` names the source, null included, and ``copy`` numbers rows alike in id, text and source."""
    # With a blank on either side, there is an empty piece before the first word and after the last.
    pieces = F.split(F.concat(F.lit(" "), "text", F.lit(" ")), BLANKS)
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "source", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n")).alias("key"),
        F.coalesce(F.size(pieces) - 2, F.lit(0)).cast("long").alias("size"),
    )
    counted = checkpointed(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")))
    again = _counted_out(counted.where("copies > 1"), "copies", "copy")
    return counted.where("copies = 1").withColumn("copy", F.lit(0).cast("long")).unionByName(again).drop("copies")


def source_targets(sized: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Words wanted of each source: key, source_size, target.

    Sources take their weights in the order of their names (by code point, null
    last), starting over when the weights run out. The targets add up to all
    words. A source gives at most ``most_repeats`` times its size; what it can't
    give is shared among the others by weight, until none is above its limit.
    """
    totals = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row per source.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = totals.withColumn("weight", weight).withColumn("limit", (most_repeats * F.col("source_size")).cast("double"))
    # The sources at their limit come first in the order of limit per weight.
    first = Window.orderBy(F.col("limit") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(first), F.lit(0))) / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(first), F.lit(0)))
    levels = weighed.withColumn("level", level)
    fits = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), F.col("key"), F.col("level")))).over(everyone)
    return levels.withColumn("level", fits["level"]).select("key", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))


def _laid_out(sized: DataFrame, block_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The part of each block that each document fills, and the number of blocks of each source."""
    groups = 1 + sized.count() // GROUP_DOCUMENTS
    grouped = sized.where("size > 0").withColumn("group", F.pmod(F.xxhash64("doc_id", "text_key", "copy", F.lit(seed)), F.lit(groups)))
    totals = grouped.groupBy("key", "group").agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
    before = Window.partitionBy("key").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("key", "group", F.coalesce(F.sum("blocks").over(before), F.lit(0)).alias("base"))
    order = Window.partitionBy("key", "group").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "text_key", "copy")
    placed = grouped.withColumn("end", F.sum("size").over(order)).withColumn("start", F.col("end") - F.col("size")).join(bases, ["key", "group"])
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)
    spans = placed.select("*", F.explode(F.sequence(first, last)).alias("at"))
    low, high = F.greatest("start", F.col("at") * block_words), F.least("end", (F.col("at") + 1) * block_words)
    parts = spans.select("key", (F.col("base") + F.col("at")).alias("block"), "doc_id", "text_key", "copy", "size", (low - F.col("start")).alias("first_word"), (high - low).alias("words"))
    return parts, totals.groupBy("key").agg(F.sum("blocks").alias("blocks"))


def drawn_block(draw: Column, blocks: Column, shift: Column) -> Column:
    """The block that a source's ``draw`` takes: each of its ``blocks`` once before any comes again."""
    place = (draw % blocks).cast("decimal(18,0)") * F.lit(STEP).cast("decimal(19,0)") + shift.cast("decimal(18,0)")
    return (place % blocks.cast("decimal(18,0)")).cast("long")


def draw_blocks(sources: DataFrame, most_repeats: int, shard_blocks: int, seed: int) -> DataFrame:
    """The blocks in the mix: key, block, round (how often it was taken before), shard.

    ``sources`` has key, source_size, target and blocks.
    """
    wanted = F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long")
    drawn = sources.where("blocks > 0").withColumn("draws", F.least(wanted, most_repeats * F.col("blocks"))).where("draws > 0")
    shards = F.ceil(F.sum("draws").over(Window.partitionBy()) / shard_blocks)
    draws = _counted_out(drawn.select("key", "blocks", "draws", shards.alias("shards")), "draws", "draw")
    turn = F.floor(F.col("draw") / F.col("blocks"))
    shift = F.pmod(F.xxhash64(F.lit(seed), "key", turn), F.col("blocks"))
    return draws.select("key", drawn_block(F.col("draw"), F.col("blocks"), shift).alias("block"), turn.alias("round"), F.pmod(F.xxhash64(F.lit(seed), "key", "draw"), F.col("shards")).alias("shard"))


def mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, block_words: int = 64, shard_blocks: int = 4096, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix of all documents, and every document with what its source has to give.

    The mix has a row for each part of a document in a drawn block: key, doc_id,
    text_key, copy, size, block, round, shard, first_word (counted from 0) and words.
    The other table has doc_id, text_key, copy, key, size, source_size and target.
    Rows alike in id, source and text are documents of their own, numbered by ``copy``.
    Texts without words are never drawn. The same documents and seed always give the
    same mix.
    """
    sized = checkpointed(_sized(docs))
    targets = source_targets(sized, weights, most_repeats)
    parts, blocks = _laid_out(sized, block_words, seed)
    draws = draw_blocks(targets.join(blocks, "key"), most_repeats, shard_blocks, seed)
    # Spark takes the draws for as few as they are before they are counted out, and would broadcast them.
    return parts.join(draws.hint("merge"), ["key", "block"]), sized.drop("source").join(targets, "key")


def taken_words(docs: DataFrame, **options: object) -> DataFrame:
    """Per document how many of its words the mix takes, repeats counted: doc_id, size, source_size, target, taken."""
    mix, every = mixture(docs, **options)
    taken = mix.groupBy("key", "doc_id", "text_key", "copy").agg(F.sum("words").alias("taken"))
    same = [F.col("e." + c).eqNullSafe(F.col("t." + c)) for c in ("key", "doc_id", "text_key", "copy")]
    joined = every.alias("e").join(taken.alias("t"), same, "left")
    return joined.select("e.doc_id", "e.size", "e.source_size", "e.target", F.coalesce("t.taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document taken whole comes back as it is, once for each time; of others
    there is a row for each run of words taken. ``n_chars`` follows the text.
    """
    mix, _ = mixture(docs, **options)
    turn = Window.partitionBy("doc_id", "text_key", "copy", "key", "round").orderBy("first_word")
    runs = mix.withColumn("run", F.col("block") - F.row_number().over(turn)).groupBy("doc_id", "text_key", "copy", "key", "round", "run")
    cuts = runs.agg(F.min("first_word").alias("first_word"), F.sum("words").alias("words"), F.first("size").alias("size"))
    cut = cuts.select(F.struct("doc_id", "text_key", "key").alias("of"), "first_word", "words", "size")
    key = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n"))
    whole = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key"), key.alias("key")).alias("of"), F.struct(*docs.columns).alias("row")).dropDuplicates(["of"])
    found = whole.join(cut, "of")
    pieces = F.split(F.regexp_replace(F.col("row.text"), r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    part = F.array_join(F.slice(pieces, (F.col("first_word") + 1).cast("int"), F.col("words").cast("int")), "")
    texts = found.withColumn("cut", F.when(F.col("words") == F.col("size"), F.col("row.text")).otherwise(part))
    new = {"text": F.col("cut"), "n_chars": F.length("cut").cast("long")}
    return texts.select(*(new.get(c.lower(), F.col("row").getField(c)).alias(c) for c in docs.columns))
