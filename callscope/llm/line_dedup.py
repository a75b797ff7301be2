"""Removing repeated runs of lines with a suffix array built by prefix doubling.

The corpus is a sequence of line ids per document. Suffixes are ranked by their
first line, then by their first two lines, four lines and so on, each time from
two ranks of the round before. A rank is where the suffix's interval starts in
the suffix array of repeated runs; suffixes in one interval have that many lines in
common. A suffix leaves the rounds when nothing else shares its interval.

A run counts as repeated from ``least_words`` words on. The shortest such run
from each line has at most that many lines, so the number of rounds is fixed,
and two ranks that overlap name its interval. Longer repeated runs are covered
line by line. The first copy of a run stays, in order of doc_id.

Lines with nothing but blanks belong to the line before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.checkpoints import checkpointed

LINE_ENDS = r"\n(?=[^\n]*[^\x20\x09-\x0D])"
BLANKS = r"[\x20\x09-\x0D]+"
RANGES = 4096


def _lines(text: Column | str) -> Column:
    return F.split(text, LINE_ENDS)


def _line_table(docs: DataFrame, least_words: int) -> DataFrame:
    """Each line (doc, at, line id) with ``run``: how many lines from it on make ``least_words`` words."""
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc")
    lines = docs.where("text is not null").select(doc, F.posexplode(_lines("text")).alias("at", "text"))
    words = F.size(F.split(F.concat(F.lit(" "), "text", F.lit(" ")), BLANKS)) - 2
    counted = lines.select("doc", "at", F.xxhash64(F.regexp_replace("text", BLANKS + "$", "")).alias("line"), F.least(words, F.lit(least_words)).alias("words"))
    in_doc = Window.partitionBy("doc").orderBy("at")
    sums = counted.repartition("doc").dropDuplicates(["doc", "at"]).withColumn("sum", F.sum("words").over(in_doc))
    ahead = F.collect_list("sum").over(in_doc.rowsBetween(0, least_words - 1))
    short = F.size(F.filter(ahead, lambda s: s - F.col("sum") + F.col("words") < least_words))
    return sums.select("doc", "at", "line", F.when(short < F.size(ahead), short + 1).alias("run"))


def _first_ranks(lines: DataFrame) -> DataFrame:
    """Suffixes that share their first line with another one, ranked by it."""
    sizes = lines.groupBy("line").agg(F.count("*").alias("size")).where("size > 1")
    parts = sizes.withColumn("part", F.shiftright("line", 52))  # at most RANGES ranges of ids, in order
    order = Window.partitionBy("part").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("part").agg(F.sum("size").alias("total"))
    bases = totals.select("part", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    inner = parts.withColumn("inner", F.coalesce(F.sum("size").over(order), F.lit(0)))
    ranks = inner.join(bases, "part").select("line", (F.col("base") + F.col("inner")).alias("rank"))
    return lines.join(ranks, "line").select("doc", "at", "run", "rank")


def _doubled(ranks: DataFrame, length: int) -> DataFrame:
    """Ranks by twice as many lines; ``ranks`` holds those by ``length`` lines."""
    later = Window.partitionBy("doc").orderBy("at").rangeBetween(length, length)
    pairs = ranks.withColumn("next", F.max("rank").over(later)).where("next is not null")
    sizes = pairs.groupBy("rank", "next").agg(F.count("*").alias("size")).where("size > 1")
    # A line may be followed by any number of others: they are numbered in parts, and the parts among themselves.
    parts = sizes.withColumn("part", F.col("next") % RANGES)
    within = Window.partitionBy("rank", "part").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("rank").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("rank", "part").agg(F.sum("size").alias("total"))
    bases = totals.select("rank", "part", (F.col("rank") + F.coalesce(F.sum("total").over(before), F.lit(0))).alias("base"))
    inner = parts.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
    starts = inner.join(bases, ["rank", "part"]).select("rank", "next", (F.col("base") + F.col("inner")).alias("start"))
    return pairs.join(starts, ["rank", "next"]).select("doc", "at", "run", F.col("start").alias("rank"))


def repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Lines in later copies of repeated runs: doc (doc_id, text_key) and the line's index ``at``."""
    ranks, length, runs = checkpointed(_first_ranks(checkpointed(_line_table(docs, least_words)))), 1, None
    while length <= least_words:
        fitting = ranks.where((F.col("run") >= length) & (F.col("run") < 2 * length))
        ends = ranks.select("doc", F.col("at").alias("end_at"), F.col("rank").alias("end_rank"))
        found = fitting.withColumn("end_at", F.col("at") + F.col("run") - length).join(ends, ["doc", "end_at"]).select("run", "rank", "end_rank", "doc", "at")
        runs = found if runs is None else runs.unionAll(found)
        if 2 * length <= least_words:
            ranks = checkpointed(_doubled(ranks, length))
        length *= 2
    interval = ["run", "rank", "end_rank"]
    runs = checkpointed(runs)
    first = runs.groupBy(interval).agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = runs.join(first, interval).where(F.struct("doc", "at") != F.col("first"))
    return later.select("doc", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("run") - 1)).alias("at")).distinct()


def drop_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Each document without the lines that repeat earlier runs: doc_id, n_lines, n_removed, text.

    A document whose lines all go keeps an empty text; a null text stays null and
    has no lines. Rows alike in doc_id and text are treated alike, and don't
    count as copies of each other.
    """
    gone = repeated_lines(docs, least_words).groupBy("doc").agg(F.collect_set("at").alias("gone"))
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc")
    joined = docs.select(doc, _lines("text").alias("lines")).join(gone, "doc", "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("gone", F.array().cast("array<int>")))
    rest = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(left, lambda k: F.get("lines", k)))
    return joined.select(
        "doc.doc_id", F.when(F.col("lines").isNotNull(), F.size("lines")).otherwise(0).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"), F.array_join(rest, "\n").alias("text"),
    )
