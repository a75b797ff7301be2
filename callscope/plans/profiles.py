"""Key profiles: how calls spread over phones, accounts and days, exact and estimated.

These size the skew that the manifests' joins must absorb (placeholder
numbers, test accounts) and watch daily volumes. The estimated variants use
mergeable sketches (HyperLogLog++, a quantile digest, a frequent-items
sketch), so each task keeps a fixed-size summary and no key's rows are ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.filters import INBOUND_OUTBOUND
from callscope.operators.joins import history_counts, merchant_fanout
from callscope.operators.reduce import top_k

# Relative standard deviation for distinct-phone estimates (error well inside 5%).
CALLERS_RSD = 0.01
# Size of the kept caller sketches: 2^14 registers, a standard error of 0.8 %.
SKETCH_LOG2 = 14
# Accuracy of the duration quantile digest: rank error about n / 10000.
QUANTILE_ACCURACY = 10000
# Items tracked by the frequent-phone sketch; its count error stays near
# 3.5 / 10000 of all calls, inside the 0.1% the report promises.
TOP_PHONES_TRACKED = 10000


def phone_history_counts(calls: DataFrame, language_history: DataFrame) -> DataFrame:
    """Per phone: calls, lead-list rows with that phone, and calls * max(1, rows)."""
    per_phone = (
        calls.where(F.col("phonenumber").isNotNull()).groupBy("phonenumber").agg(F.count(F.lit(1)).alias("calls"))
    )
    hist = history_counts(language_history).select(F.col("t1").alias("_h_phone"), "history_rows")
    joined = per_phone.join(hist, F.col("phonenumber") == F.col("_h_phone"), "left")
    rows = F.coalesce(F.col("history_rows"), F.lit(0)).cast("long")
    return joined.select(
        "phonenumber",
        F.col("calls").cast("long"),
        rows.alias("history_rows"),
        (F.col("calls") * F.greatest(rows, F.lit(1))).cast("long").alias("fanout"),
    )


def phone_format_misses(calls: DataFrame, language_history: DataFrame, crm: DataFrame) -> DataFrame:
    """Call phones that a list holds only in another spelling, such as with a country code.

    Texts are the same number when their last ten ASCII digits agree. Output, for
    the lead lists (``leads``) and the tickets (``crm``): list, phonenumber, calls
    with that phone, and list_rows with the same number. Texts with fewer than ten
    digits are no numbers and never appear. Every table is counted per text before
    any join, so placeholder numbers cost one row.
    """

    def counted(df: DataFrame, phone: str, count: str) -> DataFrame:
        digits = F.regexp_replace(phone, "[^0-9]", "")
        numbers = df.groupBy(phone).agg(F.count(F.lit(1)).alias(count)).where(F.length(digits) >= 10)
        return numbers.withColumn("number", F.right(digits, F.lit(10)))

    phones = counted(calls, "phonenumber", "calls")
    found = []
    for name, table, phone in (("leads", language_history, "t1"), ("crm", crm, "phone1")):
        listed = counted(table, phone, "rows")
        missed = phones.join(listed, F.col("phonenumber") == F.col(phone), "left_anti")
        rows = listed.groupBy("number").agg(F.sum("rows").alias("list_rows"))
        found.append(missed.join(rows, "number").select(F.lit(name).alias("list"), "phonenumber", "calls", "list_rows"))
    return found[0].unionByName(found[1])


def top_fanout_phones(calls: DataFrame, language_history: DataFrame, k: int = 20) -> DataFrame:
    """The k phones with the largest history fan-out (ties by phone, code-point order)."""
    counts = phone_history_counts(calls, language_history)
    ranked = top_k(counts, k, [F.col("fanout").desc(), F.col("phonenumber").asc()])
    return ranked.select("rank", "phonenumber", "calls", "history_rows", "fanout")


def account_merchant_fanout(calls: DataFrame, merchant_history: DataFrame) -> DataFrame:
    """Per account of the calls: calls, merchant lead rows, lists matched and combinations per call."""
    per_account = (
        calls.where(F.col("accountcode").isNotNull()).groupBy("accountcode").agg(F.count(F.lit(1)).alias("calls"))
    )
    fan = merchant_fanout(merchant_history).withColumnRenamed("accountcode", "_m_account")
    joined = per_account.join(fan, F.col("accountcode") == F.col("_m_account"), "left")
    return joined.select(
        "accountcode",
        F.col("calls").cast("long"),
        F.coalesce(F.col("merchant_rows"), F.lit(0)).cast("long").alias("merchant_rows"),
        F.coalesce(F.col("shards_matched"), F.lit(0)).cast("long").alias("shards_matched"),
        F.coalesce(F.col("fanout"), F.lit(1)).cast("long").alias("fanout"),
    )


def _by_call_day(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("callstartdate").isNotNull()).withColumn("call_day", F.to_date("callstartdate"))


def distinct_callers_per_day(calls: DataFrame) -> DataFrame:
    """Per call day: calls and exact distinct non-NULL phone numbers."""
    return _by_call_day(calls).groupBy("call_day").agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.countDistinct("phonenumber").cast("long").alias("callers"),
    )


def approx_distinct_callers(calls: DataFrame, rsd: float = CALLERS_RSD) -> DataFrame:
    """Per call day: estimated distinct non-NULL phone numbers (HyperLogLog++)."""
    return _by_call_day(calls).groupBy("call_day").agg(
        F.approx_count_distinct("phonenumber", rsd).cast("long").alias("callers_estimate")
    )


def caller_summaries(calls: DataFrame) -> DataFrame:
    """Per report day: its calls and a mergeable sketch of their distinct phone numbers (``callers``, up to 16 KB)."""
    days = _by_call_day(calls).groupBy(F.col("call_day").alias("report_day"))
    return days.agg(F.count(F.lit(1)).alias("calls"), F.hll_sketch_agg("phonenumber", SKETCH_LOG2).alias("callers"))


def callers_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Calls and estimated distinct callers from ``first_day`` to ``last_day`` of every period, both days included.

    Only the daily ``summaries`` (see :func:`caller_summaries`) are read. A period without
    calls, or one that ends before it starts, has 0 of both.
    """
    periods = periods.select("first_day", "last_day").distinct()
    days = periods.where("first_day <= last_day").select("*", F.explode(F.sequence("first_day", "last_day")).alias("report_day"))
    merged = days.join(summaries, "report_day").groupBy("first_day", "last_day").agg(
        F.sum("calls").alias("calls"), F.hll_sketch_estimate(F.hll_union_agg("callers")).alias("callers_estimate")
    )
    found = periods.join(merged, ["first_day", "last_day"], "left")
    return found.na.fill(0, ["calls", "callers_estimate"])


def approx_duration_quantiles(calls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per call day: estimated p50, p90 and p99 duration of inbound and outbound calls.

    Each estimate is an actual duration of that day.
    """
    c = _by_call_day(calls).where(F.col("calltype").isin(list(INBOUND_OUTBOUND)) & F.col("callduration").isNotNull())
    q = F.percentile_approx("callduration", [0.5, 0.9, 0.99], accuracy)
    return c.groupBy("call_day").agg(q.alias("_q")).select(
        "call_day",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_top_phones(calls: DataFrame, k: int = 10, tracked: int = TOP_PHONES_TRACKED) -> DataFrame:
    """The k most frequent phone numbers with estimated counts (frequent-items sketch)."""
    sketch = F.expr(f"approx_top_k(phonenumber, {int(k)}, {int(tracked)})")
    top = calls.where(F.col("phonenumber").isNotNull()).agg(sketch.alias("_top"))
    items = top.select(F.posexplode("_top").alias("_pos", "_item"))
    return items.select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_item.item").alias("phonenumber"),
        F.col("_item.count").cast("long").alias("calls_estimate"),
    )
