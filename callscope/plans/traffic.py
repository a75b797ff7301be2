"""Calls over time: how many run at once, and which belong to one contact.

Both need each call's place in the order of its campaign or phone, and one campaign or a
placeholder number can hold much of the table. Rows are therefore put in order within an
hour or a day, and a table with one row for each of these carries over what came before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.times import hour_number
from callscope.plans.volumes import call_days
from callscope.sources.tables import CALL_COLUMNS


def peak_concurrent_calls(calls: DataFrame, days: Iterable | None = None) -> DataFrame:
    """The most calls of a campaign running at one moment of each day, and the first such moment.

    Output: call_day, campid, peak, peak_at. A call runs from its start for its duration,
    over midnight too; its end is no part of it. Repeated rows are one call. ``days``
    defaults to the days on which calls start.
    """
    run = calls.select(*CALL_COLUMNS).distinct().where("callstartdate is not null and callduration > 0")
    run = run.select("campid", F.col("callstartdate").alias("begins"), F.timestamp_add("SECOND", F.col("callduration"), "callstartdate").alias("ends"))
    last_day = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), "ends"))
    daily = run.select("*", F.explode(F.sequence(F.to_date("begins"), last_day, F.expr("interval 1 day"))).alias("call_day"))
    daily = daily.join(call_days(calls, days).withColumnRenamed("report_day", "call_day"), "call_day", "left_semi")
    midnight, next_midnight = (F.date_add("call_day", k).cast("timestamp_ntz") for k in (0, 1))
    changes = F.inline(F.array(
        F.struct(F.greatest("begins", midnight).alias("at"), F.lit(1).alias("change")), F.struct(F.least("ends", next_midnight).alias("at"), F.lit(-1).alias("change"))
    ))
    moments = daily.select("call_day", "campid", changes).groupBy("call_day", "campid", "at").agg(F.sum("change").alias("change"))

    hour = hour_number("at").alias("hour")
    moments = moments.select("*", F.struct("call_day", "campid", hour).alias("slice"))
    slices = moments.groupBy("slice").agg(F.sum("change").alias("change"))
    before = Window.partitionBy("slice.call_day", "slice.campid").orderBy("slice.hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(F.col("slice").alias("of"), F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("slice").orderBy("at"))
    running = moments.withColumn("so_far", so_far).join(carried, F.col("slice").eqNullSafe(F.col("of"))).withColumn("running", F.col("carried") + F.col("so_far"))
    return running.groupBy("call_day", "campid").agg(F.max("running").alias("peak"), F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_at"))


def contact_sessions(calls: DataFrame, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Each phone's calls grouped into contacts: a call less than ``gap`` after the one before belongs to its contact.

    Output: phone, first_start, last_start, calls, agents (distinct ones). Phones are the
    last ten digits of the number, or the number as it is where it has fewer. Repeated
    rows are one call; calls without number or start are left out.
    """
    digits = F.regexp_replace("phonenumber", "[^0-9]", "")
    phone = F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))).otherwise(F.col("phonenumber"))
    rows = calls.select(*CALL_COLUMNS).distinct().where("phonenumber is not null and callstartdate is not null")
    rows = rows.select(phone.alias("phone"), F.col("callstartdate").alias("at"), F.to_date("callstartdate").alias("day"), "agentid")

    by_day = Window.partitionBy("phone").orderBy("day")
    in_day = Window.partitionBy("phone", "day").orderBy("at")
    moments = rows.groupBy("phone", "day", "at").agg(F.count("*").alias("calls"))
    last = moments.groupBy("phone", "day").agg(F.max("at").alias("last")).select("phone", "day", F.lag("last").over(by_day).alias("day_before"))
    placed = moments.withColumn("previous", F.lag("at").over(in_day)).join(last, ["phone", "day"]).withColumn("previous", F.coalesce("previous", "day_before"))
    begins = F.col("previous").isNull() | (F.col("at") >= F.col("previous") + F.lit(gap))
    begun = placed.select("phone", "day", "at", F.when(begins, F.col("at")).alias("begun"))

    earlier = begun.groupBy("phone", "day").agg(F.max("begun").alias("begun"))
    earlier = earlier.select("phone", "day", F.max("begun").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("begun_before"))
    first = F.coalesce(F.max("begun").over(in_day), "begun_before")
    contacts = begun.join(earlier, ["phone", "day"]).select("phone", "at", first.alias("first_start"))
    joined = rows.join(contacts, ["phone", "at"])
    # Agents are made distinct first, so a contact with very many calls is added up by many tasks.
    agents = joined.groupBy("phone", "first_start", "agentid").agg(F.count("*").alias("calls"), F.max("at").alias("last_start"))
    return agents.groupBy("phone", "first_start").agg(F.max("last_start").alias("last_start"), F.sum("calls").alias("calls"), F.count("agentid").alias("agents"))
