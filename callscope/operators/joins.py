"""Joins that build the manifests.

Design notes for large inputs:

- The recording/call pairing is an equi-join on (accountcode, calendar day),
  so a backfill over many days never pairs rows of different days and the
  shuffle is keyed by both. NULL keys are removed before the exchange.
- Lookups (agents, campaigns, dispositions) are left joins without hints: the
  planner broadcasts them only while their estimated size is under
  ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
  beyond it, and adaptive execution re-checks the size at run time.
- The history and merchant matches only multiply rows. Instead of joining the
  raw lead lists (which fans out before anything is printed), the lists are
  first aggregated map-side into per-key match counts, the (small) result is
  joined, and the copies are produced at the very end by
  :func:`expand_weights`. A hot phone or account therefore never ships its
  raw lead rows through a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.times import hour_number
from callscope.operators.filters import in_time_range, on_days
from callscope.sources.tables import CALL_COLUMNS

WEIGHT = "weight"

# Copies produced per generated chunk when expanding a weight into rows; keeps
# every intermediate array small however large a fan-out gets.
EXPAND_CHUNK = 4096

# Merchant lead lists in priority order (position 0 wins). The ten lists are
# numbered 0..9 in the shard column in this order.
MERCHANT_SHARDS: tuple[int, ...] = tuple(range(10))


def recording_call_pairs(
    calls: DataFrame,
    recordings: DataFrame,
    days: Iterable | None = None,
    as_of=None,
    counted: bool = False,
) -> DataFrame:
    """Every recording paired with every call of the same account on the same calendar day.

    Output: report_day, the ten call columns, recfilename, eventdate. NULL
    account codes and timestamps never pair. ``days`` limits the pairs to the
    given report days (pushed to both scans); ``as_of`` keeps only rows with
    timestamps before that instant, i.e. what a run at that time could see.

    With ``counted`` no pairs are formed: each call comes once, with the number of
    its recordings as ``weight`` and NULL in place of their columns.
    """
    c = calls.where(F.col("accountcode").isNotNull() & F.col("callstartdate").isNotNull())
    r = recordings.where(F.col("accountcode").isNotNull() & F.col("eventdate").isNotNull())
    if days is not None:
        days = list(days)
        c = on_days(c, "callstartdate", days)
        r = on_days(r, "eventdate", days)
    if as_of is not None:
        c = in_time_range(c, "callstartdate", "0001-01-01 00:00:00", as_of)
        r = in_time_range(r, "eventdate", "0001-01-01 00:00:00", as_of)
    c = c.withColumn("report_day", F.to_date("callstartdate"))
    r = r.select("accountcode", "recfilename", "eventdate", F.to_date("eventdate").alias("report_day"))
    if counted:
        r = r.groupBy("accountcode", "report_day").agg(F.count(F.lit(1)).alias(WEIGHT))
        r = r.select("*", F.lit(None).cast("string").alias("recfilename"), F.lit(None).cast("timestamp_ntz").alias("eventdate"))
    pairs = r.join(c, ["accountcode", "report_day"], "inner")
    return pairs.select("report_day", *CALL_COLUMNS, "recfilename", "eventdate", *([WEIGHT] if counted else []))


def own_calls(recordings: DataFrame, calls: DataFrame, columns: Sequence[str] = ("uniqueid",)) -> DataFrame:
    """Every recording with the latest call of its account that had started when it was logged.

    Output: the recording's columns, then ``columns`` and callstartdate of its call,
    NULL when there is none. Of calls with the same start, the one with the greatest
    ``columns`` from left to right counts (NULL is the smallest).

    Calls and recordings are put in order within one hour of an account, so an
    account with very many rows is spread over many tasks; the latest call of the
    hours before comes from a table with one row per account and hour.
    """
    call = F.struct("callstartdate", *columns)
    started = calls.where("accountcode is not null and callstartdate is not null").select(
        "accountcode", F.col("callstartdate").alias("at"), hour_number("callstartdate").alias("hour"), call.alias("call")
    )
    dated = F.col("accountcode").isNotNull() & F.col("eventdate").isNotNull()
    logged = recordings.where(dated).select(
        "accountcode", F.col("eventdate").alias("at"), hour_number("eventdate").alias("hour"), F.struct("recfilename").alias("recording")
    )
    rows = started.unionByName(logged, allowMissingColumns=True)
    so_far = Window.partitionBy("accountcode", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("accountcode").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("accountcode", "hour").agg(F.max("call").alias("last"))
    hours = hours.select("accountcode", "hour", F.max("last").over(before).alias("earlier"))
    found = rows.withColumn("call", F.max("call").over(so_far)).where("recording is not null").join(hours, ["accountcode", "hour"])
    own = F.coalesce("call", "earlier")
    matched = found.select(
        "accountcode", "recording.recfilename", F.col("at").alias("eventdate"), *(own[c].alias(c) for c in (*columns, "callstartdate"))
    )
    return matched.unionByName(recordings.where(~dated).select("accountcode", "recfilename", "eventdate"), allowMissingColumns=True)


def attach_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    columns: Mapping[str, str],
    id_column: str = "id",
) -> DataFrame:
    """Left lookup ``df.key = table.id_column`` adding ``columns`` (source name -> new name).

    A key with several lookup rows repeats the row once per lookup row; a key
    with none (or NULL) keeps one row with NULL values. Lookup columns are
    renamed before the join so they never collide with the left side.
    """
    probe = f"_lookup_{key}"
    right = table.select(F.col(id_column).alias(probe), *[F.col(s).alias(d) for s, d in columns.items()])
    return df.join(right, F.col(key) == F.col(probe), "left").drop(probe)


def attach_agent(df: DataFrame, agents: DataFrame, name: str = "agent_name") -> DataFrame:
    return attach_lookup(df, agents, "agentid", {"name": name})


def attach_campaign(df: DataFrame, campaigns: DataFrame, name: str = "campaign_name") -> DataFrame:
    return attach_lookup(df, campaigns, "campid", {"name": name})


def attach_disposition(df: DataFrame, dispositions: DataFrame) -> DataFrame:
    return attach_lookup(df, dispositions, "dispoid", {"type": "disposition_type", "name": "disposition_name"})


def _restrict(table: DataFrame, column: str, keys: DataFrame | None, key_column: str) -> DataFrame:
    """Keep only rows of ``table`` whose ``column`` occurs in ``keys`` (a semi-join).

    Used when a report covers one day: the day's distinct keys are few,
    adaptive execution broadcasts them, and the large lead or CRM table is
    filtered before any of it is shuffled. The keys are de-duplicated first,
    so a placeholder phone holding much of a day's calls enters the broadcast
    once. Match counts are unchanged.
    """
    if keys is None:
        return table
    probe = (
        keys.select(F.col(key_column).alias(f"_keys_{column}")).where(F.col(f"_keys_{column}").isNotNull()).distinct()
    )
    return table.join(probe, F.col(column) == F.col(f"_keys_{column}"), "left_semi")


def _hashed(per_phone: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Ask for a hash join with ``per_phone`` (one row per phone) when calls of all days are joined to it.

    A placeholder phone can hold a tenth of all calls, and they meet in one task. A
    sort-merge join would sort them there; a hash join keeps only its share of ``per_phone``.
    """
    return per_phone.hint("shuffle_hash") if keys is None else per_phone


def history_counts(language_history: DataFrame, keys: DataFrame | None = None, key_column: str = "phonenumber") -> DataFrame:
    """Number of lead-list rows per phone ``t1`` over all lists (partial aggregation map-side)."""
    h = language_history.where(F.col("t1").isNotNull()).select("t1")
    h = _restrict(h, "t1", keys, key_column)
    return h.groupBy("t1").agg(F.count(F.lit(1)).alias("history_rows"))


def attach_history_weight(
    df: DataFrame,
    language_history: DataFrame,
    keys: DataFrame | None = None,
    phone: str = "phonenumber",
    match: str = "T1",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Match ``phone`` against all language lead lists, as a weight instead of rows.

    Adds ``match`` (the matched phone, NULL when none) and multiplies
    ``weight`` by the number of matching lead rows (1 when none), which is
    exactly how many rows a left join with the stacked lists would yield.
    ``keys`` (a frame with a ``phone`` column, e.g. one day's pairs) limits
    the lead lists to the phones that can match before they are aggregated;
    ``counts`` supplies an already computed :func:`history_counts`.
    """
    counts = counts if counts is not None else history_counts(language_history, keys, phone)
    counts = _hashed(counts, keys).select(F.col("t1").alias(match), "history_rows")
    out = df.join(counts, F.col(phone) == F.col(match), "left")
    return out.withColumn(WEIGHT, F.col(WEIGHT) * F.coalesce(F.col("history_rows"), F.lit(1))).drop("history_rows")


def ticket_per_phone(crm: DataFrame, keys: DataFrame | None = None, key_column: str = "phonenumber") -> DataFrame:
    """One ticket per non-NULL phone: the smallest non-NULL ticket, or NULL when it has none.

    The reports keep "any one" CRM row per phone; taking the smallest ticket
    makes that choice repeatable and is a plain aggregate, so a frequent phone
    is reduced map-side before the shuffle. Output: phone1, ticketid, crm_rows.
    """
    c = crm.where(F.col("phone1").isNotNull()).select("phone1", "ticketid")
    c = _restrict(c, "phone1", keys, key_column)
    return c.groupBy("phone1").agg(F.min("ticketid").alias("ticketid"), F.count(F.lit(1)).alias("crm_rows"))


def attach_ticket(
    df: DataFrame,
    crm: DataFrame,
    keys: DataFrame | None = None,
    phone: str = "phonenumber",
    name: str = "crm_ticket",
    tickets: DataFrame | None = None,
) -> DataFrame:
    """Left join the per-phone ticket; never adds rows.

    ``keys`` limits CRM to phones that can match; ``tickets`` supplies an
    already computed :func:`ticket_per_phone`.
    """
    tickets = _hashed(tickets if tickets is not None else ticket_per_phone(crm, keys, phone), keys).select(
        F.col("phone1").alias("_ticket_phone"), F.col("ticketid").alias(name)
    )
    return df.join(tickets, F.col(phone) == F.col("_ticket_phone"), "left").drop("_ticket_phone")


def list_priority(shard, shards: Sequence[int] = MERCHANT_SHARDS):
    """Position of ``shard`` in the priority order (0 wins); NULL for lists outside it."""
    order = F.create_map(*[x for pos, sh in enumerate(shards) for x in (F.lit(sh).cast("long"), F.lit(pos))])
    return F.element_at(order, shard.cast("long"))


def merchant_weights(
    merchant_history: DataFrame,
    keys: DataFrame | None = None,
    shards: Sequence[int] = MERCHANT_SHARDS,
) -> DataFrame:
    """Per account, each merchant id the ten-list match can print and how many combinations print it.

    Joining an account with every list (one row per list row, or one NULL row
    when the list has none) yields prod_i max(1, n_i) combinations, and each
    prints the first non-NULL merchant id in list order. Counting instead of
    enumerating: with z_i = NULL-id rows of list i (1 when the list has no
    row) and m_i = max(1, n_i), a value v found c times in list i is printed
    by (prod_{j<i} z_j) * c * (prod_{j>i} m_j) combinations, and NULL by
    prod_j z_j. The weights of an account sum to prod_j m_j.

    Output: accountcode, merchantid, weight, one row per (account, list,
    value) that some combination prints (a value behind a list without NULL
    rows is never printed and is left out) plus one NULL row per account
    where some combination is all NULL.
    The per-account arrays hold one entry per list, so they are bounded by
    the number of lists however hot an account is.
    """
    mh = merchant_history.where(F.col("accountcode").isNotNull() & F.col("shard").isin(list(shards))).select(
        "accountcode", "merchantid", list_priority(F.col("shard"), shards).alias("prio")
    )
    mh = _restrict(mh, "accountcode", keys, "accountcode")

    per_list = mh.groupBy("accountcode", "prio").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("merchantid").isNull()).alias("z"),
    )
    per_account = per_list.groupBy("accountcode").agg(
        F.collect_list(F.struct("prio", "n", "z")).alias("lists")
    )

    def product(arr, field):
        return F.aggregate(arr, F.lit(1).cast("long"), lambda acc, x: acc * x[field])

    lists, prio = F.col("lists"), F.col("prio")
    values = (
        mh.where(F.col("merchantid").isNotNull())
        .groupBy("accountcode", "prio", "merchantid")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    before = product(F.filter(lists, lambda x: x["prio"] < prio), "z")
    after = product(F.filter(lists, lambda x: x["prio"] > prio), "n")
    found = (
        values.join(per_account, "accountcode")
        .select("accountcode", "merchantid", (F.col("c") * before * after).alias(WEIGHT))
        .where(F.col(WEIGHT) > 0)
    )
    none_found = (
        per_account.select("accountcode", product(lists, "z").alias(WEIGHT))
        .where(F.col(WEIGHT) > 0)
        .select("accountcode", F.lit(None).cast("string").alias("merchantid"), WEIGHT)
    )
    return found.unionByName(none_found)


def merchant_fanout(merchant_history: DataFrame, shards: Sequence[int] = MERCHANT_SHARDS) -> DataFrame:
    """Per account: lead rows over the lists, lists matched, and prod_i max(1, n_i)."""
    per_list = (
        merchant_history.where(F.col("accountcode").isNotNull() & F.col("shard").isin(list(shards)))
        .select("accountcode", list_priority(F.col("shard"), shards).alias("prio"))
        .groupBy("accountcode", "prio")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_list.groupBy("accountcode").agg(
        F.sum("n").alias("merchant_rows"),
        F.count(F.lit(1)).alias("shards_matched"),
        F.aggregate(F.collect_list("n"), F.lit(1).cast("long"), lambda acc, x: acc * x).alias("fanout"),
    )


def attach_merchant_weight(
    df: DataFrame,
    merchant_history: DataFrame,
    keys: DataFrame | None = None,
    shards: Sequence[int] = MERCHANT_SHARDS,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Add ``merchantid`` and multiply ``weight`` as the ten left joins on accountcode would.

    ``keys`` (a frame with ``accountcode``) limits the lead lists to accounts
    that can match; ``weights`` supplies an already computed :func:`merchant_weights`.
    """
    w = (weights if weights is not None else merchant_weights(merchant_history, keys, shards)).select(
        F.col("accountcode").alias("_m_account"), "merchantid", F.col(WEIGHT).alias("_m_weight")
    )
    out = df.join(w, F.col("accountcode") == F.col("_m_account"), "left")
    return out.withColumn(WEIGHT, F.col(WEIGHT) * F.coalesce(F.col("_m_weight"), F.lit(1))).drop(
        "_m_account", "_m_weight"
    )


def with_unit_weight(df: DataFrame) -> DataFrame:
    """Rows that carry no weight yet count once."""
    return df if WEIGHT in df.columns else df.withColumn(WEIGHT, F.lit(1).cast("long"))


def expand_weights(df: DataFrame, weight: str = WEIGHT, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each row with ``weight`` w into w identical rows, dropping the weight.

    Copies are generated lazily in chunks of at most ``chunk``, so memory
    stays bounded however large a fan-out gets. Rows stay in the task that
    joined them: skewed join keys are split across tasks by adaptive skew
    handling before this point, and splitting single rows further would cost
    a second pass over the whole join.
    """
    w = F.col(weight)
    chunks = F.explode(F.sequence(F.lit(0).cast("long"), F.call_function("div", w - 1, F.lit(chunk))))
    chunked = df.where(w > 0).select("*", chunks.alias("_chunk"))
    size = F.least(F.lit(chunk).cast("long"), w - F.col("_chunk") * chunk)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), size))
    return chunked.select("*", copies.alias("_copy")).drop("_chunk", "_copy", weight)
