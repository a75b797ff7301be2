"""The manifests' enrichment joins, applied to every call record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.joins import (
    attach_agent,
    attach_campaign,
    attach_disposition,
    attach_ticket,
    expand_weights,
    merchant_weights,
    ticket_per_phone,
)


def call_agent_names(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """uniqueid, accountcode, agentid and the agent's name (left lookup)."""
    return attach_agent(calls.select("uniqueid", "accountcode", "agentid"), agents)


def call_campaign_names(calls: DataFrame, campaigns: DataFrame) -> DataFrame:
    """uniqueid, accountcode, campid and the campaign's name (left lookup)."""
    return attach_campaign(calls.select("uniqueid", "accountcode", "campid"), campaigns)


def call_dispositions(calls: DataFrame, dispositions: DataFrame) -> DataFrame:
    """uniqueid, accountcode, dispoid and the outcome's type and name (left lookup)."""
    return attach_disposition(calls.select("uniqueid", "accountcode", "dispoid"), dispositions)


def call_history_matches(calls: DataFrame, language_history: DataFrame) -> DataFrame:
    """One row per call and matching lead-list row (phonenumber = t1), or one NULL match.

    This audit needs each matching lead row's own id and list, so it is a real
    left join; a hot phone on the call side is split by adaptive skew-join
    handling.
    """
    h = language_history.where(F.col("t1").isNotNull()).select(
        F.col("leadid"), F.col("shard"), F.col("t1")
    )
    c = calls.select("uniqueid", "phonenumber")
    return c.join(h, F.col("phonenumber") == F.col("t1"), "left").select("uniqueid", "phonenumber", "leadid", "shard", "t1")


def crm_ticket_per_phone(crm: DataFrame) -> DataFrame:
    """phone1, the ticket kept for it, and its number of CRM rows."""
    return ticket_per_phone(crm)


def call_tickets(calls: DataFrame, crm: DataFrame) -> DataFrame:
    """uniqueid, phonenumber and the phone's CRM ticket; as many rows as calls."""
    out = attach_ticket(calls.select("uniqueid", "phonenumber"), crm, name="ticketid")
    return out.select("uniqueid", "phonenumber", "ticketid")


def call_merchant_ids(calls: DataFrame, merchant_history: DataFrame) -> DataFrame:
    """uniqueid, accountcode and merchantid for every combination of the ten lists' matches."""
    w = merchant_weights(merchant_history).select(
        F.col("accountcode").alias("_m_account"), "merchantid", F.col("weight").alias("_m_weight")
    )
    c = calls.select("uniqueid", "accountcode")
    joined = c.join(w, F.col("accountcode") == F.col("_m_account"), "left")
    weighted = joined.select(
        "uniqueid", "accountcode", "merchantid", F.coalesce(F.col("_m_weight"), F.lit(1)).alias("weight")
    )
    return expand_weights(weighted)
