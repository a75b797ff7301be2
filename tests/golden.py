"""A seven-call input with hand-derived manifests.

All rows are made up for the tests: the ids, phone numbers, names and paths
are invented and chosen to hit one rule each (bounds of the day, quoting,
long numeric ids, missing lookups, repeated lead matches, merchant priority).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from callscope.sources.tables import CallTables, declared_schema

D = dt.datetime(2024, 1, 15)


def at(h, m=0, s=0, us=0, day=D):
    return day.replace(hour=h, minute=m, second=s, microsecond=us)


CALLS = [
    ("1700000000.1", "A1", "IN", 65, "5550001", at(0), 1, 1, 1, "0800"),
    ("1700000002", "A2", "OUT", 0, "5550002", at(9, 5, 7, 120000), 9, 9, 9, None),
    ("u3", "A3", "OUT", 90061, "5550003", at(10), 1, 1, 1, "0800"),
    ("u4", "A4", "MANUAL", None, None, at(11), 1, 1, 1, "0800"),
    ("u5", "A5", None, 5, "5550005", at(12), 1, 1, 1, "0800"),
    ("u6", "A6", "OUT", 10, "5550006", at(23, 59, 50), 1, 1, 1, "0800"),
    ("u7", "A7", "OUT", 30, "5550007", at(13), 1, 1, 1, "0800"),
]
RECORDINGS = [
    ("A1", "/r/a1.wav", at(0, 1, 5)),
    ("A2", "a2.wav", at(9, 5, 8)),
    ("A3", "/r/x,y.wav", at(10)),
    ("A4", "/r/", at(11)),
    ("A5", "/r/a5.wav", at(12, 0, 5)),
    ("A6", "/r/a6.wav", dt.datetime(2024, 1, 16)),
]
AGENTS = [(1, "Agent One")]
CAMPAIGNS = [(1, "Support")]
DISPOSITIONS = [(1, "AGENT", "Resolved")]
CRM = [("5550001", "T-2", None, None), ("5550001", "T-1", None, None), ("5550003", "9000000003", None, None), (None, "T-9", None, None)]
LANGUAGE = [(1, 0, "5550001", None), (2, 3, "5550001", None)]
MERCHANT = [(1, 0, "A2", None, None), (2, 0, "A2", "M1", None), (3, 4, "A2", "M5", None), (4, 1, "A3", "", None), (5, 2, "A3", "M3", None)]

DAILY_CSV = """ticketId,ftpPath,fileName,key1,vendor,callType,callDuration,ANI,CREATED,agentID,T1,fileSize,DNIS,campaign,midnumber
1700000000.1,20240115,a1.wav,A1,VENDOR,INBOUND,0:01:05,5550001,2024-01-15 00:00:00,Agent One,5550001,,0800,Support,
1700000000.1,20240115,a1.wav,A1,VENDOR,INBOUND,0:01:05,5550001,2024-01-15 00:00:00,Agent One,5550001,,0800,Support,
1700000002,20240115,a2.wav,A2,VENDOR,OUTBOUND,0:00:00,5550002,2024-01-15 09:05:07.120000,,,,,,
u3,20240115,"x,y.wav",A3,VENDOR,OUTBOUND,"1 day, 1:01:01",5550003,2024-01-15 10:00:00,Agent One,,,0800,Support,
"""
MERCHANT_CSV = """ticketId,phonenumber,ftpPath,fileName,key1,vendor,callType,callDuration,ANI,CREATED,agentID,fileSize,T1,merchantid
1700000002,5550002,20240115,a2.wav,A2,VENDOR,OUTBOUND,00:00:00,5550002,2024-01-15 09:05:07,,,,M1
1700000002,5550002,20240115,a2.wav,A2,VENDOR,OUTBOUND,00:00:00,5550002,2024-01-15 09:05:07,,,,M5
u3,5550003,20240115,"x,y.wav",A3,VENDOR,OUTBOUND,"1 day, 1:01:01",5550003,2024-01-15 10:00:00,Agent One,,,
u4,,20240115,,A4,VENDOR,MANUAL,00:00:00,,2024-01-15 11:00:00,Agent One,,,
"""
DISPOSITION_CSV = """ticketId,ftpPath,fileName,key1,vendor,callType,callDuration,ANI,CREATED,agentID,T1,fileSize,DNIS,campaign,midnumber,Disposition Type,Disposition Name
T-1,20240115,a1.wav,A1,VENDOR,INBOUND,00:01:05,5550001,2024-01-15 00:00:00,Agent One,5550001,,0800,Support,,AGENT,Resolved
T-1,20240115,a1.wav,A1,VENDOR,INBOUND,00:01:05,5550001,2024-01-15 00:00:00,Agent One,5550001,,0800,Support,,AGENT,Resolved
,20240115,a2.wav,A2,VENDOR,OUTBOUND,00:00:00,5550002,2024-01-15 09:05:07,,,,,,,,
,20240115,"x,y.wav",A3,VENDOR,OUTBOUND,25:01:01,5550003,2024-01-15 10:00:00,Agent One,,,0800,Support,,AGENT,Resolved
"""


def golden_tables(spark: SparkSession) -> CallTables:
    def frame(name, rows):
        return spark.createDataFrame(rows, declared_schema(name))

    return CallTables(
        calls=frame("calls", CALLS),
        recordings=frame("recordings", RECORDINGS),
        agents=frame("agents", AGENTS),
        campaigns=frame("campaigns", CAMPAIGNS),
        dispositions=frame("dispositions", DISPOSITIONS),
        crm=frame("crm", CRM),
        language_history=frame("language_history", LANGUAGE),
        merchant_history=frame("merchant_history", MERCHANT),
    )


def write_golden(spark: SparkSession, folder: str) -> str:
    t = golden_tables(spark)
    for name in ("calls", "recordings", "agents", "campaigns", "dispositions", "crm", "language_history", "merchant_history"):
        getattr(t, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
