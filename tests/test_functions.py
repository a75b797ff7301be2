"""Column functions against the renderings the reports print, and against Python's own rules."""

from __future__ import annotations

import csv
import datetime as dt
import io
import posixpath
import random

import pytest
from pyspark.sql import functions as F

from callscope.functions import (
    call_direction,
    clock,
    clock_from_text,
    csv_record,
    elapsed,
    elapsed_or_zero,
    file_name,
    full_text,
    scrub_reference,
    seconds_text,
)
from callscope.functions.text import WHITESPACE

DURATIONS = [
    (None, "00:00:00", "00:00:00", "00:00:00"),
    (0, "0:00:00", "00:00:00", "00:00:00"),
    (5, "0:00:05", "0:00:05", "00:00:05"),
    (90, "0:01:30", "0:01:30", "00:01:30"),
    (86399, "23:59:59", "23:59:59", "23:59:59"),
    (86400, "1 day, 0:00:00", "1 day, 0:00:00", "24:00:00"),
    (90061, "1 day, 1:01:01", "1 day, 1:01:01", "25:01:01"),
    (360000, "4 days, 4:00:00", "4 days, 4:00:00", "100:00:00"),
    (-1, "-1 day, 23:59:59", "-1 day, 23:59:59", "-1:59:59"),
    (-86401, "-2 days, 23:59:59", "-2 days, 23:59:59", "-25:59:59"),
]


def test_duration_formats(spark):
    df = spark.createDataFrame([(d[0],) for d in DURATIONS], "s long")
    got = df.select("s", elapsed(F.col("s")), elapsed_or_zero(F.col("s")), clock(F.col("s"))).collect()
    assert sorted(map(tuple, got), key=str) == sorted(DURATIONS, key=str)


def test_durations_match_python_on_random_seconds(spark):
    rng = random.Random(7)
    values = [rng.randint(-10**7, 10**7) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "s long")
    got = {r[0]: (r[1], r[2]) for r in df.select("s", elapsed(F.col("s")), clock(F.col("s"))).collect()}
    for v in values:
        h, rest = divmod(v, 3600)
        assert got[v] == (str(dt.timedelta(seconds=v)), f"{h:02d}:{rest // 60:02d}:{rest % 60:02d}")


def test_clock_from_text(spark):
    cases = [("12.9", "00:00:12"), ("0", "00:00:00"), ("", "00:00:00"), ("abc", "00:00:00"), ("NaN", "00:00:00"), ("inf", "00:00:00"), (None, "00:00:00"), ("-1", "-1:59:59")]
    df = spark.createDataFrame(cases, "v string, want string")
    for r in df.select(clock_from_text(F.col("v")).alias("got"), "want").collect():
        assert r.got == r.want


def test_timestamp_texts(spark):
    rows = [(dt.datetime(2024, 1, 15, 9, 5, 7, 120000),), (dt.datetime(2024, 1, 15),), (dt.datetime(2024, 1, 15, 9, 5, 7, 999999),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = df.select(seconds_text(F.col("ts")), full_text(F.col("ts"))).collect()
    assert [tuple(r) for r in got] == [
        ("2024-01-15 09:05:07", "2024-01-15 09:05:07.120000"),
        ("2024-01-15 00:00:00", "2024-01-15 00:00:00"),
        ("2024-01-15 09:05:07", "2024-01-15 09:05:07.999999"),
        (None, None),
    ]


def test_file_names_match_posix_basename(spark):
    paths = ["/a/b/c.wav", "c.wav", "/a/b/", "", "a\\b.wav", "D:\\rec\\a.wav", "/r/x,y.wav", "/r/\u00e9t\u00e9.wav", "//", "x/" * 200 + "long.wav"]
    df = spark.createDataFrame([(p,) for p in paths] + [(None,)], "p string")
    got = {r[0]: r[1] for r in df.select("p", file_name(F.col("p"))).collect()}
    for p in paths:
        assert got[p] == posixpath.basename(p)
    assert got[None] == ""


def test_call_direction(spark):
    df = spark.createDataFrame([("OUT",), ("IN",), ("out",), ("IN ",), ("MANUAL",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(call_direction(F.col("t"))).collect()]
    assert got == ["OUTBOUND", "INBOUND", "out", "IN ", "MANUAL", "", None]


TICKETS = [
    ("T-1", "T-1"),
    (None, ""),
    ("1234567890", ""),
    ("123456789", "123456789"),
    ("1700000000.42", "1700000000.42"),
    (" 1700000000.42 ", "1700000000.42"),
    ("", ""),
    (" 1234567890 ", ""),
    ("\tT-1 ", "T-1"),
    ("\u00a0TK-00000001\u00a0", "TK-00000001"),
    ("\u0967\u0968\u0969\u096a\u096b\u096c\u096d\u096e\u096f\u0966", ""),
    ("TK-00000001/5", "TK-00000001/5"),
    ("a  b", "a  b"),
    ("12345678901234567890", ""),
    ("1234567890x", "1234567890x"),
]


def test_scrub_reference(spark):
    df = spark.createDataFrame(TICKETS, "v string, want string")
    for r in df.select("v", scrub_reference(F.col("v")).alias("got"), "want").collect():
        assert r.got == r.want, r.v


def test_scrub_matches_python_rule_on_random_text(spark):
    alphabet = ["1", "7", "0", " ", "\t", "\u00a0", "\u3000", "\u0966", "\u00b2", "a", ".", "-", "\u2028", "\x1c"]
    rng = random.Random(3)
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 16))) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r[0]: r[1] for r in df.select("v", scrub_reference(F.col("v"))).collect()}
    for v in values:
        s = v.strip()
        want = "" if (s.isdigit() and len(s) >= 10) else s
        assert got[v] == want, repr(v)


def test_whitespace_set_is_pythons():
    assert len(WHITESPACE) == 29
    assert all(c.isspace() for c in WHITESPACE)


def test_csv_record_matches_python_csv(spark):
    rng = random.Random(11)
    pieces = ["a", ",", '"', " ", "\r", "\n", "#", "\u00e9", "x y", "", "''"]
    rows = [tuple("".join(rng.choice(pieces) for _ in range(rng.randint(0, 4))) for _ in range(3)) for _ in range(500)]
    rows.append((None, "", "plain"))
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(csv_record(F.col("a"), F.col("b"), F.col("c"))).collect()]
    for row, line in zip(rows, got):
        buf = io.StringIO()
        csv.writer(buf).writerow(["" if v is None else v for v in row])
        assert buf.getvalue() == line + "\r\n"


@pytest.mark.parametrize("weight", [1, 2, 4096, 4097, 10000])
def test_expand_weights_makes_exact_copies(spark, weight):
    from callscope.operators.joins import expand_weights

    df = spark.createDataFrame([("x", weight), ("y", 3)], "k string, weight long")
    got = expand_weights(df).groupBy("k").count().collect()
    assert dict((r.k, r["count"]) for r in got) == {"x": weight, "y": 3}
