"""JDBC extract settings (no database is started by the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from callscope.sources.jdbc import declared_ddl, jdbc_options


def test_options_split_reads_and_declared_types():
    opts = jdbc_options("jdbc:example://db/calls", "cdr", "callstartdate", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), 16)
    assert opts["partitionColumn"] == "callstartdate"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("2024-01-01 00:00:00", "2024-02-01 00:00:00", "16")
    assert opts["preferTimestampNTZ"] == "true"
    assert "CALLSTARTDATE TIMESTAMP_NTZ" in opts["customSchema"].upper()
    assert not any(k.lower() in ("user", "password") for k in opts)


def test_declared_ddl_lists_every_call_column():
    ddl = declared_ddl("calls")
    assert ddl.split(", ")[0] == "uniqueid STRING" and "callduration BIGINT" in ddl


def test_partitions_must_be_positive():
    with pytest.raises(ValueError):
        jdbc_options("u", "t", "id", 0, 10, 0)
