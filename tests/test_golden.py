"""The three manifests and their CSV files on the hand-derived seven-call input."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io

import pytest

from callscope import jobs
from callscope.plans import manifests

from golden import DAILY_CSV, DISPOSITION_CSV, MERCHANT_CSV, golden_tables, write_golden

DAY = dt.date(2024, 1, 15)


def parse(text):
    rows = list(csv.reader(io.StringIO(text)))
    return rows[0], rows[1:]


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def test_daily_manifest(tables):
    df = manifests.daily_manifest(tables, DAY)
    header, rows = parse(DAILY_CSV)
    assert df.columns == header
    assert sorted(map(list, df.collect())) == sorted(rows)


def test_merchant_manifest(tables):
    df = manifests.merchant_manifest(tables, DAY)
    header, rows = parse(MERCHANT_CSV)
    assert df.columns == header
    assert sorted(map(list, df.collect())) == sorted(rows)


def test_disposition_manifest_in_call_order(tables):
    df = manifests.disposition_manifest(tables, DAY)
    header, rows = parse(DISPOSITION_CSV)
    assert df.columns == header
    assert list(map(list, df.collect())) == rows


def test_empty_day_gives_no_rows(tables):
    assert manifests.daily_manifest(tables, dt.date(2023, 1, 1)).count() == 0


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def _file_bytes(folder):
    parts = sorted(glob.glob(f"{folder}/part-*"))
    assert len(parts) == 1
    with open(parts[0], "rb") as f:
        return f.read()


def test_daily_csv_bytes(spark, golden_dir, tmp_path):
    run_at = dt.datetime(2024, 1, 15, 18, 30, 5)
    records = jobs.daily_manifest_csv(spark, golden_dir, DAY, out_root=str(tmp_path), prefix="daily", run_at=run_at)
    folder = tmp_path / "daily_20240115_183005"
    data = _file_bytes(folder).decode("utf-8")
    lines = data.split("\r\n")
    assert lines[-1] == "" and "\n" not in data.replace("\r\n", "")
    expected = DAILY_CSV.splitlines()
    assert lines[0] == expected[0]
    assert sorted(lines[1:-1]) == sorted(expected[1:])
    collected = [r.record for r in records.collect()]
    assert collected[0] == expected[0] and sorted(collected) == sorted(expected)


def test_merchant_csv_bytes(spark, golden_dir, tmp_path):
    run_at = dt.datetime(2024, 1, 15, 7, 0, 0)
    jobs.merchant_manifest_csv(spark, golden_dir, DAY, out_root=str(tmp_path), prefix="m", run_at=run_at)
    lines = _file_bytes(tmp_path / "m_20240115_070000").decode("utf-8").split("\r\n")
    expected = MERCHANT_CSV.splitlines()
    assert lines[0] == expected[0] and sorted(lines[1:-1]) == sorted(expected[1:])


def test_disposition_csv_bytes_and_line_numbers(spark, golden_dir, tmp_path):
    run_at = dt.datetime(2024, 1, 16, 4, 36, 9)
    records = jobs.disposition_manifest_csv(spark, golden_dir, DAY, out_root=str(tmp_path), prefix="disp", run_at=run_at)
    data = _file_bytes(tmp_path / "disp_20240115_043609")
    assert data == DISPOSITION_CSV.replace("\n", "\r\n").encode("utf-8")
    numbered = sorted((r.line_no, r.record) for r in records.collect())
    assert numbered == list(enumerate(DISPOSITION_CSV.splitlines()))


def test_csv_run_never_overwrites(spark, golden_dir, tmp_path):
    run_at = dt.datetime(2024, 1, 15, 8, 0, 0)
    jobs.daily_manifest_csv(spark, golden_dir, DAY, out_root=str(tmp_path), run_at=run_at)
    with pytest.raises(Exception):
        jobs.daily_manifest_csv(spark, golden_dir, DAY, out_root=str(tmp_path), run_at=run_at)


def test_empty_day_writes_header_only(spark, golden_dir, tmp_path):
    run_at = dt.datetime(2023, 2, 1, 8, 0, 0)
    jobs.daily_manifest_csv(spark, golden_dir, dt.date(2023, 1, 31), out_root=str(tmp_path), prefix="e", run_at=run_at)
    data = _file_bytes(tmp_path / "e_20230201_080000")
    assert data == (DAILY_CSV.splitlines()[0] + "\r\n").encode("utf-8")


def test_scheduled_export_run(spark, golden_dir, tmp_path):
    run_at = dt.datetime(2024, 1, 16, 4, 36, 9)
    done = jobs.export_manifests(spark, golden_dir, run_at, out_root=str(tmp_path))
    assert [(r, str(d), n) for r, d, _, n in done] == [("daily", "2024-01-16", 0), ("merchant", "2024-01-16", 0), ("disposition", "2024-01-15", 4)]
    assert _file_bytes(tmp_path / "disposition_20240115_043609") == DISPOSITION_CSV.replace("\n", "\r\n").encode("utf-8")
    assert _file_bytes(tmp_path / "daily_20240116_043609") == (DAILY_CSV.splitlines()[0] + "\r\n").encode("utf-8")


def test_empty_day_ordered_export_writes_header_only(spark, golden_dir, tmp_path):
    run_at = dt.datetime(2023, 2, 1, 8, 0, 0)
    records = jobs.disposition_manifest_csv(spark, golden_dir, dt.date(2023, 1, 31), out_root=str(tmp_path), prefix="d", run_at=run_at)
    assert _file_bytes(tmp_path / "d_20230131_080000") == (DISPOSITION_CSV.splitlines()[0] + "\r\n").encode("utf-8")
    assert [(r.line_no, r.record) for r in records.collect()] == [(0, DISPOSITION_CSV.splitlines()[0])]
