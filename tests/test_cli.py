"""The command line runs a job over a tables folder."""

from __future__ import annotations

import os

from callscope.__main__ import main

from conftest import tables_dir


def test_cli_runs_a_report(spark, capsys):
    main(["daily_manifest", "--tables", tables_dir("sf0.001"), "--day", "2024-01-15", "--vendor", "ACME", "--show", "1"])
    out = capsys.readouterr().out
    assert "ticketId" in out and "ACME" in out


def test_cli_export_run(spark, scratch, capsys):
    out_root = os.path.join(scratch, "exports")
    main(["export_manifests", "--tables", tables_dir("sf0.001"), "--run-at", "2024-01-16T04:36:09", "--out", out_root])
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in lines[-3:]] == ["daily", "merchant", "disposition"]
    assert sorted(os.listdir(out_root)) == ["daily_20240116_043609", "disposition_20240115_043609", "merchant_20240116_043609"]
