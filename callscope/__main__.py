"""Command line: run one job and write or show its result.

    python -m callscope daily_manifest_csv --tables /data/callcentre --day 2024-01-15 --vendor ACME --out /exports
    python -m callscope manifest_row_counts --tables /data/callcentre --show 50
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging

from callscope import jobs
from callscope.session import build_session


def main(argv=None) -> None:
    names = sorted(n for n, f in vars(jobs).items() if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)
    p = argparse.ArgumentParser(prog="callscope")
    p.add_argument("job", choices=names)
    p.add_argument("--tables", required=True, help="folder or URI holding <table>.parquet")
    p.add_argument("--day", help="report day, yyyy-MM-dd")
    p.add_argument("--vendor")
    p.add_argument("--out", help="output root for exports and tables")
    p.add_argument("--master", default=None)
    p.add_argument("--run-at", help="run instant for export_manifests, yyyy-MM-ddTHH:mm:ss")
    p.add_argument("--show", type=int, default=20)
    a = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = build_session(a.master)
    fn = getattr(jobs, a.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if a.day and "day" in params:
        kwargs["day"] = a.day
    elif a.day and "days" in params:
        kwargs["days"] = [a.day]
    if a.vendor and "vendor" in params:
        kwargs["vendor"] = a.vendor
    if a.out:
        for key in ("out_root", "table", "out_table"):
            if key in params:
                kwargs[key] = a.out
                break
    if a.job == "export_manifests":
        if not a.run_at:
            p.error("export_manifests needs --run-at")
        for report, day, folder, rows in fn(spark, a.tables, dt.datetime.fromisoformat(a.run_at), **kwargs):
            print(f"{report}\t{day}\t{rows}\t{folder}")
        return
    df = fn(spark, a.tables, **kwargs)
    df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
