"""Every job with a reference SQL statement returns exactly that statement's rows.

The statements express each job the way the database reports wrote it
(plain joins, unions and groupings over the raw tables); the jobs compute
the same answer with pre-aggregated weights, semi-join pruning and
sketch-free aggregates.
"""

from __future__ import annotations

import pytest

from callscope import jobs
from callscope.plans import sql_statement, sql_statement_names

from conftest import assert_same_bag, duck_over, tables_dir

ORDERED = {"calls_by_start", "disposition_manifest"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_statement_names())
def test_job_matches_sql_statement(spark, name, scale, scratch):
    folder = tables_dir(scale)
    fn = getattr(jobs, name)
    kwargs = {}
    if "out_root" in fn.__code__.co_varnames:
        kwargs["out_root"] = scratch + "/out"
    df = fn(spark, folder, **kwargs)
    got = df.collect()
    con = duck_over(folder)
    want = con.execute(sql_statement(name)).fetchall()
    assert_same_bag(got, want, name)
    cols = [d[0] for d in con.execute(sql_statement(name)).description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    if name in ORDERED:
        start = [r for r in df.columns if r in ("callstartdate", "CREATED")][0]
        keys = [r[start] for r in got]
        assert keys == sorted(keys, key=lambda v: (v is None, v))
