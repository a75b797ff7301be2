"""Output layout: named text fields in header order, with always-empty placeholders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns (new name -> source column); one source may feed several names."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def placeholder_columns(df: DataFrame, names: Sequence[str], value: str | None = "") -> DataFrame:
    """Add constant text columns the recipients expect but nothing fills ('' or NULL)."""
    return df.select("*", *[F.lit(value).cast("string").alias(n) for n in names])


def manifest_layout(
    df: DataFrame,
    columns: Sequence[str],
    fields: Mapping[str, Column],
    keep: Sequence[str] = (),
    blank: str | None = "",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One final projection: ``keep`` columns, ``columns`` in header order, then ``extra``.

    Each header name takes its expression from ``fields``; names without
    one are placeholders holding ``blank``. Header names may contain spaces.
    """
    out = [F.col(c) for c in keep]
    for name in columns:
        expr = fields.get(name, F.lit(blank).cast("string"))
        out.append(expr.alias(name))
    return df.select(*out, *extra)
