"""The rule kinds applied to any table as one batch.

The suite evaluator checks single columns of sale batches; this module checks
whole tables, with uniqueness over one or several columns. Each check is one
aggregation over the table (uniqueness is two levels, pre-aggregated map-side).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.rules import IN_SET, MIN_BETWEEN, NOT_NULL, UNIQUE


@dataclass(frozen=True)
class TableCheck:
    check_id: str
    table: str
    kind: str
    columns: tuple[str, ...]
    value_set: tuple[str, ...] | None = None
    min_value: float | None = None
    max_value: float | None = None


def _any_null(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def run_check(df: DataFrame, chk: TableCheck) -> DataFrame:
    """One result row: element and missing counts, unexpected count or the
    observed minimum, and success."""
    cols = list(chk.columns)
    any_null = _any_null(cols)
    head = [
        F.lit(chk.check_id).alias("check_id"),
        F.lit(chk.table).alias("table_name"),
        F.lit(chk.kind).alias("rule_kind"),
        F.array(*[F.lit(c) for c in cols]).alias("check_columns"),
    ]
    if chk.kind == UNIQUE:
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
        dup = F.when(~any_null & (F.col("_c") > 1), F.col("_c"))
        agg = groups.agg(
            F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("element_count"),
            F.coalesce(F.sum(F.when(any_null, F.col("_c"))), F.lit(0)).cast("bigint").alias("missing_count"),
            F.coalesce(F.sum(dup), F.lit(0)).cast("bigint").alias("unexpected_count"),
        )
        return agg.select(*head, "element_count", "missing_count", "unexpected_count",
                          F.lit(None).cast("double").alias("observed_value"),
                          (F.col("unexpected_count") == 0).alias("success"))
    c = F.col(cols[0])
    base = [
        F.count(F.lit(1)).cast("bigint").alias("element_count"),
        F.count_if(any_null).cast("bigint").alias("missing_count"),
    ]
    if chk.kind == NOT_NULL:
        agg = df.agg(*base)
        return agg.select(*head, "element_count", "missing_count",
                          F.col("missing_count").alias("unexpected_count"),
                          F.lit(None).cast("double").alias("observed_value"),
                          (F.col("missing_count") == 0).alias("success"))
    if chk.kind == IN_SET:
        agg = df.agg(*base, F.count_if(c.isNotNull() & ~c.isin(list(chk.value_set))).cast("bigint").alias("u"))
        return agg.select(*head, "element_count", "missing_count", F.col("u").alias("unexpected_count"),
                          F.lit(None).cast("double").alias("observed_value"),
                          (F.col("u") == 0).alias("success"))
    if chk.kind == MIN_BETWEEN:
        agg = df.agg(*base, F.min(c.cast("double")).alias("m"))
        ok = F.col("m").isNotNull() & ~F.isnan("m")
        if chk.min_value is not None:
            ok = ok & (F.col("m") >= chk.min_value)
        if chk.max_value is not None:
            ok = ok & (F.col("m") <= chk.max_value)
        return agg.select(*head, "element_count", "missing_count",
                          F.lit(None).cast("bigint").alias("unexpected_count"),
                          F.col("m").alias("observed_value"), F.coalesce(ok, F.lit(False)).alias("success"))
    raise ValueError(chk.kind)


def run_checks(tables: dict[str, DataFrame], checks: list[TableCheck]) -> DataFrame:
    out = None
    for chk in checks:
        r = run_check(tables[chk.table], chk)
        out = r if out is None else out.unionByName(r)
    return out
