"""Suite evaluation: every rule on every batch in one job.

The whole suite becomes one two-level aggregation. Level one groups by the
batch and the uniqueness column, computing every other metric partially (row
and null counts, out-of-set counts, minima); level two groups by the batch and
combines them. All metrics are algebraic, so Spark aggregates map-side before
each shuffle and a hot key (one id or one batch holding a third of the rows)
never reaches a single task whole. This is one scan and two shuffles whatever
the number of rules, instead of one pass per rule or one job per batch.

The result is a wide row per batch; :func:`rule_results` and :func:`verdicts`
derive the long per-rule results and the per-batch verdict from it without
another shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.rules import IN_SET, MIN_BETWEEN, NOT_NULL, UNIQUE, Rule, Suite


@dataclass(frozen=True)
class Metric:
    """An extra per-batch metric: a row-level expression aggregated in level
    one and combined in level two with ``combine`` (sum, min or max)."""

    name: str
    expr: Column
    combine: str = "sum"


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _null_name(column: str) -> str:
    return f"_nulls__{column}"


def _rule_cols(rule: Rule) -> dict[str, str]:
    rid = rule.rule_id
    return {
        "unexpected": f"_unexp__{rid}",
        "observed": f"_obs__{rid}",
        "dupvals": f"_dupvals__{rid}",
    }


def unexpected_name(rule: Rule, what: str = "unexpected") -> str:
    """The column of :func:`batch_metrics` that counts a rule's unexpected rows, or
    holds the ``observed`` value."""
    return _rule_cols(rule)[what]


def _row_metrics(suite: Suite, extra: list[Metric]) -> list[tuple[str, Column, str]]:
    """Level-one aggregates (name, expression, combine) other than uniqueness."""
    out: list[tuple[str, Column, str]] = [("_n", F.count(F.lit(1)), "sum")]
    seen_null: set[str] = set()
    for r in suite.rules:
        if r.column not in seen_null:
            seen_null.add(r.column)
            out.append((_null_name(r.column), _count_if(F.col(r.column).isNull()), "sum"))
    for r in suite.rules:
        names = _rule_cols(r)
        if r.kind == IN_SET:
            c = F.col(r.column)
            out.append(
                (names["unexpected"], _count_if(c.isNotNull() & ~c.isin(list(r.value_set))), "sum")
            )
        elif r.kind == MIN_BETWEEN:
            out.append((names["observed"], F.min(F.col(r.column).cast("double")), "min"))
    for m in extra:
        agg = {"sum": F.sum, "min": F.min, "max": F.max}[m.combine]
        l1 = _count_if(m.expr) if m.combine == "sum" else agg(m.expr)
        out.append((m.name, l1, m.combine))
    return out


def _combine(name: str, how: str) -> Column:
    c = F.col(name)
    if how == "sum":
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
    if how == "min":
        return F.min(c).alias(name)
    return F.max(c).alias(name)


def _unique_level2(column: str, rules: list[Rule]) -> list[Column]:
    """Level-two aggregates of uniqueness over level-one groups (by, column)
    carrying their row count ``_n``."""
    repeated = F.col(column).isNotNull() & (F.col("_n") > 1)
    out = []
    for r in rules:
        names = _rule_cols(r)
        out.append(
            F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("bigint").alias(names["unexpected"])
        )
        out.append(F.count_if(repeated).cast("bigint").alias(names["dupvals"]))
    return out


def batch_metrics(df: DataFrame, suite: Suite, by: str | list[str] = "batch_id",
                  extra: list[Metric] | None = None) -> DataFrame:
    """One wide row per batch with every metric the suite needs.

    ``df`` holds typed rows; ``by`` names the batch key. ``extra`` metrics
    (contract checks, arrival times) ride along in the same aggregation.
    """
    by = [by] if isinstance(by, str) else list(by)
    extra = extra or []
    metrics = _row_metrics(suite, extra)
    uniq = suite.of_kind(UNIQUE)
    ucols = list(dict.fromkeys(r.column for r in uniq))

    if not ucols:
        return df.groupBy(*by).agg(*[e.alias(n) for n, e, _ in metrics])

    # Fuse everything into the groups of the first uniqueness column.
    first = ucols[0]
    lvl1 = df.groupBy(*by, first).agg(*[e.alias(n) for n, e, _ in metrics])
    first_rules = [r for r in uniq if r.column == first]
    wide = lvl1.groupBy(*by).agg(
        *[_combine(n, how) for n, _, how in metrics],
        *_unique_level2(first, first_rules),
    )
    # Further uniqueness columns each need their own grouping; join by batch.
    for col in ucols[1:]:
        rules = [r for r in uniq if r.column == col]
        more = (
            df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*by).agg(*_unique_level2(col, rules))
        )
        wide = wide.join(more, by, "left")
    return wide


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))


def rule_columns(rule: Rule) -> dict[str, Column]:
    """Per-rule result expressions over a wide metrics row."""
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    missing = F.coalesce(F.col(_null_name(rule.column)), F.lit(0)).cast("bigint")
    names = _rule_cols(rule)
    null_double = F.lit(None).cast("double")
    if rule.kind == NOT_NULL:
        unexpected = missing
        pct = _pct(unexpected, n)
        observed = null_double
        success = unexpected == 0
    elif rule.kind in (UNIQUE, IN_SET):
        unexpected = F.coalesce(F.col(names["unexpected"]), F.lit(0)).cast("bigint")
        pct = _pct(unexpected, n - missing)
        observed = null_double
        success = unexpected == 0
    elif rule.kind == MIN_BETWEEN:
        unexpected = F.lit(None).cast("bigint")
        pct = null_double
        observed = F.col(names["observed"]).cast("double")
        ok = observed.isNotNull() & ~F.isnan(observed)
        if rule.min_value is not None:
            ok = ok & (observed >= F.lit(float(rule.min_value)))
        if rule.max_value is not None:
            ok = ok & (observed <= F.lit(float(rule.max_value)))
        success = F.coalesce(ok, F.lit(False))
    else:
        raise ValueError(rule.kind)
    return {
        "element_count": n,
        "missing_count": missing,
        "unexpected_count": unexpected,
        "unexpected_percent": pct,
        "observed_value": observed,
        "success": success,
    }


def with_rule_success(wide: DataFrame, suite: Suite) -> DataFrame:
    """Add ``ok__<rule_id>`` flags and the verdict columns to a wide row."""
    flags = {f"ok__{r.rule_id}": rule_columns(r)["success"] for r in suite.rules}
    wide = wide.withColumns(flags)
    passed = sum((F.col(f).cast("int") for f in flags), F.lit(0))
    return wide.withColumns(
        {
            "row_count": F.coalesce(F.col("_n"), F.lit(0)).cast("bigint"),
            "rules_evaluated": F.lit(len(suite.rules)).cast("int"),
            "rules_passed": passed.cast("int"),
        }
    ).withColumn("rules_ok", F.col("rules_passed") == F.col("rules_evaluated"))


RESULT_FIELDS = (
    "rule_id", "rule_kind", "column_name", "element_count", "missing_count",
    "unexpected_count", "unexpected_percent", "observed_value", "success",
)


def rule_results(wide: DataFrame, suite: Suite, by: str | list[str] = "batch_id",
                 keep: list[str] | None = None) -> DataFrame:
    """Long results: one row per batch and rule, from a wide metrics row."""
    by = [by] if isinstance(by, str) else list(by)
    keep = keep or []
    structs = []
    for r in suite.rules:
        cols = rule_columns(r)
        structs.append(
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.kind).alias("rule_kind"),
                F.lit(r.column).alias("column_name"),
                *[cols[k].alias(k) for k in RESULT_FIELDS[3:]],
            )
        )
    return wide.select(*by, *keep, F.inline(F.array(*structs)))


def verdicts(wide: DataFrame, suite: Suite, by: str | list[str] = "batch_id") -> DataFrame:
    """One pass or fail per batch: it passes only if every rule passes."""
    by = [by] if isinstance(by, str) else list(by)
    w = with_rule_success(wide, suite)
    return w.select(
        *by,
        "row_count",
        "rules_evaluated",
        "rules_passed",
        F.try_divide(F.col("rules_passed") * 100.0, F.col("rules_evaluated")).alias("success_percent"),
        F.col("rules_ok").alias("success"),
    )


def validate(df: DataFrame, suite: Suite, by: str | list[str] = "batch_id") -> DataFrame:
    """Evaluate a suite on every batch of typed rows: one row per batch and rule."""
    return rule_results(batch_metrics(df, suite, by), suite, by)


def with_failed_rules(df: DataFrame, suite: Suite, by: str = "batch_id") -> DataFrame:
    """Every row with the ids of the row-level rules it breaks, ascending.

    Uniqueness needs the group count: repeated (batch, value) pairs are found by
    an aggregation and joined back, so no group is ever gathered in one task.
    A minimum rule is broken by a row below the lower bound or above the upper
    bound; NaN breaks none.
    """
    flags = []
    joined = df
    for r in suite.rules:
        if r.kind == UNIQUE:
            rep = (
                df.where(F.col(r.column).isNotNull())
                .groupBy(by, r.column).count().where("count > 1")
                .select(by, r.column, F.lit(True).alias(f"_rep__{r.rule_id}"))
            )
            joined = joined.join(rep, [by, r.column], "left")
    for r in suite.rules:
        c = F.col(r.column)
        if r.kind == NOT_NULL:
            cond = c.isNull()
        elif r.kind == UNIQUE:
            cond = F.col(f"_rep__{r.rule_id}").isNotNull()
        elif r.kind == IN_SET:
            cond = c.isNotNull() & ~c.isin(list(r.value_set))
        else:
            v = c.cast("double")
            parts = []
            if r.min_value is not None:
                parts.append(v < F.lit(float(r.min_value)))
            if r.max_value is not None:
                parts.append(v > F.lit(float(r.max_value)))
            cond = F.lit(False)
            for p in parts:
                cond = cond | p
            cond = v.isNotNull() & ~F.isnan(v) & cond
        flags.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(r.rule_id)))
    failed = F.array_sort(F.array_distinct(F.filter(F.array(*flags), lambda x: x.isNotNull())))
    return joined.select(*df.columns, failed.alias("failed_rules"))


def row_violations(df: DataFrame, suite: Suite, by: str = "batch_id",
                   row_key: str = "row_id") -> DataFrame:
    """Rows breaking at least one row-level rule, with the broken rule ids."""
    rest = [c for c in df.columns if c not in (row_key, by)]
    return with_failed_rules(df, suite, by).select(row_key, by, "failed_rules", *rest).where(F.size("failed_rules") > 0)
