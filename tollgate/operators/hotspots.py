"""Where failures pile up: segments of rows that break a rule more often than all rows do."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.rules import Suite


def failure_hotspots(rows: DataFrame, suite: Suite, attributes: dict[str, Column], k: int = 20) -> DataFrame:
    """Per rule the ``k`` segments with the most violations beyond their share.

    ``rows`` has failed_rules, the rules that each row breaks. A segment is all rows with
    one value of an attribute, or of two; null is a value. Its excess is its violations
    less its rows times the share of all rows that break the rule. A rule's own column
    forms no segments for it. Rows are counted once per combination of all attributes
    before they are dealt to segments.
    """
    names = sorted(attributes)
    breaks = {r.rule_id: F.array_contains("failed_rules", r.rule_id) for r in suite.rules}
    counts = rows.select("failed_rules", *[attributes[n].cast("string").alias(n) for n in names]).groupBy(*names).agg(
        F.count("*").alias("n_rows"), *[F.count_if(b).alias(f"by_{r}") for r, b in breaks.items()]
    )
    none = F.lit(None).cast("string")

    def segment(a: str, b: str | None) -> Column:
        return F.struct(F.lit(a).alias("attribute_1"), F.col(a).alias("value_1"),
                        (F.lit(b) if b else none).alias("attribute_2"), (F.col(b) if b else none).alias("value_2"))

    segments = [segment(a, None) for a in names] + [segment(a, b) for a, b in itertools.combinations(names, 2)]
    sums = lambda: [F.sum(c).alias(c) for c in ("n_rows", *[f"by_{r}" for r in breaks])]
    key = ["attribute_1", "value_1", "attribute_2", "value_2"]
    dealt = counts.select("*", F.explode(F.array(*segments)).alias("s")).select("s.*", "n_rows", *[f"by_{r}" for r in breaks])
    total = counts.agg(*[s.alias(f"all_{c}") for s, c in zip(sums(), ("n_rows", *[f"by_{r}" for r in breaks]))])
    own = {r.rule_id: r.column for r in suite.rules}
    per_rule = F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule_id"), F.lit(own[r]).alias("own"), F.col(f"by_{r}").alias("violations"), F.col(f"all_by_{r}").alias("all_violations"))
        for r in breaks
    ]))
    # The totals are one row.
    found = dealt.groupBy(*key).agg(*sums()).join(total).select(*key, "n_rows", "all_n_rows", per_rule)
    # Whole numbers, so that segments are compared exactly.
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")
    found = found.withColumn("beyond", exact("violations", "all_n_rows") - exact("n_rows", "all_violations"))
    found = found.where((F.col("beyond") > 0) & (F.col("attribute_1") != F.col("own")) & ~F.coalesce(F.col("attribute_2") == F.col("own"), F.lit(False)))
    place = F.row_number().over(Window.partitionBy("rule_id").orderBy(F.desc("beyond"), *[F.asc_nulls_first(c) for c in key]))
    return found.withColumn("rank_no", place).where(F.col("rank_no") <= k).select(
        "rule_id", "rank_no", *key, "n_rows", "violations", (F.col("beyond").cast("double") / F.col("all_n_rows")).alias("excess")
    )
