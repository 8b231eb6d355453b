"""The quality report's index, kept current by every run.

One row per run and batch that was validated: whether every rule passed, which
failed, and what became of the batch. A run writes its own part only, so the report
is never rebuilt, and a repeated run replaces what it reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import history as hist
from tollgate.rules import Suite
from tollgate.sinks import tables
from tollgate.sinks.history import IMPORTED

COLUMNS = {
    "run_id": "string", "batch_id": "string", "asset": "string", "success": "boolean", "evaluated": "int",
    "passed": "int", "failed_rules": "array<string>", "status": "string", "reason": "string", "rows_loaded": "bigint",
}


@dataclass
class ReportIndex:
    spark: SparkSession
    path: str
    log: tables.RunLog | None = None

    def _write(self, rows: DataFrame, part: str) -> None:
        tables.write_run(rows.select(*[F.col(c).cast(t).alias(c) for c, t in COLUMNS.items()]), self.path, part)

    def refresh(self, judged: DataFrame, outcomes: DataFrame, run_id: str, asset: str, suite: Suite, by: str) -> None:
        """Report a run: ``judged`` has a flag per batch and rule, ``outcomes`` what
        became of each batch."""
        failed = F.array_compact(F.array(*[F.when(~F.col(f"ok__{r}"), F.lit(r)) for r in sorted(x.rule_id for x in suite.rules)]))
        rules = judged.select(by, F.col("rules_ok").alias("success"), F.col("rules_evaluated").alias("evaluated"),
                              F.col("rules_passed").alias("passed"), failed.alias("failed_rules"))
        rows = rules.join(outcomes.select(by, "status", "reason", "rows_loaded"), by)
        self._write(rows.withColumnRenamed(by, "batch_id").withColumns({"run_id": F.lit(run_id), "asset": F.lit(asset)}), run_id)

    def import_runs(self, history: DataFrame) -> None:
        """Bring in the results of an older store; what became of their batches is not
        known."""
        nothing = {c: F.lit(None) for c in ("status", "reason", "rows_loaded")}
        self._write(hist.run_index(history).withColumns(nothing), IMPORTED)

    def read(self) -> DataFrame:
        schema = ", ".join(f"{c} {t}" for c, t in COLUMNS.items())
        return tables.read_runs(self.spark, self.path, schema=schema, log=self.log).select(*COLUMNS)
