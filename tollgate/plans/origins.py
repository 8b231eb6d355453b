"""Where every sale in the warehouse came from.

Feed batches and landed files fill one warehouse, week by week. A register holds the run,
delivery and sender of each id that was loaded; it is current after every run, and the
next run's key check reads it instead of the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import session
from tollgate.operators import gate, shape
from tollgate.operators.contract import conflicting_batches
from tollgate.plans import landing_gate
from tollgate.schema import SALE_COLUMNS
from tollgate.sinks import tables
from tollgate.sinks.warehouse import ParquetWarehouse
from tollgate.sources import landing
from tollgate.sources.catalog import Catalog

REGISTER = "transaction_id string, run_id string, channel string, delivery string, sender string"


def landed_sales(cat: Catalog) -> DataFrame:
    """Typed rows of every landed file, bound by column name."""
    return shape.coerce(landing.csv_scan_headed(cat.files(), cat.lines()))


def sound_deliveries(cat: Catalog, landed: DataFrame | None = None) -> DataFrame:
    """Typed rows of all batches and files that pass the rules and the contract, with
    channel, delivery, sender and time of arrival. ``landed`` may hold the stored
    ``landed_sales``; they are read twice."""
    feed = cat.feed()
    first = feed.groupBy("batch_id").agg(F.min(F.struct("received_at", "row_id", "source_system")).alias("first")).select(
        F.lit("feed").alias("channel"), F.col("batch_id").alias("delivery"), F.col("first.source_system").alias("sender"),
        F.col("first.received_at").alias("arrived"))
    typed = shape.coerce(feed)
    batches = gate.candidate_rows(typed, gate.judged_metrics(typed, cat.suite, cat.contract))
    files, lines = cat.files(), cat.lines()
    # Rows of files without all sale columns are judged too, but such files never pass.
    bound = (landed_sales(cat) if landed is None else landed).join(files.select("file_name", "delivered_at"), "file_name")
    # One row per file, kept: choosing among them would else read each header anew for every condition.
    judged = session.checkpoint(landing_gate.landing_judged(files, lines, bound, cat.suite, cat.contract))
    whole = bound.join(judged.where("not schema_error and rules_ok and contract_ok"), "file_name", "left_semi")
    sent = files.select(F.lit("folder").alias("channel"), F.col("file_name").alias("delivery"), "sender",
                        F.col("delivered_at").alias("arrived"))
    return batches.select(F.col("batch_id").alias("delivery"), *SALE_COLUMNS).join(first, "delivery").unionByName(
        whole.select(F.col("file_name").alias("delivery"), *SALE_COLUMNS).join(sent, "delivery"))


def fill_warehouse(spark: SparkSession, cat: Catalog, work: str, landed: DataFrame) -> tuple[ParquetWarehouse, DataFrame]:
    """Load each week's deliveries in a run of its own; (warehouse, register) after the last.

    Deliveries conflict with the warehouse as the run finds it and with earlier ones of
    the run, batches before files that came at the same time.
    """
    warehouse = ParquetWarehouse(spark, f"{work}/warehouse", cat.contract).on_top_of(cat.warehouse())
    name = F.concat_ws("/", "channel", "delivery")
    rows = sound_deliveries(cat, landed).withColumns({"name": name, "week": F.date_format(F.date_trunc("week", "arrived"), "yyyyMMdd")})
    rows.write.partitionBy("week").parquet(f"{work}/deliveries")
    rows = spark.read.schema(rows.schema).parquet(f"{work}/deliveries")
    run_time, register = shape.capture_time(), f"{work}/register"
    for run_id, in rows.select("week").distinct().orderBy("week").collect():
        own = rows.where(F.col("week") == run_id)
        known = tables.read_runs(spark, register, schema=REGISTER, exclude_run=run_id).select("transaction_id")
        held = conflicting_batches(own, cat.warehouse().select("transaction_id").union(known), by="name", order="arrived")
        loaded = session.checkpoint(own.join(held, "name", "left_anti"))
        entry = loaded.select("transaction_id", F.lit(run_id).alias("run_id"), "channel", "delivery", "sender")
        session.run_together(
            lambda: warehouse.append(shape.conform(shape.stamp(loaded, run_time), cat.contract, include_defaults=True), run_id),
            lambda: tables.write_run(entry, register, run_id),
        )
    return warehouse, tables.read_runs(spark, register, schema=REGISTER)


def sale_origins(spark: SparkSession, root: str) -> DataFrame:
    """Every sale of the warehouse with the run, delivery and sender that brought it, none
    for those it held before, and how many other deliveries hold it."""
    cat = Catalog(spark, root)
    work = session.job_dir(spark, "sale-origins")
    # Lines are parsed once; the rules, the load and the count of deliveries read the stored rows.
    parsed = landed_sales(cat)
    parsed.write.parquet(f"{work}/landed")
    landed = spark.read.schema(parsed.schema).parquet(f"{work}/landed")
    warehouse, register = fill_warehouse(spark, cat, work, landed)
    held = cat.feed().select("transaction_id", F.lit("feed").alias("channel"), F.col("batch_id").alias("delivery")).union(
        landed.select("transaction_id", F.lit("folder"), "file_name"))
    deliveries = held.where("transaction_id is not null").distinct().groupBy("transaction_id").agg(F.count("*").alias("n"))
    sales = warehouse.keys().join(register, "transaction_id", "left").join(deliveries, "transaction_id", "left")
    others = F.coalesce("n", F.lit(0)) - F.when(F.col("delivery").isNull(), 0).otherwise(1)
    return sales.select("transaction_id", "run_id", "channel", "delivery", "sender", others.cast("bigint").alias("other_deliveries"))
