"""Named tables of one deployment: the feed, the landing zone, the warehouse,
the rule suites, the target contract and the stored validation history."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tollgate import session
from tollgate.contract import Contract, load_contract
from tollgate.rules import Suite, load_suite
from tollgate.schema import STRICT_SUITE, SUITE
from tollgate.sources.feed import read_feed, read_table, table_path


class Catalog:
    """Tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.configure(spark)
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def feed(self) -> DataFrame:
        return read_feed(self.spark, table_path(self.root, "sales_feed"))

    def files(self) -> DataFrame:
        return self.table("delivery_files")

    def lines(self) -> DataFrame:
        return self.table("delivery_lines")

    def warehouse(self) -> DataFrame:
        return self.table("warehouse_sales")

    def history(self) -> DataFrame:
        return self.table("validation_runs")

    def rules_table(self) -> DataFrame:
        return self.table("suite_rules")

    @cached_property
    def suite(self) -> Suite:
        return load_suite(self.rules_table(), SUITE)

    @cached_property
    def strict_suite(self) -> Suite:
        return load_suite(self.rules_table(), STRICT_SUITE)

    @cached_property
    def contract(self) -> Contract:
        return load_contract(self.table("target_columns"))
