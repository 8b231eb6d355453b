"""Diagnostic jobs over the feed, the landing zone and other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import anytable, duplicates, profile, shape
from tollgate.plans import checks
from tollgate.operators.anytable import TableCheck
from tollgate.rules import IN_SET, MIN_BETWEEN, NOT_NULL, UNIQUE
from tollgate.schema import SALE_COLUMNS
from tollgate.sources.catalog import Catalog


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-batch profile of the five sale columns."""
    return profile.column_profile(Catalog(spark, root).feed())


def parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Amount and date texts that fail to type, per batch."""
    return profile.parse_failures(Catalog(spark, root).feed())


def failure_samples(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most frequent offending values per batch and value rule."""
    cat = Catalog(spark, root)
    return profile.failure_samples(cat.feed(), cat.suite, k)


def category_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-set categories that only differ by case, spaces or Unicode form."""
    cat = Catalog(spark, root)
    rule = cat.suite.of_kind(IN_SET)[0]
    return profile.category_near_misses(cat.feed(), rule)


def late_sales(spark: SparkSession, root: str, max_lag_minutes: int = 1440) -> DataFrame:
    """Late and future-dated sales per batch."""
    typed = shape.coerce(Catalog(spark, root).feed())
    return profile.late_sales(typed, max_lag_minutes)


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cheap distinct-customer estimate per batch."""
    return profile.approx_distinct(Catalog(spark, root).feed(), "customer_id")


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles per product category."""
    typed = shape.coerce(Catalog(spark, root).feed())
    return profile.approx_quantiles(typed, "amount", "product_category")


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating another row of the same batch in all five sale values."""
    return duplicates.duplicate_rows(Catalog(spark, root).feed(), list(SALE_COLUMNS))


def global_id_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids repeated across batches."""
    return duplicates.global_id_repeats(Catalog(spark, root).feed())


def redelivered_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches repeating an earlier batch's content under a new id."""
    return duplicates.redelivered_batches(Catalog(spark, root).feed(), list(SALE_COLUMNS))


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files repeating an earlier file's content."""
    cat = Catalog(spark, root)
    return duplicates.duplicate_files(cat.files(), cat.lines())


# The rule kinds applied to the shared tables, each table as one batch.
TABLE_CHECKS = [
    TableCheck("c1", "lineitem", UNIQUE, ("l_orderkey", "l_linenumber")),
    TableCheck("c2", "documents", UNIQUE, ("text",)),
    TableCheck("c3", "events", IN_SET, ("event_type",), value_set=("click", "view", "signup", "purchase")),
    TableCheck("c4", "events", MIN_BETWEEN, ("value",), min_value=0.01),
    TableCheck("c5", "customer", MIN_BETWEEN, ("c_acctbal",), min_value=0.01),
    TableCheck("c6", "orders", NOT_NULL, ("o_orderkey",)),
    TableCheck("c7", "orders", UNIQUE, ("o_orderkey",)),
]


def table_rule_check(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness, allowed values and minimum bounds on other tables."""
    cat = Catalog(spark, root)
    tables = {t: cat.table(t) for t in {c.table for c in TABLE_CHECKS}}
    return anytable.run_checks(tables, TABLE_CHECKS)


# What duplicate_rows returns: groups of rows equal in all five sale values.
REPEATED_ROWS_PER_BATCH_SQL = """
WITH g AS (
  SELECT batch_id, transaction_id, customer_id, product_category, amount, transaction_date,
         count(*) AS c
  FROM sales_feed
  GROUP BY batch_id, transaction_id, customer_id, product_category, amount, transaction_date
  HAVING count(*) > 1
)
SELECT batch_id, count(*)::BIGINT AS groups, sum(c)::BIGINT AS duplicate_rows,
       (sum(c) - count(*))::BIGINT AS surplus_rows
FROM g GROUP BY batch_id
"""

# What global_id_repeats returns: ids held by two or more batches.
IDS_ACROSS_BATCHES_SQL = """
WITH p AS (
  SELECT transaction_id, batch_id, count(*) AS c, min(received_at) AS ra
  FROM sales_feed WHERE transaction_id IS NOT NULL GROUP BY transaction_id, batch_id
)
SELECT transaction_id, count(*)::BIGINT AS n_batches, sum(c)::BIGINT AS n_rows,
       first(batch_id ORDER BY ra, batch_id) AS first_batch,
       list_sort(list(batch_id)) AS batches
FROM p GROUP BY transaction_id HAVING count(*) >= 2
"""

# What failure_samples returns with k = 20: the most frequent repeated ids
# (r2) and out-of-set categories (r5) per batch.
TOP_OFFENDING_VALUES_SQL = """
WITH vs AS (
  SELECT value_set FROM suite_rules WHERE suite = 'sales_data_suite' AND rule_id = 'r5' LIMIT 1
), o AS (
  SELECT batch_id, 'r2' AS rule_id, transaction_id AS offending_value, count(*) AS n
  FROM sales_feed WHERE transaction_id IS NOT NULL
  GROUP BY batch_id, transaction_id HAVING count(*) > 1
  UNION ALL
  SELECT batch_id, 'r5', product_category, count(*)
  FROM sales_feed
  WHERE product_category IS NOT NULL AND NOT list_contains((SELECT value_set FROM vs), product_category)
  GROUP BY batch_id, product_category
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, rule_id ORDER BY n DESC, offending_value) AS rank_no
  FROM o
)
SELECT batch_id, rule_id, offending_value, n::BIGINT AS occurrences, rank_no::INT AS rank_no
FROM r WHERE rank_no <= 20
"""

# What table_rule_check returns for checks c1 to c7 on the shared tables.
RULE_KINDS_ON_SHARED_TABLES_SQL = """
WITH li AS (
  SELECT l_orderkey, l_linenumber, count(*) AS c FROM lineitem GROUP BY l_orderkey, l_linenumber
), dt AS (
  SELECT text, count(*) AS c FROM documents GROUP BY text
), oo AS (
  SELECT o_orderkey, count(*) AS c FROM orders GROUP BY o_orderkey
)
SELECT 'c1' AS check_id, 'lineitem' AS table_name, 'expect_column_values_to_be_unique' AS rule_kind,
       ['l_orderkey', 'l_linenumber'] AS check_columns, sum(c)::BIGINT AS element_count,
       coalesce(sum(c) FILTER (WHERE l_orderkey IS NULL OR l_linenumber IS NULL), 0)::BIGINT AS missing_count,
       coalesce(sum(c) FILTER (WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND c > 1), 0)::BIGINT AS unexpected_count,
       NULL::DOUBLE AS observed_value,
       coalesce(sum(c) FILTER (WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND c > 1), 0) = 0 AS success
FROM li
UNION ALL
SELECT 'c2', 'documents', 'expect_column_values_to_be_unique', ['text'], sum(c)::BIGINT,
       coalesce(sum(c) FILTER (WHERE text IS NULL), 0)::BIGINT,
       coalesce(sum(c) FILTER (WHERE text IS NOT NULL AND c > 1), 0)::BIGINT, NULL::DOUBLE,
       coalesce(sum(c) FILTER (WHERE text IS NOT NULL AND c > 1), 0) = 0
FROM dt
UNION ALL
SELECT 'c3', 'events', 'expect_column_values_to_be_in_set', ['event_type'], count(*)::BIGINT,
       count(*) FILTER (WHERE event_type IS NULL)::BIGINT,
       count(*) FILTER (WHERE event_type NOT IN ('click', 'view', 'signup', 'purchase'))::BIGINT, NULL::DOUBLE,
       count(*) FILTER (WHERE event_type NOT IN ('click', 'view', 'signup', 'purchase')) = 0
FROM events
UNION ALL
SELECT 'c4', 'events', 'expect_column_min_to_be_between', ['value'], count(*)::BIGINT,
       count(*) FILTER (WHERE value IS NULL)::BIGINT, NULL::BIGINT,
       min(value)::DOUBLE, coalesce(min(value) >= 0.01 AND NOT isnan(min(value)), false)
FROM events
UNION ALL
SELECT 'c5', 'customer', 'expect_column_min_to_be_between', ['c_acctbal'], count(*)::BIGINT,
       count(*) FILTER (WHERE c_acctbal IS NULL)::BIGINT, NULL::BIGINT,
       min(c_acctbal)::DOUBLE, coalesce(min(c_acctbal) >= 0.01 AND NOT isnan(min(c_acctbal)), false)
FROM customer
UNION ALL
SELECT 'c6', 'orders', 'expect_column_values_to_not_be_null', ['o_orderkey'], count(*)::BIGINT,
       count(*) FILTER (WHERE o_orderkey IS NULL)::BIGINT, count(*) FILTER (WHERE o_orderkey IS NULL)::BIGINT,
       NULL::DOUBLE, count(*) FILTER (WHERE o_orderkey IS NULL) = 0
FROM orders
UNION ALL
SELECT 'c7', 'orders', 'expect_column_values_to_be_unique', ['o_orderkey'], sum(c)::BIGINT,
       coalesce(sum(c) FILTER (WHERE o_orderkey IS NULL), 0)::BIGINT,
       coalesce(sum(c) FILTER (WHERE o_orderkey IS NOT NULL AND c > 1), 0)::BIGINT, NULL::DOUBLE,
       coalesce(sum(c) FILTER (WHERE o_orderkey IS NOT NULL AND c > 1), 0) = 0
FROM oo
"""

# What redelivered_batches returns: batches whose multiset of five sale
# values equals an earlier batch's (by arrival, then batch id).
REPEATED_BATCH_CONTENT_SQL = """
WITH c AS (
  SELECT batch_id, min(received_at) AS ra, count(*) AS n,
         list_sort(list(to_json(struct_pack(a := transaction_id, b := customer_id, c := product_category,
                                            d := amount, e := transaction_date)))) AS content
  FROM sales_feed GROUP BY batch_id
), o AS (
  SELECT batch_id, n, first_value(batch_id) OVER (PARTITION BY content ORDER BY ra, batch_id) AS original_batch
  FROM c
)
SELECT batch_id, original_batch, n::BIGINT AS n_rows FROM o WHERE batch_id <> original_batch
"""

# What duplicate_files returns: non-empty files whose ordered lines equal an
# earlier file's (by delivery time, then name).
REPEATED_FILE_CONTENT_SQL = """
WITH c AS (
  SELECT f.file_name, f.delivered_at, count(l.line) AS n,
         list(l.line ORDER BY l.line_no) AS content
  FROM delivery_files f JOIN delivery_lines l USING (file_name)
  WHERE f.byte_size > 0
  GROUP BY f.file_name, f.delivered_at
), o AS (
  SELECT file_name, n,
         first_value(file_name) OVER (PARTITION BY content ORDER BY delivered_at, file_name) AS original_file
  FROM c
)
SELECT file_name, original_file, n::BIGINT AS n_lines FROM o WHERE file_name <> original_file
"""


# What parse_failures returns.
UNTYPABLE_TEXTS_SQL = f"""
WITH t AS ({checks.TYPED_FEED_SQL}),
f AS (
  SELECT batch_id, 'amount' AS column_name, amount_text AS txt FROM t WHERE amount_text IS NOT NULL AND amount IS NULL
  UNION ALL
  SELECT batch_id, 'transaction_date', date_text FROM t WHERE date_text IS NOT NULL AND transaction_date IS NULL
)
SELECT batch_id, column_name, count(*)::BIGINT AS failures, count(DISTINCT txt)::BIGINT AS distinct_values,
       min(txt) AS sample_text
FROM f GROUP BY batch_id, column_name
"""


# What late_sales returns with the default lag of 1440 minutes.
LATE_AND_FUTURE_SALES_SQL = f"""
WITH t AS ({checks.TYPED_FEED_SQL}),
l AS (SELECT batch_id, transaction_date, epoch_us(received_at) - epoch_us(transaction_date) AS lag FROM t)
SELECT batch_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE transaction_date IS NULL)::BIGINT AS undated,
       count(*) FILTER (WHERE lag > 1440 * 60000000::BIGINT)::BIGINT AS late,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS future,
       max(lag) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY batch_id
"""
