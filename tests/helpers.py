import datetime as dt

from tollgate.contract import Contract, TargetColumn
from tollgate.rules import Suite, in_set, min_between, not_null, unique

SUITE = Suite(
    "sales_data_suite",
    (
        not_null("r1", "transaction_id"),
        unique("r2", "transaction_id"),
        not_null("r3", "customer_id"),
        not_null("r4", "product_category"),
        in_set("r5", "product_category", ["Electronics", "Apparel", "Home", "Books", "Beauty"]),
        not_null("r6", "amount"),
        min_between("r7", "amount", low=0.01),
        not_null("r8", "transaction_date"),
    ),
)

CONTRACT = Contract((
    TargetColumn("transaction_id", 1, "varchar", max_length=100, nullable=False, is_key=True),
    TargetColumn("customer_id", 2, "varchar", max_length=100, nullable=False),
    TargetColumn("product_category", 3, "varchar", max_length=50, nullable=False),
    TargetColumn("amount", 4, "numeric", precision=12, scale=2, nullable=False),
    TargetColumn("transaction_date", 5, "timestamp", nullable=False),
    TargetColumn("ingestion_timestamp", 6, "timestamp", nullable=True, has_default=True),
))

FEED_DDL = (
    "row_id bigint, batch_id string, source_system string, received_at timestamp, "
    "transaction_id string, customer_id string, product_category string, amount string, "
    "transaction_date string"
)

T0 = dt.datetime(2026, 3, 4, 10, 0, 0)


def clean_rows(batch, n, start=0, at=T0):
    return [
        (start + i, batch, "shop", at, f"T{batch}-{i}", f"CUST_{1000 + i}", "Home", "12.50",
         "2026-03-04 09:00:00")
        for i in range(n)
    ]


def with_row(rows, idx, **changes):
    cols = ["row_id", "batch_id", "source_system", "received_at", "transaction_id",
            "customer_id", "product_category", "amount", "transaction_date"]
    r = dict(zip(cols, rows[idx]))
    r.update(changes)
    rows = list(rows)
    rows[idx] = tuple(r[c] for c in cols)
    return rows
