import datetime as dt
import uuid

import pytest
from helpers import CONTRACT

from tollgate.sinks.warehouse import JdbcWarehouse

DDL = ("transaction_id string, customer_id string, product_category string, amount decimal(12,2), "
       "transaction_date timestamp, ingestion_timestamp timestamp")


def _rows(spark, ids):
    from decimal import Decimal

    t = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, "CUST_1", "Home", Decimal("10.00"), t, t) for i in ids], DDL)


def test_append_is_all_or_nothing(spark):
    url = f"jdbc:derby:memory:wh_{uuid.uuid4().hex[:8]};create=true"
    wh = JdbcWarehouse(spark, url, "sales", CONTRACT, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                       num_partitions=3)
    wh.create()
    wh.seed(_rows(spark, ["A", "B"]))
    wh.append(_rows(spark, [f"N{i}" for i in range(20)]), "run-1")
    assert wh.read().count() == 22
    # The run holds one id already stored: the database refuses it, and none
    # of the run's other rows may stay.
    with pytest.raises(Exception):
        wh.append(_rows(spark, [f"M{i}" for i in range(20)] + ["A"]), "run-2")
    assert wh.read().count() == 22
    assert wh.read().where("transaction_id like 'M%'").count() == 0
    # The staging table of the failed run is gone, so the run can be retried.
    wh.append(_rows(spark, [f"M{i}" for i in range(20)]), "run-2")
    assert wh.read().count() == 42


def test_repeated_run_replaces_its_rows_and_reads_are_parallel(spark):
    url = f"jdbc:derby:memory:wh_{uuid.uuid4().hex[:8]};create=true"
    wh = JdbcWarehouse(spark, url, "sales", CONTRACT, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, num_partitions=4)
    wh.create()
    assert wh.read().count() == 0 and wh.keys().count() == 0
    wh.seed(_rows(spark, ["A", "it's"]))
    wh.append(_rows(spark, [f"N{i:03}" for i in range(50)]), "o'clock")
    wh.append(_rows(spark, [f"N{i:03}" for i in range(10, 60)]), "o'clock")
    assert sorted(r[0] for r in wh.keys().collect()) == ["A", *[f"N{i:03}" for i in range(10, 60)], "it's"]
    assert sorted(r[0] for r in wh.keys(exclude_run="o'clock").collect()) == ["A", "it's"]
    assert wh.read().rdd.getNumPartitions() == 4
