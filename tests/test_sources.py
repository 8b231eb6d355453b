import datetime as dt
import os
from tollgate.operators import shape, validate
import made_up_sales


def test_generator_does_not_depend_on_partitioning(spark):
    as_of = dt.datetime(2026, 3, 4, 12, 0, 0)
    a = made_up_sales.generate_sales(spark, 500, seed=3, as_of=as_of, batches=4, partitions=1)
    b = made_up_sales.generate_sales(spark, 500, seed=3, as_of=as_of, batches=4, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    amounts = [float(r["amount"]) for r in a.collect()]
    assert min(amounts) >= 5.0 and max(amounts) <= 1200.0
