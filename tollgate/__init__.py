"""tollgate: a Spark-native quality gate for batch deliveries of sales data.

Deliveries arrive as rows of a feed table or as CSV files in a landing folder.
Each batch is typed, checked against a declarative rule suite and against the
target table's contract and key, then loaded whole or rejected whole. Every
result is kept as a queryable history with reports over it. All batches of a
run are handled by one Spark job grouped by batch, never one job per batch.
"""

__version__ = "0.1.0"
