"""The warehouse table: only ever appended to, one part per loading run.

Two back ends share the same contract:

* a Parquet table under a shared folder, one partition per run, so a replay
  of a run rewrites only that run's rows and a failed run leaves no partial
  batch visible (the partition appears when its write commits);
* a relational table over JDBC, declared with the contract's types, not-null
  constraints and primary key, loaded through a staging table and moved over
  in one transaction so a failure leaves no batch partly written.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.shape import moment
from tollgate.contract import Contract
from tollgate.sinks import tables

INITIAL_RUN = "initial"


@dataclass
class ParquetWarehouse:
    """Run-partitioned Parquet table. ``base`` is an existing table the runs
    append to without copying it: reads see the base plus every run's part,
    writes touch only the run's part."""

    spark: SparkSession
    path: str
    contract: Contract
    base: DataFrame | None = None
    log: tables.RunLog | None = None

    def create(self, rows: DataFrame) -> "ParquetWarehouse":
        """Create the table with its existing rows, unless it exists already."""
        if not tables.exists(self.spark, self.path):
            tables.write_run(rows.select(*self.contract.names), self.path, INITIAL_RUN)
        return self

    def on_top_of(self, base: DataFrame) -> "ParquetWarehouse":
        """Append to an existing table read in place."""
        self.base = base.select(*self.contract.names)
        return self

    def schema(self) -> str:
        return ", ".join(f"{c.name} {c.spark_type}" for c in self.contract.columns)

    def read(self, exclude_run: str | None = None) -> DataFrame:
        """All rows of the table; a table whose runs loaded nothing yet reads
        as empty with the contract's columns."""
        df = tables.read_runs(self.spark, self.path, schema=self.schema(), exclude_run=exclude_run, log=self.log)
        df = df.select(*self.contract.names)
        return df if self.base is None else self.base.unionByName(df)

    def keys(self, exclude_run: str | None = None) -> DataFrame:
        """The key column only; the current run is left out so that a replay
        does not conflict with itself."""
        return self.read(exclude_run).select(*self.contract.keys)

    def append(self, rows: DataFrame, run_id: str) -> None:
        """Write a run's rows; a replay of ``run_id`` replaces them."""
        tables.write_run(rows.select(*self.contract.names), self.path, run_id)


def _jdbc_connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _text(value: str) -> str:
    """A text as an SQL literal."""
    return "'" + value.replace("'", "''") + "'"


def create_table_ddl(table: str, contract: Contract) -> str:
    cols = []
    for c in contract.columns:
        null = "" if c.nullable else " NOT NULL"
        cols.append(f"{c.name} {c.sql_type}{null}")
    if contract.keys:
        cols.append(f"PRIMARY KEY ({', '.join(contract.keys)})")
    return f"CREATE TABLE {table} ({', '.join(cols)})"


@dataclass
class JdbcWarehouse:
    """A relational warehouse table reached over JDBC. One writer at a time.

    A register beside the table tells which run loaded which key, so a repeated run
    replaces its own rows and never conflicts with them."""

    spark: SparkSession
    url: str
    table: str
    contract: Contract
    properties: dict[str, str]
    num_partitions: int = 8
    batchsize: int = 10000

    def _execute(self, *statements: str, atomic: bool = False) -> None:
        conn = _jdbc_connection(self.spark, self.url, self.properties)
        try:
            conn.setAutoCommit(not atomic)
            stmt = conn.createStatement()
            for s in statements:
                stmt.executeUpdate(s)
            if atomic:
                conn.commit()
        except Exception:
            if atomic:
                conn.rollback()
            raise
        finally:
            conn.close()

    def _column_types(self) -> str:
        return ", ".join(f"{c.name} {c.sql_type}" for c in self.contract.columns)

    @property
    def _register(self) -> str:
        return f"{self.table}_loads"

    def create(self) -> "JdbcWarehouse":
        """Declare the table with the contract's types, constraints and key, and the
        register of loads."""
        keys = [c for c in self.contract.columns if c.is_key]
        columns = ", ".join(f"{c.name} {c.sql_type} NOT NULL" for c in keys)
        self._execute(
            create_table_ddl(self.table, self.contract),
            f"CREATE TABLE {self._register} ({columns}, run_id VARCHAR(200) NOT NULL, PRIMARY KEY ({', '.join(self.contract.keys)}))",
        )
        return self

    def _loaded_by(self, run_id: str) -> str:
        """Condition on a row of the table: the run loaded it."""
        same = " AND ".join(f"l.{k} = {self.table}.{k}" for k in self.contract.keys)
        return f"EXISTS (SELECT 1 FROM {self._register} l WHERE {same} AND l.run_id = {_text(run_id)})"

    def _write(self, rows: DataFrame, table: str) -> None:
        (
            rows.select(*self.contract.names)
            .repartition(self.num_partitions)
            .write.format("jdbc")
            .option("url", self.url)
            .option("dbtable", table)
            .option("createTableColumnTypes", self._column_types())
            .option("batchsize", self.batchsize)
            .option("numPartitions", self.num_partitions)
            .options(**self.properties)
            .mode("append")
            .save()
        )

    def append(self, rows: DataFrame, run_id: str) -> None:
        """Append a run's rows: written in parallel to a run-named staging
        table, then moved into the target in one transaction, so constraint
        errors or a crash leave no batch partly loaded. Rows that the run loaded
        before are replaced."""
        stage = f"{self.table}_stage_{hashlib.sha256(run_id.encode()).hexdigest()[:24]}"
        try:
            self._execute(f"DROP TABLE {stage}")
        except Exception:
            pass
        self._write(rows, stage)
        names = ", ".join(self.contract.names)
        # Spark creates the staging table with quoted column names.
        quoted = ", ".join(f'"{n}"' for n in self.contract.names)
        try:
            keys = ", ".join(self.contract.keys)
            staged_keys = ", ".join(f'"{k}"' for k in self.contract.keys)
            self._execute(
                f"DELETE FROM {self.table} WHERE {self._loaded_by(run_id)}",
                f"DELETE FROM {self._register} WHERE run_id = {_text(run_id)}",
                f"INSERT INTO {self.table} ({names}) SELECT {quoted} FROM {stage}",
                f"INSERT INTO {self._register} ({keys}, run_id) SELECT {staged_keys}, {_text(run_id)} FROM {stage}",
                atomic=True,
            )
        finally:
            self._execute(f"DROP TABLE {stage}")

    def seed(self, rows: DataFrame) -> None:
        """Load existing rows into a freshly created table."""
        self.append(rows, INITIAL_RUN)

    def _ranges(self) -> list[str]:
        """Conditions that cut the table into parts of like size, by its first key. The
        database finds the limits."""
        key = self.contract.keys[0]
        conn = _jdbc_connection(self.spark, self.url, self.properties)
        try:
            def one(sql: str):
                rows = conn.createStatement().executeQuery(sql)
                return rows.getString(1) if rows.next() else None

            n = int(one(f"SELECT COUNT(*) FROM {self.table}"))
            at = sorted({n * k // self.num_partitions for k in range(1, self.num_partitions)} - {0})
            limits = [_text(one(f"SELECT {key} FROM {self.table} ORDER BY {key} OFFSET {k} ROWS FETCH NEXT 1 ROWS ONLY")) for k in at]
        finally:
            conn.close()
        limits = list(dict.fromkeys(limits))
        if not limits:
            return ["1 = 1"]
        between = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(limits, limits[1:])]
        return [f"{key} < {limits[0]}", *between, f"{key} >= {limits[-1]}"]

    def _scan(self, exclude_run: str | None = None) -> DataFrame:
        """The table, read over as many connections as it has ranges."""
        kept = "" if exclude_run is None else f" AND NOT {self._loaded_by(exclude_run)}"
        return self.spark.read.jdbc(
            self.url, self.table, predicates=[f"{r}{kept}" for r in self._ranges()], properties=self.properties
        )

    def read(self) -> DataFrame:
        return self._scan().select(*[F.col(c).alias(c) for c in self.contract.names])

    def keys(self, exclude_run: str | None = None) -> DataFrame:
        """The key column only; the current run is left out, as it replaces its rows."""
        return self._scan(exclude_run).select(*[F.col(c).alias(c) for c in self.contract.keys])


def merge_latest(base: DataFrame, incoming: DataFrame, contract: Contract, run_time,
                 order: tuple[str, ...] = ("received_at", "batch_id")) -> DataFrame:
    """Merge ``incoming`` rows into ``base`` by key, the last delivery in
    ``order`` winning and base rows counting as earliest. Replaced and new
    rows carry ``run_time`` as load time; untouched base rows keep theirs.

    The latest delivery per key is a ``max`` over a struct led by the order
    columns, a partial aggregate, so a key delivered many times is reduced
    map-side. Base rows are never aggregated, only anti-joined by key.
    """
    keys = contract.keys
    values = [c.name for c in contract.columns if not c.is_key and not c.has_default]
    stamp_cols = [c.name for c in contract.columns if c.has_default]
    latest = incoming.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_l"))
    updated = latest.select(
        *keys,
        *[F.col(f"_l.{v}").alias(v) for v in values],
        *[moment(run_time).alias(s) for s in stamp_cols],
    )
    kept = base.select(*contract.names).join(updated.select(*keys), keys, "left_anti")
    return kept.unionByName(updated.select(*contract.names))
