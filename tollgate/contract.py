"""The target table's column contract.

A warehouse table declares its columns with types, text lengths, decimal sizes,
not-null constraints and a primary key. File tables do not enforce any of this,
so the gate checks a batch against the contract before writing it. The contract
is read from a columns table (column_name, ordinal, data_type, max_length,
num_precision, num_scale, nullable, is_key, has_default) of a few rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TargetColumn:
    name: str
    ordinal: int
    data_type: str  # varchar, numeric or timestamp
    max_length: int | None = None
    precision: int | None = None
    scale: int | None = None
    nullable: bool = True
    is_key: bool = False
    has_default: bool = False

    @property
    def spark_type(self) -> str:
        if self.data_type == "varchar":
            return "string"
        if self.data_type == "numeric":
            return f"decimal({self.precision},{self.scale})"
        if self.data_type == "timestamp":
            return "timestamp"
        raise ValueError(f"unsupported target type {self.data_type!r}")

    @property
    def sql_type(self) -> str:
        """Column type as declared in a relational database."""
        if self.data_type == "varchar":
            return f"VARCHAR({self.max_length})"
        if self.data_type == "numeric":
            return f"DECIMAL({self.precision},{self.scale})"
        return "TIMESTAMP"


@dataclass(frozen=True)
class Contract:
    columns: tuple[TargetColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def keys(self) -> list[str]:
        return [c.name for c in self.columns if c.is_key]

    def column(self, name: str) -> TargetColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def supplied(self) -> list[TargetColumn]:
        """Columns a delivery must supply: all but those filled by a default."""
        return [c for c in self.columns if not c.has_default]


def load_contract(columns_table: DataFrame) -> Contract:
    rows = columns_table.dropDuplicates(["column_name"]).collect()
    cols = [
        TargetColumn(
            name=r["column_name"],
            ordinal=int(r["ordinal"]),
            data_type=r["data_type"],
            max_length=r["max_length"],
            precision=r["num_precision"],
            scale=r["num_scale"],
            nullable=bool(r["nullable"]),
            is_key=bool(r["is_key"]),
            has_default=bool(r["has_default"]),
        )
        for r in rows
    ]
    return Contract(tuple(sorted(cols, key=lambda c: c.ordinal)))
