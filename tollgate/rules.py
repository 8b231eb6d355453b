"""Declarative rules and suites.

A rule is a small value: its kind, the column it checks and its arguments. The
suite evaluator in :mod:`tollgate.operators.validate` turns a whole suite into
a few shared aggregations, so adding a rule adds an aggregate expression, not a
pass over the data.

Suites are kept as rows of a rules table (suite, rule_id, expectation_type,
column_name, value_set, min_value, max_value, strict_format, description). The
table is configuration of a handful of rows, so it is read to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Rule kinds, named as the stored validation results name them.
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
IN_SET = "expect_column_values_to_be_in_set"
MIN_BETWEEN = "expect_column_min_to_be_between"

KINDS = (NOT_NULL, UNIQUE, IN_SET, MIN_BETWEEN)


@dataclass(frozen=True)
class Rule:
    rule_id: str
    kind: str
    column: str
    value_set: tuple[str, ...] | None = None
    min_value: float | None = None
    max_value: float | None = None
    strict_format: str | None = None
    description: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown rule kind {self.kind!r} for {self.rule_id}")
        if self.kind == IN_SET:
            if not self.value_set:
                raise ValueError(f"{self.rule_id}: an in-set rule needs a value set")
            # NOT IN (..., NULL) is never true, so the rule would always pass.
            if any(v is None for v in self.value_set):
                raise ValueError(f"{self.rule_id}: a value set may not hold null")


@dataclass(frozen=True)
class Suite:
    name: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def rule(self, rule_id: str) -> Rule:
        for r in self.rules:
            if r.rule_id == rule_id:
                return r
        raise KeyError(rule_id)

    def of_kind(self, kind: str) -> list[Rule]:
        return [r for r in self.rules if r.kind == kind]


def not_null(rule_id: str, column: str, **kw) -> Rule:
    return Rule(rule_id, NOT_NULL, column, **kw)


def unique(rule_id: str, column: str, **kw) -> Rule:
    return Rule(rule_id, UNIQUE, column, **kw)


def in_set(rule_id: str, column: str, values, **kw) -> Rule:
    return Rule(rule_id, IN_SET, column, value_set=tuple(values), **kw)


def min_between(rule_id: str, column: str, low=None, high=None, **kw) -> Rule:
    return Rule(rule_id, MIN_BETWEEN, column, min_value=low, max_value=high, **kw)


def _rule_sort_key(rule_id: str):
    digits = "".join(ch for ch in rule_id if ch.isdigit())
    return (int(digits) if digits else 0, rule_id)


def load_suite(rules_table: DataFrame, name: str) -> Suite:
    """Read one suite from a rules table. Copies of a (suite, rule_id) row
    count once; rules are ordered by their number."""
    rows = (
        rules_table.where(rules_table.suite == name)
        .dropDuplicates(["suite", "rule_id"])
        .collect()
    )
    if not rows:
        raise ValueError(f"suite {name!r} not found")
    rules = []
    for r in sorted(rows, key=lambda r: _rule_sort_key(r["rule_id"])):
        d = r.asDict()
        rules.append(
            Rule(
                rule_id=d["rule_id"],
                kind=d["expectation_type"],
                column=d["column_name"],
                value_set=tuple(d["value_set"]) if d.get("value_set") is not None else None,
                min_value=d.get("min_value"),
                max_value=d.get("max_value"),
                strict_format=d.get("strict_format"),
                description=d.get("description"),
            )
        )
    return Suite(name, tuple(rules))
