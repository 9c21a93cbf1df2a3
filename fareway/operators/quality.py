"""Data-quality checks.

A check counts its violating rows and passes when there are none.  Row-level
checks on one table are fused into a single aggregation (one scan for the whole
suite); uniqueness and relationship checks add one grouped or anti-join pass
each.  Results are tiny (one row per check), so gating a dependent write on
them collects only those rows.  Only ``not_null`` and contract constraints
treat NULL as a violation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


RESULT_SCHEMA = "check_name string, column_name string, violations bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """One declared check.  ``kind`` is the check name reported in results."""

    kind: str
    column: str | None = None
    violation: Column | None = None          # row-level: rows where this is true violate
    keys: tuple[str, ...] = ()               # unique
    parent: DataFrame | None = field(default=None, compare=False)  # relationships
    parent_field: str | None = None
    min_rows: int | None = None              # row count


def not_null(col: str) -> Check:
    return Check("not_null", col, F.col(col).isNull())


def positive(col: str) -> Check:
    """Values are > 0 (NULL passes)."""
    return Check("positive", col, F.col(col) <= 0)


def non_negative(col: str) -> Check:
    """Values are >= 0 (NULL passes)."""
    return Check("non_negative", col, F.col(col) < 0)


def check_sign(col: str, strict: bool) -> Check:
    return positive(col) if strict else non_negative(col)


def accepted_values(col: str, values: Sequence) -> Check:
    return Check("accepted_values", col, ~F.col(col).isin(list(values)))


def unique(*cols: str) -> Check:
    return Check("unique", ",".join(cols), keys=tuple(cols))


def relationships(col: str, parent: DataFrame, parent_field: str) -> Check:
    """Every non-NULL ``col`` exists as ``parent_field`` in ``parent``."""
    return Check("relationships", col, parent=parent, parent_field=parent_field)


def custom_rows(name: str, violation: Column, column: str | None = None) -> Check:
    """A one-off rule: rows where ``violation`` is true fail."""
    return Check(name, column, violation)


def row_count_at_least(n: int, name: str = "row_count") -> Check:
    """The table has at least ``n`` rows; one violation otherwise."""
    return Check(name, None, min_rows=n)


def _count_rows(df: DataFrame) -> Column:
    return F.count(F.lit(1))


def check_suite(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run ``checks`` on ``df``; one result row per check, in declaration order.

    Columns: check_name, column_name, violations, passed.
    """
    row_level = [(i, c) for i, c in enumerate(checks) if c.violation is not None or c.min_rows is not None]
    parts: list[DataFrame] = []
    if row_level:
        aggs = []
        for i, c in row_level:
            if c.min_rows is not None:
                v = F.when(_count_rows(df) < c.min_rows, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
            else:
                v = F.count_if(F.coalesce(c.violation, F.lit(False)))
            aggs.append(F.struct(F.lit(i).alias("pos"), F.lit(c.kind).alias("check_name"),
                                 F.lit(c.column).cast("string").alias("column_name"),
                                 v.cast("bigint").alias("violations")))
        fused = df.agg(F.array(*aggs).alias("r")).select(F.inline("r"))
        parts.append(fused)
    for i, c in enumerate(checks):
        if c.keys:
            dup = (df.groupBy(*c.keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                   .agg(F.count(F.lit(1)).alias("violations")))
        elif c.parent is not None:
            keys = c.parent.select(F.col(c.parent_field).alias("_k")).distinct()
            dup = (df.filter(F.col(c.column).isNotNull())
                   .join(keys, F.col(c.column) == F.col("_k"), "left_anti")
                   .agg(F.count(F.lit(1)).alias("violations")))
        else:
            continue
        parts.append(dup.select(F.lit(i).alias("pos"), F.lit(c.kind).alias("check_name"),
                                F.lit(c.column).cast("string").alias("column_name"),
                                F.col("violations").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.withColumn("passed", F.col("violations") == 0)
            .orderBy("pos").drop("pos"))


class CheckFailed(RuntimeError):
    """Raised to stop dependent writes when a check fails."""


def require_passed(results: DataFrame, what: str = "checks") -> list:
    """Collect the (small) check results and raise :class:`CheckFailed` if any failed."""
    rows = results.collect()
    failed = [r for r in rows if r["passed"] is False]
    if failed:
        raise CheckFailed(f"{what} failed: " + ", ".join(
            f"{r['check_name']}({r['column_name']})={r['violations']}" for r in failed))
    return rows


def check_custom_scalar(value_df: DataFrame, expected) -> bool:
    """A one-value query must equal ``expected`` (booleans compare as 0/1)."""
    v = value_df.first()[0]
    if isinstance(v, bool):
        v = int(v)
    return v == expected


def check_freshness(df: DataFrame, col: str, warn_after_hours: float, error_after_hours: float,
                    now: str) -> DataFrame:
    """Grade the age of the newest ``col`` against a supplied clock: error, warn or pass."""
    from fareway.functions.scalar import duration

    newest = df.agg(F.max(col).alias("newest"))
    age = duration(F.col("newest"), F.lit(now).cast("timestamp_ntz"), "hours")
    return newest.select("newest", age.alias("age_hours")).withColumn(
        "status", F.when(F.col("age_hours") > error_after_hours, "error")
        .when(F.col("age_hours") > warn_after_hours, "warn").otherwise("pass"))


def check_expectations(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Named aggregate rules evaluated in one pass: (rule, violations, passed)."""
    cells = [F.struct(F.lit(i).alias("pos"), F.lit(name).alias("rule"),
                      expr.cast("bigint").alias("violations")) for i, (name, expr) in enumerate(rules)]
    return (df.agg(F.array(*cells).alias("r")).select(F.inline("r"))
            .withColumn("passed", F.col("violations") == 0).orderBy("pos").drop("pos"))


def expect_regex(col: str, pattern: str) -> Column:
    """Count of non-NULL values not matching ``pattern`` in full."""
    return F.count_if(F.col(col).isNotNull() & ~F.col(col).rlike(f"\\A(?:{pattern})\\z"))


def expect_consistent_casing(col: str) -> Column:
    """Distinct values minus distinct trimmed lower-cased values (0 when casing is consistent)."""
    return F.count_distinct(F.col(col)) - F.count_distinct(F.lower(F.trim(F.col(col))))


def expect_row_count_between(lo: int, hi: int | None = None) -> Column:
    n = F.count(F.lit(1))
    bad = n < lo if hi is None else (n < lo) | (n > hi)
    return F.when(bad, 1).otherwise(0)


def check_contract(df: DataFrame, schema, checks: Sequence[Check] = ()) -> DataFrame:
    """Refuse (raise) unless names and types match ``schema`` and ``checks`` pass; returns ``df``."""
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if want != got:
        raise CheckFailed(f"contract mismatch: expected {want}, got {got}")
    if checks:
        require_passed(check_suite(df, checks), "contract")
    return df


def row_digest(columns: Sequence[str]) -> Column:
    """A number for the row's values; NULLs count by their place."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def differing_groups(left: DataFrame, right: DataFrame, groups: Sequence[Column], names: Sequence[str]) -> DataFrame:
    """Row counts of every group on both sides, and whether their rows differ.

    A group is summed up by how many rows it has and the sum of their digests, which do not depend on the
    rows' order.  Columns: ``names``, left_rows, right_rows, differs.
    """
    def side(frame: DataFrame, sign: int) -> DataFrame:
        digest = row_digest(left.columns).cast("decimal(38,0)") * sign
        return frame.select(*[g.alias(n) for g, n in zip(groups, names)], digest.alias("digest"),
                            F.lit(int(sign > 0)).alias("l"), F.lit(int(sign < 0)).alias("r"))

    return (side(left, 1).unionByName(side(right, -1)).groupBy(*names)
            .agg(F.sum("l").alias("left_rows"), F.sum("r").alias("right_rows"), F.sum("digest").alias("digest"))
            .select(*names, "left_rows", "right_rows", ((F.col("left_rows") != F.col("right_rows")) | (F.col("digest") != 0)).alias("differs")))


def check_table_diff(actual: DataFrame, expected: DataFrame, groups: int = 4096) -> DataFrame:
    """Rows only in ``actual`` or only in ``expected`` (multiset difference both ways).

    Rows are dealt into ``groups`` by their content; only groups whose digests differ are
    compared row by row, so equal tables are never shuffled.
    """
    if sorted(actual.columns) != sorted(expected.columns):
        raise CheckFailed(f"columns differ: {actual.columns} vs {expected.columns}")
    e = expected.select(*actual.columns)
    group = F.pmod(row_digest(actual.columns), F.lit(groups))
    suspect = F.broadcast(differing_groups(actual, e, [group], ["_group"]).where("differs").select("_group"))
    a, e = (side.join(suspect, group == F.col("_group"), "left_semi") for side in (actual, e))
    return (a.exceptAll(e).withColumn("side", F.lit("unexpected"))
            .unionByName(e.exceptAll(a).withColumn("side", F.lit("missing"))))
