"""Projections, filters, joins, aggregations, sorts and set operations.

Steps that several jobs share.  Join types are left to Spark, which knows the byte
size of stored lookups and broadcasts the small ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---------------------------------------------------------------- projections


def project_with_default(df: DataFrame, columns: Sequence[str], default: str = "N/A") -> DataFrame:
    """Keep a run-time list of fields; an absent field becomes ``default``.

    String fields that are present but NULL also take the default; numeric
    fields stay NULL, so averages ignore them.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in columns:
        if name not in types:
            out.append(F.lit(default).alias(name))
        elif isinstance(types[name], T.StringType):
            out.append(F.coalesce(F.col(name), F.lit(default)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


# -------------------------------------------------------------------- filters


def filter_time_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Half-open range ``start <= col < end``."""
    c = F.col(col)
    return df.filter((c >= F.lit(start)) & (c < F.lit(end)))


# ---------------------------------------------------------------------- joins


def join_full_outer(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on composite keys; key columns are merged, the absent side stays NULL."""
    return a.join(b, list(keys), "full_outer")


def join_role_playing(fact: DataFrame, dim: DataFrame, dim_key: str,
                      roles: Mapping[str, str], how: str = "inner") -> DataFrame:
    """Join one dimension once per role, e.g. as pickup zone and as dropoff zone.

    ``roles`` maps a fact column to the prefix given to the dimension's columns
    for that role (``{"PULocationID": "pickup_"}``).
    """
    out = fact
    for fact_col, prefix in roles.items():
        aliased = dim.select(*[F.col(c).alias(prefix + c) for c in dim.columns])
        out = out.join(aliased, F.col(fact_col) == F.col(prefix + dim_key), how)
    return out


# --------------------------------------------------------------- aggregations


def agg_share(df: DataFrame, key: str, count_name: str = "trips",
              share_name: str = "share_pct", scale: int = 2) -> DataFrame:
    """Each group's row count and its percentage of all rows.

    The total is a scalar subquery over the grouped counts (Spark reuses their
    shuffle), used as a constant: no join and no single-task window.
    """
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = grouped.agg(F.sum(count_name)).scalar()
    return grouped.withColumn(share_name,
                              F.round(F.lit(100.0) * F.col(count_name) / total, scale))


# ------------------------------------------------------------ sorts and top-k


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, optionally numbered 1..k.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so no full sort happens.
    """
    best = df.orderBy(*order).limit(k)
    if rank_name is None:
        return best
    from pyspark.sql import Window
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


# ------------------------------------------------------------- set operations

def union_common_columns(sources: Mapping[str, DataFrame], tag_col: str = "service_type") -> DataFrame:
    """UNION ALL over the columns every input shares, in the first input's order, tagged by source."""
    frames = list(sources.items())
    common = [c for c in frames[0][1].columns
              if all(c in df.columns for _, df in frames[1:])]
    out = None
    for tag, df in frames:
        part = df.select(*common, F.lit(tag).alias(tag_col))
        out = part if out is None else out.unionByName(part)
    return out


def union_with_defaults(sources: Mapping[str, DataFrame],
                        defaults: Mapping[str, Mapping[str, Column]] | None = None,
                        tag_col: str | None = None) -> DataFrame:
    """UNION ALL over every column; gaps become NULL or a per-source default."""
    out = None
    for tag, df in sources.items():
        extra = dict((defaults or {}).get(tag, {}))
        if tag_col:
            extra[tag_col] = F.lit(tag)
        part = df.withColumns(extra) if extra else df
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def reshape_pivot(df: DataFrame, keys: Sequence, col: str, values: Sequence, agg: Column) -> DataFrame:
    """One output column per listed value of ``col`` (listing values avoids an extra scan)."""
    return df.groupBy(*keys).pivot(col, list(values)).agg(agg)
