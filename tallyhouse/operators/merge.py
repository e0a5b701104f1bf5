"""Keyed upserts and latest-record-per-key, for tables without row-level MERGE.

Both are expressed as one aggregation per key over the union of target and
source rows. An aggregation combines rows map-side before the shuffle, so a
hot key (one customer on a tenth of all sales, or a key re-sent many times)
reaches the reducer as one partial row per input partition instead of all
its rows; a window or a join would move them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of a stored table that tell when, in which file and where there the record came that set each row.
ARRIVAL = {"arrived_at": "timestamp_ntz", "arrived_in": "string", "arrived_pos": "int"}

_K, _T, _S, _FS = "__key", "__target", "__source", "__first_seen"


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def latest_per_key(df: DataFrame, key: str | Column, order_by: Sequence[str | Column],
                   key_name: str | None = None) -> DataFrame:
    """One row per key: the row that is last by ``order_by`` (ascending).

    Ties on every ordering column are broken by the row values, so the
    result does not depend on partitioning. Rows with a NULL key form one
    group like any other; drop them first if they must not.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else "key")
    given = [c for c in df.columns if c != name]
    ordering = {c for c in order_by if isinstance(c, str)}  # not carried a second time among the values
    values = [c for c in given if c not in ordering]
    packed = F.struct(F.struct(*_cols(order_by)).alias("o"), *([F.struct(*values).alias("v")] if values else []))
    best = df.select(key_col.alias(_K), packed.alias(_S)).groupBy(_K).agg(F.max(_S).alias(_S))
    return best.select(F.col(_K).alias(name), *[F.col(f"{_S}.{'o' if c in ordering else 'v'}.{c}").alias(c) for c in given])


def with_arrival(table: DataFrame) -> DataFrame:
    """The table with the ``ARRIVAL`` columns, NULL if it had none: any record counts as newer."""
    return table.withColumns({c: F.lit(None).cast(kind) for c, kind in ARRIVAL.items() if c not in table.columns})


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    *,
    overwrite: Sequence[str],
    run_ts: Column,
    order_by: Sequence[str | Column] = (),
    first_seen: str | Column | None = None,
    insert_col: str = "insert_date",
    stamp_col: str = "update_date",
) -> DataFrame:
    """Type-1 merge of ``source`` into ``target`` on ``key``; no deletes.

    * Keys only in the target keep their row.
    * For every key in the source, the source row last by ``order_by``
      wins. On an existing key it sets the ``overwrite`` columns (NULLs
      included); the other columns stay.
    * A new key takes every column from its winning row, except
      ``insert_col``, which is the minimum of ``first_seen`` over the key's
      source rows when given.
    * ``stamp_col`` becomes ``run_ts`` on every key present in the source.

    If the target has the ``ARRIVAL`` columns, ``order_by`` names the source's
    columns for them, and a source row older than the one that last set the
    target's row changes nothing. So sources may come in any order.

    ``source`` must carry every other target column (plus the ordering columns).
    The result has the target's columns in the target's order.
    """
    columns = target.columns
    others = [c for c in columns if c != key]
    order = _cols(order_by) or [F.lit(0)]
    arrival = [c for c in ARRIVAL if c in columns]
    if arrival:
        order = [c.cast(ARRIVAL[a]).alias(a) for c, a in zip(order, arrival, strict=True)]
    t = target.select(F.col(key).alias(_K), F.struct(*others).alias(_T))
    packed = F.struct(F.struct(*order).alias("o"), F.struct(*[c for c in others if c not in arrival]).alias("v"))
    s_cols = [F.col(key).alias(_K), packed.alias(_S)]
    if first_seen is not None:
        s_cols.append((F.col(first_seen) if isinstance(first_seen, str) else first_seen).alias(_FS))
    s = source.select(*s_cols)
    aggs = [F.any_value(_T, True).alias(_T), F.max(_S).alias(_S)]
    if first_seen is not None:
        aggs.append(F.min(_FS).alias(_FS))
    merged = t.unionByName(s, allowMissingColumns=True).groupBy(_K).agg(*aggs)

    touched = F.col(_S).isNotNull()
    exists = F.col(_T).isNotNull()
    if arrival:
        last = F.struct(*[F.col(f"{_T}.{a}").alias(a) for a in arrival])
        touched &= ~exists | F.col(f"{_T}.{arrival[0]}").isNull() | (F.col(f"{_S}.o") >= last)
    overwrite = set(overwrite)
    out = []
    for c in columns:
        old, new = F.col(f"{_T}.{c}"), F.col(f"{_S}.{'o' if c in arrival else 'v'}.{c}")
        if c == key:
            expr = F.col(_K)
        elif c == stamp_col:
            expr = F.when(touched, run_ts.cast(target.schema[c].dataType)).otherwise(old)
        elif c == insert_col:
            fresh = F.col(_FS) if first_seen is not None else new
            expr = F.when(exists, old).otherwise(fresh)
        elif c in overwrite or c in arrival:
            expr = F.when(touched, new).otherwise(old)
        else:
            expr = F.when(exists, old).otherwise(new)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return merged.select(*out)
