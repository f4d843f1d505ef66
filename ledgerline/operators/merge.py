"""MERGE semantics as DataFrame operators.

Parquet tables cannot be merged in place, so a merge is expressed as a plan
that produces the whole table after the merge; the table store then writes it
as a new version.  No merge deletes a target row.

Each merge is a left join of the target to the (key-unique) source plus an
anti join of the source against the target's distinct keys.  Both shapes are
handled by adaptive execution: a small source is broadcast at run time, a hot
target key is split by skew-join handling, and the distinct keys are reduced
before the shuffle.

Whole tables that are loaded again are merged by ``merge_newest`` and
``merge_replacing`` instead.  They compare keys first and then leave rows where
they are as far as possible, since rows take many times the space of keys.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.dedup import keep_greatest, null_safe_match
from ledgerline.session import materialize

_SRC = "_src_"
_MATCHED = "_ledgerline_matched"
_KEY = "_ledgerline_key"
_COPIES = "_ledgerline_copies"

#: Keys that are sent to every executor at most; with more, the rows are shuffled to them.
BROADCAST_KEYS = 500_000


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def _unmatched_source(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    target_keys = _prefixed(target.select(*keys).distinct(), _SRC)
    return source.join(target_keys, null_safe_match(keys, _SRC), "left_anti")


def merge_into(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Iterable[str] | None = None,
    insert: bool = True,
) -> DataFrame:
    """The target after ``MERGE INTO target USING source ON keys``.

    * ``WHEN MATCHED THEN UPDATE SET`` the ``update`` columns (default: every
      non-key column) to the source's values; several target rows may match
      one source row and each is updated.  Source NULLs overwrite values.
    * ``WHEN NOT MATCHED THEN INSERT`` the source row, when ``insert``.
    * Target rows matching nothing stay unchanged.

    Keys match NULL-safely.  The source must hold each key at most once.
    Columns are returned in the target's order.
    """
    keys = list(keys)
    columns = target.columns
    update = [c for c in (update if update is not None else columns) if c not in keys]
    marked = _prefixed(source.select(*keys, *update), _SRC).withColumn(_MATCHED, F.lit(True))
    joined = target.join(marked, null_safe_match(keys, _SRC), "left")
    updated = joined.select(
        *[
            F.when(F.col(_MATCHED), F.col(f"{_SRC}{c}")).otherwise(F.col(c)).alias(c)
            if c in update
            else F.col(c)
            for c in columns
        ]
    )
    if not insert:
        return updated
    return updated.unionByName(_unmatched_source(source, target, keys).select(*columns))


def _key(keys: Sequence[str]) -> Column:
    """All key columns as one value; unlike the columns, it equals another where both hold a NULL."""
    return F.struct(*keys).alias(_KEY)


def _sent(keys: DataFrame, count: int) -> DataFrame:
    return F.broadcast(keys) if count <= BROADCAST_KEYS else keys


def _stored_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target's keys, how many rows hold each, and whether ``source`` has it."""
    stored = target.select(_key(keys)).groupBy(_KEY).agg(F.count(F.lit(1)).alias(_COPIES))
    arriving = source.select(_key(keys)).distinct().withColumn(_MATCHED, F.lit(True))
    return materialize(stored.join(arriving, _KEY, "left").withColumn(_MATCHED, F.col(_MATCHED).isNotNull()), "stored-keys")


def _untouched(target: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key the source lacks, found by the shorter list of keys."""
    counts = {r[0]: r[1] for r in stored.groupBy(_MATCHED).count().collect()}
    matched, others = counts.get(True, 0), counts.get(False, 0)
    by_others = others <= matched
    listed = _sent(stored.filter(~F.col(_MATCHED) if by_others else F.col(_MATCHED)).select(_KEY), min(matched, others))
    return target.withColumn(_KEY, _key(keys)).join(listed, _KEY, "left_semi" if by_others else "left_anti").select(*target.columns)


def merge_newest(target: DataFrame, rows: DataFrame, keys: Sequence[str], by: Sequence[str], update: Sequence[str]) -> DataFrame:
    """``merge_into`` with the greatest of ``rows`` per key as source.

    Picking a row per key deals the rows out by key; they are merged there.
    Of the target, matched rows give only the columns that are not updated.
    """
    keys, columns = list(keys), target.columns
    kept = [c for c in columns if c not in keys and c not in update]
    newest = keep_greatest(rows.select(_key(keys), *[c for c in rows.columns if c not in keys]), [_KEY], by)
    # Equal copies are counted, so that a key with very many rows stays small.
    stored = target.select(_key(keys), *[F.col(c).alias(f"{_SRC}{c}") for c in kept])
    stored = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias(_COPIES))
    merged = newest.join(stored, _KEY, "left").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce(F.col(_COPIES), F.lit(1)).cast("int"))))

    def value(c: str) -> Column:
        if c in keys:
            return F.col(_KEY)[c].alias(c)
        return F.when(F.col(_COPIES).isNotNull(), F.col(f"{_SRC}{c}")).otherwise(F.col(c)).alias(c) if c in kept else F.col(c)

    return merged.select(*[value(c) for c in columns]).unionByName(_untouched(target, _stored_keys(target, rows, keys), keys))


def merge_replacing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``merge_into`` that updates every column, so that no value of a matched row is needed.

    Source rows stay in place, except where the target repeats many keys."""
    stored = _stored_keys(target, source, keys)
    source = source.select(*target.columns)
    repeated = stored.filter(F.col(_MATCHED) & (F.col(_COPIES) > 1)).select(_KEY, _COPIES)
    count = repeated.count()
    if count:
        counted = source.withColumn(_KEY, _key(keys)).join(_sent(repeated, count), _KEY, "left")
        source = counted.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce(F.col(_COPIES), F.lit(1)).cast("int")))).select(*target.columns)
    return source.unionByName(_untouched(target, stored, keys))


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows whose key the target lacks; never update."""
    return target.unionByName(_unmatched_source(source, target, keys).select(*target.columns))


def changed_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Source rows whose key the target lacks or holds with another value in ``compare``.

    Keys and values match NULL-safely.  The source must hold each key at most
    once; where the target repeats a key, one differing copy is enough.
    """
    stored = _prefixed(target.select(*keys, *compare), _SRC).withColumn(_MATCHED, F.lit(True))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"{_SRC}{c}")) for c in compare])
    joined = source.join(stored, null_safe_match(keys, _SRC), "left")
    return joined.filter(F.col(_MATCHED).isNull() | ~same).select(*source.columns).dropDuplicates(list(keys))


def replace_keys(target: DataFrame, source: DataFrame, keys: Sequence[str], replaced: DataFrame | None = None) -> DataFrame:
    """The target with all rows of the source's keys replaced by the source's rows; either may repeat a key.

    Where ``replaced`` is given, rows of its keys go instead, also those for which the source has nothing."""
    replaced = _prefixed((source if replaced is None else replaced).select(*keys).distinct(), _SRC)
    return target.join(replaced, null_safe_match(keys, _SRC), "left_anti").unionByName(source.select(*target.columns))


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of the member columns (dates, name + e-mail pairs,
    items); partial aggregation collapses repeats before the shuffle."""
    return df.select(*cols).distinct()


def new_members(stage: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct stage members whose natural key no existing row has.

    Matching is exact equality, so a NULL natural key matches nothing.
    """
    keys = list(keys)
    return distinct_members(stage, keys).join(existing.select(*keys), keys, "left_anti")
