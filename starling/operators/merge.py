"""Merges that turn a table's current contents and a batch of source rows into the
table's next contents. None of them deletes rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.hashing import pack_hashes, unpack_hashes


class DuplicateSourceKeys(ValueError):
    """The source of a merge holds more than one row for a key."""


def keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the value of each key, a column name or another SQL expression, as ``_key0``, ``_key1``, ..."""
    return df.withColumns({f"_key{i}": F.expr(key) for i, key in enumerate(keys)})


def match_keys(left: DataFrame, right: DataFrame, how: str, count: int) -> DataFrame:
    """The rows of ``left`` whose ``count`` key values ``right`` has (left_semi) or lacks (left_anti)."""
    names = [f"_key{i}" for i in range(count)]
    return left.join(right.select(names), names, how)


def _key_condition(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    conds = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, conds)


def check_unique(df: DataFrame, keys: list[str]) -> None:
    """Fail when any key has more than one row (one aggregation job)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKeys(f"source has several rows for key {dup[0].asDict()}")


def changed_rows(target: DataFrame | None, source: DataFrame, keys: list[str],
                 hash_col: str = "row_hash", null_safe: bool = False,
                 preserve: tuple[str, ...] = (), derived: dict[str, Column] | None = None) -> DataFrame:
    """Source rows that would insert or update: no target row with the key, or target rows
    whose hashes are NULL or differ. Columns in ``preserve`` come from the target row
    (NULL for inserts); a boolean ``_is_new`` tells inserts from updates. If ``derived`` says how
    the hash follows from the other columns, the source has no hash and gets none."""
    if target is None:
        out = source
        for c in preserve:
            if c not in source.columns:
                out = out.withColumn(c, F.lit(None).cast("long"))
        return out.withColumn("_is_new", F.lit(True))
    # of a stored hash, 8 bytes are enough to compare sums
    code = F.xxhash64(hash_col)
    t = target.select(*keys, *([hash_col, *preserve] if preserve else [code.alias("_code")])).withColumn("_present", F.lit(True))
    t = t.select(*[F.col(c).alias(f"_t_{c}") for c in t.columns])
    tk = [f"_t_{k}" for k in keys]

    def cond(src: DataFrame, tgt: DataFrame, null_safe: bool = null_safe) -> Column:
        return reduce(lambda a, b: a & b,
                      [(src[k].eqNullSafe(tgt[tk[i]]) if null_safe else src[k] == tgt[tk[i]])
                       for i, k in enumerate(keys)])

    # narrow the target to the rows whose key the batch carries (the batch side is
    # small on incremental loads and is broadcast), then join the batch to them
    src_keys = source.select(*keys)
    t_hit = t.join(src_keys, cond(src_keys, t), "left_semi")
    if not preserve:
        # A key may have several rows. It is unchanged only if both sides have the same hashes,
        # equally often; otherwise all its source rows count, and replace what is stored.
        every = Window.partitionBy(*keys)
        if derived:
            coded = source.withColumns(derived).select(*source.columns, code.alias("_code"))
        else:
            coded = pack_hashes(source.withColumn("_code", code), hash_col)
        rows = coded.withColumns(
            {"_rows": F.count("*").over(every), "_sum": F.sum(F.col("_code").cast("decimal(20,0)")).over(every)})
        stored = t_hit.groupBy(*tk).agg(F.count("*").alias("_t_rows"), F.sum(F.col("_t__code").cast("decimal(20,0)")).alias("_t_sum"))
        same = (F.col("_rows") == F.col("_t_rows")) & (F.col("_sum") == F.col("_t_sum"))
        changed = rows.join(stored, cond(rows, stored), "left").where(~F.coalesce(same, F.lit(False)))
        return (changed if derived else unpack_hashes(changed, hash_col)).select(
            *source.columns, F.col("_t_rows").isNull().alias("_is_new"))
    joined = source.join(t_hit, cond(source, t_hit), "left")
    differs = (F.col("_t__present").isNull() | F.col(f"_t_{hash_col}").isNull()
               | (F.col(f"_t_{hash_col}") != F.col(hash_col)))
    cols = [F.col(c) for c in source.columns if c not in preserve]
    cols += [F.col(f"_t_{c}").alias(c) for c in preserve]
    return (joined.where(differs)
                  .select(*cols, F.col("_t__present").isNull().alias("_is_new")))


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
           hash_col: str = "row_hash", preserve: tuple[str, ...] = (),
           null_safe: bool = False, validate: bool = False) -> DataFrame:
    """Insert new keys; update a matched row only when its hash is NULL or differs;
    keep every other target row. Columns in ``preserve`` keep their target values on
    update (for example a surrogate key); on insert they are NULL for the caller to
    fill. With ``null_safe`` a NULL key matches a NULL key; otherwise a NULL key never
    matches and is inserted.

    The merge is a semi-join of the target's keys and hashes to the batch keys, a join
    of the batch to those few target rows, and an anti-join that drops the replaced
    rows. On an incremental load the batch is small, adaptive execution broadcasts it,
    and the large target is streamed rather than shuffled.
    """
    if validate:
        check_unique(source, keys)
    changes = changed_rows(target, source, keys, hash_col, null_safe, preserve).drop("_is_new")
    columns = target.columns if target is not None else changes.columns
    changes = changes.select(*columns)
    if target is None:
        return changes
    # the change set is read twice below; materialise it once instead of evaluating
    # the staged source (and re-reading its feed) twice
    changes = changes.checkpoint(eager=True)
    if changes.isEmpty():
        return target
    ck = changes.select(*keys)
    kept = target.join(ck, _key_condition(target, ck, keys, null_safe), "left_anti")
    return kept.unionByName(changes)


def insert_missing(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-only merge: rows whose key the target lacks are added; existing rows never
    change."""
    if target is None:
        return source
    new = source.join(target.select(*keys), keys, "left_anti")
    if new.isEmpty():
        return target
    return target.unionByName(new.select(*target.columns))


def dimension_changes(target: DataFrame | None, source: DataFrame, keys: list[str], sk: str,
                      hash_col: str = "row_hash") -> DataFrame:
    """New and changed members of a Type 1 dimension: changed ones keep their surrogate key, new
    ones get keys above every existing key, ranked by natural key."""
    from starling.operators.keys import assign_surrogate_keys, max_key

    changes = changed_rows(target, source, keys, hash_col, preserve=(sk,))
    if target is not None:
        changes = changes.checkpoint(eager=True)  # read twice below
    columns = [sk] + [c for c in source.columns if c != sk]
    if target is not None and changes.isEmpty():
        return changes.select(*columns)
    inserted = assign_surrogate_keys(changes.where(F.col("_is_new")).drop("_is_new", sk), sk, keys,
                                     start_after=max_key(target, sk))
    if target is None:
        return inserted.select(*columns)
    return changes.where(~F.col("_is_new")).select(*columns).unionByName(inserted.select(*columns))


def upsert_dimension(target: DataFrame | None, source: DataFrame, keys: list[str], sk: str,
                     hash_col: str = "row_hash") -> DataFrame:
    """Next contents of a Type 1 dimension (see ``dimension_changes``)."""
    changes = dimension_changes(target, source, keys, sk, hash_col)
    if target is None:
        return changes
    changes = changes.checkpoint(eager=True)
    kept = target.join(changes.select(*keys), keys, "left_anti")
    return kept.select(*changes.columns).unionByName(changes)
