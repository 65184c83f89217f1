"""Upserts expressed as DataFrame joins (no table format with MERGE needed).

Both merges work on a target and a source keyed by the same columns; a full
outer join on the keys with presence flags decides, per key, what the result
row is.  Nothing is ever deleted.  A source with repeated keys is refused:
an upsert with two source rows for one key has no defined result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.operators.common import run_time


def unique_by_key(df: DataFrame, keys: list[str], what: str = "source") -> DataFrame:
    """One row per key, failing the query when a key holds several rows.

    Implemented as an aggregation on the keys (combined map-side); a later
    join on the same keys reuses its partitioning.
    """
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in others]
    )
    guard = F.when(
        F.col("_n") > 1,
        F.raise_error(F.lit(f"duplicate {what} keys on ({', '.join(keys)})")),
    ).otherwise(F.lit(True))
    return agg.where(guard).select(*df.columns)


def _flagged(df: DataFrame, keys: list[str], prefix: str, flag: str) -> DataFrame:
    return df.select(
        *keys,
        *[F.col(c).alias(prefix + c) for c in df.columns if c not in keys],
        F.lit(True).alias(flag),
    )


def merge_changed_only(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    compare: str = "rate",
    update: list[str] | None = None,
    run_ts=None,
    null_safe: bool = False,
) -> DataFrame:
    """Upsert where a matched row changes only when ``compare`` differs.

    * key only in target: kept as is (action 'target_only');
    * key only in source: inserted as the source row ('inserted');
    * matched, both values non-NULL and different: the ``update`` columns
      take the source values and ``processed_at`` the run time, the other
      columns keep the target's ('updated');
    * matched otherwise (equal, or either side NULL unless ``null_safe``):
      unchanged ('unchanged').

    Output columns are the target's (plus ``processed_at`` if missing) and
    ``action``.
    """
    update = update or [compare]
    source = unique_by_key(source, keys)
    cols = [c for c in target.columns if c not in keys]
    if "processed_at" not in target.columns:
        target = target.withColumn("processed_at", F.lit(None).cast("timestamp"))
        cols.append("processed_at")
    t = _flagged(target, keys, "t_", "_t")
    s = _flagged(source, keys, "s_", "_s")
    j = t.join(s, keys, "full")
    tv, sv = F.col("t_" + compare), F.col("s_" + compare)
    differs = (~tv.eqNullSafe(sv)) if null_safe else (tv != sv)
    in_t, in_s = F.col("_t").isNotNull(), F.col("_s").isNotNull()
    action = (
        F.when(in_t & in_s & F.coalesce(differs, F.lit(False)), F.lit("updated"))
        .when(in_t & in_s, F.lit("unchanged"))
        .when(in_t, F.lit("target_only"))
        .otherwise(F.lit("inserted"))
    )
    j = j.withColumn("action", action)
    stamp = run_time(run_ts)

    def pick(c: str) -> Column:
        s_c = F.col("s_" + c) if ("s_" + c) in s.columns else F.lit(None)
        if c == "processed_at":
            return F.when(F.col("action").isin("updated", "inserted"), stamp).otherwise(
                F.col("t_processed_at")
            )
        if c in update:
            return F.when(F.col("action").isin("updated", "inserted"), s_c).otherwise(
                F.col("t_" + c)
            )
        return F.when(F.col("action") == "inserted", s_c).otherwise(F.col("t_" + c))

    return j.select(*[pick(c).alias(c) if c not in keys else F.col(c) for c in target.columns], "action")


def merge_replace_all(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert where a matched row is replaced whole by the source row.

    The source wins even with NULLs or older data ('replaced'); new keys are
    inserted ('inserted'); target-only keys stay ('target_only').  Output
    columns are the target's plus ``action``.
    """
    source = unique_by_key(source, keys)
    t = _flagged(target, keys, "t_", "_t")
    s = _flagged(source, keys, "s_", "_s")
    j = t.join(s, keys, "full")
    in_t, in_s = F.col("_t").isNotNull(), F.col("_s").isNotNull()
    action = (
        F.when(in_t & in_s, F.lit("replaced"))
        .when(in_s, F.lit("inserted"))
        .otherwise(F.lit("target_only"))
    )
    out = [
        F.col(c) if c in keys else F.when(in_s, F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c)
        for c in target.columns
    ]
    return j.select(*out, action.alias("action"))
