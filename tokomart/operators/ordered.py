"""Ordered computations within groups that stay balanced under skew.

A window partitioned by a group key sends every row of a group to one
task, so one hot customer or payment method holding a large share of all
rows would make one task do that share of the work.  The operators here
range-partition on ``(group keys, order keys)`` instead: Spark samples the
key distribution and cuts it into partitions of similar size, splitting a
hot group over many partitions.  Each partition is then scanned in order
(a vectorized pandas pass over Arrow batches), and the few groups that
cross a partition boundary are fixed up with per-partition offsets.  That
offsets table has at most one row per partition (only the first group of a
partition can continue from an earlier one), so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokomart.operators.lookup import join_small
from tokomart.session import checkpoint_root


def _same_group(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
    """Row-wise equality of key columns where null equals null."""
    same = pd.Series(True, index=a.index)
    for col in a.columns:
        x, y = a[col], b[col]
        same &= (x == y) | (x.isna() & y.isna())
    return same.fillna(False).astype(bool)


def _local_prefix(keys: list[str], sums: list[str]):
    """Per-partition pass: position and running sums within each group.

    Batches of one partition arrive in order; the state of the group that
    is open at the end of a batch is carried into the next batch.
    """

    def run(batches):
        carry_key = None
        carry_n = 0
        carry_sums = [0.0] * len(sums)
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf[keys].reset_index(drop=True)
            prev = k.shift(1)
            starts = ~_same_group(k, prev)
            starts.iloc[0] = True
            if carry_key is not None:
                first = k.iloc[[0]].reset_index(drop=True)
                starts.iloc[0] = not bool(_same_group(first, carry_key).iloc[0])
            gid = starts.cumsum()
            out = pdf.reset_index(drop=True).copy()
            seq = out.groupby(gid).cumcount() + 1
            continuing = gid == gid.iloc[0]
            continues = not bool(starts.iloc[0])
            if continues:
                seq = seq + continuing.astype("int64") * carry_n
            out["_seq"] = seq.astype("int64")
            for i, s in enumerate(sums):
                vals = out[s].fillna(0.0).astype("float64")
                cum = vals.groupby(gid).cumsum()
                if continues:
                    cum = cum + continuing.astype("float64") * carry_sums[i]
                out[f"_cum_{s}"] = cum
            last = len(out) - 1
            carry_key = k.iloc[[last]].reset_index(drop=True)
            carry_n = int(out["_seq"].iloc[last])
            carry_sums = [float(out[f"_cum_{s}"].iloc[last]) for s in sums]
            yield out

    return run


_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _encode_nullable_ints(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Splits each nullable integer column into a non-null value and a null flag.

    pandas holds an integer column with nulls as float64, which cannot hold
    every 64-bit id exactly; the encoded columns cross into pandas exactly.
    """
    flags = {}
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, _INTEGRAL) and field.nullable:
            flag = f"_null_{field.name}"
            cols.append(F.coalesce(F.col(field.name), F.lit(0).cast(field.dataType)).alias(field.name))
            cols.append(F.col(field.name).isNull().alias(flag))
            flags[field.name] = flag
        else:
            cols.append(F.col(field.name))
    return df.select(*cols), flags


def ordered_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    num_partitions: int | None = None,
    checkpoint_input: bool = True,
) -> DataFrame:
    """Adds ``seq`` (1-based position in ``order`` within ``keys``) and ``cum_<col>``
    (inclusive running sum of ``col``, nulls as 0) for each column of ``sums``.

    ``order`` should make rows unique within a group for a deterministic
    ``seq``; sums of tied rows are the same either way only if the order is
    total.  The local pass is materialized with a reliable checkpoint so
    that the partition boundaries seen by the offsets and by the rows are
    the same, and a lost executor does not force a different cut.  Range
    partitioning reads its input twice (a sample, then the shuffle), so an
    input that is expensive to compute is checkpointed first unless
    ``checkpoint_input`` is off.
    """
    keys, order, sums = list(keys), list(order), list(sums)
    spark = df.sparkSession
    checkpoint_root(spark)
    source = df.checkpoint(eager=True) if checkpoint_input else df
    by = [F.col(c).asc_nulls_first() for c in keys + order]
    # Without an explicit count, adaptive execution sizes the range
    # partitions from the data (merging neighbours keeps them ordered).
    ranged = source.repartitionByRange(num_partitions, *by) if num_partitions else source.repartitionByRange(*by)
    ranged = ranged.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in keys + order])
    ranged = ranged.withColumn("_pid", F.spark_partition_id())
    encoded, flags = _encode_nullable_ints(ranged)
    compare = keys + [flags[k] for k in keys if k in flags]
    fields = list(encoded.schema.fields) + [T.StructField("_seq", T.LongType())]
    fields += [T.StructField(f"_cum_{s}", T.DoubleType()) for s in sums]
    scanned = encoded.mapInPandas(_local_prefix(compare, sums), T.StructType(fields))
    decoded = scanned.select(
        *[
            F.when(F.col(flags[c]), F.lit(None)).otherwise(F.col(c)).alias(c) if c in flags else F.col(c)
            for c in ranged.columns
        ],
        "_seq",
        *[f"_cum_{s}" for s in sums],
    )
    local = decoded.checkpoint(eager=True)

    last = local.groupBy("_pid", *keys).agg(
        F.max("_seq").alias("_n"), *[F.max_by(f"_cum_{s}", "_seq").alias(f"_s_{s}") for s in sums]
    )
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = last.select(
        "_pid",
        *keys,
        F.sum("_n").over(before).alias("_off_n"),
        *[F.sum(f"_s_{s}").over(before).alias(f"_off_{s}") for s in sums],
    ).where(F.col("_off_n").isNotNull())
    offsets = offsets.withColumnsRenamed({"_pid": "_opid", **{k: f"_k_{k}" for k in keys}})
    joined = local.join(F.broadcast(offsets), (local["_pid"] == F.col("_opid")) & _key_cond(local, keys), "left")
    out = joined.select(
        *[local[c] for c in df.columns],
        (local["_seq"] + F.coalesce(F.col("_off_n"), F.lit(0))).alias("seq"),
        *[(local[f"_cum_{s}"] + F.coalesce(F.col(f"_off_{s}"), F.lit(0.0))).alias(f"cum_{s}") for s in sums],
    )
    return out


def _key_cond(local: DataFrame, keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & local[k].eqNullSafe(F.col(f"_k_{k}"))
    return cond


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles per group, interpolating linearly between neighbours.

    The p-quantile of n sorted values is the value at 0-based position
    ``p * (n - 1)``, interpolated between the two neighbouring values (the
    median of an even count is the mean of the two middle values).  Rows
    are first counted per (group, value), a map-side aggregation; the
    distinct values are then ranked by :func:`ordered_prefix` with their
    counts as weights, so each value covers a range of positions and no
    group is ever held in one task.  Only the values covering a needed
    position (at most ``2 * len(probs)`` per group) are kept.  Null values
    are skipped.  Returns the keys, ``n`` and one column per entry of
    ``probs``.
    """
    keys = list(keys)
    checkpoint_root(df.sparkSession)
    values = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))
    # Read several times below (ranking, sampling, counts): materialize once.
    values = values.checkpoint(eager=True)
    ranked = ordered_prefix(values, keys, [value], ["_w"], num_partitions=num_partitions, checkpoint_input=False)
    counts = values.groupBy(*keys).agg(F.sum("_w").alias("n"))
    with_n = join_small(ranked, counts, keys)
    last = F.col("cum__w") - 1
    first = F.col("cum__w") - F.col("_w")

    def covers(pos):
        return (first <= pos) & (pos <= last)

    needed = F.lit(False)
    for p in probs.values():
        h = (F.col("n") - 1).cast("double") * p
        needed = needed | covers(F.floor(h)) | covers(F.ceil(h))
    picked = with_n.where(needed)
    aggs = []
    for name, p in probs.items():
        h = (F.col("n") - 1).cast("double") * p
        lo = F.max(F.when(covers(F.floor(h)), F.col(value)))
        hi = F.max(F.when(covers(F.ceil(h)), F.col(value)))
        frac = F.first(h - F.floor(h))
        aggs.append((lo + (hi - lo) * frac).alias(name))
    return picked.groupBy(*keys).agg(F.first("n").cast("bigint").alias("n"), *aggs)
