"""Positions and previous values in the order of a whole table.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves the whole table into
one task. Here the order keys are cut into buckets of about ``BUCKET_ROWS`` rows at
split points taken from a sample of the keys. Windows run inside each bucket, and a
small table with one row per bucket carries forward what earlier buckets hold:
their number of rows, or their last value. The plan is the same at every size.

``order`` lists expressions that sort ascending, NULL first. It must be a total
order: end it with a unique column. Negate a number to sort it descending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.core import quote

BUCKET_ROWS = 1_000_000  # rows in a bucket, up to MOST_BUCKETS of them
MOST_BUCKETS = 10_000  # beyond, buckets grow: the splits and one row per bucket pass through the driver
SAMPLED = 30  # keys sampled for each bucket


def order_bucket(df: DataFrame, order: Sequence[Column]) -> Column:
    """Number of the bucket that a row of ``df`` falls in; it never falls along ``order``."""
    rows = df.count()
    buckets = min(MOST_BUCKETS, -(-rows // BUCKET_ROWS))
    if buckets < 2:
        return F.lit(0)
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(order)])
    keys = df.select(key.alias("key"))
    one_in = max(1, rows // (buckets * SAMPLED))
    sample = keys.where(F.pmod(F.xxhash64("key"), F.lit(one_in)) == 0).orderBy("key")
    splits = [row[0] for row in sample.select(F.to_json("key")).collect()][SAMPLED::SAMPLED]
    return _splits_up_to(key, splits, keys.schema["key"].dataType)


def split_number(df: DataFrame, order: Sequence[Column], splits: DataFrame) -> Column:
    """How many rows of ``splits`` (few, with the columns of ``order``) are not after a row of ``df``."""
    name = [f"k{i}" for i in range(len(order))]
    key = F.struct(*[k.alias(n) for k, n in zip(order, name, strict=True)])
    found = splits.toDF(*name).orderBy(*name).select(F.to_json(F.struct(*name))).collect()
    return _splits_up_to(key, [row[0] for row in found], df.select(key.alias("key")).schema["key"].dataType)


def _splits_up_to(key: Column, splits: list[str], kind: T.DataType) -> Column:
    """How many of the sorted ``splits`` (JSON texts) are not above ``key``, by binary search."""
    steps = [1 << k for k in reversed(range(len(splits).bit_length()))]
    if not steps:
        return F.lit(0)
    values = F.from_json(F.lit(f"[{','.join(splits)}]"), T.ArrayType(kind))

    def advance(found: Column, step: Column) -> Column:
        able = F.when(found + step <= len(splits), F.get(values, found + step - 1) <= key)
        return F.when(able, found + step).otherwise(found)

    return F.coalesce(F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), advance), F.lit(0))  # never NULL


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "row_number") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order``."""
    placed = df.withColumn("_bucket", order_bucket(df, order))
    before, total = [], 0
    for bucket, rows in sorted(map(tuple, placed.groupBy("_bucket").count().collect())):
        before.append((bucket, total))
        total += rows
    offsets = df.sparkSession.createDataFrame(before, "_bucket int, _before long")
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = placed.withColumn("_inside", inside).join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn(out, F.col("_before") + F.col("_inside")).drop("_bucket", "_inside", "_before")


def previous_non_null(df: DataFrame, value: str, order: Sequence[Column], out: str, *, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the last non-null ``value`` strictly before each row in
    ``order``, within ``partition_by`` groups (the whole table if empty)."""
    parts = [F.col(quote(p)) for p in partition_by]
    keys = [*parts, *order]
    placed = df.withColumn("_bucket", order_bucket(df, keys))
    group = F.struct(F.lit(0).alias("g"), *[p.alias(f"g{i}") for i, p in enumerate(parts)])
    key = keys[0] if len(keys) == 1 else F.struct(*keys)
    held = F.when(F.col(quote(value)).isNotNull(), key)
    pieces = placed.groupBy("_bucket").agg(
        F.min(group).alias("first"),
        F.max(group).alias("last"),
        F.max_by(group, held).alias("holder") if parts else F.max(F.when(held.isNotNull(), group)).alias("holder"),
        F.max_by(F.col(quote(value)), held).alias("value"),
    )
    # A bucket's first group may have begun in earlier buckets: carry its last value forward.
    carried, last, latest = [], None, None
    for piece in sorted(pieces.collect(), key=lambda row: row["_bucket"]):
        goes_on = piece["first"] == last
        carried.append((piece["_bucket"], piece["first"], latest if goes_on else None))
        if piece["holder"] == piece["last"]:
            latest = piece["value"]
        elif not (goes_on and piece["first"] == piece["last"]):
            latest = None
        last = piece["last"]
    kinds = {f.name: f.dataType for f in pieces.schema.fields}
    schema = T.StructType([T.StructField("_bucket", T.IntegerType()), T.StructField("_first", kinds["first"]), T.StructField("_carried", kinds["value"])])
    carry = df.sparkSession.createDataFrame(carried, schema)
    before = Window.partitionBy("_bucket", *parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumn("_inside", F.last(F.col(quote(value)), ignorenulls=True).over(before))
    joined = inside.join(F.broadcast(carry), "_bucket")
    found = F.coalesce(F.col("_inside"), F.when(group.eqNullSafe(F.col("_first")), F.col("_carried")))
    return joined.withColumn(out, found).drop("_bucket", "_inside", "_first", "_carried")


def positions_of(df: DataFrame, order_col: str, ids: Sequence[int]) -> dict[int, int]:
    """1-based positions (in ``order_col`` order) of a few rows given by their
    unique ``order_col`` values, counted in one scan."""
    ids = sorted(set(int(i) for i in ids))
    if not ids:
        return {}
    aggs = [F.count_if(F.col(order_col) < F.lit(i)).alias(f"p{j}") for j, i in enumerate(ids)]
    row = df.agg(*aggs).first()
    return {i: int(row[f"p{j}"]) + 1 for j, i in enumerate(ids)}
