"""Shared conventions: loading, column kinds, missing values, work folders.

Conventions used by every operator:

* A table carries an explicit order column (``row_id`` by default): a unique,
  increasing long that may have gaps. It is never part of the data columns, so
  it does not enter duplicate checks, statistics or exports of data.
* NaN in float columns is treated as missing: it is turned into NULL on load.
* Numeric columns are the integral, floating and decimal columns. Booleans are
  not numeric.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_ID = "row_id"

# Small lookup tables are broadcast only under this many rows.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, path: str, *, nan_as_null: bool = True) -> DataFrame:
    """Read a Parquet table and turn NaN into NULL in its float columns."""
    df = spark.read.parquet(path)
    return nan_to_null(df) if nan_as_null else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer
    partitions (a small file read as one or two splits), so CPU-heavy
    per-row work uses every core. Large inputs already have more splits
    than cores and are returned unchanged."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float and double column."""
    fixes = {
        f.name: F.nanvl(F.col(quote(f.name)), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def quote(name: str) -> str:
    """Quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_integral_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.IntegralType)


def data_columns(df: DataFrame, order_col: str | None = ROW_ID) -> list[str]:
    """All columns except the order column, in table order."""
    return [c for c in df.columns if c != order_col]


def numeric_columns(df: DataFrame, order_col: str | None = ROW_ID) -> list[str]:
    """Numeric data columns in table order (booleans excluded)."""
    return [
        f.name
        for f in df.schema.fields
        if f.name != order_col and is_numeric_type(f.dataType)
    ]


def non_numeric_columns(df: DataFrame, order_col: str | None = ROW_ID) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if f.name != order_col and not is_numeric_type(f.dataType)
    ]


def has_numeric_column(df: DataFrame, name: str | None) -> bool:
    """The shared guard: the column exists and is numeric."""
    if name is None or name not in df.columns:
        return False
    return is_numeric_type(df.schema[name].dataType)


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even on the decimal value; adding 0.0 clears -0.0."""
    return F.bround(c, places) + F.lit(0.0)


def null_if_not_finite(c: Column) -> Column:
    """NULL for NaN and the infinities, the value otherwise."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def null_if_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Lineage is cut only with reliable checkpoints in this folder, which every
    executor can reach; a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("Set spark.checkpoint.dir to a folder shared by all executors.")
        configured = tempfile.mkdtemp(prefix="tablewash-checkpoints-")  # one machine: any folder is shared
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    The rows are computed once, later steps read only the columns they need, and a
    lost executor costs no more than its running tasks.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"table-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """As :func:`written`, while the ``with`` block runs; then its files are removed."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"held-{uuid.uuid4().hex}")
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        files = spark._jvm.org.apache.hadoop.fs.Path(path)
        files.getFileSystem(spark._jsc.hadoopConfiguration()).delete(files, True)


def lookup(df: DataFrame) -> DataFrame:
    """A table of short rows that is joined to a large one: written once, then sent
    to all tasks if its rows are few enough and joined by key otherwise."""
    kept = written(df)
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept


def output_root(spark: SparkSession) -> str:
    """Folder for files the jobs write: ``tablewash.output.dir`` if set,
    else a ``tablewash-out`` folder inside the checkpoint folder."""
    configured = spark.conf.get("tablewash.output.dir", None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "tablewash-out")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder path for one run of a job."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
