"""Results kept between the jobs of one operator."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from tablewash.core import checkpoint_dir


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    The rows are computed once, and a lost executor only costs its running tasks.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
