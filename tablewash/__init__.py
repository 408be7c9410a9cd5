"""tablewash: clean, transform and profile tables with Spark.

Every operator is a plain function ``op(df, ...) -> DataFrame`` that can be
chained with ``DataFrame.transform``. Operators that need statistics (means,
quartiles, bounds) compute them in one aggregate job, bring back a single
small row, and apply it as literals, so chained plans stay linear and the
output schema may depend on the data (a log column is only added when no
value is negative, for instance).
"""

from tablewash.core import (
    data_columns,
    nan_to_null,
    numeric_columns,
    read_table,
)

__all__ = ["data_columns", "nan_to_null", "numeric_columns", "read_table"]
