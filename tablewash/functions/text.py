"""Text forms of values as a Python/pandas program would print them.

Reports and exports show values as text: booleans as ``True``/``False``,
timestamps as ``YYYY-MM-DD HH:MM:SS`` (with ``.ffffff`` only when needed) and
doubles in the shortest round-trip form (``3.0``, ``1e-05``, ``1e+16``,
``inf``). All of it is built from Spark expressions, so it stays inside
generated code; Spark's own ``cast(double as string)`` prints Java's form
(``1.0E7``), which is rewritten here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_float_text(x: Column) -> Column:
    """Python's ``repr`` of a double: fixed notation from 0.0001 to below 1e16,
    scientific (``1.5e-05``, ``1e+16``) beyond; ``inf``/``nan``."""
    size, text = F.abs(x), x.cast("string")
    # The decimal of the shortest text has all its digits, and zeros after them.
    fixed = F.regexp_replace(text.cast("decimal(38,21)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    fifteen, sixteen = F.format_string("%.14e", x), F.format_string("%.15e", x)
    scientific = F.when(fifteen.cast("double") == x, fifteen).when(sixteen.cast("double") == x, sixteen).otherwise(F.format_string("%.16e", x))
    return (
        F.when((size == 0) | (size >= 0.001) & (size < 1e7), text)  # written alike
        .when(F.isnan(x), "nan")
        .when(size == float("inf"), F.when(x > 0, "inf").otherwise("-inf"))
        .when((size >= 0.0001) & (size < 1e16), fixed)
        .when(x.isNotNull(), F.regexp_replace(scientific, r"\.?0+e", "e"))
    )


def timestamp_text(x: Column, with_fraction: Column | bool | None = None) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.ffffff`` when ``with_fraction`` is true;
    by default only when the value itself has a fraction."""
    full = F.date_format(x, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    short = F.date_format(x, "yyyy-MM-dd HH:mm:ss")
    if with_fraction is None:
        return F.when(F.endswith(full, F.lit(".000000")), short).otherwise(full)
    if isinstance(with_fraction, bool):
        return full if with_fraction else short
    return F.when(with_fraction, full).otherwise(short)


def python_text(x: Column, dtype: T.DataType) -> Column:
    """Text of a value of type ``dtype`` as pandas would show it; NULL stays
    NULL."""
    if isinstance(dtype, T.BooleanType):
        return F.when(x.isNull(), F.lit(None).cast("string")).when(x, "True").otherwise("False")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(x)
    if isinstance(dtype, T.DateType):
        return F.date_format(x, "yyyy-MM-dd")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return python_float_text(x.cast("double"))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(x)
    if isinstance(dtype, T.BinaryType):
        return F.hex(x)
    return x.cast("string")
