"""Text of values as exports write them."""

import random
import struct

from pyspark.sql import functions as F

from tablewash.functions.text import python_float_text


def test_float_text_is_the_repr_of_python(spark):
    rng = random.Random(6)
    values = [0.0, -0.0, 1.0, 1e-4, 9.999e-5, 0.001, 1e7, 12345678.5, 1e15, 9999999999999998.0, 1e16, -2e16, 1e22, 1e23, 1.25e100, 2e-7, 5e-324, float("inf"), float("-inf"), 0.1 + 0.2]
    values += [round(rng.uniform(-1e9, 1e9), rng.randrange(6)) for _ in range(500)]
    values += [rng.choice([1, -1]) * rng.randrange(1, 10**6) * 10.0 ** rng.randrange(-12, 25) for _ in range(500)]
    values += [v for v in (struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)) if v == v]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    for x, text in df.select("x", python_float_text(F.col("x"))).collect():
        assert (x is None and text is None) or (x != x and text == "nan") or float(text) == x
    exact = df.where((F.abs("x") >= 1e-12) & (F.abs("x") < 1e16) | (F.col("x") == 0))
    wrong = [(x, text) for x, text in exact.select("x", python_float_text(F.col("x"))).collect() if text != repr(x)]
    assert wrong == []
