"""Exact, linearly interpolated quantiles without gathering a column anywhere.

Spark's ``percentile`` keeps every distinct value of a group in one buffer and
merges them on one task, which does not hold for billions of distinct values.
Two ways avoid that.

**Whole columns** (:func:`column_quantiles`): a sketch brackets each wanted rank, and
exact counts select inside the bracket.

**Groups** (:func:`quantiles_table`): *radix selection*, with nothing collected.

1. Each value is mapped to a signed 64-bit key whose order equals the order of
   the doubles (the IEEE-754 bit pattern, sign folded).
2. Pass 1 counts values per bucket of the top 20 key bits, per group. The
   running count over those buckets says which bucket holds each wanted rank.
3. Pass 2 counts, inside the chosen buckets only, per bucket of the next 20
   bits; pass 3 the last 24 bits. A bucket whose smallest and largest value
   agree settles its ranks early.

Ranks follow the usual linear rule: for probability ``p`` over ``n`` sorted values
the position is ``p * (n - 1)`` (0-based) and the result is interpolated between its
two neighbours as NumPy does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.core import BROADCAST_ROWS, checkpoint_dir, col, quote

# Key bits settled by each pass, from the most significant end.
LEVEL_BITS = (20, 20, 24)

_TWO_52 = float(2**52)
_TWO_1022 = float(2**1022)
_MIN_NORMAL = 2.2250738585072014e-308


def with_order_key(df: DataFrame, value: str = "value", out: str = "_k") -> DataFrame:
    """Add ``out``: a signed long whose order matches the order of the
    non-null double column ``value``.

    For a positive double the key is its IEEE-754 bit pattern, rebuilt
    arithmetically (exponent and 52-bit fraction); a negative double gets the
    negated key of its magnitude. -0.0 and 0.0 share key 0. Each step is its
    own projection so the logarithm and powers are evaluated once per value.
    """
    v = F.col(value)
    step = df.withColumn("_a", F.abs(v))
    a = F.col("_a")
    finite = (a >= F.lit(_MIN_NORMAL)) & (a < F.lit(float("inf")))
    step = step.withColumn("_e0", F.when(finite, F.floor(F.log2(a))))
    e0 = F.col("_e0")
    step = step.withColumn(
        "_e",
        F.when(a < F.pow(F.lit(2.0), e0), e0 - 1)
        .when(a >= F.pow(F.lit(2.0), e0 + 1), e0 + 1)
        .otherwise(e0),
    )
    e = F.col("_e")
    fraction = ((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(_TWO_52)).cast("long")
    bits = (
        F.when(a == 0, F.lit(0).cast("long"))
        .when(a == F.lit(float("inf")), F.shiftleft(F.lit(2047).cast("long"), 52))
        .when(a < F.lit(_MIN_NORMAL), ((a * F.lit(_TWO_1022)) * F.lit(_TWO_52)).cast("long"))
        .otherwise(F.shiftleft((e + 1023).cast("long"), 52) + fraction)
    )
    step = step.withColumn("_bits", bits)
    # Non-nullable on purpose: a nullable key lets the optimizer infer an
    # IS NOT NULL filter from later joins and copy the whole key expression
    # into it, below these projections.
    key = F.coalesce(F.when(v < 0, -F.col("_bits")).otherwise(F.col("_bits")), F.lit(0).cast("long"))
    keyed = step.withColumn(out, key)
    return keyed.drop("_a", "_e0", "_e", "_bits")


def order_key(v: Column) -> Column:
    """The key of :func:`with_order_key` as one expression (for small
    inputs; the stepwise form is cheaper on large ones)."""
    a = F.abs(v)
    e0 = F.floor(F.log2(a))
    e1 = (
        F.when(a < F.pow(F.lit(2.0), e0), e0 - 1)
        .when(a >= F.pow(F.lit(2.0), e0 + 1), e0 + 1)
        .otherwise(e0)
    )
    fraction = ((a / F.pow(F.lit(2.0), e1) - F.lit(1.0)) * F.lit(_TWO_52)).cast("long")
    bits = (
        F.when(a == 0, F.lit(0).cast("long"))
        .when(a == F.lit(float("inf")), F.shiftleft(F.lit(2047).cast("long"), 52))
        .when(a < F.lit(_MIN_NORMAL), ((a * F.lit(_TWO_1022)) * F.lit(_TWO_52)).cast("long"))
        .otherwise(F.shiftleft((e1 + 1023).cast("long"), 52) + fraction)
    )
    return F.when(v < 0, -bits).otherwise(bits)


def _join_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def select_ranks(values: DataFrame, keys: Sequence[str], targets: DataFrame) -> DataFrame:
    """Values at given 0-based ranks of the sorted values of each group.

    ``values``: columns ``keys`` + ``value`` (double, no NULL, no NaN).
    ``targets``: columns ``keys`` + ``rank`` (long, 0 <= rank < group size).
    Returns ``keys`` + ``rank`` + ``value``.
    """
    keys = list(keys)
    keyed = with_order_key(values.select(*keys, "value"))
    pending = targets.select(
        *keys, "rank", F.col("rank").alias("_r"), F.lit(0).cast("long").alias("_prefix")
    )
    pending_rows = None
    settled: list[DataFrame] = []
    held: list[DataFrame] = []
    shift_before = 64
    for level, bits in enumerate(LEVEL_BITS):
        shift = shift_before - bits
        bucket = F.shiftright("_k", shift) if shift > 0 else F.col("_k")
        parent = (
            F.lit(0).cast("long") if shift_before >= 64 else F.shiftright("_k", shift_before)
        )
        cand = keyed.select(*keys, "value", parent.alias("_parent"), bucket.alias("_b"))
        if level > 0:
            wanted = pending.select(*keys, F.col("_prefix").alias("_parent")).distinct()
            wanted = _maybe_broadcast(wanted, pending_rows)
            cand = cand.join(
                wanted,
                _join_cond(cand, wanted, keys) + [cand["_parent"] == wanted["_parent"]],
                "left_semi",
            )
        hist = cand.groupBy(*keys, "_parent", "_b").agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("value").alias("_vmin"),
            F.max("value").alias("_vmax"),
        )
        w = Window.partitionBy(*keys, "_parent").orderBy("_b").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        hist = hist.withColumn("_end", F.sum("_n").over(w)).withColumn(
            "_start", F.col("_end") - F.col("_n")
        )
        p = pending.alias("p")
        h = hist.alias("h")
        cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"h.{k}")) for k in keys] + [
            F.col("p._prefix") == F.col("h._parent"),
            F.col("p._r") >= F.col("h._start"),
            F.col("p._r") < F.col("h._end"),
        ]
        step = p.join(h, cond, "inner").select(
            *[F.col(f"p.{k}").alias(k) for k in keys],
            F.col("p.rank").alias("rank"),
            (F.col("p._r") - F.col("h._start")).alias("_r"),
            F.col("h._b").alias("_prefix"),
            F.col("h._vmin").alias("_vmin"),
            F.col("h._vmax").alias("_vmax"),
        )
        step = step.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(step)
        last = level == len(LEVEL_BITS) - 1
        done = step if last else step.where(F.col("_vmin") == F.col("_vmax"))
        settled.append(done.select(*keys, "rank", F.col("_vmin").alias("value")))
        if last:
            break
        pending = step.where(F.col("_vmin") != F.col("_vmax"))
        pending_rows = pending.count()
        if pending_rows == 0:
            break
        shift_before = shift
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    # The picked values (a few per group) are written to the shared
    # checkpoint folder, which cuts the lineage of the passes and lets their
    # cached steps go.
    checkpoint_dir(values.sparkSession)
    out = out.checkpoint(eager=True)
    for h in held:
        h.unpersist()
    return out


def _lerp(lo: float, hi: float, t: float) -> float:
    """NumPy's linear interpolation between two neighbouring values."""
    if t == 0 or lo == hi:
        return lo
    diff = hi - lo
    if t >= 0.5:
        return hi - diff * (1 - t)
    return lo + diff * t


def _lerp_col(lo: Column, hi: Column, t: Column) -> Column:
    diff = hi - lo
    return (
        F.when((t == 0) | (lo == hi), lo)
        .when(t >= 0.5, hi - diff * (F.lit(1.0) - t))
        .otherwise(lo + diff * t)
    )


def _positions(n: Column, p: float) -> tuple[Column, Column, Column]:
    r = F.lit(p) * (n - 1)
    lo = F.floor(r).cast("long")
    hi = F.ceil(r).cast("long")
    return lo, hi, r - lo


def quantiles_table(values: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Quantiles per group as a DataFrame: ``keys`` + ``n`` + ``q0`` .. ``qk``.

    Only groups with at least one value appear. Use this form when the number
    of groups is not small; it is never collected.
    """
    keys = list(keys)
    stats = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    ranks = []
    for p in probs:
        lo, hi, _ = _positions(F.col("n"), p)
        ranks += [lo, hi]
    targets = stats.select(*keys, F.explode(F.array_distinct(F.array(*ranks))).alias("rank"))
    picked = select_ranks(values, keys, targets)
    by_rank = picked.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("_vals")
    )
    s = stats.alias("s")
    b = by_rank.alias("b")
    joined = s.join(b, [F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "inner")
    cols = [F.col(f"s.{k}").alias(k) for k in keys] + [F.col("s.n").alias("n")]
    for i, p in enumerate(probs):
        lo, hi, t = _positions(F.col("s.n"), p)
        vlo = F.element_at(F.col("b._vals"), lo)
        vhi = F.element_at(F.col("b._vals"), hi)
        cols.append(_lerp_col(vlo, vhi, t).alias(f"q{i}"))
    return joined.select(*cols)


def _rank_bounds(n: int, p: float) -> tuple[int, int, float]:
    r = p * (n - 1)
    lo = int(math.floor(r))
    return lo, int(math.ceil(r)), r - lo


ACCURACY = 10_000  # a sketched rank is off by at most one ten-thousandth of the values
MOST_INSIDE = 1_000_000  # values left in a bracket before they are counted one by one


@dataclass
class _Bracket:
    """Closed range of a column's values that holds two neighbouring ranks (from 0)."""

    column: str
    first: int
    second: int
    low: float
    high: float
    below: int  # values under ``low``
    inside: int
    settled: bool = False

    def holds(self, x: Column) -> Column:
        return (x >= F.lit(self.low)) & (x <= F.lit(self.high))


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns of ``df``, collected to the driver.

    The result has one small list per column (``None`` entries for an all-null column
    and for quantiles between opposite infinities).

    A sketch of each column brackets the wanted ranks, and one more pass counts what
    lies below and inside the brackets. That is repeated inside brackets that still hold
    many values. What is left, about a thousandth of the column or less, is counted
    value by value. No other value leaves its task.
    """
    result: dict[str, list[float | None]] = {c: [None] * len(probs) for c in columns}
    values = {c: F.nanvl(col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    if not values:
        return result
    facts = df.agg(*[f(x).alias(f"{name}{i}") for i, x in enumerate(values.values()) for name, f in (("n", F.count), ("lo", F.min), ("hi", F.max))]).first()
    brackets: dict[tuple[str, float], _Bracket] = {}
    for i, c in enumerate(columns):
        if facts[f"n{i}"]:
            for p in probs:
                first, second, _ = _rank_bounds(facts[f"n{i}"], p)
                brackets[c, p] = _Bracket(c, first, second, facts[f"lo{i}"], facts[f"hi{i}"], 0, facts[f"n{i}"])
    wide = _wide(brackets)
    while wide:
        _narrow(df, values, wide)
        wide = _wide(brackets)
    picked = _values_at_ranks(df, values, list(brackets.values()))
    for (c, p), bracket in brackets.items():
        _, _, t = _rank_bounds(facts[f"n{columns.index(c)}"], p)
        value = _lerp(picked[c, bracket.first], picked[c, bracket.second], t)
        result[c][probs.index(p)] = None if math.isnan(value) else value
    return result


def _wide(brackets: dict[tuple[str, float], _Bracket]) -> list[_Bracket]:
    return [b for b in brackets.values() if b.inside > MOST_INSIDE and b.low < b.high and not b.settled]


def _narrow(df: DataFrame, values: dict[str, Column], brackets: list[_Bracket]) -> None:
    """Tighten brackets with one sketch for each range of a column, then count around them."""
    ranges: dict[tuple[str, float, float], list[_Bracket]] = {}
    for b in brackets:
        ranges.setdefault((b.column, b.low, b.high), []).append(b)
    sketches = []
    for i, own in enumerate(ranges.values()):
        wanted = []
        for b in own:
            slack = 2 / ACCURACY + 2 / b.inside
            wanted += [max(0.0, (b.first - b.below) / b.inside - slack), min(1.0, (b.second - b.below + 1) / b.inside + slack)]
        x = values[own[0].column]
        sketches.append(F.percentile_approx(F.when(own[0].holds(x), x), wanted, ACCURACY).alias(f"s{i}"))
    found = df.agg(*sketches).first()
    tried = []
    for i, own in enumerate(ranges.values()):
        for k, b in enumerate(own):
            tried.append((b, replace(b, low=found[i][2 * k], high=found[i][2 * k + 1])))
    counts = []
    for i, (b, new) in enumerate(tried):
        x = values[b.column]
        counts += [F.count_if(x < F.lit(new.low)).alias(f"b{i}"), F.count_if(new.holds(x)).alias(f"i{i}")]
    row = df.agg(*counts).first()
    for i, (b, new) in enumerate(tried):
        below, inside = row[f"b{i}"], row[f"i{i}"]
        if below <= b.first and b.second < below + inside < below + b.inside:
            b.low, b.high, b.below, b.inside = new.low, new.high, below, inside
        else:  # one value fills the bracket, or the sketch was off: count what is there
            b.settled = True


def _values_at_ranks(df: DataFrame, values: dict[str, Column], brackets: list[_Bracket]) -> dict[tuple[str, int], float]:
    """The values at both ranks of each bracket, by (column, rank)."""
    picked = {(b.column, rank): b.low for b in brackets if b.low == b.high for rank in (b.first, b.second)}
    ranges = {(b.column, b.low, b.high): b for b in brackets if b.low < b.high}
    if not ranges:
        return picked
    wanted = [(i, rank - b.below, rank) for i, key in enumerate(ranges) for b in brackets if (b.column, b.low, b.high) == key for rank in {b.first, b.second}]
    held = [F.when(b.holds(values[b.column]), F.struct(F.lit(i).alias("range"), values[b.column].alias("value"))) for i, b in enumerate(ranges.values())]
    inside = df.select(F.inline(F.array_compact(F.array(*held)))).groupBy("range", "value").count()
    order = Window.partitionBy("range").orderBy("value")
    ends = inside.select("range", "value", (F.sum("count").over(order) - F.col("count")).alias("start"), F.sum("count").over(order).alias("end"))
    ranks = df.sparkSession.createDataFrame(wanted, "range int, place long, rank long")
    hits = ends.join(F.broadcast(ranks), "range").where("place >= start and place < end")
    names = [b.column for b in ranges.values()]
    return picked | {(names[r["range"]], r["rank"]): r["value"] for r in hits.collect()}


def long_values(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Stack numeric columns into ``keys`` + ``column`` + ``value`` rows,
    dropping NULL and NaN values."""
    pairs = ", ".join(f"'{c}', CAST({quote(c)} AS DOUBLE)" for c in columns)
    stacked = df.select(
        *[col(k).alias(k) for k in keys],
        F.expr(f"stack({len(columns)}, {pairs}) AS (column, value)"),
    )
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def fences_from_quartiles(q1: float, q3: float, k: float) -> tuple[float, float]:
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr
