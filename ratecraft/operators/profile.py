"""Profiles of a rating table: shape, column summaries, counts, histograms, trends.

All of these reduce the data with grouped aggregations (partial aggregation
first, so a hot key costs nothing extra).  Only fixed-size results reach the
driver: a min and a max to place histogram bins, and the handful of values
that exact quantiles need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators.quantiles import exact_quantiles

#: Tolerance of the bin rule, so a value on an edge falls in the lower bin.
BIN_FUZZ = 1e-8
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def table_shape(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Row count and each column's position, name and simple type name."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    described = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(types[c]).alias("data_type"))
        for i, c in enumerate(columns)])
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.explode(described).alias("c"), "n_rows").select(
        "c.position", "c.column_name", "c.data_type", "n_rows")


def column_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, missing values and, for numbers, min, quartiles, mean and max.

    Quartiles are exact with linear interpolation (see ``exact_quantiles``).
    """
    columns = list(columns or df.columns)
    kinds = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if isinstance(kinds[c], NUMERIC_TYPES)]
    quartiles = exact_quantiles(df, numeric, [0.25, 0.5, 0.75]) if numeric else {}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        aggs.append(F.count(F.col(c)).alias(f"nn{i}"))
        if c in numeric:
            v = F.col(c).cast("double")
            aggs += [F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
                     F.avg(v).alias(f"mean{i}")]
    totals = df.agg(*aggs)
    null_double = F.lit(None).cast("double")
    rows = []
    for i, c in enumerate(columns):
        if c in numeric:
            q = [F.lit(v).cast("double") for v in quartiles[c]]
            stats = [F.col(f"min{i}"), q[0], q[1], F.col(f"mean{i}"), q[2], F.col(f"max{i}")]
        else:
            stats = [null_double] * 6
        names = ["min", "q1", "median", "mean", "q3", "max"]
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col("n").alias("n"),
                             (F.col("n") - F.col(f"nn{i}")).alias("n_null"),
                             *[s.alias(nm) for s, nm in zip(stats, names)]))
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Exact distinct counts; a null value counts as one more value.

    ``columns`` maps output names to input columns.
    """
    return df.agg(*[F.count_distinct(F.struct(F.col(c))).alias(name)
                    for name, c in columns.items()])


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (null its own group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str = "rating") -> DataFrame:
    """Rows and mean ``value`` per key combination (nulls their own groups)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.avg(value).alias(f"mean_{value}"))


def _binned(df: DataFrame, x, width: float, low: float, log_edges: bool) -> DataFrame:
    w = F.lit(width)
    first_bin = F.floor(F.lit(low) / w + F.lit(0.5))
    b = F.greatest(F.ceil(x / w - F.lit(0.5) - F.lit(BIN_FUZZ)), first_bin)
    counts = df.where(x.isNotNull()).select(b.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("bin").alias("a"), F.max("bin").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("bin"))
    lower = (F.col("bin") - F.lit(0.5)) * w
    upper = (F.col("bin") + F.lit(0.5)) * w
    if log_edges:
        lower, upper = F.pow(F.lit(10.0), lower), F.pow(F.lit(10.0), upper)
    return (span.join(counts, "bin", "left")
            .select(F.col("bin").cast("bigint"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def histogram_by_width(df: DataFrame, col: str, width: float) -> DataFrame:
    """Histogram with bins ``width`` wide, centred on multiples of it.

    Bins are closed on the right, the lowest edge is included, and empty bins
    between the lowest and highest occupied ones appear with ``n = 0``.
    """
    if not width > 0:
        raise ValueError("width must be positive")
    x = F.col(col).cast("double")
    low = df.agg(F.min(x)).first()[0]
    if low is None:
        return df.sparkSession.createDataFrame([], "bin bigint, lower double, upper double, n bigint")
    return _binned(df, x, width, low, log_edges=False)


def histogram_by_count(df: DataFrame, col: str, bins: int, log10: bool = False) -> DataFrame:
    """Histogram with ``bins`` bins over the range: ``w = (max - min) / (bins - 1)``.

    A zero range gives ``w = 0.1``.  With ``log10`` the values are binned on a
    log10 scale and edges are reported back in the original units.
    """
    if bins < 2:
        raise ValueError("at least two bins are needed")
    x = F.log10(F.col(col)) if log10 else F.col(col).cast("double")
    stats = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if stats["lo"] is None:
        return df.sparkSession.createDataFrame([], "bin bigint, lower double, upper double, n bigint")
    lo, hi = stats["lo"], stats["hi"]
    width = 0.1 if hi == lo else (hi - lo) / (bins - 1)
    return _binned(df, x, width, lo, log_edges=log10)


def activity_histogram(df: DataFrame, key: str, bins: int = 30) -> DataFrame:
    """Histogram of rows per key value on a log10 scale; ``n`` counts keys."""
    return histogram_by_count(count_by_key(df, key), "n", bins, log10=True)


def smooth_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = (),
                 span: float = 0.75) -> DataFrame:
    """Local quadratic regression (tricube weights, span ``span``) of each series.

    ``df`` holds one point per ``(by..., x)``.  At each observed ``x0`` the
    bandwidth is the distance to the ``floor(span * n)``-th nearest point
    (``x0`` itself counting), and ``fitted`` is the intercept of the weighted
    quadratic fit in ``x - x0``; null with fewer than three weighted points.
    Points without ``x`` or ``y`` don't count and get no fit.

    Every point meets the others of its series, as each fit spans a fixed
    share of them.  The fit itself is weighted sums and the solution of three
    linear equations, so no series passes through Python.
    """
    by = list(by)
    points = df.select(*by, F.col(x).alias("_x"), F.col(y).alias("_y"))
    known = F.when(F.col("_x").isNotNull() & F.col("_y").isNotNull(),
                   F.struct(F.col("_x").cast("double").alias("x"), F.col("_y").cast("double").alias("y")))
    series = points.groupBy(*by).agg(F.collect_list(F.struct("_x", "_y")).alias("_all"),
                                     F.collect_list(known).alias("_known"))
    nearest = F.array_sort(F.transform("_known", lambda p: F.abs(p["x"] - F.col("_at._x"))))
    reach = F.get(nearest, F.floor(F.lit(span) * F.size("_known")).cast("int") - 1)
    pairs = (series.select(*by, "_known", F.posexplode("_all").alias("_no", "_at"))
             .select(*by, "_no", "_at", reach.alias("_h"), F.explode_outer("_known").alias("_p")))
    # Distances in bandwidths and values relative to the fitted point keep the sums well scaled.
    u = F.try_divide(F.col("_p.x") - F.col("_at._x"), F.col("_h"))
    near = pairs.select(*by, "_no", "_at", u.alias("_u"),
                        (F.col("_p.y") - F.col("_at._y")).alias("_v"),
                        F.when(F.abs(u) < 1, F.pow(1 - F.pow(F.abs(u), 3), 3)).alias("_w"))
    sums = near.groupBy(*by, "_no", "_at").agg(
        F.count("_w").alias("_n"),
        *[F.sum(F.expr("_w" + " * _u" * k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(F.expr("_w * _v" + " * _u" * k)).alias(f"t{k}") for k in range(3)])
    a, b, c = "(s2 * s4 - s3 * s3)", "(s2 * s3 - s1 * s4)", "(s1 * s3 - s2 * s2)"
    shift = F.expr(f"try_divide(t0 * {a} + t1 * {b} + t2 * {c}, s0 * {a} + s1 * {b} + s2 * {c})")
    return sums.select(*by, F.col("_at._x").alias(x), F.col("_at._y").alias(y),
                       F.when(F.col("_n") >= 3, F.col("_at._y") + shift).alias("fitted"))
