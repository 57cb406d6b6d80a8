"""Descriptive statistics: dataset profile, target description, previews.

Quantiles are linear interpolations between order statistics at position
``p * (n - 1)``. Two exact methods are offered:

* ``percentile_quantiles`` uses Spark's ``percentile`` aggregate, whose
  buffer is one entry per *distinct* value: right for low-cardinality
  features such as layer counts or one-decimal percentages.
* ``counted_quantiles`` counts rows per distinct value, range-sorts the
  counts, places the wanted positions with a small table of partition sizes
  and reads only those rows. No task ever holds more than one sorted
  partition, so it suits continuous values such as durations or byte counts
  at any scale, for many columns in one pass.

``approx_quantiles`` (``percentile_approx``) is the bounded-memory fallback.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percentile_quantiles(df: DataFrame, cols, probs) -> DataFrame:
    """One row with ``<col>_q<i>`` for every column and probability."""
    aggs = []
    for c in cols:
        for i, p in enumerate(probs):
            aggs.append(F.percentile(F.col(c), F.lit(float(p))).alias(f"{c}_q{i}"))
    return df.agg(*aggs)


def approx_quantiles(df: DataFrame, cols, probs, accuracy: int = 10_000) -> DataFrame:
    aggs = []
    for c in cols:
        for i, p in enumerate(probs):
            aggs.append(F.percentile_approx(F.col(c), float(p), accuracy).alias(f"{c}_q{i}"))
    return df.agg(*aggs)


def counted_quantiles(df: DataFrame, cols, probs) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of several columns by one distributed sort.

    The columns are stacked as ``(column, value)`` rows and counted per
    distinct value (a partial aggregate, so repeated values collapse before
    the shuffle and a hot value is one row). The counts are range-sorted
    and checkpointed; a small table of row counts per (column, partition)
    places every wanted position in a partition, and a running count inside
    that partition finds its value. No task holds more than one sorted
    partition, and the driver receives only the per-partition counts and at
    most two rows per column and probability. Returns, per column, a list
    aligned with ``probs`` (None for a column without values).
    """
    from edgeprof.session import checkpoint_dir

    cols, probs = list(cols), [float(p) for p in probs]
    spark = df.sparkSession
    checkpoint_dir(spark)
    stacked = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in cols]))
        .alias("s")).select("s.k", "s.v").filter(F.col("v").isNotNull()))
    counts = stacked.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    parts = spark.sparkContext.defaultParallelism
    # Range boundaries are sampled, so the sorted counts are checkpointed:
    # the size table and the lookup below must see the same partitions.
    ranked = (counts.repartitionByRange(parts, "k", "v").sortWithinPartitions("k", "v")
              .withColumn("_pid", F.spark_partition_id())).checkpoint()
    sizes = sorted((r["k"], r["_pid"], r["rows"]) for r in
                   ranked.groupBy("k", "_pid").agg(F.sum("n").alias("rows")).collect())
    totals: dict[str, int] = {}
    spans: dict[str, list[tuple[int, int, int]]] = {}
    for k, pid, rows in sizes:
        lo = totals.get(k, 0)
        spans.setdefault(k, []).append((pid, lo, rows))
        totals[k] = lo + rows
    wanted = []
    for k, n in totals.items():
        positions = set()
        for p in probs:
            pos = p * (n - 1)
            positions.update((int(math.floor(pos)), int(math.ceil(pos))))
        for pos in positions:
            for pid, lo, rows in spans[k]:
                if lo <= pos < lo + rows:
                    wanted.append((k, pid, pos - lo, pos))
    at: dict[tuple[str, int], float] = {}
    if wanted:
        picks = spark.createDataFrame(wanted, "k string, _pid int, _in long, _pos long")
        in_part = Window.partitionBy("k", "_pid").orderBy("v").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        needed = sorted({pid for _, pid, _, _ in wanted})
        run = (ranked.filter(F.col("_pid").isin(*needed))
               .withColumn("_end", F.sum("n").over(in_part)))
        hits = run.join(F.broadcast(picks), ["k", "_pid"]).filter(
            (F.col("_in") >= F.col("_end") - F.col("n")) & (F.col("_in") < F.col("_end")))
        at = {(r["k"], r["_pos"]): r["v"] for r in hits.select("k", "_pos", "v").collect()}
    out = {}
    for c in cols:
        n = totals.get(c, 0)
        if n == 0:
            out[c] = [None for _ in probs]
            continue
        vals = []
        for p in probs:
            pos = p * (n - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            vals.append(at[(c, lo)] + (at[(c, hi)] - at[(c, lo)]) * (pos - lo))
        out[c] = vals
    return out


def ranked_quantiles(df: DataFrame, col: str, probs) -> list[float | None]:
    """Exact interpolated quantiles of one column (see ``counted_quantiles``)."""
    return counted_quantiles(df, [col], probs)[col]


def profile_dataset(df: DataFrame, target: str) -> DataFrame:
    """Row and column counts, and type, distinct and null counts of the target."""
    target_type = dict(df.dtypes)[target]
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit(target_type).alias("target_type"),
        F.count_distinct(F.col(target)).alias("target_distinct"),
        F.count_if(F.col(target).isNull()).alias("target_nulls"))


def describe_column(df: DataFrame, col: str, method: str = "ranked") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max."""
    spark = df.sparkSession
    moments = df.agg(F.count(F.col(col)).alias("count"), F.avg(col).alias("mean"),
                     F.stddev_samp(col).alias("std"), F.min(col).cast("double").alias("min"),
                     F.max(col).cast("double").alias("max"))
    probs = (0.25, 0.5, 0.75)
    if method == "ranked":
        q = ranked_quantiles(df, col, probs)
        quart = spark.createDataFrame([tuple(q)], "q25 double, q50 double, q75 double")
    else:
        fn = percentile_quantiles if method == "percentile" else approx_quantiles
        quart = fn(df, [col], probs).select(F.col(f"{col}_q0").alias("q25"),
                                           F.col(f"{col}_q1").alias("q50"),
                                           F.col(f"{col}_q2").alias("q75"))
    return (moments.crossJoin(quart)
            .select("count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def preview(df: DataFrame, n: int, *order_by) -> DataFrame:
    """The first ``n`` rows by the given order: a top-k, planned as
    ``TakeOrderedAndProject`` (each task keeps only its own best ``n``)."""
    return df.orderBy(*order_by).limit(n)


def group_positions(df: DataFrame, keys, order, out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its ``keys`` group, by ``order``.

    The same numbers as ``row_number()`` over a window partitioned by
    ``keys``, without putting a whole group in one task: rows are
    range-partitioned and sorted by ``keys + order`` (so a hot group spans
    several partitions), each row takes its rank inside its partition from
    the increasing row id, and a small table of per-(group, partition)
    counts supplies the offset of the earlier partitions of the same group.
    ``order`` must make the order total (end it with a unique column). The
    sorted frame is materialized with a reliable checkpoint.
    """
    from edgeprof.session import checkpoint_dir

    keys, order = list(keys), list(order)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    checkpoint_dir(df.sparkSession)
    # Range boundaries come from sampling, so the sorted frame is
    # checkpointed: every later use sees the same partitions and row ids.
    ranked = (df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id())).checkpoint()
    pieces = ranked.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_rid").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranked.join(offsets.select(*keys, "_pid", "_off", "_first"), [*keys, "_pid"])
    pos = (F.col("_rid") - F.col("_first") + 1 + F.col("_off")).cast("long")
    return joined.withColumn(out, pos).drop("_pid", "_rid", "_off", "_first")


def prior_max(df: DataFrame, keys, order, value: str, out: str,
              partitions: int | None = None) -> DataFrame:
    """``out``: the greatest ``value`` over the earlier rows of the same
    ``keys`` group by ``order`` (null for a group's first row).

    The same numbers as ``max(value)`` over a window partitioned by ``keys``
    and framed ``(unboundedPreceding, -1)``, without putting a whole group in
    one task: rows are range-partitioned and sorted by ``keys + order`` (a
    hot group spans several partitions), each row takes the running maximum
    before it inside its piece of the group, and a small table of
    per-(group, partition) maxima carries the maximum of the group's earlier
    partitions. ``order`` must make the order total. The sorted frame is
    materialized with a reliable checkpoint.
    """
    from edgeprof.session import checkpoint_dir

    keys, order = list(keys), list(order)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    checkpoint_dir(df.sparkSession)
    # Range boundaries come from sampling, so the sorted frame is
    # checkpointed: the maxima table and the rows must see the same pieces.
    ranked = (df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn("_pid", F.spark_partition_id())).checkpoint()
    pieces = ranked.groupBy(*keys, "_pid").agg(F.max(value).alias("_pmax"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select(*keys, "_pid", F.max("_pmax").over(earlier).alias("_carry"))
    inside = (Window.partitionBy(*keys, "_pid").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranked.withColumn("_in", F.max(value).over(inside))
            .join(carried, [*keys, "_pid"])
            .withColumn(out, F.greatest("_carry", "_in"))
            .drop("_pid", "_carry", "_in"))


def group_quantiles(df: DataFrame, keys, value: str, unique: str, probs) -> DataFrame:
    """Per group of ``keys``, its number of rows (``rows``) and the exact interpolated
    quantiles ``q0``, ``q1``... of ``value``, which is never null.

    Rows are placed by a distributed sort (``group_positions``), so no task holds a whole
    group. ``unique`` tells rows with equal values apart."""
    keys = list(keys)
    placed = group_positions(df.select(*keys, value, unique), keys, [value, unique], out="_pos")
    sizes = placed.groupBy(*keys).agg(F.max("_pos").alias("rows"))
    ats = [F.lit(float(p)) * (F.col("rows") - 1) + 1 for p in probs]
    wanted = [F.col("_pos") == end(at) for at in ats for end in (F.floor, F.ceil)]
    near = placed.join(sizes, keys).filter(F.array_contains(F.array(*wanted), True))

    def quantile(at: Column) -> Column:
        low, high = (F.max(F.when(F.col("_pos") == end(at), F.col(value))) for end in (F.floor, F.ceil))
        return low + (high - low) * F.max(at - F.floor(at))

    return near.groupBy(*keys).agg(F.max("rows").alias("rows"),
                                   *[quantile(at).alias(f"q{k}") for k, at in enumerate(ats)])
