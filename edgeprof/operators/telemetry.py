"""Device telemetry: monitoring samples to per-device CPU, disk and inventory.

A series is a metric name with its label map. CPU use is the idle counter's
per-second increase per one-minute window (counter resets count the new
value as the increase); disk use pairs the latest available and total bytes
of the root filesystem per label set and minute; the inventory is the latest
device-model record per node. Everything is window functions partitioned by
series and window, and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeprof.functions.durations import utc_day, utc_hour
from edgeprof.functions.numbers import finite_double, quantize_cpu, quantize_disk
from edgeprof.operators.stats import prior_max

CPU_METRIC = "node_cpu_seconds_total"
AVAIL_METRIC = "node_filesystem_avail_bytes"
SIZE_METRIC = "node_filesystem_size_bytes"
INVENTORY_METRIC = "char_node_device_model"
WINDOW = "1 minute"


def parse_samples(samples: DataFrame) -> DataFrame:
    """Typed samples: values that are finite numbers, one row per
    ``(metric, labels, ts)`` (re-sent copies collapse; if two values share a
    timestamp the greater is kept)."""
    typed = samples.withColumn("value", finite_double("value")).filter(F.col("value").isNotNull())
    return (typed.groupBy("metric", "labels", "ts").agg(F.max("value").alias("value"))
            .select("metric", "labels", "ts", "value"))


def label(name: str) -> Column:
    return F.col("labels").getItem(name)


def series_key(labels: str = "labels") -> Column:
    """A sortable identity of a label map: its entries sorted by key."""
    return F.array_sort(F.map_entries(F.col(labels)))


def window_start(ts: str | Column = "ts", width: str = WINDOW) -> Column:
    return F.window(F.col(ts) if isinstance(ts, str) else ts, width).start


def counter_rate(parsed: DataFrame, metric: str = CPU_METRIC, width: str = WINDOW) -> DataFrame:
    """Per series and tumbling window: ``rate = increase / observed span``.

    A delta is ``next - prev``, or ``next`` when the counter dropped (a
    reset). Windows with fewer than two samples give no row."""
    s = (parsed.filter(F.col("metric") == metric)
         .withColumn("window_start", window_start("ts", width))
         .withColumn("_series", series_key()))
    w = Window.partitionBy("metric", "_series", "window_start").orderBy("ts")
    prev = F.lag("value").over(w)
    delta = F.when(prev.isNull(), F.lit(None)).when(F.col("value") < prev, F.col("value")) \
        .otherwise(F.col("value") - prev)
    d = s.withColumn("delta", delta)
    agg = d.groupBy("metric", "_series", "window_start").agg(
        F.first("labels").alias("labels"), F.sum("delta").alias("increase"), F.count(F.lit(1)).alias("n_samples"),
        F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    span = (F.unix_micros("t1") - F.unix_micros("t0")) / F.lit(1e6)
    return (agg.filter(F.col("n_samples") >= 2)
            .select("labels", "window_start",
                    F.when(span > 0, F.col("increase") / span).alias("rate"), "n_samples"))


def cpu_usage(rates: DataFrame, mode: str | None = "idle") -> DataFrame:
    """``100 - 100 * avg(rate)`` of the idle series per instance and window,
    rounded to one decimal then truncated. ``mode=None`` averages every mode."""
    r = rates if mode is None else rates.filter(label("mode") == mode)
    return (r.groupBy(label("instance").alias("instance"), "window_start")
            .agg(F.avg("rate").alias("_r"))
            .select("instance", "window_start", quantize_cpu(100 - 100 * F.col("_r")).alias("cpu_pct")))


def disk_usage(parsed: DataFrame, mountpoint: str = "/", width: str = WINDOW) -> DataFrame:
    """Root filesystem use per instance and window.

    Latest sample per label set and window; available and total bytes pair
    on identical other labels; ``(1 - avail/size) * 100`` rounded to one
    decimal (null when size is 0); the greatest value per instance."""
    fs = (parsed.filter(F.col("metric").isin(AVAIL_METRIC, SIZE_METRIC)
                        & (label("mountpoint") == mountpoint)
                        & F.coalesce(label("fstype") != "rootfs", F.lit(True)))
          .withColumn("window_start", window_start("ts", width)))
    latest = fs.groupBy("metric", "labels", "window_start").agg(
        F.max_by("value", "ts").alias("value"))
    paired = latest.groupBy("labels", "window_start").agg(
        F.max(F.when(F.col("metric") == AVAIL_METRIC, F.col("value"))).alias("avail"),
        F.max(F.when(F.col("metric") == SIZE_METRIC, F.col("value"))).alias("size"))
    pct = F.when(F.col("size") != 0, quantize_disk((1 - F.col("avail") / F.col("size")) * 100))
    return (paired.filter(F.col("avail").isNotNull() & F.col("size").isNotNull())
            .groupBy(label("instance").alias("instance"), "window_start")
            .agg(F.max(pct).alias("disk_pct")))


def device_inventory(samples: DataFrame) -> DataFrame:
    """Latest inventory labels per node: node, instance, class, model, uuid."""
    inv = samples.filter((F.col("metric") == INVENTORY_METRIC)
                         & label("char_node_name").isNotNull())
    rec = F.struct(label("instance").alias("instance"), label("char_node_class").alias("class"),
                   label("char_node_device_model_name").alias("device_model"),
                   label("char_node_uuid").alias("node_uuid"))
    latest = inv.groupBy(label("char_node_name").alias("node")).agg(
        F.max_by(rec, F.col("ts")).alias("r"))
    return latest.select("node", "r.instance", "r.class", "r.device_model", "r.node_uuid")


def device_snapshot(inventory: DataFrame, cpu: DataFrame, disk: DataFrame) -> DataFrame:
    """Each inventory node with the CPU and disk value of its instance's
    latest window (null if none) and the list of missing metrics."""
    last_cpu = cpu.groupBy("instance").agg(F.max_by("cpu_pct", "window_start").alias("cpu_pct"))
    last_disk = disk.groupBy("instance").agg(F.max_by("disk_pct", "window_start").alias("disk_pct"))
    snap = inventory.join(last_cpu, "instance", "left").join(last_disk, "instance", "left")
    missing = F.filter(F.array(F.when(F.col("cpu_pct").isNull(), F.lit("cpu")),
                               F.when(F.col("disk_pct").isNull(), F.lit("disk"))),
                       lambda x: x.isNotNull())
    return snap.select("node", "instance", "class", "device_model", "node_uuid", "cpu_pct",
                       "disk_pct", missing.alias("missing"))


def fleet_daily_utilization(inventory: DataFrame, cpu: DataFrame, disk: DataFrame) -> DataFrame:
    """Daily average and peak CPU and average disk per node (UTC days)."""
    nodes = inventory.select("node", "instance")
    c = (cpu.join(nodes, "instance").groupBy("node", utc_day("window_start").alias("day"))
         .agg(F.avg("cpu_pct").alias("avg_cpu"), F.max("cpu_pct").alias("max_cpu"),
              F.count(F.lit(1)).alias("windows")))
    d = (disk.join(nodes, "instance").groupBy("node", utc_day("window_start").alias("day"))
         .agg(F.avg("disk_pct").alias("avg_disk")))
    return (c.join(d, ["node", "day"], "full")
            .select("node", "day", "avg_cpu", "max_cpu", "avg_disk",
                    F.coalesce("windows", F.lit(0)).cast("long").alias("windows")))


def late_samples(samples: DataFrame, order_col: str = "arrival") -> DataFrame:
    """Samples that arrive after a later-stamped sample of the same series.

    ``order_col`` is the arrival order (file position). Lateness is the
    series' greatest timestamp seen before arrival minus the sample's own.
    A busy series may hold a large share of all samples, so the running
    maximum is a range sort with carried partition maxima (``prior_max``),
    not a window holding a whole series in one task."""
    keyed = samples.withColumn("_series", series_key())
    seen = prior_max(keyed, ["metric", "_series"], [order_col], "ts", "_seen")
    lateness = (F.unix_micros("_seen") - F.unix_micros("ts")) / F.lit(1e6)
    return (seen.withColumn("lateness_s", lateness).filter(F.col("lateness_s") > 0)
            .drop("_series", "_seen"))


def gpu_usage(gpu_samples: DataFrame) -> DataFrame:
    """Temperature, utilization and memory percent of the last GPU listed."""
    last = F.try_element_at(F.col("gpus"), F.lit(-1))
    total = last.getField("memory.total")
    return gpu_samples.select(
        "sample_id", "node", "ts",
        last.getField("temperature.gpu").alias("temperature"),
        last.getField("utilization.gpu").alias("utilization"),
        F.when(total != 0, 100 * last.getField("memory.used") / total).alias("mem_pct"))


def gpu_by_node_hour(usage: DataFrame) -> DataFrame:
    return (usage.filter(F.col("temperature").isNotNull())
            .groupBy("node", utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("avg_temp"),
                 F.max("temperature").alias("max_temp"), F.avg("utilization").alias("avg_util")))
