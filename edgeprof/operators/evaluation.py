"""Backtesting device placement against measured evaluation runs.

Each evaluation device writes its own log; the i-th valid run of every
device for a model forms one aligned run. For each aligned run the actual
fastest device is compared with the predictor's choice and a seeded random
pick. The manifest of evaluation devices is a small fixed list, so it is
broadcast (its size is checked first); everything else is joins, windows
partitioned by (model, device) and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeprof.functions.durations import duration_seconds
from edgeprof.functions.numbers import finite_double
from edgeprof.operators.stats import group_positions

# Largest device manifest that is broadcast; a bigger one is joined normally.
MANIFEST_BROADCAST_ROWS = 100_000
RANDOM_SEED = 42


def small(df: DataFrame, max_rows: int = MANIFEST_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check is a ``limit(max_rows + 1)`` count, so it never scans more than
    the bound."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def parse_eval(eval_logs: DataFrame) -> DataFrame:
    """Adds ``cpu``, ``disk``, ``seconds`` and the first failing ``reason``."""
    cpu = finite_double("cpu_usage")
    disk = finite_double("disk_usage")
    secs = duration_seconds("execution_time")
    return (eval_logs.withColumn("cpu", cpu).withColumn("disk", disk).withColumn("seconds", secs)
            .withColumn("reason", F.when(F.col("cpu").isNull(), F.lit("bad_cpu"))
                        .when(F.col("disk").isNull(), F.lit("bad_disk"))
                        .when(F.col("seconds").isNull(), F.lit("bad_duration"))))


def filter_parseable(eval_logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid evaluation rows and rejected ones (with ``reason``)."""
    parsed = parse_eval(eval_logs)
    return parsed.filter(F.col("reason").isNull()), parsed.filter(F.col("reason").isNotNull())


def tag_devices(eval_logs: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each log row with its device code, label and ordinal; and the manifest
    paths that have no log. Rows from files outside the manifest drop out."""
    m = manifest.select(F.col("path").alias("device_file"), F.col("device").alias("device_code"),
                        "device_label", "device_ord")
    tagged = eval_logs.join(small(m), "device_file")
    present = eval_logs.select("device_file").distinct()
    missing = m.join(present, "device_file", "left_anti").select(F.col("device_file").alias("path"),
                                                                 "device_label", "device_ord")
    return tagged, missing


def index_runs(valid: DataFrame, key: str = "device_file") -> DataFrame:
    """``run_idx``: position of each valid run within its (device, model) log,
    by ``line_no``. One model may hold a large share of all runs, so the
    numbering is a distributed range sort with per-partition offsets rather
    than a window that would put a whole (device, model) log in one task."""
    return group_positions(valid, [key, "model_name"], ["line_no", "eval_id"], out="run_idx")


def align_runs(indexed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Aligned runs: ``(model_name, run_idx, device_ord, eval_id, seconds, ...)``
    for ``run_idx <= n(model)``, where n is the least valid-run count over
    every manifest device (0 when a device has no run)."""
    counts = indexed.groupBy("model_name", "device_ord").agg(F.max("run_idx").alias("c"))
    models = indexed.select("model_name").distinct()
    devices = small(manifest.select("device_ord"))
    grid = models.crossJoin(devices)
    n = (grid.join(counts, ["model_name", "device_ord"], "left")
         .groupBy("model_name").agg(F.min(F.coalesce("c", F.lit(0))).alias("n")))
    return indexed.join(n, "model_name").filter(F.col("run_idx") <= F.col("n")).drop("n")


def number_runs(aligned: DataFrame) -> DataFrame:
    """``run_number``: ``run_idx`` plus the aligned-run count of all models
    with a smaller name. The running sum is over the per-model table (one row
    per model), joined back by model; it is broadcast only below the
    manifest bound."""
    runs = aligned.select("model_name", "run_idx").distinct()
    per_model = runs.groupBy("model_name").agg(F.count(F.lit(1)).alias("k"))
    w = Window.orderBy("model_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_model.select("model_name",
                               F.coalesce(F.sum("k").over(w), F.lit(0)).alias("offset"))
    return (runs.join(small(offsets), "model_name")
            .select("model_name", "run_idx", (F.col("run_idx") + F.col("offset")).alias("run_number")))


def attach_characteristics(eval_rows: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows matched to the catalogue by exact model name (with its seven
    static features), and the distinct unmatched names."""
    cat = catalog.select("model_name", "conv_layers", "pool_layers", "fully_conn_layers",
                         "filter_details", "total_parameters", "disk_io_read_bytes",
                         "disk_io_write_bytes")
    matched = eval_rows.join(small(cat), "model_name")
    unknown = (eval_rows.select("model_name").distinct()
               .join(cat.select("model_name"), "model_name", "left_anti"))
    return matched, unknown


def random_pick(n_devices: int, seed: int = RANDOM_SEED) -> F.Column:
    """Uniform device ordinal per (model, run): a seeded hash mod the count."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("model_name"), F.col("run_idx")),
                  F.lit(n_devices)).cast("int")


def _argmin(value: str) -> F.Column:
    return F.min_by(F.col("device_ord"), F.struct(F.col(value), F.col("device_ord")))


def run_winners(aligned: DataFrame, value: str = "seconds",
                predicted: str | None = "prediction") -> DataFrame:
    """Per aligned run: actual fastest ordinal (least seconds) and, when
    given, predicted fastest (least prediction); ties to lower ordinal.
    Rows with a null score are ignored for that choice."""
    aggs = [F.min_by(F.col("device_ord"), F.struct(F.col(value), F.col("device_ord")))
            .alias("actual_ord")]
    if predicted:
        aggs.append(F.min_by(F.when(F.col(predicted).isNotNull(), F.col("device_ord")),
                             F.struct(F.col(predicted).isNull(), F.col(predicted),
                                      F.col("device_ord"))).alias("predicted_ord"))
    return aligned.filter(F.col(value).isNotNull()).groupBy("model_name", "run_idx").agg(*aggs)


def random_baseline(winners: DataFrame, n_devices: int, seed: int = RANDOM_SEED) -> DataFrame:
    return winners.withColumn("pick", random_pick(n_devices, seed)).withColumn(
        "was_fastest", F.col("pick") == F.col("actual_ord"))


def decisions(winners: DataFrame, numbers: DataFrame, manifest: DataFrame,
              n_devices: int, seed: int = RANDOM_SEED) -> DataFrame:
    """The seven-column decision table."""
    labels = small(manifest.select("device_ord", "device_label"))
    rb = random_baseline(winners, n_devices, seed).join(numbers, ["model_name", "run_idx"])

    def label(col: str, out: str) -> DataFrame:
        return labels.select(F.col("device_ord").alias(col), F.col("device_label").alias(out))

    return (rb.join(label("actual_ord", "actual_fastest_device"), "actual_ord", "left")
            .join(label("predicted_ord", "predicted_fastest_device"), "predicted_ord", "left")
            .join(label("pick", "random_selection_device"), "pick", "left")
            .select(F.col("model_name").alias("model"), "run_number", "actual_fastest_device",
                    "predicted_fastest_device", "random_selection_device",
                    (F.col("predicted_ord") == F.col("actual_ord")).alias("prediction_was_correct"),
                    F.col("was_fastest").alias("random_was_fastest")))


def placement_regret(scored: DataFrame) -> DataFrame:
    """Per model, the seconds lost by running on the device with the least prediction.

    ``scored`` has one row for each aligned run and device. ``fastest_s``, ``mean_s`` and
    ``chosen_s`` add up the least, the mean and the chosen device's seconds of every run;
    ``best_device`` is the one that would have been fastest for all runs of the model
    together. Ties go to the lower ordinal."""
    runs = (scored.groupBy("model_name", "run_idx")
            .agg(F.min("seconds").alias("fastest"), F.avg("seconds").alias("mean"),
                 F.min_by("seconds", F.struct("prediction", "device_ord")).alias("chosen"))
            .groupBy("model_name").agg(F.count(F.lit(1)).alias("runs"), *[
                F.sum(c).alias(f"{c}_s") for c in ("fastest", "mean", "chosen")]))
    best = (scored.groupBy("model_name", "device_ord", "device_label").agg(F.sum("seconds").alias("total"))
            .groupBy("model_name").agg(F.min(F.struct("total", "device_ord", "device_label")).alias("best")))
    return runs.join(best, "model_name").select(
        "model_name", "runs", "fastest_s", "mean_s", "chosen_s", (F.col("chosen_s") - F.col("fastest_s")).alias("regret_s"),
        F.col("best.device_label").alias("best_device"), F.col("best.total").alias("best_device_s"))


def placement_accuracy(decisions_df: DataFrame, n_devices: int) -> DataFrame:
    """Runs, hits and percentages for predictor and random pick, and the
    expected random percentage ``100 / devices``."""
    runs = F.count(F.lit(1))
    ph = F.count_if(F.col("prediction_was_correct"))
    rh = F.count_if(F.col("random_was_fastest"))
    return decisions_df.agg(
        runs.alias("runs"), ph.alias("predictor_hits"), rh.alias("random_hits"),
        F.when(runs > 0, 100.0 * ph / runs).alias("predictor_pct"),
        F.when(runs > 0, 100.0 * rh / runs).alias("random_pct"),
        F.lit(100.0 / n_devices if n_devices else None).cast("double").alias("expected_pct"))
