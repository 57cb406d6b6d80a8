"""Cleaning measured inference runs into training rows.

Run logs arrive session by session with dirt: device spellings, unparseable
durations, parameter counts written as ``123.0`` and re-sent copies of whole
rows (same ``run_id``). These operators are plain column expressions,
filters and aggregates, so Catalyst pushes them into the Parquet scan and
plans partial aggregation before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeprof.functions.devices import KNOWN_DEVICES, encode_device, normalize_device
from edgeprof.functions.durations import duration_seconds
from edgeprof.functions.numbers import integer_text
from edgeprof.operators.stats import group_quantiles

# The ten predictor features, in the order training, serving and backtest
# all use.
FEATURES = (
    "conv_layers", "device_load_percent", "disk_io_read_bytes", "disk_io_write_bytes",
    "device_disk_usage_percent", "filter_details", "fully_conn_layers", "device",
    "pool_layers", "total_parameters",
)

# The eight numeric features that are imputed and robust-scaled.
NUMERIC_FEATURES = (
    "conv_layers", "device_load_percent", "disk_io_read_bytes", "disk_io_write_bytes",
    "device_disk_usage_percent", "fully_conn_layers", "pool_layers", "total_parameters",
)

# Lower and upper bounds of the normalized-load band that training drops.
LOAD_BAND = (35.0, 65.0)
TOTAL_CORES = 4


def dedupe_runs(runs: DataFrame, key: str = "run_id") -> DataFrame:
    """One row per run: re-sent copies carry the same key and equal values."""
    return runs.dropDuplicates([key])


def normalized_load(cores="device_cpu_cores", load="device_load_percent",
                    total_cores: int = TOTAL_CORES) -> Column:
    """``cores * load / total``, where 0 cores means all of them."""
    cores_c = F.col(cores) if isinstance(cores, str) else cores
    load_c = F.col(load) if isinstance(load, str) else load
    used = F.when(cores_c == 0, F.lit(total_cores)).otherwise(cores_c)
    return (used * load_c / F.lit(float(total_cores))).cast("double")


def normalize_load(runs: DataFrame, out: str = "norm_load") -> DataFrame:
    """Adds the normalized load; a null core count or load gives null."""
    return runs.withColumn(out, normalized_load())


def filter_load_band(runs: DataFrame, col: str = "norm_load",
                     lo: float = LOAD_BAND[0], hi: float = LOAD_BAND[1]) -> DataFrame:
    """Keeps rows whose load is strictly below ``lo`` or above ``hi``.

    Rows on either bound and rows with a null load are dropped."""
    return runs.filter((F.col(col) < lo) | (F.col(col) > hi))


def with_target(runs: DataFrame, text: str = "execution_time", out: str = "target_s") -> DataFrame:
    return runs.withColumn(out, duration_seconds(text))


def drop_missing_target(runs: DataFrame, col: str = "target_s", check_empty: bool = True) -> DataFrame:
    """Removes rows whose target did not parse. An empty result is an error.

    The emptiness check is a single ``limit(1)`` probe, not a count.
    """
    kept = runs.filter(F.col(col).isNotNull())
    if check_empty and not kept.select(col).limit(1).collect():
        raise ValueError("no run has a parseable execution time")
    return kept


def validate_devices(runs: DataFrame, col: str = "device") -> tuple[DataFrame, DataFrame]:
    """Splits runs into those whose device is exactly a known kind and the rest.

    Case and blanks matter; null is rejected. The rejected side carries
    ``reason = 'bad_device'``."""
    ok = F.coalesce(F.col(col).isin(*KNOWN_DEVICES), F.lit(False))
    flagged = runs.withColumn("ok", ok)
    good = flagged.filter("ok").drop("ok")
    bad = flagged.filter(~F.col("ok")).drop("ok").withColumn("reason", F.lit("bad_device"))
    return good, bad


def typed_runs(runs: DataFrame) -> DataFrame:
    """The typed run table: device normalized, duration in seconds and the
    parameter count as an integer (``123.0`` accepted)."""
    return (runs
            .withColumn("device", normalize_device("device"))
            .withColumn("duration_s", duration_seconds("execution_time"))
            .withColumn("total_parameters", integer_text("total_parameters")))


INGEST_COLUMNS = (
    "run_id", "session_id", "model_name", "device", "execution_number", "device_cpu_cores",
    "device_load_percent", "device_disk_usage_percent", "gpu_usage_percent",
    "disk_io_read_bytes", "disk_io_write_bytes", "start_timestamp", "end_timestamp",
    "duration_s", "total_parameters", "conv_layers", "pool_layers", "fully_conn_layers",
    "filter_details", "network_type",
)


def ingest_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted typed runs (one per ``run_id``) and quarantined raw rows.

    A row is accepted when its device, trimmed and lower-cased, is a known
    kind; the normalized text becomes the device. Everything else is
    quarantined with ``reason = 'bad_device'``."""
    norm = normalize_device("device")
    accepted_flag = F.coalesce(norm.isin(*KNOWN_DEVICES), F.lit(False))
    flagged = runs.withColumn("_accepted", accepted_flag)
    accepted = dedupe_runs(typed_runs(flagged.filter("_accepted"))).select(*INGEST_COLUMNS)
    quarantine = (dedupe_runs(flagged.filter(~F.col("_accepted")))
                  .drop("_accepted").withColumn("reason", F.lit("bad_device")))
    return accepted, quarantine


def clean_runs(runs: DataFrame) -> DataFrame:
    """Distinct runs with normalized device and parsed duration in ``seconds``."""
    return (dedupe_runs(runs)
            .withColumn("device", normalize_device("device"))
            .withColumn("seconds", duration_seconds("execution_time")))


def latency_by_model_device(runs: DataFrame) -> DataFrame:
    """Run count and mean, min and max seconds per model and device."""
    timed = clean_runs(runs).filter(F.col("seconds").isNotNull())
    return (timed.groupBy("model_name", "device")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("seconds").alias("mean_s"),
                 F.min("seconds").alias("min_s"), F.max("seconds").alias("max_s")))


def latency_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of seconds per model and device.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error ``1/accuracy``), so a hot model never buffers all its values."""
    timed = clean_runs(runs).filter(F.col("seconds").isNotNull())
    return (timed.groupBy("model_name", "device")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.percentile_approx("seconds", 0.5, accuracy).alias("p50_s"),
                 F.percentile_approx("seconds", 0.95, accuracy).alias("p95_s")))


def load_sensitivity(runs: DataFrame, width: int = 10) -> DataFrame:
    """Mean seconds per model, device and ``width``-point band of normalized load."""
    timed = (normalize_load(clean_runs(runs))
             .filter(F.col("seconds").isNotNull() & F.col("norm_load").isNotNull()))
    band = (F.floor(F.col("norm_load") / width) * width).cast("int")
    return (timed.groupBy("model_name", "device", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("seconds").alias("mean_s")))


PART_OF_MODEL = r"(?s)^(.*)_part([1-9][0-9]*)\.onnx$"


def compare_split_latency(accepted: DataFrame) -> DataFrame:
    """Median seconds of the whole model and of its parts one after another, per model and device.

    ``accepted`` are runs as ``ingest_runs`` accepts them. ``<stem>_part<n>.onnx`` is part ``n``
    of ``<stem>.onnx``. Only devices that ran the whole model and every part from 1 to the
    highest one known anywhere give a row."""
    stem, number = (F.regexp_extract("model_name", PART_OF_MODEL, k) for k in (1, 2))
    timed = accepted.filter("duration_s IS NOT NULL").select(
        F.when(number == "", F.col("model_name")).otherwise(F.concat(stem, F.lit(".onnx"))).alias("model_name"),
        F.when(number == "", 0.0).otherwise(number.try_cast("double")).alias("part"), "device", "duration_s", "run_id")
    medians = group_quantiles(timed, ["model_name", "part", "device"], "duration_s", "run_id", [0.5])
    highest = medians.groupBy("model_name").agg(F.max("part").alias("parts"))
    whole = F.col("part") == 0
    return (medians.groupBy("model_name", "device")
            .agg(F.count_if(~whole).alias("found"), F.max(F.when(whole, F.col("rows"))).alias("whole_runs"),
                 F.max(F.when(whole, F.col("q0"))).alias("whole_s"), F.sum(F.when(~whole, F.col("q0"))).alias("parts_s"))
            .join(highest, "model_name").filter("parts > 0 AND found = parts AND whole_runs IS NOT NULL")
            .select("model_name", "device", F.col("parts").cast("int").alias("parts"), "whole_runs", "whole_s", "parts_s",
                    F.when(F.col("whole_s") != 0, F.col("parts_s") / F.col("whole_s")).alias("ratio")))


def find_outlier_runs(accepted: DataFrame, width: int = 10, reach: float = 1.5) -> DataFrame:
    """Runs far outside the quartiles of runs alike: same model, device and band of normalized load.

    Far means more than ``reach`` times the distance between the quartiles, and a microsecond."""
    alike = ["model_name", "device", "band"]
    timed = (normalize_load(accepted).filter("duration_s IS NOT NULL AND norm_load IS NOT NULL")
             .select("run_id", "model_name", "device", (F.floor(F.col("norm_load") / width) * width).cast("int").alias("band"),
                     "duration_s"))
    spread = reach * (F.col("q1") - F.col("q0"))
    limits = group_quantiles(timed, alike, "duration_s", "run_id", [0.25, 0.75]).select(
        *alike, (F.col("q0") - spread).alias("low_s"), (F.col("q1") + spread).alias("high_s"))
    return (timed.join(limits, alike)
            .filter("duration_s < low_s - 1e-6 OR duration_s > high_s + 1e-6")
            .select("run_id", *alike, "duration_s", "low_s", "high_s"))


def duplicate_run_report(runs: DataFrame) -> DataFrame:
    """Runs logged more than once, with the log file and the copy count."""
    return (runs.groupBy("run_id")
            .agg(F.first("log_file", ignorenulls=True).alias("log_file"),
                 F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def session_summary(runs: DataFrame) -> DataFrame:
    """Per collector session: model, device, runs, first and last start and
    the number of unparseable durations."""
    distinct = dedupe_runs(runs).withColumn("seconds", duration_seconds("execution_time"))
    return (distinct.groupBy("session_id")
            .agg(F.first("model_name", ignorenulls=True).alias("model_name"),
                 F.first("device", ignorenulls=True).alias("device"),
                 F.count(F.lit(1)).alias("runs"),
                 F.min("start_timestamp").alias("first_start"),
                 F.max("start_timestamp").alias("last_start"),
                 F.count_if(F.col("seconds").isNull()).alias("bad_durations")))


def union_logs(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; a column absent from a frame is null there."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def encoded_runs(runs: DataFrame, unknown: int = -1) -> DataFrame:
    return runs.withColumn("device_code", encode_device("device", unknown))


def banded_training_rows(runs: DataFrame, check_empty: bool = True) -> DataFrame:
    """The steps of training preparation before imputation, in order:
    distinct runs, device code, normalized load, band filter, target parse,
    drop of missing targets, and typed features.

    Columns: ``run_id``, the ten features (``device`` is the code) and
    ``target_s``.
    """
    rows = (dedupe_runs(runs)
            .withColumn("device", encode_device("device"))
            .withColumn("device_load_percent", normalized_load())
            .filter((F.col("device_load_percent") < LOAD_BAND[0])
                    | (F.col("device_load_percent") > LOAD_BAND[1]))
            .withColumn("target_s", duration_seconds("execution_time")))
    rows = drop_missing_target(rows, check_empty=check_empty)
    numeric = {c: F.col(c).cast("double") for c in NUMERIC_FEATURES if c != "total_parameters"}
    return rows.select(
        "run_id",
        *[(integer_text("total_parameters", "double") if c == "total_parameters"
           else numeric[c] if c in numeric
           else F.col(c).cast("int") if c == "device"
           else F.col(c).cast("double")).alias(c) for c in FEATURES],
        "target_s")


def impute_mean(df: DataFrame, cols=NUMERIC_FEATURES) -> DataFrame:
    """Nulls in ``cols`` replaced by the column mean of the non-null values.

    The means are one global aggregate (a single row), joined back by a
    broadcast cross join of that one row; an all-null column stays null."""
    means = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    filled = df.crossJoin(F.broadcast(means))
    return filled.select(*[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in cols
                           else F.col(c) for c in df.columns])


def impute_mode(df: DataFrame, col: str) -> DataFrame:
    """Nulls in ``col`` replaced by its most frequent value, the smallest on
    ties; an all-null column stays null."""
    counts = (df.filter(F.col(col).isNotNull()).groupBy(col).count())
    mode = counts.agg(F.min_by(F.col(col), F.struct(-F.col("count"), F.col(col))).alias("_mode"))
    filled = df.crossJoin(F.broadcast(mode))
    return filled.select(*[F.coalesce(F.col(c), F.col("_mode")).alias(c) if c == col
                           else F.col(c) for c in df.columns])


def prepare_training_set(runs: DataFrame, check_empty: bool = True,
                         materialize: bool = True) -> DataFrame:
    """Training rows: the banded rows with the eight numeric features
    mean-imputed; ``filter_details`` keeps its nulls.

    The means need every kept row before any row can be filled, so with
    ``materialize`` the banded rows (already deduplicated, filtered and cut
    to twelve columns) are checkpointed once and both passes read them,
    instead of scanning and deduplicating the run table twice."""
    banded = banded_training_rows(runs, check_empty=False)
    if materialize:
        from edgeprof.session import checkpoint_dir
        checkpoint_dir(runs.sparkSession)
        banded = banded.checkpoint()
    if check_empty and not banded.select("run_id").limit(1).collect():
        raise ValueError("no run has a parseable execution time")
    return impute_mean(banded)


def assemble_runs(samples: DataFrame, timings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Log rows from their parts: a resource sample, its timing and the
    model's static structure.

    Samples and timings meet on ``(model_name, device, session_id,
    execution_number)`` -- the execution number restarts in every session --
    and the structure joins by model name (a left join, so runs of models
    missing from the catalogue keep null structure). A run without a device
    meets the timing without one."""
    keys = ["model_name", "device", "session_id", "execution_number"]
    times = timings.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (samples.join(times, same, "inner").drop(*[f"_{k}" for k in keys])
            .join(catalog, "model_name", "left"))
