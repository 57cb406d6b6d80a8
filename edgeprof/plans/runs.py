"""Jobs over the measured-run logs: cleaning, typing, summaries and sinks.

Every job takes a session and the folder holding the raw tables, reads
``run_logs`` lazily and returns a DataFrame. Jobs with outputs write them
to a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.functions.devices import encode_device
from edgeprof.functions.durations import duration_seconds, elapsed_text
from edgeprof.operators import runs as R
from edgeprof.operators import stats
from edgeprof.plans.sql import duration_sql
from edgeprof.session import run_folder
from edgeprof.sources.run_logs import parse_run_logs, read_written_run_logs, write_run_logs as write_logs
from edgeprof.sources.tables import read_table


def _runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "run_logs")


def encode_device_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training device code of every logged run (copies kept)."""
    return _runs(spark, sf_dir).select("run_id", encode_device("device").alias("device_code"))


ENCODE_DEVICE_SQL = """
SELECT run_id, CAST(CASE lower(device) WHEN 'raspberrypi' THEN 0 WHEN 'jetson' THEN 1 ELSE -1 END
                    AS INTEGER) AS device_code
FROM run_logs"""


def normalize_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stress load scaled by the share of the four cores used."""
    return _runs(spark, sf_dir).select("run_id", R.normalized_load().alias("norm_load"))


NORM_LOAD_SQL = ("CAST(CASE WHEN device_cpu_cores = 0 THEN 4 ELSE device_cpu_cores END"
                 " * device_load_percent / 4.0 AS DOUBLE)")

NORMALIZE_LOAD_SQL = f"SELECT run_id, {NORM_LOAD_SQL} AS norm_load FROM run_logs"


def filter_load_band_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs outside the middle load band (below 35 or above 65)."""
    runs = R.normalize_load(_runs(spark, sf_dir))
    return R.filter_load_band(runs).select("run_id", "norm_load")


FILTER_LOAD_BAND_SQL = f"""
SELECT run_id, norm_load FROM (SELECT run_id, {NORM_LOAD_SQL} AS norm_load FROM run_logs)
WHERE norm_load < 35 OR norm_load > 65"""


def drop_missing_target_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs whose execution time parses, with the target in seconds."""
    runs = R.with_target(_runs(spark, sf_dir))
    return R.drop_missing_target(runs).select("run_id", "target_s")


DROP_MISSING_TARGET_SQL = f"""
SELECT run_id, target_s FROM (SELECT run_id, {duration_sql('execution_time')} AS target_s FROM run_logs)
WHERE target_s IS NOT NULL"""


def validate_devices_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flags runs whose device is not exactly a known kind; rejected rows are
    written to a quarantine table."""
    runs = _runs(spark, sf_dir)
    _, bad = R.validate_devices(runs)
    bad.write.mode("errorifexists").parquet(run_folder(spark, "validate_devices") + "/quarantine")
    ok = F.coalesce(F.col("device").isin("raspberrypi", "jetson", "desktop"), F.lit(False))
    return runs.select("run_id", "device", ok.alias("ok"))


VALIDATE_DEVICES_SQL = """
SELECT run_id, device, COALESCE(device IN ('raspberrypi', 'jetson', 'desktop'), false) AS ok
FROM run_logs"""


def duration_seconds_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seconds of every logged execution time, from both run and evaluation logs."""
    runs = _runs(spark, sf_dir).select(F.lit("run").alias("source"), F.col("run_id").alias("id"),
                                       F.col("execution_time").alias("text"))
    evals = read_table(spark, sf_dir, "eval_logs").select(
        F.lit("eval").alias("source"), F.col("eval_id").alias("id"),
        F.col("execution_time").alias("text"))
    both = runs.unionByName(evals)
    return both.withColumn("seconds", duration_seconds("text"))


DURATION_SECONDS_JOB_SQL = f"""
SELECT source, id, text, {duration_sql('text')} AS seconds FROM (
  SELECT 'run' AS source, run_id AS id, execution_time AS text FROM run_logs
  UNION ALL
  SELECT 'eval', eval_id, execution_time FROM eval_logs)"""


def elapsed_text_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start-to-end span of every run as HH:MM:SS.ffffff, null for a run without an end."""
    return _runs(spark, sf_dir).select("run_id", elapsed_text("start_timestamp", "end_timestamp").alias("elapsed"))


ELAPSED_TEXT_SQL = """
WITH d AS (SELECT run_id, epoch_us(end_timestamp) - epoch_us(start_timestamp) AS us
           FROM run_logs)
SELECT run_id, CASE WHEN us IS NOT NULL THEN (CASE WHEN us < 0 THEN '-' ELSE '' END)
       || printf('%02d:%02d:%02d.%06d', abs(us) // 3600000000, (abs(us) // 60000000) % 60,
                 (abs(us) // 1000000) % 60, abs(us) % 1000000) END AS elapsed
FROM d"""


def latency_by_model_device_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run count and mean, min and max seconds per model and normalized device."""
    return R.latency_by_model_device(_runs(spark, sf_dir))


CLEAN_RUNS_SQL = f"""
SELECT model_name, lower(trim(device)) AS device, {duration_sql('execution_time')} AS seconds,
       device_cpu_cores, device_load_percent, run_id
FROM (SELECT DISTINCT * FROM run_logs)"""

LATENCY_BY_MODEL_DEVICE_SQL = f"""
SELECT model_name, device, COUNT(*) AS runs, AVG(seconds) AS mean_s, MIN(seconds) AS min_s,
       MAX(seconds) AS max_s
FROM ({CLEAN_RUNS_SQL}) WHERE seconds IS NOT NULL GROUP BY model_name, device"""


def latency_quantiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of seconds per model and device."""
    return R.latency_quantiles(_runs(spark, sf_dir))


def load_sensitivity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean seconds per model, device and ten-point band of normalized load."""
    return R.load_sensitivity(_runs(spark, sf_dir))


LOAD_SENSITIVITY_SQL = f"""
SELECT model_name, device, CAST(FLOOR(norm_load / 10) * 10 AS INTEGER) AS band, COUNT(*) AS runs,
       AVG(seconds) AS mean_s
FROM (SELECT *, {NORM_LOAD_SQL} AS norm_load FROM ({CLEAN_RUNS_SQL}))
WHERE seconds IS NOT NULL AND norm_load IS NOT NULL
GROUP BY 1, 2, 3"""


def duplicate_run_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs logged more than once, with their copy counts."""
    return R.duplicate_run_report(_runs(spark, sf_dir))


DUPLICATE_RUN_REPORT_SQL = """
SELECT run_id, ANY_VALUE(log_file) AS log_file, COUNT(*) AS copies FROM run_logs
GROUP BY run_id HAVING COUNT(*) > 1"""


def session_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per collector session: model, device, runs, span and bad durations."""
    return R.session_summary(_runs(spark, sf_dir))


SESSION_SUMMARY_SQL = f"""
SELECT session_id, ANY_VALUE(model_name) AS model_name, ANY_VALUE(device) AS device,
       COUNT(*) AS runs, MIN(start_timestamp) AS first_start, MAX(start_timestamp) AS last_start,
       COUNT(*) FILTER (WHERE {duration_sql('execution_time')} IS NULL) AS bad_durations
FROM (SELECT DISTINCT * FROM run_logs) GROUP BY session_id"""


def ingest_run_logs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, deduplicated run table written as Parquet, with a quarantine of
    rows whose device is not a known kind. Returns the written table."""
    accepted, quarantine = R.ingest_runs(_runs(spark, sf_dir))
    out = run_folder(spark, "ingest_run_logs")
    accepted.write.mode("errorifexists").parquet(out + "/runs")
    quarantine.write.mode("errorifexists").parquet(out + "/quarantine")
    return spark.read.parquet(out + "/runs")


INGEST_RUN_LOGS_SQL = f"""
SELECT run_id, session_id, model_name, lower(trim(device)) AS device, execution_number,
       device_cpu_cores, device_load_percent, device_disk_usage_percent, gpu_usage_percent,
       disk_io_read_bytes, disk_io_write_bytes, start_timestamp, end_timestamp,
       {duration_sql('execution_time')} AS duration_s,
       CASE WHEN regexp_matches(total_parameters, '^[0-9]+(\\.0)?$')
            THEN TRY_CAST(regexp_extract(total_parameters, '^([0-9]+)', 1) AS BIGINT) END
         AS total_parameters,
       conv_layers, pool_layers, fully_conn_layers, filter_details, network_type
FROM (SELECT DISTINCT * FROM run_logs)
WHERE lower(trim(device)) IN ('raspberrypi', 'jetson', 'desktop')"""


def prepare_training_set_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten-feature training rows with the target in seconds."""
    return R.prepare_training_set(_runs(spark, sf_dir))


# Banded training rows before imputation (device code, normalized load,
# band filter, parsed target and typed features).
BANDED_ROWS_SQL = f"""
SELECT run_id,
       CAST(conv_layers AS DOUBLE) AS conv_layers,
       norm_load AS device_load_percent,
       CAST(disk_io_read_bytes AS DOUBLE) AS disk_io_read_bytes,
       CAST(disk_io_write_bytes AS DOUBLE) AS disk_io_write_bytes,
       CAST(device_disk_usage_percent AS DOUBLE) AS device_disk_usage_percent,
       CAST(filter_details AS DOUBLE) AS filter_details,
       CAST(fully_conn_layers AS DOUBLE) AS fully_conn_layers,
       CAST(CASE lower(device) WHEN 'raspberrypi' THEN 0 WHEN 'jetson' THEN 1 ELSE -1 END AS INTEGER)
         AS device,
       CAST(pool_layers AS DOUBLE) AS pool_layers,
       CASE WHEN regexp_matches(total_parameters, '^[0-9]+(\\.0)?$')
            THEN TRY_CAST(regexp_extract(total_parameters, '^([0-9]+)', 1) AS DOUBLE) END
         AS total_parameters,
       target_s
FROM (SELECT *, {NORM_LOAD_SQL} AS norm_load, {duration_sql('execution_time')} AS target_s
      FROM (SELECT DISTINCT * FROM run_logs))
WHERE (norm_load < 35 OR norm_load > 65) AND target_s IS NOT NULL"""

_MEAN_FILLED = ", ".join(
    f"COALESCE({c}, AVG({c}) OVER ()) AS {c}" if c in R.NUMERIC_FEATURES else c
    for c in R.FEATURES)

PREPARE_TRAINING_SET_SQL = f"SELECT run_id, {_MEAN_FILLED}, target_s FROM ({BANDED_ROWS_SQL})"


def profile_dataset_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shape of the run table and the type, distinct and null counts of the target."""
    return stats.profile_dataset(_runs(spark, sf_dir), "execution_time")


PROFILE_DATASET_SQL = """
SELECT COUNT(*) AS n_rows, 23 AS n_columns, 'string' AS target_type,
       COUNT(DISTINCT execution_time) AS target_distinct,
       COUNT(*) FILTER (WHERE execution_time IS NULL) AS target_nulls
FROM run_logs"""


def describe_target_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summary statistics of the prepared target seconds."""
    return stats.describe_column(R.prepare_training_set(_runs(spark, sf_dir)), "target_s")


DESCRIBE_TARGET_SQL = f"""
SELECT COUNT(target_s) AS count, AVG(target_s) AS mean, STDDEV_SAMP(target_s) AS std,
       MIN(target_s) AS min, QUANTILE_CONT(target_s, 0.25) AS q25,
       QUANTILE_CONT(target_s, 0.5) AS q50, QUANTILE_CONT(target_s, 0.75) AS q75,
       MAX(target_s) AS max
FROM ({BANDED_ROWS_SQL})"""


def preview_runs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first five logged rows by start time and run id."""
    cols = ("run_id", "model_name", "device", "start_timestamp")
    return stats.preview(_runs(spark, sf_dir).select(*cols), 5, "start_timestamp", "run_id")


PREVIEW_RUNS_SQL = """
SELECT run_id, model_name, device, start_timestamp FROM run_logs
ORDER BY start_timestamp, run_id LIMIT 5"""


def union_run_logs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logs with and without the GPU column combined by column name."""
    runs = _runs(spark, sf_dir)
    with_gpu = runs.filter(F.col("gpu_usage_percent").isNotNull())
    without_gpu = runs.filter(F.col("gpu_usage_percent").isNull()).drop("gpu_usage_percent")
    return R.union_logs(with_gpu, without_gpu).select(
        "run_id", "log_file", "device", "gpu_usage_percent")


UNION_RUN_LOGS_SQL = "SELECT run_id, log_file, device, gpu_usage_percent FROM run_logs"


def impute_mean_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean-filled numeric features of the banded training rows."""
    filled = R.impute_mean(R.banded_training_rows(_runs(spark, sf_dir)))
    return filled.select("run_id", "device_load_percent", "device_disk_usage_percent",
                         "total_parameters")


IMPUTE_MEAN_SQL = f"""
SELECT run_id, device_load_percent, device_disk_usage_percent, total_parameters
FROM ({PREPARE_TRAINING_SET_SQL})"""


def impute_mode_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Device codes with nulls (null devices) filled by the most frequent code."""
    runs = R.dedupe_runs(_runs(spark, sf_dir))
    coded = runs.select("run_id", F.when(F.col("device").isNotNull(), encode_device("device"))
                        .alias("device_code"))
    return R.impute_mode(coded, "device_code")


IMPUTE_MODE_SQL = """
WITH c AS (SELECT run_id, CASE WHEN device IS NOT NULL THEN
             CAST(CASE lower(device) WHEN 'raspberrypi' THEN 0 WHEN 'jetson' THEN 1 ELSE -1 END AS INTEGER)
           END AS device_code FROM (SELECT DISTINCT * FROM run_logs)),
m AS (SELECT device_code FROM c WHERE device_code IS NOT NULL GROUP BY device_code
      ORDER BY COUNT(*) DESC, device_code LIMIT 1)
SELECT run_id, COALESCE(c.device_code, (SELECT device_code FROM m)) AS device_code FROM c"""


def read_run_logs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of all collected CSV logs, whose headers differ, in one run table."""
    return parse_run_logs(read_table(spark, sf_dir, "run_log_files"))


def write_run_logs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Appends every run row as CSV per model and device and returns, per
    group, the rows read back from the written files."""
    out = run_folder(spark, "write_run_logs")
    write_logs(_runs(spark, sf_dir), out)
    back = read_written_run_logs(spark, out)
    return back.groupBy("model_name", "device").agg(F.count(F.lit(1)).alias("rows_written"))


WRITE_RUN_LOGS_SQL = """
SELECT model_name, device, COUNT(*) AS rows_written FROM run_logs GROUP BY model_name, device"""


ACCEPTED_SQL = f"""
(SELECT DISTINCT run_id, model_name, lower(trim(device)) AS device, {NORM_LOAD_SQL} AS norm_load,
        {duration_sql('execution_time')} AS duration_s
 FROM run_logs WHERE lower(trim(device)) IN ('raspberrypi', 'jetson', 'desktop'))"""


def compare_split_latency_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether split parts run one after another take longer than the whole model."""
    return R.compare_split_latency(R.ingest_runs(_runs(spark, sf_dir))[0])


COMPARE_SPLIT_LATENCY_SQL = f"""
WITH named AS (
  SELECT *, regexp_extract(model_name, '^(.*)_part([1-9][0-9]*)[.]onnx$', ['stem', 'n'], 's') AS p FROM {ACCEPTED_SQL}
  WHERE duration_s IS NOT NULL),
medians AS (
  SELECT CASE WHEN p.n = '' THEN model_name ELSE p.stem || '.onnx' END AS model, device,
         COALESCE(TRY_CAST(p.n AS INTEGER), 0) AS part, COUNT(*) AS runs, MEDIAN(duration_s) AS s
  FROM named GROUP BY ALL),
highest AS (SELECT model, MAX(part) AS parts FROM medians GROUP BY model)
SELECT m.model AS model_name, m.device, h.parts, MAX(runs) FILTER (part = 0) AS whole_runs, MAX(s) FILTER (part = 0) AS whole_s,
       SUM(s) FILTER (part > 0) AS parts_s, parts_s / NULLIF(whole_s, 0) AS ratio
FROM medians m JOIN highest h ON m.model = h.model WHERE h.parts > 0
GROUP BY m.model, m.device, h.parts HAVING COUNT(*) = h.parts + 1 AND MIN(part) = 0"""


def find_outlier_runs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs that took far longer or shorter than others of the same model, device and load."""
    return R.find_outlier_runs(R.ingest_runs(_runs(spark, sf_dir))[0])


FIND_OUTLIER_RUNS_SQL = f"""
WITH timed AS (SELECT *, CAST(floor(norm_load / 10) * 10 AS INTEGER) AS band FROM {ACCEPTED_SQL}
               WHERE duration_s IS NOT NULL AND norm_load IS NOT NULL),
quartiles AS (SELECT model_name, device, band, quantile_cont(duration_s, 0.25) AS q25, quantile_cont(duration_s, 0.75) AS q75
              FROM timed GROUP BY ALL)
SELECT run_id, model_name, device, band, duration_s, q25 - 1.5 * (q75 - q25) AS low_s, q75 + 1.5 * (q75 - q25) AS high_s
FROM timed JOIN quartiles USING (model_name, device, band)
WHERE duration_s < low_s - 1e-6 OR duration_s > high_s + 1e-6"""
