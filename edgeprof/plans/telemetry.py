"""Jobs over fleet telemetry and placement requests.

``place_models`` is the whole serving path as one plan: parse requests,
derive device state from the monitoring samples, meet the devices whose state
is known at request time, score with the broadcast predictor and keep the
fastest device per request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.functions.devices import classify_device_model
from edgeprof.functions.durations import utc_day
from edgeprof.operators import placement as PL
from edgeprof.operators.outages import fleet_outages
from edgeprof.operators import telemetry as TM
from edgeprof.plans.learning import trained_predictor
from edgeprof.plans.sql import finite_double_sql
from edgeprof.session import checkpoint_dir, run_folder
from edgeprof.sources.metrics import node_of_sample, response_samples
from edgeprof.sources.sinks import read_placements, write_placements
from edgeprof.sources.tables import read_table, table_state


@dataclass
class FleetState:
    cpu: DataFrame
    disk: DataFrame
    inventory: DataFrame


_STATE: dict[tuple, FleetState] = {}


def fleet_state(spark: SparkSession, sf_dir: str) -> FleetState:
    """Per-window CPU and disk and the inventory of a folder, checkpointed
    once per application and state of the sample table.

    Only these small per-(instance, minute) and per-node tables are
    materialized. Each is computed from a scan of its own metrics: the
    metric tests are on a grouping key of the sample deduplication, so they
    reach the Parquet scan as pushed filters and no job reads or stores the
    whole sample table."""
    key = (spark.sparkContext.applicationId, sf_dir, table_state(spark, sf_dir, "metric_samples"))
    if key not in _STATE:
        checkpoint_dir(spark)
        raw = read_table(spark, sf_dir, "metric_samples")
        parsed = TM.parse_samples(raw)
        cpu = TM.cpu_usage(TM.counter_rate(parsed)).checkpoint()
        disk = TM.disk_usage(parsed).checkpoint()
        inventory = TM.device_inventory(raw).checkpoint()
        _STATE[key] = FleetState(cpu, disk, inventory)
    return _STATE[key]


def parse_metric_samples_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed numeric samples without unparseable values or re-sent copies."""
    return TM.parse_samples(read_table(spark, sf_dir, "metric_samples"))


PARSED_SAMPLES_SQL = f"""
(SELECT metric, labels, ts, MAX(v) AS value
 FROM (SELECT *, {finite_double_sql('value')} AS v FROM metric_samples)
 WHERE v IS NOT NULL GROUP BY metric, labels, ts)"""

PARSE_METRIC_SAMPLES_SQL = f"SELECT metric, labels, ts, value FROM {PARSED_SAMPLES_SQL}"


def counter_rate_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-second increase of every CPU counter series per minute."""
    return TM.counter_rate(TM.parse_samples(read_table(spark, sf_dir, "metric_samples")))


RATES_SQL = f"""
(WITH s AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start FROM {PARSED_SAMPLES_SQL}
            WHERE metric = 'node_cpu_seconds_total'),
 d AS (SELECT *, LAG(value) OVER (PARTITION BY metric, labels, window_start ORDER BY ts) AS prev FROM s),
 a AS (SELECT labels, window_start,
              SUM(CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END) AS inc,
              COUNT(*) AS n_samples, MIN(ts) AS t0, MAX(ts) AS t1
       FROM d GROUP BY metric, labels, window_start)
 SELECT labels, window_start,
        CASE WHEN epoch_us(t1) > epoch_us(t0) THEN inc / ((epoch_us(t1) - epoch_us(t0)) / 1e6) END AS rate,
        n_samples
 FROM a WHERE n_samples >= 2)"""

COUNTER_RATE_SQL = f"SELECT * FROM {RATES_SQL}"


def cpu_usage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """CPU busy percent per instance and minute."""
    return fleet_state(spark, sf_dir).cpu


CPU_SQL = f"""
(SELECT labels['instance'] AS instance, window_start,
        CAST(trunc(round(100 - 100 * AVG(rate), 1)) AS INTEGER) AS cpu_pct
 FROM {RATES_SQL} WHERE labels['mode'] = 'idle' GROUP BY 1, 2)"""

CPU_USAGE_SQL = f"SELECT * FROM {CPU_SQL}"


def disk_usage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Root filesystem use percent per instance and minute."""
    return fleet_state(spark, sf_dir).disk


DISK_SQL = f"""
(WITH f AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start FROM {PARSED_SAMPLES_SQL}
            WHERE metric IN ('node_filesystem_avail_bytes', 'node_filesystem_size_bytes')
              AND labels['mountpoint'] = '/' AND COALESCE(labels['fstype'] <> 'rootfs', true)),
 l AS (SELECT metric, labels, window_start, arg_max(value, ts) AS value FROM f GROUP BY 1, 2, 3),
 p AS (SELECT labels, window_start,
              MAX(CASE WHEN metric = 'node_filesystem_avail_bytes' THEN value END) AS avail,
              MAX(CASE WHEN metric = 'node_filesystem_size_bytes' THEN value END) AS size
       FROM l GROUP BY 1, 2)
 SELECT labels['instance'] AS instance, window_start,
        MAX(CASE WHEN size <> 0 THEN round((1 - avail / size) * 100, 1) END) AS disk_pct
 FROM p WHERE avail IS NOT NULL AND size IS NOT NULL GROUP BY 1, 2)"""

DISK_USAGE_SQL = f"SELECT * FROM {DISK_SQL}"


def device_inventory_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest inventory record of every fleet node."""
    return fleet_state(spark, sf_dir).inventory


INVENTORY_SQL = """
(SELECT labels['char_node_name'] AS node,
        arg_max(labels['instance'], ts) AS instance,
        arg_max(labels['char_node_class'], ts) AS class,
        arg_max(labels['char_node_device_model_name'], ts) AS device_model,
        arg_max(labels['char_node_uuid'], ts) AS node_uuid
 FROM metric_samples WHERE metric = 'char_node_device_model' AND labels['char_node_name'] IS NOT NULL
 GROUP BY 1)"""

DEVICE_INVENTORY_SQL = f"SELECT * FROM {INVENTORY_SQL}"


def classify_device_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serving device code of every fleet node's device model."""
    inv = fleet_state(spark, sf_dir).inventory
    return inv.select("node", "device_model", classify_device_model("device_model").alias("device_type"))


CLASSIFY_DEVICE_MODEL_SQL = f"""
SELECT node, device_model, CAST(CASE WHEN device_model LIKE '%Raspberry%' THEN 0
                                     WHEN device_model LIKE '%Jetson%' THEN 1 ELSE 0 END AS INTEGER)
         AS device_type
FROM {INVENTORY_SQL}"""


def device_snapshot_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every fleet node with its latest CPU and disk use and missing metrics."""
    st = fleet_state(spark, sf_dir)
    return TM.device_snapshot(st.inventory, st.cpu, st.disk)


def fleet_daily_utilization_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily average and peak CPU and disk use per node."""
    st = fleet_state(spark, sf_dir)
    return TM.fleet_daily_utilization(st.inventory, st.cpu, st.disk)


def late_sample_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Samples that arrived after later-stamped samples of their series, with
    the lateness in seconds and a lateness band. Arrival order is the row's
    position in its file."""
    # Only the reported columns enter the sort: it is checkpointed, and a
    # checkpoint stops column pruning.
    raw = read_table(spark, sf_dir, "metric_samples").select(
        "metric", "labels", "ts",
        F.struct(F.col("_metadata.file_path").alias("_f"),
                 F.col("_metadata.row_index").alias("_r")).alias("arrival"))
    late = TM.late_samples(raw)
    band = (F.when(F.col("lateness_s") < 60, F.lit("<1m"))
            .when(F.col("lateness_s") < 600, F.lit("1-10m"))
            .when(F.col("lateness_s") < 3600, F.lit("10-60m")).otherwise(F.lit(">=60m")))
    return late.select("metric", TM.label("instance").alias("instance"), "labels", "ts",
                       "lateness_s", band.alias("lateness_band"))


def gpu_usage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Temperature, utilization and memory percent of each probe's last GPU."""
    return TM.gpu_usage(read_table(spark, sf_dir, "gpu_samples"))


GPU_SQL = """
(SELECT sample_id, node, ts, g."temperature.gpu" AS temperature, g."utilization.gpu" AS utilization,
        CASE WHEN g."memory.total" <> 0 THEN 100 * g."memory.used" / g."memory.total" END AS mem_pct
 FROM (SELECT *, CASE WHEN len(gpus) > 0 THEN gpus[len(gpus)] END AS g FROM gpu_samples))"""

GPU_USAGE_SQL = f"SELECT * FROM {GPU_SQL}"


def gpu_usage_by_node_hour_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average and peak GPU temperature and utilization per node and hour."""
    return TM.gpu_by_node_hour(TM.gpu_usage(read_table(spark, sf_dir, "gpu_samples")))


GPU_USAGE_BY_NODE_HOUR_SQL = f"""
SELECT node, date_trunc('hour', ts) AS hour, COUNT(*) AS n, AVG(temperature) AS avg_temp,
       MAX(temperature) AS max_temp, AVG(utilization) AS avg_util
FROM {GPU_SQL} WHERE temperature IS NOT NULL GROUP BY 1, 2"""


def _requests(spark, sf_dir):
    return PL.parse_requests(read_table(spark, sf_dir, "placement_requests"))


def parse_placement_requests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed fields of every placement request, bad bodies flagged."""
    return _requests(spark, sf_dir)


def request_volume_by_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Placement requests per model and UTC day."""
    r = _requests(spark, sf_dir)
    return r.groupBy("model", utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"))


def placement_candidates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every parsed request paired with every fleet device."""
    pairs = PL.placement_candidates(_requests(spark, sf_dir), fleet_state(spark, sf_dir).inventory)
    return pairs.select("request_id", "node")


def _candidate_states(spark, sf_dir, ready_only=False):
    st = fleet_state(spark, sf_dir)
    return PL.fleet_as_of(PL.requests_to_place(_requests(spark, sf_dir)), st.inventory, st.cpu, st.disk,
                          ready_only=ready_only)


def snapshot_as_of_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Device CPU and disk state as of each request's arrival."""
    return _candidate_states(spark, sf_dir).select("request_id", "node", "cpu_pct", "disk_pct", "state_ts")


def _candidate_rows(spark, sf_dir, ready_only=False):
    inventory = fleet_state(spark, sf_dir).inventory.select("node", "device_model")
    return _candidate_states(spark, sf_dir, ready_only).join(PL.bounded_broadcast(inventory), "node")


def candidate_features_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten predictor features of every (request, device) pair."""
    return PL.candidate_features(_candidate_rows(spark, sf_dir))


def _scored(spark, sf_dir):
    feats = PL.candidate_features(_candidate_rows(spark, sf_dir, ready_only=True))
    return trained_predictor(spark, sf_dir).model.transform(feats)


def fastest_device_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per request the device with the least predicted latency."""
    return PL.fastest_device(_scored(spark, sf_dir))


def predict_latency_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted seconds of standalone requests that carry their own state."""
    feats = PL.standalone_features(_requests(spark, sf_dir))
    return trained_predictor(spark, sf_dir).model.transform(feats).select("request_id", "prediction")


def place_models_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One placement per request, with status and message."""
    requests, fleet = _requests(spark, sf_dir), fleet_state(spark, sf_dir)
    placed = PL.place_requests(requests, fleet.inventory, fleet.cpu, fleet.disk, trained_predictor(spark, sf_dir).model)
    message = (F.when(~F.col("ok"), "request body is not a JSON object")
               .when(F.col("status") == "error", "no device has sent telemetry yet")
               .when(F.col("status") == "stale", "no device has sent telemetry in the last minutes"))
    return (requests.join(placed, "request_id")
            .join(PL.bounded_broadcast(fleet.inventory), "node", "left")
            .select("request_id", "status", message.alias("message"), "node", "class", "device_model", "node_uuid",
                    "model", F.col("prediction").alias("predicted_execution_time"), *PL.INT_FIELDS, "total_parameters"))


def place_models_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fastest device per request; one JSON placement record per request is
    written beside the result."""
    placed = place_models_frame(spark, sf_dir)
    out = run_folder(spark, "place_models")
    write_placements(placed, out + "/placements")
    back = read_placements(spark, out + "/placements")
    return back.select("request_id", "status", "node", "class", "device_model", "node_uuid",
                       "model", "predicted_execution_time")


def write_placements_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Placements as nested JSON records, written and returned as text."""
    placed = place_models_frame(spark, sf_dir)
    out = run_folder(spark, "write_placements")
    write_placements(placed, out + "/placements")
    return spark.read.text(out + "/placements").select(
        F.get_json_object("value", "$.request_id").cast("bigint").alias("request_id"),
        F.col("value").alias("record"))


def read_metric_responses_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored answers of the monitoring service as typed samples."""
    return response_samples(read_table(spark, sf_dir, "metric_responses"))


RESPONSE_SAMPLES_SQL = f"""
(WITH answers AS (
   SELECT response_id, received_at, query, CASE WHEN json_type(body, '$.data.result') = 'ARRAY'
          THEN CAST(body -> '$.data.result' AS JSON[]) END AS elements
   FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM metric_responses WHERE status_code = 200)),
 each AS (SELECT response_id, received_at, query, unnest(elements) AS e,
                 CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS position FROM answers)
 SELECT response_id, position, received_at, query, CAST(e -> '$.metric' AS MAP(VARCHAR, VARCHAR)) AS labels,
        make_timestamptz(CAST(round(CAST(e ->> '$.value[0]' AS DOUBLE) * 1000) AS BIGINT) * 1000) AS ts,
        {finite_double_sql("(e ->> '$.value[1]')")} AS value,
        e ->> (CASE WHEN query = 'device_type_query' THEN '$.metric.char_node_name' ELSE '$.metric.instance' END) AS node
 FROM each)"""

READ_METRIC_RESPONSES_SQL = f"SELECT response_id, position, query, labels, ts, value FROM {RESPONSE_SAMPLES_SQL}"


def fleet_outages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each node stopped answering the monitoring queries, and for how long."""
    samples = response_samples(read_table(spark, sf_dir, "metric_responses")).filter("ts IS NOT NULL")
    return fleet_outages(samples.select("query", node_of_sample().alias("node"), "ts"))


FLEET_OUTAGES_SQL = f"""
WITH samples AS (SELECT DISTINCT query, node, ts FROM {RESPONSE_SAMPLES_SQL} WHERE ts IS NOT NULL),
polls AS (SELECT query, ts, ROW_NUMBER() OVER (PARTITION BY query ORDER BY ts) AS poll,
                 COUNT(*) OVER (PARTITION BY query) AS last FROM (SELECT DISTINCT query, ts FROM samples)),
answered AS (SELECT query, node, poll, last, LEAD(poll) OVER w AS next, LEAD(ts) OVER w AS back_at
             FROM samples JOIN polls USING (query, ts) WHERE node IS NOT NULL
             WINDOW w AS (PARTITION BY query, node ORDER BY ts))
SELECT a.query, a.node, p.ts AS missing_from, a.back_at, COALESCE(a.next, a.last + 1) - a.poll - 1 AS missed_polls
FROM answered a JOIN polls p ON a.query = p.query AND p.poll = a.poll + 1
WHERE COALESCE(a.next, a.last + 1) > a.poll + 1"""
