"""Streams equal their batch results, however the input is cut, and survive restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import assert_same, rows_of_spark
from conftest import duckdb_views
from edgeprof.functions.durations import utc_hour
from edgeprof.operators import telemetry as TM
from edgeprof.sources.tables import read_table
from edgeprof.streaming import late_samples
from edgeprof.streaming.late_samples import stream_late_samples


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-stream-")


def add_file(rows, folder: str, table: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def batch_state(spark, folder):
    parsed = TM.parse_samples(read_table(spark, folder, "metric_samples"))
    cpu, disk = TM.cpu_usage(TM.counter_rate(parsed)), TM.disk_usage(parsed)
    return rows_of_spark(cpu.join(disk, ["instance", "window_start"], "full")
                         .select("instance", "window_start", "cpu_pct", "disk_pct"))


def quarters(samples):
    """The samples in four parts by time, the oldest first."""
    at = F.unix_seconds("ts")
    bounds = samples.agg(F.percentile_approx(at, [0.25, 0.5, 0.75]).alias("q")).first().q
    return [samples.where((at >= low) & (at < high)) for low, high in zip([0, *bounds], [*bounds, 2**40])]


def answer(key, received, seconds, node="n1", query="cpu_usage_query"):
    body = f'{{"data": {{"result": [{{"metric": {{"instance": "{node}"}}, "value": [{seconds}, "1"]}}]}}}}'
    return key, received, query, 200, body


def test_late_samples_for_any_batches(spark):
    # Made-up answers: two received at one moment, across the border of two batches.
    rows = [answer(1, 1000, 10_000), answer(2, 2000, 9_300), answer(3, 2000, 20_000), answer(4, 2000, 9_401),
            answer(5, 2000, 9_399), answer(6, 3000, 19_400), answer(7, 4000, 19_399, "n2"), answer(8, 5000, 19_399.999)]
    late = {2, 5, 7, 8}
    table = spark.createDataFrame(rows, "response_id long, at long, query string, status_code int, body string")
    table = table.withColumn("received_at", F.timestamp_seconds("at")).select(
        "response_id", "received_at", "query", "status_code", "body")
    seconds = {1: 10_000, 2: 9_300, 3: 20_000, 4: 9_401, 5: 9_399, 6: 19_400, 7: 19_399, 8: 19_399.999}
    want = {}
    for key, at in seconds.items():
        place = ("n2" if key == 7 else "n1", int(at // 3600))
        total, dropped = want.get(place, (0, 0))
        want[place] = total + 1, dropped + (key in late)
    for cuts in ([8], [3, 8], [1, 2, 3, 4, 5, 6, 7, 8]):
        folder, out = new_folder(), new_folder() + "/late"
        for low, high in zip([0, *cuts], cuts):
            add_file(table.where(F.col("response_id").between(low + 1, high)), folder, "metric_responses")
            found = stream_late_samples(spark.newSession(), folder, out)
        assert {(r.node, r.h): (r.batch_samples, r.late_samples) for r in
                found.withColumn("h", (F.unix_seconds(utc_hour("hour")) / 3600).cast("int")).collect()} == want
    add_file(table.where("response_id = 1"), folder, "metric_responses")
    with pytest.raises(StreamingQueryException, match="received before"):
        stream_late_samples(spark, folder, out)
