"""Counter rates, placement parsing and the as-of device state."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F
from edgeprof.operators import telemetry as TM
from edgeprof.plans.telemetry import device_inventory_job
from edgeprof.sources.tables import read_table

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def test_counter_rate_with_reset(spark):
    rows = [("node_cpu_seconds_total", {"instance": "a", "mode": "idle"}, T0 + dt.timedelta(seconds=15 * i), v)
            for i, v in enumerate([10.0, 16.0, 3.0, 9.0])]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    r = TM.counter_rate(df).first()
    assert r.n_samples == 4 and abs(r.rate - 15 / 45) < 1e-12


def test_prior_max_matches_window(spark):
    from pyspark.sql import Window

    from edgeprof.operators.stats import prior_max

    # One hot group holds most rows; values include nulls and repeats.
    rows = [("hot" if i % 7 else f"g{i % 3}", i, None if i % 11 == 0 else float((i * 53) % 97))
            for i in range(600)]
    df = spark.createDataFrame(rows, "k string, pos int, v double")
    got = prior_max(df, ["k"], ["pos"], "v", "m", partitions=6)
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_late_samples_brute_force(spark):
    # Made-up samples of two series; arrival order is the position field.
    series = [{"instance": "a", "mode": "idle"}, {"instance": "b", "mode": "idle"}]
    stamps = [0, 30, 15, 60, 45, 45, 10, 90, 75]
    rows = []
    for pos, s in enumerate(stamps * 2):
        labels = series[pos % 2]
        rows.append(("node_cpu_seconds_total", labels, T0 + dt.timedelta(seconds=s), 1.0, pos))
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, "
                                     "value double, arrival int")
    got = sorted((r.labels["instance"], r.arrival, r.lateness_s)
                 for r in TM.late_samples(df).collect())
    want = []
    latest: dict[str, dt.datetime] = {}
    for metric, labels, ts, _, pos in rows:
        key = labels["instance"]
        if key in latest and latest[key] > ts:
            want.append((key, pos, (latest[key] - ts).total_seconds()))
        latest[key] = max(latest.get(key, ts), ts)
    assert got == sorted(want) and want


def test_changed_table_gives_new_answer(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-changed-")
    nodes = sorted(r.node for r in device_inventory_job(spark, sf_small).collect())
    samples, name = read_table(spark, sf_small, "metric_samples"), F.col("labels")["char_node_name"]
    for part, known in ((name == nodes[0], 1), (name != nodes[0], len(nodes))):
        samples.where(part).write.mode("append").parquet(folder + "/metric_samples.parquet")
        assert device_inventory_job(spark, folder).count() == known


class LoadAsSeconds:
    """A made-up predictor: a device takes as many seconds as its CPU use says."""

    def transform(self, features):
        return features.withColumn("prediction", F.col("device_load_percent"))


class CountedLoads(LoadAsSeconds):
    """Also counts the rows that it scores."""

    def transform(self, features):
        self.scored = features.count()
        return super().transform(features)
