"""Small made-up tables with answers worked out by hand, one test for each step."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeprof.functions import pixels as PX
from edgeprof.operators import characteristics as C
from edgeprof.operators import features as FE
from edgeprof.operators import graphs as G
from edgeprof.operators import inference as INF
from edgeprof.operators import learning as L
from edgeprof.operators import runs as R
from edgeprof.operators import telemetry as TM
from edgeprof.plans.graphs import Graphs, midpoint_cut, split_corpus
from edgeprof.plans.telemetry import request_volume_by_model_job
from edgeprof.session import ship_package

T0 = dt.datetime(2026, 3, 1, 23, 58)
MINUTE = dt.timedelta(minutes=1)


@pytest.fixture
def fleet(spark):
    """Three nodes: one with both metrics over midnight, one with disk only, one silent."""
    inventory = spark.createDataFrame([("n1", "a"), ("n2", "b"), ("n3", "c")], "node string, instance string").select(
        "node", "instance", F.lit("edge").alias("class"), F.lit("Raspberry Pi 4").alias("device_model"), F.lit("u").alias("node_uuid"))
    cpu = spark.createDataFrame([("a", T0, 10), ("a", T0 + MINUTE, 30), ("a", T0 + 3 * MINUTE, 50), ("x", T0, 99)],
                                "instance string, window_start timestamp, cpu_pct int")
    disk = spark.createDataFrame([("a", T0 + 3 * MINUTE, 60.5), ("b", T0, 40.0), ("b", T0 + MINUTE, 41.0)],
                                 "instance string, window_start timestamp, disk_pct double")
    return inventory, cpu, disk


def test_device_snapshot(fleet):
    got = {r.node: (r.cpu_pct, r.disk_pct, r.missing) for r in TM.device_snapshot(*fleet).collect()}
    assert got == {"n1": (50, 60.5, []), "n2": (None, 41.0, ["cpu"]), "n3": (None, None, ["cpu", "disk"])}


def test_fleet_daily_utilization(fleet):
    got = {(r.node, r.day.day): tuple(r)[2:] for r in TM.fleet_daily_utilization(*fleet).collect()}
    assert got == {("n1", 1): (20.0, 30, None, 2), ("n1", 2): (50.0, 50, 60.5, 1), ("n2", 1): (None, None, 40.5, 0)}


def test_request_volume(spark):
    folder = tempfile.mkdtemp(prefix="run-requests-")
    bodies = ['{"model": "m"}', '{"model": "m"}', '{"model": "m"}', "{}", "broken"]
    rows = [(k, T0 + k * MINUTE, "c", b) for k, b in enumerate(bodies)]
    spark.createDataFrame(rows, "request_id long, received_at timestamp, client string, body string").write.parquet(
        folder + "/placement_requests.parquet")
    got = {(r.model, r.day.day): r.requests for r in request_volume_by_model_job(spark, folder).collect()}
    assert got == {("m", 1): 2, ("m", 2): 1, (None, 2): 2}


def test_prepared_images():
    """One colour stays one colour; a ramp keeps its middle."""
    blue, green, red = 10, 100, 200
    flat = bytes([blue, green, red]) * (40 * 60)
    shape, data = PX.prepare_image(flat, 40, 60, "default")
    want = [(c / 255 - m) / s for c, m, s in zip((red, green, blue), PX.RGB_MEAN, PX.RGB_STD)]
    assert shape == [1, 3, 224, 224]
    assert np.allclose(data.reshape(3, -1), np.array(want)[:, None], atol=1e-5)
    shape, data = PX.prepare_image(flat, 40, 60, "efficientnet")
    assert shape == [1, 224, 224, 3] and np.allclose(data.reshape(-1, 3), (np.array([red, green, blue]) - 127) / 128)
    shape, data = PX.prepare_image(flat, 40, 60, "nasnet")
    assert shape == [1, 40, 60, 3] and np.allclose(data.reshape(-1, 3), np.array([red, green, blue]) / 127.5 - 1, atol=1e-5)
    assert PX.prepare_image(flat, 40, 60, "deeplab")[1][:3].tolist() == [blue, green, red]
    ramp = np.arange(4, dtype=np.float32).reshape(1, 4, 1)
    assert PX.bilinear_resize(ramp, 1, 2).ravel().tolist() == [0.5, 2.5]
    assert PX.bilinear_resize(ramp, 1, 8).ravel().tolist() == [0, 0.25, 0.75, 1.25, 1.75, 2.25, 2.75, 3]


NODES = "model_id long, node_idx int, name string, op_type string, inputs array<string>, outputs array<string>"
WEIGHTS = "model_id long, name string, dims array<long>, data_type int"


def test_weights_of_parts(spark):
    nodes = spark.createDataFrame([(1, 0, "", "Conv", ["x", "w"], ["y"]), (1, 1, "", "Add", ["y", "b"], ["z"])], NODES)
    weights = spark.createDataFrame([(1, "w", [2, 3], 1), (1, "b", [], 1), (1, "unused", [9], 1)], WEIGHTS)
    parts = spark.createDataFrame([(1, 1, ["x", "b"], ["y"]), (1, 2, ["y", "b"], ["z"])],
                                  "model_id long, part_no int, inputs array<string>, outputs array<string>")
    members = spark.createDataFrame([(1, 1, 0), (1, 2, 1)], "model_id long, part_no int, node_idx int")
    used = G.used_initializers(parts, members, nodes, weights)
    assert {r.part_no: (r.part_weights, r.inputs) for r in used.collect()} == {
        1: (["w"], ["x", "b", "w"]), 2: (["b"], ["y", "b"])}
    missing = G.missing_part_weights(parts, used, weights).collect()
    assert [tuple(r) for r in missing] == [(1, 1, "b", [])]
    assert C.parameter_shapes(weights).first().shapes == {"w": [2, 3], "b": [], "unused": [9]}


def test_one_cut_in_the_middle(spark):
    """A chain of nine nodes is cut once by the given chooser, near half its depth."""
    ship_package(spark)
    nodes = spark.createDataFrame([(1, k, f"n{k}", "Relu", [f"t{k}"], [f"t{k + 1}"]) for k in range(9)], NODES)
    graph_io = spark.createDataFrame([(1, "input", 0, "t0"), (1, "output", 0, "t9")],
                                     "model_id long, direction string, ordinal int, name string")
    models = spark.createDataFrame([(1, None, 1, 1)], "model_id long, bridge_dist int, input_bytes long, output_bytes long")
    split = split_corpus(Graphs(nodes, spark.createDataFrame([], WEIGHTS), graph_io, models), chooser=midpoint_cut)
    status = split.status.orderBy("part_no").collect()
    assert [(r.status, r.part_no) for r in status] == [("done", 1), ("done", 2)]
    assert status[0].outputs == status[1].inputs and status[1].outputs == ["t9"]
    sizes = {r.part_no: r["count"] for r in split.part_nodes.groupBy("part_no").count().collect()}
    assert sum(sizes.values()) == 9 and abs(sizes[1] - sizes[2]) <= 2


def test_one_hot_in_code_order(spark):
    codes = spark.createDataFrame([(1, -1), (2, 1), (3, 7)], "run_id long, device int")
    got = {r.run_id: r.device_onehot for r in FE.one_hot_codes(codes, "device", "device_onehot", [-1, 0, 1]).collect()}
    assert got == {1: [1.0, 0.0, 0.0], 2: [0.0, 0.0, 1.0], 3: [0.0, 0.0, 0.0]}


def test_latency_quantiles(spark):
    rows = [(k, "m", " Jetson ", f"0:00:{k:02d}") for k in range(1, 21)] + [(1, "m", " Jetson ", "0:00:01"), (50, "m", "jetson", "nan")]
    runs = spark.createDataFrame(rows, "run_id long, model_name string, device string, execution_time string")
    assert tuple(R.latency_quantiles(runs).first()) == ("m", "jetson", 20, 10.0, 19.0)


def test_predicted_vs_actual(spark):
    pairs = spark.createDataFrame([(1, 2.0, 9.0), (2, 5.0, -1.0), (3, 3.0, 3.0)], "run_id long, actual double, predicted double")
    got = {tuple(r) for r in L.predicted_vs_actual(pairs).collect()}
    assert got == {(1, 2.0, 9.0, 2.0, 5.0), (2, 5.0, -1.0, 2.0, 5.0), (3, 3.0, 3.0, 2.0, 5.0)}


def test_staged_tensors_link_part_to_part(spark):
    outputs = spark.createDataFrame([(run, part, [1, part], [0.5] * part) for run in (4, 5) for part in (1, 2, 3) if (run, part) != (5, 2)],
                                    "id long, part_no int, shape array<int>, data array<float>")
    staged = INF.stage_tensors(outputs, tempfile.mkdtemp(prefix="run-staged-") + "/tensors", 9)
    assert {(r.model_id, r.run, r.part_no): r.bytes for r in staged.collect()} == {
        (9, 4, 1): 4, (9, 4, 2): 8, (9, 4, 3): 12, (9, 5, 1): 4, (9, 5, 3): 12}
    links = {(r.run, r.part_no): (r.input_bytes, r.output_bytes) for r in INF.link_stages(staged).collect()}
    assert links == {(4, 2): (4, 8), (4, 3): (8, 12)}


def test_top_labels(spark):
    scores = spark.createDataFrame([(1, [0.1, 0.7, 0.1, 0.05]), (2, [0.5])], "id long, data array<float>")
    labels = spark.createDataFrame([(0, "cat"), (1, "dog")], "class_index int, label string")
    got = sorted((r.id, r.rank, r.class_index, r.label) for r in INF.top_labels(scores, labels, k=3).collect())
    assert got == [(1, 1, 1, "dog"), (1, 2, 0, "cat"), (1, 3, 2, None), (2, 1, 0, "cat")]
