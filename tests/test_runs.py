"""Run-log cleaning: load band, training preparation and CSV round trip."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from edgeprof.operators import runs as R
from edgeprof.operators.stats import counted_quantiles, describe_column, ranked_quantiles
from edgeprof.sources.run_logs import parse_run_logs, read_run_logs, read_written_run_logs, write_run_logs
from edgeprof.sources.tables import read_table


def test_load_band(spark):
    df = spark.createDataFrame([(1, 0, 80.0), (2, 0, 65.0), (3, 2, 70.0), (4, 2, 69.0), (5, 3, 80.0),
                                (6, None, 80.0)], "run_id long, device_cpu_cores int, device_load_percent double")
    kept = R.filter_load_band(R.normalize_load(df)).select("run_id", "norm_load").collect()
    assert sorted(tuple(r) for r in kept) == [(1, 80.0), (4, 34.5)]


def test_drop_missing_target_empty_is_error(spark):
    df = spark.createDataFrame([(1, "junk")], "run_id long, execution_time string")
    with pytest.raises(ValueError):
        R.drop_missing_target(R.with_target(df))


def test_ranked_quantiles_match_percentile(spark, sf_mid):
    rows = R.prepare_training_set(read_table(spark, sf_mid, "run_logs"))
    ranked = ranked_quantiles(rows, "target_s", (0.25, 0.5, 0.75))
    exact = rows.agg(*[F.percentile("target_s", p) for p in (0.25, 0.5, 0.75)]).first()
    assert ranked == pytest.approx(list(exact), rel=1e-12)
    d = describe_column(rows, "target_s", method="percentile").first()
    assert d["q50"] == pytest.approx(ranked[1])


def test_counted_quantiles_several_columns(spark):
    import numpy as np

    # A hot repeated value with a long tail, nulls, a one-value column and
    # a column without values, all in one pass.
    hot = [7.0] * 40 + [float(i) for i in range(25)] + [None] * 5
    spread = [float((i * 37) % 101) - 50.5 for i in range(len(hot))]
    single = [None] * (len(hot) - 1) + [3.5]
    rows = list(zip(hot, spread, single, [None] * len(hot)))
    df = spark.createDataFrame(rows, "hot double, spread double, single double, empty double")
    probs = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = counted_quantiles(df.repartition(5), ["hot", "spread", "single", "empty"], probs)
    for name, values in (("hot", hot), ("spread", spread), ("single", single)):
        kept = np.array([v for v in values if v is not None])
        assert got[name] == pytest.approx(list(np.quantile(kept, probs)), rel=1e-12), name
    assert got["empty"] == [None] * len(probs)


def test_write_run_logs_round_trip(spark, odd_dir):
    runs = read_table(spark, odd_dir, "run_logs")
    out = tempfile.mkdtemp(prefix="run-logs-") + "/logs"
    write_run_logs(runs, out)
    back = read_written_run_logs(spark, out).select(*runs.columns)
    assert back.exceptAll(runs).count() == 0 and runs.exceptAll(back).count() == 0
    files = [f for _, _, fs in os.walk(out) for f in fs if f.endswith(".csv")]
    with open(next(os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".csv"))) as fh:
        assert fh.readline().strip().split(",") == sorted(runs.columns)
    assert files


def test_read_run_logs_mixed_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    # Two made-up collector logs: one without and one with the GPU column.
    with open(os.path.join(folder, "a-raspberrypi.csv"), "w") as fh:
        fh.write("device,execution_time,model_name\nraspberrypi,0:00:01.000000,a.onnx\n")
    with open(os.path.join(folder, "b-jetson.csv"), "w") as fh:
        fh.write("device,execution_time,gpu_usage_percent,model_name\njetson,0:00:02.000000,40.5,b.onnx\n")
    rows = read_run_logs(spark, folder).select("model_name", "device", "gpu_usage_percent").collect()
    assert sorted(tuple(r) for r in rows) == [("a.onnx", "raspberrypi", None), ("b.onnx", "jetson", 40.5)]


def test_impute_mode_ties_pick_smallest(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 1), (5, 0)], "run_id long, c int")
    got = dict(tuple(r) for r in R.impute_mode(df, "c").collect())
    assert got[3] == 0


def test_assembled_runs_keep_those_without_a_device(spark):
    from edgeprof.operators.runs import assemble_runs
    keys = "model_name string, device string, session_id long, execution_number long"
    samples = spark.createDataFrame([("m", None, 1, 1, 0.5), ("m", "jetson", 1, 1, 0.7)], keys + ", load double")
    timings = spark.createDataFrame([("m", None, 1, 1, "0:00:01"), ("m", "jetson", 1, 1, "0:00:02")], keys + ", took string")
    catalog = spark.createDataFrame([("m", 3)], "model_name string, conv_layers int")
    found = {(r.device, r.load, r.took, r.conv_layers) for r in assemble_runs(samples, timings, catalog).collect()}
    assert found == {(None, 0.5, "0:00:01", 3), ("jetson", 0.7, "0:00:02", 3)}


def test_collected_logs_are_read_by_their_own_headers(spark):
    # Made-up logs with two layouts, a quoted name, an empty line, a bad number and files to leave out.
    files = [(1, "logs/a.csv", 'device,model_name,conv_layers\r\n jetson,"a, ""b""",3\r\n\r\n,c,many\r\n'),
             (2, "logs/b.csv", "conv_layers,start_timestamp,other,device\n4,2026-01-02 03:04:05.000006,x,pi"),
             (3, "logs/b.CSV", "device\npi\n"), (4, "logs/old/c.csv", "device\npi\n"), (5, "c.csv", "device\npi\n"),
             (6, "logs/d.csv", ""), (7, "logs/e.csv", None), (8, "logs/f.csv", "device\n"), (9, None, "device\npi\n")]
    frame = spark.createDataFrame(files, "file_id long, file_path string, content string")
    rows = parse_run_logs(frame).orderBy("file_id", "line_no").collect()
    assert [(r.file_id, r.line_no, r.model_name, r.device, r.conv_layers) for r in rows] == [
        (1, 1, 'a, "b"', " jetson", 3), (1, 2, "c", None, None), (2, 1, None, "pi", 4)]
    assert rows[2].start_timestamp == datetime(2026, 1, 2, 3, 4, 5, 6) and rows[0].start_timestamp is None
    with pytest.raises(FileNotFoundError):
        parse_run_logs(frame.where("file_id IN (3, 4, 5, 9)"))
