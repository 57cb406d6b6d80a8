"""Preprocessing stages, folds, fitting and persistence of the predictor."""

from __future__ import annotations

import math
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from edgeprof.operators import boosting
from edgeprof.operators import features as FE
from edgeprof.operators import learning as L
from edgeprof.operators.runs import prepare_training_set
from edgeprof.plans import learning
from edgeprof.sources.tables import read_table


def test_robust_scale_examples(spark):
    df = spark.createDataFrame([(float(x), float(v)) for x, v in zip(range(1, 7), [1, 1, 1, 1, 1, 9])],
                               "a double, b double")
    (ca, cb), (sa, sb) = FE.robust_stats(df, ["a", "b"])
    assert (6 - ca) / sa == pytest.approx(1.0)
    assert (9 - cb) / sb == pytest.approx(8.0)


def test_folds_partition_rows(spark):
    df = spark.range(5000).withColumnRenamed("id", "run_id")
    f1 = {r.run_id: r.fold for r in L.assign_folds(df).collect()}
    f2 = {r.run_id: r.fold for r in L.assign_folds(df.repartition(13)).collect()}
    assert f1 == f2 and set(f1.values()) == set(range(1, 11))
    sizes = [list(f1.values()).count(k) for k in range(1, 11)]
    assert min(sizes) > 350


def test_regression_metrics_constant_target(spark):
    df = spark.createDataFrame([(1, 2.0, 2.0), (1, 2.0, 2.0), (2, 3.0, 3.0), (2, 3.0, 4.0)],
                               "fold int, actual double, predicted double")
    got = {r.fold: r.r2 for r in L.regression_metrics(df).collect()}
    assert got == {1: 1.0, 2: 0.0}


def test_fit_beats_mean_and_survives_save(spark, sf_small):
    # Fewer trees than the production default keep this test quick; the
    # pipeline, scaling and persistence are the same.
    rows = prepare_training_set(read_table(spark, sf_small, "run_logs")).cache()
    model = FE.latency_estimator({"maxIter": 10, "maxDepth": 4}).fit(rows)
    scored = model.transform(rows)
    mean = rows.agg(F.avg("target_s")).first()[0]
    mae, base = scored.agg(F.avg(F.abs(F.col("target_s") - F.col("prediction"))),
                           F.avg(F.abs(F.col("target_s") - F.lit(mean)))).first()
    assert mae < base
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.write().save(path)
    again = PipelineModel.load(path).transform(rows).select("run_id", F.col("prediction").alias("p2"))
    diff = scored.join(again, "run_id").agg(F.max(F.abs(F.col("prediction") - F.col("p2")))).first()[0]
    assert diff == 0.0
    names = FE.encoded_feature_names(model)
    imp = L.feature_importance(path, model, spark).collect()
    assert all(r.feature in names or r.feature.startswith("Unknown_") for r in imp)


def test_grouped_runs_give_the_same_trees(spark):
    # Made-up runs: three models under 40 loads, each ten times with other seconds.
    runs = spark.range(1200).selectExpr(
        "id AS run_id", "CAST(id % 3 AS double) AS conv_layers", "CAST(id div 3 % 40 AS double) AS device_load_percent",
        *[f"CAST(1 AS double) AS {c}" for c in FE.NUMERIC_FEATURES if c not in ("conv_layers", "device_load_percent")],
        "CAST(id % 2 AS int) AS device", "CAST(5 AS double) AS filter_details",
        "1 + pow(id % 3 + 1, 2.3) * pow(id div 3 % 40, 1.7) + id div 120 % 10 * 0.01D AS target_s").persist()
    whole, grouped = (FE.fit_latency_model(runs, {"maxIter": 5, "maxDepth": 4}, group_from=n) for n in (10_000, 0))
    both = whole.transform(runs).select("run_id", "prediction").join(
        grouped.transform(runs).select("run_id", F.col("prediction").alias("of_groups")), "run_id")
    assert both.agg(F.max(F.abs(F.col("prediction") - F.col("of_groups")))).first()[0] < 1e-9
    binned = FE.fit_latency_model(runs, {"maxIter": 5, "maxDepth": 4, "maxBins": 20}, group_from=0)
    assert FE.encoded_feature_names(binned) == FE.encoded_feature_names(whole)
    errors = [m.transform(runs).agg(F.avg(F.abs(F.col("target_s") - F.col("prediction")))).first()[0] for m in (whole, binned)]
    assert errors[1] < 1.2 * errors[0]
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    binned.write().save(path)
    assert PipelineModel.load(path).transform(runs).select("prediction").collect() == binned.transform(runs).select("prediction").collect()


def test_a_fit_has_at_most_one_partition_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [FE.fit_partitions(spark.range(n), rows_each=10) for n in (5, 15, 10_000)] == [1, 2, cores]


def test_histogram_closes_the_last_bin_and_keeps_empty_ones(spark):
    pairs = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 4.0, 0.0), (4, 3.5, 0.0)],
                                  "run_id long, actual double, predicted double")
    bins = L.error_histogram(L.residuals(pairs), measures=("residual", "sq_error"), bins=4).collect()
    found = {(r.measure, r.bin): (r.lower, r.upper, r["count"]) for r in bins}
    assert [found["residual", b] for b in (1, 2, 3, 4)] == [(0, 1, 1), (1, 2, 1), (2, 3, 0), (3, 4, 2)]
    assert [found["sq_error", b][2] for b in (1, 2, 3, 4)] == [2, 0, 0, 2]


def test_density_of_two_points(spark):
    curve = L.error_density(spark.createDataFrame([(-1.0,), (1.0,)], "residual double"), points=101).orderBy("point").collect()
    width = math.sqrt(2) * 2 ** -0.2
    assert curve[0].x == pytest.approx(-1 - 3 * width) and curve[-1].x == pytest.approx(1 + 3 * width)
    assert curve[50].density == pytest.approx(math.exp(-0.5 / width ** 2) / (width * math.sqrt(2 * math.pi)))
    assert sum(r.density for r in curve) * (curve[1].x - curve[0].x) == pytest.approx(1, abs=0.01)


def test_best_fold_is_the_earliest_of_equals(spark):
    metrics = spark.createDataFrame([(3, 0.5), (2, 0.5), (1, 0.9)], "fold int, mae double")
    assert tuple(L.best_fold(metrics).first()) == (2, 0.5)
    assert [r.fold for r in L.mark_best(metrics).where("is_best").collect()] == [2]


def test_cross_validation_predicts_every_run_once(spark, sf_small):
    rows = prepare_training_set(read_table(spark, sf_small, "run_logs")).persist()
    cv = L.cross_validate(rows, k=2, gbt_params={"maxIter": 2, "maxDepth": 2})
    done = L.finish_cross_validation(cv, cv.predictions.persist())
    ids = [r.run_id for r in done.predictions.select("run_id").collect()]
    assert sorted(ids) == sorted(r.run_id for r in rows.select("run_id").collect())
    errors = {r.fold: r.mae for r in done.metrics.collect()}
    assert set(errors) == {1, 2} and done.best_fold == min(errors, key=errors.get)


def test_folds_that_grow_together_predict_like_folds_fitted_alone(spark, monkeypatch):
    # Made-up runs: three models under 40 loads; one model's filters are unknown.
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 2)
    monkeypatch.setattr(boosting, "FEW_BINS", 20)
    runs = spark.range(3000).selectExpr(
        "id AS run_id", "CAST(id % 3 AS double) AS conv_layers", "CAST(id div 3 % 40 AS double) AS device_load_percent",
        *[f"CAST(1 AS double) AS {c}" for c in FE.NUMERIC_FEATURES if c not in ("conv_layers", "device_load_percent")],
        "CAST(id % 2 AS int) AS device", "CAST(nullif(id % 3, 1) AS double) AS filter_details",
        "1 + pow(id % 3 + 1, 2.3) * pow(id div 3 % 40, 1.7) + id % 2 * 50 + id div 240 * 0.01D AS target_s").persist()
    together, alone = (L.cross_validate(runs, k=3, gbt_params={"maxIter": 5, "maxDepth": 3}, together_from=n) for n in (0, 10_000))
    both = together.predictions.join(alone.predictions.withColumnRenamed("predicted", "of_fold"), ["run_id", "fold", "actual"])
    assert both.count() == 3000
    assert both.agg(F.max(F.abs(F.col("predicted") / F.col("of_fold") - 1))).first()[0] < 1e-4
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    together.models[1].write().save(path)
    again = PipelineModel.load(path).transform(runs.filter("run_id < 50")).select("prediction").collect()
    assert again == together.models[1].transform(runs.filter("run_id < 50")).select("prediction").collect()


FORECAST = """
import sys
from edgeprof.plans.learning import forecast_catalog_latency, saved_predictor
from edgeprof.session import build_session
spark = build_session("local[2]", **{"spark.checkpoint.dir": sys.argv[2], "spark.sql.shuffle.partitions": "2"})
saved = saved_predictor(spark, sys.argv[1], {"maxIter": 3})
forecast_catalog_latency(spark, saved, spark.read.parquet(sys.argv[3])).write.parquet(sys.argv[4])
print("saved in", saved)
"""


def test_a_later_process_finds_and_loads_the_predictor(spark, sf_small):
    saved = learning.saved_predictor(spark, sf_small, {"maxIter": 3})
    folder = tempfile.mkdtemp(prefix="run-forecast-")
    models = read_table(spark, sf_small, "model_catalog")
    twin = models.orderBy("model_name").limit(1).withColumn("model_name", F.lit("twin.onnx"))
    models.unionByName(twin).write.parquet(folder + "/models")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    other = subprocess.run(
        [sys.executable, "-c", FORECAST, sf_small, spark.conf.get("spark.checkpoint.dir"), folder + "/models", folder + "/out"],
        env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=300)
    assert f"saved in {saved}" in other.stdout, other.stderr[-2000:]
    there = {(r.model_name, r.device): tuple(r)[2:] for r in spark.read.parquet(folder + "/out").collect()}
    here = {(r.model_name, r.device): tuple(r)[2:] for r in
            learning.forecast_catalog_latency(spark, saved, models).collect()}
    assert all(there[k] == pytest.approx(v, rel=1e-12) for k, v in here.items())
    first = models.orderBy("model_name").first().model_name
    assert len(there) == len(here) + len({d for _, d in here})
    assert all(there["twin.onnx", d] == there[first, d] for d in {d for _, d in here})


def test_a_changed_run_table_is_fitted_anew(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-changed-")
    runs = read_table(spark, sf_small, "run_logs")
    found = []
    for part in (runs.where("run_id % 2 = 0"), runs.where("run_id % 2 = 1")):
        part.coalesce(1).write.mode("append").parquet(folder + "/run_logs.parquet")
        found += [learning.saved_predictor(spark, folder, {"maxIter": 1}) for _ in range(2)]
    assert found[0] == found[1] != found[2] == found[3]
