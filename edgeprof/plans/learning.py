"""Jobs that fit, cross-validate, assess and persist the latency predictor.

Fits are expensive (145 boosted trees), so the predictor of a data folder is fitted
once and found again by later sessions with the same checkpoint folder; it is fitted anew
only when the run table has changed. The cross-validation runs once per session. Results
are written to the checkpoint folder and every later job reads them back.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.operators import features as FE
from edgeprof.operators import learning as L
from edgeprof.operators import runs as R
from edgeprof.session import checkpoint_dir, run_folder
from edgeprof.sources.tables import read_table, table_state
from edgeprof.streaming.batches import lasting_folder


def training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.prepare_training_set(read_table(spark, sf_dir, "run_logs"))


def _materialized(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Writes the training rows once and keeps them cached in as many partitions as suit a fit."""
    rows.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    return back.coalesce(FE.fit_partitions(back)).persist()


@dataclass
class Fitted:
    model: PipelineModel
    path: str
    rows: DataFrame


_FITTED: dict[tuple, Fitted] = {}


def saved_predictor(spark: SparkSession, sf_dir: str, gbt_params: dict | None = None) -> str:
    """The folder of a predictor fitted on all prepared runs: ``model`` and ``training_rows``.

    A predictor that an earlier session saved for the same run table is used as it is. A
    record of its folder is written last, so a fit that broke off is never found."""
    params = ",".join(f"{k}={v}" for k, v in sorted((gbt_params or {}).items()))
    record = f"{lasting_folder(spark, 'predictor', sf_dir, 'run_logs', may_grow=False)}/{params or 'default'}"
    try:
        found = spark.read.schema("folder string").parquet(record).first()
    except AnalysisException:  # no session has saved one yet
        found = None
    if found:
        return found.folder
    out = run_folder(spark, "latency_model")
    rows = _materialized(spark, training_rows(spark, sf_dir), out + "/training_rows")
    FE.fit_latency_model(rows, gbt_params).write().save(out + "/model")
    rows.unpersist()
    spark.createDataFrame([(out,)], "folder string").coalesce(1).write.mode("append").parquet(record)
    return out


def trained_predictor(spark: SparkSession, sf_dir: str, gbt_params: dict | None = None) -> Fitted:
    """The saved predictor of a folder with its training rows, loaded once per application."""
    key = (spark.sparkContext.applicationId, sf_dir, table_state(spark, sf_dir, "run_logs"), tuple(sorted((gbt_params or {}).items())))
    if key not in _FITTED:
        folder = saved_predictor(spark, sf_dir, gbt_params)
        _FITTED[key] = Fitted(model=PipelineModel.load(folder + "/model"), path=folder + "/model",
                              rows=spark.read.parquet(folder + "/training_rows"))
    return _FITTED[key]


@dataclass
class CVResult:
    metrics: DataFrame
    predictions: DataFrame
    best_model_path: str
    best_fold: int


_CV: dict[tuple, CVResult] = {}


def cross_validation(spark: SparkSession, sf_dir: str, gbt_params: dict | None = None,
                     k: int = L.N_FOLDS, parallelism: int = L.N_FOLDS) -> CVResult:
    """Ten-fold cross-validation of a folder's prepared runs, run once per
    application: held-out predictions, fold metrics and the best fold's model
    are written under the checkpoint folder."""
    key = (spark.sparkContext.applicationId, sf_dir, table_state(spark, sf_dir, "run_logs"), tuple(sorted((gbt_params or {}).items())), k)
    if key not in _CV:
        checkpoint_dir(spark)
        out = run_folder(spark, "cross_validation")
        rows = training_rows(spark, sf_dir)
        rows = _materialized(spark, rows, out + "/training_rows")
        cv = L.cross_validate(rows, k=k, gbt_params=gbt_params, parallelism=parallelism)
        cv.predictions.write.mode("errorifexists").parquet(out + "/predictions")
        preds = spark.read.parquet(out + "/predictions")
        done = L.finish_cross_validation(cv, preds)
        done.metrics.write.mode("errorifexists").parquet(out + "/fold_metrics")
        done.best_model.write().save(out + "/best_model")
        _CV[key] = CVResult(metrics=spark.read.parquet(out + "/fold_metrics"),
                            predictions=preds, best_model_path=out + "/best_model",
                            best_fold=done.best_fold)
    return _CV[key]


def robust_scale_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepared runs with the eight numeric features scaled by median and IQR."""
    rows = training_rows(spark, sf_dir)
    cols = list(R.NUMERIC_FEATURES)
    centers, scales = FE.robust_stats(rows, cols)
    scaled = rows.select("run_id", *FE.robust_scaled(cols, centers, scales))
    return scaled.select("run_id", "conv_layers", "device_load_percent", "total_parameters")


def one_hot_device_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Indicator vector of each prepared run's device code, in sorted code order."""
    rows = training_rows(spark, sf_dir)
    cats = [r[0] for r in rows.select("device").distinct().orderBy("device").collect()]
    return FE.one_hot_codes(rows, "device", "device_onehot", cats).select("run_id", "device_onehot")


def assign_folds_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fold 1..10 of every prepared run, a seeded hash of its run id."""
    return L.assign_folds(training_rows(spark, sf_dir)).select("run_id", "fold")


def train_latency_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """In-sample predictions of the predictor fitted on all prepared runs."""
    fitted = trained_predictor(spark, sf_dir)
    return fitted.model.transform(fitted.rows).select("run_id", "prediction")


def persist_predictor_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predictions of the predictor in this session and as another session loads it."""
    fitted = trained_predictor(spark, sf_dir)
    other = spark.newSession()
    loaded = PipelineModel.read().session(other).load(fitted.path)
    rows = other.read.parquet(os.path.dirname(fitted.path) + "/training_rows")
    after = run_folder(spark, "loaded_predictions")
    loaded.transform(rows).select("run_id", F.col("prediction").alias("after_s")).write.parquet(after)
    before = fitted.model.transform(fitted.rows).select("run_id", F.col("prediction").alias("before_s"))
    return before.join(spark.read.parquet(after), "run_id")


def forecast_catalog_latency(spark: SparkSession, saved: str, catalog: DataFrame) -> DataFrame:
    """Predicted seconds of every catalogue model on each kind of device.

    ``saved`` is a folder of ``saved_predictor``, usually of an earlier session; nothing is
    trained here. Each device code of the training rows has its mean load and disk use there."""
    usual = (spark.read.parquet(saved + "/training_rows").groupBy("device")
             .agg(*[F.avg(c).alias(c) for c in ("device_load_percent", "device_disk_usage_percent")]))
    models = catalog.select("model_name", *[F.col(c).cast("double").alias(c) for c in R.FEATURES if c in catalog.columns])
    loaded = PipelineModel.read().session(spark).load(saved + "/model")
    return loaded.transform(models.crossJoin(F.broadcast(usual))).select(
        "model_name", "device", "device_load_percent", "device_disk_usage_percent", F.col("prediction").alias("predicted_s"))


def forecast_catalog_latency_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long every catalogue model would run on each kind of device under its usual load.

    The predictor is saved first, if no session has done so; another session then loads it."""
    saved = saved_predictor(spark, sf_dir)
    out = run_folder(spark, "catalog_forecast")
    later = spark.newSession()
    forecast_catalog_latency(later, saved, read_table(later, sf_dir, "model_catalog")).write.parquet(out)
    return spark.read.parquet(out)


def cross_validate_latency_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-fold held-out error of the ten-fold cross-validation."""
    return cross_validation(spark, sf_dir).metrics.select(
        "fold", "n_test", "mae", "mse", "rmse", "r2", "is_best")


def regression_metrics_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R squared per fold of the held-out predictions."""
    return L.regression_metrics(cross_validation(spark, sf_dir).predictions).drop("n_test")


def best_fold_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fold with the least MAE, earliest on ties."""
    return L.best_fold(cross_validation(spark, sf_dir).metrics)


def residuals_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Residual and error measures of every held-out prediction."""
    return L.residuals(cross_validation(spark, sf_dir).predictions)


def error_histogram_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Thirty-bin histograms of the four error measures."""
    return L.error_histogram(L.residuals(cross_validation(spark, sf_dir).predictions))


def error_density_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kernel density curve of the residuals."""
    return L.error_density(L.residuals(cross_validation(spark, sf_dir).predictions))


def predicted_vs_actual_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out pairs with the identity line's end points."""
    return L.predicted_vs_actual(cross_validation(spark, sf_dir).predictions)


def feature_importance_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split counts per encoded feature of the predictor's trees."""
    fitted = trained_predictor(spark, sf_dir)
    return L.feature_importance(fitted.path, fitted.model, spark)
