"""Training, cross-validating and assessing the latency predictor.

Folds come from a seeded hash of the row key, so fold membership does not
depend on partitioning or row order. Each fold's fit is a distributed MLlib
fit over a persisted frame; folds run concurrently from a small thread pool,
as ``CrossValidator(parallelism=...)`` does. Over many rows, the trees of all folds
grow side by side instead, so that each pass over the rows serves every fold. The
driver only ever holds fitted statistics, trees and per-fold metric rows.
"""

from __future__ import annotations

import math
import sys
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeprof.operators.boosting import BoostedTreesModel, blocks_of, boost
from edgeprof.operators.features import BINNED, ONEHOT_PREFIX, encoded_feature_names, fit_latency_model, latency_estimator
from edgeprof.operators.runs import NUMERIC_FEATURES
from edgeprof.session import checkpoint_dir, ship_package

FOLD_SEED = 42
N_FOLDS = 10

# From so many rows on, the trees of all folds grow side by side.
TOGETHER_FROM_ROWS = 500_000


def fold_of(key="run_id", k: int = N_FOLDS, seed: int = FOLD_SEED) -> Column:
    """Fold number 1..k, a deterministic hash of ``(seed, key)``."""
    key_c = F.col(key) if isinstance(key, str) else key
    return (F.pmod(F.xxhash64(F.lit(seed), key_c), F.lit(k)) + 1).cast("int")


def assign_folds(df: DataFrame, key: str = "run_id", k: int = N_FOLDS,
                 seed: int = FOLD_SEED) -> DataFrame:
    return df.withColumn("fold", fold_of(key, k, seed))


def regression_metrics(scored: DataFrame, by: str = "fold", actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """MAE, MSE, RMSE and R^2 per group, in one aggregate.

    R^2 = 1 - SSE/SST with SST about the group's mean; when SST is 0 it is 1
    for an exact fit and 0 otherwise."""
    err = F.col(actual) - F.col(predicted)
    agg = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("sst"))
    r2 = (F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("sse") / F.col("sst")))
    return agg.select(F.col(by), F.col("n").alias("n_test"), "mae", "mse",
                      F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def mark_best(metrics: DataFrame, by: str = "fold", score: str = "mae") -> DataFrame:
    """Adds ``is_best``: least score, the smallest ``by`` on ties.

    The metrics table has one row per fold, so the global ranking window
    is over ten rows."""
    best = metrics.agg(F.min_by(F.col(by), F.struct(F.col(score), F.col(by))).alias("_best"))
    return (metrics.crossJoin(F.broadcast(best))
            .withColumn("is_best", F.col(by) == F.col("_best")).drop("_best"))


def best_fold(metrics: DataFrame, by: str = "fold", score: str = "mae") -> DataFrame:
    return metrics.orderBy(F.col(score), F.col(by)).limit(1).select(by, score)


@dataclass
class CrossValidation:
    metrics: DataFrame      # fold, n_test, mae, mse, rmse, r2, is_best
    predictions: DataFrame  # run_id, fold, actual, predicted
    best_model: PipelineModel
    best_fold: int
    models: dict


def bin_edges(rows: DataFrame, cols: list[str], bins: int) -> dict[str, list[float]]:
    """Where the second and later bins of each column begin: between all its values, or at
    quantiles if it has more than ``bins`` values. Unknown values don't count."""
    known = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols}
    distinct = rows.agg(*[F.approx_count_distinct(known[c], 0.01).alias(c) for c in cols]).first()
    few = [c for c in cols if distinct[c] < 0.95 * bins]
    values = rows.agg(F.lit(0), *[F.sort_array(F.collect_set(known[c])).alias(c) for c in few]).first()
    edges = {c: [(a + b) / 2 for a, b in zip(values[c], values[c][1:])] for c in few}
    many = [c for c in cols if c not in few]
    quantiles = rows.approxQuantile(many, [i / bins for i in range(1, bins)], 0.1 / bins) if many else []
    return edges | {c: sorted(set(found)) for c, found in zip(many, quantiles)}


def fit_folds_together(data: DataFrame, folds: list[int], gbt_params: dict | None, label: str,
                       pool: ThreadPoolExecutor) -> list[PipelineModel]:
    """Per fold the latency predictor fitted on the rows of all other folds.

    Each fold has its own imputation, scaling and device codes. Features are binned once for all
    folds, and runs alike in all bins become one row with their number and sum of labels per fold."""
    spark = data.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    *encoders, assembler, trees = latency_estimator(gbt_params, label=label).getStages()

    def encode(fold: int):
        train = data.filter(F.col("fold") != fold)
        encoding = Pipeline(stages=encoders).fit(train)
        return (*encoding.stages, assembler.fit(encoding.transform(train)))

    encodings = list(pool.map(encode, folds))
    edges = {c: e for c, e in bin_edges(data, [*NUMERIC_FEATURES, "filter_details"], trees.getMaxBins()).items() if e}
    devices = sorted({d for _, _, onehot, _ in encodings for d in onehot.getOrDefault("categories")})
    binned = Bucketizer(splitsArray=[[-math.inf, *e, math.inf] for e in edges.values()], inputCols=list(edges),
                        outputCols=[c + BINNED for c in edges], handleInvalid="keep").transform(
        data.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(math.nan)) for c in edges}))
    is_device = {f"{ONEHOT_PREFIX}_{d}": F.coalesce(F.col("device") == d, F.lit(False)).cast("int") for d in devices}
    features = [c + BINNED for c in edges] + list(is_device)
    others = {fold: F.col("fold") != fold for fold in folds}
    alike = binned.withColumns(is_device).groupBy(*features).agg(
        *[F.count_if(other).alias(f"runs_{fold}") for fold, other in others.items()],
        *[F.sum(F.when(other, F.col(label)).otherwise(0.0)).alias(f"sum_{fold}") for fold, other in others.items()])

    missing, thresholds, positions = [], [], []
    for imputer, scaler, _, assembled in encodings:
        means = imputer.surrogateDF.first()
        missing.append([np.searchsorted(e, means[c], side="right") for c, e in edges.items()] + [0] * len(devices))
        scales = dict(zip(NUMERIC_FEATURES, zip(scaler.getOrDefault("centers"), scaler.getOrDefault("scales"))))
        centered = {c: (np.array(e) - scales.get(c, (0, 1))[0]) / scales.get(c, (0, 1))[1] for c, e in edges.items()}
        thresholds.append([*centered.values(), *[[0.5]] * len(devices)])
        names = assembled.getInputCols()
        encoded = [f"{c}__s" if c in scales else f"{c}__i" for c in edges] + list(is_device)
        positions.append([names.index(name) if name in names else 0 for name in encoded])
    sizes = [len(e) + 1 for e in edges.values()] + [2] * len(devices)
    blocks = blocks_of(alike, features, sizes, [f"runs_{fold}" for fold in folds], [f"sum_{fold}" for fold in folds])
    grown = boost(blocks, sizes, np.array(missing), trees.getMaxIter(), trees.getMaxDepth(), trees.getStepSize())
    models = []
    for stages, own, at, forest in zip(encodings, thresholds, positions, grown):
        splits = [(j, b) for feature, last_left, _ in forest for j, b in zip(feature.tolist(), last_left.tolist())]
        models.append(PipelineModel([*stages, BoostedTreesModel(
            depth=trees.getMaxDepth(), splitFeatures=[at[j] for j, _ in splits],
            thresholds=[float(own[j][b]) if b < len(own[j]) else sys.float_info.max for j, b in splits],
            leaves=[value for _, _, leaves in forest for value in leaves.tolist()])]))
    return models


def cross_validate(rows: DataFrame, k: int = N_FOLDS, seed: int = FOLD_SEED,
                   gbt_params: dict | None = None, label: str = "target_s",
                   key: str = "run_id", parallelism: int = 4,
                   together_from: int = TOGETHER_FROM_ROWS) -> CrossValidation:
    """k-fold cross-validation of the latency predictor, first half.

    Per fold the whole preprocessing and the trees are refitted on the other
    folds and scored on the held-out one. Returns the fitted fold models and
    the lazy union of held-out predictions; ``finish_cross_validation`` adds
    metrics and the model choice once the predictions are materialized.
    """
    data = assign_folds(rows, key, k, seed).persist()

    folds = list(range(1, k + 1))
    # Only these settings are known to the trees that grow side by side; the seed has no part in them.
    plain = set(gbt_params or {}) <= {"maxIter", "maxDepth", "maxBins", "stepSize", "seed"}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        if plain and data.count() >= together_from:
            fitted = fit_folds_together(data, folds, gbt_params, label, pool)
        else:
            fitted = list(pool.map(lambda fold: fit_latency_model(data.filter(F.col("fold") != fold), gbt_params, label), folds))
    models = dict(zip(folds, fitted))
    scored = [model.transform(data.filter(F.col("fold") == fold)).select(
        key, F.col("fold"), F.col(label).alias("actual"), F.col("prediction").alias("predicted"))
        for fold, model in models.items()]
    predictions = scored[0]
    for more in scored[1:]:
        predictions = predictions.unionByName(more)
    return CrossValidation(metrics=None, predictions=predictions, best_model=None,
                           best_fold=-1, models=models)


def finish_cross_validation(cv: CrossValidation, predictions: DataFrame,
                            keep: str = "best") -> CrossValidation:
    """Metrics and model choice over materialized held-out predictions.

    ``keep="best"`` keeps the fold with the least MAE (earliest on ties);
    ``keep="last"`` the last fold's model."""
    metrics = mark_best(regression_metrics(predictions))
    best = metrics.filter("is_best").select("fold").first()["fold"]
    chosen = best if keep == "best" else max(cv.models)
    return CrossValidation(metrics=metrics, predictions=predictions,
                           best_model=cv.models[chosen], best_fold=best, models=cv.models)


def residuals(predictions: DataFrame, actual: str = "actual",
              predicted: str = "predicted") -> DataFrame:
    r = F.col(actual) - F.col(predicted)
    return predictions.select(
        "run_id", r.alias("residual"), F.abs(r).alias("abs_error"), (r * r).alias("sq_error"),
        F.sqrt(r * r).alias("root_sq_error"))


ERROR_MEASURES = ("residual", "abs_error", "sq_error", "root_sq_error")


def error_histogram(res: DataFrame, measures=ERROR_MEASURES, bins: int = 30) -> DataFrame:
    """Counts of ``bins`` equal-width bins from min to max of each measure,
    the last bin closed; empty bins included. When min equals max every row
    falls in bin 1."""
    spark = res.sparkSession
    long = res.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
        for m in measures])).alias("s")).select("s.*").filter(F.col("v").isNotNull())
    bounds = long.groupBy("measure").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) * F.lit(float(bins))
                        / (F.col("hi") - F.col("lo"))) + 1, F.lit(bins))).cast("int")
    counts = (long.join(F.broadcast(bounds), "measure")
              .groupBy("measure", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = (F.broadcast(bounds).crossJoin(
        F.broadcast(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))))
    return (grid.join(counts, ["measure", "bin"], "left")
            .select("measure", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def error_density(res: DataFrame, col: str = "residual", points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced grid points.

    Bandwidth ``h = sd * n^(-1/5)`` (Scott); grid from ``min - 3h`` to
    ``max + 3h``. One pass gets n, sd, min and max; a second computes all grid
    densities as ``points`` sums in a single aggregate, so no row is ever
    paired with the grid."""
    spark = res.sparkSession
    v = F.col(col).cast("double")
    s = res.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("sd"),
                F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    n, sd, lo, hi = s["n"], s["sd"], s["lo"], s["hi"]
    if not n or sd is None or sd == 0 or math.isnan(sd):
        return spark.createDataFrame([], "point int, x double, density double")
    h = sd * n ** (-0.2)
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (points - 1)
    xs = [start + i * step for i in range(points)]
    norm = 1.0 / (math.sqrt(2 * math.pi) * h)
    sums = res.agg(*[F.sum(F.exp(-0.5 * F.pow((F.lit(x) - v) / F.lit(h), 2))).alias(f"d{i}")
                     for i, x in enumerate(xs)]).first()
    rows = [(i, xs[i], float(sums[f"d{i}"]) * norm / n) for i in range(points)]
    return spark.createDataFrame(rows, "point int, x double, density double")


def predicted_vs_actual(predictions: DataFrame) -> DataFrame:
    """The pairs, with the identity line from min to max of the actuals."""
    line = predictions.agg(F.min("actual").alias("line_lo"), F.max("actual").alias("line_hi"))
    return (predictions.crossJoin(F.broadcast(line))
            .select("run_id", "actual", "predicted", "line_lo", "line_hi"))


def tree_nodes(model_path: str, spark) -> DataFrame:
    """The saved trees of a persisted predictor as rows of its Parquet data."""
    return spark.read.parquet(f"{model_path}/stages/*GBTRegress*/data")


def feature_importance(model_path: str, model: PipelineModel, spark) -> DataFrame:
    """Number of splits per encoded feature, most-used first.

    Counts inner nodes by split feature in the saved trees; an index with no
    name is ``Unknown_<i>``; unused features are absent. (MLlib's
    ``featureImportances`` is gain-based, a different measure.)"""
    names = encoded_feature_names(model)
    nodes = tree_nodes(model_path, spark)
    inner = nodes.filter(F.col("nodeData.leftChild") >= 0)
    counts = inner.groupBy(F.col("nodeData.split.featureIndex").alias("idx")).agg(
        F.count(F.lit(1)).alias("splits"))
    name_map = F.create_map(*[x for i, nm in enumerate(names) for x in (F.lit(i), F.lit(nm))])
    feature = F.coalesce(F.try_element_at(name_map, F.col("idx")),
                         F.concat(F.lit("Unknown_"), F.col("idx").cast("string")))
    return (counts.select(feature.alias("feature"), F.col("splits").cast("long"))
            .orderBy(F.desc("splits"), "feature"))
