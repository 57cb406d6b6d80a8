"""Feature preprocessing as Spark ML stages.

The latency predictor is one ``PipelineModel``: mean imputation, robust
scaling of the eight numeric features, one indicator per device code, then
boosted regression trees. The two custom stages fit a handful of statistics
with one aggregate each and transform with plain column arithmetic, so they
stay inside whole-stage codegen and persist with the rest of the pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, QuantileDiscretizer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, HasInputCol, HasOutputCol
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeprof.operators.runs import NUMERIC_FEATURES
from edgeprof.operators.stats import approx_quantiles, counted_quantiles

# Prefix of the device indicator columns.
ONEHOT_PREFIX = "onehot_device"

# Boosted-tree settings of the latency predictor: squared error, 145 trees,
# learning rate 0.1, depth 6, seed 42.
GBT_DEFAULTS = {"maxIter": 145, "stepSize": 0.1, "maxDepth": 6, "seed": 42, "maxBins": 256}

# Execution settings that do not change the fitted trees. Caching node ids costs
# more jobs per tree than the shallow walk that it saves.
GBT_EXECUTION = {"cacheNodeIds": False, "checkpointInterval": 10}

# From so many training rows on, rows that the trees can't tell apart are grouped.
GROUP_FROM_ROWS = 2_000_000
# Ends the name of a binned feature.
BINNED = "__b"


def robust_stats(df: DataFrame, cols, exact: bool = True):
    """Median and interquartile range of each column (interpolated)."""
    probs = (0.25, 0.5, 0.75)
    if exact:
        quartiles = counted_quantiles(df, cols, probs)
    else:
        row = approx_quantiles(df, cols, probs).first()
        quartiles = {c: [row[f"{c}_q{i}"] for i in range(3)] for c in cols}
    centers, scales = [], []
    for c in cols:
        q25, q50, q75 = quartiles[c]
        centers.append(float(q50) if q50 is not None else 0.0)
        iqr = (q75 - q25) if q75 is not None and q25 is not None else 0.0
        scales.append(float(iqr) if iqr != 0 else 1.0)
    return centers, scales


def robust_scaled(cols, centers, scales, suffix: str = ""):
    """``(x - median) / IQR`` columns, divisor 1 when the IQR is 0."""
    return [((F.col(c) - F.lit(m)) / F.lit(s)).alias(c + suffix)
            for c, m, s in zip(cols, centers, scales)]


class _RobustParams(HasInputCols, HasOutputCols):
    exact = Param(Params._dummy(), "exact", "exact (true) or approximate quartiles",
                  typeConverter=TypeConverters.toBoolean)


class RobustScaler(Estimator, _RobustParams, DefaultParamsReadable, DefaultParamsWritable):
    """Median / IQR scaling with interpolated quartiles (divisor 1 if IQR is 0).

    Unlike MLlib's scaler of the same name, quartiles interpolate between order
    statistics and a zero range leaves the centered value unscaled.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, exact=True):
        super().__init__()
        self._setDefault(exact=True)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        cols = self.getInputCols()
        centers, scales = robust_stats(dataset, cols, self.getOrDefault("exact"))
        return RobustScalerModel(inputCols=cols, outputCols=self.getOutputCols(),
                                 centers=centers, scales=scales)


class RobustScalerModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable,
                        DefaultParamsWritable):
    centers = Param(Params._dummy(), "centers", "medians", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "interquartile ranges",
                   typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, centers=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = robust_scaled(self.getInputCols(), self.getOrDefault("centers"),
                              self.getOrDefault("scales"))
        outs = self.getOutputCols()
        return dataset.withColumns({o: e for o, e in zip(outs, exprs)})


class OneHotCodes(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable,
                  DefaultParamsWritable):
    """One indicator column per category seen in training, sorted, none
    dropped; a value not seen in training gives all zeros."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        col = self.getInputCol()
        cats = dataset.agg(F.sort_array(F.collect_set(F.col(col).cast("int"))).alias("c")).first()["c"]
        return OneHotCodesModel(inputCol=col, outputCol=self.getOutputCol(),
                                categories=[int(x) for x in (cats or [])])


class OneHotCodesModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable,
                       DefaultParamsWritable):
    categories = Param(Params._dummy(), "categories", "sorted training categories",
                       typeConverter=TypeConverters.toListInt)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, categories=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def indicator_names(self):
        return [f"{self.getOutputCol()}_{c}" for c in self.getOrDefault("categories")]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = F.col(self.getInputCol())
        cats = self.getOrDefault("categories")
        return dataset.withColumns({
            name: F.coalesce((col == F.lit(c)).cast("double"), F.lit(0.0))
            for name, c in zip(self.indicator_names(), cats)})


def one_hot_codes(df: DataFrame, col: str, out: str, categories) -> DataFrame:
    """Array of indicators in category order (for inspection and tests)."""
    return df.withColumn(out, F.array(*[F.coalesce((F.col(col) == F.lit(c)).cast("double"),
                                                   F.lit(0.0)) for c in categories]))


def latency_estimator(gbt_params: dict | None = None, label: str = "target_s",
                      exact_quantiles: bool = True) -> Pipeline:
    """The unfitted predictor: impute, scale, encode, assemble, boosted trees.

    Encoded feature order: the eight scaled numeric features, one indicator
    per device code, then ``filter_details`` (imputed, unscaled).
    """
    numeric = list(NUMERIC_FEATURES)
    imputed = [f"{c}__i" for c in numeric] + ["filter_details__i"]
    imputer = Imputer(inputCols=numeric + ["filter_details"], outputCols=imputed, strategy="mean")
    scaled = [f"{c}__s" for c in numeric]
    scaler = RobustScaler(inputCols=imputed[:-1], outputCols=scaled, exact=exact_quantiles)
    onehot = OneHotCodes(inputCol="device", outputCol=ONEHOT_PREFIX)
    params = {**GBT_DEFAULTS, **GBT_EXECUTION, **(gbt_params or {})}
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                       lossType="squared", **params)
    return Pipeline(stages=[imputer, scaler, onehot, _Assembler(), gbt])


class _Assembler(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Assembles the encoded features once the device categories are known."""

    def _fit(self, dataset: DataFrame):
        onehot = [c for c in dataset.columns if c.startswith(ONEHOT_PREFIX + "_")]
        onehot.sort(key=lambda c: int(c[len(ONEHOT_PREFIX) + 1:]))
        scaled = [f"{c}__s" for c in NUMERIC_FEATURES]
        cols = [c + BINNED if c + BINNED in dataset.columns else c for c in scaled] + onehot + ["filter_details__i"]
        return AssemblerModel(inputCols=cols)


class AssemblerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        assembler = VectorAssembler(inputCols=self.getInputCols(), outputCol="features",
                                    handleInvalid="keep")
        return assembler.transform(dataset)


def encoded_feature_names(model: PipelineModel) -> list[str]:
    """Names of the assembled features, in vector order."""
    for stage in model.stages:
        if isinstance(stage, AssemblerModel):
            return [c.removesuffix(BINNED).removesuffix("__s").removesuffix("__i").replace(ONEHOT_PREFIX, "device")
                    for c in stage.getInputCols()]
    raise ValueError("not a latency predictor")


def fit_latency_model(train: DataFrame, gbt_params: dict | None = None, label: str = "target_s",
                      group_from: int = GROUP_FROM_ROWS) -> PipelineModel:
    """The latency predictor fitted on ``train``.

    Trees tell values of a feature apart only by ``maxBins`` bins. From ``group_from`` rows on,
    features with more values are binned first and runs that are alike in all bins become one
    row: their mean label, weighted by their number. With squared error that leads to the same
    splits, and the rows to fit grow with the kinds of runs, not with their number."""
    estimator = latency_estimator(gbt_params, label=label)
    if train.count() < group_from:
        return estimator.fit(train)
    *encoders, assembler, trees = estimator.getStages()
    encoding = Pipeline(stages=encoders).fit(train)
    encoded = encoding.transform(train)
    bins = trees.getMaxBins()
    scaled = [f"{c}__s" for c in NUMERIC_FEATURES]
    values = encoded.agg(*[F.approx_count_distinct(c).alias(c) for c in scaled]).first()
    many = [c for c in scaled if values[c] > bins]
    stages = list(encoding.stages)
    if many:
        stages.append(QuantileDiscretizer(numBuckets=bins, inputCols=many, outputCols=[c + BINNED for c in many],
                                          relativeError=0.1 / bins, handleInvalid="keep").fit(encoded))
        encoded = stages[-1].transform(encoded)
    stages.append(assembler.fit(encoded))
    # Without its metadata, which would make the trees take bins for unordered categories.
    features = F.col("features").alias("features", metadata={})
    alike = (stages[-1].transform(encoded).groupBy("features")
             .agg(F.avg(label).alias(label), F.count(F.lit(1)).cast("double").alias("runs"))
             .select(features, label, "runs").persist())
    stages.append(trees.setWeightCol("runs").fit(alike.coalesce(fit_partitions(alike))))
    alike.unpersist()
    return PipelineModel(stages)


def fit_partitions(rows: DataFrame, rows_each: int = 50_000) -> int:
    """Partitions for a fit over ``rows``, at most one per core. A fit runs about a thousand short
    jobs and every task of each sends the statistics of all bins, so more tasks only add to that."""
    return min(rows.count() // rows_each + 1, rows.sparkSession.sparkContext.defaultParallelism)
