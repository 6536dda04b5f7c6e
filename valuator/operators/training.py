"""Random-forest price model: fit, tune by key-derived folds, evaluate, save and reload.

The model is one ``PipelineModel``: the feature stages of ``valuator.operators.features``
followed by a forest (or a ``CrossValidatorModel`` holding the refitted winner).  By
default the folds share feature stages fitted once on all training rows, and only the forest
is tuned; with the zipcode rank as an input, every stage is refitted inside each fold so
labels of a validation fold never reach its ranks.

Forest training is Spark ML's distributed tree learner.  Its random draws depend on the order
and partitions of the rows and on the memory for histograms, so all three are fixed by
``ForestSettings`` and never follow the session's cores or heap.  Spark ML keeps all nodes of a forest
in the driver; a forest that would be too large for that is grown and kept in parts by
``valuator.operators.large_forest``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from statistics import mean, pstdev

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from valuator import schema as S
from valuator.operators import features as feat
from valuator.operators import split
from valuator.operators.large_forest import LargeForestRegressor
from valuator.session import checkpoint_dir

FOLD = "fold"
PREDICTION = "prediction"
CANDIDATE_TREES = (20, 40)
FOREST_MEMORY_CONF = "spark.valuator.forestMemoryMb"
FOREST_PARTITIONS_CONF = "spark.valuator.forestPartitions"
# Spark ML fits a forest of at most so many bootstrap draws: deep trees have about 1.6 nodes for each.
DRIVER_DRAWS = 100_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyper-parameters: bagged variance trees on the principal components."""

    num_trees: int = 40
    max_depth: int = 25
    subsampling_rate: float = 0.5
    max_bins: int = 32
    min_instances_per_node: int = 1
    feature_subset: str = "onethird"
    seed: int = 42
    # Histogram memory of each training task.  The default suits a 1 GB heap with 8 tasks; more
    # memory means fewer passes over the data.
    max_memory_mb: int = 32
    # Partitions of the training rows: about one for each core works best for deep trees.
    partitions: int = 8


def configured(spark: SparkSession, **changes: object) -> ForestSettings:
    """The default settings with the session's ``spark.valuator.forest*`` values and ``changes``."""
    memory = int(spark.conf.get(FOREST_MEMORY_CONF, str(ForestSettings.max_memory_mb)))
    partitions = int(spark.conf.get(FOREST_PARTITIONS_CONF, str(ForestSettings.partitions)))
    return replace(ForestSettings(max_memory_mb=memory, partitions=partitions), **changes)


def forest(settings: ForestSettings = ForestSettings(), features_col: str = feat.FEATURES) -> RandomForestRegressor:
    """An unfitted regression forest (bootstrap sampling with replacement)."""
    return RandomForestRegressor(
        featuresCol=features_col,
        labelCol=S.LABEL,
        predictionCol=PREDICTION,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        subsamplingRate=settings.subsampling_rate,
        bootstrap=True,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_instances_per_node,
        featureSubsetStrategy=settings.feature_subset,
        impurity="variance",
        seed=settings.seed,
        cacheNodeIds=True,
        checkpointInterval=10,
        maxMemoryInMB=settings.max_memory_mb,
    )


def sized_forest(settings: ForestSettings, rows: int) -> Estimator:
    """An unfitted forest for ``rows`` training rows, kept in parts when its nodes would not fit the driver."""
    if rows * settings.subsampling_rate * settings.num_trees <= DRIVER_DRAWS or settings.feature_subset != "onethird":
        return forest(settings)
    return LargeForestRegressor(
        featuresCol=feat.FEATURES,
        labelCol=S.LABEL,
        predictionCol=PREDICTION,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        subsamplingRate=settings.subsampling_rate,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_instances_per_node,
        seed=settings.seed,
    )


def lay_out(df: DataFrame, partitions: int) -> DataFrame:
    """The rows in an order and in partitions that depend on their values only.

    All columns are hashed, so a key with many rows does not fill one partition.
    """
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)


def r2_evaluator() -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=S.LABEL, predictionCol=PREDICTION, metricName="r2")


def labelled_training_rows(sales: DataFrame) -> DataFrame:
    """Training rows (key not divisible by 5) whose price is neither null nor NaN, with their fold."""
    return split.labelled(split.training_rows(sales)).withColumn(FOLD, split.fold_of(S.KEY))


def fit_price_pipeline(
    train: DataFrame,
    settings: ForestSettings | None = None,
    with_rank: bool = False,
    inputs: list[str] | None = None,
    estimator: Estimator | None = None,
) -> PipelineModel:
    """Fit the feature stages and a last stage on labelled training rows; one PipelineModel.

    ``inputs`` replaces the default model inputs.  The last stage is a forest by ``settings``, or any
    ``estimator`` that reads ``features`` and the price and writes ``prediction``.
    """
    checkpoint_dir(train.sparkSession)
    settings = settings or configured(train.sparkSession)
    chosen = feat.model_inputs(with_rank) if inputs is None else inputs
    base = lay_out(feat.read_columns(train, chosen), settings.partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features = feat.fit_feature_pipeline(base, inputs=chosen)
        model = fit_last_stage(features, base, estimator or sized_forest(settings, base.count()))
    finally:
        base.unpersist()
    return PipelineModel(stages=[*features.stages, model])


def fit_last_stage(features: PipelineModel, train: DataFrame, estimator: Estimator) -> Model:
    """Fit ``estimator`` on the fitted features and prices of ``train``."""
    featurized = features.transform(train).select(feat.FEATURES, S.LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(featurized)
    finally:
        featurized.unpersist()


@dataclass
class TunedModel:
    """A tuned pipeline: the model (features + refitted winner) and the fold metrics."""

    model: PipelineModel
    fold_r2: list[tuple[int, int, float]]  # (num_trees, fold, r2)
    mean_r2: dict[int, float]
    best_trees: int


def _best(mean_r2: dict[int, float]) -> int:
    # Larger mean wins; ties go to fewer trees.
    return sorted(mean_r2.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def candidate_r2(
    train: DataFrame, held: DataFrame, candidates: tuple[int, ...], settings: ForestSettings, rows: int
) -> list[tuple[int, float]]:
    """R² on ``held`` of a forest of each candidate size fitted on ``train``; ``rows`` are those of all folds."""
    evaluator = r2_evaluator()
    largest = sized_forest(replace(settings, num_trees=max(candidates)), rows)
    if isinstance(largest, LargeForestRegressor):  # its first trees are the smaller forests
        names = {f"{PREDICTION}_{trees}": trees for trees in candidates}
        scored = largest.fit(train).transform_sizes(held, names).select(S.LABEL, *names).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return [(trees, float(evaluator.setPredictionCol(name).evaluate(scored))) for name, trees in names.items()]
        finally:
            scored.unpersist()
    fitted = ((trees, forest(replace(settings, num_trees=trees)).fit(train)) for trees in candidates)
    return [(trees, float(evaluator.evaluate(model.transform(held)))) for trees, model in fitted]


def tune_forest(
    train: DataFrame,
    candidates: tuple[int, ...] = CANDIDATE_TREES,
    settings: ForestSettings | None = None,
    folds: int = split.NUM_FOLDS,
) -> TunedModel:
    """Fit features once on all labelled training rows, cross-validate the forest size on
    key-derived folds, and refit the winner on all rows (a ``CrossValidatorModel`` stage)."""
    spark = train.sparkSession
    checkpoint_dir(spark)
    settings = settings or configured(spark)
    base = lay_out(feat.read_columns(train, feat.model_inputs(), FOLD), settings.partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features = feat.fit_feature_pipeline(base)
        featurized = (
            features.transform(base).select(feat.FEATURES, S.LABEL, FOLD).persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            evaluator, fold_r2 = r2_evaluator(), []
            rows = featurized.count()
            base.unpersist()  # all that follows reads the features
            for f in range(folds):  # each forest is dropped once it is scored
                fit_rows, held = featurized.where(F.col(FOLD) != f), featurized.where(F.col(FOLD) == f)
                fold_r2 += [(trees, f, r2) for trees, r2 in candidate_r2(fit_rows, held, candidates, settings, rows)]
            scores = {trees: [r2 for t, _, r2 in fold_r2 if t == trees] for trees in candidates}
            mean_r2 = {trees: mean(values) for trees, values in scores.items()}
            best = _best(mean_r2)
            rf = sized_forest(replace(settings, num_trees=max(candidates)), rows)
            winner = rf.copy({rf.numTrees: best}).fit(featurized)
            tuned = CrossValidatorModel(winner, list(mean_r2.values()), None, [pstdev(v) for v in scores.values()])
            grid = ParamGridBuilder().addGrid(rf.numTrees, list(candidates)).build()
            for param, value in (
                (tuned.estimator, rf),
                (tuned.estimatorParamMaps, grid),
                (tuned.evaluator, evaluator),
                (tuned.numFolds, folds),
                (tuned.foldCol, FOLD),
                (tuned.seed, settings.seed),
            ):
                tuned.set(param, value)
        finally:
            featurized.unpersist()
    finally:
        base.unpersist()
    return TunedModel(PipelineModel(stages=[*features.stages, tuned]), fold_r2, mean_r2, best)


def tuning_summary(model: PipelineModel) -> tuple[dict[int, float], int]:
    """(mean R² per tree count, winning tree count) of a tuned pipeline's last stage."""
    cv: CrossValidatorModel = model.stages[-1]
    maps = cv.getEstimatorParamMaps()
    mean_r2 = {}
    for params, metric in zip(maps, cv.avgMetrics):
        trees = next(v for p, v in params.items() if p.name == "numTrees")
        mean_r2[int(trees)] = float(metric)
    return mean_r2, _best(mean_r2)


def cross_validate_refitting_features(
    train: DataFrame,
    candidates: tuple[int, ...] = CANDIDATE_TREES,
    settings: ForestSettings | None = None,
    folds: int = split.NUM_FOLDS,
    with_rank: bool = True,
) -> list[tuple[int, int, float]]:
    """Per (num_trees, fold): R² on the fold of a pipeline whose every stage, ranks included,
    was fitted on the other folds only."""
    spark = train.sparkSession
    checkpoint_dir(spark)
    settings = settings or configured(spark)
    base = lay_out(feat.read_columns(train, feat.model_inputs(with_rank), FOLD), settings.partitions).persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    try:
        rows = base.count()
        for f in range(folds):
            fit_rows = base.where(F.col(FOLD) != f)
            held = base.where(F.col(FOLD) == f)
            features = feat.fit_feature_pipeline(fit_rows, with_rank)
            fit_feats = features.transform(fit_rows).select(feat.FEATURES, S.LABEL).persist(StorageLevel.MEMORY_AND_DISK)
            held_feats = features.transform(held).select(feat.FEATURES, S.LABEL).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                out += [(trees, f, r2) for trees, r2 in candidate_r2(fit_feats, held_feats, candidates, settings, rows)]
            finally:
                fit_feats.unpersist()
                held_feats.unpersist()
    finally:
        base.unpersist()
    return out


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the model's prediction, skipping stages nothing reads.

    The last stage gets only the features and ``keep``, as a large forest stores the rows it is given.
    """
    *stages, last = model.stages
    ready = feat.apply_skipping_unused_rank(PipelineModel(stages=stages), df)
    return last.transform(ready.select(*dict.fromkeys([*keep, feat.FEATURES]))).select(*keep, PREDICTION)
