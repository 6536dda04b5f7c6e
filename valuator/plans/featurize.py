"""Feature jobs: imputation, assembly, scaling, correlation and principal components.

Statistics are fitted on training sales (key not divisible by 5) unless a job says
otherwise, and applied to held-out sales, so no held-out value leaks into a fill value,
a scale or a component.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, Imputer, ImputerModel, PCAModel, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from valuator import schema as S
from valuator.operators import features as feat
from valuator.operators import split
from valuator.operators.ranking import MeanTargetRankModel
from valuator.operators.stages import derived_column_stages
from valuator.plans import duck_fragments as duck
from valuator.plans.exploration import sales

INPUTS = feat.model_inputs()


def _with_ages(df: DataFrame) -> DataFrame:
    return Pipeline(stages=derived_column_stages()).fit(df.limit(0)).transform(df)


def _imputer_model(train: DataFrame, inputs: list[str] = INPUTS) -> ImputerModel:
    return Imputer(inputCols=inputs, outputCols=inputs, strategy="mean").fit(_with_ages(train))


def impute_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training mean of each model input and the value that fills its gaps.

    An input with no usable training value stops the job with an error naming it.
    """
    model = _imputer_model(split.training_rows(sales(spark, base_dir)))
    means = model.surrogateDF.first().asDict()
    rows = []
    for i, name in enumerate(INPUTS):
        mean = float(means[name])
        fill = float(math.trunc(mean)) if name in S.INT_MODEL_INPUTS else mean
        rows.append((i, name, mean, fill))
    return spark.createDataFrame(rows, "position int, feature string, mean_value double, fill_value double")


def impute_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out sales with every model input filled from the training fill values."""
    df = sales(spark, base_dir)
    model = _imputer_model(split.training_rows(df))
    return model.transform(_with_ages(split.holdout_rows(df))).select("id", "loaded_at", *INPUTS)


def vector_assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale's 18 model inputs packed in order into one vector (a null becomes NaN)."""
    assembler = VectorAssembler(inputCols=INPUTS, outputCol=feat.VECTOR, handleInvalid="keep")
    out = assembler.transform(_with_ages(sales(spark, base_dir)))
    return out.select("id", "loaded_at", vector_to_array(feat.VECTOR).alias(feat.VECTOR))


def _scaled_pipeline(train: DataFrame, k: int | None = None):
    return feat.fit_feature_pipeline(train, with_rank=False, k=k)


def scale_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each imputed input over training sales."""
    model = _scaled_pipeline(split.training_rows(sales(spark, base_dir)))
    scaler = feat.stage_of(model, StandardScalerModel)
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    rows = [(i, n, float(mean[i]), float(std[i])) for i, n in enumerate(INPUTS)]
    return spark.createDataFrame(rows, "position int, feature string, mean double, std double")


def scale_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out sales' imputed inputs standardised with training statistics."""
    df = sales(spark, base_dir)
    model = _scaled_pipeline(split.training_rows(df))
    out = feat.apply_skipping_unused_rank(model, split.holdout_rows(df))
    return out.select("id", "loaded_at", vector_to_array(feat.SCALED).alias(feat.SCALED))


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of imputed inputs over training sales."""
    train = split.training_rows(sales(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        imputed = _imputer_model(train).transform(_with_ages(train))
        vectors = VectorAssembler(inputCols=INPUTS, outputCol=feat.VECTOR).transform(imputed).select(feat.VECTOR)
        matrix = Correlation.corr(vectors, feat.VECTOR, "pearson").first()[0].toArray()
    finally:
        train.unpersist()
    rows = []
    for i, a in enumerate(INPUTS):
        for j, b in enumerate(INPUTS):
            v = float(matrix[i, j])
            rows.append((a, b, None if math.isnan(v) else v))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def _components(model) -> tuple[PCAModel, list[float], list[list[float]]]:
    pca = feat.stage_of(model, PCAModel)
    pc = pca.pc.toArray()
    shares = [float(v) for v in pca.explainedVariance.toArray()]
    loadings = [[float(x) for x in pc[:, j]] for j in range(pc.shape[1])]
    return pca, shares, loadings


def pca_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 13 principal components of the scaled training inputs and their variance shares."""
    model = _scaled_pipeline(split.training_rows(sales(spark, base_dir)), k=feat.DEFAULT_COMPONENTS)
    _, shares, loadings = _components(model)
    rows = [(j + 1, shares[j], loadings[j]) for j in range(len(shares))]
    return spark.createDataFrame(rows, "component int, explained_share double, loadings array<double>")


def pca_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out sales projected onto the 13 training components."""
    df = sales(spark, base_dir)
    model = _scaled_pipeline(split.training_rows(df), k=feat.DEFAULT_COMPONENTS)
    out = feat.apply_skipping_unused_rank(model, split.holdout_rows(df))
    return out.select("id", "loaded_at", vector_to_array(feat.FEATURES).alias(feat.FEATURES))


def _variance_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """(component, share, cumulative) over all 18 components, fitted on every sale."""
    model = _scaled_pipeline(sales(spark, base_dir), k=len(INPUTS))
    _, shares, _ = _components(model)
    total = sum(shares)
    table = spark.createDataFrame([(j + 1, s / total) for j, s in enumerate(shares)], "component int, share double")
    running = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return table.withColumn("cumulative", F.sum("share").over(running))


def cumulative_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of the variance shares of all principal components of the scaled inputs."""
    return _variance_shares(spark, base_dir)


def choose_pca_k(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    """Smallest number of components keeping at least ``threshold`` of the variance."""
    shares = _variance_shares(spark, base_dir)
    first = shares.where(F.col("cumulative") >= threshold).orderBy("component").limit(1)
    return first.select(F.col("component").cast(T.IntegerType()).alias("k"), F.col("cumulative").alias("kept"))


def _featurized(spark: SparkSession, base_dir: str, with_rank: bool) -> DataFrame:
    """Every sale through the fitted stages; ``zipcode_price_rank`` keeps the fitted rank
    (null for unseen or null zipcodes) even when the imputer fills it as an input."""
    df = sales(spark, base_dir)
    model = feat.fit_feature_pipeline(split.training_rows(df), with_rank=with_rank, keep_rank=True)
    out = df
    for stage in model.stages:
        if isinstance(stage, ImputerModel):
            out = out.withColumn("_rank_as_fitted", F.col(S.ZIP_RANK))
        out = stage.transform(out)
    return out.withColumn(S.ZIP_RANK, F.col("_rank_as_fitted"))


def featurize_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """All feature stages fitted on training sales and applied to every sale."""
    out = _featurized(spark, base_dir, with_rank=False)
    return out.select(
        "id",
        "loaded_at",
        S.ZIP_RANK,
        vector_to_array(feat.VECTOR).alias(feat.VECTOR),
        vector_to_array(feat.SCALED).alias(feat.SCALED),
        vector_to_array(feat.FEATURES).alias(feat.FEATURES),
    )


def featurize_fit_with_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature stages with the zipcode rank as a 19th input."""
    out = _featurized(spark, base_dir, with_rank=True)
    return out.select(
        "id",
        "loaded_at",
        S.ZIP_RANK,
        vector_to_array(feat.VECTOR).alias(feat.VECTOR),
        vector_to_array(feat.FEATURES).alias(feat.FEATURES),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the fitted
# statistics above are; tests compare each job with its statement.

_DUCK_SALE_YEAR = duck.SALE_YEAR


def _duck_value(c: str) -> str:
    if c == S.CONSTRUCTION_AGE:
        return f"({_DUCK_SALE_YEAR} - yr_built)"
    if c == S.RENOVATION_AGE:
        return f"({_DUCK_SALE_YEAR} - greatest(yr_built, nullif(yr_renovated, 0)))"
    if c in S.INT_MODEL_INPUTS:
        return c
    return f"(CASE WHEN NOT isnan({c}) THEN {c} END)"


_DUCK_TRAIN = (
    "WITH t AS (SELECT "
    + ", ".join(f"CAST({_duck_value(c)} AS DOUBLE) AS {c}" for c in INPUTS)
    + " FROM house_sales WHERE id % 5 <> 0),\n"
    + "m AS (SELECT "
    + ", ".join(
        (f"trunc(avg({c})) AS {c}" if c in S.INT_MODEL_INPUTS else f"avg({c}) AS {c}") for c in INPUTS
    )
    + " FROM t),\n"
    + "i AS (SELECT "
    + ", ".join(f"coalesce(t.{c}, m.{c}) AS {c}" for c in INPUTS)
    + " FROM t, m)\n"
)

TRAINING_FILL_VALUES_SQL = (
    "WITH t AS (SELECT "
    + ", ".join(f"CAST({_duck_value(c)} AS DOUBLE) AS {c}" for c in INPUTS)
    + " FROM house_sales WHERE id % 5 <> 0)\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i} AS position, '{c}' AS feature, avg({c}) AS mean_value, "
        + (f"trunc(avg({c})) AS fill_value" if c in S.INT_MODEL_INPUTS else f"avg({c}) AS fill_value")
        + " FROM t"
        for i, c in enumerate(INPUTS)
    )
)

TRAINING_SCALE_SQL = _DUCK_TRAIN + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS feature, avg({c}) AS mean, stddev_samp({c}) AS std FROM i"
    for i, c in enumerate(INPUTS)
)

TRAINING_CORRELATIONS_SQL = _DUCK_TRAIN + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN corr({a}, {b}) END AS corr FROM i"
    for a in INPUTS
    for b in INPUTS
)
