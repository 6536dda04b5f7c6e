"""Model-input selection and the fitted feature stages (rank, dates, impute, assemble, scale, PCA).

All fitted state lives in stock Spark ML stages: ``Imputer`` (training means, truncated
toward zero for integer inputs), ``VectorAssembler`` (a remaining null becomes NaN),
``StandardScaler`` (mean and sample standard deviation; a constant input scales to 0) and
``PCA`` (top principal components of the scaled inputs; projection does no centring of its
own).  Their fits are single distributed aggregations; only model-sized values (means,
deviations, an n x k matrix) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import PCA, Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from valuator import schema as S
from valuator.operators.ranking import MeanTargetRanker, MeanTargetRankModel
from valuator.operators.stages import derived_column_stages

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
VECTOR = "vector"
SCALED = "scaled"
FEATURES = "features"
DEFAULT_COMPONENTS = 13


def select_features(
    schema: T.StructType,
    exclude: set[str] | frozenset[str] | None = None,
    derived: tuple[str, ...] = (S.CONSTRUCTION_AGE, S.RENOVATION_AGE),
) -> list[str]:
    """Numeric columns of ``schema`` in order, minus the excluded ones, then the derived ages.

    ``exclude`` replaces the default exclusion set (key, label and the raw years).
    """
    excluded = S.DEFAULT_EXCLUDED if exclude is None else exclude
    chosen = [f.name for f in schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in excluded]
    return chosen + [d for d in derived if d not in chosen]


def model_inputs(with_rank: bool = False) -> list[str]:
    """The model inputs in vector order: the 18 defaults, plus the zipcode rank when asked."""
    return list(S.MODEL_INPUTS) + ([S.ZIP_RANK] if with_rank else [])


def read_columns(df: DataFrame, inputs: list[str], *others: str) -> DataFrame:
    """Only the columns of ``df`` that stages for ``inputs`` read, the label and ``others``."""
    wanted = {*inputs, *others, S.LABEL, S.DATE, "yr_built", "yr_renovated"} | ({"zipcode"} if S.ZIP_RANK in inputs else set())
    return df.select(*[c for c in df.columns if c in wanted])


def feature_stages(inputs: list[str], k: int | None = DEFAULT_COMPONENTS, keep_rank: bool = False) -> list:
    """Unfitted stages in pipeline order: rank, date, two ages, impute, assemble, scale, PCA.

    The zipcode rank is computed only when it is one of the ``inputs`` or ``keep_rank`` asks for it.
    ``k=None`` stops after scaling.
    """
    ranked = keep_rank or S.ZIP_RANK in inputs
    stages = [
        *([MeanTargetRanker(inputCol="zipcode", labelCol=S.LABEL, outputCol=S.ZIP_RANK)] if ranked else []),
        *derived_column_stages(),
        Imputer(inputCols=inputs, outputCols=inputs, strategy="mean"),
        VectorAssembler(inputCols=inputs, outputCol=VECTOR, handleInvalid="keep"),
        StandardScaler(inputCol=VECTOR, outputCol=SCALED, withMean=True, withStd=True),
    ]
    if k is not None:
        stages.append(PCA(k=k, inputCol=SCALED, outputCol=FEATURES))
    return stages


def fit_feature_pipeline(
    train: DataFrame, with_rank: bool = False, k: int | None = DEFAULT_COMPONENTS, inputs: list[str] | None = None, keep_rank: bool = False
) -> PipelineModel:
    """Fit every feature stage on ``train`` (each estimator runs one distributed pass).

    ``inputs`` replaces the default model inputs, for example by those that ``select_features`` finds
    in a table's schema.  Only the columns that the stages read are cached for the duration of the
    fit, unless the caller already cached ``train``, so the estimators do not each rescan the source.
    """
    chosen = model_inputs(with_rank) if inputs is None else inputs
    owned = train.storageLevel == StorageLevel.NONE
    data = read_columns(train, chosen, *(["zipcode"] if keep_rank else [])).persist(StorageLevel.MEMORY_AND_DISK) if owned else train
    try:
        return Pipeline(stages=feature_stages(chosen, k, keep_rank)).fit(data)
    finally:
        if owned:
            data.unpersist()


def stage_of(model: PipelineModel, kind: type) -> Transformer:
    """The first fitted stage of a given class."""
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    raise LookupError(f"no {kind.__name__} stage in this model")


def apply_skipping_unused_rank(model: PipelineModel, df: DataFrame, keep_rank: bool = False) -> DataFrame:
    """Apply a fitted pipeline, skipping the rank join when no later stage reads the rank.

    The rank is only an input in the ``with_rank`` variant; otherwise its join would be dead
    weight in every scoring plan.
    """
    out = df
    stages = list(model.stages)
    for i, stage in enumerate(stages):
        if isinstance(stage, MeanTargetRankModel) and not keep_rank and not _rank_read_later(stages[i + 1 :]):
            continue
        out = stage.transform(out)
    return out


def _rank_read_later(stages: list) -> bool:
    for stage in stages:
        if isinstance(stage, PipelineModel):
            if _rank_read_later(list(stage.stages)):
                return True
            continue
        if stage.hasParam("inputCols") and stage.isDefined(stage.getParam("inputCols")):
            if S.ZIP_RANK in stage.getOrDefault(stage.getParam("inputCols")):
                return True
        if stage.hasParam("inputCol") and stage.isDefined(stage.getParam("inputCol")):
            if stage.getOrDefault(stage.getParam("inputCol")) == S.ZIP_RANK:
                return True
    return False
