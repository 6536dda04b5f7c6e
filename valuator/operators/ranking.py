"""Rank the categories of a key column by their mean label, and apply the ranks as a feature.

``MeanTargetRanker`` is a Spark ML estimator: fitting averages the label per category
(a partial-then-final hash aggregate, so a hot category costs no more than any other),
orders the categories by mean (highest first, categories without a label last, ties by the
smaller key) and numbers them 0..n-1.  Numbering is distributed: the sorted categories are
range-partitioned, each partition counts its rows, and a running sum of those few counts
gives every partition its offset, so no step gathers all categories in one task.

The fitted ``MeanTargetRankModel`` keeps its ranks as a small table cut from the training
lineage.  Applying it is a left join that is broadcast when the counted table is small; a
null or unseen category gets a null rank and the row count never changes.  Both the
estimator and the model save and load with Spark ML persistence; the model stores its
ranks as Parquet next to its metadata, so loading needs no training data.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuator.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from valuator.session import materialize

MEAN_COL = "mean_label"


def label_value(label_col: str) -> Column:
    """The label when it is usable (neither null nor NaN), else null; 0 is a value."""
    y = F.col(label_col).cast(T.DoubleType())
    return F.when(~F.isnan(y), y)


def consecutive_rank(df: DataFrame, order: list[Column], rank_col: str) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` 0..n-1 in ``order`` (a total order); also return n.

    ``df`` (already aggregated, one row per category) is cut from its lineage, because the sort
    reads it twice.  It is range-partitioned by the sort, each partition is tagged with its index
    and cut from lineage, per-partition counts (one small row per partition) give offsets, and
    each partition numbers its own rows, so work per task stays bounded by the partition.
    """
    part = "_rank_part"
    tagged = materialize(materialize(df).orderBy(*order).withColumn(part, F.spark_partition_id()))
    counts = tagged.groupBy(part).agg(F.count(F.lit(1)).alias("_n")).orderBy(part).collect()
    offsets, total = [], 0
    for row in counts:
        offsets.append((row[part], total))
        total += row["_n"]
    offsets_table = df.sparkSession.createDataFrame(offsets, f"{part} int, _offset long")
    within = Window.partitionBy(part).orderBy(*order)
    ranked = (
        tagged.join(F.broadcast(offsets_table), on=part)
        .withColumn(rank_col, (F.row_number().over(within) - 1 + F.col("_offset")).cast(T.IntegerType()))
        .drop(part, "_offset")
    )
    return ranked, total


def fit_mean_ranks(df: DataFrame, key: str, label: str, rank_col: str) -> tuple[DataFrame, int]:
    """Table of (key, mean_label, rank) over the non-null keys of ``df``, and its row count."""
    means = (
        df.where(F.col(key).isNotNull())
        .select(key, label_value(label).alias("_y"))
        .groupBy(key)
        .agg(F.avg("_y").alias(MEAN_COL))
    )
    order = [F.col(MEAN_COL).desc_nulls_last(), F.col(key).asc()]
    return consecutive_rank(means, order, rank_col)


class _RankParams(HasInputCol, HasLabelCol, HasOutputCol):
    broadcastRows = Param(
        Params._dummy(),
        "broadcastRows",
        "largest rank table (rows) broadcast when applying the ranks",
        typeConverter=TypeConverters.toInt,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            inputCol="zipcode",
            labelCol="price",
            outputCol="zipcode_price_rank",
            broadcastRows=DEFAULT_BROADCAST_ROWS,
        )


class MeanTargetRanker(Estimator, _RankParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator that ranks the categories of ``inputCol`` by mean ``labelCol``."""

    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str = "zipcode",
        labelCol: str = "price",
        outputCol: str = "zipcode_price_rank",
        broadcastRows: int = DEFAULT_BROADCAST_ROWS,
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MeanTargetRankModel":
        key, rank_col = self.getInputCol(), self.getOutputCol()
        ranks, count = fit_mean_ranks(dataset, key, self.getLabelCol(), rank_col)
        model = MeanTargetRankModel(ranks=ranks.select(key, MEAN_COL, rank_col), numRanked=count)
        return self._copyValues(model)


class MeanTargetRankModel(Model, _RankParams, MLWritable, MLReadable):
    """Fitted ranks; ``transform`` appends ``outputCol`` (int, null for unseen or null keys)."""

    numRanked = Param(Params._dummy(), "numRanked", "number of ranked categories", typeConverter=TypeConverters.toInt)

    def __init__(self, ranks: DataFrame | None = None, numRanked: int = 0) -> None:
        super().__init__()
        self._ranks = ranks
        self._set(numRanked=numRanked)

    @property
    def ranks(self) -> DataFrame:
        """The fitted table: key, mean_label, rank."""
        if self._ranks is None:
            raise ValueError("this rank model holds no ranks")
        return self._ranks

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key, rank_col = self.getInputCol(), self.getOutputCol()
        lookup = self.ranks.select(key, F.col(rank_col).cast(T.IntegerType()).alias(rank_col))
        base = dataset.drop(rank_col) if rank_col in dataset.columns else dataset
        return lookup_join(base, lookup, key, self.getOrDefault(self.numRanked), self.getOrDefault(self.broadcastRows))

    def write(self) -> MLWriter:
        return _RankModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _RankModelReader()


class _RankModelWriter(MLWriter):
    def __init__(self, instance: MeanTargetRankModel) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.ranks.write.mode("overwrite").parquet(path.rstrip("/") + "/ranks")


class _RankModelReader(MLReader):
    def load(self, path: str) -> MeanTargetRankModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        ranks = self.sparkSession.read.parquet(path.rstrip("/") + "/ranks")
        model = MeanTargetRankModel(ranks=ranks)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
