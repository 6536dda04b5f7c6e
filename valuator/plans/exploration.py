"""Exploration and derivation jobs over the sales table: label means, ranks, ages, profiles."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuator import schema as S
from valuator.functions import dates
from valuator.operators import features as feat
from valuator.operators import profile, split
from valuator.operators.metrics import mean_relative_error as mre_table
from valuator.operators.metrics import r2_score as r2_table
from valuator.operators.metrics import relative_error as rel_err
from valuator.operators.ranking import MEAN_COL, MeanTargetRanker, MeanTargetRankModel, label_value
from valuator.operators.stages import derived_column_stages
from valuator.plans import duck_fragments as duck
from valuator.session import fresh_dir
from valuator.sources.tables import SALES, read_table

PREVIEW_ROWS = 20


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SALES)


def group_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale price per zipcode (null zipcode is its own group), with row and label counts."""
    return profile.group_mean(sales(spark, base_dir), "zipcode", S.LABEL)


def _ranker() -> MeanTargetRanker:
    return MeanTargetRanker(inputCol="zipcode", labelCol=S.LABEL, outputCol=S.ZIP_RANK)


def target_rank_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zipcodes ranked by mean sale price over all sales, most expensive first, from 0."""
    model = _ranker().fit(sales(spark, base_dir))
    return model.ranks.select("zipcode", F.col(MEAN_COL).alias("mean_price"), S.ZIP_RANK)


def target_rank_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale with the rank of its zipcode, ranks fitted on training sales only."""
    df = sales(spark, base_dir)
    model = _ranker().fit(split.training_rows(df))
    return model.transform(df.select("id", "loaded_at", "zipcode"))


def zip_rank_age_walkthrough(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sale: building age, years since renovation and the zipcode's price rank."""
    df = sales(spark, base_dir)
    model = _ranker().fit(df)
    aged = df.select(
        "id",
        "zipcode",
        dates.construction_age().alias(S.CONSTRUCTION_AGE),
        dates.renovation_age().alias(S.RENOVATION_AGE),
    )
    return model.transform(aged).select("id", "zipcode", S.ZIP_RANK, S.CONSTRUCTION_AGE, S.RENOVATION_AGE)


def feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, nulls, NaNs, zeros, range and mean of the price and the 18 attributes."""
    return profile.column_profile(sales(spark, base_dir), [S.LABEL] + list(S.ATTRIBUTES))


def ordinal_level_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale price per level of waterfront, view, condition and grade."""
    return profile.level_means(sales(spark, base_dir), S.ORDINALS, S.LABEL)


def approx_price_quantiles_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate price quartiles per zipcode from mergeable sketches."""
    return profile.approx_quartiles(sales(spark, base_dir), "zipcode", S.LABEL)


def approx_distinct_houses_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and an approximate count of distinct houses per zipcode."""
    return profile.approx_distinct_per_key(sales(spark, base_dir), "zipcode", S.KEY)


def column_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id, date, price and zipcode of every sale."""
    return sales(spark, base_dir).select("id", "date", "price", "zipcode")


def renovated_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales of renovated houses (a known, non-zero renovation year)."""
    return (
        sales(spark, base_dir)
        .where(F.col("yr_renovated") != 0)
        .select("id", "date", "yr_built", "yr_renovated")
    )


def sale_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale's date text parsed into a UTC timestamp (null when invalid)."""
    return sales(spark, base_dir).select("id", "date", dates.sale_ts().alias(S.SALE_TS))


def construction_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years from construction to sale."""
    return sales(spark, base_dir).select("id", "date", "yr_built", dates.construction_age().alias(S.CONSTRUCTION_AGE))


def renovation_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years from the later of construction and renovation to sale."""
    return sales(spark, base_dir).select(
        "id", "date", "yr_built", "yr_renovated", dates.renovation_age().alias(S.RENOVATION_AGE)
    )


def preview_limit(spark: SparkSession, base_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` sales by id, load time, date and price: a repeatable top-n."""
    df = sales(spark, base_dir)
    order = [
        F.col("id").asc(),
        F.col("loaded_at").asc(),
        F.col("date").asc_nulls_last(),
        F.col("price").asc_nulls_last(),
    ]
    return df.orderBy(*order).limit(n)


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale marked 'train' or 'holdout' by its house id."""
    return sales(spark, base_dir).select("id", "date", "loaded_at", split.split_label("id").alias("split"))


def fold_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each training sale's cross-validation fold, from its house id."""
    df = split.training_rows(sales(spark, base_dir))
    return df.select("id", "loaded_at", split.fold_of("id").alias("fold"))


def feature_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model inputs chosen from the sales table's schema, with their positions."""
    names = feat.select_features(sales(spark, base_dir).schema)
    rows = [(i, n) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, feature string")


def sql_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derived date and age columns through saved-and-reloaded expression stages."""
    path = fresh_dir(spark, "sql-stages")
    Pipeline(stages=derived_column_stages()).fit(sales(spark, base_dir).limit(0)).write().save(path)
    reloaded = PipelineModel.load(path)
    return reloaded.transform(sales(spark, base_dir)).select(
        "id", "date", S.SALE_TS, S.CONSTRUCTION_AGE, S.RENOVATION_AGE
    )


def rank_model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zipcode ranks fitted on all sales, saved, and loaded back without the training data."""
    root = fresh_dir(spark, "rank-model")
    _ranker().write().save(f"{root}/estimator")
    estimator = MeanTargetRanker.load(f"{root}/estimator")
    estimator.fit(sales(spark, base_dir)).write().save(f"{root}/model")
    loaded = MeanTargetRankModel.load(f"{root}/model")
    return loaded.ranks.select("zipcode", F.col(S.ZIP_RANK).cast(T.IntegerType()).alias(S.ZIP_RANK))


def zip_mean_predictions(df: DataFrame) -> DataFrame:
    """Held-out sales with a stand-in prediction: their zipcode's mean training label."""
    model = _ranker().fit(split.training_rows(df))
    means = model.ranks.select("zipcode", F.col(MEAN_COL).alias("prediction"))
    held = split.holdout_rows(df).select("id", "zipcode", "price")
    right = F.broadcast(means) if model.getOrDefault(model.numRanked) <= model.getOrDefault(model.broadcastRows) else means
    return held.join(right, on="zipcode", how="left").select("id", "price", "prediction")


def relative_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per held-out sale: |price - prediction| / |price| for the zipcode-mean prediction."""
    pred = zip_mean_predictions(sales(spark, base_dir))
    return pred.select("id", "price", "prediction", rel_err().alias("relative_error"))


def mean_relative_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean relative error of the zipcode-mean prediction over held-out sales."""
    return mre_table(zip_mean_predictions(sales(spark, base_dir)))


def r2_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """R² of the zipcode-mean prediction over held-out sales."""
    return r2_table(zip_mean_predictions(sales(spark, base_dir)))


def latest_sale_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sale (house id and sale date): the most recently loaded version.

    Exact repeats collapse and later corrections replace earlier loads.  Rows are numbered
    within each (id, date) group, which holds only the loads of one sale, so no group is
    large; ties on load time keep the higher price, then the smaller remaining values.
    """
    df = sales(spark, base_dir)
    newest_first = Window.partitionBy("id", "date").orderBy(
        F.col("loaded_at").desc(), F.col("price").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in S.ATTRIBUTES]
    )
    return df.withColumn("_n", F.row_number().over(newest_first)).where("_n = 1").drop("_n")


def price_per_sqft_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zipcode: sales with a usable price and living area, and their mean price per square foot.

    A sale counts when its price is a number above 0 and its living area is above 0.
    """
    df = sales(spark, base_dir)
    y = label_value(S.LABEL)
    ok = (y > 0) & (F.col("sqft_living") > 0) & ~F.isnan("sqft_living")
    ratio = F.when(ok, y / F.col("sqft_living"))
    return (
        df.where(F.col("zipcode").isNotNull())
        .select("zipcode", ratio.alias("_r"))
        .groupBy("zipcode")
        .agg(F.count("_r").alias("sales"), F.avg("_r").alias("mean_price_per_sqft"))
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the jobs
# above return; tests compare each job with its statement.

_DUCK_DATE_OK = duck.DATE_OK
_DUCK_SALE_YEAR = duck.SALE_YEAR
_DUCK_LABEL = duck.LABEL

MEAN_PRICE_PER_ZIPCODE_SQL = f"""
SELECT zipcode, count(*) AS rows, count({_DUCK_LABEL}) AS labelled, avg({_DUCK_LABEL}) AS mean_price
FROM house_sales GROUP BY zipcode
"""

ZIPCODE_RANKS_SQL = f"""
WITH m AS (
  SELECT zipcode, avg({_DUCK_LABEL}) AS mean_price FROM house_sales
  WHERE zipcode IS NOT NULL GROUP BY zipcode)
SELECT zipcode, mean_price,
       CAST(row_number() OVER (ORDER BY mean_price DESC NULLS LAST, zipcode) - 1 AS INTEGER) AS zipcode_price_rank
FROM m
"""

TRAINING_RANKS_APPLIED_SQL = f"""
WITH m AS (
  SELECT zipcode, avg({_DUCK_LABEL}) AS mean_price FROM house_sales
  WHERE zipcode IS NOT NULL AND id % 5 <> 0 GROUP BY zipcode),
r AS (SELECT zipcode, CAST(row_number() OVER (ORDER BY mean_price DESC NULLS LAST, zipcode) - 1 AS INTEGER) AS rk FROM m)
SELECT s.id, s.loaded_at, s.zipcode, r.rk AS zipcode_price_rank
FROM house_sales s LEFT JOIN r ON s.zipcode = r.zipcode
"""

ZIP_RANK_AND_AGES_SQL = f"""
WITH m AS (
  SELECT zipcode, avg({_DUCK_LABEL}) AS mean_price FROM house_sales
  WHERE zipcode IS NOT NULL GROUP BY zipcode),
r AS (SELECT zipcode, CAST(row_number() OVER (ORDER BY mean_price DESC NULLS LAST, zipcode) - 1 AS INTEGER) AS rk FROM m)
SELECT s.id, s.zipcode, r.rk AS zipcode_price_rank,
       CAST({_DUCK_SALE_YEAR} - s.yr_built AS INTEGER) AS construction_age,
       CAST({_DUCK_SALE_YEAR} - greatest(s.yr_built, nullif(s.yr_renovated, 0)) AS INTEGER) AS renovation_age
FROM house_sales s LEFT JOIN r ON s.zipcode = r.zipcode
"""

SALE_TIMESTAMPS_SQL = f"""
SELECT id, date, CASE WHEN {_DUCK_DATE_OK} THEN strptime(upper(date), '%Y%m%dT%H%M%S') END AS converted_date
FROM house_sales
"""

CONSTRUCTION_AGES_SQL = f"""
SELECT id, date, yr_built, CAST({_DUCK_SALE_YEAR} - yr_built AS INTEGER) AS construction_age FROM house_sales
"""

RENOVATION_AGES_SQL = f"""
SELECT id, date, yr_built, yr_renovated,
       CAST({_DUCK_SALE_YEAR} - greatest(yr_built, nullif(yr_renovated, 0)) AS INTEGER) AS renovation_age
FROM house_sales
"""

DERIVED_DATE_COLUMNS_SQL = f"""
SELECT id, date, CASE WHEN {_DUCK_DATE_OK} THEN strptime(upper(date), '%Y%m%dT%H%M%S') END AS converted_date,
       CAST({_DUCK_SALE_YEAR} - yr_built AS INTEGER) AS construction_age,
       CAST({_DUCK_SALE_YEAR} - greatest(yr_built, nullif(yr_renovated, 0)) AS INTEGER) AS renovation_age
FROM house_sales
"""

SELECTED_SALES_COLUMNS_SQL = "SELECT id, date, price, zipcode FROM house_sales"

RENOVATED_SALES_SQL = (
    "SELECT id, date, yr_built, yr_renovated FROM house_sales WHERE yr_renovated IS NOT NULL AND yr_renovated <> 0"
)

FIRST_SALES_SQL = """
SELECT * FROM house_sales ORDER BY id, loaded_at, date NULLS LAST, price NULLS LAST LIMIT 20
"""

SALES_SPLIT_SQL = """
SELECT id, date, loaded_at, CASE WHEN id % 5 = 0 THEN 'holdout' ELSE 'train' END AS split FROM house_sales
"""

TRAINING_FOLDS_SQL = "SELECT id, loaded_at, CAST(id % 3 AS INTEGER) AS fold FROM house_sales WHERE id % 5 <> 0"

_DUCK_PROFILE_ONE = """
SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
       {nans} AS nans, count(*) FILTER (WHERE {c} = 0) AS zeros,
       CAST(min({v}) AS DOUBLE) AS min_value, CAST(max({v}) AS DOUBLE) AS max_value, avg({v}) AS mean_value
FROM house_sales"""


def _profile_sql() -> str:
    parts = []
    for c in [S.LABEL] + list(S.ATTRIBUTES):
        fractional = isinstance(S.SALES_SCHEMA[c].dataType, T.DoubleType)
        nans = f"count(*) FILTER (WHERE isnan({c}))" if fractional else "CAST(0 AS BIGINT)"
        v = f"(CASE WHEN NOT isnan({c}) THEN {c} END)" if fractional else c
        parts.append(_DUCK_PROFILE_ONE.format(c=c, nans=nans, v=v))
    return "\nUNION ALL".join(parts)


COLUMN_PROFILES_SQL = _profile_sql()

ORDINAL_LEVEL_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, CAST({f} AS INTEGER) AS level, count(*) AS rows, avg({_DUCK_LABEL}) AS mean_price "
    f"FROM house_sales GROUP BY {f}"
    for f in S.ORDINALS
)

_DUCK_ZIP_MEAN_PREDICTIONS = f"""
WITH m AS (
  SELECT zipcode, avg({_DUCK_LABEL}) AS mp FROM house_sales
  WHERE zipcode IS NOT NULL AND id % 5 <> 0 GROUP BY zipcode),
p AS (SELECT s.id, s.price, m.mp AS prediction FROM house_sales s LEFT JOIN m ON s.zipcode = m.zipcode WHERE s.id % 5 = 0)
"""

ZIP_MEAN_RELATIVE_ERRORS_SQL = (
    _DUCK_ZIP_MEAN_PREDICTIONS
    + """SELECT id, price, prediction,
  CASE WHEN price IS NOT NULL AND NOT isnan(price) AND price <> 0 AND prediction IS NOT NULL
       THEN abs(price - prediction) / abs(price) END AS relative_error FROM p"""
)

ZIP_MEAN_MEAN_RELATIVE_ERROR_SQL = (
    _DUCK_ZIP_MEAN_PREDICTIONS
    + """, e AS (SELECT CASE WHEN price IS NOT NULL AND NOT isnan(price) AND price <> 0 AND prediction IS NOT NULL
       THEN abs(price - prediction) / abs(price) END AS re FROM p)
SELECT count(re) AS rows_used, avg(re) AS mean_relative_error FROM e"""
)

ZIP_MEAN_R2_SQL = (
    _DUCK_ZIP_MEAN_PREDICTIONS
    + """, u AS (SELECT price AS y, prediction FROM p WHERE price IS NOT NULL AND NOT isnan(price) AND prediction IS NOT NULL)
SELECT count(*) AS rows_used,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - prediction) * (y - prediction)) / var_pop(y) END AS r2 FROM u"""
)

LATEST_SALE_RECORDS_SQL = (
    "SELECT * EXCLUDE (_n) FROM (SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY loaded_at DESC, "
    "price DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in S.ATTRIBUTES)
    + ") AS _n FROM house_sales) WHERE _n = 1"
)

PRICE_PER_SQFT_BY_ZIP_SQL = f"""
SELECT zipcode,
  count(CASE WHEN {_DUCK_LABEL} > 0 AND sqft_living > 0 AND NOT isnan(sqft_living) THEN 1 END) AS sales,
  avg(CASE WHEN {_DUCK_LABEL} > 0 AND sqft_living > 0 AND NOT isnan(sqft_living) THEN price / sqft_living END)
    AS mean_price_per_sqft
FROM house_sales WHERE zipcode IS NOT NULL GROUP BY zipcode
"""
