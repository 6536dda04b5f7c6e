"""Request-quality jobs: key check, typing, date check, warnings and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuator import schema as S
from valuator.functions import dates
from valuator.operators import split, validation
from valuator.operators.ranking import MeanTargetRanker
from valuator.plans import duck_fragments as duck
from valuator.plans.exploration import sales
from valuator.sources.tables import REQUESTS, read_table


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REQUESTS)


def accepted_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated request rows whose house id is an integer (rows delivered twice stay twice)."""
    return validation.validate_requests(requests(spark, base_dir)).where("accepted")


def key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request row split into accepted and rejected by whether its house id is an integer."""
    checked = validation.check_key(requests(spark, base_dir))
    return checked.select("request_id", "seq", "id_text", "id", "accepted", "reason")


def numeric_coerce(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 18 numeric request fields typed; missing or invalid text becomes null."""
    typed = validation.type_attributes(requests(spark, base_dir))
    return typed.select("request_id", "seq", *S.ATTRIBUTES)


def date_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request sale dates parsed, nulled when missing, malformed or impossible."""
    df = requests(spark, base_dir)
    ts = dates.sale_ts(S.DATE)
    return df.select(
        "request_id",
        "seq",
        F.when(ts.isNotNull(), F.col(S.DATE)).alias(S.DATE),
        ts.alias("sale_ts"),
        ts.isNotNull().alias("date_ok"),
    )


def row_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One warning per missing or invalid field of each accepted request row."""
    return accepted_requests(spark, base_dir).select("request_id", "seq", "id", "warnings")


def warnings_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warnings of all accepted rows of each house id, merged in arrival order."""
    return validation.warnings_by_key(accepted_requests(spark, base_dir))


def warning_counts_by_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows warned on each field, with the share of all accepted rows."""
    acc = accepted_requests(spark, base_dir)
    counts = acc.agg(
        F.count(F.lit(1)).alias("accepted_rows"),
        *[F.count_if(F.col(f).isNull()).alias(f) for f in validation.WARNED_FIELDS],
    )
    per_field = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("warned_rows")) for f in validation.WARNED_FIELDS]
    )
    return counts.select("accepted_rows", F.inline(per_field)).select(
        "field",
        "warned_rows",
        "accepted_rows",
        F.when(F.col("accepted_rows") > 0, F.col("warned_rows") / F.col("accepted_rows")).alias("share"),
    )


def duplicate_request_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """House ids requested in more than one accepted row, with batch count and time span."""
    acc = validation.check_key(requests(spark, base_dir)).where("accepted")
    per_id = acc.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("request_id").alias("batches"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return per_id.where(F.col("rows") > 1)


def unseen_zipcode_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted request rows per valid zipcode that never appears in the sales history."""
    acc = validation.check_key(requests(spark, base_dir)).where("accepted")
    zips = validation.type_attributes(acc.select("zipcode"), ["zipcode"]).where(F.col("zipcode").isNotNull())
    per_zip = zips.groupBy("zipcode").agg(F.count(F.lit(1)).alias("rows"))
    seen = sales(spark, base_dir).select("zipcode").where(F.col("zipcode").isNotNull()).distinct()
    return per_zip.join(seen, on="zipcode", how="left_anti")


def request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted request rows typed, with sale ages and the zipcode rank, before imputation."""
    acc = accepted_requests(spark, base_dir)
    ranks = MeanTargetRanker(inputCol="zipcode", labelCol=S.LABEL, outputCol=S.ZIP_RANK).fit(
        split.training_rows(sales(spark, base_dir))
    )
    aged = acc.select(
        "request_id",
        "seq",
        "id",
        *S.ATTRIBUTES,
        dates.construction_age().alias(S.CONSTRUCTION_AGE),
        dates.renovation_age().alias(S.RENOVATION_AGE),
    )
    return ranks.transform(aged).withColumn(S.ZIP_RANK, F.col(S.ZIP_RANK).cast(T.IntegerType()))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the jobs
# above return; tests compare each job with its statement.

_DUCK_DECIMAL = duck.DECIMAL
_DUCK_DATE_OK = duck.DATE_OK
_DUCK_KEY = "(CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END)"


def _duck_double(c: str) -> str:
    t = f"trim({c})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_DUCK_DECIMAL}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _duck_typed(c: str) -> str:
    d = _duck_double(c)
    if c in S.INT_ATTRIBUTES:
        return f"(CASE WHEN trunc({d}) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc({d}) AS INTEGER) END)"
    return d


_DUCK_TYPED_COLUMNS = ",\n  ".join(f"{_duck_typed(c)} AS {c}" for c in S.ATTRIBUTES)

REQUEST_KEYS_SQL = f"""
SELECT request_id, seq, id AS id_text, {_DUCK_KEY} AS id, {_DUCK_KEY} IS NOT NULL AS accepted,
  CASE WHEN id IS NULL OR trim(id) = '' THEN 'missing' WHEN {_DUCK_KEY} IS NULL THEN 'not_integer' END AS reason
FROM price_requests
"""

TYPED_REQUEST_FIELDS_SQL = f"""
SELECT request_id, seq,
  {_DUCK_TYPED_COLUMNS}
FROM price_requests
"""

REQUEST_DATES_SQL = f"""
SELECT request_id, seq, CASE WHEN {_DUCK_DATE_OK} THEN date END AS date,
  CASE WHEN {_DUCK_DATE_OK} THEN strptime(upper(date), '%Y%m%dT%H%M%S') END AS sale_ts,
  coalesce({_DUCK_DATE_OK}, false) AS date_ok
FROM price_requests
"""

ACCEPTED_REQUESTS_SQL = f"""
WITH a AS (
  SELECT request_id, seq, received_at, {_DUCK_KEY} AS id,
    CASE WHEN {_DUCK_DATE_OK} THEN date END AS date,
    {_DUCK_TYPED_COLUMNS}
  FROM price_requests WHERE {_DUCK_KEY} IS NOT NULL)"""

_DUCK_ACCEPTED = f"""{ACCEPTED_REQUESTS_SQL},
w AS (
  SELECT *, list_filter([{", ".join(
      ["CASE WHEN date IS NULL THEN '" + S.DATE_WARNING.replace("'", "''") + "' END"]
      + [f"CASE WHEN {c} IS NULL THEN '" + S.field_warning(c).replace("'", "''") + "' END" for c in S.ATTRIBUTES]
  )}], lambda x: x IS NOT NULL) AS warnings
  FROM a)
"""

REQUEST_ROW_WARNINGS_SQL = _DUCK_ACCEPTED + "SELECT request_id, seq, id, warnings FROM w"

MERGED_WARNINGS_PER_HOUSE_SQL = (
    _DUCK_ACCEPTED
    + """SELECT id, count(*) AS rows,
  coalesce(flatten(list(warnings ORDER BY received_at, request_id, seq)), []) AS warnings
FROM w GROUP BY id"""
)

_DUCK_FIELD_COUNTS = ",\n  ".join(
    ["count(*) FILTER (WHERE date IS NULL) AS date"] + [f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in S.ATTRIBUTES]
)

WARNING_COUNTS_PER_FIELD_SQL = (
    _DUCK_ACCEPTED
    + f""", c AS (SELECT count(*) AS accepted_rows,
  {_DUCK_FIELD_COUNTS}
FROM w),
u AS (UNPIVOT c ON {", ".join(["date"] + list(S.ATTRIBUTES))} INTO NAME field VALUE warned_rows)
SELECT field, warned_rows, accepted_rows,
  CASE WHEN accepted_rows > 0 THEN warned_rows / accepted_rows END AS share FROM u"""
)

REPEATED_REQUEST_IDS_SQL = f"""
SELECT {_DUCK_KEY} AS id, count(*) AS rows, count(DISTINCT request_id) AS batches,
  min(received_at) AS first_at, max(received_at) AS last_at
FROM price_requests WHERE {_DUCK_KEY} IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

UNSEEN_REQUEST_ZIPCODES_SQL = f"""
WITH z AS (SELECT {_duck_typed("zipcode")} AS zipcode FROM price_requests WHERE {_DUCK_KEY} IS NOT NULL)
SELECT zipcode, count(*) AS rows FROM z
WHERE zipcode IS NOT NULL AND zipcode NOT IN (SELECT zipcode FROM house_sales WHERE zipcode IS NOT NULL)
GROUP BY zipcode
"""
