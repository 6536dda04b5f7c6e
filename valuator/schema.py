"""The fixed house-sale schema, the model-input list and the request warning texts."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21-column training schema, in order: key, sale date text, label, then 18 attributes.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("bedrooms", T.DoubleType(), True),
        T.StructField("bathrooms", T.DoubleType(), True),
        T.StructField("sqft_living", T.DoubleType(), True),
        T.StructField("sqft_lot", T.DoubleType(), True),
        T.StructField("floors", T.DoubleType(), True),
        T.StructField("waterfront", T.IntegerType(), True),
        T.StructField("view", T.IntegerType(), True),
        T.StructField("condition", T.IntegerType(), True),
        T.StructField("grade", T.IntegerType(), True),
        T.StructField("sqft_above", T.DoubleType(), True),
        T.StructField("sqft_basement", T.DoubleType(), True),
        T.StructField("yr_built", T.IntegerType(), True),
        T.StructField("yr_renovated", T.IntegerType(), True),
        T.StructField("zipcode", T.IntegerType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("long", T.DoubleType(), True),
        T.StructField("sqft_living15", T.DoubleType(), True),
        T.StructField("sqft_lot15", T.DoubleType(), True),
    ]
)

SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]
KEY = "id"
LABEL = "price"
DATE = "date"

# The 18 request attributes (every schema column but id, date and price), in schema order.
ATTRIBUTES = SALES_COLUMNS[3:]
INT_ATTRIBUTES = [f.name for f in SALES_SCHEMA.fields[3:] if isinstance(f.dataType, T.IntegerType)]
DOUBLE_ATTRIBUTES = [f.name for f in SALES_SCHEMA.fields[3:] if isinstance(f.dataType, T.DoubleType)]

# Derived columns appended by the feature stages.
SALE_TS = "converted_date"
CONSTRUCTION_AGE = "construction_age"
RENOVATION_AGE = "renovation_age"
ZIP_RANK = "zipcode_price_rank"

# Columns never used as model inputs by default: the key, the label and the raw years
# (the years enter through the two ages instead).
DEFAULT_EXCLUDED = frozenset({"price", "id", "yr_built", "yr_renovated"})

# The 18 model inputs in vector order: 16 numeric schema columns, then the two ages.
MODEL_INPUTS = [c for c in ATTRIBUTES if c not in DEFAULT_EXCLUDED] + [CONSTRUCTION_AGE, RENOVATION_AGE]
INT_MODEL_INPUTS = [c for c in MODEL_INPUTS if c in INT_ATTRIBUTES] + [CONSTRUCTION_AGE, RENOVATION_AGE]

# Ordinal attributes whose levels are profiled against the label.
ORDINALS = ["waterfront", "view", "condition", "grade"]

# Sale dates are text in this pattern; the time part is always present.
DATE_PATTERN = "yyyyMMdd'T'HHmmss"

# Warning texts returned to request senders; clients match on them, so they are fixed.
# The first is for a bad sale date, the second for any other missing or invalid field.
DATE_WARNING = "The 'date' format is invalid, so the date and all derived features will be imputed."
FIELD_WARNING = (
    "The row property '{field}' is missing or invalid so it and its derived features will be imputed."
)


def field_warning(field: str) -> str:
    """Warning text for one missing or invalid request field."""
    return FIELD_WARNING.format(field=field)
