"""valuator: house-sale feature engineering, price regression and request scoring on Spark.

The package turns house-sale records into model inputs, trains a random-forest price model
with Spark ML, and scores loosely typed price requests from tables or streams with per-field
data-quality warnings.  Every operator takes and returns DataFrames (or Columns), with column
names as parameters, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["schema"]
