"""Allow or block web pages by their URLs: host and path rules first, a language model for the rest.

Two character models, one of allowed and one of blocked URLs, are fitted to the URLs that rules
decide.  Each predicts a character from up to two before it, backing off to shorter contexts
where little was seen (Witten-Bell smoothing).  A URL is allowed if its mean log-likelihood
difference per character reaches a threshold calibrated on rule-decided URLs kept out of the fit.

Everything is DataFrame expressions.  Characters are folded to 32 symbols, so the fitted model is
one array of 32 ** 3 numbers whatever the size of the input, and pages are scored where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from valuator.llm.tables import stored
from valuator.session import materialize

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-="
RADIX = len(SYMBOLS) + 1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.regexp_extract(url, _PARTS, 2)


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none fits.

    A rule (host, path, verdict) fits its host and all subdomains where the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def symbol_triples(url: Column) -> Column:
    """Each character of a URL after ``://`` with the two before it, as one number below 32 ** 3."""
    rest = F.translate(F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", "")), "123456789?&", "000000000==")
    symbols = F.transform(F.filter(F.split(rest, ""), lambda c: c != ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    padded = F.concat(F.array(F.lit(0), F.lit(0)), symbols)
    places = F.when(F.size(symbols) > 0, F.sequence(F.lit(0), F.size(symbols) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: (padded[i] * RADIX + padded[i + 1]) * RADIX + padded[i + 2])


def _shares(counts: DataFrame, column: str) -> DataFrame:
    """Smoothed probability of every symbol after every two symbols, as (gram, column)."""
    spark = counts.sparkSession
    known = spark.range(1).select(F.lit(0).cast("long").alias("gram"), F.lit(1.0 / RADIX).alias("share"))
    for order in range(3):
        size = RADIX ** (order + 1)
        seen = counts.groupBy((F.col("gram") % size).alias("gram")).agg(F.sum(column).alias("n")).where("n > 0")
        context = seen.groupBy(F.expr(f"gram div {RADIX}").alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        grams = spark.range(size).select(
            F.col("id").alias("gram"), F.expr(f"id div {RADIX}").alias("context"), (F.col("id") % (size // RADIX)).alias("shorter")
        )
        shorter = known.select(F.col("gram").alias("shorter"), "share")
        known = (
            grams.join(shorter, "shorter").join(seen, "gram", "left").join(context, "context", "left").select(
                "gram",
                F.when(
                    F.col("total").isNotNull(),
                    (F.coalesce("n", F.lit(0)) + F.col("kinds") * F.col("share")) / (F.col("total") + F.col("kinds")),
                )
                .otherwise(F.col("share"))
                .alias("share"),
            )
        )
    return known.withColumnRenamed("share", column)


def fit_url_model(decided: DataFrame) -> DataFrame:
    """One row: ``weights``, the log-likelihood difference of each symbol triple.

    ``decided`` holds url and verdict (allow or block); a URL counts once however often it occurs.
    """
    grams = decided.select("url", "verdict").distinct().select(F.explode(symbol_triples(F.col("url"))).alias("gram"), "verdict")
    counts = materialize(
        grams.groupBy("gram").agg(
            F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")
        )
    )
    both = _shares(counts, "allow").join(_shares(counts, "block"), "gram")
    weight = F.struct("gram", F.log(F.col("allow") / F.col("block")).alias("weight"))
    return materialize(both.agg(F.transform(F.array_sort(F.collect_list(weight)), lambda x: x["weight"]).alias("weights")))


def url_scores(pages: DataFrame, model: DataFrame) -> DataFrame:
    """``pages`` with score: the mean log-likelihood difference per character (0 for an empty URL)."""
    triples = symbol_triples(F.col("url"))
    total = F.aggregate("triples", F.lit(0.0), lambda s, g: s + F.col("weights")[g])
    scored = pages.withColumns({"triples": triples, "weights": model.scalar()})
    return scored.withColumn("score", total / F.greatest(F.size("triples"), F.lit(1))).drop("triples", "weights")


def calibrate(scored: DataFrame) -> DataFrame:
    """One row: the threshold with the best mean recall of both verdicts (0 without any rows)."""
    bins = scored.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")
    )
    whole = Window.partitionBy()
    below = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    share = lambda name, w: F.coalesce(F.sum(name).over(w) / F.greatest(F.sum(name).over(whole), F.lit(1)), F.lit(0.0))
    quality = bins.select("bin", (share("block", below) - share("allow", below)).alias("gain"))
    best = quality.agg(F.max_by("bin", F.struct("gain", -F.abs("bin"))).alias("bin"))
    return best.select(F.coalesce(F.col("bin") / 100, F.lit(0.0)).alias("threshold"))


def judge_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Per row: page_id, host, path, rule, verdict and the model's score.

    The longest fitting rule decides; other URLs, null ones included, get the model's verdict.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), verdict.alias("verdict"))
    decided = ruled.where("rule is not null").select("url", "verdict")
    apart = F.crc32(F.col("url").cast("binary")) % 5 == 0
    model = fit_url_model(decided.where(~apart))
    threshold = materialize(calibrate(url_scores(decided.where(apart).distinct(), model)))
    judged = F.when(F.col("score") >= threshold.scalar(), "allow").otherwise("block")
    return url_scores(ruled, model).select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every stored page's URL."""
    return judge_urls(stored(spark, base_dir, "pages"))
