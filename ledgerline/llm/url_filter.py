"""Allow or block web addresses by rules for hosts and paths, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path, trained
on a small table of labelled addresses. Parsing, rules, features and scores are column
expressions and DataFrame transformers, so everything runs inside Spark's JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
FEATURES = 1 << 16
REGULARISATION = 0.01
BLOCK_ABOVE = 0.5

_ADDRESS = r"://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first :// to the next /, ? or #, with A-Z in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _grams(text: Column, prefix: str) -> Column:
    """All n-grams of a text between two end marks, each with the prefix."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))

    def of(size: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.lit(prefix), F.substring(marked, i, F.lit(size))))

    return F.concat(*map(of, GRAMS))


def _features(addresses: DataFrame) -> DataFrame:
    grams = addresses.withColumn("grams", F.concat(_grams(F.col("host"), "h:"), _grams(F.col("path"), "p:")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams)


def train(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> LogisticRegressionModel:
    """Fit the model on addresses labelled true (block) or false; rows with a null are left out."""
    rows = labelled.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(blocked).cast("double").alias("label"))
    return LogisticRegression(regParam=REGULARISATION).fit(_features(rows.where("label is not null and host <> ''").coalesce(1)))


def judge_addresses(
    pages: DataFrame, labelled: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url",
) -> DataFrame:
    """For each page its id, host, path, the rule that decided or null, verdict, and the model's score.

    `rules` maps a host and the start of a path, such as example.org/en/, to allow or block. A
    rule holds for its host and all hosts below it; the longest one that fits wins. The model
    decides the rest: score is the probability that an address is to be blocked. A null url, or
    one without ://, has an empty host and path, and is judged as such. Each row stands for
    itself; other columns are not read.
    """
    unknown = set(rules.values()) - {"allow", "block"}
    if unknown:
        raise ValueError(f"rules must allow or block, not {unknown}")
    parsed = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    scored = train(labelled).transform(_features(parsed.withColumn("rule", _rule(F.col("host"), F.col("path"), rules))))
    score = vector_to_array("probability")[1]
    by_rule = reduce(lambda other, rule: F.when(F.col("rule") == rule[0], rule[1]).otherwise(other), rules.items(), F.lit(None).cast("string"))
    return scored.select(
        "page_id", "host", "path", "rule",
        F.coalesce(by_rule, F.when(score > BLOCK_ABOVE, "block").otherwise("allow")).alias("verdict"), score.alias("score"))
