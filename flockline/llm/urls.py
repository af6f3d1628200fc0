"""URL filter: address rules, and a model of host and path for the addresses that no rule covers."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULTS = ["host", "path", "rule", "verdict", "block_score"]


class Rule(NamedTuple):
    """Allows or blocks a host with its subdomains where the path begins as the rule's does."""

    verdict: str
    address: str  # host and path: example.com/en/

    def fits(self, host: Column, path: Column) -> Column:
        own, _, begin = self.address.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{begin}")


def with_address(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds host, path, and the longest fitting rule with its verdict (null if none fits)."""
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    rows = pages.drop(*RESULTS).withColumn("host", F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase)).withColumn("path", part(2))
    longest = sorted(rules, key=lambda x: -len(x.address))
    first = lambda value: F.coalesce(*[F.when(x.fits(F.col("host"), F.col("path")), F.lit(value(x))) for x in longest], F.lit(None).cast("string"))
    return rows.withColumn("rule", first(lambda x: x.address)).withColumn("verdict", first(lambda x: x.verdict))


def with_letters(addresses: DataFrame) -> DataFrame:
    """Adds the characters of host and path; those of the path are marked, so that grams differ."""
    letters = lambda name: F.filter(F.split(F.col(name), ""), lambda x: x != "")
    ends = lambda x: F.concat(F.array(F.lit("^")), x, F.array(F.lit("$")))
    return addresses.withColumn("_host", ends(letters("host"))).withColumn("_path", F.transform(ends(letters("path")), lambda x: F.concat(F.lit("/"), x)))


def train(labelled: DataFrame, grams: tuple[int, ...] = (3, 5), features: int = 1 << 12, most: int = 20_000) -> PipelineModel | str:
    """Fits a logistic regression on hashed character n-grams of host and path.

    ``labelled`` has host, path and verdict (allow or block). Of more than ``most`` rows, those
    with the lowest hashes of their addresses are taken. With labels of one kind only, that
    verdict is returned instead of a model, and "allow" without any.
    """
    sample = labelled.orderBy(F.xxhash64("host", "path")).limit(most).withColumn("label", (F.col("verdict") == "block").cast("double")).coalesce(1).cache()
    kinds = [x.verdict for x in sample.select("verdict").distinct().collect()]
    if len(kinds) < 2:
        sample.unpersist()
        return kinds[0] if kinds else "allow"
    stages, parts = [], []
    for name in ("_host", "_path"):
        for n in grams:
            stages += [NGram(n=n, inputCol=name, outputCol=f"{name}{n}"), HashingTF(numFeatures=features, binary=True, inputCol=f"{name}{n}", outputCol=f"{name}{n}_hashed")]
            parts.append(f"{name}{n}_hashed")
    stages += [VectorAssembler(inputCols=parts, outputCol="_features"), LogisticRegression(featuresCol="_features", maxIter=30, regParam=0.001, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction")]
    model = Pipeline(stages=stages).fit(with_letters(sample))
    sample.unpersist()
    return model


def judge(pages: DataFrame, rules: list[Rule], labelled: DataFrame) -> DataFrame:
    """Adds host, path, rule, verdict and block_score to pages with a ``url``.

    Addresses that a rule covers have its verdict. The model learns from ``labelled``, a small
    table of url and verdict; it decides the other addresses and gives all a score from 0 to
    1. A null url, or one without ``://``, has an empty host and path. Columns of the result's names are
    replaced; repeated rows are judged each; an empty table gives an empty result.
    """
    addresses = with_address(pages.select("url", F.struct("*").alias("_page")), rules)  # no name of the pages can clash
    model = train(with_address(labelled.select("url", F.col("verdict").alias("label")), []).select("host", "path", F.col("label").alias("verdict")))
    if isinstance(model, str):
        scored = addresses.withColumn("block_score", F.lit(float(model == "block")))
    else:
        scored = model.transform(with_letters(addresses)).withColumn("block_score", vector_to_array("_probability")[1])
    other = F.when(F.col("block_score") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(*[F.col("_page")[x].alias(x) for x in pages.columns if x not in RESULTS], "host", "path", "rule", F.coalesce("verdict", other).alias("verdict"), "block_score")
