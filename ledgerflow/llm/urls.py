"""URL filter: explicit host and path rules first, boosted trees for every other URL.

The rules' own verdicts label the URLs that they fit.  Gradient-boosted trees learn from those labels and
the URLs' spelling, and judge what no rule covers.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import tables

#: Host and path beginnings with their verdicts; the longest that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Labelled URLs that the trees learn from, at most.
LEARNED_FROM = 20_000
#: Parts of the labelled URLs whose statistics are kept from each other.
FOLDS = 5
TREES, DEPTH = 12, 4
FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_parts", "host_length", "path_length", "suffix_blocked", "folder_blocked"]


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both empty if it is null or has no ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://((?s:.*))$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, or null.

    A rule fits its host and all hosts below it, if the path starts with the rule's.
    """
    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return (F.concat(F.lit("."), "host").endswith(f".{host}")) & F.col("path").startswith(slash + path)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def _spelling(urls: DataFrame) -> DataFrame:
    """Numbers that describe a URL's spelling; null URLs count as empty."""
    url = F.coalesce("url", F.lit(""))
    letters = F.split(url, "")
    share = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters))
    return (urls.withColumn("length", F.length(url).cast("double"))
            .withColumn("depth", F.size(F.split("path", "/")).cast("double"))
            .withColumn("digit_ratio", F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)))
            .withColumn("entropy", F.aggregate(share, F.lit(0.0), lambda s, p: s - p * F.log2(p)))
            .withColumn("parameters", (F.length(url) - F.length(F.translate(url, "=&?", ""))).cast("double"))
            .withColumn("host_parts", F.size(F.split("host", r"\.")).cast("double"))
            .withColumn("host_length", F.length("host").cast("double"))
            .withColumn("path_length", F.length("path").cast("double"))
            .withColumn("suffix", F.substring_index("host", ".", -1))
            .withColumn("folder", F.regexp_extract("path", "^/[^/]*", 0)))


def _with_statistics(urls: DataFrame, labelled: DataFrame, from_others: bool = False) -> DataFrame:
    """Add how often labelled URLs with the same host ending or first folder are blocked.

    Endings and folders that no labelled URL has get the middle value.  ``from_others`` is for URLs to learn from: each
    gets its shares from labelled URLs of other folds only.  Else a folder that occurs once would give its URL's label away.
    """
    fold = F.pmod(F.xxhash64("url"), F.lit(FOLDS))
    for name in ("suffix", "folder"):
        known = labelled.groupBy(name).agg(F.sum("label").alias("_sum"), F.count("*").alias("_n"))
        urls = urls.join(known, name, "left")
        if from_others:
            own = labelled.groupBy(name, fold.alias("_fold")).agg(F.sum("label").alias("_own_sum"), F.count("*").alias("_own_n"))
            urls = (urls.withColumn("_fold", fold).join(own, [name, "_fold"], "left")
                    .withColumn("_sum", F.col("_sum") - F.col("_own_sum")).withColumn("_n", F.col("_n") - F.col("_own_n")))
        share = F.coalesce((F.col("_sum") + 1) / (F.col("_n") + 2), F.lit(0.5))
        urls = urls.withColumn(f"{name}_blocked", share).drop("_sum", "_n", "_fold", "_own_sum", "_own_n")
    return urls


def judge(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict for every page's URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the trees' ``score``.

    If the rules label no URL, or all alike, there is nothing to learn: the other URLs get
    the only verdict seen, or ``allow``.  Repeated rows are judged alike; other columns are not read.
    """
    host, path = parts(F.col("url"))
    urls = tables.keep(_spelling(pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(rules)))
                       .withColumn("label", reduce(lambda other, r: F.when(F.col("rule") == r, float(rules[r] == "block")).otherwise(other), rules, F.lit(None))))
    labelled = urls.where("label is not null")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        other = F.lit(1.0 if 1.0 in counts else 0.0)
        scored = urls.withColumn("score", other)
    else:
        # Both verdicts fill half the sample if they can; weights restore how frequent they are.
        shares = {label: min(1.0, LEARNED_FROM / 2 / n) for label, n in counts.items()}
        weight = F.when(F.col("label") == 1, 1 / shares[1.0]).otherwise(1 / shares[0.0])
        features = VectorAssembler(inputCols=FEATURES, outputCol="features")
        described = features.transform(_with_statistics(urls, labelled))
        # Drawn before the joins and sorted after them, so that the same table gives the same trees.
        sample = features.transform(_with_statistics(labelled.sampleBy("label", shares, seed=5), labelled, from_others=True))
        sample = tables.keep(sample.orderBy("url", "page_id").select("features", "label", weight.alias("weight")))
        model = GBTClassifier(weightCol="weight", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=5).fit(sample)
        scored = model.transform(described).withColumn("score", vector_to_array("probability")[1])
    by_rule = F.when(F.col("label") == 1, "block").when(F.col("label") == 0, "allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(by_rule, F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the whole pages table."""
    return judge(tables.read(spark, folder, "pages"))
