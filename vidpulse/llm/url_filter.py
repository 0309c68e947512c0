"""Judging web addresses by rules and, where no rule fits, by a model of their shape.

The model is a set of gradient-boosted trees over lexical features alone: lengths, depth, digit
and hyphen counts, entropy, query parameters, and how often labelled hosts with the same suffix
were blocked. It never sees a word of the address, so it also judges hosts that no list names.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import ascii_lower, saved, text_or_empty

#: (verdict, host suffix, path prefix); the longest fitting rule wins.
Rule = tuple[str, str, str]

#: Words by which lists of unwanted sites name hosts. They label addresses where no labels are given.
UNWANTED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "tracker", "xxx")

#: The trees are fitted on so many labelled addresses of each label at most, those with the
#: smallest hashes; suffix statistics use all.
SAMPLE_PER_LABEL = 20_000

FEATURES = ("url_length", "host_length", "path_length", "host_labels", "depth", "digit_ratio",
            "host_digits", "hyphens", "entropy", "parameters", "suffix_blocked", "suffix_count")


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` and ``path`` of an address; both empty for null or text without ``://``."""
    rest = F.regexp_extract(text_or_empty(url), r"(?s)^.*?://(.*)$", 1)
    return {"host": ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)}


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as host and path in one text, and its verdict; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's path."""
    rule = verdict = F.lit(None).cast("string")
    for says, suffix, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == suffix) | host.endswith("." + suffix)) & path.startswith(prefix)
        rule = F.when(fits, suffix + prefix).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _count(text: Column, chars: str) -> Column:
    """How many of the ASCII ``chars`` a text has."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("double")


def _entropy(text: Column) -> Column:
    """Shannon entropy in bits of the letters, digits, hyphens and dots of a text."""
    n = F.greatest(F.length(text), F.lit(1))
    terms = [F.when(c > 0, -(c / n) * F.log2(c / n)).otherwise(0.0)
             for c in (_count(text, ch) for ch in "abcdefghijklmnopqrstuvwxyz0123456789-.")]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def lexical_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``urls`` (with ``url, host, path``) plus ``FEATURES``; a suffix that no labelled host has
    counts as never seen."""
    url, host, path = text_or_empty(F.col("url")), F.col("host"), F.col("path")
    digits = "0123456789"
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    shaped = urls.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"), "host_labels": _count(host, ".") + 1,
        "depth": _count(path, "/"), "digit_ratio": _count(url, digits) / F.greatest(F.length(url), F.lit(1)),
        "host_digits": _count(host, digits), "hyphens": _count(host, "-"), "entropy": _entropy(host),
        "parameters": F.when(query == "", 0.0).otherwise(_count(query, "&") + 1),
        "_suffix": _suffix(host)})
    return (shaped.join(suffixes, "_suffix", "left").drop("_suffix")
            .fillna({"suffix_blocked": 0.0, "suffix_count": 0.0}))


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """Per last host label: the smoothed share of blocked hosts and the logarithm of their number.
    Each distinct host counts once, so that a large site weighs no more than a small one."""
    hosts = labelled.groupBy("host").agg(F.max("label").alias("label"))
    return hosts.groupBy(_suffix(F.col("host")).alias("_suffix")).agg(
        ((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked"),
        F.log2(F.count(F.lit(1)) + 1.0).alias("suffix_count"))


def train_filter(labelled: DataFrame, sample: int = SAMPLE_PER_LABEL, seed: int = 17
                 ) -> tuple[GBTClassificationModel | None, DataFrame]:
    """Fit the trees on ``labelled`` addresses (``url, host, path`` and ``label``, 1 for unwanted).

    Returns the model and the suffix statistics that its features need. With only one label, or
    without rows, there is nothing to learn and the model is None.
    """
    suffixes = saved(suffix_statistics(labelled))
    counts = {r.label: r.n for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return None, suffixes
    # A row's hash decides whether it is in the sample, so that reruns fit the same trees.
    share = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(1.0, sample / n))))
    place = F.pmod(F.xxhash64("url"), F.lit(1_000_003)) / 1_000_003
    rows = lexical_features(labelled.where(place < share[F.col("label")]), suffixes)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    # Both labels weigh the same in sum, however rare one is.
    weight = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, 1e3 / min(n, sample))))
    rows = saved(rows.select("features", F.col("label").cast("double").alias("label"),
                             weight[F.col("label")].alias("weight")).coalesce(4))
    trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxDepth=4,
                          maxIter=12, stepSize=0.3, maxBins=64, subsamplingRate=1.0, seed=seed)
    return trees.fit(rows), suffixes


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None,
               unwanted: tuple[str, ...] = UNWANTED_HOST_WORDS) -> DataFrame:
    """Allow or block every address.

    The model learns from ``labelled`` (``url`` and ``label``, 1 for unwanted and 0 for wanted; rows with
    nulls teach nothing).

    ``pages`` has ``page_id`` and ``url``; other columns are ignored, and repeated rows give a row
    each. Returns ``page_id, host, path, rule, verdict`` and ``risk``, the model's probability that
    the address is unwanted. Without ``labelled``, addresses of ``pages`` whose host has a word of ``unwanted`` between dots and
    hyphens train the model as unwanted, all others as wanted. An address without a host has risk
    0 and is allowed, as is everything if there is nothing to learn from.
    """
    parts = [c.alias(k) for k, c in url_parts(F.col("url")).items()]
    urls = pages.select("page_id", "url", *parts)
    if labelled is None:
        listed = F.col("host").rlike(rf"(^|[.-])({'|'.join(unwanted)})([.-]|$)")
        known = urls.select("url", "host", "path", listed.cast("int").alias("label"))
    else:
        known = labelled.select("url", *parts, F.col("label").cast("int").alias("label")).where("label is not null")
    model, suffixes = train_filter(known.where("host != ''"))
    risk = F.lit(0.0)
    judged = urls
    if model is not None:
        judged = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            lexical_features(urls, suffixes))
        judged = model.transform(judged)
        risk = F.when(F.col("host") != "", vector_to_array("probability")[1]).otherwise(0.0)
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(
        verdict, F.when(risk >= 0.5, "block").otherwise("allow")).alias("verdict"), risk.alias("risk"))
