"""URL filter: explicit rules first, then gradient-boosted trees on lexical features.

URLs that a rule decides are the labelled ones.  A bounded sample of them trains the
trees, which judge the URLs without a rule.  Two features say how often URLs of the
same domain suffix and of the same first path segment are blocked.  For a labelled
URL they leave out all labels of its own part of the hosts, its own host's among them, so the trees
learn how far such rates carry over to hosts they have never seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("length", "depth", "digit_ratio", "entropy", "n_params", "n_labels", "suffix_blocked", "section_blocked")
SAMPLE_URLS = 20_000
#: Hosts are dealt into so many parts for the rates of blocked URLs.
HOST_PARTS = 5
#: A rate starts from the overall one, with the weight of so many URLs.
PRIOR_URLS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains and a path prefix, written like ``example.com/en/``."""

    pattern: str
    block: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, _, prefix = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{prefix}")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.greatest(F.char_length(text), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (length - F.char_length(F.replace(text, c, F.lit("")))) / length)
    return F.coalesce(F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)), F.lit(0.0))


def with_features(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(page_id, host, path, rule, blocked, suffix, section and the lexical features) per page."""
    host, path = split_url(F.col("url"))
    cut = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda r: -len(r.pattern))
    return cut.select(
        "page_id", "host", "path",
        F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.pattern)) for r in ordered), F.lit(None).cast("string")).alias("rule"),
        F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(float(r.block))) for r in ordered), F.lit(None).cast("double")).alias("blocked"),
        F.substring_index("host", ".", -2).alias("suffix"),
        F.regexp_extract("path", "^/([^/]*)/", 1).alias("section"),
        F.char_length("url").cast("double").alias("length"),
        F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double").alias("depth"),
        (F.regexp_count("url", F.lit("[0-9]")) / F.greatest(F.char_length("url"), F.lit(1))).alias("digit_ratio"),
        entropy(F.col("url")).alias("entropy"),
        F.regexp_count("url", F.lit("[?&][^=&#]+=")).cast("double").alias("n_params"),
        F.size(F.split("host", r"\.")).cast("double").alias("n_labels"))


def with_blocked_rate(pages: DataFrame, key: str, overall: float) -> DataFrame:
    """Adds ``<key>_blocked``: the share of blocked URLs among the labelled ones with the same key.

    A labelled URL doesn't see the labels of its own part of the hosts.
    """
    part = F.pmod(F.xxhash64("host"), F.lit(HOST_PARTS))
    labelled = pages.where("blocked is not null").groupBy(key, part.alias("part")).agg(F.sum("blocked").alias("bad"), F.count("*").alias("n"))
    counts = labelled.groupBy(key).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.map_from_entries(
        F.collect_list(F.struct("part", F.struct("bad", "n")))).alias("parts"))
    own = F.when(F.col("blocked").isNotNull(), F.try_element_at("parts", part))

    def others(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) - F.coalesce(own[name], F.lit(0))

    rate = (others("bad") + PRIOR_URLS * overall) / (others("n") + PRIOR_URLS)
    return pages.join(counts, key, "left").withColumn(f"{key}_blocked", rate).drop("bad", "n", "parts")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page.

    ``verdict`` is the rule's, else the trees' (``score`` is their probability of
    blocking).  Null and malformed URLs are judged like any other.  Without labelled
    URLs of both verdicts, pages without a rule are allowed.
    """
    return judge_labelled(with_features(pages, rules))


def judge_labelled(pages: DataFrame) -> DataFrame:
    """Verdicts for pages with features, of which those with ``blocked`` set are labelled."""
    labelled, bad = pages.agg(F.count("blocked"), F.sum("blocked")).first()
    if not bad or bad == labelled:
        return pages.select("page_id", "host", "path", "rule", verdict(F.col("blocked")), F.lit(0.0).alias("score"))
    known = with_blocked_rate(with_blocked_rate(pages, "suffix", bad / labelled), "section", bad / labelled)
    share = min(1.0, SAMPLE_URLS / labelled)
    sample = known.where(F.col("blocked").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(share * (1 << 30))))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=7).fit(assembler.transform(sample).select("features", "blocked"))
    judged = PipelineModel([assembler, trees]).transform(known)
    return judged.select("page_id", "host", "path", "rule", verdict(F.coalesce("blocked", "prediction")),
                         F.element_at(vector_to_array("probability"), 2).alias("score"))


def verdict(blocked: Column) -> Column:
    return F.when(blocked == 1, "block").otherwise("allow").alias("verdict")
