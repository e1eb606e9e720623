"""Allow or block URLs: by rules where one fits, else by trees over the URL's form.

The trees see only lexical features: lengths, depth, share of digits, entropy
of the characters, number of parameters, and how often URLs with the same host
suffix were blocked. They are boosted on labelled URLs. What the rules cover is no example for them:
a rule picks sites and sections, so its verdicts say nothing about other URLs.
"""

from __future__ import annotations

import random
import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = (
    "url_length", "host_length", "host_labels", "host_hyphens", "path_depth", "digit_share", "entropy", "parameters",
    "suffix_blocked", "suffix_seen",
)

#: Host suffixes are counted in this many buckets, so their table is small enough to send to every task.
SUFFIX_BUCKETS = 4096


@dataclass(frozen=True)
class UrlRule:
    """``text`` is a host and the beginning of a path, such as ``example.com/de/``."""

    text: str
    verdict: str

    def fits(self) -> Column:
        """The URL's host is the rule's or a subdomain of it, and its path starts with the rule's."""
        host, _, path = self.text.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")


def url_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url_col, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(url, pattern, 2))


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _suffix_bucket() -> Column:
    return F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_BUCKETS))


def _lexical(urls: DataFrame) -> DataFrame:
    """Adds the features that depend on the URL alone."""
    url, length = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda sum_, c: sum_ - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "host_labels": _count(F.col("host"), "."), "host_hyphens": _count(F.col("host"), "-"),
        "path_depth": _count(F.col("path"), "/"), "digit_share": (F.length(url) - F.length(F.regexp_replace(url, "[0-9]", ""))) / length,
        "entropy": entropy, "parameters": _count(url, "="), "bucket": _suffix_bucket(),
    })


class UrlJudge:
    """Boosted trees and the suffix table they were fitted with."""

    def __init__(self, labelled: DataFrame, max_rows: int = 50_000, rounds: int = 20, depth: int = 4):
        """Fit on ``labelled`` (url, host, path, blocked); about ``max_rows`` rows at most, chosen by a hash of the URL."""
        labelled = labelled.filter("blocked is not null")
        counts = {r["blocked"]: r["count"] for r in labelled.groupBy("blocked").count().collect()}
        self.only = None if len(counts) == 2 else float(max(counts, default=0))
        if self.only is not None:
            return
        # At most one row for each bucket.
        self.suffixes = labelled.groupBy(_suffix_bucket().alias("bucket")).agg(
            ((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("suffix_blocked"), F.log1p(F.count("*")).alias("suffix_seen")
        ).persist()
        chosen = min(1.0, max_rows / sum(counts.values()))
        sample = labelled.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(chosen * 1_000_000))
        trees = GBTClassifier(labelCol="blocked", maxIter=rounds, maxDepth=depth, seed=3)
        self.model = trees.fit(self._features(sample).select("features", F.col("blocked").cast("double").alias("blocked")))

    def _features(self, urls: DataFrame) -> DataFrame:
        joined = _lexical(urls).join(F.broadcast(self.suffixes), "bucket", "left")
        joined = joined.fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(joined)

    def judge(self, urls: DataFrame) -> DataFrame:
        """Adds ``prediction``: 1 to block, 0 to allow."""
        if self.only is not None:
            return urls.withColumn("prediction", F.lit(self.only))
        return self.model.transform(self._features(urls))


def judge_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...], id_col: str = "page_id", url_col: str = "url", labelled: DataFrame | None = None
) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    The longest rule that fits decides; ``rule`` is null where none does and
    the trees decide, fitted on ``labelled`` (url, blocked 0/1). If all its labels
    are alike, so are the trees' verdicts; without labels everything else is
    allowed. Null URLs are judged like empty ones, repeated rows alike, and other
    columns are ignored.
    """
    urls = url_parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for x in sorted(rules, key=lambda r: (len(r.text), r.text)):
        rule, verdict = F.when(x.fits(), x.text).otherwise(rule), F.when(x.fits(), x.verdict).otherwise(verdict)
    ruled = urls.withColumn("rule", rule).withColumn("ruled", verdict)
    judged = ruled.withColumn("prediction", F.lit(0.0)) if labelled is None else UrlJudge(url_parts(labelled)).judge(ruled)
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"),
    )


#: The longest fitting rule wins: German pages of example.com and all of .net but English example.net are blocked.
PAGE_RULES = (
    UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"), UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow"),
)


def example_urls(spark: SparkSession, rows: int = 8000, seed: int = 11) -> DataFrame:
    """(url, blocked) of made-up URLs in equal numbers, labelled by how they are built.

    Blocked ones look machine-made in one of four ways: names chained with
    hyphens, hosts full of digits, long lists of parameters, or deep paths of
    random characters. All names are random syllables, and both labels occur
    under every suffix and subdomain, so nothing but the form tells them apart.
    """
    rng = random.Random(seed)
    name = lambda: "".join(rng.choice("bdfghklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(2, 4)))
    noise = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    found = []
    for i in range(rows):
        host, path = name(), "/".join(["", *(name()[: rng.choice((2, 8))] for _ in range(rng.randint(0, 2))), rng.choice((name(), str(rng.randrange(10**5)), ""))])
        path += rng.choice(("", "", "/", ".html", "?page=2", f"?page={rng.randrange(50)}&ref={name()}", f"?source={name()}", "#top"))
        kind = rng.randrange(4) if i % 2 else None
        if kind == 0:
            host = "-".join([host, *(name() for _ in range(rng.randint(1, 3)))])
        elif kind == 1:
            host += str(rng.randrange(10**4, 10**9))
        elif kind == 2:
            path = path.partition("?")[0] + "?" + "&".join(f"{name()[:3]}={noise(rng.randint(1, 12))}" for _ in range(rng.randint(4, 9)))
        elif kind == 3:
            path = "/" + "/".join(noise(rng.randint(8, 24)) for _ in range(rng.randint(3, 7)))
        found.append((f"https://{rng.choice(('', '', 'www.', 'm.', 'blog.'))}{host}.example.{rng.choice(('com', 'net', 'org'))}{path}", i % 2))
    return spark.createDataFrame(found, "url string, blocked int")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), PAGE_RULES, labelled=example_urls(spark))
