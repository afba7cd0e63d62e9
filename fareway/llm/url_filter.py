"""Block or allow URLs, by rules first and by their looks otherwise.

Gradient-boosted trees judge what no rule covers, from lexical features: size,
depth, shares of digits and marks, entropy, parameters and how often labelled
URLs of the same suffix are unwanted.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.workspace import read_table

TRAINING_ROWS = 5_000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Words in host names of well-known kinds of unwanted sites, to label URLs for training.
UNWANTED_HOST_WORDS = tuple(
    # Advertising and tracking
    "ad ads adserver adservice adsystem adtech advert adverts advertising adware affiliates banners clickbait "
    "clicks clicktrack doubleclick popads popunder popunders popups remarketing retargeting sponsored telemetry "
    "tracker trackers tracking "
    # Gambling
    "baccarat bet bets betting bingo blackjack bookie bookies bookmaker bookmakers casino casinos gamble gambling "
    "jackpot jackpots lotto poker roulette slots sportsbook sweepstakes wager wagers "
    # Medicines without prescription
    "ambien cialis diazepam kamagra levitra modafinil oxycodone phentermine pill pills sildenafil steroids tadalafil "
    "tramadol valium viagra vicodin xanax "
    # Adult content
    "adult camgirls camsex erotic erotica escorts fetish hentai hookup hookups milf nsfw nude nudes porn porno "
    "pornos sex sexcam sexcams sexy striptease xxx "
    # Fraud, malware and pirated goods
    "counterfeit cracked cracks fakes hacked keygen keygens keylogger malware nulled payday phish phishing pirated "
    "ransomware replica replicas scam scams serialz spyware torrent torrents trojan warez "
    # Bulk mail and made-up traffic
    "backlinks bulkmail followers linkfarm spam spammer spammers spamming".split()
)

FEATURES = [
    "url_size", "host_size", "host_depth", "path_depth", "digit_share", "hyphens", "longest_word",
    "entropy", "parameters", "suffix_size", "suffix_unwanted",
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    empty = F.lit("")
    return F.coalesce(host, empty), F.coalesce(F.regexp_extract(url, parts, 2), empty)


def matching_rule(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits ``host`` and ``path``, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = host & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def lexical_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the columns of FEATURES as one vector."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    count = lambda text, mark: F.char_length(text) - F.char_length(F.replace(text, F.lit(mark), F.lit("")))
    shares = F.transform(F.array_distinct(F.split("host", "")), lambda c: F.when(c == "", 0.0).otherwise(
        (F.char_length("host") - F.char_length(F.replace(F.col("host"), c, F.lit("")))) / F.greatest(F.char_length("host"), F.lit(1))
    ))
    featured = urls.withColumn("suffix", F.substring_index("host", ".", -1)).join(F.broadcast(suffixes), "suffix", "left").withColumns({
        "url_size": F.char_length(url).cast("double"),
        "host_size": F.char_length("host").cast("double"),
        "host_depth": count(F.col("host"), ".").cast("double"),
        "path_depth": count(F.col("path"), "/").cast("double"),
        "digit_share": (F.char_length(url) - F.char_length(F.translate(url, string.digits, ""))) / size,
        "hyphens": count(F.col("host"), "-").cast("double"),
        "longest_word": F.array_max(F.transform(F.split("host", "[.-]"), F.char_length)).cast("double"),
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": count(url, "=").cast("double"),
        "suffix_size": F.char_length("suffix").cast("double"),
        "suffix_unwanted": F.coalesce("suffix_unwanted", F.lit(0.5)),
    })
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured).drop(*FEATURES, "suffix")


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``urls`` (url) with ``host``, ``path``, ``rule`` and ``verdict`` (block or allow).

    ``labelled`` (url, unwanted 0/1) trains the trees and should be a bounded
    sample.  An optional ``weight`` says how many URLs each row stands for.
    Where it lacks either label, URLs without a rule are allowed.
    A null URL or one without ``://`` has an empty host and path and is
    judged by the trees.  Existing columns of the added names are replaced.
    """
    def parsed(df):
        host, path = url_parts(F.col("url"))
        return df.withColumns({"host": host, "path": path})

    added = ["host", "path", "rule", "verdict"]
    own = [F.col(f"_row.{c}").alias(c) for c in urls.columns if c not in added]
    # The other columns travel in one, so that no name can clash.
    urls = parsed(urls.select("url", F.struct(*urls.columns).alias("_row")))
    rule, verdict = matching_rule(rules)
    weight = F.col("weight").cast("double") if "weight" in labelled.columns else F.lit(1.0)
    labelled = labelled.select("url", F.col("unwanted").cast("double").alias("label"), weight.alias("weight"))
    labelled = parsed(labelled.where("label is not null")).persist()
    try:
        if labelled.agg(F.count_distinct("label")).first()[0] < 2:
            return urls.withColumns({"rule": rule, "verdict": F.coalesce(verdict, F.lit("allow"))}).select(*own, *added)
        suffixes = labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
            ((F.sum(F.col("label") * F.col("weight")) + 1) / (F.sum("weight") + 2)).alias("suffix_unwanted")
        )
        rows = suffixes.collect()  # no more than labelled URLs
        suffixes = urls.sparkSession.createDataFrame(rows, "suffix string, suffix_unwanted double")
        trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=5, predictionCol="unwanted", weightCol="weight")
        model = trees.fit(lexical_features(labelled, suffixes).select("features", "label", "weight").coalesce(1))
    finally:
        labelled.unpersist()
    judged = model.transform(lexical_features(urls, suffixes))
    by_trees = F.when(F.col("unwanted") == 1, "block").otherwise("allow")
    return judged.withColumns({"rule": rule, "verdict": F.coalesce(verdict, by_trees)}).select(*own, *added)


def label_by_host_words(urls: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(url, unwanted, weight) for at most ``rows`` distinct URLs: 1 if the host holds an unwanted word.

    Up to half of them have each label, chosen by hash, so that rare unwanted
    URLs are learnt from in tables of any size.  The weights of a label add
    up to the number of its distinct URLs.
    """
    host, _ = url_parts(F.col("url"))
    unwanted = F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, UNWANTED_HOST_WORDS))).cast("int")
    distinct = urls.where("url is not null").select("url").distinct().withColumn("unwanted", unwanted)
    totals = {r.unwanted: r["count"] for r in distinct.groupBy("unwanted").count().collect()}

    def sample(label):
        weight = max(1.0, totals.get(label, 0) / (rows // 2))
        chosen = distinct.where(F.col("unwanted") == label).orderBy(F.xxhash64("url"), "url").limit(rows // 2)
        return chosen.withColumn("weight", F.lit(weight))

    return sample(0).union(sample(1))


def pages_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, label_by_host_words(pages)).select("page_id", "host", "path", "rule", "verdict")


