"""URL filter: domain rules first, then a logistic regression on character n-grams.

Rules name a domain and a path; they fit the domain, its subdomains and all paths that begin
so, and the longest rule that fits decides. Other URLs are judged by a model over hashed
n-grams of host and path, trained from the small labelled table below.

A null URL, or one without ``://``, has an empty host and path and is judged by the model.
"""

from __future__ import annotations

import string

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

GRAM = 4
BUCKETS = 1 << 16

# Made-up URLs (host and path) that stand for what to block and what to allow.
BLOCKED = """casino-bonus.test/win/spin
free-casino.test/slots/jackpot
spam-farm.test/en/100
www.spam-farm.test/fr/2031
link-farm.test/en/77
best-link-farm.test/buy-links
cheap-pills.test/pharmacy/order-now
online-pharmacy-deals.test/viagra
adult-xxx-videos.test/watch/free
xxx-porn-tube.test/porn/12
hot-porn.test/adult/cams
free-download-crack.test/keygen/serial
warez-torrent.test/crack/full-version
win-free-iphone.test/prize/claim
lottery-winner.test/claim-prize
phishing-login.test/verify-account/bank
secure-login-verify.test/account/update
malware-host.test/exe/setup
clickbait-ads.test/popup/banner
ads-tracker.test/click/redirect
payday-loans-fast.test/apply
crypto-doubler.test/free-bitcoin
spam-offers.test/de/55
seo-spam-links.test/backlinks/buy""".split("\n")
ALLOWED = """news.test/en/2024/economy
www.daily-news.test/de/politik/4711
blog.travel.test/en/100
blog.cooking.test/fr/recettes/12
docs.library.test/en/guide/install
m.encyclopedia.test/es/articulo/1999
en.encyclopedia.test/wiki/history
university.test/research/papers/15
www.museum.test/de/ausstellung
city-council.test/en/services/waste
health.test/en/advice/sleep
science.test/en/articles/2031
forum.gardening.test/thread/77
www.weather.test/fr/previsions
school.test/es/cursos/55
m.sports.test/en/results/314
recipes.test/en/38250
books.test/de/20053
music.test/fr/15421
blog.history.test/en/37800.html
www.museum.test/es/16810
theatre.test/en/22366/
m.stories.test/en/33347.html
letters.test/de/26591""".split("\n")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; empty where it has none."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""
    def fits(rule: str) -> Column:
        domain, _, rest = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest_first), F.lit(None).cast("string"))


def url_grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with where it stands."""
    def grams(mark: str, value: Column) -> Column:
        padded = F.concat(F.lit("^"), value, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - (GRAM - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(GRAM))))

    return F.concat(grams("h", host), grams("p", path))


def fit_url_model(spark: SparkSession) -> PipelineModel:
    """Train on the labelled table; label 1 is to be blocked."""
    rows = [(f"https://{u}", float(blocked)) for blocked, urls in ((1, BLOCKED), (0, ALLOWED)) for u in urls]
    table = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="url_grams", outputCol="url_features")
    table = hashing.transform(table.withColumn("url_grams", url_grams(*host_and_path(F.col("url")))))
    model = LogisticRegression(featuresCol="url_features", regParam=0.01, rawPredictionCol="url_raw",
                               probabilityCol="url_probability", predictionCol="url_blocked").fit(table)
    return PipelineModel([hashing, model])


def filter_urls(pages: DataFrame, model: PipelineModel, key: str = "page_id", url: str = "url",
                rules: dict[str, str] = RULES) -> DataFrame:
    """(key, host, path, rule, verdict) of each page."""
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    judged = model.transform(parts.withColumn("url_grams", url_grams(F.col("host"), F.col("path"))))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    action = F.coalesce(*(F.when(F.col("rule") == r, F.lit(a)) for r, a in rules.items()),
                        F.when(F.col("url_blocked") == 1, F.lit("block")).otherwise(F.lit("allow")))
    return judged.withColumn("rule", rule).select(key, "host", "path", "rule", action.alias("verdict"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), fit_url_model(spark))
