"""Decide which web pages to keep from their addresses alone.

Rules come first: a rule names a host with all its subdomains and the start of a
path, and the longest fitting rule wins. Addresses without a rule are judged by a
logistic regression on hashed character n-grams of host and path, trained from a
small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Invented addresses of the kinds that a text corpus wants and doesn't want.
WANTED = (
    "https://www.city-library.com/catalogue/history",
    "https://news.daily-post.org/world/2024/05/elections",
    "https://en.open-encyclopedia.net/wiki/Photosynthesis",
    "https://docs.python-guide.com/tutorial/functions.html",
    "https://blog.gardening-notes.org/2023/tomatoes-and-basil",
    "https://www.university.net/physics/lectures/optics",
    "https://recipes.family-kitchen.com/soup/lentil",
    "https://forum.bike-repair.org/threads/brakes.412",
    "https://www.museum-of-science.net/exhibits/steam",
    "https://travel.mountain-huts.com/alps/routes",
    "https://journal.economics-review.org/articles/118",
    "https://www.health-service.net/advice/vaccination",
    "https://m.weather-report.com/forecast/tomorrow",
    "https://poetry.old-books.org/authors/k/letters",
    "https://blog.software-weekly.net/posts/testing",
    "https://www.chess-club.com/games/openings",
    "https://schools.district.org/parents/calendar",
    "https://www.astronomy-today.net/planets/saturn",
    "https://history.local-archive.com/en/1848.html",
    "https://www.parliament.org/debates/minutes/77",
)
UNWANTED = (
    "https://www.casino-bonus.com/free-spins",
    "https://win-casino-online.org/jackpot/slots",
    "https://free-bets.sports-betting.net/odds/today",
    "https://best-poker-bets.com/register?bonus=100",
    "https://www.cheap-pills.org/buy/viagra",
    "https://online-pharmacy-cheap.net/pills/no-prescription",
    "https://buy-cheap-meds.com/order/discount-pills",
    "https://adult-videos.org/xxx/free",
    "https://www.xxx-adult-cams.net/live",
    "https://hot-sex-dating.com/adult/signup",
    "https://click.ads-track.org/banner/redirect",
    "https://tracking.ads-server.net/pixel?id=77",
    "https://popup-ads.com/click/track",
    "https://www.spam-farm.org/links/page991",
    "https://link-farm-seo.net/backlinks/cheap",
    "https://free-download-crack.com/keygen/serial",
    "https://warez-torrent.org/full-movie-free",
    "https://make-money-fast.net/win/free-cash",
    "https://lottery-winner.com/claim/prize-free",
    "https://replica-watches-cheap.org/buy/discount",
)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (like ``example.org/news/``) that fits, else NULL.

    A rule fits its host and every subdomain, for paths that start with the rule's.
    ``rules`` is a short list: each becomes a condition of the plan.
    """
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        of_host = (host == name) | host.endswith("." + name)
        cases.append(F.when(of_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*cases) if cases else F.lit(None).cast("string")


def _letters(host: Column, path: Column) -> Column:
    """The characters of an address between two marks."""
    return F.split(F.concat(F.lit("^"), host, path, F.lit("$")), "")


def train(labelled: DataFrame, sizes: Sequence[int] = (3, 4, 5), buckets: int = 1 << 14, least: float = 0.7) -> PipelineModel:
    """Fit the regression to ``labelled`` addresses: ``url`` and ``blocked`` (0 or 1, both present).

    The model blocks an address if its probability is above ``least``.
    """
    table = labelled.coalesce(1).select(_letters(host(F.col("url")), path(F.col("url"))).alias("_letters"), F.col("blocked").cast("double").alias("label"))
    stages = []
    for n in sizes:
        stages += [
            NGram(n=n, inputCol="_letters", outputCol=f"_ngrams{n}"),
            HashingTF(inputCol=f"_ngrams{n}", outputCol=f"_hashed{n}", numFeatures=buckets, binary=True),
        ]
    stages.append(VectorAssembler(inputCols=[f"_hashed{n}" for n in sizes], outputCol="_features"))
    stages.append(LogisticRegression(featuresCol="_features", predictionCol="_blocked", regParam=0.01, maxIter=50, threshold=least))
    return Pipeline(stages=stages).fit(table)


def example_addresses(spark: SparkSession) -> DataFrame:
    """The built-in labelled addresses, as ``url`` and ``blocked``."""
    return spark.createDataFrame([(u, 0) for u in WANTED] + [(u, 1) for u in UNWANTED], "url string, blocked int")


def judge(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: PipelineModel,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page, one row per row.

    ``rules`` maps a rule to ``allow`` or ``block``. Without a fitting rule ``rule`` is NULL
    and ``model`` decides. NULLs and texts without ``://`` have an empty host and path
    and are allowed. Other columns of ``pages`` are ignored.
    """
    url = F.col(url_column)
    urls = pages.select(F.col(id_column).alias("page_id"), host(url).alias("host"), path(url).alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    judged = model.transform(urls.withColumn("_letters", _letters(F.col("host"), F.col("path"))))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None))
    blocked = (F.col("_blocked") == 1) & ((F.col("host") != "") | (F.col("path") != ""))
    verdict = F.coalesce(by_rule, F.when(blocked, BLOCK).otherwise(ALLOW))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
