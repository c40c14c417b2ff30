"""URL filter: rules for hosts and paths, and a logistic regression on character n-grams where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules ``host/path`` with their verdicts.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: A small labelled table: names of invented sites that sell, gamble, track or spam, and of ordinary ones.
BLOCKED_SITES = """
casino-royal lucky-casino casino777 casinos-online play-casino win-big big-win winner-slots slots-win poker-room
online-poker bet-now sports-bets best-bets betting-tips free-bet free-spins free-money free-gifts get-free cheap-meds
cheap-loans cheap-watches cheap-viagra pills-shop diet-pills buy-pills pharma-pills adult-cams adult-dating adult-video
adults-only xxx-movies hot-xxx porn-tube porno-x sexy-girls sex-chat live-sex ads-server ads-click ad-track banner-ads
popup-ads adserver track-click click-track tracker-pixel tracking-net spam-mail spam-links link-farm content-farm
farm-links fast-loans payday-loans crypto-win replica-bags roulette-wheel roulette-online jackpot-party jackpots-now mega-jackpot jackpot-slots jackpot-king jackpot-joy bingo-cash
blackjack-table vip-bets vip-escorts lotto-winner replica-watches
""".split()
ALLOWED_SITES = """
city-library open-science river-notes garden-blog math-forum history-museum daily-news local-news weather-report
bird-watching school-portal state-university physics-lab cooking-with-anna green-energy train-times city-council
music-archive art-gallery book-reviews film-critics health-service hospital-info sea-travel mountain-hikes bike-repair
wood-workshop linux-docs python-guide data-journal law-review old-maps village-life race-tracks soundtracks railway-tracks
adelaide-gardens essex-county sussex-walks farm-museum farmers-market banner-makers windmills winter-sports betty-bakes alphabet
gadget-reviews rowing-club tennis-club royal-theatre linkoping-info sunday-school the-other-side another-view weather-and-tide northern-star earth-atlas
mother-tongue stone-bridge thunder-bay heather-fields berlin-zeitung wein-und-stein schach-verein musique-ancienne la-cuisine
el-mercado nueva-escuela rathaus-info kirchen-chor chateau-visites enfants-lecture jardin-botanico
""".split()
#: Paths that any kind of site has, and paths of what is sold or shown on blocked ones.
USUAL_PATHS = """
/ /index.html /en/1.html /de/seite/3 /fr/article/12 /es/noticias /about /contact /news/2024/05/city-budget /blog/spring-garden
/docs/install.html /wiki/River /products/42 /search /images/map.png /archive/1998/ /en/reports/annual /courses/history-101
/recipes/apple-cake /events/summer-concert /users/anna /tracks/12 /de/wetter /a/b/c
""".split()
BLOCKED_PATHS = """
/casino /casino/bonus.html /online-casino/slots /free-spins /free-spins.html /poker/free-chips /bets/today /betting/odds /roulette/play
/jackpot/win /cheap-viagra /pills/buy-now.html /buy-cheap-pills /xxx/videos /porn/1.html /adult/cams /sex-chat/live /payday-loans/apply
/replica-watches /win-free-money /ads/click /track/click.gif
""".split()


#: How often an ordinary URL of the table counts.
USUAL_WEIGHT = 10.0
#: Penalty on large weights, and the chance from which a URL is blocked.
REGULARISATION, THRESHOLD = 0.01, 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit("")))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, else null.  A rule holds for its host and all hosts below it."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        own_host, slash, own_path = text.partition("/")
        fits = (((host == own_host) | F.endswith(host, F.lit(f".{own_host}"))) & F.startswith(path, F.lit(slash + own_path)))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def with_grams(urls: DataFrame, sizes: Sequence[int] = (3, 4, 5)) -> DataFrame:
    """Add ``grams``: character n-grams of ``host`` and ``path``, which are marked apart and closed at both ends."""
    def of(name: str, size: int) -> Column:
        closed = F.concat(F.lit("^"), F.lower(name), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(closed) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(f"{name}:"), F.substring(closed, i, F.lit(size))))

    return urls.withColumn("grams", reduce(F.concat, (of(n, s) for n in ("host", "path") for s in sizes)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``(host, path, label, weight)`` of the small labelled table; 1: block, as the site or the path is of a blocked kind.

    Ordinary URLs weigh more, as most are, so that a URL like none of these is allowed.
    """
    def both(blocked: Sequence[str], allowed: Sequence[str]) -> Column:
        return F.array(*(F.struct(F.lit(name).alias("name"), F.lit(bad).alias("bad"))
                         for names, bad in ((blocked, True), (allowed, False)) for name in names))

    def some(values: Sequence[str], seed: int) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.pmod(F.xxhash64("site.name", "page.name", F.lit(seed)), len(values)).cast("int"))

    return (spark.range(1).select(F.explode(both(BLOCKED_SITES, ALLOWED_SITES)).alias("site"))
            .select("site", F.explode(both(BLOCKED_PATHS, USUAL_PATHS)).alias("page"))
            .where(~(F.col("site.bad") & F.col("page.bad")))
            .select(F.concat(some(("www.", "m.", "blog.", "shop.", ""), 1), "site.name", F.lit(".example."),
                             some(("com", "org", "net"), 2)).alias("host"),
                    F.col("page.name").alias("path"), (F.col("site.bad") | F.col("page.bad")).cast("double").alias("label"))
            .withColumn("weight", F.when(F.col("label") == 0, USUAL_WEIGHT).otherwise(1.0)))


def train_url_model(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Logistic regression on hashed character n-grams of ``labelled(host, path, label, weight)``; ``weight`` may be absent."""
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    weighed = labelled if "weight" in labelled.columns else labelled.withColumn("weight", F.lit(1.0))
    regression = LogisticRegression(weightCol="weight", regParam=REGULARISATION, maxIter=100, threshold=THRESHOLD)
    return Pipeline(stages=[hashed, regression]).fit(with_grams(weighed))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages(page_id, url)``.

    The longest rule that fits decides; ``rule`` is null where none does, and the model, trained on ``labelled`` or the
    small table above, decides.  URLs without a host are allowed.  Repeated rows are judged
    alike; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, says = fitting_rule(F.col("host"), F.col("path"), rules)
    model = train_url_model(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    guess = F.when((F.col("prediction") == 1) & (F.col("host") != ""), "block").otherwise("allow")
    return (model.transform(with_grams(parts))
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(says, guess).alias("verdict")))
