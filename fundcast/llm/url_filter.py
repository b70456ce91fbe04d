"""Web addresses allowed or blocked by rules and, where no rule fits, by a classifier.

A rule names a host and the beginning of a path; the longest one that fits
decides.  Every other address is judged by logistic regression on hashed
character n-grams of its host and path, fitted to a small table of labelled
addresses.  All of it is column expressions: rows never meet, so one host may
hold any share of them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
HOST_GRAMS, PATH_GRAMS = (3, 4, 5), (4, 5)
PENALTY = 0.01

# Made-up sites of the kinds that a crawl should keep out: gambling, pills, adult
# pages, trackers, quick loans, pirated files, fake goods, link farms.
BLOCKED = """
casino-royal.example/play best-casino.example/slots onlinecasino.example/bonus casinospins.example/spin poker-king.example/tables
freepoker.example/join slots-jackpot.example/spin megaslots.example/bonus betting-tips.example/odds sport-bets.example/live
bets24.example/odds winbig-bets.example/bonus free-spins.example/claim win-cash.example/claim lottery-win.example/claim
cheap-viagra.example/buy pills-online.example/order discount-pills.example/buy diet-pills.example/order cheap-meds.example/buy
no-prescription-pharmacy.example/order buy-cialis.example/order cheap-tramadol.example/buy weight-loss-miracle.example/order
xxx-videos.example/watch free-porn.example/watch sexcams.example/live adult-dating.example/join adult-videos.example/watch
adultchat.example/join hot-singles.example/chat nude-pics.example/gallery ads-clickserver.example/redirect track-ads.example/pixel
adserver.example/banner click-tracker.example/redirect ad-track.example/pixel popads.example/banner pixel-tracking.example/pixel
affiliate-clicks.example/redirect popunder-ads.example/banner payday-loans.example/apply fast-loans.example/apply
cheap-credit.example/apply instant-cash-loans.example/apply crypto-doubler.example/invest forex-profit.example/signals
warez-downloads.example/crack torrent-free.example/download keygen-crack.example/serial free-movies-download.example/download
cracked-games.example/crack serials-free.example/serial replica-watches.example/buy fake-rolex.example/buy cheap-handbags.example/sale
free-iphone.example/winner claim-prize.example/winner free-giftcards.example/claim cheap-followers.example/buy
seo-backlinks.example/buy get-rich-quick.example/invest link-farm.example/links spam-links.example/links spamblogs.example/links
""".split()

# Made-up sites of the ordinary kind.
ALLOWED = """
cityherald.example/news northpost.example/politics dailyletter.example/news weatherbureau.example/forecast oldtownlibrary.example/catalogue
museum.example/exhibits university.example/courses physics.example/papers school.example/lessons gardener.example/roses
recipes.example/soup kitchen.example/bread woodworker.example/benches travelnotes.example/alps railway.example/timetable
encyclopedia.example/history dictionary.example/word translation.example/phrases hospital.example/wards health-ministry.example/advice
clinic.example/hours parliament.example/bills council.example/minutes courts.example/rulings compiler.example/reference
photography.example/forum opensource.example/project astronomy.example/moon birdwatching.example/herons geology.example/rocks
orchestra.example/concerts theatre.example/season poetry.example/sonnets chess-club.example/games football-club.example/fixtures
marathon.example/results bookshop.example/authors publisher.example/titles magazine.example/essay thinker.example/notes
stories.example/winter letters.example/archive otherworld.example/maps weathered.example/barns thistle.example/garden
northern-lights.example/guide motherhood.example/advice mathematics.example/theorems lighthouse.example/history
something-else.example/notes earth-science.example/rivers foundation.example/grants station.example/departures nation.example/history
education.example/lessons conservation.example/forests restoration.example/paintings shelter.example/animals gathering.example/events
writing.example/letters reading.example/novels hiking.example/trails sailing.example/harbours weaving.example/looms
village-hall.example/events town-archive.example/maps old-bridges.example/rivers green-valley.example/farms river-trust.example/reports
stone-age.example/tools winter-sports.example/results music-school.example/lessons language-lab.example/grammar
""".split()

# Every labelled site is also met under these names and sections, so that they weigh nothing.
BEGINNINGS = ("", "www.", "m.", "blog.")
SECTIONS = ("en", "de", "es", "fr")


def in_ascii_lower(value: Column) -> Column:
    """A to Z in lower case; every other letter stays."""
    return F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    return in_ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else null.

    A rule such as ``example.org/en/`` fits its host and all subdomains where
    the path starts with the rule's.  Meant for a list that a person keeps.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        at_host = (host == name) | host.endswith("." + name)
        fitting.append(F.when(at_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _grams(text: Column, sizes: tuple[int, ...], mark: str) -> list[Column]:
    """All character n-grams; ``mark`` keeps those of host and path apart."""
    return [F.transform(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1), lambda g: F.concat(F.lit(mark), g)) for n in sizes]


def _with_grams(rows: DataFrame) -> DataFrame:
    """Host and path with ends marked, so that a gram knows whether a label begins or ends there."""
    host, path = F.concat(F.lit("."), "host", F.lit(".")), F.col("path")
    return rows.withColumn("grams", F.concat(*_grams(host, HOST_GRAMS, "h"), *_grams(path, PATH_GRAMS, "p")))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table of labelled addresses: ``url`` and ``blocked`` (1 or 0)."""
    sites = [F.struct(F.lit(site).alias("site"), F.lit(label).alias("blocked")) for label, own in ((1, BLOCKED), (0, ALLOWED)) for site in own]
    rows = spark.range(0, 1, 1, 1).select(F.inline(F.array(*sites)))
    host, path = F.substring_index("site", "/", 1), F.substring_index("site", "/", -1)
    under = F.array(*[F.struct(F.lit(b).alias("beginning"), F.lit(s).alias("section")) for b, s in zip(BEGINNINGS, SECTIONS)])
    rows = rows.select("blocked", host.alias("host"), path.alias("path"), F.inline(under))
    return rows.select(F.concat(F.lit("http://"), "beginning", "host", F.lit("/"), "section", F.lit("/"), "path").alias("url"), "blocked")


def fit(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> PipelineModel:
    """Logistic regression of ``blocked`` (1 or 0); rows without a label are left out.

    The solver passes over ``labelled`` many times, so it should be a table
    of labels that people gave, not a crawl.
    """
    address = F.col(f"`{url}`").cast("string")
    rows = labelled.select(
        host_of(address).alias("host"), path_of(address).alias("path"), F.col(f"`{blocked}`").cast("double").alias("label")
    ).where("label is not null")
    steps = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
        LogisticRegression(regParam=PENALTY, standardization=False),
    ]
    return Pipeline(stages=steps).fit(_with_grams(rows))


def judge(pages: DataFrame, model: PipelineModel, rules: dict[str, str] | None = None, url: str = "url",
          keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``, default all), ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``rules`` maps a host and path to ``allow`` or ``block``.  ``score`` is the
    model's chance that the address is one to block; it decides, from one half
    on, where ``rule`` is null.  A null address, or one without ``://``, has an
    empty host and path and is judged like any other.  Repeated rows are
    answered each for itself; an empty table gives no rows.
    """
    rules = rules or {}
    address = F.col(f"`{url}`").cast("string")
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or pages.columns]).alias("row"),
        host_of(address).alias("host"), path_of(address).alias("path"),
    )
    scored = model.transform(_with_grams(rows)).withColumn("score", vector_to_array("probability")[1])
    scored = scored.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = [F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()]
    by_model = F.when(F.col("score") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select("row", "host", "path", "rule", "score", F.coalesce(*by_rule, by_model).alias("verdict"))
