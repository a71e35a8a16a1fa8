"""URL filtering: rules by host and path, and a classifier for the URLs that no rule names.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained on a small table of labelled URLs. Judging a URL is one SQL
expression over a constant array of weights, so it runs inside Spark's own
operators and reads no column but the URL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Both lists mix made-up sites with well-known ones.
#: URLs of sites to block: gambling, pills, adult content, link and spam farms, ad trackers, pirated files, fake prizes.
BLOCKED_URLS = """
www.casino-royal.example/slots best-casino.example/bonus online-casino.example/win casino24.example/jackpot
win-big-casino.example/en/12 lucky-slots.example/spin free-spins.example/en/3 poker-win.example/join
www.sport-bets.example/odds bets-now.example/live free-betting.example/en/8 betting-tips.example/football
m.live-bets.example/today cheap-meds.example/buy pills-online.example/order www.buy-pills.example/en/44
cheap-viagra.example/shop diet-pills.example/offer cheap-cialis.example/en/5 m.cheap-pharma.example/pills
adult-videos.example/watch www.adult-chat.example/en/9 xxx-tube.example/hot adult-dating.example/join
sexcams.example/live porn-x.example/free m.adult-cams.example/x link-farm.example/links spam-links.example/seo
seo-farm.example/backlinks www.content-farm.example/en/7 spam-blog.example/post buy-backlinks.example/cheap
farm-links.example/en/31 spam-mail.example/list ads-server.example/click www.ad-track.example/pixel
tracker-ads.example/en/2 click-track.example/count ads-banner.example/show popup-ads.example/go track-pixel.example/t
free-warez.example/crack torrent-crack.example/keygen free-prize.example/claim you-win.example/iphone
free-money.example/cash easy-cash.example/loan payday-loan.example/apply crypto-doubler.example/invest
www.888casino.com/slots www.casino.com/uk www.leovegas.com/casino www.mrgreen.com/live-casino www.partycasino.com www.slotomania.com
www.pokerstars.com/poker www.partypoker.com www.ggpoker.com/promotions www.williamhill.com/betting www.betfair.com/sport
www.betway.com/sports www.unibet.com/betting/odds www.betsson.com www.1xbet.com/live www.22bet.com www.sportingbet.com www.bwin.com/sports
www.xvideos.com/video1 www.xnxx.com/search www.youporn.com/watch/2 www.redtube.com/3 xhamster.com/videos www.tube8.com/porn www.porn.com
www.spankbang.com www.sex.com/pins www.livejasmin.com/girls chaturbate.com/couples-cams www.camsoda.com www.adultfriendfinder.com www.nudevista.com
ad.doubleclick.net/ddm/clk googleads.g.doubleclick.net/pagead/ads ib.adnxs.com/click ads.pubmatic.com/adserver www.popads.net
www.propellerads.com track.adform.net/c cdn.taboola.com/libtrc widgets.outbrain.com/click www.adcash.com adserver.adtech.de
thepiratebay.org/search 1337x.to/torrent/8 www.torrentz2.eu rarbg.to/torrents yts.mx/movies/torrent www.crackwatch.com/cracks keygenguru.com
canadianpharmacy.com/viagra www.rxpills.net/cialis buyviagraonline.com www.onlinepharmacy24.com/pills getfreefollowers.com
""".split()

#: URLs of ordinary sites: news, schools, shops, blogs, reference works, in several languages.
ALLOWED_URLS = """
www.daily-news.example/en/12 news.example/world/44 blog.anna.example/en/7 www.university.example/research
library.example/books/9 www.museum.example/de/3 blog.travel-notes.example/fr/21 m.weather.example/today
www.recipes.example/soup garden.example/en/88 www.history.example/es/14 docs.project.example/guide
forum.cycling.example/thread/5 www.city-council.example/meetings schools.example/en/101 m.bakery.example/menu
the-other-page.example/en/25 www.theatre.example/shows another.example/en/310 therapy.example/de/49
www.northern-lights.example/en/2 blog.thinking.example/en/214 weather-station.example/fr/748 three-rivers.example/en/59
www.mathematics.example/theorem physics.example/lectures/4 www.health-service.example/clinic hospital.example/en/6
chess.example/games www.trains.example/timetable maps.example/es/777 www.anthology.example/poems
m.photography.example/en/90 www.architecture.example/de/11 open-source.example/code blog.hendrik.example/de/511
www.the-station.example/fr/825 m.other-thoughts.example/en/742 earth.example/en/99 www.monitor.example/en/196
art.example/fr/10 blog.restoration.example/en/827 www.tradition.example/es/33 heather.example/en/672
www.election.example/results birds.example/en/48 insects.example/de/945 www.river-boats.example/en/349
blog.nation.example/es/254 www.winter-sports.example/en/17 parent-teacher.example/en/63 www.second-hand.example/shop
www.fishing.example/en/41 blog.fashion.example/en/15 british-history.example/en/77 m.dashboard.example/en/21
m.furniture.example/en/853 www.elder-care.example/fr/371 music-lessons.example/en/625 www.language.example/es/608
edition.example/en/22 www.information.example/en/81 m.the-reader.example/en/5 national-parks.example/fr/414
de.wikipedia.org/wiki/Berlin fr.wikipedia.org/wiki/Paris en.wiktionary.org/wiki/word www.wikidata.org/wiki/Q42 commons.wikimedia.org/wiki/Main_Page
www.nytimes.com/2020/01/02/world www.bbc.co.uk/news www.theguardian.com/uk www.lemonde.fr/international elpais.com/cultura www.spiegel.de/politik
www.reuters.com/business www.npr.org/sections/science www.washingtonpost.com/opinions edition.cnn.com/travel www.aljazeera.com/news www.zeit.de/kultur
github.com/apache/spark stackoverflow.com/questions/11 docs.python.org/3/library developer.mozilla.org/en-US/docs pypi.org/project/numpy
www.mit.edu/research www.stanford.edu/admission www.ox.ac.uk/students www.ethz.ch/en/studies arxiv.org/abs/1706.03762 www.nature.com/articles
www.sciencemag.org/journals pubmed.ncbi.nlm.nih.gov/123 www.who.int/health-topics www.nasa.gov/missions www.gov.uk/passports europa.eu/about
www.twitter.com/search www.facebook.com/events www.instagram.com/explore www.youtube.com/watch www.reddit.com/r/books www.pinterest.com/ideas
www.amazon.com/dp/12 www.ebay.com/itm/5 www.ikea.com/de/sofas www.etsy.com/listing www.zalando.de/schuhe www.microsoft.com/windows
www.apple.com/mac www.google.com/maps www.booking.com/hotel www.tripadvisor.com/Restaurants www.imdb.com/title www.spotify.com/playlist
www.allrecipes.com/recipe/9 www.goodreads.com/book/show www.nationalgeographic.com/animals www.medium.com/writing wordpress.com/themes
www.essex.ac.uk/courses www.middlesex.gov/parks www.alphabet.com/careers www.betterhomes.com/garden www.adobe.com/products www.toronto.ca/services
www.scrabblewordfinder.org www.analytics-course.org/lesson www.download-manuals.org/printer www.trackandfield.org/results
""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both are empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), LETTERS, LETTERS.lower()), part(2)


def _buckets(host: Column, path: Column, buckets: int) -> Column:
    """Buckets of the distinct n-grams of three to five characters; those of host and path never meet."""

    def grams(text: Column, n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.substr(text, i, F.lit(n)))

    host = F.concat(F.lit("."), F.translate(host, "-", "."), F.lit("."))
    every = F.concat(*(grams(host, n) for n in (3, 4, 5)),
                     *(F.transform(grams(path, n), lambda g: F.concat(F.lit("path "), g)) for n in (3, 4)))
    return F.array_distinct(F.transform(every, lambda g: F.pmod(F.xxhash64(g), F.lit(buckets)).cast("int")))


@dataclass
class UrlModel:
    intercept: float
    weights: list[float]

    def blocked(self, host: Column, path: Column) -> Column:
        """The probability that a URL belongs on the block list."""
        weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast("array<double>")
        total = F.aggregate(_buckets(host, path, len(self.weights)), F.lit(self.intercept),
                            lambda sum_, i: sum_ + F.get(weights, i))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The training table: url, blocked (0 or 1)."""
    return spark.createDataFrame([(f"http://{u}", float(u in BLOCKED_URLS)) for u in BLOCKED_URLS + ALLOWED_URLS],
                                 "url string, blocked double")


def fit_urls(labelled: DataFrame, buckets: int = 2048, strength: float = 0.01, care: float = 3.0) -> UrlModel:
    """Train on a small table of URLs with ``blocked`` 0 or 1.

    ``care`` is how much worse it is to block an ordinary URL than to let a bad one pass.
    """
    host, path = url_parts(F.col("url"))
    # The exchange keeps Spark from computing the n-grams again for every bucket below.
    rows = labelled.select("blocked", _buckets(host, path, buckets).alias("found")).repartition(1)
    dense = F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)), lambda i: F.array_contains("found", i).cast("double"))
    model = LogisticRegression(featuresCol="features", labelCol="blocked", weightCol="weight",
                               regParam=strength, standardization=False).fit(
        rows.select("blocked", F.when(F.col("blocked") == 0, care).otherwise(1.0).alias("weight"),
                    array_to_vector(dense).alias("features")))
    return UrlModel(float(model.intercept), [round(float(w), 6) for w in model.coefficients.toArray()])


def judged(pages: DataFrame, rules: list[tuple[str, str]], model: UrlModel) -> DataFrame:
    """``pages`` with host, path, rule, verdict and blocked_score for each ``url``; columns of these names are replaced.

    ``rules`` are pairs of a verdict and ``host/path``. A rule fits its host and all subdomains if the
    URL's path starts with the rule's; the longest that fits decides, else the model does.
    """
    host, path = url_parts(F.col("url"))
    out = pages.withColumn("host", host).withColumn("path", path)
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, _, rest = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith(f".{site}")) & F.col("path").startswith(f"/{rest}")
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    score = model.blocked(F.col("host"), F.col("path"))
    return (out.withColumn("_rule", fitting).withColumn("blocked_score", score).withColumn("rule", F.col("_rule.rule"))
            .withColumn("verdict", F.coalesce("_rule.verdict", F.when(F.col("blocked_score") >= 0.5, BLOCK).otherwise(ALLOW)))
            .drop("_rule"))
