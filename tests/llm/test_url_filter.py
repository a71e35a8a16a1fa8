"""The URL classifier on well-known sites that its training table does not name."""

from urllib.parse import urlsplit

from bazaar.llm.url_filter import ALLOWED_URLS, BLOCKED_URLS, fit_urls, judged, labelled_urls

BAD = """www.bet365.com www.pornhub.com/view www.ladbrokes.com/betting www.casumo.com/casino www.888poker.com www.slotsheaven.com/slots
www.betvictor.com/sports www.youjizz.com/porn www.pornhd.com www.sexvid.xxx/hot www.freeones.com/porn www.torrentdownloads.pro/torrent
www.adsterra.com/ads ads.yahoo.com/click www.royalvegascasino.com www.cheapviagra.net www.pokernews-bonus.com/poker www.vegasslotsonline.com
www.livesexcams.net betonline.ag/sportsbook""".split()
GOOD = """en.wikipedia.org/wiki/Spain www.linkedin.com/jobs www.lefigaro.fr/economie www.sueddeutsche.de/wissen www.harvard.edu/about
www.cambridge.org/core www.economist.com/europe www.nhs.uk/conditions www.sussex.ac.uk/study www.weather.com/today www.mozilla.org/firefox
www.gutenberg.org/ebooks www.archive.org/details www.britannica.com/topic www.loc.gov/collections www.coursera.org/learn
www.elmundo.es/deportes www.independent.co.uk/news www.un.org/en www.dw.com/de www.bahn.de/angebot www.nature.org/en-us
www.walmart.com/grocery www.target.com/toys www.airbnb.com/rooms www.netflix.com/browse www.dropbox.com/features
www.craigslist.org/about www.oxfam.org/donate www.unicef.org/children""".split()


def test_sites_it_has_not_seen(spark):
    site = lambda url: urlsplit(f"//{url}").hostname.removeprefix("www.")
    assert not {site(u) for u in BAD + GOOD} & {site(u) for u in BLOCKED_URLS + ALLOWED_URLS}
    pages = spark.createDataFrame([(f"https://{u}", u in BAD) for u in BAD + GOOD], "url string, bad boolean")
    found = judged(pages, [], fit_urls(labelled_urls(spark))).collect()
    blocked = [r for r in found if r.verdict == "block"]
    right = sum(r.bad for r in blocked)
    missed, wrong = [r.url for r in found if r.bad and r.verdict == "allow"], [r.url for r in blocked if not r.bad]
    assert right >= 0.7 * len(BAD), missed
    assert right >= 0.9 * len(blocked), wrong


def test_odd_urls_and_no_pages(spark):
    model = fit_urls(labelled_urls(spark))
    pages = spark.createDataFrame([(None,), ("",), ("no scheme",), ("http://",), ("https://EXAMPLE.org/" + "a/" * 50_000,)], "url string")
    got = judged(pages, [("block", "example.org/a/")], model).collect()
    assert [(r.host, r.rule) for r in got] == [("", None)] * 4 + [("example.org", "example.org/a/")]
    assert {r.verdict for r in got[:4]} <= {"allow", "block"} and all(0 <= r.blocked_score <= 1 for r in got)
    assert judged(pages.limit(0), [], model).count() == 0
