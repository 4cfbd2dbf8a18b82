"""URL filter: allow and block rules by host and path, and a learned verdict for the rest.

The verdict is a logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.linear import bucket_counts, fit_linear, ngram_hashes, probability, unit_row
from loadwright.llm.words import mix

BITS = 13
ALLOW, BLOCK = "allow", "block"

#: Made-up URLs as a starting table of labels: hosts and paths of unwanted sites, then of ordinary ones.
UNWANTED = """
casino-royal.example/slots free-casino.example/en win-casino.example/bonus m.casino-win.example/de/1 online-poker.example/play
poker-win.example/room free-bets.example/en/77 sport-bets.example/odds bets-today.example/fr www.betting-tips.example/football
cheap-pills.example/buy pills-online.example/order www.cheap-pills.example/en/3 diet-pills.example/offer viagra-shop.example/cheap
ads-track.example/click m.ads-track.example/en/12 click-ads.example/banner track-pixel.example/ad adserver.example/track?id=1
spam-farm.example/en/5 www.spam-farm.example/links link-farm.example/seo content-farm.example/spam spam-mail.example/list
adult-x.example/video blog.adult-x.example/es/9 adult-video.example/free xxx-videos.example/en porn-tube.example/watch
sexy-chat.example/live hot-sex.example/cam escort-girls.example/city nude-pics.example/gallery free-porn.example/xxx
fast-loan.example/apply payday-loan.example/cash cheap-loans.example/now crypto-win.example/double free-money.example/claim
replica-watches.example/buy cheap-shop.example/replica warez-crack.example/download keygen-crack.example/serial torrent-free.example/movie
lottery-win.example/prize jackpot-slots.example/spin free-prize.example/win cheap-meds.example/pharmacy pharmacy-online.example/pills
"""
ORDINARY = """
library.example/en/catalogue www.museum.example/de/21 blog.garden.example/fr/roses m.weather.example/en/today news.example/2021/05/story
university.example/en/research www.school.example/es/curso blog.travel.example/en/305 science.example/articles/77 docs.example/guide/install
recipes.example/fr/soupe www.history.example/en/1066 blog.thereon.example/en/4110 m.thention.example/de/88 theatre.example/programme
maps.example/en/london www.townhall.example/fr/mairie football-club.example/results m.radio.example/es/12 health.example/en/sleep
blog.engine.example/en/942 www.ontheir.example/en/7 books.example/en/review tiontha.example/fr/33 therand.example/en/5012/
m.thereth.example/en/691 www.oning.example/es/18.html forum.example/thread/81 parliament.example/en/acts music.example/de/konzert
blog.erthat.example/de/1204 www.inthe.example/en/66 architecture.example/en/bridges m.station.example/fr/horaires wiki.example/en/Otter
thander.example/en/2310.html www.thation.example/fr/9 blog.bakery.example/en/bread court.example/en/rulings nature.example/es/aves
shop.example/en/chairs www.software.example/docs/api blog.physics.example/en/quark m.cinema.example/en/films garden-club.example/en/meet
www.the-times.example/en/3 city-guide.example/de/4 open-data.example/en/sets blog.well-read.example/fr/8 m.new-town.example/en/19
"""


def labelled_urls() -> list[tuple[str, bool]]:
    """The built-in table: (URL, whether it is unwanted)."""
    return [(f"https://{url}", unwanted) for table, unwanted in ((UNWANTED, True), (ORDINARY, False)) for url in table.split()]


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z in lower case; empty without `://` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, or null, as (rule, verdict).

    A rule such as `example.com/en/` fits that host and its subdomains where the path
    starts with the rule's own path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda x: (len(x[0]), x[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_row(host: str, path: str) -> np.ndarray:
    """Features of a URL: hashed runs of three to five characters of host and path."""
    parts = [np.frombuffer(x.encode("utf-32-le", "surrogatepass"), dtype="<u4") for x in (f"^{host}$", path)]
    return unit_row(sum(bucket_counts(mix(ngram_hashes(part, size) + np.uint64(i)), BITS) for i, part in enumerate(parts) for size in (3, 4, 5)))


def fit_url_model(labelled: Sequence[tuple[str, bool]]) -> np.ndarray:
    """Weights learned from a small table of (URL, unwanted)."""
    parts = [url.partition("://")[2].partition("/") for url, _ in labelled]
    rows = np.array([url_row(host.lower(), slash + path) for host, slash, path in parts])
    return fit_linear(rows, np.array([unwanted for _, unwanted in labelled]), "logistic", penalty=1e-4)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: Sequence[tuple[str, bool]] | None = None, max_probability: float = 0.5) -> DataFrame:
    """Judge every row of `pages` (page_id, url): page_id, host, path, rule, verdict, unwanted.

    `unwanted` is the model's probability; it decides the verdict where no rule fits.
    A null URL, or one without `://`, has an empty host and path and is allowed.
    """
    weights = fit_url_model(labelled or labelled_urls())

    @F.pandas_udf("double")
    def unwanted(hosts, paths):
        import pandas as pd

        return pd.Series([float(probability(url_row(h, p) @ weights)) if h or p else 0.0 for h, p in zip(hosts, paths, strict=True)], dtype=float)

    url = F.col("url").cast("string")
    judged = (
        pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("unwanted", unwanted("host", "path"))
    )
    learned = F.when(F.col("unwanted") > max_probability, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"), "unwanted")
