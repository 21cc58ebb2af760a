"""Allow and block URLs by rules and patterns, looked up by their rarest word.

Each rule needs certain words (runs of letters and digits) to be in the URL.  Rules are filed
under the one of their words that the fewest URLs hold, so a URL's words fetch few rules and only
those are tested.  A pattern's words may stand inside longer ones, so it is filed under
three letters in a row of each word, again those that the fewest URLs hold.  Everything is a join on
these tokens: small rule sets are broadcast by Spark's own size check, large ones are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = "array_distinct(filter(split(lower({}), '[^0-9a-z]+'), w -> w <> ''))"


def _beside(some: str, others: str) -> str:
    """Two words side by side in either order."""
    return rf"(?<![a-z])(?:(?:{some})[-_.]?(?:{others})|(?:{others})[-_.]?(?:{some}))(?![a-z])"


OFFER = "cheap|buy|discount|order|online|free|best|play|win|bonus"
#: Patterns that mark junk, as regular expressions over the host followed by the path, both in lower case, and the words
#: of which each needs at least one, also inside a longer word; without words it is tested on every URL.  Those that begin with
#: `^[^/]*` look at the host only, as a clean site may well have a page about their subject.
PATTERNS = [
    # gambling
    (r"^[^/]*(?:casino|poker|jackpot|roulette|blackjack|sportsbook|gambling|(?<![a-z])(?:slots|bets?|betting|bingo)(?![a-z]))", "casino poker jackpot roulette blackjack sportsbook gambling slots bet bingo".split()),
    (_beside(OFFER, "casinos?|poker|slots|bets?|betting|jackpots?|roulette"), "casino poker slots bet jackpot roulette".split()),
    # adult
    (r"^[^/]*(?:porn|xxx|(?<![a-z])(?:adult(?!-(?:education|learning|literacy|care|health|services))|nsfw|escorts?|sexcams?)(?![a-z]))", "porn xxx adult nsfw escort sexcam".split()),
    (r"/(?:.*[^a-z])?(?:porno?|xxx)(?![a-z])", "porn xxx".split()),
    # advertising and tracking
    (r"(?<![a-z])(?:ads|ad-?servers?|ad-?clicks?|doubleclick|popunders?)(?![a-z])", "ads server click popunder".split()),
    (_beside("ads?|clicks?|pixels?|visitors?", "track|trackers?|tracking"), "track".split()),
    # pharmacy
    (r"^[^/]*(?:viagra|(?<![a-z])(?:pills|meds|cialis)(?![a-z]))", "viagra pills meds cialis".split()),
    (_beside(OFFER, "pills|meds|viagra|cialis|pharmacy|drugs"), "pills meds viagra cialis pharmacy drugs".split()),
    # spam
    (r"^[^/]*(?<![a-z])spam(?:mers?)?(?![a-z])", "spam".split()),
    (_beside("links?|seo|spam", "farms?"), "farm".split()),
]


def _letter_runs(word: str) -> list[str]:
    """All three letters in a row of a pattern's word."""
    if not re.fullmatch("[a-z]{3,}", word):
        raise ValueError(f"a pattern's word needs three or more letters a to z: {word!r}")
    return sorted({word[i : i + 3] for i in range(len(word) - 2)})


def split_url(url: str = "url") -> dict:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without `://`."""
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return {"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))}


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[tuple[str, str]], patterns: list[tuple[str, list[str]]] = PATTERNS) -> DataFrame:
    """Give every URL a verdict, allow or block: page_id, host, path, rule, pattern, verdict.

    A rule (verdict, host followed by a path) fits its host, all subdomains and all paths that
    start with its own; the longest that fits decides.  Without one, a URL is blocked if its host
    and path match a pattern, else allowed.  Null and malformed URLs have an empty host and path and are
    allowed.  Repeated pages are judged each for itself; other columns are ignored.
    """
    urls = pages.select("page_id", "url").withColumns(split_url()).drop("url")
    runs = sorted({run for _, words in patterns for word in words for run in _letter_runs(word)})
    whole = F.lower(F.concat("host", "path"))
    # Looking ahead, the expression finds overlapping runs too.
    inside = F.array_intersect(F.regexp_extract_all(whole, F.lit("(?=([a-z]{3}))"), F.lit(1)), F.array(*map(F.lit, runs)).cast("array<string>"))
    urls = urls.withColumns({"row": F.monotonically_increasing_id(), "words": F.array_union(F.expr(WORDS.format("concat(host, ' ', path)")), inside)})

    listed = [(i, verdict, rule, rule.partition("/")[0].lower(), "/" + rule.partition("/")[2], None) for i, (verdict, rule) in enumerate(rules)]
    listed += [(len(rules) + i, "block", None, None, None, pattern) for i, (pattern, words) in enumerate(patterns) if words]
    kinds = "id int, rule_verdict string, rule string, rule_host string, rule_path string, pattern string"
    every = spark.createDataFrame(listed, kinds)
    # A rule needs all words of its host, so one will do; its path may end inside a word.  A pattern is filed under each of its words.
    words = every.where("pattern is null").select("id", F.lit("").alias("need"), F.explode(F.expr(WORDS.format("rule_host"))).alias("word"))
    needs = [(len(rules) + i, word, run) for i, (_, needed) in enumerate(patterns) for word in needed for run in _letter_runs(word)]
    words = words.union(spark.createDataFrame(needs, "id int, need string, word string"))
    asked = words.select("word").distinct()
    seen = urls.select(F.explode("words").alias("word")).join(F.broadcast(asked) if len(listed) + len(needs) < 10_000 else asked, "word")
    seen = words.join(seen.groupBy("word").count(), "word", "left").fillna(0, "count")
    rarest = seen.groupBy("id", "need").agg(F.min_by("word", F.struct("count", "word")).alias("word"))
    filed = every.join(rarest.select("id", "word").distinct(), "id").drop("id")

    fits = (
        "case when pattern is null then (host = rule_host or endswith(host, concat('.', rule_host))) and startswith(path, rule_path)"
        " else lower(concat(host, path)) rlike pattern end"
    )
    candidates = urls.withColumn("word", F.explode_outer("words")).drop("words").join(filed, "word", "left")
    best = F.max(F.when(F.expr(fits), F.struct(F.coalesce(F.length("rule"), F.lit(0)).alias("size"), "rule", "pattern", "rule_verdict"))).alias("best")
    judged = candidates.groupBy("row").agg(*(F.first(c).alias(c) for c in ("page_id", "host", "path")), best)
    anywhere = F.coalesce(F.lit(None).cast("string"), *(F.when(whole.rlike(pattern), F.lit(pattern)) for pattern, words in patterns if not words))
    pattern = F.when(F.col("best.rule").isNull(), F.coalesce("best.pattern", anywhere)).alias("pattern")
    judged = judged.select("page_id", "host", "path", "best.rule", pattern, "best.rule_verdict")
    verdict = F.coalesce("rule_verdict", F.when(F.col("pattern").isNotNull(), "block"), F.lit("allow")).alias("verdict")
    return judged.select("page_id", "host", "path", "rule", "pattern", verdict)
