"""URL filter: host and path rules, and character models for the URLs that no rule decides.

The rules also sort URLs for training.  For accepted and for rejected URLs alike, the
chance of a character is estimated from the three characters before it, smoothed
towards the estimate from two, one and none.  A URL's score is the mean difference of
the log chances under both models; where the scores of both kinds are equally far from
their means, counted in standard deviations, lies the limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorflow.session import read_table

from .tasks import stored

#: Verdict, host and path.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: Characters that the models tell apart besides letters: path marks, 0 for all digits, * for the rest and ^ for the start.
OTHERS = "/.-_0*^"
SYMBOLS = 26 + len(OTHERS)
#: Length of the longest string of characters counted; a table of strings has at most SYMBOLS ** LONGEST rows.
LONGEST = 4
#: Weight of the shorter context, in characters seen.
PRIOR = 4.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null URL or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://((?s:.*))$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1])))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in longest_first]
    return (F.coalesce(*(F.when(f, h + p) for f, (_, h, p) in zip(fits, longest_first))),
            F.coalesce(*(F.when(f, v) for f, (v, _, _) in zip(fits, longest_first))))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page.

    The verdict is that of the longest fitting rule, else the models'.  A URL
    without host and path scores 0.  If the rules leave one kind without URLs,
    there are no scores, and what no rule decides is allowed.  Repeated rows and
    null ids keep their rows.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    marks = F.regexp_replace(F.translate(F.concat("host", "path"), UPPER, LOWER), r"[1-9]", "0")
    judged = split.select("*", rule.alias("rule"), verdict.alias("ruled"),
                          F.regexp_replace(marks, r"[^a-z0/._-]", "*").alias("letters"))
    texts = stored(judged.groupBy("letters").agg(F.count_if(F.col("ruled") == "allow").alias("allow"),
                                                 F.count_if(F.col("ruled") == "block").alias("block")), "url-texts")
    scores = stored(score(texts), "url-scores")
    stats = scores.agg(*(f(F.when(F.col(v) > 0, F.col("score"))).alias(f"{v}_{n}") for v in ("allow", "block")
                         for n, f in (("mean", F.avg), ("spread", F.stddev_pop)))).first()
    joined = judged.join(scores.select("letters", "score"), "letters", "left")
    if stats.allow_mean is None or stats.block_mean is None:
        return joined.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit("allow")).alias("verdict"),
                             F.lit(None).cast("double").alias("score"))
    spread = stats.allow_spread + stats.block_spread
    share = stats.block_spread / spread if spread else 0.5
    limit = stats.block_mean + share * (stats.allow_mean - stats.block_mean)
    own = F.when(F.coalesce("score", F.lit(0.0)) >= limit, "allow").otherwise("block")
    return joined.select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "score")


def _strings(texts: DataFrame) -> DataFrame:
    """One row for each character, with the three before it."""
    padded = F.concat(F.lit("^" * (LONGEST - 1)), "letters")
    return texts.where("letters <> ''").select("*", F.explode(F.sequence(F.lit(1), F.length("letters"))).alias("at")).select(
        *texts.columns, padded.substr(F.col("at"), F.lit(LONGEST)).alias("string"))


def score(texts: DataFrame) -> DataFrame:
    """Add each text's mean log ratio under models of the ``allow`` and ``block`` copies of all texts."""
    counts = _strings(texts).groupBy("string").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).where(
        "allow + block > 0")
    totals = counts.agg(F.sum("allow"), F.sum("block")).first()
    part = lambda first, n: F.substring("string", first, n)

    def chance(kind: str, total: int, length: int) -> Column:
        """Of the last character after the ``length - 1`` before it."""
        seen = lambda first, n: F.sum(kind).over(Window.partitionBy(part(first, n)))
        shorter = F.lit(1 / SYMBOLS) if length == 1 else F.col(f"{kind}{length - 1}")
        before = F.lit(total or 0) if length == 1 else seen(LONGEST - length + 1, length - 1)
        return (seen(LONGEST - length + 1, length) + PRIOR * shorter) / (before + PRIOR)

    table = counts
    for length in range(1, LONGEST + 1):
        table = table.withColumns({f"{k}{length}": chance(k, t, length) for k, t in zip(("allow", "block"), totals)})
    ratio = lambda n: F.log(F.col(f"allow{n}") / F.col(f"block{n}"))
    table = stored(table.select("string", *(ratio(n).alias(f"ratio{n}") for n in range(1, LONGEST + 1))), "url-model")
    found = _strings(texts)
    for n in range(LONGEST, 0, -1):
        # The tables have a bounded number of rows, so each task can hold them.
        known = table.groupBy(F.substring("string", LONGEST - n + 1, n).alias(f"last{n}")).agg(F.first(f"ratio{n}").alias(f"ratio{n}"))
        found = found.withColumn(f"last{n}", F.substring("string", LONGEST - n + 1, n)).join(F.broadcast(known), f"last{n}", "left")
    best = reduce(F.coalesce, [F.col(f"ratio{n}") for n in range(LONGEST, 0, -1)])
    return found.groupBy("letters", "allow", "block").agg(F.avg(F.coalesce(best, F.lit(0.0))).alias("score"))


def filter_urls_query(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page."""
    return filter_urls(read_table(spark, folder, "pages"))
