"""Judging URLs by host and path rules, and by a character language model where no rule fits.

Two smoothed Markov models, one of accepted and one of rejected URLs, predict
each character from up to three before it; longer contexts fall back on
shorter ones where they are rare.  A URL is scored by the difference of its
log-likelihoods per character, calibrated on URLs kept out of the models.
Everything is Spark expressions; the models together are one array of 32^4
numbers, whatever the number of URLs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.session import checkpoint_root

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# 31 symbols; digits count as 0, other punctuation as ?, all else as no symbol.
SYMBOLS = SMALL + "0/.-?"
LONGEST = 4  # a character and the three before it
STRENGTH = 2.0  # how many observations the shorter context is worth
FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """``place`` is a host with a path beginning, like ``example.org/en/``."""
    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, _, own_path = self.place.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + own_path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def first_rule(rules: list[UrlRule], host: Column, path: Column, value) -> Column:
    """``value`` of the longest rule that fits, null if none does."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.place), rule.place))
    return F.coalesce(*(F.when(rule.fits(host, path), F.lit(value(rule))) for rule in ordered), F.lit(None).cast("string"))


def _plain(place: Column) -> Column:
    """A URL in the models' symbols, after three blanks."""
    lowered = F.translate(F.translate(place, CAPITALS, SMALL), "123456789_=&#%:+~,;@!", "0" * 9 + "?" * 12)
    return F.concat(F.lit(" " * (LONGEST - 1)), lowered)


def _code(gram: Column) -> Column:
    """Number of a string of ``LONGEST`` characters in base 32."""
    codes = [F.instr(F.lit(SYMBOLS), F.substring(gram, i + 1, 1)) for i in range(LONGEST)]
    return reduce(lambda total, code: total * 32 + code, codes)


def _log_odds(examples: DataFrame) -> DataFrame:
    """One row: ``odds``, for every 4-gram the log-ratio of its last character's probabilities."""
    plain = _plain(F.col("place"))
    grams = examples.select("accepted", F.explode(F.transform(
        F.sequence(F.lit(1), F.length(plain) - LONGEST + 1), lambda i: F.substring(plain, i, LONGEST))).alias("gram"))
    counts = (grams.groupBy("gram").agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
              .groupBy(_code(F.col("gram")).alias("code")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")))
    spark = examples.sparkSession
    shorter = None
    for length in range(1, LONGEST + 1):
        size = 32 ** length
        own = counts.groupBy((F.col("code") % size).alias("code")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        table = (spark.range(size).withColumnRenamed("id", "code").join(own, "code", "left").na.fill(0, ["yes", "no"])
                 .withColumn("context", F.floor(F.col("code") / 32)))
        seen = table.groupBy("context").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        table = table.join(seen, "context")
        if shorter is None:
            table = table.withColumn("p_yes", F.lit(1 / 32)).withColumn("p_no", F.lit(1 / 32))
        else:
            table = table.withColumn("tail", F.col("code") % (size // 32)).join(shorter, "tail")
        smoothed = lambda label: (F.col(label) + STRENGTH * F.col(f"p_{label}")) / (F.col(f"all_{label}") + STRENGTH)
        shorter = table.select(F.col("code").alias("tail"), smoothed("yes").alias("p_yes"), smoothed("no").alias("p_no"))
    odds = F.struct("tail", F.log(F.col("p_yes") / F.col("p_no")).cast("float").alias("odds"))
    return shorter.agg(F.array_sort(F.collect_list(odds)).alias("cells")).select(F.col("cells.odds").alias("odds"))


def _mean_odds(place: Column, odds: Column) -> Column:
    """Log-likelihood difference of a URL per character; 0 for an empty one."""
    plain = _plain(place)
    total = F.aggregate(F.sequence(F.lit(1), F.length(plain) - LONGEST + 1), F.lit(0.0),
                        lambda total, i: total + F.get(odds, _code(F.substring(plain, i, LONGEST))))
    return F.when(F.length(place) > 0, total / F.length(place)).otherwise(F.lit(0.0))


def with_url_scores(urls: DataFrame, accepted: Column, place: Column) -> DataFrame:
    """``urls`` with ``url_score``: the calibrated probability that ``place`` is to be accepted.

    Rows with a true or false ``accepted`` are the examples; a fifth of them,
    told by a hash, calibrates the models of the others.  Without examples of
    either kind every score is 0.5.
    """
    checkpoint_root(urls.sparkSession)
    examples = urls.select(accepted.alias("accepted"), place.alias("place")).filter("accepted is not null and place != ''")
    fold = F.pmod(F.xxhash64("place"), F.lit(FOLDS))
    odds = _log_odds(examples.filter(fold > 0)).checkpoint()
    apart = (examples.filter(fold == 0).withColumn("odds", odds.scalar())
             .select("accepted", _mean_odds(F.col("place"), F.col("odds")).alias("x")))
    stats = {r["accepted"]: r for r in apart.groupBy("accepted").agg(
        F.count("*").alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("var")).collect()}
    if len(stats) < 2:
        return urls.withColumn("url_score", F.lit(0.5))
    yes, no = stats[True], stats[False]
    # Two normal distributions of equal spread: the log-odds are linear in x.
    spread = (yes["n"] * yes["var"] + no["n"] * no["var"]) / (yes["n"] + no["n"]) + 1e-6
    slope, middle = (yes["mean"] - no["mean"]) / spread, (yes["mean"] + no["mean"]) / 2
    scored = urls.withColumn("url_odds", odds.scalar())
    mean = _mean_odds(place, F.col("url_odds"))
    return scored.withColumn("url_score", 1 / (1 + F.exp(-slope * (mean - middle)))).drop("url_odds")
