"""Airport popularity from market data: passenger totals, a dense popularity
rank and fit statistics that say whether popularity is Zipf or log-normal.

Totals are one ``groupBy`` with partial aggregation. The rank and the Zipf
positions need a global order; they are computed with ``global_positions``,
which never gathers the table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.functions.flights import endpoints
from airpulse.operators.ranking import dense_rank_from_zero, global_positions

# Characters that separate tokens of a dumped (passengers, origin, dest) tuple.
TUPLE_SEPARATORS = " \t,;.?!-:@[](){}_*/$"
_TOKEN = "[^" + "".join("\\" + c if c in "[]\\-^" else c for c in TUPLE_SEPARATORS) + "]+"


def market_tokens(line_col: str = "line") -> F.Column:
    return F.regexp_extract_all(F.col(line_col), F.lit(_TOKEN), 0)


def parse_market_tuples(lines: DataFrame) -> DataFrame:
    """Split each dumped tuple into tokens and type it; adds ``passengers``,
    ``origin``, ``dest`` (upper-cased) and ``reject_reason`` (null when accepted).

    A line is accepted when it has three tokens or more and the first is
    ASCII digits that fit a 64-bit integer; further tokens are ignored."""
    tokens = market_tokens()
    first = F.get(F.col("_tokens"), 0)
    count = first.try_cast("long")
    parsed = lines.withColumn("_tokens", F.coalesce(tokens, F.array()))
    return parsed.select(
        *[c for c in lines.columns],
        F.when(F.size("_tokens") >= 3, F.when(first.rlike(r"^[0-9]+\z"), count))
         .alias("passengers"),
        F.upper(F.get(F.col("_tokens"), 1)).alias("origin"),
        F.upper(F.get(F.col("_tokens"), 2)).alias("dest"),
        F.when(F.size("_tokens") < 3, F.lit("fewer than three tokens"))
         .when(~first.rlike(r"^[0-9]+\z"), F.lit("count is not a number"))
         .when(count.isNull(), F.lit("count does not fit 64 bits"))
         .alias("reject_reason"))


def airport_passengers(market: DataFrame) -> DataFrame:
    """Passengers credited to both endpoints of every market row with a count;
    zero totals are kept. Totals are 64-bit."""
    rows = market.filter(F.col("passengers").isNotNull())
    return (endpoints(rows, F.col("passengers").cast("long"))
            .groupBy("airport").agg(F.sum("weight").alias("passengers")))


def popularity_rank(totals: DataFrame, value: str = "passengers") -> DataFrame:
    """Zero-based ascending dense rank of ``value``, least popular first."""
    return dense_rank_from_zero(totals, value, "rank")


def popularity_fit(totals: DataFrame, value: str = "passengers") -> DataFrame:
    """One row of fit statistics over the positive totals.

    Position p is 1-based by total descending, then airport. With x = ln(p)
    and y = ln(total): the least-squares line of y on x (a Zipf law gives a
    slope near -1), its r squared, and the mean, population standard
    deviation and population skewness of y (log-normal gives skewness near 0).
    Statistics that are undefined (fewer than two totals, or all equal) are null."""
    positive = totals.filter(F.col(value) > 0).select("airport", value)
    ranked = global_positions(positive, [F.desc(value), F.asc("airport")], "p")
    xy = ranked.select(F.ln("p").alias("x"), F.ln(F.col(value).cast("double")).alias("y"))
    stats = xy.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.corr("x", "y").alias("r"),
        F.avg("y").alias("log_mean"),
        F.stddev_pop("y").alias("log_stddev"),
        F.skewness("y").alias("skew"))
    defined = (F.col("n") >= 2) & (F.col("log_stddev") > 0)
    return stats.select(
        "n",
        F.when(F.col("n") >= 2, F.col("slope")).alias("zipf_slope"),
        F.when(F.col("n") >= 2, F.col("intercept")).alias("zipf_intercept"),
        F.when(defined, F.col("r") * F.col("r")).alias("zipf_r2"),
        "log_mean",
        "log_stddev",
        F.when(defined, F.col("skew")).alias("log_skewness"))
