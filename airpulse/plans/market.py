"""Jobs over market data: cleaning dumped tuples, airport popularity and its fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import tables
from airpulse.functions.flights import completed_flights
from airpulse.operators import delays
from airpulse.operators import popularity as pop
from airpulse.session import work_dir
from airpulse.sinks.text import delimited_sink


def market_tuple_clean(spark: SparkSession, data_dir: str, rejects_to: str | None = None
                       ) -> DataFrame:
    """Typed (line_no, passengers, origin, dest) from dumped tuples; rejected
    lines are written with their line number and reason to ``rejects_to``.
    Lines are parsed once, into a table that both are read from."""
    lines = tables.read_table(spark, data_dir, "market_tuples", per_row_work=True)
    path = work_dir(spark, "market_parsed")
    pop.parse_market_tuples(lines.select("line_no", "line")).write.mode("overwrite").parquet(path)
    parsed = spark.read.parquet(path)
    rejected = parsed.filter(F.col("reject_reason").isNotNull()) \
                     .select("line_no", "line", "reject_reason")
    rejected.write.mode("overwrite").parquet(rejects_to or work_dir(spark, "market_rejects"))
    return parsed.filter(F.col("reject_reason").isNull()) \
                 .select("line_no", "passengers", "origin", "dest")


def airport_popularity(spark: SparkSession, data_dir: str, out: str | None = None
                       ) -> DataFrame:
    """Passenger totals per airport with a zero-based dense popularity rank,
    least popular first, also written as ordered text to ``out``."""
    market = tables.read_table(spark, data_dir, "market").select("passengers", "origin", "dest")
    ranked = pop.popularity_rank(pop.airport_passengers(market)) \
        .select("airport", "passengers", "rank")
    path = work_dir(spark, "airport_ranks")
    ranked.write.mode("overwrite").parquet(path)
    ranked = spark.read.parquet(path).orderBy("passengers", "airport")
    delimited_sink(ranked, out or work_dir(spark, "airport_popularity"), sep="\t")
    return ranked


def popularity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipf and log-normal fit statistics of airport passenger totals."""
    market = tables.read_table(spark, data_dir, "market").select("passengers", "origin", "dest")
    return pop.popularity_fit(pop.airport_passengers(market))


def flight_popularity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipf and log-normal fit statistics of airport traffic (flights in plus
    out), the same test as ``popularity_fit`` on flight counts instead of
    passengers."""
    from airpulse.operators.delays import airport_traffic
    traffic = airport_traffic(tables.flights(spark, data_dir))
    return pop.popularity_fit(traffic, "n_flights")


def passenger_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers of every route and the minutes that late flights cost them."""
    market = tables.read_table(spark, data_dir, "market").select("year", "month", "origin", "dest", "passengers")
    return delays.passenger_delay(market, completed_flights(tables.flights(spark, data_dir)))


PASSENGER_DELAY_SQL = """
SELECT m.origin, m.dest, CAST(SUM(m.passengers) AS BIGINT) AS passengers,
       CAST(SUM(CASE WHEN f.minutes IS NULL THEN 0 ELSE m.passengers END) AS BIGINT) AS covered_passengers,
       COALESCE(SUM(m.passengers * f.minutes), 0.0) AS passenger_minutes
FROM market m LEFT JOIN (
  SELECT year, month, origin, dest, AVG(arr_delay_minutes) AS minutes FROM ontime
  WHERE cancelled = 0 AND diverted = 0 AND dep_del15 IS NOT NULL AND arr_delay_minutes IS NOT NULL
  GROUP BY ALL) f USING (year, month, origin, dest)
WHERE m.passengers IS NOT NULL GROUP BY m.origin, m.dest
"""

_TOTALS = """
SELECT airport, SUM(passengers) AS passengers FROM (
  SELECT origin AS airport, passengers FROM market WHERE passengers IS NOT NULL
  UNION ALL SELECT dest AS airport, passengers FROM market WHERE passengers IS NOT NULL) e
GROUP BY airport
"""

AIRPORT_POPULARITY_SQL = f"""
SELECT airport, CAST(passengers AS BIGINT) AS passengers,
       CAST(DENSE_RANK() OVER (ORDER BY passengers) - 1 AS INTEGER) AS rank
FROM ({_TOTALS}) t ORDER BY passengers, airport
"""

POPULARITY_FIT_SQL = f"""
WITH p AS (
  SELECT LN(ROW_NUMBER() OVER (ORDER BY passengers DESC, airport)) AS x,
         LN(CAST(passengers AS DOUBLE)) AS y
  FROM ({_TOTALS}) t WHERE passengers > 0
), m AS (SELECT AVG(y) AS my, STDDEV_POP(y) AS sy, COUNT(*) AS n FROM p)
SELECT m.n AS n,
       CASE WHEN m.n >= 2 THEN REGR_SLOPE(y, x) END AS zipf_slope,
       CASE WHEN m.n >= 2 THEN REGR_INTERCEPT(y, x) END AS zipf_intercept,
       CASE WHEN m.n >= 2 AND m.sy > 0 THEN POWER(CORR(x, y), 2) END AS zipf_r2,
       m.my AS log_mean, m.sy AS log_stddev,
       CASE WHEN m.n >= 2 AND m.sy > 0 THEN AVG(POWER(y - m.my, 3)) / POWER(m.sy, 3) END
         AS log_skewness
FROM p, m GROUP BY m.n, m.my, m.sy
"""

MARKET_TUPLE_CLEAN_SQL = r"""
WITH t AS (
  SELECT line_no, regexp_extract_all(line, '[^ \t,;.?!\-:@\[\](){}_*/$]+') AS tok
  FROM market_tuples
)
SELECT line_no, CAST(tok[1] AS BIGINT) AS passengers, UPPER(tok[2]) AS origin,
       UPPER(tok[3]) AS dest
FROM t
WHERE len(tok) >= 3 AND regexp_full_match(tok[1], '[0-9]+')
  AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL
"""

_FLIGHT_TOTALS = """
SELECT airport, COUNT(*) AS passengers FROM (
  SELECT origin AS airport FROM ontime UNION ALL SELECT dest AS airport FROM ontime) e
GROUP BY airport
"""

FLIGHT_POPULARITY_FIT_SQL = POPULARITY_FIT_SQL.replace(_TOTALS, _FLIGHT_TOTALS)
