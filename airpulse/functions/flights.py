"""Column expressions over flight rows: row filters, missing-delay policies,
legs of a two-leg trip and the text forms of flights.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and push down to the Parquet scan where they can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.schemas import WIRE_FIELDS

MISSING_POLICIES = ("skip", "completed", "zero")

# English day names, Monday = 1 ... Sunday = 7.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def completed() -> Column:
    """A flight that flew as planned: not cancelled, not diverted, both
    departure flag and floored arrival delay present. A null flag makes the
    predicate null, which drops the row."""
    return ((F.col("cancelled") == 0) & (F.col("diverted") == 0)
            & F.col("dep_del15").isNotNull() & F.col("arr_delay_minutes").isNotNull())


def completed_flights(flights: DataFrame) -> DataFrame:
    return flights.filter(completed())


def policy_filter(metric: str, missing: str) -> Column | None:
    """The row filter a missing-delay policy applies before averaging ``metric``.

    ``skip`` drops rows whose metric is null; ``completed`` keeps completed
    flights whose metric is present; ``zero`` keeps every row."""
    if missing == "skip":
        return F.col(metric).isNotNull()
    if missing == "completed":
        return completed() & F.col(metric).isNotNull()
    if missing == "zero":
        return None
    raise ValueError(f"missing must be one of {MISSING_POLICIES}, not {missing!r}")


def policy_value(metric: str, missing: str) -> Column:
    """The value a policy averages: the metric, or 0.0 for a null under ``zero``."""
    if missing == "zero":
        return F.coalesce(F.col(metric), F.lit(0.0))
    return F.col(metric)


def apply_policy(df: DataFrame, metric: str, missing: str) -> DataFrame:
    """Filter rows and fill the metric as the policy says; the metric column keeps its name."""
    cond = policy_filter(metric, missing)
    if cond is not None:
        df = df.filter(cond)
    if missing == "zero":
        df = df.withColumn(metric, policy_value(metric, missing))
    return df


def fill_missing_delays(flights: DataFrame) -> DataFrame:
    """Turn an empty departure or arrival delay into 0.0."""
    return (flights.withColumn("dep_delay", F.coalesce("dep_delay", F.lit(0.0)))
                   .withColumn("arr_delay", F.coalesce("arr_delay", F.lit(0.0))))


def leg_of(dep_time: str = "crs_dep_time", cutoff: str = "1200") -> Column:
    """1 for a departure before the cutoff, 2 after it, null at the cutoff or
    when the time is missing. Times are compared as zero-padded text."""
    t = F.col(dep_time)
    return F.when(t < F.lit(cutoff), F.lit(1)).when(t > F.lit(cutoff), F.lit(2))


def day_name(weekday: str = "weekday") -> Column:
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.get(names, F.col(weekday) - 1)


def two_decimals(c: Column) -> Column:
    """Delays as text with exactly two decimals, like -8.00; null stays null."""
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def wire_line(prefix: str = "") -> Column:
    """A flight as its 14-field comma message, no quoting, an empty field for null.

    ``prefix`` selects columns named ``prefix + field`` (for prefixed legs)."""
    parts = []
    for name in WIRE_FIELDS:
        c = F.col(prefix + name)
        if name in ("dep_delay", "arr_delay"):
            text = two_decimals(c)
        elif name == "flight_date":
            text = F.date_format(c, "yyyy-MM-dd")
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *parts)


def endpoints(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """One row per end of each flight, origin then destination, as ``airport``
    with an optional ``weight``. A flight from an airport to itself counts twice."""
    cols = [F.explode(F.array(F.col("origin"), F.col("dest"))).alias("airport")]
    if weight is not None:
        cols.append(weight.alias("weight"))
    return df.select(*cols)
