"""Decoding flight messages.

A message is normally a 14-field comma line ("wire" layout); some travel as
the 9-field tab-separated performance layout ("tab"). Decoding uses built-in
expressions only, so it runs unchanged on a batch table of messages and on a
streaming DataFrame, inside whole-stage code generation.

Rules: the line is stripped of spaces and carriage returns at both ends. A
line holding a tab must split into exactly 9 tab fields; any other line into
exactly 14 comma fields, with integer year, month, day and weekday and a real
``yyyy-MM-dd`` flight date. Delays must be empty or a decimal number. Empty
fields are null; other text is kept as written. Anything else is invalid and
is quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.functions.parsing import to_date
from airpulse.schemas import DECODED_WIRE_COLUMNS, TAB_FIELDS, WIRE_FIELDS

_DEC = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))?"
_INT = r"[+-]?[0-9]+"
# A whole 14-field comma line: integer year, month, day and weekday, a
# yyyy-MM-dd date, and an empty or decimal departure and arrival delay.
WIRE_LINE = ("^" + ",".join([_INT] * 4 + [r"[0-9]{4}-[0-9]{2}-[0-9]{2}"] + ["[^,]*"] * 6
                            + [_DEC, "[^,]*", _DEC]) + r"\z")
# A whole 9-field tab line with an empty or decimal departure and arrival delay.
TAB_LINE = "^" + "\t".join(["[^\t]*"] * 5 + [_DEC, "[^\t]*", _DEC, "[^\t]*"]) + r"\z"


def classify_messages(messages: DataFrame, line_col: str = "line") -> DataFrame:
    """Every message with its decoded fields, ``layout`` and ``reject_reason``
    (null for a valid message). Keeps the input columns.

    Validity is one anchored regular expression per layout plus the integer
    and calendar-date checks. The fields are cut with a single split, which is
    generated as a row: a filter on decoded columns then reads its result,
    where the optimizer would otherwise split the line anew for each of them."""
    columns = messages.columns
    stripped = F.trim(F.col(line_col), F.lit(" \r"))
    has_tab = F.instr(stripped, "\t") > 0
    cut = F.split(stripped, F.when(has_tab, F.lit("\t")).otherwise(F.lit(",")), -1)
    messages = messages.select(*columns, F.inline(F.array(F.struct(
        stripped.alias("_stripped"), has_tab.alias("_has_tab"), cut.alias("_fields")))))
    t, is_tab, fields = F.col("_stripped"), F.col("_has_tab"), F.col("_fields")

    def wire_int(i: int) -> Column:
        return F.get(fields, i).try_cast("int").isNotNull()

    wire_ok = (t.rlike(WIRE_LINE) & wire_int(0) & wire_int(1) & wire_int(2) & wire_int(3)
               & to_date(F.get(fields, 4)).isNotNull())
    reason = (F.when(is_tab, F.when(~t.rlike(TAB_LINE), F.lit("not a 9-field tab line")))
               .otherwise(F.when(~wire_ok, F.lit("not a valid 14-field line"))))

    def pick(name: str) -> Column:
        wi = WIRE_FIELDS.index(name) if name in WIRE_FIELDS else None
        ti = TAB_FIELDS.index(name) if name in TAB_FIELDS else None
        if wi is None and ti is None:
            return F.lit(None).cast("string")
        index = F.when(is_tab, F.lit(ti)).otherwise(F.lit(wi))
        v = F.get(fields, index)
        return F.when(v != F.lit(""), v)

    typed = []
    for name, dtype in DECODED_WIRE_COLUMNS:
        if name == "msg_id":
            continue
        if name == "layout":
            typed.append(F.when(is_tab, F.lit("tab")).otherwise(F.lit("wire")).alias("layout"))
        elif name == "flight_date":
            typed.append(to_date(pick(name)).alias(name))
        elif dtype.typeName() == "integer":
            typed.append(pick(name).try_cast("int").alias(name))
        elif dtype.typeName() == "double":
            typed.append(pick(name).try_cast("double").alias(name))
        else:
            typed.append(pick(name).alias(name))
    return messages.select(*columns, *typed, reason.alias("reject_reason"),
                           t.alias("stripped_line"))


def decode_messages(messages: DataFrame, line_col: str = "line") -> DataFrame:
    """The valid messages, typed: ``msg_id``, ``layout`` and the flight fields."""
    classified = classify_messages(messages, line_col)
    return classified.filter(F.col("reject_reason").isNull()) \
                     .select(*[n for n, _ in DECODED_WIRE_COLUMNS])


def decode_with_lines(messages: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid messages, typed, with the stripped message text in ``stripped_line``."""
    classified = classify_messages(messages, line_col)
    return classified.filter(F.col("reject_reason").isNull()) \
                     .select(*[n for n, _ in DECODED_WIRE_COLUMNS], "stripped_line")


# The same rules as SQL over a ``wire_messages`` view, for checking decoded output.
DECODE_WIRE_SQL = r"""
WITH s AS (
  SELECT msg_id, regexp_replace(line, '^[ \r]+|[ \r]+$', '', 'g') AS t FROM wire_messages
), f AS (
  SELECT msg_id, t, strpos(t, chr(9)) > 0 AS is_tab,
         string_split(t, chr(9)) AS tf, string_split(t, ',') AS wf FROM s
), v AS (
  SELECT *,
    CASE WHEN is_tab THEN len(tf) = 9
           AND (tf[6] = '' OR regexp_full_match(tf[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
           AND (tf[8] = '' OR regexp_full_match(tf[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    ELSE len(wf) = 14
           AND regexp_full_match(wf[1], '[+-]?[0-9]+') AND TRY_CAST(wf[1] AS INTEGER) IS NOT NULL
           AND regexp_full_match(wf[2], '[+-]?[0-9]+') AND TRY_CAST(wf[2] AS INTEGER) IS NOT NULL
           AND regexp_full_match(wf[3], '[+-]?[0-9]+') AND TRY_CAST(wf[3] AS INTEGER) IS NOT NULL
           AND regexp_full_match(wf[4], '[+-]?[0-9]+') AND TRY_CAST(wf[4] AS INTEGER) IS NOT NULL
           AND regexp_full_match(wf[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND TRY_STRPTIME(wf[5], '%Y-%m-%d') IS NOT NULL
           AND (wf[12] = '' OR regexp_full_match(wf[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
           AND (wf[14] = '' OR regexp_full_match(wf[14], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    END AS ok
  FROM f
)
SELECT msg_id,
  CASE WHEN is_tab THEN 'tab' ELSE 'wire' END AS layout,
  CASE WHEN NOT is_tab THEN CAST(wf[1] AS INTEGER) END AS year,
  CASE WHEN NOT is_tab THEN CAST(wf[2] AS INTEGER) END AS month,
  CASE WHEN NOT is_tab THEN CAST(wf[3] AS INTEGER) END AS day,
  CASE WHEN NOT is_tab THEN CAST(wf[4] AS INTEGER) END AS weekday,
  CASE WHEN NOT is_tab THEN CAST(wf[5] AS DATE) END AS flight_date,
  NULLIF(CASE WHEN is_tab THEN tf[1] ELSE wf[6] END, '') AS airline_id,
  NULLIF(CASE WHEN is_tab THEN tf[2] ELSE wf[7] END, '') AS carrier,
  NULLIF(CASE WHEN is_tab THEN tf[3] ELSE wf[8] END, '') AS flight_num,
  NULLIF(CASE WHEN is_tab THEN tf[4] ELSE wf[9] END, '') AS origin,
  NULLIF(CASE WHEN is_tab THEN tf[5] ELSE wf[10] END, '') AS dest,
  CASE WHEN NOT is_tab THEN NULLIF(wf[11], '') END AS crs_dep_time,
  CAST(NULLIF(CASE WHEN is_tab THEN tf[6] ELSE wf[12] END, '') AS DOUBLE) AS dep_delay,
  CASE WHEN NOT is_tab THEN NULLIF(wf[13], '') END AS crs_arr_time,
  CAST(NULLIF(CASE WHEN is_tab THEN tf[8] ELSE wf[14] END, '') AS DOUBLE) AS arr_delay,
  t AS stripped_line
FROM v WHERE ok
"""

WIRE_LINES_DECODE_SQL = f"""
SELECT {", ".join(n for n, _ in DECODED_WIRE_COLUMNS)} FROM ({DECODE_WIRE_SQL}) d
"""
