"""Replace personal identifiers by pseudonyms of the same format.

Card numbers, phone numbers, network addresses, dates and the names in e-mail
addresses are found by pattern and validated. Each value is permuted within its
own format by a keyed Feistel network: the two halves of the value take turns in
being shifted by a keyed hash of the other half. The same value always gets the
same pseudonym, so records stay linked across documents, different values stay
different, and who holds the key can undo it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.common import bound, corpus

ROUNDS = 8
DIGITS, LETTERS, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Possessive repeats, since the others take a stack frame for each label of a domain.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++"
PHONE = (r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
         r"|\+\d{1,3}[ .-]\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)|\+\d{8,15}(?!\d)"
         r"|\+(?=(?:[ .-]?\d){8})\d{1,3}(?:[ .-]\d{1,5}){2,5}(?!\d)"
         r"|(?<![\d+.-])\d{3}[.-]\d{3}[.-]\d{4}(?![.-]?\d)")
#: Country codes: no code is the start of another, so they are found in numbers without separators too.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
DATE = r"(?<![\d.-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d./])(?:\d{1,2}/\d{1,2}/|\d{1,2}\.\d{1,2}\.)\d{4}(?!\d)" \
       r"|(?<![\d/])\d{4}/\d{2}/\d{2}(?![\d/])"
ADDRESS = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
#: Any value that may be personal; the kinds exclude each other by their form.
CANDIDATE = "|".join((EMAIL, PHONE, DATE, ADDRESS, CARD))
#: The Gregorian calendar repeats after 400 years of 189 x 773 days.
CYCLE_DAYS, CYCLE_HIGH, CYCLE_LOW = 146_097, 189, 773
#: At least three of ten days of any cycle can be read back; this many moves in a row never miss them all.
MOST_MOVES = 100


def keyed(key: str, *parts: Column) -> Column:
    """A keyed hash as 64 hexadecimal digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[part.cast("string") for part in parts], F.lit(key)), 256)


def shifted(half: Column, mac: Column, alphabet: str | None) -> Column:
    """Move each symbol on within its alphabet: digits stay digits and letters letters."""
    def move(symbol: Column, at: Column, mac: Column) -> Column:
        by = F.conv(F.substring(mac, at % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        found = F.lit(alphabet) if alphabet else F.when(symbol.between("0", "9"), DIGITS).otherwise(LETTERS)
        place = F.instr(found, symbol)
        return F.when((place == 0) | (symbol == ""), symbol).otherwise(
            F.substring(found, F.pmod(place - 1 + by, F.length(found)) + 1, F.lit(1)))

    return bound(mac, lambda mac: F.array_join(
        F.transform(F.split(half, ""), lambda symbol, at: move(symbol, at, mac)), ""))


def permuted(value: Column, kind: str, key: str, alphabet: str | None = None) -> Column:
    """Feistel network over the symbols of a value; the result has the same length and classes."""
    cut = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), cut).alias("a"),
                      F.substring(value, cut + 1, F.length(value)).alias("b"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, lambda now, step: F.struct(
        now["b"].alias("a"),
        shifted(now["a"], keyed(key, F.lit(kind), step, F.length(now["a"]), now["b"]), alphabet).alias("b")))
    return bound(done, lambda done: F.concat(done["a"], done["b"]))


def refilled(form: Column, symbols: Column, pattern: str) -> Column:
    """``form`` with its characters that match ``pattern`` replaced by ``symbols`` in turn, case kept."""
    def fill(char: Column, at: Column, symbols: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(form, F.lit(1), at + 1), F.lit(f"[^{pattern}]"), F.lit("")))
        new = F.substring(symbols, nth, F.lit(1))
        return F.when(~char.rlike(f"[{pattern}]"), char).when(char.rlike("[A-Z]"), F.upper(new)).otherwise(new)

    return bound(symbols, lambda symbols: F.array_join(
        F.transform(F.split(form, ""), lambda char, at: fill(char, at, symbols)), ""))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, F.lit("[^0-9]"), F.lit(""))


def luhn_digit(payload: Column) -> Column:
    """The check digit that completes a card number."""
    def worth(digit: Column, at: Column) -> Column:
        doubled = digit.cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    each = F.transform(F.split(F.reverse(payload), ""), worth)
    return F.pmod(-F.aggregate(each, F.lit(0), lambda total, x: total + x), F.lit(10)).cast("string")


def card(value: Column, key: str) -> Column:
    """A card number of the same length with a right check digit; numbers that fail the check stay."""
    digits = digits_of(value)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = bound(permuted(payload, "card", key), lambda new: F.concat(new, luhn_digit(new)))
    return F.when(luhn_digit(payload) == F.substring(digits, -1, 1), refilled(value, new, "0-9")).otherwise(value)


def phone(value: Column, key: str) -> Column:
    """A phone number of the same form. The country code stays, so a number gets the same digits
    with and without it, however they are grouped."""
    code = F.regexp_extract(value, COUNTRY, 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, refilled(rest, permuted(digits_of(rest), "phone", key), "0-9"))


def address(value: Column, key: str) -> Column:
    """Another IPv4 address: the four bytes are permuted as eight hexadecimal digits."""
    octets = F.transform(F.split(value, r"\."), lambda x: F.lpad(F.lower(F.conv(x, 10, 16)), 2, "0"))
    new = permuted(F.array_join(octets, ""), "address", key, HEX)
    return bound(new, lambda new: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: F.conv(
        F.substring(new, k * 2 + 1, F.lit(2)), 16, 10)), "."))


def email(value: Column, key: str) -> Column:
    """The same domain with another name before it; characters other than a to z and digits stay in place."""
    name = F.substring_index(value, "@", 1)
    new = permuted(F.translate(name, LETTERS.upper(), LETTERS), "email", key)
    cased = F.zip_with(F.split(name, ""), F.split(new, ""),
                       lambda old, new: F.when(old.between("A", "Z"), F.upper(new)).otherwise(new))
    return F.concat(F.array_join(cased, ""), F.substring(value, F.length(name) + 1, F.length(value)))


def other_day(day: Column, key: str) -> Column:
    """Another day of the same 400-year cycle of the calendar, counted from 1800."""
    def moved(half: Column, other: Column, step: Column, size: int, cycle: Column) -> Column:
        by = F.conv(F.substring(keyed(key, F.lit("date"), cycle, step, other), 1, 8), 16, 10).cast("long")
        return F.pmod(half + by, F.lit(size).cast("long"))

    def turn(now: Column, step: Column) -> Column:
        """Odd steps move the high half, even steps the low half."""
        odd = step % 2 == 1
        high = F.when(odd, moved(now["high"], now["low"], step, CYCLE_HIGH, now["cycle"])).otherwise(now["high"])
        low = F.when(~odd, moved(now["low"], now["high"], step, CYCLE_LOW, now["cycle"])).otherwise(now["low"])
        return F.struct(now["cycle"].alias("cycle"), high.alias("high"), low.alias("low"))

    number = F.datediff(day, F.lit("1800-01-01").cast("date")).cast("long")
    within = F.pmod(number, F.lit(CYCLE_DAYS).cast("long"))
    start = F.struct(F.floor(number / CYCLE_DAYS).alias("cycle"), F.floor(within / CYCLE_LOW).alias("high"),
                     F.pmod(within, F.lit(CYCLE_LOW).cast("long")).alias("low"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return bound(done, lambda done: F.date_add(F.lit("1800-01-01").cast("date"), (
        done["cycle"] * CYCLE_DAYS + done["high"] * CYCLE_LOW + done["low"]).cast("int")))


def date(value: Column, key: str) -> Column:
    """Another day in the same notation; day before month where both readings exist. Impossible dates stay.

    A day is moved on until it can be written and read back in its own notation:
    in a year of four digits and, with the month first, after the 12th. So no two
    dates share a pseudonym."""
    def walk(day: Column, month_first: bool) -> Column:
        def readable(day: Column) -> Column:
            return F.year(day).between(1, 9999) & ((F.dayofmonth(day) > 12) | F.lit(not month_first))

        return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_MOVES)), other_day(day, key),
                           lambda now, _: F.when(readable(now), now).otherwise(other_day(now, key)))

    new = value
    for form, written in (("M/d/yyyy", "/"), ("d/M/yyyy", "/"), ("d.M.yyyy", "."), ("yyyy/MM/dd", "/"),
                          ("MM/dd/yyyy", "/"), ("dd/MM/yyyy", "/"), ("dd.MM.yyyy", "."), ("yyyy-MM-dd", "-")):
        day = F.try_to_date(value, form)
        new = F.when(value.contains(written) & day.isNotNull(),
                     F.date_format(walk(day, form.startswith("M")), form)).otherwise(new)
    return new


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one candidate value; the value itself if it fails the check of its kind."""
    return (F.when(value.contains("@"), email(value, key))
            .when(value.rlike(r"^[+(]|^\d{3}[.-]\d{3}[.-]\d{4}$"), phone(value, key))
            .when(value.rlike(rf"^(?:{OCTET}\.){{3}}{OCTET}$"), address(value, key))
            .when(value.rlike(r"^\d{4}([-/])\d\d\1\d\d$|^\d\d?[./]\d\d?[./]\d{4}$"), date(value, key))
            .otherwise(card(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal values in the texts of ``docs``.

    Returns (doc, text, n_replaced): the row as it was, its text with pseudonyms,
    and how many values were replaced. Everything else in the text stays as it is;
    null texts stay null. The same ``key`` gives the same pseudonyms in every run."""
    found = docs.select(F.struct("*").alias("doc"), F.when(
        F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("values"))
    named = found.withColumn("names", F.transform("values", lambda value: pseudonym(value, key)))
    # The text between the values, and each value's pseudonym after it.
    pieces = F.zip_with(F.split("doc.text", CANDIDATE, -1), "names",
                        lambda between, name: F.concat(between, F.coalesce(name, F.lit(""))))
    changed = F.zip_with("values", "names", lambda value, name: (value != name).cast("int"))
    return named.select(
        "doc", F.when(F.size("values") > 0, F.array_join(pieces, "")).otherwise(F.col("doc.text")).alias("text"),
        F.coalesce(F.aggregate(changed, F.lit(0), lambda total, x: total + x), F.lit(0)).alias("n_replaced"))


def pseudonym_report(spark: SparkSession, sf_dir: str, key: str = "corpus-release") -> DataFrame:
    """Every document with its personal values replaced by pseudonyms."""
    return pseudonymise(corpus(spark, sf_dir), key).select("doc.doc_id", "text", "n_replaced")
