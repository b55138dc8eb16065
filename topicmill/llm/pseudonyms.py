"""Format-preserving pseudonyms for personal data.

Numbers, dates, addresses and secrets are found by pattern, checked, and
replaced by a keyed Feistel permutation of the values of the same format: a
card number becomes another valid card number, a date another date. Equal values
get equal pseudonyms in every document, also where a number is grouped or a date
written in another way, and different ones stay different.
What fails the check of its format stays as it is: card numbers need a valid
checksum, dates must exist, the parts of an address end at 255, and other
numbers need the layout of a phone or social security number.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
_SECRET = r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,})\b"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IP = rf"(?<!\d\.)\b{_OCTET}(?:\.{_OCTET}){{3}}\b(?!\.\d)"
_DATE = r"\b(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})\b"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}\b|\+(?=\d(?:[ .-]?\d){6})\d{1,3}(?:[ .-]?\d{2,4}){2,4}\b"
#: Numbers without a plus sign or brackets: 3-3-4 digits, a leading 0 or 00 and country, and social security numbers.
_LAYOUTS = (
    r"\d{3}[ -]\d{3}[ -]\d{4}", r"0[1-9](?:[ -]?\d){7,10}", r"00[1-9]\d{0,2}[ -]\d(?:[ -]?\d){5,10}",
    r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}",
)
_NUMBER = rf"(?<!\d[ -])\b(?:{'|'.join(_LAYOUTS)})\b(?![ -]\d)"
PATTERN = "|".join((_EMAIL, _SECRET, _IP, _DATE, _PHONE, _NUMBER))
#: How card numbers are written. Each is looked for at every word, as other numbers may stand before it.
_CARDS = (r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}")

#: Dates in the 400 years from here are permuted among themselves, which are 339 x 431 days; so are all others up to the year 9999.
_FIRST_DAY, _DAYS = "1800-01-01", (339, 431)
_DAYS_BEFORE, _ALL_DAYS, _OTHER_DAYS = 657_071, 3_652_059, (1911, 1912)
#: With slashes the day comes first, unless only the other order gives a date.
_DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")

def _pair(a: Column, b: Column, sizes: tuple[int, int], key: str) -> tuple[Column, Column]:
    """Four Feistel rounds on a pair of numbers below ``sizes``."""
    for turn in range(2):
        a = F.pmod(a + F.pmod(F.xxhash64(F.lit(f"{key}:{2 * turn}"), b), F.lit(sizes[0])), F.lit(sizes[0]))
        b = F.pmod(b + F.pmod(F.xxhash64(F.lit(f"{key}:{2 * turn + 1}"), a), F.lit(sizes[1])), F.lit(sizes[1]))
    return a, b


def _moved_day(day: Column, key: str) -> Column:
    """Permute days, counted from ``_FIRST_DAY``, within their years; days after the 12th of a month stay after it.

    So a pseudonym is read in the same order of day and month as the date it stands for.
    A day that lands outside is moved on until it is inside again, which keeps different days different.
    """
    near = lambda n: n.between(0, _DAYS[0] * _DAYS[1] - 1)
    late = lambda n: F.dayofmonth(F.date_add(F.lit(_FIRST_DAY).cast("date"), n.cast("int"))) > 12

    def inside(n: Column) -> Column:
        return (near(n) == near(day)) & n.between(-_DAYS_BEFORE, _ALL_DAYS - _DAYS_BEFORE - 1) & (late(n) == late(day))

    def moved(n: Column, sizes: tuple[int, int]) -> Column:
        a, b = _pair(F.floor(n / sizes[1]), n % sizes[1], sizes, key)
        return a * sizes[1] + b

    turn = lambda n: F.when(near(day), moved(n, _DAYS)).otherwise(moved(n + _DAYS_BEFORE, _OTHER_DAYS) - _DAYS_BEFORE)
    return F.aggregate(F.sequence(F.lit(0), F.lit(99)), day, lambda n, i: F.when((i > 0) & inside(n), n).otherwise(turn(n)))


def _characters(value: Column, key: str, letters: int = 26) -> Column:
    """Permute digits among digits and letters among the first ``letters`` of their case; keep the rest.

    In each round the characters at every other place move on by a keyed hash of
    those in between, which that round leaves alone.
    """

    def moved(c: Column, by: Column) -> Column:
        code = F.ascii(c)
        turn = lambda first, n: F.char(first + F.pmod(code - first + F.pmod(by, F.lit(n)), F.lit(n)))
        return F.when(c.between("0", "9"), turn(48, 10)).when(c.between("a", "z"), turn(97, letters)).when(c.between("A", "Z"), turn(65, letters)).otherwise(c)

    def turn(chars: Column, r: Column) -> Column:
        still = F.array_join(F.transform(chars, lambda c, i: F.when((i + r) % 2 == 1, c).otherwise("")), "")
        return F.transform(chars, lambda c, i: F.when((i + r) % 2 == 0, moved(c, F.xxhash64(F.lit(key), r, i, still))).otherwise(c))

    return F.array_join(F.aggregate(F.array(*map(F.lit, range(4))), F.split(value, ""), turn), "")


def _number(value: Column, key: str) -> Column:
    """Permute the digits of a number, however they are grouped, and keep its signs and blanks in place.

    The last digit keeps the checksum, so card numbers stay valid. After a plus
    sign the first two digits, most of a country's code, stay.
    """
    bare = F.regexp_replace(value, "[^0-9]", "")
    still = F.when(value.startswith("+"), F.substring(bare, 1, 2)).otherwise("")
    body = _characters(F.substring(bare, F.length(still) + 1, F.length(bare) - F.length(still) - 1), key)
    body = F.concat(still, body)
    moved = F.transform(F.array(body), lambda x: F.concat(x, ((10 - _luhn(F.concat(x, F.lit("0"))) + _luhn(value)) % 10).cast("string")))

    def place(done: Column, c: Column, digits: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(
            F.concat(done["text"], F.when(digit, F.substring(digits, done["next"], F.lit(1))).otherwise(c)).alias("text"),
            (done["next"] + digit.cast("int")).alias("next"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.transform(moved, lambda digits: F.aggregate(F.split(value, ""), start, lambda done, c: place(done, c, digits))["text"])[0]


def _luhn(value: Column) -> Column:
    """Checksum of the digits in ``value``; 0 for valid card numbers."""
    digits = F.filter(F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), ""), lambda c: c != "")
    doubled = F.transform(digits, lambda c, i: F.when(i % 2 == 0, F.ascii(c) - 48).otherwise((F.ascii(c) - 48) * 2 - F.when(c >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a card number or a value that ``PATTERN`` matched; null for dates that do not exist."""
    at = F.instr(value, "@")
    email = F.concat(_characters(F.substring(value, F.lit(1), at - 1), key), F.substring(value, at, F.length(value)))
    octets = [F.split_part(value, F.lit("."), F.lit(i)).cast("int") for i in range(1, 5)]
    high, low = _pair(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536), key)
    parts = [x.cast("int").cast("string") for x in (F.shiftright(high.cast("int"), 8), high % 256, F.shiftright(low.cast("int"), 8), low % 256)]
    # Addresses written with leading zeros stay so.
    address = F.when(value.rlike(r"\b0\d"), F.concat_ws(".", *(F.lpad(x, 3, "0") for x in parts))).otherwise(F.concat_ws(".", *parts))
    dates = []
    for form in _DATE_FORMATS:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(_FIRST_DAY).cast("date")).cast("long")
        new = F.transform(F.array(day), lambda n: F.date_add(F.lit(_FIRST_DAY).cast("date"), _moved_day(n, key).cast("int")))
        dates.append(F.when(day >= -_DAYS_BEFORE, F.date_format(new[0], form)))
    return (
        F.when(at > 0, email)
        .when(value.rlike(f"^(?:{_SECRET})$"), _characters(value, key, letters=6))
        .when(value.rlike(f"^(?:{_IP})$"), address)
        .when(value.rlike(f"^(?:{_DATE})$"), F.coalesce(*dates))
        .otherwise(_number(value, key))
    )


def _card_numbers(text: Column) -> Column:
    """The different card numbers in ``text`` that have a valid checksum."""
    written = F.concat(*(F.regexp_extract_all(text, F.lit(rf"\b(?=({card})\b)"), F.lit(1)) for card in _CARDS))
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), F.filter(F.array_distinct(written), lambda x: _luhn(x) == 0))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs(text, ...)`` with pseudonyms in ``text`` and their number in ``n_pseudonyms``.

    All other columns and rows are kept. Null texts stay null and count 0.
    ``key`` selects the permutation; whoever knows it can undo the pseudonyms.
    """
    # Only texts with a digit or an at sign can match; the others skip the patterns.
    cards = F.when(F.col("text").rlike("[0-9@]"), F.coalesce(_card_numbers(F.col("text")), F.array().cast("array<string>")))
    out = docs.withColumn("_cards", cards)
    pattern = F.when(F.size("_cards") > 0, F.concat(F.lit(r"\b(?:"), F.array_join("_cards", "|"), F.lit(rf")\b|{PATTERN}"))).otherwise(PATTERN)
    out = out.withColumn("_pattern", F.when(F.col("_cards").isNotNull(), pattern))
    out = out.withColumn("_found", F.regexp_extract_all("text", F.concat(F.lit("("), "_pattern", F.lit(")")), F.lit(1)))
    out = out.withColumn("_new", F.transform("_found", lambda x: pseudonym(x, key)))
    out = out.withColumn("n_pseudonyms", F.greatest(F.size(F.filter("_new", lambda x: x.isNotNull())), F.lit(0)).cast("long"))
    pieces = F.arrays_zip(F.split("text", F.col("_pattern"), -1).alias("kept"), F.col("_found").alias("old"), F.col("_new").alias("new"))
    text = F.array_join(F.transform(pieces, lambda x: F.concat(x["kept"], F.coalesce(x["new"], x["old"], F.lit("")))), "")
    return out.withColumn("text", F.when(F.col("n_pseudonyms") > 0, text).otherwise(F.col("text"))).drop("_cards", "_pattern", "_found", "_new")
