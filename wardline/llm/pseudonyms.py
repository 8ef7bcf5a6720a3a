"""Pseudonyms that keep the format of what they replace.

Card numbers, telephone numbers, social security numbers, IP addresses, e-mail names and dates are
found in texts, validated, and permuted within the valid values of their format by a Feistel network
with a secret key. One value thus has one pseudonym in all documents, different values have different
ones, and whoever holds the key can undo it.

The values of a text pass through a chain of array functions: each is recognised, turned into a number
or string that can be permuted, permuted, and written in the form that it had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ROUNDS = 8
#: Setting of the session that holds the secret key.
KEY_SETTING = "spark.wardline.pseudonymKey"

#: Formats in the order in which they are tried. Nothing may touch a letter or digit outside.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){1,126}",
    "date": r"\d{4}-\d{2}-\d{2}|\d{2}([./-])\d{2}\1\d{4}",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
    "social": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{4}([ -])\d{4}\2\d{4}\2\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19}",
    "address": r"\d{1,3}(?:\.\d{1,3}){3}",
}
ANY = r"(?<![A-Za-z0-9])(?:" + "|".join(FORMATS.values()) + r")(?![A-Za-z0-9])"
#: Telephone codes of countries: those of one and two digits, or else three digits.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: The calendar repeats after 400 years.
CALENDAR_START = "1800-01-01"
CALENDAR_DAYS = 146_097
#: How many values each numbered format has, as the product of two numbers: days, days after the 12th
#: of a month, social security numbers, and IP addresses.
SIZES = {"day": (189, 773), "late_day": (9, 9_833), "social": (9_999, 898 * 99), "address": (1 << 16, 1 << 16)}


def _digest(key: Column | str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[part.cast("string") for part in parts]), 256)


def permute_characters(value: Column, key: Column | str) -> Column:
    """Permutes strings of one pattern: digits stay digits, letters stay letters of the same case."""
    def shifted(character: Column, k: Column, digest: Column) -> Column:
        code = F.ascii(character)
        step = F.conv(F.substring(digest, F.pmod(k, F.lit(31)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        within = [F.when(code.between(first, first + many - 1), F.char(first + (code - first + step) % many))
                  for first, many in ((48, 10), (97, 26), (65, 26))]
        return F.coalesce(*within, character)

    def swap(halves: Column, k: Column) -> Column:
        left = F.transform(F.array(_digest(key, k, halves["right"])), lambda digest: F.array_join(
            F.transform(F.split(halves["left"], ""), lambda c, i: shifted(c, i, digest)), ""))[0]
        return F.struct(halves["right"].alias("left"), left.alias("right"))

    half = (F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("left"), F.substring(value, half + 1, F.length(value)).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, swap, lambda x: F.concat(x["left"], x["right"]))


def permute_number(value: Column, low: Column | int, high: Column | int, key: Column | str) -> Column:
    """Permutes the numbers from 0 to ``low * high - 1``."""
    def turn(parts: Column, k: Column) -> Column:
        def moved(part: str, other: str, size: Column | int) -> Column:
            step = F.conv(F.substring(_digest(key, k, parts[other]), 1, 12), 16, 10).cast("long")
            return (parts[part] + step) % F.lit(size).cast("long")

        return F.struct(
            F.when(k % 2 == 0, moved("low", "high", low)).otherwise(parts["low"]).alias("low"),
            F.when(k % 2 == 1, moved("high", "low", high)).otherwise(parts["high"]).alias("high"))

    number, width = value.cast("long"), F.lit(low).cast("long")
    start = F.struct((number % width).alias("low"), F.floor(number / width).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda x: x["high"] * width + x["low"])


def _check_digit(payload: Column) -> Column:
    """Digit that makes a number valid by the Luhn rule."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(payload, F.length(payload) - k + 1, F.lit(1)).cast("int") * F.when(k % 2 == 1, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def _recognised(value: Column) -> Column:
    """The value with its format, its digits and, for dates, how it is written and its day."""
    kinds = [F.when(value.rlike("^(?:" + pattern.replace(r"\2", r"\1") + ")$"), name) for name, pattern in FORMATS.items()]
    return F.struct(value.alias("value"), F.coalesce(*kinds).alias("kind"), F.regexp_replace(value, r"\D", "").alias("digits"))


def _dated(x: Column) -> Column:
    """Adds the format's numbering and, for dates, the day: year first, or day first, or else month first."""
    digits = x["digits"]
    numbering = F.when(x["kind"] != "date", x["kind"]).when(
        ~x["value"].rlike(r"^\d{4}\D") & (F.substring(digits, 3, 2) > "12"), "late_day").otherwise("day")
    order = F.when(x["value"].rlike(r"^\d{4}\D"), x["value"]).when(
        F.substring(digits, 3, 2) > "12", F.regexp_replace(digits, "^(..)(..)(....)$", "$3-$1-$2")).otherwise(
        F.regexp_replace(digits, "^(..)(..)(....)$", "$3-$2-$1"))
    return x.withField("numbering", numbering).withField("day", F.when(x["kind"] == "date", order.try_cast("date")))


def _permutable(x: Column) -> Column:
    """Adds the ``number`` or the ``characters`` to permute; both are null if the value isn't valid."""
    value, digits, numbering = x["value"], x["digits"], x["numbering"]
    day = F.datediff(x["day"], F.lit(CALENDAR_START).cast("date")).cast("long")
    months = (F.year(x["day"]) - 1800) * 12 + F.month(x["day"])
    area, group, serial = (F.substring(digits, *at).cast("long") for at in ((1, 3), (4, 2), (6, 4)))
    octets = F.split(value, r"\.").cast("array<long>")
    number = F.when(numbering.isin("day", "late_day"), F.when(
        day.between(0, CALENDAR_DAYS - 1), day - F.when(numbering == "late_day", months * 12).otherwise(0))).when(
        numbering == "social", F.when(
            value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
            ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9_999 + serial - 1)).when(
        numbering == "address", F.when(
            F.array_max(octets) < 256, F.aggregate(octets, F.lit(0).cast("long"), lambda total, octet: total * 256 + octet)))
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    characters = F.when(numbering == "email", F.substring_index(value, "@", 1)).when(
        numbering == "phone", F.when(value.startswith("+"), F.regexp_replace(digits, COUNTRY, "")).otherwise(digits)).when(
        numbering == "card", F.when(digits.endswith(_check_digit(payload)), payload))
    return x.withField("number", number).withField("characters", characters)


def _permuted(x: Column, key: str) -> Column:
    own_key = F.concat(F.lit(f"{key}|"), x["numbering"])
    low, high = (F.coalesce(*[F.when(x["numbering"] == name, size[k]) for name, size in SIZES.items()]) for k in (0, 1))
    return x.withField("number", F.when(x["number"].isNotNull(), permute_number(x["number"], low, high, own_key))).withField(
        "characters", F.when(x["characters"].isNotNull(), permute_characters(x["characters"], own_key)))


def _late_day(number: Column) -> Column:
    """Day of a number among the days after the 12th of a month."""
    start = F.lit(CALENDAR_START).cast("date")

    def before(months: Column) -> Column:
        return F.datediff(F.add_months(start, months), start) - months * 12

    guess = F.floor(number * 4_800 / (CALENDAR_DAYS - 12 * 4_800)).cast("int")
    months = guess + (before(guess + 1) <= number).cast("int") - (before(guess) > number).cast("int")
    return F.date_add(start, (number + (months + 1) * 12).cast("int"))


def _redigited(x: Column) -> Column:
    """Replaces ``digits`` by those of the pseudonym; null if there are none."""
    number, characters, numbering = x["number"], x["characters"], x["numbering"]
    group = F.floor(number / 9_999)
    area = F.floor(group / 99) + 1
    day = F.date_format(F.date_add(F.lit(CALENDAR_START).cast("date"), number.cast("int")), "yyyyMMdd")
    return x.withField("digits", F.when(
        numbering == "day", F.when(x["value"].rlike(r"^\d{4}\D"), day).otherwise(
            F.regexp_replace(day, "^(....)(..)(..)$", "$3$2$1"))).when(
        numbering == "late_day", F.date_format(_late_day(number), "MMddyyyy")).when(
        numbering == "social", F.concat(
            F.lpad((area + F.when(area >= 666, 1).otherwise(0)).cast("string"), 3, "0"),
            F.lpad((group % 99 + 1).cast("string"), 2, "0"), F.lpad((number % 9_999 + 1).cast("string"), 4, "0"))).when(
        numbering == "phone", F.concat(
            F.substring(x["digits"], F.lit(1), F.length(x["digits"]) - F.length(characters)), characters)).when(
        numbering == "card", F.concat(characters, _check_digit(characters))))


def _written(x: Column) -> Column:
    """The pseudonym in the form of the value, or the value itself if it has none."""
    value, digits = x["value"], x["digits"]

    def place(i: Column) -> Column:
        return F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))

    refilled = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")
    octets = [F.shiftrightunsigned(x["number"], k).bitwiseAND(F.lit(255)).cast("string") for k in (24, 16, 8, 0)]
    return F.coalesce(
        F.when(x["numbering"] == "email", F.concat(x["characters"], F.lit("@"), F.substring_index(value, "@", -1))),
        F.when(x["numbering"] == "address", F.when(x["number"].isNotNull(), F.concat_ws(".", *octets))),
        F.when(digits.isNotNull(), refilled), value)


def pseudonymise(text: Column, key: str) -> Column:
    """``text`` with each valid value of a known format replaced by its pseudonym under ``key``.

    Numbers that fail their check (the Luhn digit, a day from 1800 to 2199, octets below 256, a social
    security number that can be given out) are left as they are. Null stays null. Separators stay, and a
    value has the same digits behind any of them.
    """
    values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    for step in (_recognised, _dated, _permutable, lambda x: _permuted(x, key), _redigited, _written):
        values = F.transform(values, step)
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(between, F.concat(values, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return F.when(text.rlike("[0-9@]"), joined).otherwise(text)


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with pseudonyms in their texts, under the key in the session's settings."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    key = spark.conf.get(KEY_SETTING, "no secret")
    return docs.withColumn("text", pseudonymise(F.col("text"), key))
