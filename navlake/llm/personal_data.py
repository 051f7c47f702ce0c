"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

A value that passes the checks of its kind (the check digits of a payment card
or bank account, a real date, an address of four bytes) goes through a keyed Feistel network over
the values of that very format.  The network is a permutation: equal values
get equal pseudonyms in all documents, different ones stay different, and what
comes out passes the same checks.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.tables import read

ROUNDS = 8
# Candidates, the more special first.  Possessive and bounded parts keep long runs of letters or digits linear.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
DATE = r"(?<![\p{L}\p{N}./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\p{L}\p{N}/-])"
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![\p{L}\p{N}])"
SOCIAL = r"(?<![\p{L}\p{N}-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\p{L}\p{N}-])"
ADDRESS = r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d|\p{L})"
CARD = r"(?<![\p{L}\p{N}+.-])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])"
PHONE = (r"(?<![\p{L}\p{N}+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?![\p{L}\p{N}])"
         r"|(?<![\p{L}\p{N}+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\p{L}\p{N}])")
ANY = "|".join((EMAIL, ACCOUNT, SOCIAL, DATE, ADDRESS, CARD, PHONE))
# Country codes of telephone numbers: those of one and two digits, else three.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Digits and letters by script, as the first code point and the number of them; each stays within its line.
SCRIPTS = {
    "digits": (0x30, 10), "Latin capitals": (0x41, 26), "Latin": (0x61, 26),
    "accented capitals": (0xC0, 23), "further accented capitals": (0xD8, 7), "accented": (0xDF, 24), "further accented": (0xF8, 8),
    "extended Latin": (0x100, 336), "Greek capitals": (0x391, 17), "further Greek capitals": (0x3A3, 7), "Greek": (0x3AC, 35),
    "Cyrillic capitals": (0x400, 48), "Cyrillic": (0x430, 48), "Armenian": (0x561, 38), "Hebrew": (0x5D0, 27), "Arabic": (0x620, 43),
    "Devanagari": (0x904, 54), "Thai": (0xE01, 48), "Georgian": (0x10D0, 43), "Hiragana": (0x3041, 86), "Katakana": (0x30A1, 90),
    "Han": (0x4E00, 20992), "Hangul": (0xAC00, 11172),
}
# Dates from 1901 to 2099: 72,684 days, 108 times 673.
FIRST_DAY, DAYS = "1901-01-01", (108, 673)


def _noise(key: str, domain: Column, round_: Column, half: Column) -> Column:
    """60 keyed bits that depend on the format, the round and the other half."""
    text = F.concat_ws("|", F.lit(key), domain, round_.cast("string"), half.cast("string"))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def permute(left: Column, right: Column, sizes: tuple[Column, Column], key: str, domain: Column) -> Column:
    """``(left, right)`` moved to another pair below ``sizes`` by a Feistel network; one to one for each key and domain."""
    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"))

    def turn(pair: Column, n: Column) -> Column:
        a = F.pmod(pair["a"] + _noise(key, domain, n, pair["b"]), sizes[0].cast("bigint"))
        return F.when(n % 2 == 0, F.struct(a.alias("a"), pair["b"].alias("b"))).otherwise(F.struct(
            pair["a"].alias("a"), F.pmod(pair["b"] + _noise(key, domain, n, pair["a"]), sizes[1].cast("bigint")).alias("b")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _ten_to(n: Column) -> Column:
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), n)).cast("bigint")


def permute_digits(digits: Column, key: str, domain: str) -> Column:
    """A string of 2 to 36 digits moved to another of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    sizes = (_ten_to(half), _ten_to(n - half))
    return F.transform(F.array(permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half), sizes, key,
                                       F.concat(F.lit(domain), n))),
                       lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), n - half, "0")))[0]


def fill_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(F.split(form, ""), start, lambda done, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(done["text"], F.substring(digits, done["at"], F.lit(1))).alias("text"), (done["at"] + 1).alias("at"))
    ).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["at"].alias("at"))), lambda done: done["text"])


def check_digit(payload: Column) -> Column:
    """The last digit that makes a payment card number valid."""
    total = F.aggregate(F.split(F.reverse(payload), ""), F.struct(F.lit(0).alias("sum"), F.lit(2).alias("by")), lambda s, c: F.struct(
        (s["sum"] + F.floor(c.try_cast("int") * s["by"] / 10).cast("int") + c.try_cast("int") * s["by"] % 10).alias("sum"), (3 - s["by"]).alias("by")),
        lambda s: s["sum"])
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = permute_digits(payload, key, "card")
    return F.when(check_digit(payload) == F.right(digits, F.lit(1)), fill_digits(value, F.concat(new, check_digit(new)))).otherwise(value)


def check_pair(country: Column, account: Column) -> Column:
    """The two digits after the country that make a bank account number valid."""
    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), lambda rest, c: F.when(
        c.rlike("^[A-Z]$"), (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97))
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _account(value: Column, key: str) -> Column:
    """An international bank account number: country, bank letters and grouping stay, the check digits fit again."""
    country, checks = F.substring(value, 1, 2), F.substring(value, 3, 2)
    rest = F.substring(value, F.lit(5), F.length(value))
    plain = lambda text: F.replace(text, F.lit(" "), F.lit(""))
    new = fill_digits(rest, permute_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "account"))
    valid = (check_pair(country, plain(rest)) == checks) & (F.length(F.regexp_replace(rest, "[^0-9]", "")) >= 2)
    return F.when(valid, F.concat(country, check_pair(country, plain(new)), new)).otherwise(value)


def _social(value: Column, key: str) -> Column:
    """A social security number moved among those that can be issued: areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = (F.substring(value, at, n).try_cast("int") for at, n in ((1, 3), (5, 2), (8, 4)))
    left = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    new = permute(left, serial - 1, (F.lit(898 * 99), F.lit(9999)), key, F.lit("social"))

    def write(pair: Column) -> Column:
        place = F.floor(pair["a"] / 99).cast("int") + 1
        return F.concat_ws("-", *(F.lpad(x.cast("string"), n, "0") for x, n in (
            (F.when(place >= 666, place + 1).otherwise(place), 3), (pair["a"] % 99 + 1, 2), (pair["b"] + 1, 4))))
    return F.transform(F.array(new), write)[0]


def _phone(value: Column, key: str) -> Column:
    """The country code stays."""
    country = F.regexp_extract(value, rf"^(?:{COUNTRY})?", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, fill_digits(rest, permute_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")))


def _address(value: Column, key: str) -> Column:
    part = [F.element_at(F.split(value, r"\."), i).try_cast("int") for i in (1, 2, 3, 4)]
    new = F.transform(F.array(permute(part[0] * 256 + part[1], part[2] * 256 + part[3], (F.lit(65536), F.lit(65536)), key, F.lit("address"))),
                      lambda p: F.concat_ws(".", *(x.cast("string") for h in (p["a"], p["b"]) for x in (F.floor(h / 256), h % 256))))[0]
    return F.when(F.greatest(*part) < 256, new).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Of the three notations; the one with slashes is read month first, or day first where only that is a date."""
    forms = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy")
    out = value
    for form in reversed(forms):
        day = F.datediff(F.try_to_date(value, form), F.lit(FIRST_DAY).cast("date"))
        new = permute(F.floor(day / DAYS[1]), day % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key, F.lit("date"))
        moved = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (new["a"] * DAYS[1] + new["b"]).cast("int")), form)
        out = F.when(day.between(0, DAYS[0] * DAYS[1] - 1), moved).otherwise(out)
    return out


def _letters(half: Column, noise: Column) -> Column:
    """Each letter and digit moved within its script by the noise; other characters stay."""
    def move(c: Column, i: Column) -> Column:
        by, code = F.conv(F.substring(noise, 2 * (i % 32) + 1, F.lit(2)), 16, 10).cast("int"), F.ascii(c)
        new = F.coalesce(*(F.when(code.between(first, first + size - 1), first + (code - first + by) % size) for first, size in SCRIPTS.values()))
        return F.coalesce(F.decode(F.unhex(F.lpad(F.hex(new), 8, "0")), "UTF-32"), c)
    return F.array_join(F.transform(F.split(half, ""), move), "")


def _email(value: Column, key: str) -> Column:
    """The name before the @, in halves that move each other; the domain stays."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    half = F.ceil(F.length(name) / 2).cast("int")
    start = F.struct(F.substring(name, F.lit(1), half).alias("a"), F.substring(name, half + 1, F.length(name)).alias("b"))

    def turn(pair: Column, n: Column) -> Column:
        noise = lambda other: F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), n.cast("string"), other), 256)
        return F.when(n % 2 == 0, F.struct(_letters(pair["a"], noise(pair["b"])).alias("a"), pair["b"].alias("b"))).otherwise(
            F.struct(pair["a"].alias("a"), _letters(pair["b"], noise(pair["a"])).alias("b")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda p: F.concat(p["a"], p["b"], F.lit("@"), domain))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a candidate, or the candidate itself if it fails the checks of its kind."""
    return (F.when(value.contains("@"), _email(value, key)).when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
            .when(value.rlike("^[A-Z]"), _account(value, key)).when(value.rlike(f"^(?:{SOCIAL})$"), _social(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key)).when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
            .otherwise(_phone(value, key)))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with pseudonyms in ``text``, and ``n_replaced``, how many values were replaced.

    ``key`` is secret: with it, and only with it, pseudonyms are the same from
    run to run.  Null texts stay null with none replaced.  A value at its own
    fixed point of the permutation stays as it is.  A column ``n_replaced`` of
    ``documents`` is replaced.
    """
    text = F.col("row.text")
    rows = (documents.select(F.struct("*").alias("row")).withColumn("found", F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
            .withColumn("new", F.transform("found", lambda v: pseudonym(v, key))))
    joined = F.array_join(F.zip_with(F.split(text, ANY, -1), "new", lambda before, new: F.concat(before, F.coalesce(new, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda c: c))
    kept = [F.col(f"row.`{c}`") for c in documents.columns if c != "n_replaced"]
    return (rows.withColumn("row", F.col("row").withField("text", F.when(F.size("found") > 0, joined).otherwise(text)))
            .select(*kept, F.when(F.col("found").isNull(), 0).otherwise(changed).alias("n_replaced")))


def pseudonymised_documents(spark: SparkSession, root: str, key: str = "change this key") -> DataFrame:
    """Every document with its personal values replaced."""
    return pseudonymise(read(spark, root, "documents").select("doc_id", "text"), key)
