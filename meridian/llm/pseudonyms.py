"""Replace personal numbers, dates and addresses by pseudonyms of the same form.

A value is first validated (a card number by its check digit, a date by the calendar, an address
by its octets).  It is then encrypted within its own format by a Feistel network: the value is
split in two parts, and each round adds a keyed hash of one part to the other, modulo the size of
that part.  This permutes all values of the format, so equal values get equal pseudonyms in every
document, different ones stay different, and the holder of the key can reverse it.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.matches import let, rewrite_matches
from meridian.llm.text import read_documents, whole

ROUNDS = 8
# Session setting that holds the key.
KEY_CONF = "spark.meridian.pseudonym.key"

DATE_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_YEAR_LAST = r"[0-9]{1,2}([/.])[0-9]{1,2}\1[0-9]{4}"
IPV4 = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
CARD = r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
PHONE = (r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
         r"|\+[0-9]{1,3}(?:[ .-]?[0-9]){7,12}")
NUMBERS = (r"(?=[0-9+(])(?<![0-9A-Za-z])(?:" + "|".join([
    DATE_ISO, DATE_YEAR_LAST, IPV4, SOCIAL, CARD, PHONE]) + r")(?![0-9A-Za-z])")
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"

# Any 400 years in a row have 146,097 days, which is 189 x 773.
CYCLE_START, CYCLE_YEARS, DATE_PARTS = 1800, 400, (189, 773)
# Of these, 88,497 = 9 x 9,833 come after the 12th of their month.
LATE_DATE_PARTS = (9, 9833)


def _keyed(key: str, *parts: Column) -> Column:
    """A keyed hash as a non-negative number below 2^60."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """Permute the pairs ``0 <= left < sizes[0]``, ``0 <= right < sizes[1]``; a struct ``(l, r)``."""
    n_left, n_right = (s.cast("bigint") for s in sizes)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r")),
        lambda a, i: F.when(i % 2 == 1, F.struct(
            ((a["l"] + _keyed(key, F.lit(kind), i, a["r"])) % n_left).alias("l"), a["r"].alias("r")))
        .otherwise(F.struct(a["l"].alias("l"),
                            ((a["r"] + _keyed(key, F.lit(kind), i, a["l"])) % n_right).alias("r"))))


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (at least 2)."""
    size = F.length(digits)
    head = F.floor(size / 2).cast("int")
    tail = size - head
    # The length is part of the value's format, so each length has a permutation of its own.
    parts = feistel(F.substring(digits, F.lit(1), head), F.substring(digits, head + 1, tail),
                    (F.pow(F.lit(10), head), F.pow(F.lit(10), tail)), key, kind)
    return let(parts, lambda p: F.concat(
        F.lpad(p["l"].cast("string"), head, F.lit("0")), F.lpad(p["r"].cast("string"), tail, F.lit("0"))))


def _luhn_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1))
        .otherwise(d.cast("int"))), F.lit(0), lambda a, d: a + d)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _in_form_of(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    def filled(new: Column) -> Column:
        def step(a: Column, c: Column) -> Column:
            is_digit = c.between("0", "9")
            return F.struct(F.concat(a["out"], F.when(is_digit, F.substring(new, a["next"], F.lit(1))).otherwise(c)).alias("out"),
                            (a["next"] + is_digit.cast("int")).alias("next"))

        return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
                           step, lambda a: a["out"])

    return let(digits, filled)


def _cycle_start(day: Column) -> Column:
    return F.make_date(F.lit(CYCLE_START) + F.floor((F.year(day) - CYCLE_START) / CYCLE_YEARS).cast("int") * CYCLE_YEARS,
                       F.lit(1), F.lit(1))


def _permuted(n: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """Another number below the product of ``sizes``."""
    return let(feistel(F.floor(n / sizes[1]), n % sizes[1], tuple(F.lit(s) for s in sizes), key, kind),
               lambda p: (p["l"] * sizes[1] + p["r"]).cast("int"))


def _date(value: Column, day: Column, pattern: str, key: str) -> Column:
    """The pseudonym of a date within its cycle of 400 years; a day that does not exist stays as it is."""
    start = _cycle_start(day)
    moved = F.date_format(F.date_add(start, _permuted(F.datediff(day, start), DATE_PARTS, key, "date")), pattern)
    return F.when(day.isNotNull(), _in_form_of(value, _digits(moved))).otherwise(value)


def late_day(start: Column, n: Column) -> Column:
    """The date after the 12th of its month that ``n`` other such dates since ``start``, a first of January, precede."""
    def before(month: Column) -> Column:
        return F.datediff(F.add_months(start, month), start) - 12 * month

    # Months have 18.4 such days on average, so the quotient is at most one month off.
    near = F.floor(n * (12 * CYCLE_YEARS) / (LATE_DATE_PARTS[0] * LATE_DATE_PARTS[1])).cast("int")
    month = F.array_max(F.filter(F.array(near - 1, near, near + 1), lambda m: before(m) <= n))
    return let(month, lambda m: F.date_add(F.add_months(start, m), n - before(m) + 12))


def _month_first_date(value: Column, day: Column, key: str) -> Column:
    """The pseudonym of a date after the 12th: another such date, which cannot be read day first either."""
    start = _cycle_start(day)
    n = F.datediff(day, start) - 12 * ((F.year(day) - F.year(start)) * 12 + F.month(day))
    moved = let(_permuted(n, LATE_DATE_PARTS, key, "month-first date"), lambda m: late_day(start, m))
    return F.when(day.isNotNull(), _in_form_of(value, _digits(F.date_format(moved, "MMddyyyy")))).otherwise(value)


def _year_last_date(value: Column, key: str) -> Column:
    """The pseudonym of a date read day first or, where that is none, month first; days and months may have one digit."""
    def day(full: Column, day_at: int, month_at: int) -> Column:
        return F.try_to_date(F.concat_ws("-", F.substring(full, 7, 4), F.substring(full, month_at, 2), F.substring(full, day_at, 2)), "yyyy-MM-dd")

    def moved(full: Column) -> Column:
        return F.when(day(full, 1, 4).isNotNull(), _date(full, day(full, 1, 4), "ddMMyyyy", key)).otherwise(
            _month_first_date(full, day(full, 4, 1), key))

    full = F.regexp_replace(value, "(?<![0-9])(?=[0-9][/.])", "0")
    exists = lambda f: day(f, 1, 4).isNotNull() | day(f, 4, 1).isNotNull()
    return let(full, lambda f: F.when(~exists(f), value).when(f == value, moved(f)).otherwise(
        F.regexp_replace(moved(f), "0(?=[0-9][/.])", "")))


def _address(value: Column, key: str) -> Column:
    """The pseudonym of an IPv4 address; octets above 255 make it none."""
    octets = F.transform(F.split(value, "[.]"), lambda x: x.cast("int"))
    size = F.lit(65536)
    moved = let(
        feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (size, size), key, "address"),
        lambda p: F.concat_ws(".", *[x.cast("string") for side in ("l", "r")
                                     for x in (F.floor(p[side] / 256), p[side] % 256)]))
    return F.when(F.array_max(octets) <= 255, moved).otherwise(value)


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the check digit of the new number."""
    digits = _digits(value)
    moved = let(
        _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card"),
        lambda d: F.concat(d, ((10 - _luhn_sum(F.concat(d, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(_luhn_sum(digits) % 10 == 0, _in_form_of(value, moved)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code in front stays; the other digits are permuted."""
    code = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .-])[ .-]", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _in_form_of(rest, _permuted_digits(_digits(rest), key, "phone")))


def number_pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``NUMBERS``, in its form; an invalid one stays as it is."""
    def is_a(pattern: str) -> Column:
        return F.rlike(value, F.lit(f"^(?:{pattern})$"))

    return (F.when(is_a(DATE_ISO), _date(value, F.try_to_date(value, "yyyy-MM-dd"), "yyyyMMdd", key))
            .when(is_a(DATE_YEAR_LAST), _year_last_date(value, key))
            .when(is_a(IPV4), _address(value, key))
            .when(is_a(SOCIAL), _in_form_of(value, _permuted_digits(_digits(value), key, "social")))
            .when(is_a(CARD), _card(value, key))
            .otherwise(_phone(value, key)))


def email_pseudonym(value: Column, key: str) -> Column:
    """An address in a reserved domain, named by a keyed hash of the whole address in lower case."""
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lower(value), F.lit(key)), 256), 1, 20),
                    F.lit("@example.org"))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; other columns stay.

    Covers card numbers, phone numbers, social security numbers, IPv4 addresses, dates written
    with digits, and e-mail addresses.  A null text stays null, an empty one empty.
    """
    text = F.col(text_col)
    named = F.when(F.contains(text, F.lit("@")), rewrite_matches(text, EMAIL, lambda m: email_pseudonym(m, key))).otherwise(text)
    return docs.withColumn(text_col, named).withColumn(
        text_col, rewrite_matches(text, NUMBERS, lambda m: number_pseudonym(m, key)))


def session_key(spark: SparkSession) -> str:
    """The key in the session's settings; where there is none, a random one that the session keeps.

    Set a key of your own to get the same pseudonyms in later sessions, or to reverse them.
    """
    if spark.conf.get(KEY_CONF, None) is None:
        spark.conf.set(KEY_CONF, token_hex(32))
    return spark.conf.get(KEY_CONF)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with personal data replaced, and whether its text changed."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", F.col("text").alias("_before"))
    return pseudonymize(docs, session_key(spark)).select(
        "doc_id", "text", (whole("text") != whole("_before")).alias("changed"))
