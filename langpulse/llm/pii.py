"""Replace personal data by keyed pseudonyms of the same format.

Only DataFrame functions run here. A match is checked (card numbers by their
check digit, addresses and dates by their ranges), reduced to a string over a
fixed alphabet, and permuted there by a Feistel network: one half is shifted
by a keyed hash of the other, eight times in turn. So every value has exactly
one pseudonym under a key, equal values stay equal in all documents whatever
their punctuation, and whoever has the key can undo it. The pseudonym gets the
punctuation of the original, and a card number a correct check digit.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.sources.tables import read_table

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
IP = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
PHONE = (r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
         r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,4}(?![0-9])")
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
#: Card numbers as they are usually grouped; only these are looked for behind other digits.
GROUPED = r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"
OTHERS = "|".join([EMAIL, IP, DATE, SOCIAL, PHONE])
#: A cheap first test: texts without any of these hold no match.
HINT = r"@|[0-9][ ().-]{0,2}[0-9][ ().-]{0,2}[0-9][ ().-]{0,2}[0-9]"

KINDS = ("email", "ip", "date", "social", "phone", "card")
DIGITS, HEX, NAME = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789"
ROUNDS = 8
KEY_SETTING = "spark.langpulse.pseudonymKey"
#: Dates from 1830-01-01 on that have a pseudonym among themselves.
FIRST_DAY, N_DAYS = "1830-01-01", 100_000


def letters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def permute(value: Column, alphabet: str, key: str) -> Column:
    """A keyed permutation of all strings of the value's length; characters outside the alphabet stay."""
    half = F.floor(F.char_length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), half).alias("a"),
                      F.substring(value, half + 1, F.char_length(value)).alias("b"))

    def turn(pair: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(alphabet), number, pair["b"]), 256)

        def shift(c: Column, i: Column) -> Column:
            place = F.instr(F.lit(alphabet), c)
            by = F.conv(F.substring(digest, 2 * (i % 32) + 1, F.lit(2)), 16, 10).cast("int")
            return F.when(place == 0, c).otherwise(
                F.substring(F.lit(alphabet), (place - 1 + by) % len(alphabet) + 1, F.lit(1)))

        return F.struct(pair["b"].alias("a"), F.array_join(F.transform(letters(pair["a"]), shift), "").alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda p: F.concat(p["a"], p["b"]))


def permute_social(digits: Column, key: str) -> Column:
    """A keyed permutation of all valid social security numbers, given as nine digits.

    Area, group and serial number are counted among their valid values, and each
    in turn is shifted by a keyed hash of the other two.
    """
    def part(start: int, size: int) -> Column:
        return F.substring(digits, start, size).try_cast("bigint")

    # Areas run from 001 to 899 without 666, groups from 01, serial numbers from 0001.
    area = part(1, 3)
    sizes = {"area": 898, "group": 99, "serial": 9999}
    start = F.struct((area - F.when(area > 666, 2).otherwise(1)).alias("area"), (part(4, 2) - 1).alias("group"),
                     (part(6, 4) - 1).alias("serial"))

    def turn(number: Column, step: Column) -> Column:
        now = {name: number[name] for name in sizes}
        for name, size in sizes.items():
            digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(name), step, *[v for n, v in now.items() if n != name]), 256)
            now[name] = (now[name] + F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")) % size
        return F.struct(*[v.alias(n) for n, v in now.items()])

    def text(number: Column) -> Column:
        area = number["area"] + F.when(number["area"] >= 665, 2).otherwise(1)
        return F.concat(*[F.lpad(v.cast("string"), n, "0") for v, n in ((area, 3), (number["group"] + 1, 2), (number["serial"] + 1, 4))])

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, text)


def check_sum(digits: Column, doubled_from: int) -> Column:
    """The sum of a card number's digits from the right, every second one doubled, starting at that place."""
    def value(c: Column, i: Column) -> Column:
        d = c.cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.when(i % 2 == doubled_from, twice).otherwise(d)

    return F.aggregate(F.transform(letters(F.reverse(digits)), value), F.lit(0), lambda a, b: a + b)


def refill(value: Column, digits: Column) -> Column:
    """The value with its digits replaced, in order, and its punctuation kept."""
    def put(text: Column, digit: Column) -> Column:
        at = F.instr(text, "#")
        return F.concat(F.substring(text, F.lit(1), at - 1), digit, F.substring(text, at + 1, F.char_length(text)))

    return F.aggregate(letters(digits), F.regexp_replace(value, "[0-9]", "#"), put)


def card_numbers(text: Column) -> Column:
    """The card numbers in a text, also where an expiry date, a security code or other digits stand next to them.

    From the start of a run of digits, the longest part that ends at a separator and has a correct check
    digit counts, unless it cuts a number in the usual groups that starts later.
    """
    def correct(value: Column) -> Column:
        return check_sum(F.regexp_replace(value, "[^0-9]", ""), 1) % 10 == 0

    later = F.filter(F.regexp_extract_all(text, F.lit(rf"(?<=[0-9][ -])(?=({GROUPED}))"), 1), correct)
    runs = F.regexp_extract_all(text, F.lit(rf"(?<![0-9][ -])(?=({CARD}))"), 1)

    def longest(run: Column) -> Column:
        parts = F.array(*[F.regexp_extract(run, rf"^[0-9](?:[ -]?[0-9]){{{n - 1}}}(?![0-9])", 0) for n in range(19, 12, -1)])
        whole = lambda part: ~F.exists(later, lambda card: run.contains(card) & ~part.contains(card))
        return F.get(F.filter(parts, lambda part: (part != "") & correct(part) & whole(part)), F.lit(0))

    return F.array_distinct(F.concat(F.array_compact(F.transform(runs, longest)), later))


def kind_of(value: Column) -> Column:
    """The kind of a match, or null if it isn't a valid one."""
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    digits = F.regexp_replace(value, "[^0-9]", "")
    day = F.try_to_date(value, "yyyy-MM-dd")
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(value.contains("@"), "email")
            .when(whole(IP), F.when(F.forall(octets, lambda o: o < 256), "ip"))
            .when(whole(DATE), F.when(F.datediff(day, F.lit(FIRST_DAY)).between(0, N_DAYS - 1), "date"))
            .when(whole(SOCIAL), F.when(~value.rlike("^(?:000|666|9)|-00-|-0000$"), "social"))
            .when(whole(PHONE), "phone")
            .when(check_sum(digits, 1) % 10 == 0, "card"))


def pseudonym(value: Column, kind: Column, key: str) -> Column:
    """The pseudonym of a value of that kind; without a kind, the value itself."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.char_length(digits)
    name, site = F.lower(F.substring_index(value, "@", 1)), F.substring_index(value, "@", -1)
    octets = F.transform(F.split(value, r"\."), lambda o: F.lpad(F.lower(F.hex(o.cast("int"))), 2, "0"))
    hidden = permute(F.array_join(octets, ""), HEX, key)
    address = F.transform(F.array(*map(F.lit, (1, 3, 5, 7))),
                          lambda i: F.conv(F.substring(hidden, i, F.lit(2)), 16, 10))
    day = F.lpad(F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY)).cast("string"), 5, "0")
    local = F.greatest(n - 10, F.lit(0))  # a country code stays
    phone = F.concat(F.substring(digits, F.lit(1), local), permute(F.substring(digits, local + 1, n), DIGITS, key))
    body = permute(F.substring(digits, F.lit(1), n - 1), DIGITS, key)
    card = F.concat(body, ((10 - check_sum(body, 0) % 10) % 10).cast("string"))
    return (F.when(kind == "email", F.concat(permute(name, NAME, key), F.lit("@"), site))
            .when(kind == "ip", F.array_join(address, "."))
            .when(kind == "date", F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day, DIGITS, key).cast("int")).cast("string"))
            .when(kind == "social", refill(value, permute_social(digits, key)))
            .when(kind == "phone", refill(value, phone))
            .when(kind == "card", refill(value, card))
            .otherwise(value))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text and found (array of kind and pseudonym) for every row of ``docs`` (doc_id, text).

    Finds e-mail addresses, IPv4 addresses, ISO dates, social security
    numbers, phone numbers with separators, and card numbers with a correct
    check digit. Other numbers stay. A null text stays null, with nothing
    found. Repeated rows get the same result; an empty table gives no rows.
    """
    hit = F.col("text").rlike(HINT)
    cards = F.when(hit & F.col("text").rlike(CARD), card_numbers(F.col("text")))
    pattern = F.when(F.size("cards") > 0, F.concat(
        F.lit(OTHERS + "|(?<![0-9])(?:"), F.array_join("cards", "|"), F.lit(")(?![0-9])"))).otherwise(OTHERS)
    raw = F.when(hit, F.regexp_extract_all("text", F.col("pattern"), 0))
    judged = F.transform("raw", lambda v: F.struct(v.alias("value"), kind_of(v).alias("kind")))
    hidden = F.transform("judged", lambda m: F.struct(m["kind"].alias("kind"), pseudonym(m["value"], m["kind"], key).alias("value")))
    parts = F.split("text", F.col("pattern"), -1)
    joined = F.concat(F.array_join(F.zip_with(
        F.slice(parts, 1, F.size("hidden")), "hidden", lambda p, m: F.concat(p, m["value"])), ""),
        F.element_at(parts, -1))
    rows = docs.select("doc_id", "text", cards.alias("cards")).select("doc_id", "text", pattern.alias("pattern"))
    rows = rows.select("doc_id", "text", "pattern", raw.alias("raw"))
    some = rows.select("doc_id", "text", "pattern", F.when(F.size("raw") > 0, F.col("raw")).alias("raw")).withColumn(
        "judged", judged).withColumn("hidden", hidden)
    found = F.filter("hidden", lambda m: m["kind"].isNotNull())
    return some.select("doc_id", F.when(F.col("hidden").isNull(), F.col("text")).otherwise(joined).alias("text"),
                       F.coalesce(found, F.array().cast("array<struct<kind:string,value:string>>")).alias("found"))


def private_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data, and their number by kind.

    The key is the session's setting ``spark.langpulse.pseudonymKey``. Without it, a new random
    key is drawn, so that nobody can undo the pseudonyms or link them with those of another run.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    out = pseudonymize(read_table(spark, tables_dir, "documents"), key)

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return out.select("doc_id", "text", *map(count, KINDS))
