"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same form.

Payment cards, phone numbers, IPv4 addresses and dates are found by their form,
validated, and permuted by a Feistel network within that form: a card becomes
another card with a right check digit, a date another date. Equal values get
equal pseudonyms in every document, different values different ones, and the
key's owner can undo them. E-mail names, access keys and hexadecimal secrets
have no fixed range to permute; a keyed digest of the same form replaces them.

Everything is an expression of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.expressions import with_value

ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ACCESS_KEY = r"\bA[KS]IA[0-9A-Z]{16}\b"
SECRET = r"\b(?i:password|passwd|secret|token|api_key) ?[=:] ?\"?(?=[a-fA-F]*[0-9])[0-9a-fA-F]{12,64}\b"
ISO_DATE = r"(?<![\w.-])\d{4}-\d{2}-\d{2}(?![\w-])"
DOTTED_DATE = r"(?<![\w.-])\d{2}\.\d{2}\.\d{4}(?![\w-])"
SLASHED_DATE = r"(?<![\w/])\d{2}/\d{2}/\d{4}(?![\w/])"
IPV4 = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
# Groups are fixed where a country fixes them, so that a number after the phone or card is not drawn in.
PHONE = (r"(?<![\w+])\+(?:1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
         r"|[2-9]\d{0,2}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3})(?!\d)")
# Country codes of one and two digits; all others have three.
COUNTRY_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
CARD = r"(?<![\w.+-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"

# Where two forms could start at the same place, the earlier one is taken.
FORMS = (EMAIL, ACCESS_KEY, SECRET, ISO_DATE, DOTTED_DATE, SLASHED_DATE, IPV4, PHONE, CARD)
ANY_FORM = "|".join(FORMS)
# Every form holds one of these; most texts do not and need no closer look.
SOME_SIGN = "[0-9@]|A[KS]IA"

# Days from 1900-01-01 to 2099-12-31, as a product of the two halves' ranges.
FIRST_DAY, DAY_RANGES = "1900-01-01", (17, 4297)


def permuted(left: Column, left_range: Column | int, right: Column, right_range: Column | int,
             key: str, form: str) -> Column:
    """The pair (left, right) under a keyed permutation of its ranges, as a struct a, b.

    Each round adds to one half a keyed digest of the other, so every round,
    and with it the whole, can be undone.
    """

    def digest(half: Column, turn: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), F.lit(form), turn.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(seed, 256), 1, 15), 16, 10).cast("long")

    def turned(pair: Column, turn: Column) -> Column:
        return F.when(turn % 2 == 1, F.struct(
            ((pair["a"] + digest(pair["b"], turn)) % left_range).alias("a"), pair["b"].alias("b"))).otherwise(
            F.struct(pair["a"].alias("a"), ((pair["b"] + digest(pair["a"], turn)) % right_range).alias("b")))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned)


def permuted_digits(digits: Column, key: str, form: str) -> Column:
    """A string of 2 to 36 digits as another of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = permuted(F.substr(digits, F.lit(1), half), power(half), F.substr(digits, half + 1, rest), power(rest),
                    key, form)
    return with_value(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"),
                                               F.lpad(p["b"].cast("string"), rest, "0")))


def only_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def laid_out(found: Column, digits: Column) -> Column:
    """``found`` with its digits exchanged in order for those of ``digits``, separators kept."""
    at = lambda i: F.length(only_digits(F.substr(found, F.lit(1), i)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), lambda i: F.when(
        F.substr(found, i, F.lit(1)).between("0", "9"), F.substr(digits, at(i), F.lit(1))).otherwise(
        F.substr(found, i, F.lit(1)))), "")


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number; right numbers have a multiple of ten."""

    def added(total: Column, i: Column) -> Column:
        value = F.substr(digits, i, F.lit(1)).cast("int") * (1 + (F.length(digits) - i) % 2)
        return total + F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), added)


def card_pseudonym(found: Column, key: str) -> Column:
    """Another card number of the same issuer digit and length; numbers with a wrong check digit stay."""

    def replaced(digits: Column) -> Column:
        inner = permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card")
        body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), inner)
        return with_value(body, lambda b: F.concat(
            b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))

    return with_value(only_digits(found), lambda d: F.when(
        (luhn_sum(d) % 10 == 0) & d.rlike("[1-9]"), laid_out(found, replaced(d))).otherwise(found))


def phone_pseudonym(found: Column, key: str) -> Column:
    """Another number of the same country, the same however the number is written.

    The first digit after the country code stays, so none begins with 0 anew.
    """

    def replaced(digits: Column) -> Column:
        kept = F.length(F.regexp_extract(digits, COUNTRY_CODE, 0)) + 1
        return F.concat(F.substr(digits, F.lit(1), kept),
                        permuted_digits(F.substr(digits, kept + 1, F.length(digits) - kept), key, "phone"))

    return with_value(only_digits(found), lambda d: laid_out(found, replaced(d)))


def address_pseudonym(found: Column, key: str) -> Column:
    """Another IPv4 address; strings with a part over 255 stay."""
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("int"))
    pair = lambda p: permuted(p[0] * 256 + p[1], 65536, p[2] * 256 + p[3], 65536, key, "ip")
    dotted = lambda q: F.concat_ws(".", *(F.floor(q[h] / 256).cast("string") if high else (q[h] % 256).cast("string")
                                          for h in ("a", "b") for high in (True, False)))
    return with_value(parts, lambda p: F.when(
        F.array_max(p) <= 255, with_value(pair(p), dotted)).otherwise(found))


def date_pseudonym(found: Column, pattern: str, key: str) -> Column:
    """Another day from 1900 to 2099 in the same notation; impossible and other dates stay."""
    high, low = DAY_RANGES
    first = F.lit(FIRST_DAY).cast("date")

    def replaced(day: Column) -> Column:
        moved = permuted(F.floor(day / low), high, day % low, low, key, "date")
        return with_value(moved, lambda p: F.date_format(F.date_add(first, (p["a"] * low + p["b"]).cast("int")), pattern))

    number = F.datediff(F.try_to_timestamp(found, F.lit(pattern)).cast("date"), first)
    return with_value(number, lambda n: F.when(n.between(0, high * low - 1), replaced(n)).otherwise(found))


def digest_pseudonym(found: Column, key: str) -> Column:
    """The hexadecimal digest that stands for a value without a fixed range."""
    return F.sha2(F.concat_ws("|", F.lit(key), found), 256)


def secret_pseudonym(value: Column, key: str) -> Column:
    """Another hexadecimal string of the same length, the same for either case, in capitals if the value has any."""
    digest = F.substr(digest_pseudonym(F.lower(value), key), F.lit(1), F.length(value))
    return F.when(value.rlike("[A-F]"), F.upper(digest)).otherwise(digest)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one string matched by ``ANY_FORM``; what fails its validation stays as it is."""
    whole = lambda form: found.rlike(f"^(?:{form})$")
    return (F.when(found.contains("@"), F.concat(
                F.lit("u"), F.substring(digest_pseudonym(F.lower(found), key), 1, 12), F.lit("@"),
                F.substring_index(found, "@", -1)))
            .when(whole(ACCESS_KEY), F.concat(
                F.substring(found, 1, 4), F.upper(F.substring(digest_pseudonym(found, key), 1, 16))))
            .when(whole(ISO_DATE), date_pseudonym(found, "yyyy-MM-dd", key))
            .when(whole(DOTTED_DATE), date_pseudonym(found, "dd.MM.yyyy", key))
            .when(whole(SLASHED_DATE), with_value(date_pseudonym(found, "MM/dd/yyyy", key), lambda month_first: F.when(
                month_first != found, month_first).otherwise(date_pseudonym(found, "dd/MM/yyyy", key))))
            .when(whole(IPV4), address_pseudonym(found, key))
            .when(whole(PHONE), phone_pseudonym(found, key))
            .when(whole(CARD), card_pseudonym(found, key))
            .when(whole(SECRET), with_value(F.regexp_extract(found, "[0-9a-fA-F]+$", 0), lambda value: F.concat(
                F.substr(found, F.lit(1), F.length(found) - F.length(value)), secret_pseudonym(value, key))))
            .otherwise(found))


def pseudonymised(text: Column, key: str) -> Column:
    """A text with every personal value exchanged for its pseudonym; NULL stays NULL."""
    found = F.regexp_extract_all(text, F.lit(ANY_FORM), F.lit(0))
    between = F.split(text, ANY_FORM, -1)
    rebuilt = F.array_join(F.zip_with(between, F.transform(found, lambda m: pseudonym(m, key)),
                                      lambda before, new: F.concat(before, F.coalesce(new, F.lit("")))), "")
    return F.when(text.rlike(SOME_SIGN) & text.rlike(ANY_FORM), rebuilt).otherwise(text)


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal values in ``text`` replaced; all other columns and rows as they are.

    NULL and empty texts stay. The work is done row by row where the text is
    read, without a shuffle, and gives the same pseudonyms for the same key in
    any run.
    """
    return docs.withColumn("text", pseudonymised(F.col("text"), key))
