"""Format-preserving pseudonyms for personal numbers and dates, as Spark expressions.

A keyed Feistel network permutes every validated value among the values of its
format: a card number stays a valid card number, a date a date. The same value
gets the same pseudonym in every document, so records stay linked.
"""

from __future__ import annotations

import os
from calendar import monthrange
from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.sources.tables import read_input

_ROUNDS = 10
#: Dates move within spans of so many years, of which one begins in 1900.
_SPAN_YEARS = 200
_DAYS = [(month, day) for month in range(1, 13) for day in range(1, monthrange(1900, month)[1] + 1)]

_GROUPED = r"\d{4}(?:[ -]\d{4}){3}"
_CARD = rf"(?:{_GROUPED}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}|\d{{13,19}})"
#: Four groups of four digits and a last group, which may belong to the card or stand beside it.
_FIVE_GROUPS = rf"{_GROUPED}[ -]\d{{3,4}}(?![ -]?\d)"

#: What may be personal data, by kind. Cards in other groups are looked for only where no usual one follows. Dates are written year first, or day or month first.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "date": r"\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "card": rf"{_FIVE_GROUPS}|{_CARD}|(?!(?:\d{{1,18}}[ -]){{1,18}}{_CARD}(?!\w))\d(?:[ -]?\d){{12,18}}",
    "phone": r"(?:\+1[ .-]?)?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}",
    "phone_abroad": r"\+[1-9](?:[ .-]?(?:\(\d{1,4}\)|\d)){7,14}|0\d{2,4}[ -]\d{3,4}[ -]?\d{3,4}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
}
#: A date may be followed by a time of day.
_END = r"(?:(?!\w)|(?<=\d{4}-\d{2}-\d{2})(?=T\d{2}:))"
_ANY = r"(?<![\w+])(?:" + "|".join(PATTERNS.values()) + ")" + _END


def permuted(high: Column, low: Column, high_size: Column | int, low_size: Column | int, key: str, kind: Column | str) -> Column:
    """A keyed permutation of the pairs below ``(high_size, low_size)``, as ``struct<high, low>``.

    Each round adds a keyed hash of one half to the other, which can be undone,
    so no two values get the same pseudonym.
    """

    def mixed(number: Column, other: Column, turn: Column, size: Column | int) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), other.cast("string")), 256)
        return F.pmod(number + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long"), F.lit(size))

    def turn(state: Column, number: Column) -> Column:
        even = number % 2 == 0
        return F.struct(
            F.when(even, mixed(state.high, state.low, number, high_size)).otherwise(state.high).alias("high"),
            F.when(even, state.low).otherwise(mixed(state.low, state.high, number, low_size)).alias("low"),
        )

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _padded(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order and everything else left in place."""
    at = lambda i: F.length(_digits(F.substr(value, F.lit(1), i)))
    char = lambda i: F.substr(value, i, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(char(i).rlike(r"\d"), F.substr(digits, at(i), F.lit(1))).otherwise(char(i))), "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A permutation of the numbers with as many digits as ``digits``, 2 to 30."""
    width = F.length(digits)
    left = F.floor(width / 2).cast("int")
    size = lambda places: F.rpad(F.lit("1"), places + 1, F.lit("0")).cast("long")
    padded = lambda number, places: F.lpad(number.cast("string"), places, F.lit("0"))
    pair = permuted(F.left(digits, left), F.right(digits, width - left), size(left), size(width - left), key, F.concat(F.lit(kind), width.cast("string")))
    return _once(pair, lambda p: F.concat(padded(p.high, left), padded(p.low, width - left)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right doubled; a multiple of 10 for a valid card number."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (i % 2 + 1))
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n - F.when(n > 9, 9).otherwise(0))


def _card(value: Column, key: str) -> Column:
    """The first valid card number in ``value`` renumbered; a group beside it stays."""
    part = lambda before, card, after: F.struct(before.alias("before"), card.alias("card"), after.alias("after"))
    none, width = F.lit(""), F.lit(19)
    whole = part(none, value, none)
    first = part(none, F.left(value, width), F.substr(value, width + 1))
    last = part(F.left(value, F.length(value) - width), F.right(value, width), none)
    parts = F.when(value.rlike(f"^{_FIVE_GROUPS}$"), F.filter(F.array(first, last, whole), lambda p: p.card.rlike(f"^(?:{_GROUPED}|{_FIVE_GROUPS})$"))).otherwise(F.array(whole))
    valid = F.filter(parts, lambda p: F.length(_digits(p.card)).between(13, 19) & (luhn_sum(_digits(p.card)) % 10 == 0))
    return F.get(F.transform(F.slice(valid, 1, 1), lambda p: F.concat(p.before, _renumbered(p.card, key), p.after)), F.lit(0))


def _renumbered(value: Column, key: str) -> Column:
    """Card numbers keep their first digit and get a new check digit."""
    digits = _digits(value)
    body = F.concat(F.left(digits, F.lit(1)), _permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    renumbered = _once(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return _refilled(value, renumbered)


def _phone(value: Column, key: str) -> Column:
    """The first digits of area and exchange stay, since others aren't allowed there."""
    digits = F.right(_digits(value), F.lit(10))
    free = _permuted_digits(F.concat(F.substring(digits, 2, 2), F.substring(digits, 5, 6)), key, "phone")
    new = F.concat(F.substring(digits, 1, 1), F.substring(free, 1, 2), F.substring(digits, 4, 1), F.substring(free, 3, 6))
    return _refilled(value, F.concat(F.when(F.length(_digits(value)) == 11, "1").otherwise(""), new))


def _phone_abroad(value: Column, key: str) -> Column:
    """The first three digits stay, which hold the country's code, or the first two of a number that begins with 0."""
    digits = _digits(value)
    kept = F.when(value.startswith("+"), 3).otherwise(2)
    return F.when(F.length(digits).between(8, 15), _refilled(value, F.concat(F.left(digits, kept), _permuted_digits(F.substr(digits, kept + 1), key, "phone"))))


def iban_remainder(iban: Column) -> Column:
    """Remainder by 97 of an account number without spaces, its letters read as 10 to 35; 1 for a valid one."""
    signs = F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), "")
    return F.aggregate(signs, F.lit(0), lambda rest, c: F.when(c.rlike(r"\d"), rest * 10 + F.try_to_number(c, F.lit("9")).cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97)


def _iban(value: Column, key: str) -> Column:
    """Country and letters stay, digits change and the check digits are computed anew. What is no account number may still hold a card number."""
    account = F.substr(value, F.lit(5))
    moved = _refilled(account, _permuted_digits(_digits(account), key, "iban"))
    country = F.left(value, F.lit(2))
    check = lambda a: 98 - iban_remainder(F.concat(country, F.lit("00"), F.replace(a, F.lit(" "), F.lit(""))))
    renewed = _once(moved, lambda a: F.concat(country, _padded(check(a), 2), a))
    beside = F.substr(value, F.lit(6))
    card = F.when(beside.rlike(f"^(?:{PATTERNS['card']})$"), F.concat(F.left(value, F.lit(5)), _card(beside, key)))
    valid = (iban_remainder(F.replace(value, F.lit(" "), F.lit(""))) == 1) & (F.length(_digits(account)) >= 2)
    return F.when(valid, renewed).otherwise(card)


def _ssn(value: Column, key: str) -> Column:
    area, group, serial = (part.cast("int") for part in (F.substring(value, 1, 3), F.substring(value, 5, 2), F.substring(value, 8, 4)))
    new = permuted(group - 1, serial - 1, 99, 9999, key, "ssn")
    return F.when((area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0), F.concat_ws("-", F.substring(value, 1, 3), _padded(new.high + 1, 2), _padded(new.low + 1, 4)))


def _ip(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    new = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 1 << 16, 1 << 16, key, "ip")
    return F.when(F.forall(parts, lambda p: p < 256), F.concat_ws(".", *((F.floor(half / 256) if first else half % 256).cast("string") for half in (new.high, new.low) for first in (True, False))))


def _moved_date(date: Column, key: str) -> Column:
    """A permutation of dates within their two centuries.

    Days up to the 12th stay below the 13th and later ones above, so that a date
    whose day could be a month never meets one whose day could not. A leap day
    moves to another leap year.
    """
    year, place = F.year(date), F.pmod(F.year(date) - 1900, F.lit(_SPAN_YEARS))
    start = year - place

    def among(days: list[tuple[int, int]]) -> Column:
        names = F.array(*(F.lit(f"-{month:02}-{day:02}") for month, day in days))
        at = F.array_position(names, F.date_format(date, "-MM-dd")) - 1
        return _once(permuted(place, at, _SPAN_YEARS, len(days), key, f"date{len(days)}"), lambda new: F.concat(_padded(start + new.high, 4), F.get(names, new.low.cast("int"))))

    # Every fourth year but the first; the one in the middle is a leap year in every other span.
    short = F.when(F.pmod(start, F.lit(400)) == 300, 0).otherwise(1)
    rank = F.floor(place / 4) - 1
    rank = rank - F.when((short == 1) & (rank > 24), 1).otherwise(0)
    leap = permuted(F.floor(rank / (7 + short)), rank % (7 + short), 7 - short, 7 + short, key, "leap day")
    fourth = _once(_once(leap, lambda new: new.high * (7 + short) + new.low), lambda r: r + 1 + F.when((short == 1) & (r >= 24), 1).otherwise(0))
    moved = F.when(F.date_format(date, "MM-dd") == "02-29", F.concat(_padded(start + 4 * fourth, 4), F.lit("-02-29")))
    return moved.when(F.dayofmonth(date) <= 12, among([d for d in _DAYS if d[1] <= 12])).otherwise(among([d for d in _DAYS if d[1] > 12])).cast("date")


def _date(value: Column, key: str) -> Column:
    """Dates of the years 100 to 9899. With slashes the month comes first where both orders are possible."""
    forms = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy")
    read = F.coalesce(*(F.when(F.try_to_date(value, form).isNotNull(), F.struct(F.try_to_date(value, form).alias("date"), F.lit(form).alias("form"))) for form in forms))
    written = lambda date, form: F.coalesce(*(F.when(form == f, F.date_format(date, f)) for f in forms))
    return _once(read, lambda r: F.when(F.year(r.date).between(100, 9899), _once(_moved_date(r.date, key), lambda moved: written(moved, r.form))))


def _email(value: Column, key: str) -> Column:
    """Addresses have no number format; they become a keyed name at a reserved domain."""
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 16), F.lit("@example.invalid"))


_PSEUDONYMS: dict[str, Callable[[Column, str], Column]] = {"email": _email, "date": _date, "ssn": _ssn, "ip": _ip, "card": _card, "phone": _phone, "phone_abroad": _phone_abroad, "iban": _iban}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value, or NULL if it is not valid in the format it resembles."""
    new = F.lit(None).cast("string")
    for kind, rule in reversed(_PSEUDONYMS.items()):
        new = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), rule(value, key)).otherwise(new)
    return new


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text_col`` replaced, and ``n_replaced``, how many there were.

    Whole texts are searched. What fails validation stays as it is. NULL and
    empty texts are unchanged and count 0. A column named ``n_replaced`` is
    replaced; others are kept.
    """
    text = F.col(text_col)
    values = F.transform(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)), lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    found = F.when(text.rlike(_ANY), values).otherwise(F.array().cast("array<struct<old:string,new:string>>"))
    between = F.split(text, _ANY, -1)
    marker = "_values" + "_" * max(map(len, docs.columns))
    after = F.concat(F.transform(marker, lambda v: F.coalesce(v.new, v.old)), F.array(F.lit("")))
    rebuilt = F.array_join(F.zip_with(between, after, lambda a, b: F.concat(a, b)), "")
    marked = docs.withColumn(marker, found)
    return marked.withColumns({text_col: F.when(F.size(marker) > 0, rebuilt).otherwise(text), "n_replaced": F.size(F.filter(marker, lambda v: v.new.isNotNull())).cast("long")}).drop(marker)


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by linkable pseudonyms.

    Without ``key``, it comes from the environment variable PSEUDONYM_KEY. If that
    is unset, each call makes a new one, and its pseudonyms can't be linked to others.
    """
    secret = key or os.environ.get("PSEUDONYM_KEY") or token_hex(32)
    return pseudonymised(read_input(spark, data_dir, "documents").select("doc_id", "text"), secret)
