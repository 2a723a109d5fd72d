"""Format-preserving pseudonyms for personal data in texts.

Payment cards, bank accounts, phone numbers, social security numbers, network
addresses, dates, e-mail addresses and access keys are found by pattern and
validated (check digits, octets, calendar). Each is then replaced by another value of the
same format: a Feistel network, keyed by a secret, permutes the values of a
format among themselves. The same value gets the same pseudonym in every
document, different values get different ones, and nothing has to be stored or
exchanged between tasks.

A Feistel round shifts every character of one half by a keyed hash of the other
half, within the character's own class (digits, small or capital letters), so
layout and length stay. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline.llm import inputs
from rallyline.operators.evaluate import computed_once

ROUNDS = 6
CARD = r"(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])"
# How cards are printed. Unlike other layouts, these are also found next to further numbers.
PRINTED = r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
CARD_START, CARD_END = r"(?<![\w.])(?<![A-Za-z_]-)", r"(?!\w)(?!-[A-Za-z_])"
PHONE = r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
SOCIAL = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
ADDRESS = r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])"
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Layouts of dates, with Spark's name for each. With slashes the month comes first, unless only the day can.
DATES = {
    r"(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}": ["yyyy-MM-dd"],
    r"[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2}": ["MM/dd/yyyy", "dd/MM/yyyy"],
    r"[0-9]{2}\.[0-9]{2}\.(?:19|20)[0-9]{2}": ["dd.MM.yyyy"],
    rf"[0-9]{{1,2}} {MONTH} (?:19|20)[0-9]{{2}}": ["d MMMM yyyy"],
    rf"{MONTH} [0-9]{{1,2}}, (?:19|20)[0-9]{{2}}": ["MMMM d, yyyy"],
}
DATE = rf"(?<![\w/.-])(?:{'|'.join(DATES)})(?![\w/-])"
ACCOUNT = r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
GROUP = "[0-9A-Fa-f]{1,4}"
ADDRESS_6 = rf"(?<![\w:.]){GROUP}(?:::?{GROUP}){{2,7}}(?![\w:])"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
KEY = (
    r"(?<!\w)(?=[0-9A-Fa-f]{32})(?<=(?i:token|secret|password|passwd|api_key|apikey) ?[=:] ?[\"']?)[0-9A-Fa-f]{32,}(?![\w])"
)
KINDS = {"account": ACCOUNT, "address_6": ADDRESS_6, "card": CARD, "phone": PHONE, "social": SOCIAL, "address": ADDRESS, "date": DATE, "email": EMAIL, "key": KEY}
OTHERS = "|".join(pattern for kind, pattern in KINDS.items() if kind != "card")

DIGITS = "0123456789"
HEX = "0123456789abcdef"
CAPITALS = DIGITS + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHANUMERIC = DIGITS + "abcdefghijklmnopqrstuvwxyz" + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIXED_HEX = DIGITS + "abcdef" + "ABCDEF"
# Days from 1900-01-01 to 2099-12-31: 73,049 = 319 * 229, the moduli of a date's halves.
DATE_HALVES = (319, 229)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it, also for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digest(secret: str, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(secret), F.lit(kind), turn.cast("string"), half.cast("string")), 256)


def _number(digest: Column, place: Column | int) -> Column:
    """The 12-bit number at one of the 21 places of a digest."""
    return F.conv(F.substr(digest, F.lit(3) * place + 1, F.lit(3)), 16, 10).cast("int")


def _shifted(text: Column, digest: Column, alphabet: str) -> Column:
    """Every character of ``text`` moved within its class by the digest; others stay."""

    def move(char: Column, place: Column, keys: Column) -> Column:
        at = F.instr(F.lit(alphabet), char) - 1
        first, size = F.lit(0), F.lit(len(alphabet))
        if alphabet in (ALPHANUMERIC, MIXED_HEX):
            letters = (len(alphabet) - 10) // 2
            first = F.when(at < 10, 0).when(at < 10 + letters, 10).otherwise(10 + letters)
            size = F.when(at < 10, 10).otherwise(letters)
        moved = first + (at - first + _number(keys, place % 21)) % size
        return F.when(at < 0, char).otherwise(F.substr(F.lit(alphabet), moved + 1, F.lit(1)))

    return _once(digest, lambda keys: F.array_join(F.transform(F.split(text, ""), lambda c, i: move(c, i, keys)), ""))


def permuted(text: Column, secret: str, kind: str, alphabet: str) -> Column:
    """``text`` replaced by another text of the same layout, one to one."""
    middle = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substr(text, F.lit(1), middle).alias("a"), F.substr(text, middle + 1).alias("b"))

    def turn(h: Column, i: Column) -> Column:
        # Each half is moved by the other in turn; neither changes its length.
        left = F.when(i % 2 == 0, _shifted(h["a"], _digest(secret, kind, i, h["b"]), alphabet)).otherwise(h["a"])
        right = F.when(i % 2 == 1, _shifted(h["b"], _digest(secret, kind, i, h["a"]), alphabet)).otherwise(h["b"])
        return F.struct(left.alias("a"), right.alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn, lambda h: F.concat(h["a"], h["b"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _laid_out(text: Column, digits: Column, between: str = "[^0-9]") -> Column:
    """``text`` with its digits, or all that is not ``between`` them, replaced in order by ``digits``."""

    def replaced(char: Column, i: Column, new: Column) -> Column:
        place = F.length(F.regexp_replace(F.substr(text, F.lit(1), i + 1), between, ""))
        return F.when(char.rlike(between), char).otherwise(F.substr(new, place, F.lit(1)))

    return _once(digits, lambda new: F.array_join(F.transform(F.split(text, ""), lambda c, i: replaced(c, i, new)), ""))


def check_digit(digits: Column) -> Column:
    """The digit that completes ``digits`` to a valid card number (Luhn)."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return ((10 - F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10) % 10).cast("string")


def _is_card(text: Column) -> Column:
    return _once(_digits(text), lambda d: F.endswith(d, check_digit(F.substr(d, F.lit(1), F.length(d) - 1))))


def _pattern(text: Column) -> Column:
    """What to look for in a text: the valid card numbers that it holds, and every other kind of value."""
    printed = F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=((?:{PRINTED}){CARD_END}))"), F.lit(1))
    longest = F.regexp_extract_all(text, F.lit(CARD), F.lit(0))

    def others(cards: Column) -> Column:
        alone = F.filter(longest, lambda x: ~F.exists(cards, lambda c: F.contains(x, c)))
        return F.concat(cards, F.filter(F.array_distinct(alone), _is_card))

    cards = _once(F.filter(F.array_distinct(printed), _is_card), others)
    pattern = _once(cards, lambda c: F.when(
        F.size(c) > 0, F.concat(F.lit(f"{CARD_START}(?:"), F.array_join(c, "|"), F.lit(f"){CARD_END}|{OTHERS}"))
    ))
    return F.coalesce(F.when(text.rlike("[0-9](?:[ -]?[0-9]){12}"), pattern), F.lit(OTHERS))


def _card(text: Column, secret: str) -> Column:

    def moved(body: Column) -> Column:
        return _once(permuted(body, secret, "card", DIGITS), lambda new: F.concat(new, check_digit(new)))

    def renumbered(digits: Column) -> Column:
        body = F.substr(digits, F.lit(1), F.length(digits) - 1)
        return F.when(F.endswith(digits, check_digit(body)), _laid_out(text, moved(body)))

    return _once(_digits(text), renumbered)


def _phone(text: Column, secret: str) -> Column:
    """The country code stays; the last ten digits move."""
    digits = _digits(text)
    code = F.length(digits) - 10
    return _laid_out(text, F.concat(F.substr(digits, F.lit(1), code), permuted(F.substr(digits, code + 1), secret, "phone", DIGITS)))


def _address(text: Column, secret: str) -> Column:
    octets = F.transform(F.split(text, r"\."), lambda x: x.cast("int"))
    plain = F.array_join(F.transform(octets, lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    moved = permuted(plain, secret, "address", HEX)

    def dotted(new: Column) -> Column:
        return F.concat_ws(".", *[F.conv(F.substr(new, F.lit(at), F.lit(2)), 16, 10) for at in (1, 3, 5, 7)])

    return F.when(F.forall(octets, lambda x: x < 256), _once(moved, dotted))


def _date(text: Column, secret: str) -> Column:
    """The same day gets the same pseudonym in every layout."""
    first = F.lit("1900-01-01").cast("date")
    layouts = [(F.try_to_date(text, name), name) for names in DATES.values() for name in names]
    day = F.date_diff(F.coalesce(*[read for read, _ in layouts]), first)
    high, low = DATE_HALVES
    halves = F.struct(F.floor(day / low).cast("int").alias("a"), (day % low).cast("int").alias("b"))

    def turn(h: Column, i: Column) -> Column:
        left = F.when(i % 2 == 0, (h["a"] + _number(_digest(secret, "date", i, h["b"]), 0)) % high).otherwise(h["a"])
        right = F.when(i % 2 == 1, (h["b"] + _number(_digest(secret, "date", i, h["a"]), 0)) % low).otherwise(h["b"])
        return F.struct(left.cast("int").alias("a"), right.cast("int").alias("b"))

    moved = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn, lambda h: h["a"] * low + h["b"])

    def written(new: Column) -> Column:
        return F.coalesce(*[F.when(read.isNotNull(), F.date_format(new, name)) for read, name in layouts])

    return _once(F.date_add(first, moved), written)


def _remainder(text: Column) -> Column:
    """What a number leaves when divided by 97, with letters read as 10 to 35."""

    def add(total: Column, char: Column) -> Column:
        value = F.instr(F.lit(CAPITALS), char) - 1
        return (total * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), add)


def _account(text: Column, secret: str) -> Column:
    """The country stays, and the two check digits behind it follow from the rest."""

    def renumbered(plain: Column) -> Column:
        country, rest = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5))

        def checked(new: Column) -> Column:
            check = F.lpad((98 - _remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
            return F.concat(country, check, new)

        moved = _once(permuted(rest, secret, "account", ALPHANUMERIC), checked)
        return F.when(_remainder(F.concat(rest, F.substr(plain, F.lit(1), F.lit(4)))) == 1, _laid_out(text, moved, " "))

    return _once(F.replace(text, F.lit(" "), F.lit("")), renumbered)


def _address_6(text: Column, secret: str) -> Column:
    """Eight groups, or fewer around one gap; times of day and hardware addresses are neither."""
    groups, gaps = F.size(F.split(text, "::?")), F.regexp_count(text, F.lit("::"))
    return F.when(((groups == 8) & (gaps == 0)) | ((groups < 8) & (gaps == 1)), _key(text, secret, "address_6"))


def _key(text: Column, secret: str, kind: str = "key") -> Column:
    """A key in capitals gets the pseudonym of the same key in small letters, in capitals."""
    moved = permuted(F.lower(text), secret, kind, HEX)
    return (
        F.when(text == F.lower(text), moved)
        .when(text == F.upper(text), F.upper(moved))
        .otherwise(permuted(text, secret, kind, MIXED_HEX))
    )


def pseudonym(text: Column, secret: str) -> Column:
    """The pseudonym of one found value; null if the value is not valid in any format."""
    is_kind = {kind: text.rlike(f"^(?:{pattern})$") for kind, pattern in KINDS.items() if kind != "key"}
    local = F.regexp_extract(text, "^[^@]+", 0)
    renamed = F.concat(permuted(local, secret, "email", ALPHANUMERIC), F.regexp_extract(text, "@.*$", 0))
    return (
        F.when(is_kind["email"], renamed)
        .when(is_kind["date"], _date(text, secret))
        .when(is_kind["account"], _account(text, secret))
        .when(is_kind["address_6"], _address_6(text, secret))
        .when(is_kind["address"], _address(text, secret))
        .when(is_kind["phone"], _phone(text, secret))
        .when(is_kind["social"], _laid_out(text, permuted(_digits(text), secret, "social", DIGITS)))
        .when(is_kind["card"], _card(text, secret))
        .when(text.rlike("^[0-9A-Fa-f]{32,}$"), _key(text, secret))
    )


def pseudonymise(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the ``text`` column replaced by pseudonyms; all else stays as it is.

    Null texts stay null. Values that only look like personal data (a card
    number with a wrong check digit, the 30th of February) stay.
    """
    whole = F.col(f"d.{text}")
    # A row's own columns travel in one struct, so that helper columns cannot clash with them.
    rows = computed_once(docs.alias("d").select(F.struct(*docs.columns).alias("row"), _pattern(whole).alias("pattern")))
    whole = F.col(f"row.{text}")
    found = F.when(whole.rlike("[0-9@]"), F.regexp_extract_all(whole, F.col("pattern"), F.lit(0)))
    rows = computed_once(rows.select("row", "pattern", found.alias("found")))
    between = F.split(whole, F.col("pattern"))
    replaced = F.zip_with(
        between, F.transform("found", lambda v: F.coalesce(pseudonym(v, secret), v)), lambda t, v: F.concat(t, F.coalesce(v, F.lit("")))
    )
    changed = F.when(F.size("found") > 0, F.array_join(replaced, "")).otherwise(F.col(f"row.{text}"))
    return rows.select(*[changed.alias(text) if c == text else F.col(f"row.{c}") for c in docs.columns])


def document_pseudonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with personal data replaced. The secret comes from the session's settings."""
    secret = spark.conf.get("spark.rallyline.pseudonymSecret", "not-secret")
    return pseudonymise(inputs.documents(spark, base_dir).select("doc_id", "text"), secret)
