"""Format-preserving pseudonyms for personal data, in DataFrame functions alone.

Card numbers (right by their check digit), phone and social security numbers, IPv4 addresses,
calendar dates, mail addresses and the values of passwords and tokens are found by pattern,
validated, and replaced by a keyed permutation of all values of the same format.  So a card
number stays a card number of the same layout with a right check digit, a date a date, and equal
values get equal pseudonyms in every document, while different ones stay different.

The permutation is a Feistel network over a pair (a, b) with its own size for each half:
a + f(b) and b + f(a), by turns, each modulo its size, where f is SHA-256 under the secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAY_SIZES = "1900-01-01", (4297, 17)  # 4297 * 17 days end on 2099-12-31
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Patterns of the kinds, most specific first.  None starts or ends inside a longer number or word.
KINDS = {
    "address": rf"(?:{OCTET}\.){{3}}{OCTET}(?!\.?\w)",
    "date": r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./-])[0-9]{2}\1[0-9]{4})(?:(?=T[0-9])|(?![./-]?\w))",  # a time may follow
    "social": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!-?\w)",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![.-]?\w)",
    "card": r"[0-9](?:[ -]?[0-9]){12,18}(?![.-]?\w)",
    "mail": r"[\w.%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}+",
    "secret": r"(?i:password|passwd|secret|token|api_?key)\s{0,2}[=:]\s{0,2}[\"']?[A-Za-z0-9_+/-]{8,}",
}
NUMBERS = "|".join(pattern for kind, pattern in KINDS.items() if kind not in ("mail", "secret"))
ANY_KIND = rf"(?<![\w.%+-])(?:(?=[0-9+(])(?:{NUMBERS})|{KINDS['mail']}|{KINDS['secret']})"
NEEDED = "[0-9@=:]"  # no kind goes without one of these

# The usual layouts of cards count wherever they stand, so that a short number beside a card (a security code,
# an expiry date) is not taken for a part of it.
CARD_START, CARD_END = r"(?<![\w.%+])(?<![^0-9]-)", r"(?!\.?\w|-[^\W0-9])"
CARD_AHEAD = (rf"{CARD_START}(?=([0-9]{{4}}(?:(?:[ -][0-9]{{4}}){{3}}|[ -][0-9]{{6}}[ -][0-9]{{4,5}}|[0-9]{{9,15}})){CARD_END})")


def _permuted(a: Column, b: Column, a_size: Column, b_size: Column, secret: str, kind: str) -> Column:
    """Struct (a, b): the image of the pair under the permutation of ``kind``."""
    def mixed(state: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(kind), number, state["a_size"], state["b_size"], state["b"]), 256)
        shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % state["a_size"]
        return F.struct(state["b"].alias("a"), ((state["a"] + shift) % state["a_size"]).alias("b"),
                        state["b_size"].alias("a_size"), state["a_size"].alias("b_size"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"),
                     a_size.cast("long").alias("a_size"), b_size.cast("long").alias("b_size"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, mixed)


def _scrambled(characters: Column, radix: int, secret: str, kind: str) -> Column:
    """Another string of as many characters, all of them digits of the radix (small letters)."""
    def part(text: Column) -> Column:
        size = F.length(text)
        right = F.floor(size / 2).cast("int")
        number = lambda x: F.coalesce(F.conv(F.when(x == "", "0").otherwise(x), radix, 10), F.lit("0"))
        made = _permuted(number(F.substr(text, F.lit(1), size - right)), number(F.substr(text, size - right + 1, right)),
                         F.pow(F.lit(radix), size - right), F.pow(F.lit(radix), right), secret, kind)
        back = lambda x, width: F.lpad(F.lower(F.conv(x.cast("string"), 10, radix)), width, "0")
        return F.transform(F.array(made), lambda pair: F.concat(
            back(pair["a"], size - right), F.when(right > 0, back(pair["b"], right)).otherwise("")))[0]

    # up to 18 characters at a time, so that either half fits a long
    return F.array_join(F.transform(F.regexp_extract_all(F.lower(characters), F.lit("(.{1,18})"), F.lit(1)), part), "")


def _refilled(layout: Column, characters: Column, replaced: str) -> Column:
    """The layout with its characters of the class ``replaced`` exchanged for the given ones, in order."""
    def step(state: Column, c: Column) -> Column:
        fits = c.rlike(replaced)
        return F.struct(F.concat(state["text"], F.when(fits, F.substr(characters, state["next"], F.lit(1))).otherwise(c)).alias("text"),
                        (state["next"] + fits.cast("int")).alias("next"))

    return F.aggregate(F.split(layout, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), step)["text"]


def check_digit_sum(digits: Column) -> Column:
    """The Luhn sum: every second digit from the right counts double, less 9 above 9."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int"))),
        F.lit(0), lambda total, d: total + d)


def _card(found: Column, secret: str) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = _scrambled(F.substr(digits, F.lit(1), F.length(digits) - 1), 10, secret, "card")
    full = F.transform(F.array(body), lambda b: F.concat(b, ((10 - check_digit_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))[0]
    return F.when(check_digit_sum(digits) % 10 == 0, _refilled(found, full, "[0-9]")).otherwise(found)


def _date(found: Column, secret: str) -> Column:
    out = found
    for layout in ("MM/dd/yyyy", "MM.dd.yyyy", "MM-dd-yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "dd-MM-yyyy", "yyyy-MM-dd"):
        day = F.datediff(F.try_to_date(found, layout), F.lit(FIRST_DAY).cast("date"))
        made = _permuted(F.floor(day / DAY_SIZES[1]), day % DAY_SIZES[1], F.lit(DAY_SIZES[0]), F.lit(DAY_SIZES[1]), secret, "date")
        moved = F.transform(F.array(made), lambda p: p["a"] * DAY_SIZES[1] + p["b"])[0]
        out = F.when(day.between(0, DAY_SIZES[0] * DAY_SIZES[1] - 1),
                     F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int")), layout)).otherwise(out)
    return out


def _social(found: Column, secret: str) -> Column:
    """Permutes the valid numbers: area 1 to 899 without 666, group 1 to 99, serial 1 to 9999."""
    part = F.transform(F.split(found, "-"), lambda x: x.cast("long"))
    made = F.transform(F.array(part), lambda p: _permuted(
        (p[0] - 1 - (p[0] > 666).cast("int")) * 99 + p[1] - 1, p[2] - 1, F.lit(898 * 99), F.lit(9999), secret, "social"))
    area = lambda p: F.floor(p["a"] / 99) + 1
    return F.transform(made, lambda p: F.concat_ws(
        "-", F.lpad((area(p) + (area(p) >= 666).cast("int")).cast("string"), 3, "0"),
        F.lpad((p["a"] % 99 + 1).cast("string"), 2, "0"), F.lpad((p["b"] + 1).cast("string"), 4, "0")))[0]


def _address(found: Column, secret: str) -> Column:
    part = F.transform(F.split(found, "[.]"), lambda x: x.cast("int"))
    made = F.transform(F.array(part), lambda p: _permuted(
        p[0] * 256 + p[1], p[2] * 256 + p[3], F.lit(65536), F.lit(65536), secret, "address"))
    return F.transform(made, lambda p: F.concat_ws(
        ".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256))[0]


def _named(found: Column, border: str, radix: int, secret: str, kind: str, first: bool) -> Column:
    """Scrambles the letters and digits of the part before (or after) the border."""
    changed, kept = F.regexp_extract(found, border, 1 if first else 2), F.regexp_extract(found, border, 2 if first else 1)
    made = _refilled(changed, _scrambled(F.regexp_replace(changed, "[^A-Za-z0-9]", ""), radix, secret, kind), "[A-Za-z0-9]")
    return F.concat(made, kept) if first else F.concat(kept, made)


def pseudonym(found: Column, secret: str) -> Column:
    """The pseudonym of one found value; a value that is not valid stays as it is."""
    is_kind = {kind: found.rlike(rf"\A(?:{pattern})\z") for kind, pattern in KINDS.items()}
    value = r"(?s)\A(.*?[=:]\s*[\"']?)(.*)\z"
    return (F.when(is_kind["secret"], F.when(
                found.rlike(r"[=:]\s*[\"']?[0-9a-f]+\z"), _named(found, value, 16, secret, "hex", False))
                .otherwise(_named(found, value, 36, secret, "secret", False)))
            .when(is_kind["mail"], _named(found, r"\A(.*)(@.*)\z", 36, secret, "mail", True))
            .when(is_kind["address"], _address(found, secret))
            .when(is_kind["date"], _date(found, secret))
            .when(is_kind["social"], _social(found, secret))
            .when(is_kind["phone"], _named(found, r"\A(\+[0-9]{1,3}[ .-]?|)(.*)\z", 10, secret, "number", False))
            .otherwise(_card(found, secret)))


def pseudonymized(docs: DataFrame, secret: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replaces personal data in ``text``; all other columns and rows stay as they are.

    secret: the key of the permutation; the same key gives the same pseudonyms in every run.
    count: a column to add (or replace) with the number of values found.  A null text stays null
    (count 0), an empty one empty; numbers that fail their check stay; only network addresses
    may change in length.
    """
    nothing = F.array().cast("array<string>")
    likely = F.regexp_extract_all(F.col(text), F.lit(CARD_AHEAD), F.lit(1))  # they may overlap
    cards = F.array_distinct(F.filter(likely, lambda x: check_digit_sum(F.regexp_replace(x, "[^0-9]", "")) % 10 == 0))
    rows = docs.withColumn("_cards of text", F.when(F.col(text).rlike("[0-9]{4}"), cards).otherwise(nothing))
    card = F.concat(F.lit(f"{CARD_START}(?:"), F.array_join("_cards of text", "|"), F.lit(f"){CARD_END}"))
    rows = rows.withColumn("_pieces of text", F.when(F.size("_cards of text") > 0, F.split(F.col(text), card, -1)).otherwise(F.array(text))) \
        .withColumn("_cards of text", F.when(F.size("_cards of text") > 0, F.regexp_extract_all(F.col(text), card, F.lit(0))).otherwise(nothing))
    # each piece after the first follows a card
    found = F.flatten(F.transform("_pieces of text", lambda piece, i: F.concat(
        F.slice("_cards of text", F.greatest(i, F.lit(1)), F.when(i > 0, 1).otherwise(0)),
        F.regexp_extract_all(piece, F.lit(ANY_KIND), F.lit(0)))))
    rows = rows.withColumn("_found in text", F.when(F.col(text).rlike(NEEDED), found).otherwise(nothing))
    between = F.flatten(F.transform("_pieces of text", lambda piece: F.split(piece, ANY_KIND, -1)))
    pairs = F.zip_with(F.transform("_found in text", lambda x: pseudonym(x, secret)), F.slice(between, 2, 1 << 30),
                       lambda made, after: F.concat(made, after))
    rows = rows.withColumn(text, F.when(F.size("_found in text") > 0, F.concat(
        F.get(between, 0), F.array_join(pairs, ""))).otherwise(F.col(text)))
    if count:
        rows = rows.withColumn(count, F.size("_found in text").cast("long"))
    return rows.drop("_found in text", "_pieces of text", "_cards of text")
