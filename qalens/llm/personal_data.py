"""Personal data in texts: patterns propose, checksums confirm, nearby words decide."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
CONTEXT_SCORE = 0.3
#: Characters before and after a candidate in which a context word counts.
BEFORE, AFTER = 40, 20
BLOCK = 256


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _digit_sum(text: Column) -> Column:
    return F.aggregate(F.split(text, ""), F.lit(0), lambda total, x: total + F.coalesce(x.try_cast("int"), F.lit(0)))


def luhn(number: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    backwards = F.reverse(number)
    single = F.regexp_replace(backwards, "(.)(.?)", "$1")
    doubled = F.translate(F.regexp_replace(backwards, "(.)(.?)", "$2"), "0123456789", "0246813579")
    return (_digit_sum(single) + _digit_sum(doubled)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number with its country and check digits in front leaves 1 when divided by 97."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    value = lambda x: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), x) - 1
    rest = F.aggregate(F.filter(F.split(moved, ""), lambda x: x != ""), F.lit(0),
                       lambda rest, x: (rest * F.when(value(x) > 9, 100).otherwise(10) + value(x)) % 97)
    return rest == 1


def _length(text: Column, low: int, high: int) -> Column:
    return F.length(digits(text)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a string that every match holds. ``score`` is what a candidate
    that passes ``check`` is worth alone; ``words`` near it add to that.
    Patterns never retry a long run of characters from its middle, so a scan
    takes time in proportion to the text.
    """

    pattern: str
    check: Callable[[Column], Column]
    score: float
    words: tuple[str, ...] = ()
    hint: str = ""


CARD = "[0-9](?:[ -]?[0-9])++"
CARD_WORDS = ("card", "visa", "mastercard", "amex", "credit", "debit", "karte", "carte", "tarjeta")

#: Kinds in the order in which spans are listed.
KINDS = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  lambda x: F.lit(True), 0.9, ("mail", "email", "contact"), "@"),
    "ip": Kind(r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
               lambda x: x.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?:\.|$)){4}"),
               0.6, ("ip", "address", "host", "server"), "."),
    "card": Kind(CARD, lambda x: _length(x, 16, 19) & luhn(digits(x)), 0.7, CARD_WORDS),
    "phone": Kind(r"\+[0-9][ ().0-9-]+[0-9]", lambda x: _length(x, 8, 15), 0.7,
                  ("phone", "tel", "call", "mobile", "fax"), "+"),
    "iban": Kind(r"(?=[A-Z])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
                 lambda x: mod_97(F.replace(x, F.lit(" "), F.lit(""))), 0.8,
                 ("iban", "account", "bank", "konto", "compte", "cuenta")),
    "short_card": Kind(CARD, lambda x: _length(x, 13, 15) & luhn(digits(x)), 0.3, CARD_WORDS),
    "social_security": Kind(r"(?=[0-9])(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
                            lambda x: F.lit(True), 0.4, ("ssn", "social security"), "-"),
    "local_phone": Kind(r"(?=[0-9(])(?<![0-9.-])(?<!\+[0-9]{1,3}[ (.-]{1,2})(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
                        r"[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
                        lambda x: F.lit(True), 0.3,
                        ("phone", "tel", "call", "mobile", "cell", "fax", "telefon", "téléphone", "teléfono")),
}
PLAIN_KINDS = ["email", "ip", "card", "phone"]


def sums_before(sizes: Column) -> Column:
    """For each item of an array, the sum of the items before it.

    Blocks are summed first, so that the time for a long array does not grow
    with the square of its length.
    """
    start = F.struct(F.array().cast("array<bigint>").alias("sums"), F.lit(0).cast("bigint").alias("total"))

    def one(acc: Column, size: Column) -> Column:
        return F.struct(F.array_append(acc["sums"], acc["total"]).alias("sums"), (acc["total"] + size).alias("total"))

    def block(acc: Column, part: Column) -> Column:
        moved = F.transform(part["sums"], lambda x: x + acc["total"])
        return F.struct(F.concat(acc["sums"], moved).alias("sums"), (acc["total"] + part["total"]).alias("total"))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(BLOCK))
    parts = F.transform(firsts, lambda i: F.aggregate(F.slice(sizes, i, BLOCK), start, one))
    return F.aggregate(parts, start, block)["sums"]


def _by_kind(found: Column, kinds: dict[str, Kind], value: Callable[[Kind], Column]) -> Column:
    """What ``value`` gives for the kind that ``found`` holds."""
    return F.coalesce(*(F.when(found["kind"] == name, value(kind)) for name, kind in kinds.items()))


def _spans(found: Column, kinds: dict[str, Kind]) -> Column:
    """Spans of one kind, from its matches, the text between them and their places."""

    def span(match: Column, i: Column) -> Column:
        gap = F.get(found["gaps"], i)
        start = F.get(found["before"], i) + F.length(gap)
        near = F.lower(F.concat(F.right(gap, F.lit(BEFORE)), F.lit(" "),
                                F.left(F.get(found["gaps"], i + 1), F.lit(AFTER))))
        score = _by_kind(found, kinds, lambda kind: F.lit(kind.score) + F.when(
            near.rlike("(?<![a-z])(?:" + "|".join(kind.words) + ")(?![a-z])"), CONTEXT_SCORE).otherwise(0.0))
        return F.struct(found["kind"].alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
                        F.round(F.least(score, F.lit(1.0)), 2).alias("score"), match.alias("text"))

    return F.filter(F.transform(found["matches"], span), lambda s: (s["score"] >= LEAST_SCORE)
                    & _by_kind(found, kinds, lambda kind: kind.check(s["text"])))


def find_personal_data(docs: DataFrame, keep: list[str], kinds: dict[str, Kind] | None = None) -> DataFrame:
    """The columns ``keep`` of every row as ``doc``, and its ``spans`` of personal data.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive),
    ``score`` (up to 1) and ``text``; spans come in the order of ``kinds``, then
    by start. Spans of one kind never overlap, those of several may. Context
    words count between a candidate and its neighbours of the same kind.
    A null text has no spans, repeated rows are searched alike, an empty
    table gives no rows, and other columns may bear any name.
    """
    kinds = KINDS if kinds is None else kinds
    none = F.array().cast("array<string>")
    matches = {name: F.when(F.contains("text", F.lit(kind.hint)),
                            F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))).otherwise(none)
               for name, kind in kinds.items()}
    found = F.array(*(F.when(F.size(name) > 0, F.struct(
        F.lit(name).alias("kind"), F.col(name).alias("matches"), F.split("text", kind.pattern, -1).alias("gaps")))
        for name, kind in kinds.items()))
    sizes = lambda k: F.transform(k["matches"], lambda m, i: F.length(m) + F.length(F.get(k["gaps"], i)))
    # Each step is a column of its own, as lambdas would compute it again for every item.
    return (
        docs.select(F.struct(*(docs[c] for c in keep)).alias("doc"), F.coalesce(docs["text"], F.lit("")).alias("text"))
        .select("doc", "text", *(column.alias(name) for name, column in matches.items()))
        .select("doc", F.array_compact(found).alias("found"))
        .select("doc", F.transform("found", lambda k: F.struct(
            k["kind"].alias("kind"), k["matches"].alias("matches"), k["gaps"].alias("gaps"),
            sums_before(sizes(k)).alias("before"))).alias("found"))
        .select("doc", F.flatten(F.transform("found", lambda k: _spans(k, kinds))).alias("spans"))
    )


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
