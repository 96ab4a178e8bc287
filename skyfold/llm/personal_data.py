"""Find personal data in texts: e-mail and IP addresses, card, phone and account numbers.

Regular expressions propose spans, checks of their digits confirm them (the Luhn
sum of cards, the remainder by 97 of bank accounts), and words nearby raise the
score. All of this is Spark expressions over one row: nothing is shuffled and no
text leaves the JVM.

The patterns use possessive repeats and start only where a run of characters
starts, so that a very long run of letters or digits takes linear time. They find
what their plain forms would find.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters on each side of a span that are searched for context words.
NEARBY = 40

#: How much a context word adds to the score of a span.
CONTEXT = 0.4


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_card(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_account(found: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, letters read as 10 to 35 and the first four characters last."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")

    def add(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of data: how it looks, what confirms it, and what words are often near it."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    sign: str = ""  # a character without which a text can't hold this kind
    least_score: float = 0.0  # spans below it don't count


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda found: F.lit(True), 0.6, "mail|contact|write|correo|courriel", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda found: found.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"), 0.5, r"\bip\b|address|host|server|login", "."),
    Kind("card", r"[0-9](?:[ -]?[0-9]){13,}+", _is_card, 0.6, "card|visa|credit|payment|tarjeta|carte|karte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda found: F.length(_digits(found)).between(10, 15), 0.6, "phone|call|tel|mobile|fax", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])", _is_account, 0.6, "iban|account|bank|konto|compte|cuenta", least_score=0.5),
    # Nothing in the digits of a social security number confirms it, so a word nearby must.
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda found: F.lit(True), 0.2, r"\bssn\b|social security", "-", least_score=0.5),
)

SPAN = "array<struct<start:int,place:int,kind:string,end:int,found:string,score:double>>"


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each row of ``docs`` (columns doc_id and text), as (doc_id, spans).

    Spans come by start, then in the order of KINDS. Each has its kind, its start
    and end in code points (end exclusive), the text found and a score from 0 to 1.
    Spans of one kind never overlap, those of different kinds may. A null or empty
    text has an empty array. Repeated rows and ids are handled row by row; other
    columns of ``docs`` are left out.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Each step is a projection of its own, so that no pattern runs twice over a text.
    found = found.select("doc_id", "text", *(
        F.when(F.contains(text, F.lit(k.sign)), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).alias(k.name) for k in KINDS))
    found = found.select("doc_id", *(k.name for k in KINDS), *(
        F.when(F.size(k.name) > 0, F.split(text, k.pattern, -1)).alias(f"around_{k.name}") for k in KINDS))
    found = found.select("doc_id", *(k.name for k in KINDS), *(f"around_{k.name}" for k in KINDS), *(
        F.when(F.size(k.name) > 0, _starts(F.col(k.name), F.col(f"around_{k.name}"))).alias(f"starts_{k.name}") for k in KINDS))
    spans = [F.when(F.size(k.name) > 0, _spans(k, place)).otherwise(F.array().cast(SPAN)) for place, k in enumerate(KINDS)]
    return found.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def _starts(found: Column, around: Column) -> Column:
    """Start of each match, from the lengths of all matches and of the text around them."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def add(done: Column, k: Column) -> Column:
        start = done["at"] + F.length(F.get(around, k))
        return F.struct((start + F.length(F.get(found, k))).alias("at"), F.concat(done["starts"], F.array(start)).alias("starts"))

    return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), begin, add, lambda done: done["starts"])


def _spans(kind: Kind, place: int) -> Column:
    around, starts = F.col(f"around_{kind.name}"), F.col(f"starts_{kind.name}")

    def span(found: Column, k: Column) -> Column:
        near = F.concat_ws(" ", F.right(F.get(around, k), F.lit(NEARBY)), F.left(F.get(around, k + 1), F.lit(NEARBY)))
        score = F.when(F.lower(near).rlike(kind.context), kind.score + CONTEXT).otherwise(kind.score)
        start = F.get(starts, k)
        return F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(kind.name).alias("kind"), (start + F.length(found)).alias("end"), found.alias("found"), score.alias("score"))

    return F.filter(F.transform(kind.name, span), lambda s: kind.confirmed(s["found"]) & (s["score"] >= kind.least_score)).cast(SPAN)
