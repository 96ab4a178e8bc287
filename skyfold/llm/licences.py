"""Find licence statements with a positional index of rare words.

Each known statement has a mandatory key phrase. Of the phrase's words, the two
with the highest inverse document frequency in the given texts index it. A text
is looked up by the index words that it holds. Their places, less the place of
each word in the phrase, intersect in the possible starts of the phrase, and
there the whole phrase is verified. All of this is Spark expressions over one
row, so that neither texts nor words are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Key phrase, label, and a usual wording around the phrase, for the score.
STATEMENTS = (
    ("mit license", "mit", "released under the mit license"),
    ("apache license", "apache", "licensed under the apache license version 2 0"),
    ("general public license", "gpl", "licensed under the gnu general public license version 3"),
    ("lesser general public license", "lgpl", "licensed under the gnu lesser general public license"),
    ("affero general public license", "agpl", "licensed under the gnu affero general public license"),
    ("mozilla public license", "mpl", "subject to the terms of the mozilla public license v 2 0"),
    ("eclipse public license", "epl", "made available under the eclipse public license 2 0"),
    ("bsd license", "bsd", "released under the bsd license"),
    ("isc license", "isc", "released under the isc license"),
    ("boost software license", "boost", "distributed under the boost software license version 1 0"),
    ("cc by 4 0", "cc-by", "licensed under cc by 4 0"),
    ("cc by sa", "cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc by nc", "cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc by nd", "cc-by-nd", "licensed under cc by nd 4 0"),
    ("permission is hereby granted free of charge", "mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("redistribution and use in source and binary forms", "bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
)

#: Labels that count towards n_base.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def words_of(text: str | Column) -> Column:
    """Words of a text with A-Z in lower case; of a null text, none.

    ``lower`` also changes letters beyond ASCII. Only the Kelvin sign would become
    an ASCII letter, so another letter stands in for it.
    """
    plain = F.replace(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), F.lit("K"), F.lit("ĸ"))
    return F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(0))


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def rarity(docs: DataFrame, statements: tuple = STATEMENTS) -> dict[str, float]:
    """Inverse document frequency in all texts of each word that a key phrase holds."""
    known = sorted({w for phrase, _, _ in statements for w in phrase.split()})
    held = docs.select(F.explode(F.array_intersect(words_of("text"), _strings(known))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    total = docs.count()
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) for w in known}


def _index(statements: tuple, idf: dict[str, float]) -> Column:
    """One entry for each statement, with the places of its two rarest words in the phrase."""
    entries = []
    for phrase, label, wording in statements:
        words = phrase.split()
        rare = sorted(range(len(words)), key=lambda k: (-idf[words[k]], k))[:2]
        fields = {"phrase": _strings(words), "label": F.lit(label), "base": F.lit(phrase in BASE_PHRASES), "wording": _strings(wording.split()), "lead": F.lit(wording.split().index(words[0]) if phrase not in wording else len(wording[: wording.index(phrase)].split()))}
        for name, k in zip(("first", "second"), (rare[0], rare[-1]), strict=True):
            fields |= {name: F.lit(words[k]), f"{name}_at": F.lit(k)}
        entries.append(F.struct(*(v.alias(k) for k, v in fields.items())))
    return F.array(*entries)


def licence_statements(docs: DataFrame, statements: tuple = STATEMENTS) -> DataFrame:
    """Licence statements of each row of ``docs`` (columns doc_id and text).

    Returns doc_id, n_words, n_base (places of the BASE_PHRASES), first_word and
    last_word (smallest and largest of these places, in words from 0, or null),
    base_labels and labels (distinct, sorted, joined by commas; empty without any),
    score (how much of the usual wording stands around the best statement, 0 to 1)
    and found, an array of all places with label, start, base and score. A null
    text counts as empty.
    """
    texts = docs.select("doc_id", "text")
    idf = rarity(texts, statements)
    rare = sorted({words[k] for phrase, _, _ in statements for words in [phrase.split()] for k in sorted(range(len(words)), key=lambda k: (-idf[words[k]], k))[:2]})
    words, hits = F.col("words"), F.col("hits")

    def starts(entry: Column, which: str) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == entry[which]), lambda h: h["at"] - entry[f"{which}_at"])

    def in_place(entry: Column, start: Column) -> Column:
        near = F.transform(entry["wording"], lambda w, k: F.when((start - entry["lead"] + k >= 0) & (F.get(words, start - entry["lead"] + k) == w), 1).otherwise(0))
        return F.aggregate(near, F.lit(0), lambda a, b: a + b) / F.size(entry["wording"])

    def places(entry: Column) -> Column:
        meet = F.array_intersect(starts(entry, "first"), starts(entry, "second"))
        whole = F.filter(meet, lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, F.size(entry["phrase"])) == entry["phrase"]))
        return F.transform(whole, lambda s: F.struct(entry["label"].alias("label"), s.alias("start"), entry["base"].alias("base"), in_place(entry, s).alias("score")))

    place = "array<struct<label:string,start:int,base:boolean,score:double>>"
    none = F.array().cast(place)
    spelled = texts.select("doc_id", words_of("text").alias("words"))
    held = spelled.withColumn("hits", F.when(
        F.arrays_overlap(words, _strings(rare)),
        F.filter(F.transform(words, lambda w, k: F.struct(w.alias("word"), k.alias("at"))), lambda h: h["word"].isin(rare)),
    ))
    found = held.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.size("hits") > 1, F.flatten(F.transform(_index(statements, idf), places)).cast(place)).otherwise(none).alias("found"))

    base = F.filter("found", lambda p: p["base"])
    at = F.transform(base, lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(base, lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("found", lambda p: p["label"]))), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda p: p["score"])), F.lit(0.0)).alias("score"), "found",
    )
