"""Mine the phrases whose words belong together, for each language.

A phrase of two or three words scores high when it is about as frequent as the parts
it can be cut into. Phrases grow word by word, best first: the count of a phrase is
never above that of its beginning, so the counts of two-word phrases bound the score
of everything that can grow from them. Only beginnings whose bound reaches the current
least score are grown, together with what can displace a two-word phrase above it.
When a language has too few phrases above its least score, that is lowered and the
frontier moves on, until the wanted number of phrases is settled, ties included.

Counting is one pass over the texts for each length. Workers count whole slices of
text, Spark adds the counts up, and what may grow reaches the workers as a bit map of
fixed size. A map may let other phrases through; they are counted exactly too, which
costs time and changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.shared import MAP_BITS, bit_map, flagged, slices, stored
from skyfold.llm.words import split
from skyfold.session import ship_package

#: Characters that no phrase crosses.
BREAKS = r"[.,;:!?\n-\r]"

#: Language of texts without one.
UNKNOWN = "und"

#: Occurrences of a phrase that make it a candidate, and phrases wanted of each language.
LEAST_COUNT, TOP = 10, 2000

#: A phrase inside a longer candidate is dropped when that has this share of its count, in percent.
PART_OF_LONGER = 50

_LANG, _FIRST = 961, 31  # factors that tell the places of a phrase's parts apart in a bit map


def _slots(lang: np.ndarray, first: np.ndarray, second: np.ndarray | int = 0) -> np.ndarray:
    return (lang * _LANG + first * _FIRST + second) % (1 << MAP_BITS)


def _slot(first: str, second: str | None = None) -> Column:
    """The place in a bit map that ``_slots`` gives the same words."""
    return F.pmod(F.crc32("lang") * _LANG + F.crc32(first) * _FIRST + (F.crc32(second) if second else 0), F.lit(1 << MAP_BITS))


def _checksums(values: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(v.encode()) for v in values.to_pylist()], np.int64)


def _count(batches: Iterator[pa.RecordBatch], size: int, words: np.ndarray | None = None, begin: np.ndarray | None = None, end: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Count phrases of ``size`` words in slices of text.

    Two-word phrases need both words in the map ``words``; three-word ones need their
    first two words in ``begin`` or their last two in ``end``.
    """
    for part in slices(batches):
        found = split(pc.replace_substring_regex(part["text"], BREAKS, " . "), lower=True)
        langs = pc.fill_null(part["lang"], UNKNOWN).dictionary_encode()
        text = found.text_of_word()
        breaks = found.codes == pc.index(found.distinct, ".").as_py()
        piece = np.cumsum(breaks | np.diff(text, prepend=-1).astype(bool))[~breaks]
        codes, lang = found.codes[~breaks].astype(np.int64), np.asarray(langs.indices)[text[~breaks]].astype(np.int64)
        n = max(len(codes) - size + 1, 0)
        own = np.flatnonzero(piece[:n] == piece[size - 1 :][:n])
        if size > 1:
            of_word, of_lang = _checksums(found.distinct), _checksums(langs.dictionary)
            a, b, in_lang = of_word[codes[own]], of_word[codes[own + 1]], of_lang[lang[own]]
            if size == 2:
                own = own[flagged(words, _slots(in_lang, a)) & flagged(words, _slots(in_lang, b))]
            else:
                own = own[flagged(begin, _slots(in_lang, a, b)) | flagged(end, _slots(in_lang, b, of_word[codes[own + 2]]))]
        key = lang[own]
        for k in range(size):
            key = np.unique(key, return_inverse=True)[1] * len(found.distinct) + codes[own + k]
        _, at, times = np.unique(key, return_index=True, return_counts=True)
        at = own[at]
        phrase = [found.distinct.take(pa.array(codes[at + k])) for k in range(size)]
        yield pa.record_batch({
            "lang": langs.dictionary.take(pa.array(lang[at])), "phrase": pc.binary_join_element_wise(*phrase, " ") if size > 1 else phrase[0],
            "a": pa.array(times, pa.int64()),
        })


def _counted(texts: DataFrame, size: int, least: int, **maps: np.ndarray) -> DataFrame:
    counts = texts.mapInArrow(partial(_count, size=size, **maps), "lang string, phrase string, a long")
    return stored(counts.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least), f"phrases-{size}")


def _with_count(phrases: DataFrame, counts: DataFrame, part: Column, name: str) -> DataFrame:
    """Add the count of a part of each phrase as column ``name``."""
    return phrases.withColumn("part", part).join(counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias(name)), ["lang", "part"]).drop("part")


def _score(left: str, right: str) -> Column:
    """A million times a * a / (left * right), rounded down; products may pass 64 bits."""
    a, parts = F.col("a").cast("decimal(16,0)"), F.col(left).cast("decimal(19,0)") * F.col(right).cast("decimal(19,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, parts)


def phrases(docs: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (columns lang and text).

    Returns lang, rank (from 1), phrase (its words joined by spaces), a (its count), l
    and r (counts of its parts at the cut with the lowest score), n (all words of the
    language) and score. Words are compared without ASCII case. Overlapping occurrences
    all count, and so do repeated rows. A null lang counts as ``und``, a null text as
    empty. A language without a phrase that often has no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("lang", "text")
    one = _counted(texts, 1, 1)
    total = one.groupBy("lang").agg(F.sum("a").alias("n"))
    often = one.where(F.col("a") >= least_count)
    two = _counted(texts, 2, least_count, words=bit_map(often, _slot("phrase")))
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    two = stored(_with_count(_with_count(two, often, first, "l"), often, last, "r").withColumn("score", _score("l", "r")), "scored-phrases")

    frontier = 4 * top
    while True:
        best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        ranked = two.select("lang", "score", best.alias("place")).where(F.col("place") <= frontier)
        least = stored(ranked.groupBy("lang").agg(F.when(F.count("*") == frontier, F.min("score")).otherwise(0).alias("least")), "least-scores")
        open_two = two.join(least, "lang").withColumn("first", first).withColumn("last", last)
        bound = F.col("a").cast("decimal(19,0)") * 1_000_000 >= F.col("l").cast("decimal(19,0)") * F.col("least")
        three = _counted(
            texts, 3, least_count, begin=bit_map(open_two.where(bound), _slot("first", "last")),
            end=bit_map(open_two.where("score >= least"), _slot("first", "last")),
        )
        settled = stored(_surviving(three, two, often).join(least, "lang").where("score >= least"), "settled-phrases")
        short = least.join(settled.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left").where(f"least > 0 and coalesce(found, 0) < {top}")
        if short.isEmpty():
            break
        frontier *= 4

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = settled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _surviving(three: DataFrame, two: DataFrame, one: DataFrame) -> DataFrame:
    """Three-word phrases with their score, and two-word ones that are not mostly a part of a longer one."""
    begin, end = F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)
    whole = _with_count(_with_count(three, one, F.substring_index("phrase", " ", 1), "first_1"), two, end, "last_2")
    whole = _with_count(_with_count(whole, two, begin, "first_2"), one, F.substring_index("phrase", " ", -1), "last_1")
    whole = whole.withColumn("early", _score("first_1", "last_2")).withColumn("late", _score("first_2", "last_1"))
    early = F.col("early") <= F.col("late")
    whole = whole.select(
        "lang", "phrase", "a", F.when(early, F.col("first_1")).otherwise(F.col("first_2")).alias("l"),
        F.when(early, F.col("last_2")).otherwise(F.col("last_1")).alias("r"), F.least("early", "late").alias("score"))
    longer = three.select("lang", F.explode(F.array(begin, end)).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = two.join(longer, ["lang", "phrase"], "left").where(100 * F.coalesce("longer", F.lit(0)) < PART_OF_LONGER * F.col("a"))
    return whole.unionByName(alone.drop("longer"))
