"""Language identification by compression.

For each language, text of a bounded sample becomes a raw-content dictionary for
zstandard. A text compresses best with the dictionary of its own language. Long
texts are compressed in chunks, since after a few thousand bytes a text would
otherwise serve as its own dictionary. Only letters count, in lower case. A text
that no dictionary helps to compress is in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.session import ship_package

#: Texts that are sampled for each language, and the characters taken from each of them.
TEXTS, CHARS = 256, 400

CHUNK = 4096

#: Language of a text without letters.
UNKNOWN = "und"

#: The winner is accepted when the next language needs so much more space, as a share.
MARGIN = 0.01

#: It is accepted only if the text without any dictionary needs so much more space, too. Prose
#: of 50 bytes and more gained 0.06 at least, random letters 0.03 at most from 100 bytes on.
GAIN = 0.04

#: Fewer bytes are too few to reject a text by: zstandard mostly stores them as they are, prose or not.
EVIDENCE = 50

#: Matches of four bytes and more, found by a search that looks one place ahead.
_SEARCH = {"min_match": 4, "strategy": zstandard.STRATEGY_LAZY, "write_content_size": False}


def letters(texts: pa.Array) -> pa.Array:
    """Each text in lower case, with one space for anything between letters."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL]+", " "), " ")


@dataclass
class LanguageModel:
    """Dictionary text for each language, the most common language first."""

    dictionaries: dict[str, bytes]
    margin: float = MARGIN
    gain: float = GAIN

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries, "margin": self.margin, "gain": self.gain}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One for each language, then one without a dictionary."""
        out = []
        for content in self.dictionaries.values():
            how = zstandard.ZstdCompressionParameters.from_level(3, source_size=CHUNK, dict_size=len(content), **_SEARCH)
            own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(compression_params=how)
            out.append(zstandard.ZstdCompressor(dict_data=own, compression_params=how))
        return [*out, zstandard.ZstdCompressor(compression_params=zstandard.ZstdCompressionParameters.from_level(3, source_size=CHUNK, **_SEARCH))]

    def predict(self, texts: pa.Array) -> Iterator[tuple[str, float, bool]]:
        """For each text its language, the lead over the next one (0 to 1) and whether it is accepted.

        If languages need equal space, the most common of them wins.
        """
        names = list(self.dictionaries)
        for text in letters(texts):
            data = (text.as_py() or "").encode()
            if not data or not names:
                yield UNKNOWN, 0.0, False
                continue
            chunks = [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]
            *sizes, alone = [sum(len(c.compress(x)) for x in chunks) for c in self._compressors]
            best = min(range(len(names)), key=sizes.__getitem__)
            lead = min(sizes[:best] + sizes[best + 1 :], default=0)
            score = 1 - sizes[best] / lead if lead else 1.0
            clear = score >= self.margin and 1 - sizes[best] / alone >= self.gain
            yield names[best], score, clear or len(data) < EVIDENCE

    def identify(self, text: str | Column) -> Column:
        """Column with the fields lang, score and accepted for a column of whole texts."""

        def of(texts: pa.Array) -> pa.Array:
            found = list(self.predict(texts))
            fields = {"lang": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}
            return pa.StructArray.from_arrays([pa.array([x[i] for x in found], t) for i, t in enumerate(fields.values())], list(fields))

        of.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(of, "lang string, score double, accepted boolean")(text)


def learn(labelled: DataFrame, texts: int = TEXTS, chars: int = CHARS, margin: float = MARGIN, gain: float = GAIN) -> LanguageModel:
    """Learn from rows with doc_id, text and lang.

    Each language gives ``texts`` rows, those with the smallest hash of their id,
    and of each of them ``chars`` characters from a place that the hash picks.
    The driver receives these excerpts only. Rows without text or language are
    left out, and so are languages whose sample has no letters. Without any rows
    the model knows no language and rejects every text.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("text is not null and lang is not null")
    order = F.xxhash64(F.col("doc_id").cast("string"))
    room = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    excerpts = (
        known.select("lang", order.alias("order"), F.substring("text", F.pmod(order, room).cast("int") + 1, F.lit(chars)).alias("excerpt"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order", "excerpt"))).where(F.col("place") <= texts)
        .groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list("excerpt")), "\n").alias("content"))
    )
    rows = known.groupBy("lang").count().join(excerpts, "lang").orderBy(F.desc("count"), "lang").select("lang", "content").toArrow()
    contents = [(x or "").encode() for x in letters(rows["content"].combine_chunks()).to_pylist()]
    # A dictionary has eight bytes at least.
    return LanguageModel({lang: c.ljust(8) for lang, c in zip(rows["lang"].to_pylist(), contents, strict=True) if c}, margin, gain)
