"""Quality filter by a learned decision list over text statistics.

Statistics of whole texts are measured in Arrow batches. Rules are learned from
labelled rows by sequential covering: a conjunction of thresholds grows on one
part of the rows until it holds no good text, is pruned on the rest, and joins
the list if it is precise enough there. The list becomes one Spark conditional
expression, so that the filter itself runs where the data is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.shared import SLICE_BYTES
from skyfold.llm.words import mix, shingle_hashes, split
from skyfold.session import ship_package

#: Words of the window that must not come twice.
REPEAT_WORDS = 5

SYMBOLS = r"[#*$%&|<>]"

#: Texts with fewer words, or with a larger share of repeated words in percent, always fail.
LEAST_WORDS, MOST_REPEATED = 10, 20

#: Labelled rows that rules are learned from.
SAMPLE = 20_000

#: Precision that a rule needs on rows which it wasn't grown on.
PRECISION = 0.98

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: What rules may compare with a threshold, as ratios of counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _sum_by(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owner, weights=values, minlength=n).astype(np.int64)


def _distinct(owner: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """Different codes of each owner."""
    pairs = np.unique(owner.astype(np.int64) << 32 | codes.astype(np.int64))
    return np.bincount(pairs >> 32, minlength=n)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each whole text; a null text counts as empty."""
    n = len(texts)
    words = split(texts)
    owner = words.text_of_word()
    lengths = np.asarray(pc.utf8_length(words.distinct), dtype=np.int64)

    hashed, whole = shingle_hashes(words, REPEAT_WORDS)
    hashed = np.where(whole, hashed ^ mix(owner.astype(np.uint64) + np.uint64(1)), np.arange(len(whole), dtype=np.uint64))
    order = np.argsort(hashed)
    same = (hashed[order][1:] == hashed[order][:-1]) & whole[order][1:] & whole[order][:-1]
    again = np.zeros(len(whole) + REPEAT_WORDS, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    again[starts] += 1
    again[starts + REPEAT_WORDS] -= 1
    covered = np.cumsum(again)[: len(whole)] > 0

    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    flat = pc.list_flatten(lines)
    line_owner = np.repeat(np.arange(n), np.asarray(pc.list_value_length(lines)))
    filled = np.asarray(pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0))
    codes = np.asarray(flat.filter(pa.array(filled)).dictionary_encode().indices)
    n_lines = np.bincount(line_owner[filled], minlength=n)
    return {
        "n_words": np.diff(words.starts), "word_chars": _sum_by(owner, lengths[words.codes], n),
        "n_symbols": np.asarray(pc.fill_null(pc.count_substring_regex(texts, SYMBOLS), 0), dtype=np.int64),
        "n_lines": n_lines, "n_dup_lines": n_lines - _distinct(line_owner[filled], codes, n),
        "n_repeat_words": _sum_by(owner, covered, n),
    }


def statistics(text: str | Column) -> Column:
    """Column with the COUNTS of a column of whole texts as its fields."""

    def of(texts: pa.Array) -> pa.Array:
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(texts)]
        parts = [measure(texts[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([p[c] for p in parts]), pa.int64()) for c in COUNTS], list(COUNTS))

    of.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, ", ".join(f"{c} long" for c in COUNTS))(text)


@dataclass(frozen=True)
class Condition:
    """``ratio`` at or above the threshold, or below it."""

    ratio: str
    at_least: bool
    threshold: float

    def rows(self, ratios: dict[str, np.ndarray]) -> np.ndarray:
        return (ratios[self.ratio] >= self.threshold) == self.at_least

    def column(self, counts: Column) -> Column:
        over, under = RATIOS[self.ratio]
        value = counts[over] / F.greatest(counts[under], F.lit(1))
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def _holds(rule: Rule, ratios: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *(c.rows(ratios) for c in rule)])


def _best_condition(ratios: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The threshold that gains most information about bad texts."""
    p0, n0 = bad.sum(), (~bad).sum()
    best, found = 1e-9, None
    for name, values in ratios.items():
        order = np.argsort(values, kind="stable")
        v, below = values[order], np.concatenate([[0], np.cumsum(bad[order])])
        cuts = np.flatnonzero(np.diff(v) > 0) + 1
        for at_least in (True, False):
            p = p0 - below[cuts] if at_least else below[cuts]
            n = (len(v) - cuts if at_least else cuts) - p
            gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1)) - np.log2(p0 / (p0 + n0)))
            if len(gain) and gain.max() > best:
                k = int(gain.argmax())
                best, found = gain[k], Condition(name, at_least, float((v[cuts[k] - 1] + v[cuts[k]]) / 2))
    return found


def grow_rules(ratios: dict[str, np.ndarray], bad: np.ndarray, precision: float = PRECISION) -> list[Rule]:
    """Ordered rules for bad texts. Two of three rows grow a rule, the third one prunes it."""
    left, grows = np.ones(len(bad), bool), np.arange(len(bad)) % 3 > 0
    rules: list[Rule] = []
    while (left & grows & bad).any():
        rule: Rule = ()
        inside = left & grows
        while (inside & ~bad).any() and (c := _best_condition({k: v[inside] for k, v in ratios.items()}, bad[inside])):
            rule += (c,)
            inside &= c.rows(ratios)

        def worth(r: Rule) -> float:
            held = _holds(r, ratios, len(bad)) & left & ~grows
            return (held & bad).sum() / (held.sum() + 0.1)  # a rule that few rows back isn't worth much

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)), default=())
        if worth(rule) < precision:
            break
        rules.append(rule)
        left &= ~_holds(rule, ratios, len(bad))
    return rules


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, precision: float = PRECISION) -> list[Rule]:
    """Learn rules from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    Of more than ``sample`` labelled ids, those with the smallest hash are taken.
    Rows with a null label or without a text in ``docs`` don't count. Without any
    labelled row the list is empty and rejects nothing.
    """
    ship_package(docs.sparkSession)
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64(F.col("doc_id").cast("long")), "doc_id", "quality").limit(sample)
    # At most ``sample`` ids go to the texts, which stay where they are.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", statistics("text").alias("counts"))
    rows = known.select("doc_id", "quality", "counts.*").toPandas().sort_values(["doc_id", "quality"])
    if rows.empty:
        return []
    ratios = {name: (rows[over] / np.maximum(rows[under], 1)).to_numpy() for name, (over, under) in RATIOS.items()}
    return grow_rules(ratios, (rows["quality"] == 0).to_numpy(), precision)


def base_failed(counts: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def kept(rules: list[Rule], counts: Column) -> Column:
    """The decision list as a Spark expression: false for a text that fails, true for all others."""
    verdict = F.when(base_failed(counts), False)
    for rule in rules:
        held = F.lit(True)
        for condition in rule:
            held = held & condition.column(counts)
        verdict = verdict.when(held, False)
    return verdict.otherwise(True)
