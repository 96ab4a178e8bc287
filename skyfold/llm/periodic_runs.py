"""Find stretches of text that repeat a few words over and over.

A dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words, so that
equal stretches within a text have equal names. A name of double length is the pair
of the names of its halves. Successive places of one name, within twice its length,
form arithmetic progressions, and the step of a progression proposes a period. A
period of q words is exact for the first length that is not shorter than q, because
within a run such a stretch comes again after q words and not before. Each run is
thus taken from one length only, and other proposals for it are dropped.

A stretch that occurs once in its text can't be part of a repeated longer one, so
only places of repeated names go on to the next length. In ordinary text few are
left after three doublings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyfold.llm.shared import slices
from skyfold.llm.words import Words, split
from skyfold.session import ship_package

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUN = "array<struct<start:long,length:long,period:long>>"


def runs_of(words: Words, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Start, length and period of all runs of a batch, as rows of one array sorted by start and period."""
    if least_periods < 3:
        raise ValueError("runs are exact from three periods on")
    text = words.text_of_word()
    at = np.arange(len(text))
    names = text * max(len(words.distinct), 1) + words.codes
    size, found = 1, [np.zeros((0, 3), np.int64)]
    while True:
        _, names, times = np.unique(names, return_inverse=True, return_counts=True)
        repeated = times[names] > 1
        at, names = at[repeated], names[repeated]
        if not len(at):
            break
        found.append(_runs_from(at, names, size, least_words, least_periods))
        # Names of double length start where both halves are left.
        second = np.searchsorted(at, at + size)
        whole = second < len(at)
        whole[whole] = (at[second[whole]] == at[whole] + size) & (text[at[second[whole]]] == text[at[whole]])
        at, names, size = at[whole], names[whole] * (names.max() + 1) + names[second[whole]], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_from(at: np.ndarray, names: np.ndarray, size: int, least_words: int, least_periods: int) -> np.ndarray:
    """Runs with a period above size / 2 and up to size, from the places of names of that size."""
    order = np.argsort(names, kind="stable")
    step = np.full(len(at), -1)
    same = names[order[1:]] == names[order[:-1]]
    step[order[:-1][same]] = (at[order[1:]] - at[order[:-1]])[same]
    exact = (2 * step > size) & (step <= size)
    at, step = at[exact], step[exact]
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # Neighbouring places with one step are one run, which ends with the last repeated stretch.
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(step) != 0)]))
    last = np.concatenate([first[1:], [len(at)]]) - 1
    start, period = at[first], step[first]
    length = at[last] + size + period - start
    return np.stack([start, length, period], axis=1)[length >= np.maximum(least_words, least_periods * period)]


def _collapse(batches: Iterator[pa.RecordBatch], least_words: int, least_periods: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = split(part["text"])
        runs = runs_of(words, least_words, least_periods)
        # Each run adds one from its second period on and takes it back at its end.
        depth = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(depth)[:-1] == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[words.starts]
        left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.distinct.take(pa.array(words.codes[kept])))
        of_text = np.searchsorted(words.starts, runs[:, 0], side="right") - 1
        fields = {"start": runs[:, 0] - words.starts[of_text], "length": runs[:, 1], "period": runs[:, 2]}
        bounds = np.searchsorted(of_text, np.arange(len(part) + 1))
        yield pa.record_batch({
            "doc_id": part["doc_id"], "n_words": pa.array(np.diff(words.starts), pa.int64()),
            "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], list(fields))),
            "collapsed": pc.binary_join(left, " "),
        })


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Runs of each row of ``docs`` (columns doc_id and text), as (doc_id, n_words, runs, collapsed).

    A run is a stretch of words with smallest period q, with at least ``least_words``
    words and ``least_periods`` periods, that no neighbouring word extends. ``runs``
    has the start (in words from 0), length and period of each, by start, then period.
    ``collapsed`` is the text with each run cut to its first period, its words joined
    by single spaces. Words are compared as they are written. A null text counts as
    empty: it has no runs and an empty collapsed text. Repeated rows are handled row
    by row; other columns of ``docs`` are left out.
    """
    ship_package(docs.sparkSession)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUN}, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(partial(_collapse, least_words=least_words, least_periods=least_periods), schema)
