"""Find stretches of a text that repeat the same words over and over, and collapse them.

The method is a dictionary of basic factors: every stretch of 1, 2, 4, 8 ... words
gets a name, made from the names of its halves, so equal stretches share a name.
Inside a run of period q, a stretch of at least q words comes again exactly q
words later. Neighbouring places whose next occurrence is equally far away
therefore propose a run, and the run reaches as far as their stretches do. Each
run has one length of stretch that finds it: the smallest that isn't shorter
than its period.

A run holds at least four periods, so names that a text has fewer than three
times are dropped at once, and ordinary text needs only the shortest stretches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.llm.text_batch import TextBytes, map_texts, mix, spread

FEWEST_WORDS = 6
FEWEST_PERIODS = 4


def find_runs(names: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Runs of several texts as rows of start, length and period, by start and period.

    `names` holds one number per word, and texts[i]:texts[i + 1] the words of text i.
    Starts count from the first word of all."""
    own = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    name = np.unique(mix(names.astype(np.uint64) + mix(own.astype(np.uint64))), return_inverse=True)[1]
    places = np.arange(len(name))
    longest = int(np.diff(texts).max(initial=0))
    found, size = [np.empty((0, 3), np.int64)], 1
    while len(places) and size <= longest // 2:
        order = np.argsort(name, kind="stable")  # places ascend, so equal names stay in their order
        same = name[order][1:] == name[order][:-1]
        gap = np.zeros(len(places), np.int64)
        gap[order[:-1][same]] = (places[order[1:]] - places[order[:-1]])[same]
        gap[(2 * gap <= size) | (gap > size)] = 0
        changes = np.flatnonzero((np.diff(gap, prepend=0) != 0) | (np.diff(places, prepend=-2) != 1))
        first, last = changes, np.append(changes[1:], len(gap)) - 1
        period = gap[first]
        length = last - first + size + period
        runs = (period > 0) & (length >= np.maximum(FEWEST_WORDS, FEWEST_PERIODS * period))
        found.append(np.stack([places[first], length, period], 1)[runs])

        often = np.bincount(name)[name] > 2
        places, name = places[often], name[often]
        later = np.searchsorted(places, places + size)
        later[later == len(places)] = 0
        both = (places[later] == places + size) & (own[places] == own[places[later]])
        name = np.unique(name[both] * (len(own) + 1) + name[later[both]], return_inverse=True)[1]
        places, size = places[both], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(text: TextBytes, starts: np.ndarray, ends: np.ndarray, own: np.ndarray) -> pa.Array:
    """These words of each text, joined by single spaces."""
    lengths = ends - starts + 1
    joined = np.append(text.data, np.uint8(0x20))[spread(starts, lengths)]
    spaces = np.cumsum(lengths) - 1
    joined[spaces] = 0x20
    last = np.append(own[1:] != own[:-1], True)[: len(own)]
    joined = np.delete(joined, spaces[last])
    sizes = np.bincount(own, weights=lengths, minlength=len(text)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes - (sizes > 0))])
    return pa.LargeStringArray.from_buffers(len(text), pa.py_buffer(offsets), pa.py_buffer(joined))


def _describe(text: TextBytes) -> dict[str, pa.Array]:
    starts, ends, texts = text.words()
    runs = find_runs(text.hasher()(starts, ends), texts)
    own = np.repeat(np.arange(len(text)), np.diff(texts))
    repeats = np.zeros(len(starts) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    of_text = own[runs[:, 0]]
    offsets = np.searchsorted(of_text, np.arange(len(text) + 1))
    columns = [pa.array(runs[:, 0] - texts[of_text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    return {
        "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
        "collapsed": _collapsed(text, starts[kept], ends[kept], own[kept]),
    }


def collapse_runs(docs: DataFrame, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """Add the periodic runs of every whole text, and the text without their repetitions.

    Words are runs of characters other than white space of ASCII. A run is a
    stretch of at least six words and four periods in which words one period
    apart are equal, as long as it can be, with its smallest period. `runs`
    holds start (from 0), length and period of each, counted in words, by start
    and period. `collapsed` has all words but those that some run holds after
    its first period, joined by single spaces.

    A text that is null, empty or blank has no runs and collapses to an empty
    one. Repeated rows are treated alike; an input column with the name of a new
    one is left out.
    """
    return map_texts(docs, _describe, "runs array<struct<start: long, length: long, period: long>>, collapsed string", text, carry)


def strongest_run(runs: str) -> Column:
    """The run that repeats most often for its period; of equals, the first, then that of shorter period. Null without runs."""

    def stronger(best: Column, run: Column) -> Column:
        a, b = run["length"] * best["period"], best["length"] * run["period"]
        return F.when(best.isNull() | (a > b), run).otherwise(best)  # runs come by start and period

    first = F.get(runs, F.lit(0))
    return F.aggregate(runs, first, stronger)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the strongest, and fingerprints of all runs and of the collapsed text."""
    found = collapse_runs(docs, carry=["doc_id"]).withColumn("best", strongest_run("runs"))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
