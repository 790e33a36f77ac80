"""Stretches of text that repeat themselves, found with multi-scale minimizers.

A run is a stretch of words in which every word equals the one a period
earlier, at least two periods long, and which no neighbouring word extends.
Short periods are found by comparing the words with themselves at each lag.
For longer ones, each scale picks the smallest hashed word group of every
window.  Inside a run the same groups are picked again one period later, so
equal picks at a distance of that scale are seeds, which are extended to whole
runs.  Every run is found, whatever its period, and checked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsweep.llm.storage import prepare_workers

#: Periods below twice this many words are found by direct lag scans; the first scale has groups of this size.
FIRST_GROUP = 16
#: Words whose runs are searched together.
BATCH_WORDS = 500_000
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scattered evenly, equal ones alike."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _stretches(words: np.ndarray, lag: int, min_length: int) -> np.ndarray:
    """Rows (start, end, lag) of all maximal stretches that repeat after ``lag`` words and are long enough."""
    same = np.flatnonzero(words[:-lag] == words[lag:])
    least = max(min_length - lag, lag)
    if len(same) < least:
        return np.empty((0, 3), np.int64)
    first = np.flatnonzero(np.r_[True, np.diff(same) != 1])
    sizes = np.diff(np.r_[first, len(same)])
    enough = sizes >= least
    starts = same[first[enough]]
    return np.column_stack([starts, starts + sizes[enough] + lag, np.full(len(starts), lag)])


class _Hashes:
    """Hashes of any part of a word sequence; equal parts have equal hashes."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.power, self.inverse = _powers(_BASE, self.n + 1), _powers(_INVERSE, self.n + 1)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(_mixed(words.astype(np.uint64)) * self.power[:-1], dtype=np.uint64, out=self.sums[1:])

    def groups(self, size: int, end: int) -> np.ndarray:
        """The hash of the ``size`` words from each place before ``end``."""
        return _mixed((self.sums[size:end + 1] - self.sums[:end + 1 - size]) * self.inverse[:end + 1 - size])

    def same(self, at: np.ndarray, lag: np.ndarray, size: int) -> np.ndarray:
        """Whether the ``size`` words from ``at`` equal those ``lag`` later."""
        here = (self.sums[at + size] - self.sums[at]) * self.power[lag]
        return here == self.sums[at + lag + size] - self.sums[at + lag]

    def extend(self, at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the whole stretch around ``at`` in which words equal those ``lag`` later."""
        start, end = at.copy(), at.copy()
        step = 1 << max(self.n.bit_length() - 1, 0)
        while step:
            fits = np.flatnonzero(end + lag + step <= self.n)
            fits = fits[self.same(end[fits], lag[fits], step)]
            end[fits] += step
            fits = np.flatnonzero(start >= step)
            fits = fits[self.same(start[fits] - step, lag[fits], step)]
            start[fits] -= step
            step >>= 1
        return start, end + lag


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the first smallest hash of every ``width`` consecutive ones."""
    bits = np.uint64(len(hashes).bit_length())
    lowest = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    picked = np.zeros(len(hashes), bool)
    picked[(lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = True
    return np.flatnonzero(picked)


def _seeds(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags, from 2 to 4 times ``size``, at which a run may repeat.

    Equal picks that follow each other in even, small steps form a chain: there
    the text has a shorter period.  Two members of two chains lie on the same
    run as the pairs a step before them, so only pairs with a chain's head count.
    Their number is in proportion to the text, however often a pick occurs.
    """
    places = _minimizers(hashes, size + 1)
    order = np.argsort(hashes[places], kind="stable")
    places, values = places[order], hashes[places][order]
    new = np.r_[True, values[1:] != values[:-1]]
    group = np.cumsum(new) - 1
    repeated = np.bincount(group)[group] > 1
    if not repeated.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places, new = places[repeated], new[repeated]
    group = np.cumsum(new) - 1
    gap = np.r_[0, np.diff(places)]
    gap[new] = np.iinfo(np.int64).max
    step = np.minimum.reduceat(gap, np.flatnonzero(new))[group]
    keys = group * (len(hashes) + 8 * size) + places
    heads = np.flatnonzero((gap != step) | (step > size // 2))

    def pairs(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        first, last = np.searchsorted(keys, keys[heads] + low), np.searchsorted(keys, keys[heads] + high)
        sizes = last - first
        others = np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        return places[np.repeat(heads, sizes)], places[others]

    head, later = pairs(2 * size, 4 * size)
    again, earlier = pairs(1 - 4 * size, 1 - 2 * size)
    return np.r_[head, earlier], np.r_[later - head, again - earlier]


def runs_of_words(words: np.ndarray, min_length: int = 12, longest: int | None = None) -> np.ndarray:
    """Rows (start, end, period) of all runs in a sequence of word numbers, by start, then period.

    ``longest`` is the length of the longest part between unique numbers, where known.
    """
    longest = len(words) if longest is None else longest
    found = [_stretches(words, lag, min_length) for lag in range(1, min(2 * FIRST_GROUP - 1, longest // 2) + 1)]
    known = {(start, end) for rows in found for start, end, _ in rows.tolist()}
    size = FIRST_GROUP
    hashes = _Hashes(words) if longest >= 4 * size else None
    while longest >= 4 * size:
        at, lag = _seeds(hashes.groups(size, len(words)), size)
        if len(at):
            start, end = hashes.extend(at, lag)
            rows = np.column_stack([start, end, lag])[end - start >= np.maximum(min_length, 2 * lag)]
            for start, end, period in np.unique(rows, axis=0).tolist():
                if (start, end) in known:
                    continue  # a multiple of this stretch's smallest period
                if np.array_equal(words[start:end - period], words[start + period:end]):
                    known.add((start, end))
                    found.append(np.array([[start, end, period]]))
                else:  # two parts with one hash: compare the words themselves
                    found.append(_stretches(words, period, min_length))
        size *= 2
    rows = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    # A multiple of a run's period gives the same stretch; its smallest period counts.
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    if len(rows):
        rows = rows[np.r_[True, (np.diff(rows[:, :2], axis=0) != 0).any(axis=1)]]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _search(texts: list[list[bytes]], min_length: int) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs (start, length, period) and collapsed text of each list of words."""
    numbers: dict[bytes, int] = {}
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    starts = np.r_[0, np.cumsum(lengths + 1)[:-1]]
    # Numbers from len(words) on stand between texts; each occurs once, so no run reaches over them.
    total = int(lengths.sum())
    words = np.arange(total, total + total + len(texts), dtype=np.int64)
    fresh = count()
    for start, i in zip(starts.tolist(), order):
        words[start:start + len(texts[i])] = np.fromiter(map(numbers.setdefault, texts[i], fresh), np.int64, len(texts[i]))
    out: list[tuple[list[tuple[int, int, int]], bytes]] = [([], b"")] * len(texts)
    by_text: dict[int, list[tuple[int, int, int]]] = {}
    rows = _runs_by_length(words, lengths, (starts + lengths).tolist(), min_length)
    for place, (start, end, period) in zip((np.searchsorted(starts, rows[:, 0], "right") - 1).tolist(), rows.tolist()):
        by_text.setdefault(place, []).append((start - int(starts[place]), end - start, period))
    for place, i in enumerate(order):
        runs, kept = by_text.get(place, []), texts[i]
        if runs:
            keep = np.ones(len(kept), bool)
            for start, length, period in runs:
                keep[start + period:start + length] = False
            kept = [kept[k] for k in np.flatnonzero(keep).tolist()]
        out[i] = (runs, b" ".join(kept))
    return out


def _runs_by_length(words: np.ndarray, lengths: np.ndarray, ends: list[int], min_length: int) -> np.ndarray:
    """Runs of texts laid end to end, longest first; texts of one size class are searched together."""
    found, first = [], 0
    while first < len(lengths) and lengths[first] >= min_length:
        last = int(np.searchsorted(-lengths, -max(lengths[first] // 4, min_length), "right"))
        begin = 0 if first == 0 else ends[first - 1] + 1
        rows = runs_of_words(words[begin:ends[last - 1]], min_length, int(lengths[first]))
        found.append(rows + np.array([begin, begin, 0]))
        first = last
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def collapse_runs(documents: DataFrame, text: str = "text", min_length: int = 12) -> DataFrame:
    """The input with columns runs and collapsed, which replace columns of these names.

    ``runs`` lists every stretch of at least ``min_length`` words and two periods
    with its start (counted from 0), length and smallest period, by start, then
    period.  ``collapsed`` is the text with one space between words and each run
    cut to its first period.  A null or empty text has no runs and an empty
    collapsed text.  Repeated rows are kept; texts of any length are searched whole.
    """
    prepare_workers()

    @F.arrow_udf("runs array<struct<start long, length long, period long>>, collapsed string")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done: list[tuple[list[tuple[int, int, int]], bytes]] = []
            held: list[list[bytes]] = []
            size = 0
            for value in batch.cast(pa.binary()):
                held.append((value.as_py() or b"").split())  # parts at the six ASCII white-space characters
                size += len(held[-1])
                if size >= BATCH_WORDS:
                    done += _search(held, min_length)
                    held, size = [], 0
            done += _search(held, min_length)
            runs = pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in done],
                            pa.list_(RUN_TYPE))
            yield pa.StructArray.from_arrays(
                [runs, pa.array([kept for _, kept in done], pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("runs", "collapsed")]
    return (documents.select(*kept, search(F.col(f"`{text}`")).alias("_found"))
            .select(*kept, "_found.runs", "_found.collapsed"))


def describe_runs(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``collapse_runs``: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of several longest runs the first counts, then the one with the shortest
    period.  Without runs its columns are null.
    """
    longest = F.expr("array_sort(runs, (a, b) -> CASE WHEN a.length > b.length THEN -1 WHEN a.length < b.length THEN 1"
                     " WHEN a.start < b.start THEN -1 WHEN a.start > b.start THEN 1"
                     " ELSE int(signum(a.period - b.period)) END)")
    lines = F.expr(r"concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')))")
    return collapsed.select(
        key, F.size("runs").cast("long").alias("n_runs"), F.get(longest, F.lit(0)).alias("_run"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(key, "n_runs", "_run.start", "_run.length", "_run.period",
             F.expr("_run.length * 1000 div _run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
