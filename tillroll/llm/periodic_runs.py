"""Find stretches of words that repeat with a fixed period, and collapse them.

Texts are compressed by Re-Pair: pairs of neighbouring symbols that occur
more than once become a rule, the most frequent first, until none is left. A
run that lies within one rule's expansion crosses the seam between its two
halves, or lies within a half. So the runs over each rule's seam are found
once, on its first expansion, and carried to all its other places; runs over
the seams between the symbols that are left complete them. Of the stretches
found with one period, those within a longer one go.

Periodic text shrinks to a few rules, so its many copies cost little. Texts
are compressed together, in parts of bounded size, but never share a rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress as choose

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_PERIODS = 6, 4

#: Texts are compressed together up to about so many words.
PART_WORDS = 200_000

RUN = "struct<start: bigint, length: bigint, period: bigint>"


@dataclass(frozen=True)
class Grammar:
    """Rules by their first expansion, the places of all expansions, and the seams left.

    The first expansion of rule ``i`` covers the words from ``first[i]`` up to
    ``end[i]``, and its second half begins at ``middle[i]``. Entry ``j`` of
    ``rule`` and ``place`` is one expansion. ``seams`` are the starts of the
    symbols in the compressed text.
    """

    first: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    rule: np.ndarray
    place: np.ndarray
    seams: np.ndarray


def compress(words: np.ndarray) -> Grammar:
    """Compress word numbers by Re-Pair, many pairs in each pass.

    A pass counts all pairs and replaces each that is more frequent than the
    pairs it overlaps. A pair that occurs once stays for good, since nothing
    can add another, so symbols between two such pairs leave the work.
    """
    symbols, start = words.astype(np.int64), np.arange(len(words))
    end, open_ = start + 1, start < len(words) - 1  # whether a symbol's pair with the next may repeat
    rules, places, seams = [], [], [np.empty(0, np.int64)]
    known, next_symbol = 0, int(words.max(initial=0)) + 1
    while open_.any():
        at = np.flatnonzero(open_)
        _, kind, times = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True, return_counts=True)
        # In a random order, equally frequent pairs give way to few of their neighbours.
        times, kind = times[kind], np.random.default_rng(len(at)).permutation(len(times))[kind]
        alone = at[times == 1]
        seams.append(start[alone + 1])
        open_[alone] = False
        rank = np.zeros(len(symbols) + 2, np.int64)
        rank[at + 1] = np.where(times > 1, times * len(at) + kind, 0)
        own, before, after = rank[1:-1], rank[:-2], rank[2:]
        best = np.flatnonzero((own > 0) & (own >= before) & (own >= after))
        if len(best):
            # Only pairs of one symbol, as in "a a a a", tie with a neighbour: take every second.
            begins = np.append(True, np.diff(best) != 1)
            best = best[(best - np.maximum.accumulate(np.where(begins, best, 0))) % 2 == 0]
            _, example, rule = np.unique(own[best], return_index=True, return_inverse=True)
            example = best[example]
            rules.append((start[example], start[example + 1], end[example + 1]))
            places.append((known + rule, start[best]))
            symbols[best], end[best], open_[best] = next_symbol + known + rule, end[best + 1], open_[best + 1]
            known += len(example)
        stays = open_ | np.append(False, open_[:-1])
        stays[best + 1] = False
        symbols, start, end, open_ = symbols[stays], start[stays], end[stays], open_[stays]
    none = np.empty(0, np.int64)
    first, middle, last = map(np.concatenate, zip(*rules)) if rules else (none,) * 3
    rule, place = map(np.concatenate, zip(*places)) if places else (none,) * 2
    return Grammar(first, middle, last, rule, place, np.concatenate(seams))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two arrays."""
    length, done, step = min(len(a), len(b)), 0, 32
    while done < length:
        differ = a[done : min(done + step, length)] != b[done : min(done + step, length)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 4
    return length


def _squares(strings: np.ndarray, at: np.ndarray, size: int, low: np.ndarray, middle: np.ndarray, high: np.ndarray):
    """Squares that begin or end at a seam, with periods from ``size`` to twice that.

    A square is a stretch of two equal halves. ``strings`` has the hash of the
    ``size`` words from each place on, and ``at`` the places whose string
    occurs again. Returns the seam's number, the period and the start.
    """
    order = at[np.argsort(strings[at], kind="stable")]
    same = strings[order[1:]] == strings[order[:-1]]
    close = same & (np.diff(order) < 2 * size)
    close = np.append(close, False) | np.append(False, close)
    total = 3 * len(strings)
    group = np.cumsum(np.append(False, ~same)) * total
    keys, spot = group + order, np.full(len(strings), -1)
    spot[order[close]] = np.flatnonzero(close)
    found = []
    for anchor, nearest, furthest in ((middle, size, 2 * size - 1), (middle - size, 1 - 2 * size, -size)):
        seam = np.flatnonzero((anchor >= 0) & (anchor < len(strings)))
        seam = seam[spot[anchor[seam]] >= 0]
        here = anchor[seam]
        own = group[spot[here]]
        begin = np.searchsorted(keys, own + np.maximum(here + nearest, 0))
        count = np.maximum(np.searchsorted(keys, own + here + furthest, "right") - begin, 0)
        chosen = np.repeat(np.arange(len(seam)), count)
        other = order[np.arange(len(chosen)) - np.repeat(np.cumsum(count) - count, count) + begin[chosen]]
        seam, period = seam[chosen], np.abs(other - here[chosen])
        square = middle[seam] - (0 if nearest > 0 else 2) * period
        inside = (square >= low[seam]) & (square + 2 * period <= high[seam])
        seam, period, square = seam[inside], period[inside], square[inside]
        equal = (strings[square] == strings[square + period]) & (
            strings[square + period - size] == strings[square + 2 * period - size]
        )
        found.append((seam[equal], period[equal], square[equal]))
    return tuple(map(np.concatenate, zip(*found)))


def runs_over_seams(words: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Rows of seam number, start, end and period of the runs over each seam.

    Seam ``i`` lies before word ``middle[i]``, and its runs are looked for
    from ``low[i]`` up to ``high[i]``. Of at least four periods, two lie on one
    side of the seam, so each run has a square that begins or ends there.
    Those are looked for by periods from 1 to 2, 2 to 4 and so on.
    """
    found = []
    start, end, period = middle.copy(), middle.copy(), np.ones_like(middle)  # of each seam's last run
    strings, size, at = _mix(words.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 1, np.arange(len(words))
    while len(at) > 1:
        # Around a seam deep within a known run there are no others of this size.
        reach = 4 * size
        todo = np.flatnonzero((start > np.maximum(low, middle - reach)) | (end < np.minimum(high, middle + reach)))
        seam, periods, square = _squares(strings, at, size, low[todo], middle[todo], high[todo])
        seam = todo[seam]
        for i in np.lexsort((periods, seam)):
            s, q, a = seam[i], int(periods[i]), int(square[i])
            if q % period[s] == 0 and start[s] <= a and a + 2 * q <= end[s]:
                continue
            begin = a - _equal_words(words[low[s] : a][::-1], words[low[s] : a + q][::-1])
            stop = a + q + _equal_words(words[a : high[s]], words[a + q : high[s]])
            start[s], end[s], period[s] = begin, stop, q
            if stop - begin >= max(MIN_WORDS, MIN_PERIODS * q):
                found.append((s, begin, stop, q))
        # Longer strings occur again only where these do.
        order = at[np.argsort(strings[at], kind="stable")]
        same = strings[order[1:]] == strings[order[:-1]]
        at = np.sort(order[np.append(same, False) | np.append(False, same)])
        at = at[at + 2 * size <= len(words)]
        longer = strings.copy()
        longer[:-size] = _mix(strings[:-size] * np.uint64(0x9E3779B97F4A7C15) + strings[size:])
        strings, size = longer, 2 * size
    return np.array(found, np.int64).reshape(-1, 4)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of start, end and smallest period of all runs, by start, then period.

    ``words`` holds the word numbers of several texts, which have no number in
    common; text ``i`` begins at ``bounds[i]`` and ends at ``bounds[i + 1]``.
    """
    grammar = compress(words)
    text = np.searchsorted(bounds, grammar.seams, "right") - 1
    low, high = bounds[text], bounds[text + 1]
    wide = np.flatnonzero(grammar.end - grammar.first >= MIN_WORDS)
    across = runs_over_seams(
        words,
        np.concatenate([low, grammar.first[wide]]),
        np.concatenate([grammar.seams, grammar.middle[wide]]),
        np.concatenate([high, grammar.end[wide]]),
    )
    within = across[across[:, 0] >= len(low)]
    rule = wide[within[:, 0] - len(low)]
    order = np.argsort(grammar.rule, kind="stable")
    begin, stop = (np.searchsorted(grammar.rule[order], rule, side) for side in ("left", "right"))
    copy = np.repeat(np.arange(len(rule)), stop - begin)
    nth = np.arange(len(copy)) - np.repeat(np.cumsum(stop - begin) - (stop - begin), stop - begin)
    moved = grammar.place[order[begin[copy] + nth]] - grammar.first[rule[copy]]
    carried = within[copy, 1:] + np.column_stack([moved, moved, np.zeros_like(moved)])
    runs = np.concatenate([across[across[:, 0] < len(low), 1:], carried])

    # Of one period, only stretches that reach further than all before them are whole.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    ends = runs[:, 1] + runs[:, 2] * (len(words) + 1)
    runs = runs[ends > np.append(-1, np.maximum.accumulate(ends)[:-1])]
    # A multiple of the smallest period gives the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse_part(texts: list[list[bytes]]) -> tuple[list[list[dict]], list[str]]:
    """Runs and remaining text of each list of words."""
    numbers, bounds, used = [], np.cumsum([0, *map(len, texts)]), 0
    for text in texts:
        number = {}
        numbers.append(np.array([number.setdefault(w, used + len(number)) for w in text], np.int64))
        used += len(number)
    runs = find_runs(np.concatenate(numbers), bounds)
    edges = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    stays = np.cumsum(edges) == 0
    ends = np.searchsorted(runs[:, 0], bounds)
    listed, left = [], []
    for i, text in enumerate(texts):
        own = runs[ends[i] : ends[i + 1]]
        listed.append([{"start": a - bounds[i], "length": b - a, "period": q} for a, b, q in own])
        left.append(b" ".join(choose(text, stays[bounds[i] : bounds[i + 1]]) if len(own) else text).decode())
    return listed, left


def _collapse(batches):
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    for batch in batches:
        runs, left, part, size = [], [], [], 0
        for text in batch.column("text").cast(pa.binary()):
            part.append((text.as_py() or b"").split())
            size += len(part[-1])
            if size >= PART_WORDS:
                for whole, more in zip((runs, left), _collapse_part(part)):
                    whole += more
                part, size = [], 0
        if part:
            for whole, more in zip((runs, left), _collapse_part(part)):
                whole += more
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(runs, pa.list_(run)), pa.array(left, pa.string())], ["doc_id", "runs", "collapsed"]
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    Words are separated by ASCII white space. A run is a stretch with its
    smallest period that no neighbouring word continues; it has at least 6
    words and 4 periods. ``runs`` lists start (word number from 0), length and
    period, by start, then period. ``collapsed`` is the text with only the
    first period of each run, its words joined by one space. NULL and empty
    texts have no runs and collapse to "". Repeated rows and ids are treated
    one by one; other columns play no part.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _collapse, f"doc_id bigint, runs array<{RUN}>, collapsed string"
    )


def report_runs(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its strongest run, and checksums.

    The strongest run has the most periods; of equals the first counts. It is
    NULL without runs. ``exponent_milli`` is its number of periods in
    thousandths. ``runs_sha256`` covers a line "start,length,period" per run.
    """
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    strongest = F.aggregate(
        "runs", F.lit(None).cast(RUN), lambda best, run: F.when(best.isNull() | more(best, run), run).otherwise(best)
    )
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return (
        collapse_runs(docs)
        .withColumn("best", strongest)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
