"""Periodic runs of words: stretches that repeat one word sequence over and over.

Every run has a root that is a Lyndon word, the smallest of its rotations, under
some order of the words or under the reverse of that order. The first phase of
Baier's suffix sorting groups all positions by exactly these words: groups are
taken from the highest down, and each member hands its word on to the nearest
earlier position of a lower group. What a position has gathered when its own
group is taken is the longest Lyndon word that starts there. Both orders give
all roots; a root that is followed by its own copies is extended to both sides
as far as words one period apart agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.llm.arrow import mix, slices

# Words in the sequences whose return marks a stretch as worth sorting, at most.
GRAM = 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each position.

    ``ranks`` are the words as numbers, in the order to use; a number below
    zero parts two texts.
    """
    n = len(ranks)
    sizes = [1] * n
    order = np.argsort(ranks, kind="stable")
    borders = np.flatnonzero(np.diff(ranks[order], prepend=ranks[order[:1]] - 1))
    members = [part.tolist() for part in np.split(order, borders[1:])]
    if n and ranks[order[0]] < 0:
        del members[:int(np.searchsorted(ranks[order[borders]], 0))]
    group = [-1] * n
    for k, part in enumerate(members):
        for i in part:
            group[i] = k
    lower = list(range(-1, len(members) - 1))
    higher = list(range(1, len(members) + 1))
    # The nearest earlier position whose group has not been taken, found by
    # following links that get shorter with each search.
    link = list(range(n + 1))
    current = len(members) - 1
    higher[current:] = [-1]
    while current >= 0:
        taken = [i for i in members[current] if group[i] == current]
        members[current] = ()
        for i in taken:
            link[i + 1] = i
        # How often each earlier position meets the word of this group.
        met: dict[int, int] = {}
        for i in taken:
            j = i
            while link[j] != j:
                link[j] = link[link[j]]
                j = link[j]
            j -= 1
            if j >= 0 and group[j] >= 0:
                met[j] = met.get(j, 0) + 1
                sizes[j] = i + sizes[i] - j
        # Positions of one group that met it equally often stay together, right
        # above those that met it less often.
        fresh: dict[tuple[int, int], int] = {}
        for j in sorted(met, key=met.get, reverse=True) if len(met) > 1 else met:
            old = group[j]
            new = fresh.get((old, met[j]))
            if new is None:
                new = fresh[old, met[j]] = len(members)
                members.append([])
                above = higher[old]
                lower.append(old)
                higher.append(above)
                higher[old] = new
                lower[above] = new
            group[j] = new
            members[new].append(j)
        current = lower[current]
    return np.array(sizes, np.int64)


def repeating_parts(words: np.ndarray, least: int, times: int) -> list[tuple[int, int]]:
    """Stretches that hold every run, with few others: begin and end of each.

    All but the first period of a run consists of sequences that stood at most
    one period earlier. Positions whose sequence last stood too far back for the
    stretch around them are struck out until none is left to strike.
    """
    # No run is so short that it repeats no sequence of this size.
    gram = min(GRAM, *(max(least, times * q) - q for q in range(1, least + 2)))
    n = len(words) - gram + 1
    if n <= 0:
        return []
    grams = np.zeros(n, np.uint64)
    for k in range(gram):
        grams = mix(grams + words[k:k + n].astype(np.uint64) + np.uint64(1))
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    back = np.zeros(n, np.int64)
    back[order[1:][again]] = (order[1:] - order[:-1])[again]
    at = np.flatnonzero(back)
    while len(at):
        first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        length = np.diff(first, append=len(at))
        # The longest period that a run with so many repeated sequences can have.
        period = (length + gram - 1) // (times - 1)
        fits = back[at] <= np.repeat(period, length)
        if fits.all():
            begin = at[first]
            return [(max(int(b - p), 0), int(b + m + gram - 1))
                    for b, m, p in zip(begin, length, period, strict=True)]
        at = at[fits]
    return []


def agreement(words: np.ndarray, start: int, period: int, step: int) -> int:
    """How many words from ``start`` on, in direction ``step``, equal the word
    one period further in that direction."""
    total, size = 0, 16
    while True:
        if step > 0:
            here = words[start + total:start + total + size]
            there = words[start + total + period:start + total + period + size]
            here = here[:len(there)]
        else:
            end = start + 1 - total
            low = max(end - size, period)
            here = words[low:end][::-1]
            there = words[low - period:end - period][::-1] if end > low else here
        if not len(here):
            return total
        differs = here != there
        if differs.any():
            return total + int(differs.argmax())
        total, size = total + len(here), size * 2


def find_runs(words: np.ndarray, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period.

    ``words`` are numbers; equal words have equal numbers. A run has ``least``
    words and ``times`` periods (3 or more) at least, and no word beside it keeps
    its period.
    """
    parts = repeating_parts(words, least, times)
    if not parts:
        return []
    gap = np.array([-1])
    places = np.concatenate([x for a, b in parts for x in (np.arange(a, b), gap)])
    there = places >= 0
    ranks = np.full(len(places), -1, np.int64)
    ranks[there] = np.unique(words[places[there]], return_inverse=True)[1]
    top = int(ranks.max())
    found = set()
    for order in (ranks, np.where(there, top - ranks, -1)):
        size = lyndon_lengths(order)
        at = np.flatnonzero(there)
        p = size[at]
        # A run has a root among its first words that a copy follows.
        inside = at + 2 * p <= len(places)
        at, p = at[inside], p[inside]
        same = (size[at + p] == p) & (order[at + p] == order[at])
        at, p = at[same], p[same]
        behind = at - p
        first = (behind < 0) | (size[behind] != p) | (order[behind] != order[at])
        for i, q in zip(places[at[first]].tolist(), p[first].tolist(), strict=True):
            right = agreement(words, i, q, 1)
            if right < q:
                continue
            start = i - (agreement(words, i + q - 1, q, -1) if i + q - 1 >= q else 0)
            length = i + right + q - start
            if length >= max(least, times * q):
                found.add((start, length, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    number = {word: k for k, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def collapse_runs(documents: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Find the runs of each text of ``documents`` (doc_id, text) and cut them to
    one period.

    Returns doc_id, n_words, runs (start, length and period in words, by start
    and period) and text: the words that are left, joined by single spaces. Words
    end at ASCII white space and are compared as they stand. A run has at least
    ``least`` words and ``times`` periods, which must be 3 or more. A word goes if any run holds it after
    that run's first period. Each row is treated by itself, so ids may be null or
    repeated; a null text, or one without words, has no runs and an empty text. An
    empty table gives an empty table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                counts, runs, texts = [], [], []
                for value in part:
                    words = value.as_buffer().to_pybytes().split() if value.is_valid else []
                    found = find_runs(numbered(words), least, times) if len(words) >= least else []
                    counts.append(len(words))
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                    if found:
                        kept = np.ones(len(words), bool)
                        for start, length, period in found:
                            kept[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    texts.append(b" ".join(words))
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(part)), pa.array(counts, pa.int64()), pa.array(runs, shape),
                     pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "text"])
                at += len(part)

    shape = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, n_words long, runs {RUNS}, text string")
