"""Periodic runs of words: stretches where the same words come again and again.

A run is a stretch of consecutive words with a smallest period ``p`` (words ``p`` apart are
equal) that neither neighbour extends. Boilerplate loops, stuck generators and repeated
menus show up as runs; collapsing one keeps its first period.

Every run repeats some short phrase, so only the stretches covered by phrases that occur twice are
searched; most texts have none. Such a stretch goes into a suffix automaton. Its suffix links form
a tree in which every node's phrases last ended at the same word. Appending word ``i`` makes
``i`` the last end on the path from its prefix to the root. A link-cut access walks this path in
segments of equal previous end ``j``. If the longest phrase of a segment has at least ``i - j`` words, its two
occurrences touch or overlap: they are a square of period ``i - j`` that starts where the phrase's
earlier occurrence does. Squares with the same start and period grow into one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.common import vectorized, with_results

MIN_WORDS = 12
_BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")

Run = tuple[int, int, int]      # start, length, period, in words


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    words = text.encode("utf-8", "surrogatepass").translate(_BLANKS).split(b" ")
    return [w for w in words if w]


def repeated_stretches(ids: np.ndarray, phrase: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) covered by phrases of ``phrase`` words that occur twice in the stretch.

    A run of at least ``2 * phrase`` words repeats its first and second period's phrases, and these cover all
    of it, so every run lies within one stretch. Equal hashes of different phrases only widen a stretch.
    """
    todo = [(0, len(ids))]
    while todo:
        start, end = todo.pop()
        count = end - start - phrase + 1
        if count <= phrase:
            continue
        part = ids[start:end].astype(np.uint64)
        hashes = np.zeros(count, np.uint64)
        for k in range(phrase):
            hashes = (hashes + part[k:k + count] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        marked = np.zeros(count, bool)
        marked[order[1:][same]] = True
        marked[order[:-1][same]] = True
        places = np.flatnonzero(marked)
        if not len(places):
            continue
        breaks = np.flatnonzero(np.diff(places) > phrase)
        firsts = places[np.concatenate([[0], breaks + 1])]
        lasts = places[np.concatenate([breaks, [len(places) - 1]])] + phrase
        if len(firsts) == 1 and lasts[0] - firsts[0] == end - start:
            yield start, end
        else:
            todo += [(start + int(a), start + int(b)) for a, b in zip(firsts, lasts, strict=True)]


def suffix_automaton(ids: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, longest phrase lengths, and the state of every prefix; state 0 is the root."""
    steps: list[dict[int, int]] = [{}]
    link, length, prefixes = [-1], [0], []
    last = 0
    for word in ids:
        new = len(link)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            target = steps[at][word]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                split = len(link)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = split
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = split
                    at = link[at]
        last = new
        prefixes.append(new)
    return link, length, prefixes


def find_squares(ids: list[int]) -> dict[tuple[int, int], int]:
    """The last word of every maximal repetition, by its start and smallest period.

    The link tree is kept as paths of nodes with one last end each; every path is a splay tree by
    depth, whose root holds the path's last end. Access moves the nodes above a prefix to one path.
    """
    parent, length, prefixes = suffix_automaton(ids)
    left, right = [-1] * len(parent), [-1] * len(parent)
    last_end = [-1] * len(parent)
    runs: dict[tuple[int, int], int] = {}

    def rotate(x: int) -> None:
        p = parent[x]
        g = parent[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child >= 0:
            parent[child] = p
        parent[p], parent[x] = x, g
        if g >= 0 and left[g] == p:
            left[g] = x
        elif g >= 0 and right[g] == p:
            right[g] = x
        else:
            last_end[x] = last_end[p]

    def splay(x: int) -> None:
        while (p := parent[x]) >= 0 and (left[p] == x or right[p] == x):
            g = parent[p]
            if g >= 0 and (left[g] == p or right[g] == p):
                rotate(p if (left[g] == p) == (left[p] == x) else x)
            rotate(x)

    for i, state in enumerate(prefixes):
        below, x = -1, state
        while x >= 0:
            splay(x)
            before = last_end[x]
            if right[x] >= 0:
                last_end[right[x]] = before
            right[x] = below
            if 0 <= before and i - before <= length[x]:
                runs[before - length[x] + 1, i - before] = i
            below, x = x, parent[x]
        last_end[below] = i
    return runs


def periodic_runs(ids: np.ndarray, min_words: int = MIN_WORDS) -> list[Run]:
    """All runs of at least ``min_words`` words and two periods, by start and then period."""
    found = []
    for start, end in repeated_stretches(ids, min_words // 2):
        for (first, period), last in find_squares(ids[start:end].tolist()).items():
            if last - first + 1 >= max(min_words, 2 * period):
                found.append((start + first, last - first + 1, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by a space, without those that come after the first period of a run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(w for w, keep in zip(words, kept, strict=True) if keep)


def find_periodic_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` plus ``runs`` (start, length, period of each, in words) and ``collapsed``, the text without repeats.

    Runs are ordered by start, then period. Words of ``collapsed`` are joined by single spaces. Null, empty and
    blank texts have no runs and an empty ``collapsed``. Columns of ``docs`` with these names are replaced.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch:
                words = words_of(value or "")
                numbers: dict[bytes, int] = {}
                ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
                runs = periodic_runs(ids, min_words) if len(numbers) < len(words) else []
                rows.append((runs, (collapse(words, runs) if runs else b" ".join(words)).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    kind = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
    return with_results(docs, vectorized(search, kind)(F.col(text)), ["runs", "collapsed"])
