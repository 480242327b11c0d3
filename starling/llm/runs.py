"""Find passages that repeat themselves at once, and keep one period of each.

A dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words so that equal
stretches of a text have equal names. Stretches that occur once drop out early. For each length,
the places where a stretch occurs again within twice that length form arithmetic progressions;
the step inside a progression and the distances from its end to the next one propose periods.
Each proposal is extended as far as words one period apart agree, and kept once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.text import as_bytes, by_size, byte_codes, mix, words

LEAST_WORDS = 12
#: A run of LEAST_WORDS words or more repeats a stretch of this length one period later.
SHORTEST = 4
EXACT = byte_codes(fold_case=False)
FAR = np.iinfo(np.int64).max


def repeated_factors(codes: np.ndarray, owner: np.ndarray):
    """Length, places and names of all stretches that their text has more than once.

    Places come by name, then in order."""
    at, key, width = np.arange(len(codes)), mix(codes + mix(owner.astype(np.uint64))), 1
    names = np.empty(len(codes), np.int64)
    while len(at):
        order = np.argsort(key, kind="stable")
        at, same = at[order], np.diff(key[order]) == 0
        again = np.append(False, same) | np.append(same, False)
        at, name = at[again], np.cumsum(np.append(True, ~same))[again]
        yield width, at, name
        names.fill(0)
        names[at] = name
        second = at + width
        inside = second < len(codes)
        at, name, second = at[inside], name[inside], second[inside]
        inside = (names[second] > 0) & (owner[second] == owner[at])
        at, key = at[inside], name[inside] * (len(codes) + 1) + names[second[inside]]
        width *= 2


def proposals(width: int, at: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and the periods proposed there by further occurrences within twice ``width``."""
    gaps = np.where(np.diff(name) == 0, np.diff(at), FAR)
    before, after = np.append(FAR, gaps), np.append(gaps, FAR)
    near = np.flatnonzero(after <= 2 * width)
    places, periods = [at[near]], [after[near]]
    for step, chosen in ((1, before < after), (-1, before > after)):  # ends, and starts, of progressions
        here, there = np.flatnonzero(chosen), np.flatnonzero(chosen) + step
        while len(here):
            there = there + step
            valid = (there >= 0) & (there < len(at))
            here, there = here[valid], there[valid]
            valid = (name[here] == name[there]) & (abs(at[there] - at[here]) <= 2 * width)
            here, there = here[valid], there[valid]
            places.append(np.minimum(at[here], at[there]))
            periods.append(abs(at[there] - at[here]))
    return np.concatenate(places), np.concatenate(periods)


def agreement(codes: np.ndarray, i: int, j: int, most: int) -> int:
    """How many words from place i on equal those from place j on, up to ``most``."""
    done, step = 0, 32
    while done < most:
        width = min(step, most - done)
        differ = codes[i + done:i + done + width] != codes[j + done:j + done + width]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + width, 2 * step
    return most


def runs_of(codes: np.ndarray, offsets: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, end and period of every run, in order; one run per row."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found = [proposals(*factors) for factors in repeated_factors(codes, owner) if factors[0] >= SHORTEST]
    if not found:
        return np.zeros((0, 3), np.int64)
    places, periods = (np.concatenate(side) for side in zip(*found))
    order = np.lexsort((places, periods))
    places, periods = places[order], periods[order]
    fresh = np.append(True, (np.diff(periods) != 0) | (np.diff(places) > 1))[:len(places)]
    backwards, runs, last, reach = codes[::-1], {}, 0, -1
    for place, period in zip(places[fresh].tolist(), periods[fresh].tolist()):
        if period == last and place + period < reach:
            continue
        low, high = offsets[owner[place]], offsets[owner[place] + 1]
        mirrored = len(codes) - place
        start = place - agreement(backwards, mirrored, mirrored - period, int(place - low))
        end = place + period + agreement(codes, place, place + period, int(high - place - period))
        last, reach = period, end
        if end - start >= max(least, 2 * period):
            runs.setdefault((start, end), period)  # periods rise, so the first is the smallest
    return np.array(sorted((start, end, period) for (start, end), period in runs.items()), np.int64).reshape(-1, 3)


def repetition(text: Column, least: int = LEAST_WORDS) -> Column:
    """A struct of ``runs`` (start, length and period in words, by start and period) and the
    ``collapsed`` text: its words, joined by one space, without those that repeat a run's period.

    A run is a stretch of at least ``least`` words and two periods whose words equal those one
    smallest period later, as long as it gets. Case matters. A NULL text counts as empty."""
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for part in by_size(texts):
            codes, _, _, offsets = words(*as_bytes(part), EXACT)
            runs, kept = runs_of(codes, offsets, least), np.ones(len(codes), bool)
            for start, end, period in runs:
                kept[start + period:end] = False
            cuts = np.searchsorted(runs[:, 0], offsets)
            for text, a, b, first, last in zip(part, offsets, offsets[1:], cuts, cuts[1:]):
                own = (text.as_py() or "").encode().split()
                if last > first:
                    own = [own[i] for i in np.flatnonzero(kept[a:b])]
                rows.append({"runs": [{"start": s - a, "length": e - s, "period": p} for s, e, p in runs[first:last].tolist()],
                             "collapsed": b" ".join(own).decode()})
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.array(rows, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))

    return F.arrow_udf(find, "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")(text)


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` (see ``repetition``) of every document.

    Other columns are left out. Rows are judged one by one, so repeated ids do no harm."""
    return docs.select("doc_id", repetition(F.col("text"), least).alias("found")).select("doc_id", "found.*")
