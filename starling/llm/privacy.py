"""Find and mask personal data, and the words that give it away.

Addresses, numbers and the like are found by pattern, and so are secrets: long strings in which
letters and digits take turns, as in keys and access tokens. Words that stand near any of them are then
judged by what the corpus says: a word whose presence reveals a kind of personal data, or one
single address or number, almost as surely as the data itself (pointwise mutual information
close to the data's own information content) is disclosing, and is masked wherever it occurs.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.bitmaps import bitmap_of, may_hold
from starling.llm.text import as_bytes, words
from starling.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
TERM = "term"
NEAR = 4
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LONG_CODE = re.compile(r"[A-Za-z0-9]{20,}")
TURNS = re.compile(r"(?:[0-9]+[A-Za-z]+){3}")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPANS = "array<struct<kind: string, start: int, end: int>>"
TERMS = "array<struct<term: bigint, start: int, end: int>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, looked for around each @ so that other text costs nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (rest := DOMAIN.match(text, at)):
            found.append((start, rest.end()))
            free = rest.end()
        at = text.find("@", max(at + 1, free))
    return found


def patterns(text: str) -> list[tuple[str, int, int]]:
    """Spans of personal data by kind and place, ends exclusive, in characters."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def protected(text: str) -> list[tuple[str, int, int]]:
    """Spans of personal data and then of secrets that lie outside it."""
    found = patterns(text)
    codes = [m.span() for m in LONG_CODE.finditer(text) if TURNS.search(m[0])]
    if codes:
        free = clear_of(found, *np.array(codes).T)
        found += [(SECRET, *span) for span, outside in zip(codes, free) if outside]
    return found


def nearby(text: str, spans: list[tuple[str, int, int]]) -> list[list[tuple[int, int]]]:
    """For each span, the whole words next to it, at most NEAR on each side, however far they reach."""
    if not spans:
        return []
    around = [m.span() for m in WORD.finditer(text)]
    first, last = np.array(around).T
    _, starts, ends = zip(*spans)
    left, right = np.searchsorted(last, starts), np.searchsorted(first, ends, "right")
    return [around[max(0, i - NEAR):i] + around[j:j + NEAR] for i, j in zip(left, right)]


def clear_of(spans: list[tuple[str, int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words touch none of the spans."""
    if not spans:
        return np.ones(len(starts), bool)
    first, last = np.array(sorted((a, b) for _, a, b in spans)).T
    before = np.searchsorted(first, ends)
    return (before == 0) | (np.maximum.accumulate(last)[before - 1] <= starts)


def without_copies(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each ``id`` in a batch."""
    return batch.take(pa.array(np.unique(batch.column("id").to_numpy(), return_index=True)[1]))


def near_terms(batches):
    """How often each term stands near each kind and near each single value, text by text."""
    for batch in map(without_copies, batches):
        ids, subjects, terms = [], [], []
        for text_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            spans = protected(text)
            near = sorted({(start, end, subject) for (kind, a, b), words_by in zip(spans, nearby(text, spans))
                           for start, end in words_by if any(map(str.isalnum, text[start:end]))
                           for subject in (kind, f"{kind} {text[a:b]}")})
            clear = clear_of(spans, *(np.array([n[i] for n in near], np.int64) for i in (0, 1)))
            for (start, end, subject), free in zip(near, clear):
                if free:
                    ids.append(text_id)
                    subjects.append(subject)
                    terms.append(text[start:end])
        codes = words(*as_bytes(pa.array(terms, pa.string())))[0].view(np.int64)
        rows = pa.table([pa.array(ids, pa.int64()), pa.array(codes), pa.array(subjects, pa.string())], ["id", "term", "subject"])
        yield from rows.group_by(["id", "term", "subject"]).aggregate([([], "count_all")]).to_batches()


def term_counts(texts: DataFrame, wanted: DataFrame, copied: np.ndarray) -> DataFrame:
    """How often each ``term`` of ``wanted`` occurs in all different texts.

    A bitmap of fixed size, made from the terms, keeps most other words out of the shuffle. Only
    texts in the bitmap ``copied`` are counted one by one, to drop their copies."""
    listed = bitmap_of(wanted, F.col("term"))

    def count(batches):
        for batch in batches:
            batch = without_copies(batch)
            codes, _, _, offsets = words(*as_bytes(batch.column("text")))
            ids = batch.column("id").to_numpy()
            chosen = may_hold(listed, codes)
            owner = pa.array(np.repeat(ids, np.diff(offsets))[chosen], mask=np.repeat(~may_hold(copied, ids), np.diff(offsets))[chosen])
            rows = pa.table([owner, pa.array(codes[chosen].view(np.int64))], ["id", "term"])
            yield from rows.group_by(["id", "term"]).aggregate([([], "count_all")]).to_batches()

    counted = texts.mapInArrow(count, "id long, term long, count_all long").groupBy("id", "term").agg(
        F.when(F.col("id").isNull(), F.sum("count_all")).otherwise(F.max("count_all")).alias("count"))
    return counted.groupBy("term").agg(F.sum("count").alias("count")).join(wanted, "term", "left_semi")


def disclosing_terms(docs: DataFrame, share: float = 0.8, support: int = 5) -> DataFrame:
    """Each ``term`` that reveals a kind of personal data or a single value.

    A term must stand near its subject, the kind or the value, in at least ``support`` different
    texts. Copies of a text count once in all numbers, so that they change nothing. The term's
    mutual information with the subject must reach ``share`` of the subject's information content:
    P(subject near | term) >= P(subject near) ** (1 - share)."""
    texts = docs.select(F.xxhash64("text").alias("id"), "text")
    length = F.max(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    sizes = texts.groupBy("id").agg(F.count("*").alias("copies"), length.alias("length")).checkpoint()
    total = sizes.agg(F.sum("length")).first()[0] or 1
    near = texts.mapInArrow(near_terms, "id long, term long, subject string, count_all long")
    near = near.groupBy("id", "term", "subject").agg(F.max("count_all").alias("near"))
    near = near.groupBy("term", "subject").agg(F.count("*").alias("texts"), F.sum("near").alias("near")).checkpoint()
    subjects = near.groupBy("subject").agg(F.sum("near").alias("all_near"))
    pairs = near.where(F.col("texts") >= support)
    counts = term_counts(texts, pairs.select("term").distinct(), bitmap_of(sizes.where("copies > 1"), F.col("id")))
    limit = F.pow(F.least(F.lit(1.0), F.col("all_near") / total), F.lit(1 - share))
    return (pairs.join(subjects, "subject").join(counts, "term")
            .where(F.col("near") / F.col("count") >= limit).select("term").distinct())


def scan(text: Column, listed: np.ndarray) -> Column:
    """Personal data in each whole text, and the words that may be in the bitmap ``listed``."""
    def scan_texts(texts: pa.Array) -> pa.Array:
        data, bounds = as_bytes(texts)
        codes, starts, ends, offsets = words(data, bounds)
        chosen = np.flatnonzero(may_hold(listed, codes))
        rows = []
        for text, a, b, own in zip(texts, bounds, bounds[1:], np.split(chosen, np.searchsorted(chosen, offsets[1:-1]))):
            text = text.as_py() or ""
            spans, first, last = protected(text), starts[own] - a, ends[own] - a
            if len(own) and not text.isascii():
                characters = np.cumsum((data[a:b] & 0xC0) != 0x80)
                first, last = characters[first] - 1, characters[last - 1]
            clear = clear_of(spans, first, last)
            found = zip(codes[own][clear].view(np.int64).tolist(), first[clear].tolist(), last[clear].tolist())
            rows.append({"spans": [{"kind": k, "start": i, "end": j} for k, i, j in spans],
                         "terms": [{"term": t, "start": i, "end": j} for t, i, j in found]})
        span, term = (pa.struct([(name, kind), ("start", pa.int32()), ("end", pa.int32())])
                      for name, kind in (("kind", pa.string()), ("term", pa.int64())))
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("terms", pa.list_(term))]))

    return F.arrow_udf(scan_texts, f"struct<spans: {SPANS}, terms: {TERMS}>")(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every document, by kind and then place.

    Spans by pattern come first, then those of kind ``secret``; disclosing words have the kind ``term``. NULL and empty texts
    have no spans."""
    ensure_checkpoint_dir(docs.sparkSession)
    disclosing = disclosing_terms(docs).checkpoint()
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        scan(F.col("text"), bitmap_of(disclosing, F.col("term"))).alias("found"))
    found = found.select("row", "doc_id", "found.*").checkpoint()
    terms = found.select("row", F.inline("terms")).join(disclosing, "term")
    more = terms.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(F.lit(TERM).alias("kind"), "start", "end"))).alias("more"))
    return found.join(more, "row", "left").select(
        "doc_id", F.concat("spans", F.coalesce("more", F.array().cast(SPANS))).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as text, kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts with each span generalised to its kind in angle brackets."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        if text and found:
            parts, at = [], 0
            for a, b, kind in sorted((s["start"], s["end"], s["kind"]) for s in found):
                if b > at:
                    parts += [text[at:max(a, at)], f"<{kind.upper()}>" if a >= at else ""]
                    at = b
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pa.array(out, pa.string())


def masked(text: Column, spans: Column) -> Column:
    return F.arrow_udf(mask_texts, "string")(text, spans)
