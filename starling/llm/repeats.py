"""Remove passages that occur earlier in the corpus, found in merged Burrows-Wheeler transforms.

Every string of WIDTH bytes belongs to the smallest hash among its short substrings, and to the
longer half of what is left around that one: a key of 58 bytes. Equal strings meet under one key
wherever they stand. Stretches of text under a key that occurs once are done; of equal stretches,
all but the first are repeats. The others go to groups by key. A group builds the transform of
each shard of its text once and merges them: the interleaving is refined some symbols at a time,
and where neighbours stop to agree gives their common prefixes. What still agrees after WIDTH
symbols is a repeated interval. A key with more text than a group may hold is first split into
keys of longer substrings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.bitmaps import bitmap_of, may_hold
from starling.llm.text import as_bytes, by_size, mix
from starling.session import ensure_checkpoint_dir

WIDTH = 100
ANCHOR_BYTES = 16
SIDE_BYTES = (WIDTH - ANCHOR_BYTES) // 2
KEY_BYTES = ANCHOR_BYTES + SIDE_BYTES
GROUP_BYTES = 2_000_000
# Keys are merged together up to about this size, so that all arrays of a merge stay in a core's cache.
MERGED_BYTES = 60_000
TEXT_AT_ONCE = 1 << 16  # bytes, for the same reason
ROWS_AT_ONCE = 100_000
KEY_BITS = 26  # eight MB tell about which keys need a shuffle
SHARDS = 4
STEP = 5  # symbols of a pass of the merge; a divisor of WIDTH
END_OF_SHARD, END_OF_STRETCH = 0, 1


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, start and end of each stretch, the strings in a row that share a key, where the substring
    of the key starts, and a hash of the whole stretch. No stretch goes beyond its text."""
    count = max(len(data) - WIDTH + 1, 0)
    place = np.flatnonzero(np.arange(WIDTH, WIDTH + count) <= np.repeat(offsets[1:], np.diff(offsets))[:count])
    if not len(place):
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data), "<u8", padded.tobytes(), strides=(1,))
    hashes = mix(eight[:len(data) - ANCHOR_BYTES + 1] + mix(eight[8:len(data) - ANCHOR_BYTES + 9]))
    low = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(hashes), dtype=np.uint64)  # the leftmost of equal ones
    span, width = WIDTH - ANCHOR_BYTES + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    at = (np.minimum(low[:count], low[span - width:span - width + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)[place]
    before = at - place > SIDE_BYTES
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(before) != 0)]))
    ends = place[np.append(first[1:], len(place)) - 1] + WIDTH
    anchors = at[first] - SIDE_BYTES * before[first]
    keys = before[first].astype(np.uint64)
    for step in (*range(0, SIDE_BYTES, ANCHOR_BYTES), SIDE_BYTES):
        keys = mix(keys + hashes[anchors + step])
    starts = place[first]
    codes = (ends - starts).astype(np.uint64)
    for step in range(0, int((ends - starts).max()), ANCHOR_BYTES):
        codes = mix(codes + hashes[np.minimum(starts + step, ends - ANCHOR_BYTES)])
    return keys, starts, ends, anchors, codes


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order of a shard and the STEP symbols before each suffix, as one number, by prefix doubling."""
    rank, step = text.astype(np.uint64), 1
    while step < 4:  # four symbols fit one number
        rank = (rank << np.uint64(8 * step)) + np.roll(rank, -step)
        step *= 2
    while True:
        key = rank * (max(rank.max(), np.uint64(len(text))) + np.uint64(1)) + np.roll(rank, -step)
        order = np.argsort(key)
        steps = np.diff(key[order]) != 0
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum(steps)])
        if steps.all():
            return order, sum(text[order - i].astype(np.uint64) << np.uint64(8 * i - 8) for i in range(1, STEP + 1))
        step *= 2


def merge(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave shards by the first ``depth`` symbols of their suffixes, a multiple of STEP.

    Returns the shard at each place, and a number for each place that neighbours share if they
    agree in all these symbols. A pass sorts the places by the symbols before them, which orders
    the suffixes STEP symbols longer; no suffix is compared again."""
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(t) for t in transforms])
    values, symbols = np.unique(np.concatenate(transforms), return_inverse=True)
    symbols = symbols.astype(np.uint16 if len(values) <= 2**16 else np.uint32)  # 16 bits are sorted in linear time
    block = np.zeros(len(shard), np.int32)
    before, new = np.empty(len(shard), symbols.dtype), np.zeros(len(shard), bool)
    for _ in range(depth // STEP):
        before[np.argsort(shard, kind="stable")] = symbols
        order = np.argsort(before, kind="stable")
        shard, before, block = shard[order], before[order], block[order]
        new[1:] = (before[1:] != before[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(new, dtype=np.int32)
    return shard, block


def repeated_starts(contents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The stretch and the offset in it of each string that also starts before, in order.

    Stretches come in the order of their places. Text in UTF-8 has no bytes above 253, which
    leaves room for the two ends."""
    by_shard = [range(i, len(contents), SHARDS) for i in range(min(SHARDS, len(contents)))]
    symbols, owners, offsets = [], [], []
    for members in by_shard:
        parts = [np.append(np.frombuffer(contents[i], np.uint8) + np.uint8(2), np.uint8(END_OF_STRETCH)) for i in members]
        order, before = transform(np.concatenate([*parts, np.array([END_OF_SHARD], np.uint8)]))
        owner = np.append(np.repeat(np.array(members), [len(p) for p in parts]), -1)
        offset = np.append(np.concatenate([np.arange(len(p)) for p in parts]), 0)
        symbols.append(before)
        owners.append(owner[order])
        offsets.append(offset[order])
    shard, block = merge(symbols, WIDTH)
    at = np.argsort(shard, kind="stable")
    owner, offset = np.empty(len(shard), np.int64), np.empty(len(shard), np.int64)
    owner[at], offset[at] = np.concatenate(owners), np.concatenate(offsets)
    sizes = np.array([len(c) for c in contents])
    agree = np.concatenate([[False], block[1:] == block[:-1]])
    whole = (agree | np.append(agree[1:], False)) & (owner >= 0) & (offset + WIDTH <= sizes[owner])
    owner, offset, block = owner[whole], offset[whole], block[whole]
    order = np.lexsort((offset, owner, block))
    later = order[1:][np.diff(block[order]) == 0]
    later = later[np.lexsort((offset[later], owner[later]))]
    return owner[later], offset[later]


def number_equal(rows: DataFrame) -> DataFrame:
    """Number the equal stretches of each key in ``turn``; only the first keeps its content.

    A stretch unlike all others has no place in the result if no other has its key. All rows of
    a key lie in one partition, next to each other."""
    by_key, same = Window.partitionBy("key"), Window.partitionBy("key", "hash").orderBy("doc_id", "start")
    return (rows.withColumn("turn", F.row_number().over(same))
            .withColumn("alone", F.min("hash").over(by_key) == F.max("hash").over(by_key)).where("turn > 1 or not alone")
            .withColumn("content", F.when(F.col("turn") == 1, F.col("content"))).drop("hash", "alone").checkpoint())


def in_bitmap(bitmap: np.ndarray):
    def look_up(keys: pa.Array) -> pa.Array:
        return pa.array(may_hold(bitmap, keys.to_numpy(zero_copy_only=False)))

    return F.arrow_udf(look_up, "boolean")


def split_keys(rows: DataFrame, known: int) -> tuple[DataFrame, int]:
    """Deal stretches to keys of longer substrings, and the length of these.

    All strings of a key share ``known`` bytes from ``anchor`` on. Of its other bytes, each string
    has at least half on one side of them; these join the key. Equal strings have them on the same
    side, so they stay together. A stretch is cut in two where the side changes."""
    rest = WIDTH - known
    more = rest - rest // 2
    rows = rows.withColumn("turning", F.col("anchor") - rest // 2)
    after = rows.selectExpr("key", "doc_id", "start", "anchor", "content", "greatest(turning, 0) as skipped").selectExpr(
        f"xxhash64(key, 1, substring(content, int(anchor + 1), {known + more})) as key", "doc_id", "start + skipped as start",
        "anchor - skipped as anchor", "substring(content, int(skipped + 1)) as content")
    before = rows.where("turning > 0").selectExpr(
        f"xxhash64(key, 0, substring(content, int(anchor + 1 - {more}), {known + more})) as key", "doc_id", "start",
        f"anchor - {more} as anchor", f"substring(content, 1, int(turning + {WIDTH - 1})) as content")
    rows = after.union(before).where(F.length("content") >= WIDTH)
    return rows.selectExpr("*", "start + length(content) as end", "xxhash64(content) as hash"), known + more


def compare_stretches(first: DataFrame, most: int) -> DataFrame:
    """doc_id, start and end of what different stretches of a key have in common, but for the first.

    Takes rows as ``number_equal`` leaves them, and merges keys together up to about ``most`` bytes."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        owner, offset = repeated_starts(rows["content"].to_pylist())
        apart = (np.diff(owner) != 0) | (np.diff(offset) > WIDTH)
        opens, closes = (np.concatenate(ends)[:len(owner)].astype(bool) for ends in (([True], apart), (apart, [True])))
        doc_id, start = (rows[c].to_numpy()[owner] for c in ("doc_id", "start"))
        columns = doc_id[opens], (start + offset)[opens], (start + offset)[closes] + WIDTH
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "end"])

    def compare_all(batches):
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            keys = rows["key"].to_numpy()
            sizes = np.cumsum(pc.binary_length(rows["content"]).to_numpy())
            last, before = 0, 0
            for end in np.flatnonzero(keys[1:] != keys[:-1]) + 1:  # the last key may go on in the next batch
                if sizes[end - 1] - before >= most:
                    yield compare(rows.slice(last, end - last))
                    last, before = end, sizes[end - 1]
            rest = rows.slice(last)
        if rest is not None and len(rest):
            yield compare(rest)

    return first.select("key", "doc_id", "start", "content").mapInArrow(compare_all, "doc_id long, start long, end long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, start and end of bytes that belong to a string with an earlier start."""
    def keys(batches):
        for batch in batches:
            found = [stretches(*as_bytes(texts)) for texts in by_size(batch.column("text"), TEXT_AT_ONCE)]
            found = found or [stretches(np.zeros(0, np.uint8), np.zeros(1, np.int64))]
            key, code = (np.concatenate([columns[i] for columns in found]) for i in (0, 4))
            order = np.argsort(key)
            key, code = key[order], code[order].view(np.int64)
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
            low, high = (f.reduceat(code, first) if len(first) else code for f in (np.minimum, np.maximum))
            columns = key[first].view(np.int64), np.diff(np.append(first, len(key))) > 1, low, high
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "several", "low", "high"])

    # a key is shared if it occurs twice, and mixed if its stretches differ
    counts = (docs.select("text").mapInArrow(keys, "key long, several boolean, low long, high long").groupBy("key")
              .agg((F.max("several") | (F.count("*") > 1)).alias("shared"), (F.min("low") != F.max("high")).alias("mixed"))
              .where("shared").select("key", "mixed").checkpoint())
    shared, mixed = (bitmap_of(rows, F.col("key"), KEY_BITS) for rows in (counts, counts.where("mixed")))

    def cut(batches):
        for batch in batches:
            first = 0
            for texts in by_size(batch.column("text"), TEXT_AT_ONCE):
                data, offsets = as_bytes(texts)
                doc_ids = batch.column("doc_id").slice(first, len(texts))
                first += len(texts)
                found = stretches(data, offsets)
                held = np.flatnonzero(may_hold(shared, found[0]))
                for i in range(0, len(held), ROWS_AT_ONCE):
                    keys, starts, ends, anchors, codes = (column[held[i:i + ROWS_AT_ONCE]] for column in found)
                    owner = np.searchsorted(offsets, starts, "right") - 1
                    differ = may_hold(mixed, keys)  # equal stretches are told by their hash alone
                    sizes = np.where(differ, ends - starts, 0)
                    bounds = np.concatenate([[0], np.cumsum(sizes)])
                    content = data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
                    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), doc_ids.take(pa.array(owner)), pa.array(starts - offsets[owner]),
                         pa.array(ends - offsets[owner]), pa.array(anchors - starts), pa.array(codes.view(np.int64)),
                         pa.Array.from_buffers(pa.binary(), len(keys), buffers)],
                        ["key", "doc_id", "start", "end", "anchor", "hash", "content"])

    rows = docs.mapInArrow(cut, "key long, doc_id long, start long, end long, anchor long, hash long, content binary")
    known = KEY_BYTES
    spans = None
    while True:
        found = number_equal(rows)
        first = found.where("turn = 1")
        sizes = first.groupBy("key").agg(F.sum(F.length("content")).alias("bytes")).checkpoint()
        most = sizes.agg(F.max("bytes")).first()[0]
        split = (most or 0) > GROUP_BYTES
        if split:
            large = bitmap_of(sizes.where(F.col("bytes") > GROUP_BYTES), F.col("key"))
            first = first.withColumn("large", in_bitmap(large)("key"))
            rows, known = split_keys(first.where("large"), known)
            first = first.where("not large")
        now = found.where("turn > 1").select("doc_id", "start", "end").union(
            compare_stretches(first, MERGED_BYTES))
        spans = now if spans is None else spans.union(now)
        if not split:
            return spans


def drop_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text's bytes, and how many runs were removed."""
    rows = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        data = (text or "").encode()
        kept, runs, at, end = [], 0, 0, -1
        for span in sorted(found or [], key=lambda s: s["start"]):
            if span["start"] > end:
                runs += 1
                kept.append(data[at:span["start"]])
            end = at = max(end, span["end"])
        rows.append({"kept": b"".join([*kept, data[at:]]), "n_spans": runs})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the bytes ``kept`` and the number of removed runs, ``n_spans``.

    A byte goes if a string of 100 bytes around it also starts earlier: in a document with a
    smaller id, or before in the same one. The first occurrence stays. Texts are judged as they
    come, not as others leave them. A NULL text counts as empty; ids must be unique."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    left = F.arrow_udf(drop_spans, "struct<kept: binary, n_spans: bigint>")("text", "spans")
    return (docs.join(spans, "doc_id", "left").withColumn("left", left)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "left.*"))
