"""Find groups of documents whose word shingles overlap, by a grouped prefix join.

Two texts whose sets of shingles have a Jaccard similarity of at least t share a shingle among
the first (1 - t) of each set, in any fixed order of all shingles. Here frequent shingles come
last, so that common passages don't bring unlike texts together. Texts with the same prefix and
size form one group; groups are matched by prefix shingles and then expand to their members.

Sketches of each set, the numbers of its shingles in a few cells, bound what two sets can have in
common and remove most pairs, first with 64 cells and then with about a quarter as many cells as
shingles. The rest are verified on whole sets. Links are only
needed as far as they connect texts: each text is compared with one other first, and pairs that
are connected already are left out.

Where many texts meet, most are copies of one text with changes of their own, and their pairs would
grow with the square of their number. They are compared with that text, their center, instead.
Two copies differ at most by the changes of both. If these are few, both link with the center. If not,
the copies can only link when they share changes, so they meet by their rarest changes. No link
between components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.bitmaps import bitmap_of, may_hold
from starling.llm.components import connected_components
from starling.llm.text import as_bytes, by_size, mix, shingle_sets, shingles, words
from starling.session import ensure_checkpoint_dir

FREQUENT = 6
REPEATED = 2
CELLS = 64
FEW_TEXTS = 32  # lists of up to so many texts are compared pair by pair


def set_key(hashes: np.ndarray) -> int:
    """One fingerprint of a whole set."""
    return int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def sketch(hashes: np.ndarray, count: int = CELLS) -> bytes:
    """How many shingles fall in each cell, as 8-bit numbers that stop at their limit."""
    cells = np.bincount((hashes & np.uint64(count - 1)).astype(np.int64), minlength=count)
    return np.minimum(cells, 255).astype(np.uint8).tobytes()


def fine_sketch(hashes: np.ndarray) -> bytes:
    """The same for a number of cells that grows with the set."""
    return sketch(hashes, max(CELLS, 1 << (len(hashes) // 4).bit_length()))


def most_in_common(left: pa.Array, right: pa.Array) -> pa.Array:
    """An upper bound of the size of each intersection, from two sketches; NULL if full cells hide it."""
    a, b = (np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, CELLS) for side in (left, right))
    least = np.minimum(a, b)
    return pa.array(least.sum(axis=1, dtype=np.int64), mask=(least == 255).any(axis=1))


def most_in_common_fine(left: pa.Array, right: pa.Array) -> pa.Array:
    """An upper bound of the size of each intersection, from two fine sketches; NULL if full cells hide it."""
    out = []
    for pair in zip(left.to_pylist(), right.to_pylist()):
        a, b = (np.frombuffer(side, np.uint8) for side in pair)
        if max(a.max(), b.max()) == 255:
            out.append(None)
            continue
        count = min(len(a), len(b))
        a, b = (side.reshape(-1, count).sum(axis=0, dtype=np.int64) for side in (a, b))
        out.append(int(np.minimum(a, b).sum()))
    return pa.array(out, pa.int64())


def frequent_shingles(docs: DataFrame, k: int) -> np.ndarray:
    """A bitmap of the shingles that occur at least about FREQUENT times.

    Only shingles that a batch of texts has several times are counted. What this misses costs
    time in the join, but no link."""
    def count(batches):
        for batch in batches:
            found = []
            for texts in by_size(batch.column("text")):
                codes, _, _, offsets = words(*as_bytes(texts))
                found.append(shingles(codes, offsets, k)[0])
            found, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            often = counts >= REPEATED
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "count"])

    counts = docs.select("text").mapInArrow(count, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("n"))
    return bitmap_of(counts.where(F.col("n") >= FREQUENT), F.col("shingle"))


def describe(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """doc_id, size, key and sketch of each set, the share of its shingles that are ``rare``, and
    its group with the group's prefix.

    A prefix is given once for each batch of texts, however many of them share it."""
    frequent = frequent_shingles(docs, k)

    def read(batches):
        for batch in batches:
            given, rows = set(), []
            for texts in by_size(batch.column("text")):
                for hashes in shingle_sets(texts, k):
                    if not len(hashes):
                        rows.append((0, None, None, None, None, None, None))
                        continue
                    length = len(hashes) + percent * -len(hashes) // 100 + 1
                    late = may_hold(frequent, hashes)
                    prefix = np.concatenate([hashes[~late][:length], hashes[late][:length]])[:length]
                    group = set_key(np.append(prefix, np.uint64(len(hashes))))
                    rows.append((len(hashes), set_key(hashes), sketch(hashes), fine_sketch(hashes), float(1 - late.mean()), group,
                                 None if group in given else prefix.view(np.int64)))
                    given.add(group)
            columns = list(zip(*rows)) or [[]] * 7
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.float64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)],
                                             ["doc_id", "size", "key", "sketch", "fine", "rare", "group", "prefix"])

    return docs.mapInArrow(read, "doc_id long, size long, key long, sketch binary, fine binary, rare double, group long, prefix array<long>")


def candidate_lists(described: DataFrame) -> DataFrame:
    """For each shingle that several groups have in their prefix, the texts of these groups.

    Of shingles that the same groups have, one stands for all: near copies share many shingles
    and would otherwise meet in each. A group of several texts is one more list. ``place``
    numbers a list's texts."""
    texts = (described.where("key is not null").groupBy("key")
             .agg(F.min("doc_id").alias("first"), *[F.first(c).alias(c) for c in ("size", "sketch", "rare", "group")]))
    texts = texts.checkpoint()
    # most shingles stand in one prefix only and go no further than this shuffle
    groups = (described.where("prefix is not null").select(F.explode("prefix").alias("list"), "group")
              .repartition("list").distinct().withColumn("groups", F.count("*").over(Window.partitionBy("list")))
              .where("groups > 1").select("list", "group").checkpoint())
    having = [F.bit_xor(F.xxhash64("group", F.lit(turn))).alias(f"having_{turn}") for turn in (0, 1)]
    chosen = (groups.groupBy("list").agg(F.count("*").alias("groups"), *having)
              .groupBy("groups", "having_0", "having_1").agg(F.min("list").alias("list")))
    shared = groups.join(chosen.select("list"), "list")
    lists = shared.join(texts, "group").select("list", "key", "first", "size", "sketch", "rare")
    lists = lists.union(texts.select(F.col("group").alias("list"), "key", "first", "size", "sketch", "rare"))
    order = Window.partitionBy("list").orderBy("first", "key")
    lists = lists.withColumn("place", F.row_number().over(order) - 1)
    return lists.withColumn("length", F.count("*").over(Window.partitionBy("list"))).where("length > 1").checkpoint()


def whole_sets(docs: DataFrame, first: DataFrame, k: int) -> DataFrame:
    """The shingle sets of the texts whose first document is listed, and of a few others."""
    listed = bitmap_of(first, F.xxhash64("first"))

    def read(batches):
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(listed, batch.column("hash").to_numpy())))
            for texts in by_size(batch.column("text")):
                sets = shingle_sets(texts, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_key(s) for s in sets], pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["key", "set"])

    hashed = docs.select(F.xxhash64("doc_id").alias("hash"), "text")
    return hashed.mapInArrow(read, "key long, set array<long>").checkpoint()


def among(sets: DataFrame, keys: DataFrame) -> DataFrame:
    """The sets with one of the keys and a few others, found before anything is shuffled."""
    wanted = bitmap_of(keys, F.col("key"))
    held = F.arrow_udf(lambda values: pa.array(may_hold(wanted, values.to_numpy())), "boolean")
    return sets.where(held("key"))


def unconnected(pairs: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The pairs whose texts a and b are not known to be in one component."""
    if roots is None:
        return pairs
    for side in ("a", "b"):
        pairs = pairs.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root")), side, "left")
    return pairs.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).drop("a_root", "b_root")


def verify(pairs: DataFrame, sets: DataFrame, roots: DataFrame | None, percent: int) -> DataFrame:
    """Compare the whole sets of pairs and return the new roots.

    Each text is compared with one other first; what this doesn't connect is compared next."""
    turn = F.row_number().over(Window.partitionBy("b").orderBy("first", "a"))
    pairs = pairs.withColumn("turn", turn).checkpoint()
    common = F.size(F.array_intersect("a_set", "b_set"))
    for now in ("turn = 1", "turn > 1"):
        chosen = unconnected(pairs.where(now), roots).select("a", "b")
        chosen = chosen.checkpoint()
        if not chosen.take(1):
            continue
        needed = among(sets, chosen.select(F.explode(F.array("a", "b")).alias("key")))
        a_sets, b_sets = (needed.select(F.col("key").alias(side), F.col("set").alias(f"{side}_set"))
                          .join(chosen.select(side).distinct(), side, "left_semi") for side in ("a", "b"))
        found = (chosen.join(b_sets, "b").join(a_sets, "a")
                 .where(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b"))
        found = found if roots is None else found.union(roots.select("node", "root"))
        roots = connected_components(found.checkpoint())
    return roots


def pairs_in_lists(lists: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of texts in one list whose sketches allow a link, with the first document of a."""
    enough = F.col("common").isNull() | (100 * F.col("common") >= percent * (F.col("both") - F.col("common")))
    pairs = lists.alias("p").join(lists.alias("x"), "list").where(
        f"x.place > p.place and 100 * least(p.size, x.size) >= {percent} * greatest(p.size, x.size)")
    pairs = pairs.select(F.col("p.key").alias("a"), F.col("x.key").alias("b"), "p.first", F.expr("p.size + x.size").alias("both"),
                         F.arrow_udf(most_in_common, "long")("p.sketch", "x.sketch").alias("common"))
    pairs = pairs.where(enough).drop("common").distinct()
    fine = described.where("key is not null").groupBy("key").agg(F.first("fine").alias("fine"))
    for side in ("a", "b"):
        pairs = pairs.join(fine.select(F.col("key").alias(side), F.col("fine").alias(f"{side}_fine")), side)
    pairs = pairs.withColumn("common", F.arrow_udf(most_in_common_fine, "long")("a_fine", "b_fine"))
    return pairs.where(enough).select("a", "b", "first")


def around_centers(lists: DataFrame) -> DataFrame:
    """The texts of each list with the center of the list, its text with the fewest rare shingles.

    Lists with the same center become one."""
    centers = lists.groupBy("list").agg(F.min_by("key", F.struct("rare", "first", "key")).alias("center"))
    return lists.join(centers, "list").select("center", "key", "first").distinct()


def pairs_around_centers(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The roots of texts that link with centers, and pairs a, b that may link and are not connected
    by these, with the first document of a.

    ``changes`` are the shingles that only one of a text and its center has. Two texts link when
    (100 + percent) * difference <= (100 - percent) * both sizes. ``apart`` is a text's part in this if the
    two share no change; each shared one lowers the sum by ``step``. The center's own part is the lowest."""
    weight, step = 100 + percent, 2 * (100 + percent)
    sets = among(sets, members.select("key")).dropDuplicates(["key"])
    changed = (members.join(sets, "key").join(sets.select(F.col("key").alias("center"), F.col("set").alias("center_set")), "center")
               .select("center", "key", "first", F.size("set").alias("size"), F.size("center_set").alias("center_size"),
                       F.concat(F.array_except("set", "center_set"), F.array_except("center_set", "set")).alias("changes"))
               .withColumn("count", F.size("changes"))
               .withColumn("apart", F.expr(f"{weight}L * count - {100 - percent} * size"))
               .withColumn("lowest", F.expr(f"-{100 - percent}L * center_size"))
               .withColumn("near", F.expr("apart + lowest <= 0")).drop("size", "center_size").checkpoint())
    roots = connected_components(changed.where("near").select(F.col("center").alias("a"), F.col("key").alias("b")))
    changed = changed.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    # one of a pair is not near, so a near text shares at least so many changes with the other
    shared = F.expr(f"greatest(1, ceil((apart + if(near, 1 - lowest, lowest)) / {step}))")
    rarest = Window.partitionBy("center", "key").orderBy("texts", "change")
    met = (changed.withColumn("shared", shared).withColumn("change", F.explode("changes")).drop("changes", "lowest")
           .withColumn("texts", F.count("*").over(Window.partitionBy("center", "change")))
           .withColumn("left", F.col("count") - F.row_number().over(rarest) + 1)
           .where("texts > 1 and left >= shared").select("center", "change", "key", "root", "first", "apart", "near", "left").checkpoint())
    # the rarest change that two texts share has all others after it
    pairs = met.alias("p").join(met.where("not near").alias("x"), ["center", "change"]).where(
        f"(p.near or p.key < x.key) and p.root != x.root and p.apart + x.apart <= {step} * least(p.left, x.left)")
    return roots, pairs.select(F.col("p.key").alias("a"), F.col("x.key").alias("b"), "p.first").distinct()


def link(docs: DataFrame, k: int = 4, percent: int = 85) -> DataFrame:
    """``size`` of each document's set of k-word shingles and its ``component_id``.

    Documents link when 100 * intersection >= percent * union. A component is named by the
    smallest doc_id in it. A text of fewer than k words has one shingle; one without words,
    and a NULL one, has none and links with nothing."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = describe(docs, k, percent).checkpoint()
    lists, roots = candidate_lists(described), None
    if lists.take(1):
        pairs = pairs_in_lists(lists.where(F.col("length") <= FEW_TEXTS), described, percent).checkpoint()
        members = around_centers(lists.where(F.col("length") > FEW_TEXTS)).checkpoint()
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).union(members.select("key")).distinct()
        sets = whole_sets(docs, described.join(keys, "key").groupBy("key").agg(F.min("doc_id").alias("first")), k)
        if members.take(1):
            roots, others = pairs_around_centers(members, sets, percent)
            pairs = pairs.union(others)
        roots = verify(pairs, sets, roots, percent)
    named = described.select("doc_id", "size", "key", F.col("key").alias("root"))
    if roots is not None:
        named = named.drop("root").join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "root", "left").select(
        "doc_id", "size", F.coalesce("component_id", "doc_id").alias("component_id"))
