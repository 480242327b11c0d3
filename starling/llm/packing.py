"""Pack tokenised documents into fixed-length training sequences.

A document longer than a sequence is first cut into full sequences. What is left of all
documents is packed best-fit decreasing: a segment tree over remaining capacities finds the
open sequence that a piece fills most tightly. Only lengths are shuffled, never tokens.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import ensure_checkpoint_dir, new_work_dir

PIECES_PER_GROUP = 50_000
#: How the vocabulary's byte-level BPE splits a text before merging bytes, and its special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def encoding_in(folder: str | None):
    """The byte-level BPE of 50,257 ids in a folder, by default that of TOKENIZER_DIR.

    The rank file gives the same ids as the vocabulary's json file, in a third of the time."""
    import tiktoken

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def cut_pieces(docs: DataFrame, window: int, tokenizer_dir: str | None = None, end_id: int = 0,
               with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, add ``end_id`` and cut them into pieces of at most ``window`` ids.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    numbers), doc_tokens and, if wanted, the ids themselves and ``document``, a number for each row
    of ``docs``. A NULL text counts as empty and
    gives one piece, the end id."""
    end = np.array([end_id], "<u4")
    fields = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")

    def cut(batches):
        encoding = encoding_in(tokenizer_dir)
        for batch in batches:
            rows, pieces, owners = [], [], []
            for doc_id, document, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "document")), batch.column("text")):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4")
                ids = np.concatenate([ids, end])
                for at in range(0, len(ids), window):
                    piece = ids[at:at + window]
                    rows.append((doc_id, at, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    if with_ids:
                        pieces.append(piece.astype(np.int32))
                        owners.append(document)
            columns = {name: pa.array(x, pa.int64()) for name, x in zip(fields, zip(*rows) if rows else [[]] * len(fields))}
            if with_ids:
                columns |= {"ids": pa.array(pieces, pa.list_(pa.int32())), "document": pa.array(owners, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("document"), "text").mapInArrow(
        cut, ", ".join(f"{x} long" for x in fields) + (", ids array<int>, document long" if with_ids else ""))


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece, for lengths in falling order.

    ``tree`` says under which nodes there is an open sequence; its leaves are the capacities."""
    size = 1 << window.bit_length()
    tree, open_with = [0] * (2 * size), [[] for _ in range(window + 1)]
    sequences, offsets, made = [], [], 0
    for length in lengths:
        node = size + length
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < size:
                    node = 2 * node + (not tree[2 * node])
        if node > 1:
            room = node - size
            sequence = open_with[room].pop()
            while node and not (open_with[room] if node >= size else tree[2 * node] or tree[2 * node + 1]):
                tree[node] = 0
                node >>= 1
        else:
            room, sequence = window, made
            made += 1
        sequences.append(sequence)
        offsets.append(window - room)
        if room > length:
            open_with[room - length].append(sequence)
            node = size + room - length
            while node and not tree[node]:
                tree[node] = 1
                node >>= 1
    return sequences, offsets


def pack_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Add sequence_id and offset to pieces that have a ``length``.

    Pieces are dealt at random into groups of a fixed size that are packed separately, so that
    tasks stay alike at every scale; each group leaves at most a few sequences partly filled."""
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    columns = pieces.columns

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", *columns], ascending=False, kind="stable")
        sequences, offsets = best_fit(group["length"].tolist(), window)
        first = int(group["deal"].iloc[0]) << 32
        return group[columns].assign(sequence_id=np.array(sequences, "int64") + first, offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("deal").applyInPandas(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, window: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise, cut and pack ``doc_id`` and ``text``; one row per piece."""
    return pack_pieces(cut_pieces(docs, window, tokenizer_dir), window)


def pack_sequences(docs: DataFrame, window: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise, cut and pack texts for training: one row per piece, with its token ids.

    ``doc_id`` may be NULL or repeated; ``document`` numbers the rows of ``docs``. The pieces of a
    sequence in order of offset are its ids, those of a document in order of start are its text."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "pieces")
    cut_pieces(docs, window, tokenizer_dir, with_ids=True).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    placed = pack_pieces(pieces.select("document", "start", "length"), window).drop("length")
    return pieces.join(placed, ["document", "start"])
