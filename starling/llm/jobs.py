"""Jobs over the text tables of a folder. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import (fingerprint, hosts, language, mixing, packing, privacy, quality, repeats, resampling, scoring,
                          similar, topk)
from starling.llm.neighbours import map_with_next
from starling.session import ensure_checkpoint_dir

#: A word, for the jobs that count words: anything between spaces, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"
#: Which addresses to crawl, by host and start of the path; the longest rule that fits decides.
CRAWL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
               ("allow", "com/fr/"), ("block", "com/de/")]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(count: int, of: int):
    """Whether a document is held out: its id's checksum leaves this remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % count == of, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every text with a network trained on three quarters of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", fold(4, 2).alias("held_out"))
    net = language.fit_language_model(docs.where(~F.col("held_out")))
    found = docs.withColumn("found", language.language_of(F.col("text"), net))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), 1024)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every text by rules learnt from four fifths of the labelled ones."""
    ensure_checkpoint_dir(spark)
    docs = read(spark, data_dir, "documents")
    stats = docs.select("doc_id", fold(5, 0).alias("held_out"), quality.statistics(F.col("text")).alias("stats")).checkpoint()
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rules = quality.fit_rules(stats.where(~F.col("held_out")).join(labels, "doc_id"))
    score = quality.rule_score(rules, F.col("stats"))
    return stats.select("doc_id", "held_out", score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector, over whole-number components."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", topk.scaled("embedding").alias("vector"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def mix_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighing 1, 2, 3 in turn."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every text and a copy whose last quarter comes from the next document."""
    def compare(rows: pa.Table, following: pa.Table) -> pa.RecordBatch:
        texts = [text or "" for text in rows["text"].to_pylist()]
        after = [text or "" for text in following["text"].to_pylist()]
        edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, after)]
        *own, last = fingerprint.fingerprints(pa.array([*texts, after[-1]], pa.string()))
        changed = fingerprint.fingerprints(pa.array(edited, pa.string()))
        return pa.RecordBatch.from_pydict({
            "doc_id": rows["doc_id"].combine_chunks(), "n_chars": pa.array(map(len, texts), pa.int64()),
            "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            "fingerprint": own, "edited_fingerprint": changed,
            "near_edited": fingerprint.likeness(own, changed), "near_next": fingerprint.likeness(own, [*own[1:], last])})

    return map_with_next(read(spark, data_dir, "documents"), compare,
                         "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text: counts by kind, a digest of what patterns find, and all spans."""
    found = privacy.find_personal_data(read(spark, data_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*privacy.KINDS))
    return found.select("doc_id", *map(of, privacy.KINDS),
                        F.sha2(privacy.described(by_pattern), 256).alias("base_sha256"),
                        privacy.described(F.col("spans")).alias("spans"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a language model and with word frequencies of six sevenths of them."""
    docs = read(spark, data_dir, "documents")
    scores = scoring.score_texts(docs, docs.where(~fold(7, 2)))
    return scores.withColumn("held_out", fold(7, 2))


def link_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of texts that share at least 85% of their distinct runs of four words."""
    return similar.link(read(spark, data_dir, "documents"), 4, 85).withColumnRenamed("size", "n_shingles")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without passages of 100 bytes or more that occur earlier."""
    left = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents by how much they resemble the benchmark's texts."""
    return resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def judge_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the rules, or else by its host's reputation."""
    return hosts.judge_pages(read(spark, data_dir, "pages"), CRAWL_RULES)
