"""Operators on empty tables, heavy copies and columns with names of their own."""

from __future__ import annotations

from pyspark.sql import functions as F

from starling.llm import jobs, language, mixing

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_copies_hide_no_language(spark):
    texts = {"en": "the quick brown fox jumps over the lazy dog", "pt": "o rato roeu a roupa do rei de roma"}
    copies = spark.range(20_000).select(F.explode(F.create_map(*[F.lit(x) for pair in texts.items() for x in pair])).alias("lang", "text"))
    net = language.fit_language_model(copies)
    found = spark.createDataFrame(texts.items(), "lang string, text string").select("lang", language.language_of(F.col("text"), net)["lang"])
    assert all(r[0] == r[1] for r in found.collect())


def test_fingerprints_of_one_or_no_document(spark, tmp_path):
    for rows in ([], [(5, "one two three four five six", "en", "a", 27)]):
        folder = f"{tmp_path}/{len(rows)}"
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
        found = jobs.fingerprint_edits(spark, folder).collect()
        assert [(r.doc_id, r.near_next) for r in found] == [(5, 1.0)] * len(rows)


def test_mixing_keeps_other_columns(spark):
    rows = [(i, "ab"[i % 2], i, f"k{i}", f"r{i}", f"s{i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, key string, range string, start string")
    mixed = mixing.mix_sources(docs)
    assert sorted(tuple(r)[:6] for r in mixed.collect()) == sorted(rows)
