"""Text operators against plain computations, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starling.llm import mixing, packing, privacy, repeats, scoring, similar, topk

DOCS = "doc_id long, text string, source string"
SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards mix a potion of rare green herbs in a deep iron pot "


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, SENTENCE * 2, "b"), (4, SENTENCE * 2, None), (5, "Ab cd", "b"),
            (6, "x" * 350, "a"), (7, SENTENCE * 2 + "end", "b"), (8, "é ü ß " * 40, None)]
    return spark.createDataFrame(rows, DOCS).withColumn("size", F.length("text"))


def removed(texts: dict[int, str]) -> dict[int, bytes]:
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_repeated_passages_go(docs):
    expected = removed({r.doc_id: r.text for r in docs.collect()})
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == expected


def test_a_common_phrase_is_split_among_groups(spark, monkeypatch):
    letters = np.random.default_rng(3).integers(97, 123, (120, 2, 90), np.uint8)
    sides = [[bytes(part).decode() for part in pair] for pair in letters]
    phrase = "a phrase that stands in each of these texts, always the same"
    texts = {i: sides[i][0] + phrase + sides[i][1] for i in range(120)}
    texts |= {120 + i: sides[i][0][i:] + phrase + sides[i + 1][1] for i in range(60)}
    texts |= {180 + i: sides[i + 7][0][-25:] + phrase + sides[i + 7][1][:i] for i in range(60)}
    sizes, compare = [], repeats.compare_stretches

    def watched(first, groups):
        sizes.extend(r[1] for r in first.groupBy("key").agg(F.sum(F.length("content"))).collect())
        return compare(first, groups)

    monkeypatch.setattr(repeats, "GROUP_BYTES", 2000)
    monkeypatch.setattr(repeats, "compare_stretches", watched)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(table).collect()} == removed(texts)
    assert 0 < max(sizes) <= 2000


def test_short_common_phrases_are_not_compared(spark, monkeypatch):
    letters = np.random.default_rng(4).integers(97, 123, (60, 2, 120), np.uint8)
    texts = [(i, bytes(a).decode() + "forty bytes that all of these texts hold" + bytes(b).decode()) for i, (a, b) in enumerate(letters)]
    compared, compare = [], repeats.compare_stretches

    def watched(first, most):
        compared.append(first.count())
        return compare(first, most)

    monkeypatch.setattr(repeats, "compare_stretches", watched)
    left = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert compared == [0] and {r.doc_id: bytes(r.kept).decode() for r in left} == dict(texts)


def changed_copies(count: int) -> list[str]:
    """Made-up texts: copies of two texts that share a passage, each with up to 7 words replaced."""
    rng = np.random.default_rng(5)
    shared = [f"s{i}" for i in range(40)]
    texts = []
    for n in range(count):
        words = shared + [f"{'ab'[n % 2]}{i}" for i in range(90)]
        for at in rng.choice(len(words), n % 8, replace=False):
            words[at] = f"new{rng.integers(300)}"
        texts.append(" ".join(words))
    return texts


def test_many_changed_copies_are_compared_with_few_texts(spark, monkeypatch):
    texts = changed_copies(400)
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    names = list(range(len(texts)))
    for b in names:
        for a in range(b):
            if names[a] != names[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((names[a], names[b]))
                names = [low if name == high else name for name in names]
    compared, verify, bound = spark.sparkContext.accumulator(0), similar.verify, similar.most_in_common

    def count_and_verify(pairs, *others):
        compared.add(pairs.count())
        return verify(pairs, *others)

    def count_and_bound(left: pa.Array, right: pa.Array) -> pa.Array:
        compared.add(len(left))
        return bound(left, right)

    monkeypatch.setattr(similar, "verify", count_and_verify)
    monkeypatch.setattr(similar, "most_in_common", count_and_bound)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in similar.link(table).collect()} == dict(enumerate(names))
    assert len(set(names)) > 2 and compared.value < 10 * len(texts), compared.value


def test_similar_texts_link(docs):
    found = {r.doc_id: (r["size"], r.component_id) for r in similar.link(docs, 4, 85).collect()}
    assert found[1] == (0, 1) and found[2] == (0, 2) and found[5] == (1, 5)
    assert found[3][1] == found[4][1] == found[7][1] == 3


def test_exact_copies_link_without_other_pairs(docs):
    found = {r.doc_id: r.component_id for r in similar.link(docs.where("doc_id in (3, 4, 5)")).collect()}
    assert found == {3: 3, 4: 3, 5: 5}


@pytest.mark.parametrize("percent", [80, 85])
def test_long_similar_texts_link(spark, percent):
    words = [f"w{i}" for i in range(20_000)]
    changed = [*words[:19_000], *(f"v{i}" for i in range(1_000))]
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert {r.component_id for r in similar.link(table, 4, percent).collect()} == {1}


def test_every_token_lies_in_one_piece(docs):
    rows = packing.pack_documents(docs, 16).toPandas()
    assert (rows.groupby("doc_id")["length"].sum() == rows.groupby("doc_id")["doc_tokens"].first()).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 16
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]


def test_sources_meet_their_targets(docs):
    rows = mixing.mix_sources(docs).toPandas().fillna({"source": "none"})
    sums = rows.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (sums["taken"] - sums["target"]).abs().max() <= 1
    assert (rows["taken"] <= 3 * rows["size"]).all()


def test_nearest_vectors_equal_all_products(spark):
    vectors = np.random.default_rng(1).integers(-9, 9, (60, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(float))] + [(60, None), (61, [0.0, float("nan")])]
    table = spark.createDataFrame(rows, "vec_id long, raw array<double>").select("vec_id", topk.scaled("raw", 1).alias("vector"))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(table, F.col("vec_id") % 20 == 0, 7).collect()}
    for query in (0, 20, 40):
        scores = sorted((-int(vectors[query] @ v), i) for i, v in enumerate(vectors) if i != query)[:7]
        assert [found[query, n + 1] for n in range(7)] == [(i, -s) for s, i in scores]


def test_personal_data_is_found_and_masked(spark):
    # an invented address and number
    text = "write to ann.lee@example.com or +1 (555) 010-9999 now"
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    spans = privacy.find_personal_data(table)
    shown = table.join(spans, "doc_id").select("doc_id", privacy.masked(F.col("text"), F.col("spans")).alias("text"))
    assert {r.doc_id: r.text for r in shown.collect()} == {1: "write to <EMAIL> or <PHONE> now", 2: None, 3: ""}


def terms_in(table):
    """The disclosing words of each document."""
    rows = table.join(privacy.find_personal_data(table), "doc_id").collect()
    return {r.doc_id: [r.text[s.start:s.end] for s in r.spans if s.kind == "term"] for r in rows}


def test_a_name_that_goes_with_one_address_is_masked_everywhere(spark):
    # an invented name and address
    rows = [(i, f"{SENTENCE}note{i} Zoë Quillfeather ann.lee@example.com {SENTENCE}") for i in range(6)]
    rows += [(6, f"é {SENTENCE}Quillfeather was here"), (7, SENTENCE * 20)]
    found = terms_in(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found[0] == ["Zoë", "Quillfeather"] and found[6] == ["Quillfeather"] and found[7] == []


def test_secrets_are_found_and_what_names_them_is_disclosing(spark):
    # made-up access tokens
    secrets = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(6)]
    rows = [(i, f"{SENTENCE}n{i} passkey = '{secret}' {SENTENCE}") for i, secret in enumerate(secrets)]
    rows += [(6, SENTENCE * 20 + "a" * 40 + " " + "1" * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: {(s.kind, r.text[s.start:s.end]) for s in r.spans}
             for r in table.join(privacy.find_personal_data(table), "doc_id").collect()}
    assert found == {i: {("secret", secret), ("term", "passkey")} for i, secret in enumerate(secrets)} | {6: set()}


def test_words_near_data_count_however_long_they_are():
    text = f"one two {'x' * 200} é, ann.lee@example.com ({'y' * 150} last"
    near = privacy.nearby(text, privacy.protected(text))
    assert [text[a:b] for a, b in near[0]] == ["one", "two", "x" * 200, "é,", "(" + "y" * 150, "last"]
    assert privacy.nearby("", []) == []


def test_copies_do_not_change_what_is_masked(spark):
    # invented numbers, and copies made on purpose
    rows = [(i, f"{SENTENCE}note{i} ringme +1 (555) 010-{1000 + i} {SENTENCE}") for i in range(8)]
    rows += [(8, f"{SENTENCE}ringme later")]
    copies = [(i, rows[8][1]) for i in range(9, 300)]
    once, often = (terms_in(spark.createDataFrame(r, "doc_id long, text string")) for r in (rows, rows + copies))
    assert once[0] == ["ringme"] and all(often[i] == once[i] for i in once)


def test_chances_of_all_words_add_up_to_one():
    rng = np.random.default_rng(4)
    counts = np.sort(rng.integers(5, 5000, 90))[::-1]
    training = scoring.Training(scoring.Model.untrained(counts, 700))
    for _ in range(5):
        training.learn(*rng.integers(0, 91, (3, 5000)))
    for one, two in ((0, 0), (3, 90), (90, 17)):
        chances = training.model.log_chances(np.arange(91), np.full(91, one), np.full(91, two))
        assert abs(np.exp(chances).sum() - 1) < 1e-5


def test_language_model_learns_what_follows(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"{'abcdefgh'[i]}1 {'abcdefgh'[i]}2" for i in rng.integers(0, 8, 100)) for _ in range(400)]
    table = spark.createDataFrame(list(enumerate([*texts, "A1 a2 new", None])), "doc_id long, text string")
    rows = {r.doc_id: r for r in scoring.score_texts(table, table.where("doc_id < 300")).collect()}
    counts = Counter(w for text in texts[:300] for w in [*text.split(), "end"])
    total = sum(counts.values())
    for doc_id, text in {**dict(enumerate(texts)), 400: "a1 a2 new", 401: ""}.items():
        found, own = rows[doc_id], [*text.split(), "end"]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (found.n_tokens, found.n_known, found.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert abs(found.base_score - base) < 1e-6
    assert sum(rows[i].score for i in range(300, 400)) > 0.75 * sum(rows[i].base_score for i in range(300, 400))


def test_scores_without_training_texts(docs):
    rows = scoring.score_texts(docs, docs.where("false")).collect()
    assert len(rows) == 8 and all(r.score == 0 and r.n_known == 0 and r.train_tokens == 0 for r in rows)


def test_empty_tables(docs):
    empty = docs.where("false")
    assert repeats.remove_repeats(empty).count() == similar.link(empty).count() == 0
    assert packing.pack_documents(empty).count() == mixing.mix_sources(empty).count() == 0
    assert privacy.find_personal_data(empty).count() == 0
