"""Quality rules, mixing, packing and the two classifiers on small rows built here and on the test tables."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prepframe.llm import jobs, language, mixing, packing, repetition, toxicity

ODD_TEXTS = [(0, None), (1, ""), (2, " \n\t\n"), (3, "one"), (4, "ß" * 70_000), (5, "a b " * 3000), (5, "a b " * 3000), (6, "#*$%&|<> x\nx\n x\nx")]


def _measures(text):
    """Counts of repetition by looking at every window."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n = len(words)

    def inside(size):
        seen = {}
        for i in range(n - size + 1):
            seen.setdefault(tuple(words[i:i + size]), []).append(i)
        return {w for at in seen.values() if len(at) > 1 for i in at for w in range(i, i + size)}

    longest = next((size for size in range(n - 1, 7, -1) if inside(size)), 0)
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), copies, len(inside(3)), len(inside(8)) / max(n, 1), longest)


def test_repetition_equals_every_window(spark):
    rng = random.Random(2)
    texts = [t for _, t in ODD_TEXTS if len(t or "") < 100]
    for i in range(60):
        words = [rng.choice("abcdefgh" if i % 3 else "abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(1, 120))]
        texts.append(" ".join(words + words[:i % 40]) + "\n" * (i % 2) + " ".join(words[:9]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repetition.repetition_report(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:8] for r in rows] == [pytest.approx(_measures(t)) for t in texts]
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
    kept = {r["doc_id"] for r in repetition.keep_good_texts(docs).collect()}
    assert kept == {r["doc_id"] for r in rows if r["kept"]}


def test_long_repeats_over_less_than_half_of_a_text(spark):
    passage, others = [f"p{i}" for i in range(60)], [f"w{i}" for i in range(147)]
    docs = spark.createDataFrame([(1, " ".join(passage + others + passage)), (2, " ".join(passage + others))], "doc_id long, text string")
    first, second = repetition.repetition_report(docs).orderBy("doc_id").collect()
    assert not first["base_failed"] and first["longest_repeat"] == 60 and not first["kept"]
    assert second["kept"]
    assert [r["doc_id"] for r in repetition.keep_good_texts(docs).collect()] == [2]


def test_targets_are_reshared_until_none_is_above():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1]) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.target_sizes([0, 10], [5, 1]) == [0, 15]
    assert mixing.target_sizes([], []) == []


def test_mix_comes_near_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("shard", F.lit("own column"))
    docs = docs.withColumn("source", F.when(docs["source"] != "src1", F.when(docs["doc_id"] % 3 == 0, "big").otherwise(docs["source"])))
    options = {"block_words": 500, "shard_words": 20_000}
    plan = mixing.plan_mix(docs, **options)
    size = {r["doc_id"]: r for r in plan.texts.collect()}
    copies = plan.copies.collect()
    assert sorted(copies) == sorted(mixing.plan_mix(docs.repartition(3), **options).copies.collect())
    taken, times, shards = {}, {}, {}
    for c in copies:
        key = size[c["doc_id"]]["source_size"], size[c["doc_id"]]["target"]
        taken[key] = taken.get(key, 0) + c["size"]
        times[c["doc_id"]] = times.get(c["doc_id"], 0) + 1
        shards[c["shard"]] = shards.get(c["shard"], 0) + c["size"]
    assert max(times.values()) == 2
    assert taken == pytest.approx({t: t[1] for t in taken}, rel=0.01)
    assert max(shards.values()) < 2 * sum(shards.values()) / len(shards)
    mixed = mixing.mix(docs, **options)
    assert mixed.columns == docs.columns and mixed.count() == len(copies)


def test_mix_of_odd_rows(spark):
    rows = [(i, t, None if i % 2 else "a") for i, t in ODD_TEXTS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mix(docs).count() >= 1
    assert mixing.mix(docs.limit(0)).count() == 0


def test_packing_keeps_every_token(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").filter("doc_id % 3 = 0")
    docs = docs.union(spark.createDataFrame([(i - 100, t) for i, t in ODD_TEXTS] + [(-1, "A <|endoftext|>b<|endoftext|>"), (-2, "A <|ENDOFTEXT|> b <|EndOfText|>")], docs.schema))
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    rows = packing.pack_pieces(packing.token_pieces(docs, jobs.tokenizer_file(), capacity=512), capacity=512).collect()
    texts = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    wanted = [(i, tokenizer.encode(t, add_special_tokens=False).ids + [1]) for i, t in texts]
    pieces = [(i, k, ids[a:a + 512]) for i, ids in wanted for k, a in enumerate(range(0, len(ids), 512))]
    assert sorted((r["doc_id"], r["piece"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows) == sorted(pieces)
    assert all(r["start"] == 512 * r["piece"] and r["length"] == len(r["ids"]) // 4 for r in rows)
    _check_sequences([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 512)


def _check_sequences(placed, capacity):
    """Sequences without gaps, none too long, and hardly more than best fit finds with all pieces at once."""
    ends = {}
    for sequence, offset, length in sorted(placed):
        assert ends.get(sequence, 0) == offset
        ends[sequence] = offset + length
    assert max(ends.values()) <= capacity
    alone = packing.best_fit(np.array([length for _, _, length in placed]), capacity)[2]
    assert len(ends) <= 1.01 * len(alone) + 1


def test_packing_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 500)
    monkeypatch.setattr(packing, "FAN_IN", 3)
    pieces = spark.range(3000).withColumn("length", F.pmod(F.xxhash64("id"), F.lit(200)) + 1).withColumn("item", F.lit(0))
    rows = packing.pack_pieces(pieces, capacity=256).collect()
    assert len(rows) == 3000
    _check_sequences([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 256)
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = [r for r in found.collect() if r["held_out"]]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1 for r in held_out)
    assert np.mean([r["lang"] == r["lang_pred"] for r in held_out]) > 0.97


def test_languages_of_odd_texts(spark):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = [(0, None), (1, "12 ½ !?"), (2, "The dogs"), (3, "hunde"), (4, "ж" * 50)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("own column"))
    found = [(r["lang_pred"], r["score"]) for r in language.predict_languages(docs, model).orderBy("doc_id").collect()]
    assert [p for p, _ in found[:4]] == ["und", "und", "en", "de"] and all(0 <= s <= 1 for _, s in found)
    nothing = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language.predict_languages(docs, nothing).collect()} == {"und"}


def test_toxicity_of_built_texts():
    # the sentences are made up for the test
    rng = random.Random(4)
    syllables = ["ta", "re", "mi", "so", "lu", "ken", "por", "vi", "da", "nes"]
    plain = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))
    insults = ["grobblig", "zwuckhead", "fnarkface"]
    texts = [plain(40) for _ in range(300)] + [f"{plain(20)} {rng.choice(insults)} {plain(20)}" for _ in range(60)]
    model = toxicity.train(texts, np.arange(360) >= 300)
    scores = model.score([plain(60), "you Grobblig", "you g.r.o.b.b.l.i.g", "what a z w u c k h e a d", "a grobxblig", "", None])
    assert scores[0] < 0.5 and (scores[1:5] >= 0.5).all() and (scores[5:] < 0.5).all()


def test_toxicity_of_held_out_documents_in_each_language(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = jobs.document_toxicity(spark, folder).filter("held_out").join(truth, "doc_id").collect()
    found = {lang: [r["predicted"] for r in rows if r["toxic"] and r["lang"] == lang] for lang in ("en", "de", "fr", "es")}
    assert all(np.mean(f) > 0.5 for f in found.values()), found
    assert np.mean(sum(found.values(), [])) > 0.8
    assert np.mean([r["predicted"] for r in rows if r["toxic"] == 0]) < 0.01


def test_toxicity_of_odd_tables(spark):
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string").withColumn("toxic", F.lit(0))
    model = toxicity.fit_toxicity(docs, docs)
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()} == {0}
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs.limit(0), docs.limit(0))).count() == 0
