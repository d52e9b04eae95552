"""Near-duplicate texts, vectors and shared passages against comparisons of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from prepframe.llm import components, embeddings, passages, simhash


def _classes(ids, links):
    """Smallest id of each connected class."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def _sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def _print_of(text):
    """Bits set in over half of all shingle hashes, one by one."""
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "One two"), (4, "one  two"), (5, "É été là"), (6, "x " * 9000)]
    for family in range(6):
        base = _sentence(rng, 300).split()
        for copy in range(12):
            words = list(base)
            for _ in range(copy % 4):
                words[rng.randrange(300)] = "edit"
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + i, _sentence(rng, 80)) for i in range(60)]
    return rows


def test_simhash_components_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("component_id", F.lit("own column"))
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: _print_of(t) for i, t in texts}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert found == {i: (f"{prints[i]:016x}", c) for i, c in _classes(prints, links).items()}
    kept = {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == {i for i, (_, c) in found.items() if i == c}


def test_simhash_splits_large_groups(spark, texts, monkeypatch):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    whole = sorted(simhash.near_duplicates(docs).collect())
    monkeypatch.setattr(simhash, "TILE", 2)
    assert sorted(simhash.near_duplicates(docs).collect()) == whole


def test_simhash_of_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(80)]
    ids = {i for pair in links for i in pair}
    found = {r["id"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: c for i, c in _classes(ids, links).items() if i != c}


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 16)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(8, 12))
    rows = []
    for i in range(240):
        v = centres[i % 8] + rng.normal(size=12) * rng.choice([0.05, 0.2, 0.35])
        rows.append((i, [float(x) for x in v.astype(np.float32)], i % 3 if i % 17 else None))
    rows += [(240 + i, rows[8][1], rows[8][2]) for i in range(20)]
    rows += [(300, None, 1), (301, [0.0] * 12, 1), (302, [float("nan")] * 12, 1), (303, [None] * 12, 1), (304, [1.0, 2.0], 1), (305, [2.0, 4.0], 1), (306, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("links", F.lit(1))
    usable = [(i, np.array(v), c) for i, v, c in rows if c is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = [(a, b) for (a, u, c), (b, v, d) in combinations(usable, 2)
             if c == d and len(u) == len(v) and u @ v / np.sqrt(u @ u) / np.sqrt(v @ v) >= 0.93]
    classes = _classes([r[0] for r in rows], links)
    expected = {i: (sum(i in pair for pair in links), c, i == c) for i, c in classes.items()}
    assert {r["vec_id"]: tuple(r[1:]) for r in embeddings.similar_vectors(frame).collect()} == expected
    assert embeddings.similar_vectors(frame.limit(0)).count() == 0


def _shared_words(texts, n):
    """For each text the words inside a run of ``n`` words that some other place has too."""
    places = {}
    for i, t in texts:
        words = (t or "").encode().split()
        for at in range(len(words) - n + 1):
            places.setdefault(tuple(words[at:at + n]), []).append((i, at))
    shared = {}
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                shared.setdefault(i, set()).update(range(at, at + n))
    return shared


@pytest.fixture(scope="module")
def with_passages():
    rng = random.Random(5)
    common = [_sentence(rng, n) for n in (50, 55, 80, 300)] + [_sentence(rng, 49)]
    rows = [(0, None), (1, ""), (2, "a b c")]
    for i in range(3, 80):
        parts = [_sentence(rng, rng.randrange(5, 90))]
        if i % 2:
            parts += [common[i % 5], _sentence(rng, rng.randrange(0, 60))]
        rows.append((i, " ".join(parts)))
    return rows + [(80, rows[4][1] + " " + _sentence(rng, 60)), (81, common[2] + "\n" + common[2])]


def test_shared_passages_equal_all_windows(spark, with_passages):
    docs = spark.createDataFrame(with_passages, "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: {w for s in r["shared"] for w in range(s["start"], s["end"])} for r in passages.shared_passages(docs).collect()}
    assert found == _shared_words(with_passages, 50)


def test_each_passage_stays_once(spark, with_passages):
    docs = spark.createDataFrame([(i, t, "src") for i, t in with_passages], "doc_id long, text string, run string")
    left = [(r["doc_id"], r["text"]) for r in passages.drop_repeated_passages(docs).collect()]
    assert not _shared_words(left, 50)
    before = {w for _, t in with_passages for w in (t or "").split()}
    assert {w for _, t in left for w in (t or "").split()} == before  # nothing is lost
    clean = {i: t for i, t in with_passages if i not in _shared_words(with_passages, 50)}
    assert clean.items() <= dict(left).items()
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def _found_words(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return {r["doc_id"]: {w for s in r["shared"] for w in range(s["start"], s["end"])} for r in passages.shared_passages(docs).collect()}


def test_words_beyond_a_shorter_copy_stay(spark):
    rng = random.Random(11)
    rows, notices = [], []
    for i in range(0, 180, 3):
        notice = [f"n{i}w{k}" for k in range(70)]
        notices.append(notice)
        rows += [(i + k, " ".join([_sentence(rng, 20), *notice[:size], _sentence(rng, 20)])) for k, size in enumerate((50, 70, 70))]
    left = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {w for t in left.values() for w in t.split()} == {w for _, t in rows for w in t.split()}  # nothing is lost
    for i, notice in enumerate(notices):
        kept = [[w for w in left[3 * i + k].split() if w in notice] for k in range(3)]
        assert kept == [notice[:50], notice[50:], []]


def test_long_passage_meets_its_copy_among_shorter_ones(spark):
    rng = random.Random(12)
    rows = [(1000, "a b " * 60), (1001, "a b " * 40)]
    for i in range(12):
        notice = _sentence(rng, 60).split()
        rows += [(40 * i + k, " ".join([_sentence(rng, 15), *notice[0 if k in (7, 23) else 15:], _sentence(rng, 15)])) for k in range(40)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small partitions apart, so that copies meet across them
    try:
        assert _found_words(spark, rows) == _shared_words(rows, 50)
        left = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert not _shared_words([tuple(r) for r in left], 50)
    assert {w for r in left for w in r["text"].split()} == {w for _, t in rows for w in t.split()}
