"""Spelling variants, traces of benchmark items and phrases against plain counting over small rows built here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from prepframe.llm import contamination, phrases, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \n\t. ", "one", "ß" * 70_000, "Émile-émile ÷×", "a b. " * 3000]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture()
def frequent_grams(monkeypatch):
    """Let grams grow early, so that few words show grams of all lengths."""
    monkeypatch.setattr(spelling, "LIST_WORDS", 3)
    monkeypatch.setattr(spelling, "PAIRS_AT_ONCE", 50)


def test_variants_equal_all_pairs(spark, frequent_grams):
    rng = random.Random(5)
    words = {"".join(rng.choice(["an", "the", "o", "é", "r", "ing"]) for _ in range(rng.randrange(2, 8))) for _ in range(250)}
    for word in sorted(words)[:150]:
        at = rng.randrange(len(word))
        words.add(word[:at] + rng.choice(["", "x", word[at] + "a"]) + word[at + 1:])
    counts = {w: rng.choice([3, 5, 6, 30, 200, 2000]) for w in sorted(words)}
    rows = [*counts.items(), (None, 9), ("", 9)]
    got = {r["word"]: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert set(got) == set(kept)
    form = {}
    for word, n in kept.items():
        near = [w for w in kept if abs(len(w) - len(word)) < 2 and _edits(w, word) == 1]
        best = min(near, key=lambda w: (-kept[w], w), default=None)
        form[word] = best if best and kept[best] >= 5 * n else None
        assert (got[word]["n"], got[word]["n_near"], got[word]["form"]) == (n, len(near), form[word]), word
        assert got[word]["form_n"] == kept.get(form[word])
    assert sum(f is not None for f in form.values()) > 20
    for word in kept:
        end = word
        while form[end]:
            end = form[end]
        assert got[word]["root"] == end


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(t, 1) for t in [*ODD, "Émile"]], "text string, n int")
    expected = Counter(w.translate(LOWER) for t in [*ODD, "Émile"] for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == expected
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


def _traces(text, items, window=10):
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    words, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add("" if name is None else str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [10**7, 400])
def test_traces_equal_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(contamination, "SHARD_BYTES", 2000)
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice("a b c d e f g".split()) for _ in range(n))
    items = [(i, some(rng.choice([3, 10, 12, 30]))) for i in range(25)] + [(7, some(14)), (None, some(11)), (90, None), (91, "?"), (92, "Word"), (93, "word")]
    texts = [some(rng.randrange(0, 60)) + rng.choice([" ", "\n", ""]) + rng.choice(items)[1].__str__().upper() for _ in range(80)]
    docs = spark.createDataFrame([(i // 2, t, "own column") for i, t in enumerate([*texts, *ODD[:4], "a word"])], "doc_id long, text string, matches string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.benchmark_traces(docs, benchmark).collect()
    key = lambda r: (r[0], r[1:])
    expected = [(d["doc_id"], *_traces(d["text"], items)) for d in docs.collect()]
    assert sorted([tuple(r)[:4] for r in rows], key=key) == sorted(expected, key=key)
    clean = {e[0] for e in expected} - {e[0] for e in expected if e[2]}
    assert {r["doc_id"] for r in contamination.drop_contaminated(docs, benchmark).collect()} == clean


def test_longest_match_and_its_places(spark):
    shared = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, f"x y {shared} z {shared}"), (2, "x y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", f"a {shared} b")], "item_id string, text string")
    first, second = contamination.benchmark_traces(docs, benchmark).orderBy("doc_id").collect()
    assert sorted(map(tuple, first["matches"])) == [("q", 1, 2, 25), ("q", 1, 28, 25)] and first["n_hit"] == 50
    assert second["matches"] == [] and second["items"] == []
    assert contamination.benchmark_traces(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert contamination.benchmark_traces(docs.limit(0), benchmark).count() == 0


def _best_phrases(docs, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    common = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inside = {(lang, w[i:i + n]) for (lang, w), a in common.items() for n in range(2, len(w)) for i in range(len(w) - n + 1)
              if 100 * a >= 80 * common[lang, w[i:i + n]]}
    found = defaultdict(list)
    for (lang, w), a in common.items():
        if (lang, w) not in inside:
            score, k = min((2_000_000 * a // (counts[lang, w[:k]] + counts[lang, w[k:]]), k) for k in range(1, len(w)))
            found[lang].append((-score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]]))
    return {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
            for lang, rows in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(8)
    docs = [(rng.choice(["en", "de", None]), "".join(rng.choice(["the", "of", "big cat", "New York City", "\x01", "é"]) + rng.choice([" ", " ", " ", "\t", ", ", "\r\n"])
             for _ in range(rng.randrange(80)))) for _ in range(300)] + [("xx", t) for t in ODD]
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    got = phrases.collocations(frame, min_count=5, top=40)
    assert {tuple(r) for r in got.collect()} == _best_phrases(docs, 5, 40)
    assert phrases.collocations(frame.limit(0)).count() == 0
