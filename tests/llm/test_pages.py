"""WARC archives by round trip, and address rules against plain string tests."""

from __future__ import annotations

import gzip
import hashlib
import random
import re

from pyspark.sql import functions as F

from prepframe.llm import urls, warc


def _page_rows():
    rng = random.Random(1)
    rows = [(i, f"http://a.example/{i}", f"<p>page {i} {'é' * rng.randrange(400)}</p>") for i in range(200)]
    rows += [(500 - i, "http://b.example/ü x\r\ny", "copy " * 100) for i in range(40)] + [(600 + i, None, "short") for i in range(3)]
    return rows + [(700, "u", None), (701, None, ""), (-5, "negative", "copy " * 100), (-5, "negative", "copy " * 100), (None, "n", "copy " * 100), (None, None, None)]


def test_archives_give_back_every_page(spark, scratch_dir):
    rows = _page_rows()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    folder = warc.write_warc(pages, scratch_dir + "/first", shard_bytes=10_000, file_bytes=4_000)
    found = warc.read_warc(spark, folder).collect()
    first = {}
    for page, _, html in rows:
        body = (html or "").encode()
        if page is not None and len(body) >= 100:
            first[body] = min(page, first.get(body, page))
    expected = []
    for page, url, html in rows:
        body = (html or "").encode()
        origin = first.get(body) if first.get(body) != page else None
        expected.append((page, "response" if origin is None else "revisit", origin, len(body), hashlib.sha256(body).hexdigest(), body if origin is None else None))
    key = lambda r: (r[0] is None, r[0] or 0, r[4])
    assert sorted(((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"] if r["payload"] is None else bytes(r["payload"]))
                   for r in found), key=key) == sorted(expected, key=key)
    files = {r["file"]: r for r in spark.read.parquet(f"{folder}/manifest").collect()}
    assert len(files) > 5
    for name, r in files.items():
        raw = open(f"{folder}/{name}", "rb").read()
        assert (len(raw), hashlib.sha256(raw).hexdigest()) == (r["bytes"], r["sha256"])
        assert gzip.decompress(raw).count(b"WARC/1.1\r\n") == r["records"]
    again = warc.write_warc(pages.repartition(7), scratch_dir + "/second", shard_bytes=10_000, file_bytes=4_000)
    assert {r["file"]: r["sha256"] for r in spark.read.parquet(f"{again}/manifest").collect()} == {n: r["sha256"] for n, r in files.items()}


def test_archives_of_no_page(spark):
    folder = warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_warc(spark, folder).count() == 0


def test_globs_across_word_borders():
    rng = random.Random(0)
    globs = ["*", "**", "a*b", "*ab/**", "**b", "a" * 70, "a**b*a", ""] + ["".join(rng.choices(["a", "b", "/", "*", "**"], k=6)) for _ in range(60)]
    texts = ["".join(rng.choices("ab/", k=rng.randrange(0, 9))).encode() for _ in range(300)] + [b"a" * 70, b"a" * 71]
    patterns = [re.compile("".join({"*": "[^/]*", "**": ".*"}.get(t, t) for t in re.findall(r"\*\*|.", g)).encode(), re.S) for g in globs]
    found = urls.GlobAutomaton(globs).matches(texts)
    assert found.tolist() == [[p.fullmatch(t) is not None for p in patterns] for t in texts]


def test_longest_rule_decides(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://": ("", "", None, "allow"),
        "http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.com/a.org/": ("x.com", "/a.org/", None, "allow"), "http://x.org?/": ("x.org", "", None, "allow"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"), "http://x.com/de/://y": ("x.com", "/de/://y", "com/de/", "block"),
        "https://best-casino.net": ("best-casino.net", "", None, "block"), "https://a.net/casino": ("a.net", "/casino", None, "allow"),
        "https://casino.org/É": ("casino.org", "/É", "org/", "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("host", F.lit(1))
    rows = urls.judge_urls(pages).orderBy("page_id").collect()
    assert {u: tuple(r)[1:] for u, r in zip(cases, rows)} == cases
    assert urls.judge_urls(pages.limit(0)).count() == 0
