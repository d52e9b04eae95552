"""Quality rules on repetition inside a text, from the suffix array of its words.

All suffixes of a text are sorted; the longest common prefix of neighbours in that order bounds the intervals
of suffixes that share a prefix. Each such interval is a maximal repeated run of words. A suffix lies deepest in
the interval given by the longer of the prefixes it shares with its two neighbours, so the union of all repeated
runs is the union of these prefixes. A text is rejected when repeated runs cover too much of it or when one is too
long. Many texts are sorted in one array: the text's number is part of every first comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from prepframe.llm.words import raw_texts

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MIN_RUN = 8
MAX_COVERED = 0.44  # below the half that 3-word windows may fill, as words in longer runs are among those
MAX_RUN = 100
_CHUNK_WORDS = 200_000
_COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "covered_fraction double, longest_repeat long, base_failed boolean, kept boolean")


def repeat_lengths(words: np.ndarray) -> np.ndarray:
    """For each position, the longest run of words from there that also starts elsewhere in the array.

    ``words`` are whole numbers; a value that occurs once ends every run before it. Suffixes are sorted by
    prefixes of doubling length, and only those not yet told apart are sorted again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    heads = np.append(True, words[order][1:] != words[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    levels, length = [rank], 1
    again = ~(heads & np.append(heads[1:], True))
    active = order[again]
    while len(active):
        keys = rank[active] * n + rank[active + length]
        order = np.argsort(keys)
        active, keys = active[order], keys[order]
        old = rank[active]
        slots = np.arange(len(active))
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), slots, 0))
        heads = np.append(True, keys[1:] != keys[:-1])
        place = old + slots - group
        rank = rank.copy()
        rank[active] = np.maximum.accumulate(np.where(heads, place, 0))
        levels.append(rank)
        active = active[~(heads & np.append(heads[1:], True))]
        length *= 2
    suffixes = np.argsort(rank)
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1 if n else 0, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        i, j = np.minimum(a + common, n - 1), np.minimum(b + common, n - 1)
        common += np.where(levels[level][i] == levels[level][j], 1 << level, 0)
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Positions inside any of the given runs."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def _base(text: bytes) -> tuple[int, int]:
    """Symbols, and lines with a word that repeat an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines))


def _measure(texts: list[list[bytes]], min_run: int) -> tuple[np.ndarray, ...]:
    """Per text: words in 3-word runs found twice, words in longer repeated runs, and the longest such run."""
    numbers: dict[bytes, int] = {}
    fresh = count()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ids = np.fromiter((numbers.setdefault(w, k) for words in texts for w, k in zip(words, fresh)), np.int64, sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    at = np.arange(len(ids)) + np.repeat(np.arange(len(texts)), sizes)
    keys = np.full(len(owner), -1)
    keys[at] = ids
    length = repeat_lengths(owner * (len(ids) + len(texts) + 2) + keys + 1)
    per_text = lambda mask: np.bincount(owner[mask], minlength=len(texts))
    thrice = np.flatnonzero(length >= 3)
    runs = np.flatnonzero(length >= min_run)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, owner[runs], length[runs])
    return (per_text(_covered(thrice, np.full(len(thrice), 3), len(owner))),
            per_text(_covered(runs, length[runs], len(owner))), longest)


def _judge(column: pa.Array, min_run: int, max_covered: float, max_run: int) -> dict[str, np.ndarray]:
    """All measures and the verdict for each text of a column."""
    out: dict[str, list] = {"n_words": [], "word_chars": [], "n_symbols": [], "n_dup_lines": []}
    measured, waiting, held = [], [], 0
    for text in raw_texts(column):
        words = text.split()
        symbols, lines = _base(text)
        out["n_words"].append(len(words))
        joined = b"".join(words)
        out["word_chars"].append(len(joined.decode()))
        out["n_symbols"].append(symbols)
        out["n_dup_lines"].append(lines)
        waiting.append(words)
        held += len(words)
        if held >= _CHUNK_WORDS:
            measured.append(_measure(waiting, min_run))
            waiting, held = [], 0
    if waiting:
        measured.append(_measure(waiting, min_run))
    result = {k: np.array(v, np.int64) for k, v in out.items()}
    repeats, covered, longest = (np.concatenate([m[i] for m in measured]) if measured else np.zeros(0, np.int64) for i in range(3))
    n = result["n_words"]
    result["n_repeat_words"] = repeats
    result["covered_fraction"] = covered / np.maximum(n, 1)
    result["longest_repeat"] = longest
    result["base_failed"] = (n < MIN_WORDS) | (100 * repeats > 50 * n)
    result["kept"] = ~result["base_failed"] & (result["covered_fraction"] <= max_covered) & (longest <= max_run)
    return result


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_run: int = MIN_RUN,
                      max_covered: float = MAX_COVERED, max_run: int = MAX_RUN) -> DataFrame:
    """Counts, repetition measures and the verdict for each whole text, one row per row of ``docs``.

    ``n_repeat_words`` counts words in 3-word windows found twice or more. Runs of at least ``min_run`` repeated
    words give ``covered_fraction`` and ``longest_repeat``. ``base_failed`` marks texts under 50 words or with over
    half their words in repeated windows; ``kept`` is false for these, and for texts over either limit. Null and
    empty texts have no words and fail.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch.column(0)} | _judge(batch.column(1), min_run, max_covered, max_run))

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(work, f"id {picked.schema[0].dataType.simpleString()}, {_COLUMNS}").withColumnRenamed("id", id_col)


def keep_good_texts(docs: DataFrame, text_col: str = "text", min_run: int = MIN_RUN,
                    max_covered: float = MAX_COVERED, max_run: int = MAX_RUN) -> DataFrame:
    """``docs`` without the rows that ``repetition_report`` rejects; all columns stay."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judge(batch.column(text_col), min_run, max_covered, max_run)["kept"]))

    return docs.mapInArrow(work, docs.schema)
