"""Allow or block web addresses by glob rules, all simulated at once with a bit-parallel automaton.

Every rule is a row of bits, one for each character that can come next, and the rows of all rules lie one after another
in as many 64-bit words as they need. Reading a character moves all rules on with a shift and a mask (Shift-And);
a wildcard is a bit that may stay. Many addresses are read side by side.

In a glob, ``*`` stands for any characters but a slash and ``**`` for any characters at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
JUNK_HOSTS = ("casino", "free-bets", "cheap-pills")
_UPPER = re.compile(rb"[A-Z]")


class GlobAutomaton:
    """Matches byte strings against all globs in one pass."""

    def __init__(self, globs: list[str]):
        tokens = [re.findall(rb"\*\*|.", g.encode(), re.S) for g in globs]
        size = sum(sum(t not in (b"*", b"**") for t in ts) + 1 for ts in tokens)
        shape = (256, size // 64 + 1)
        self.next, self.stay = np.zeros(shape, np.uint64), np.zeros(shape, np.uint64)
        self.start = np.zeros(shape[1], np.uint64)
        self.ends: list[tuple[int, np.uint64]] = []
        at = 0
        for ts in tokens:
            self._set(self.start, at)
            for token in ts:
                if token in (b"*", b"**"):
                    for char in range(256):
                        if token == b"**" or char != ord("/"):
                            self._set(self.stay[char], at)
                else:
                    self._set(self.next[token[0]], at)
                    at += 1
            self.ends.append((at // 64, np.uint64(1) << np.uint64(at % 64)))
            at += 1

    @staticmethod
    def _set(row: np.ndarray, bit: int) -> None:
        row[bit // 64] |= np.uint64(1) << np.uint64(bit % 64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row per text and a column per glob: whether the whole text matches."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts = np.append(0, np.cumsum(lengths))[:-1][order]
        chars = np.frombuffer(b"".join(texts), np.uint8)
        state = np.tile(self.start, (len(texts), 1))
        ends = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        for i, n in enumerate(ends.tolist()):  # the n longest texts have a character here
            char = chars[starts[:n] + i]
            now = state[:n]
            moved = now & self.next[char]
            after = (moved << np.uint64(1)) | (now & self.stay[char])
            after[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            state[:n] = after
        found = np.empty((len(texts), len(self.ends)), bool)
        for k, (word, bit) in enumerate(self.ends):
            found[order, k] = (state[:, word] & bit) != 0
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case, and path, of an address; both empty if it is null or has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = re.search(r"[?#]", rest)
    host, slash, path = (rest[:end.start()] if end else rest).partition("/")
    return _UPPER.sub(lambda m: m[0].lower(), host.encode()).decode(), slash + path


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple[tuple[str, str], ...] = RULES,
               junk_hosts: tuple[str, ...] = JUNK_HOSTS) -> DataFrame:
    """``host``, ``path``, the ``rule`` that decides and the ``verdict`` for each address, one row per row of ``pages``.

    A rule is a host and the beginning of a path, such as ``example.org/es/``; it holds for the host and all its subdomains.
    The longest rule that fits decides. Without one, ``rule`` is null, and the address is blocked if its host has one of
    ``junk_hosts`` in it, else allowed. A null or malformed address has an empty host and path and is allowed.
    """
    names = sorted((r for r, _ in rules), key=len, reverse=True)
    verdicts = dict(rules)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([f"*.{r}**" for r in names] + [f"*{j}**" for j in junk_hosts])
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            found = automaton.matches([f".{host}{path}".encode() for host, path in parts])
            fits, junk = found[:, :len(names)], found[:, len(names):].any(axis=1)
            first = fits.argmax(axis=1) if names else np.zeros(len(parts), int)
            rule = [names[k] if any_ else None for k, any_ in zip(first, fits.any(axis=1))]
            yield pa.record_batch({
                "id": batch.column(0), "host": pa.array([h for h, _ in parts], pa.string()), "path": pa.array([p for _, p in parts], pa.string()),
                "rule": pa.array(rule, pa.string()),
                "verdict": pa.array([verdicts[r] if r else "block" if j else "allow" for r, j in zip(rule, junk)], pa.string())})

    picked = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    kind = picked.schema[0].dataType.simpleString()
    return picked.mapInArrow(work, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)
