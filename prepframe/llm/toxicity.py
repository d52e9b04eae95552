"""Toxicity of whole texts: a support vector machine on a gap-tolerant string kernel with Nyström landmarks.

The kernel compares two words by the three-letter subsequences they share, near ones counting more than ones
with gaps, so an insult with letters put in or endings changed stays close to the insult. Marks inside a word are
dropped and letters set apart by spaces are joined first. A text is as toxic as its worst word.

Labels are given for whole texts, so training looks for the word to blame: it starts from letter groups typical of
toxic texts and then alternates between fitting the machine and picking each toxic text's worst word.

A decision value is a weighted sum of kernel values with the landmarks, and each kernel value is a sum over
shared subsequences. Both sums are folded into one table over subsequences, so a word costs a few look-ups
however many landmarks there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

MAX_TEXTS = 4000
LANDMARKS = 400
DECAY = 0.7
LEAST_ODDS = 1.0  # log odds of the most typical letter group of a word that can be to blame
WORST = 3  # words that decide on a text
FLOOR = -1.0
STEEPNESS = 3.0  # of the step from score 0 to 1
GROUP = 6  # letters in a row, the start sign included, that make a word suspicious at first
HARD_WORDS, PLAIN_WORDS = 2000, 6000  # clean words in each round of training: those most like insults, and a random choice
SPAN = 7
_LETTERS = 64
_START = 63
_CHUNK = 500_000
_OFFSETS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def _letter_codes() -> np.ndarray:
    """Code of each character: 1 to 62 for letters and digits, 0 for white space, -1 for marks to drop."""
    chars = [chr(i) for i in range(0x3000)]
    return np.array([0 if c.isspace() else 1 + ord(c) % 62 if c.isalnum() else -1 for c in chars], np.int8)


_CODES = _letter_codes()


def to_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all words one after another, each with a start sign; where each begins; its text's number."""
    joined = "\n".join([(t or "").lower() for t in texts] + [""])
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(points < len(_CODES), _CODES[np.minimum(points, len(_CODES) - 1)], (1 + points % 62).astype(np.int8))
    breaks = np.cumsum([len((t or "").lower()) + 1 for t in texts]) - 1
    is_break = np.zeros(len(codes), bool)
    is_break[breaks] = True
    owner = np.cumsum(is_break) - is_break
    keep = codes >= 0
    codes, owner, is_break = codes[keep], owner[keep], is_break[keep]
    blank = np.concatenate([[True], codes == 0, [True, True]])  # index i + 1 is character i
    at = np.flatnonzero(codes == 0)
    lone = ~blank[at] & blank[np.maximum(at - 1, 0)] & ~blank[at + 2] & blank[np.minimum(at + 3, len(blank) - 1)]
    joins = at[lone & ~is_break[at]]
    codes, owner = np.delete(codes, joins), np.delete(owner, joins)
    letters = codes > 0
    first = letters & np.append(True, ~letters[:-1])
    at = np.flatnonzero(first)
    words = np.insert(codes, at, _START)
    owners = np.insert(owner, at, owner[at])
    real = words > 0
    words, owners = words[real], owners[real]
    starts = np.flatnonzero(words == _START)
    return words.astype(np.int32), starts, owners[starts]


def _pieces(words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of gaps: positions whose subsequence stays in its word, its number, and its weight."""
    ends = np.repeat(np.append(starts[1:], len(words)), np.diff(np.append(starts, len(words))))
    for a, b in _OFFSETS:
        at = np.flatnonzero(np.arange(len(words)) + b < ends)
        yield at, (words[at] * _LETTERS + words[at + a]) * _LETTERS + words[at + b], DECAY ** (b - 2)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's vector of subsequences, taken as if all were different."""
    total = sum(np.maximum(lengths - b, 0) * DECAY ** (2 * (b - 2)) for _, b in _OFFSETS)
    return np.sqrt(np.maximum(total, 1.0))


def word_scores(words: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each word the weighted sum of ``table`` over its subsequences, for its norm."""
    if not len(starts):
        return np.zeros((0, *table.shape[1:]))
    total = np.zeros((len(words), *table.shape[1:]), np.float32)
    for at, number, weight in _pieces(words, starts):
        total[at] += weight * table[number]
    norms = _norms(np.diff(np.append(starts, len(words))))
    return np.add.reduceat(total, starts, axis=0) / norms.reshape(-1, *[1] * (table.ndim - 1))


def worst_words(scores: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The scores of the ``WORST`` worst different words of each text, from the worst on; ``FLOOR`` where it has fewer."""
    out = np.full((texts, WORST), FLOOR)
    for i in range(WORST):
        np.maximum.at(out[:, i], owner, scores)
        left = scores < out[owner, i]
        scores, owner = scores[left], owner[left]
    return out


class ToxicityModel:
    """A table over subsequences, and the weights that turn a text's worst words into a probability."""

    def __init__(self, table: np.ndarray, weights: np.ndarray):
        self.table, self.weights = table, weights

    def score(self, texts: list[str | None]) -> np.ndarray:
        words, starts, owner = to_words(texts)
        worst = worst_words(word_scores(words, starts, self.table), owner, len(texts))
        return 1 / (1 + np.exp(-np.clip(worst @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 30.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        wrong = y * (x @ w) < 1
        a = cost * x[wrong]
        new = np.linalg.solve(ridge + a.T @ x[wrong], a.T @ y[wrong])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _letter_groups(flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and numbers of all groups of ``GROUP`` letters in a row; a shorter word is one group."""
    ends = np.repeat(np.append(starts[1:], len(flat)), np.diff(np.append(starts, len(flat))))
    place = np.arange(len(flat))
    place = place[(place + GROUP <= ends) | (flat == _START)]
    code = np.zeros(len(place), np.int64)
    padded = np.append(flat, np.zeros(GROUP, flat.dtype))
    for i in range(GROUP):
        code = code * _LETTERS + np.where(place + i < ends[place], padded[place + i], 0)
    return place, np.unique(code, return_inverse=True)[1]


def _word_kinds(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The different words of all texts, and the numbers of those in each text."""
    numbers: dict[bytes, int] = {}
    per_text = []
    for text in texts:
        words, starts, _ = to_words([text])
        raw = words.astype(np.uint8).tobytes()
        per_text.append(np.unique([numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(starts, np.append(starts[1:], len(words)))]).astype(np.int64))
    flat = np.frombuffer(b"".join(numbers), np.uint8).astype(np.int32)
    return flat, np.flatnonzero(flat == _START), per_text


def train(texts: list[str], toxic: np.ndarray, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit the machine to whole texts and their 0/1 labels.

    With one class only, every text gets the share of toxic labels as its score.
    """
    size = _LETTERS ** 3
    toxic = np.asarray(toxic, bool)
    flat, starts, per_text = _word_kinds(texts)
    full = np.array([len(p) > 0 for p in per_text], bool)
    toxic, per_text = toxic[full], [p for p in per_text if len(p)]
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(size, np.float32), np.array([0.0] * WORST + [30.0 if len(toxic) and toxic.all() else -30.0]))
    n = len(starts)
    lengths = np.diff(np.append(starts, len(flat)))
    word_of = np.repeat(np.arange(n), lengths)
    close = [(word_of[at], number) for at, number, _ in _pieces(flat, starts)]
    place, number = _letter_groups(flat, starts)
    by_word = np.split(number, np.searchsorted(word_of[place], np.arange(1, n)))
    seen = np.zeros((2, number.max() + 1))
    for label, words in zip(toxic, per_text):
        seen[int(label), np.unique(np.concatenate([by_word[w] for w in words]))] += 1
    odds = np.log((seen[1] + 0.5) / (toxic.sum() + 1)) - np.log((seen[0] + 0.5) / ((~toxic).sum() + 1))
    odds *= seen[1] / (seen[1] + 3)
    worth = np.array([odds[g].max() for g in by_word])

    clean = np.unique(np.concatenate([p for p, t in zip(per_text, toxic) if not t]))
    suspect = worth >= LEAST_ODDS
    suspects = [s for p, t in zip(per_text, toxic) if t and len(s := p[suspect[p]])] or [p for p, t in zip(per_text, toxic) if t]
    rng = np.random.default_rng(0)
    for _ in range(5):
        guilty = np.array([s[np.argmax(worth[s])] for s in suspects])
        kinds, often = np.unique(guilty, return_counts=True)
        hard = clean[np.argsort(-worth[clean], kind="stable")[:HARD_WORDS]]
        plain = np.unique(np.concatenate([hard, rng.choice(clean, min(len(clean), PLAIN_WORDS), replace=False)]))
        marks = np.concatenate([kinds[np.argsort(-often, kind="stable")[:landmarks * 3 // 4]], hard[:landmarks // 4]])
        features = np.zeros((size, len(marks)), np.float32)
        column = np.full(n, -1)
        column[marks] = np.arange(len(marks))
        norms = _norms(lengths[marks])
        for (w, number), (_, b) in zip(close, _OFFSETS):
            mine = column[w] >= 0
            np.add.at(features, (number[mine], column[w[mine]]), DECAY ** (b - 2) / norms[column[w[mine]]])
        used = np.flatnonzero(features.any(axis=1))
        compact = np.zeros(size, np.int64)
        compact[used] = np.arange(1, len(used) + 1)
        small = np.concatenate([np.zeros((1, len(marks)), np.float32), features[used]])

        def kernel(kinds: np.ndarray) -> np.ndarray:
            out = []
            for some in np.array_split(kinds, max(1, len(kinds) // 500)):
                words = np.concatenate([flat[starts[k]:starts[k] + lengths[k]] for k in some])
                begins = np.append(0, np.cumsum(lengths[some])[:-1])
                total = np.zeros((len(words), len(marks)), np.float32)
                for at, number, weight in _pieces(words, begins):
                    total[at] += weight * small[compact[number]]
                out.append(np.add.reduceat(total, begins, axis=0) / _norms(lengths[some])[:, None])
            return np.concatenate(out).astype(float)

        values, vectors = np.linalg.eigh(kernel(marks))
        good = values > 1e-4 * values[-1]
        whiten = vectors[:, good] / np.sqrt(values[good])
        chosen = np.concatenate([guilty, plain])
        w = _fit_machine(kernel(chosen) @ whiten, np.repeat([1.0, -1.0], [len(guilty), len(plain)]))
        table = np.zeros(size, np.float32)
        table[used] = features[used] @ (whiten @ w[:-1])
        worth = word_scores(flat, starts, table) + w[-1]
    worst = np.concatenate([worst_words(worth[p] - w[-1], np.zeros(len(p), int), 1) for p in per_text])
    line = _fit_machine(worst, np.where(toxic, 1.0, -1.0))
    decision = worst @ line[:-1]
    order = np.argsort(decision)
    errors = np.cumsum(toxic[order])[:-1] + np.cumsum(~toxic[order][::-1])[::-1][1:]
    gaps = np.diff(decision[order])
    cut = np.lexsort([-gaps, errors])[0]  # fewest errors, then the widest gap
    line[-1] = -(decision[order[cut]] + gaps[cut] / 2)
    return ToxicityModel(table, STEEPNESS * line)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose id has a 0/1 label in ``labels``.

    At most about ``max_texts`` labels are used, half of them toxic where there are enough. They are picked by a hash of the id
    before any text is read, so training takes the same time for any number of rows, and no text is shuffled. Null texts, ids
    and labels teach nothing; equal rows of ``labels`` count once, repeated texts under other ids each time.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("toxic") == label, F.lit(min(1.0, max_texts / 2 / n))).otherwise(share)
    picked = marks.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    sample = texts.join(F.broadcast(picked), "id").select("text", "toxic").toArrow()
    sample = sample.sort_by([("text", "ascending"), ("toxic", "ascending")])  # the same order on every run
    return train(sample["text"].to_pylist(), np.asarray(sample["toxic"]) == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for each whole text, one row per row of ``docs``.

    Null texts and texts without a word get the score of a text without any trace of an insult.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, some, held = [np.zeros(0)], [], 0
            for text in batch.column(1):
                some.append(text.as_py())
                held += len(some[-1] or "")
                if held >= _CHUNK:
                    scores.append(model.score(some))
                    some, held = [], 0
            if some:
                scores.append(model.score(some))
            score = np.concatenate(scores)
            yield pa.record_batch({"id": batch.column(0), "score": score, "predicted": (score >= 0.5).astype(np.int32)})

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = picked.schema[0].dataType.simpleString()
    return picked.mapInArrow(work, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
