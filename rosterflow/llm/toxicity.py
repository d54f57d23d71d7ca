"""Toxicity scores from a string-kernel support vector machine.

Two words are similar when they share subsequences of characters; every character between
the shared ones weakens the match. "idiot" therefore stays close to "idxiot" or "iddiot", and
an insulting stem to all its inflections. The machine works in a Nyström space: a word is
described by its similarity to a few landmark words. It learns from labelled texts which words
are insults; a text is then judged by its worst word and by how many of its words are insults.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.batches import kept

# Length of the shared subsequences, and what each character they span costs.
SUBSEQUENCE = 4
DECAY = 0.8
LANDMARKS = 48
# Labelled texts of either kind that training reads at most.
SAMPLE = 1500
# Standard errors by which insults must be more frequent in toxic texts.
TELLING = 3.5
# Longer words are taken in overlapping pieces of this many characters.
PIECE = 24
_CHUNK = 256
_START = "^"
_REMEMBERED = 500_000

_PUNCTUATION = re.compile(r"[^\w\s]+|_+")
# Four or more single characters set apart, as in "i d i o t".
_SPACED = re.compile(r"(?<!\w)\w(?:[ \t]\w(?!\w)){3,}")


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a whole text, without punctuation in or around them.

    Spaced-out words are joined, and very long ones cut into overlapping pieces.
    """
    plain = _PUNCTUATION.sub("", (text or "").lower())
    words = plain.split()
    if list(map(len, words)).count(1) > 3:
        words += ["".join(m[0].split()) for m in _SPACED.finditer(plain)]
    if max(map(len, words), default=0) > PIECE:
        words = [p for w in words for p in ([w] if len(w) <= PIECE else _pieces(w))]
    return words


def _pieces(word: str) -> list[str]:
    return [word[i : i + PIECE] for i in range(0, len(word) - PIECE // 2, PIECE // 2)]


def _codes(words: list[str], pad: int) -> np.ndarray:
    """Code points of each word, one row per word, filled up with ``pad``."""
    longest = max(map(len, words))
    data = "".join(w.ljust(longest, chr(pad)) for w in words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(data, np.uint32).reshape(len(words), longest)


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gap-weighted subsequence kernel of each word in ``a`` with the word in the same row of ``b``."""
    a, b = np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)
    decay, square = np.float32(DECAY), np.float32(DECAY**2)
    width, n = b.shape
    total = np.zeros(n, np.float32)
    # partial[i, j]: weight of shared subsequences of length i that lie in the first j characters of b.
    partial = np.zeros((SUBSEQUENCE, width + 1, n), np.float32)
    partial[0] = 1
    for at, column in enumerate(a):
        same = (column == b) * square
        total += np.einsum("jn,jn->n", same, partial[SUBSEQUENCE - 1, :width])
        # Subsequences of length i need i characters on either side.
        for i in range(min(SUBSEQUENCE - 1, at + 1), 0, -1):
            longer = same * partial[i - 1, :width]
            run = np.zeros(n, np.float32)
            partial[i] *= decay
            for j in range(i - 1, width):
                run *= decay
                run += longer[j]
                partial[i, j + 1] += run
    return total


def _shared_letters(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Characters that every word of ``a`` has in common with each of ``b``, in any order."""
    letters = np.unique(b)
    of_a, of_b = [(codes[:, :, None] == letters).sum(axis=1, dtype=np.uint8) for codes in (a, b)]
    shared = np.zeros((len(a), len(b)), np.uint8)
    for k in range(len(letters)):
        shared += np.minimum(of_a[:, k, None], of_b[:, k])
    return shared


def similarity(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised kernel (0 to 1) of every word with every landmark; words too short to share give 0.

    The start of a word counts as a character, so a shared stem weighs more than a shared ending.
    """
    words, landmarks = [_START + w for w in words], [_START + w for w in landmarks]
    out = np.zeros((len(words), len(landmarks)), np.float32)
    marks = _codes(landmarks, 1)
    own = np.sqrt(np.maximum(_kernel(marks, _codes(landmarks, 2)), 1e-12))
    order = sorted((i for i, w in enumerate(words) if len(w) >= SUBSEQUENCE), key=lambda i: len(words[i]))
    for first in range(0, len(order), _CHUNK):
        rows = np.array(order[first : first + _CHUNK])
        some = [words[i] for i in rows]
        codes = _codes(some, 0)
        norm = np.sqrt(np.maximum(_kernel(codes, _codes(some, 2)), 1e-12))
        # All other pairs have too few characters in common to share a subsequence.
        i, k = np.nonzero(_shared_letters(codes, marks) >= SUBSEQUENCE)
        out[rows[i], k] = _kernel(codes[i], marks[k]) / norm[i] / own[k]
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Landmarks, the machine's weight for each, and the logistic curve that judges texts."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    curve: np.ndarray

    def margins(self, words: list[str]) -> np.ndarray:
        """Signed distance of words from the separating plane; positive is an insult."""
        if not self.landmarks or not words:
            return np.full(len(words), self.bias)
        return similarity(words, self.landmarks) @ self.weights + self.bias

    def score(self, margins: Sequence[float]) -> float:
        """Score between 0 and 1 of a text from the margins of its words."""
        return float(1 / (1 + np.exp(-np.clip(_traits(np.asarray(margins, float)) @ self.curve, -60, 60))))


def _traits(margins: np.ndarray) -> np.ndarray:
    """What the margins of a text's words say about it: the worst word, and the share of insults."""
    insults = np.count_nonzero(margins > 0)
    return np.array([min(1.0, margins.max(initial=-1.0)), np.log((insults + 0.1) / (len(margins) + 20)) + 5, 1.0])


def _fit_plane(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        inside = y * (x @ w) < 1
        xi = x[inside] * weight[inside, None]
        new = np.linalg.solve(np.eye(len(w)) + xi.T @ x[inside], xi.T @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _fit_curve(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression, with a little shrinkage that keeps separable labels finite."""
    w, shrink = np.zeros(x.shape[1]), np.diag([0.1] * (x.shape[1] - 1) + [1e-6])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (weight * (p * (1 - p) + 1e-9))[:, None]).T @ x + shrink
        w = w + np.clip(np.linalg.solve(curvature, x.T @ (weight * (toxic - p)) - shrink @ w), -1, 1)
    return w


def _spread(texts: list[list[str]], least: int = 3) -> Counter:
    """Texts that hold each word, but no more than the different pairs of neighbours it has.

    A word that only recurs in copies of one text thus counts once. Words in fewer than
    ``least`` texts are left out.
    """
    held = Counter(word for words in texts for word in set(words) if len(word) >= SUBSEQUENCE)
    held = Counter({w: n for w, n in held.items() if n >= least})
    between: dict[str, set[int]] = {w: set() for w in held}
    for words in texts:
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            if word in between and len(between[word]) < held[word]:
                between[word].add(hash((before, after)))
    return Counter({w: min(held[w], len(pairs)) for w, pairs in between.items()})


def _apart(words: list[str], most: int) -> list[str]:
    """The first words that are not close to one chosen before, up to ``most``."""
    words = words[: 20 * most]
    near, chosen = similarity(words, words), []
    for i in range(len(words)):
        if len(chosen) < most and all(near[i, j] < 0.6 for j in chosen):
            chosen.append(i)
    return [words[i] for i in chosen]


def fit(texts: list[str | None], toxic: list[bool], totals: tuple[int, int] | None = None) -> ToxicityModel:
    """Train on labelled texts. Without both labels, or without telling words, all texts score the toxic share.

    ``totals`` are the clean and toxic texts that a sample was drawn from. Each text then stands
    for its part of them, so that scores mean the same whatever the sample holds of each label.
    """
    labels = np.array(toxic, bool)
    held = np.array([(~labels).sum(), labels.sum()])
    clean_total, toxic_total = totals or held
    share = (toxic_total + 1) / (clean_total + toxic_total + 2)
    constant = ToxicityModel([], np.zeros(0), -1.0, np.array([0, 0, np.log(share / (1 - share))]))
    split = [words_of(t) for t in texts]
    bad = _spread([w for w, label in zip(split, labels) if label])
    good = Counter(w for words, label in zip(split, labels) if not label for w in set(words) if len(w) >= SUBSEQUENCE)
    if not bad or not good:
        return constant
    n_bad, n_good = int(labels.sum()), int((~labels).sum())
    lifts = {}
    for word, n in bad.items():
        p = (n + good[word] + 1) / (n_bad + n_good + 2)
        lifts[word] = (n / n_bad - good[word] / n_good) / np.sqrt(p * (1 - p) * (1 / n_bad + 1 / n_good))
    telling = sorted((w for w, x in lifts.items() if x > TELLING), key=lambda w: (-lifts[w], w))
    if not telling:
        return constant
    common = [w for w, _ in sorted(good.items(), key=lambda x: (-x[1], x[0])) if lifts.get(w, 0) <= TELLING]
    landmarks = _apart(telling, LANDMARKS * 3 // 4)
    landmarks += common[: LANDMARKS - len(landmarks)]
    gram = similarity(landmarks, landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T  # from similarities to Nyström space

    vocabulary = sorted(set().union(*split))
    near = similarity(vocabulary, landmarks) @ root.astype(np.float32)
    known = {w: i for i, w in enumerate(vocabulary)}
    yes, no = [known[w] for w in telling], [known[w] for w in good if lifts.get(w, 0) <= TELLING / 2]
    x = np.column_stack([near[yes + no], np.ones(len(yes) + len(no))])
    y = np.concatenate([np.ones(len(yes)), -np.ones(len(no))])
    # Frequent words count more: an error on them meets more texts.
    weight = np.array([bad[w] for w in telling] + [good[vocabulary[i]] for i in no], float)
    weight[: len(yes)] *= 100 / weight[: len(yes)].sum()
    weight[len(yes) :] *= 1000 / weight[len(yes) :].sum()
    plane = _fit_plane(x, y, weight)
    margin = near @ plane[:-1] + plane[-1]
    traits = np.array([_traits(np.array([margin[known[w]] for w in words])) for words in split])
    stands_for = (np.array([clean_total, toxic_total]) / held)[labels.astype(int)]
    curve = _fit_curve(traits, labels, stands_for / stands_for.mean())
    return ToxicityModel(landmarks, root @ plane[:-1], float(plane[-1]), curve)


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` texts of each label, chosen by a hash of their ids.

    ``labels`` is (doc_id, toxic as 0 or 1); other values and nulls are left out. Only this
    bounded sample reaches the driver; it is weighted by how many labelled documents there are
    of each kind.
    """
    parts = [
        labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        for value in (0, 1)
    ]
    chosen = F.broadcast(parts[0].union(parts[1]))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").collect()
    labelled = documents.select("doc_id").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
    totals = labelled.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    return fit([r["text"] for r in rows], [r["toxic"] == 1 for r in rows], tuple(totals))


def _no_margins(model: str) -> dict[str, float]:
    """Where a Python process remembers the margins of the words it has met; later tasks go on with them."""
    return {}


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a ``toxicity`` between 0 and 1 for each whole text; null counts as empty.

    A column named ``toxicity`` is replaced. Every row is scored on its own.
    """
    documents = documents.drop("toxicity")
    at, name = documents.columns.index("text"), uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept(_no_margins, name)
        for batch in batches:
            for first in range(0, len(batch), 512):
                some = batch.slice(first, 512)
                split = [words_of(t) for t in some.column(at).to_pylist()]
                if len(known) > _REMEMBERED:
                    known.clear()
                new = list(set().union(*split) - known.keys())
                known.update(zip(new, model.margins(new).tolist()))
                scores = [model.score(np.fromiter(map(known.__getitem__, words), float, len(words))) for words in split]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(scores)], names=[*some.schema.names, "toxicity"])

    return documents.mapInArrow(score, documents.withColumn("toxicity", F.lit(0.5)).schema)
