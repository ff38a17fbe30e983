"""Toxicity scores from subword embeddings.

A text is the average of its words, a word the average of the vectors of its character n-grams,
and a linear softmax reads the class from that average. Vectors and softmax are trained together.
Since spellings that differ in a letter share most n-grams, a misspelt insult scores like the
insult itself, even when no training text has it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.labelled import sample_keys
from ridestack.llm.texts import map_texts

WORD = re.compile(r"\w+")
GRAM_LENGTHS = (3, 4)
BUCKETS = 1 << 17
TRAINING_TEXTS = 3_000  # of each class
MIN_TEXTS = 2  # an n-gram of a single training text says nothing yet
TRAINING_CHARS = 20_000  # longer texts aren't trained on
CACHED_WORDS = 400_000


def subwords(word: str) -> list[int]:
    """Buckets of the word itself and of its character n-grams, with marks at its ends."""
    marked = f"<{word}>".encode()
    return [crc32(marked) % BUCKETS] + [
        crc32(marked[i : i + n]) % BUCKETS for n in GRAM_LENGTHS for i in range(len(marked) - n + 1)]


@dataclass
class ToxicityModel:
    """`weights` holds, for each bucket, the log-odds that its vector gives through the softmax."""

    weights: np.ndarray
    bias: float
    cache: dict[str, float] = field(default_factory=dict)

    def _word(self, word: str) -> float:
        found = self.cache.get(word)
        if found is None:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            found = self.cache[word] = float(self.weights[subwords(word)].mean())
        return found

    def score(self, text: str | None) -> float:
        """The probability of the toxic class; the prior if there is no word."""
        words = WORD.findall((text or "").lower())
        odds = self.bias + (sum(map(self._word, words)) / len(words) if words else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def train(texts: list[str], toxic: list[int], dimensions: int = 8, epochs: int = 6, rate: float = 0.5,
          min_texts: int = MIN_TEXTS, seed: int = 17) -> ToxicityModel:
    """Fit vectors and softmax by stochastic gradient steps, one text at a time.

    Classes count alike, however many texts each has. Without texts of both classes the model
    calls every text clean.
    """
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -5.0)
    grams: dict[str, np.ndarray] = {}
    bags = []
    for text in texts:
        words = WORD.findall(text.lower())
        parts = [grams.setdefault(w, np.array(subwords(w), np.int32)) if w not in grams else grams[w] for w in words]
        if parts:
            lengths = np.array([len(p) for p in parts])
            buckets, where = np.unique(np.concatenate(parts), return_inverse=True)
            bags.append((buckets, np.bincount(where, np.repeat(1 / (lengths * len(parts)), lengths)).astype(np.float32)))
        else:
            bags.append((np.zeros(0, np.int32), np.zeros(0, np.float32)))
    common = np.bincount(np.concatenate([b for b, _ in bags]), minlength=BUCKETS) >= min_texts
    bags = [(buckets[common[buckets]], amounts[common[buckets]]) for buckets, amounts in bags]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares, softmax_squares = np.full(BUCKETS, 1e-8, np.float32), 1e-3
    share = np.bincount(toxic, minlength=2) / len(toxic)
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            buckets, amounts = bags[i]
            hidden = amounts @ vectors[buckets]
            odds = hidden @ softmax + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[toxic[i]] -= 1
            error *= 0.5 / share[toxic[i]]
            back = softmax @ error
            # Steps shrink with the gradients a bucket has seen, so rare n-grams learn as well.
            squares[buckets] += (amounts**2) * float(back @ back)
            vectors[buckets] -= (rate * amounts / np.sqrt(squares[buckets]))[:, None] * back * 0.2
            softmax_squares += float(hidden @ hidden) * float(error @ error)
            softmax -= rate / np.sqrt(softmax_squares) * np.outer(hidden, error).astype(np.float32)
            bias -= 0.01 * error.astype(np.float32)
    weights = np.where(common, vectors @ (softmax[:, 1] - softmax[:, 0]), 0).astype(np.float32)
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample: about `TRAINING_TEXTS` labelled texts of each class, of up to
    `TRAINING_CHARS` characters each."""
    chosen = sample_keys(labels.where(F.col(label).isin(0, 1)), key, label, TRAINING_TEXTS)
    rows = (
        docs.where(F.length(text) <= TRAINING_CHARS)
        .join(F.broadcast(chosen), F.col(key) == F.col("key"))
        .select("key", F.col(text).alias("text"), "label").collect()
    )
    rows.sort(key=lambda r: (r["key"], r["text"]))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace the text by `score`, the probability that it is toxic, from 0 to 1.

    Whole texts are scored; null and empty ones get the prior. Repeated rows score alike, and
    other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs.drop("score"), text, lambda texts: {"score": list(map(shared.value.score, texts))}, {"score": pa.float64()})
