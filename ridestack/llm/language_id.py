"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to three bytes. The cost of a byte is its exact
code length: it is predicted from the longest context that has been seen; a byte that is new there
costs an escape and is predicted from the next shorter context, without the bytes already ruled out.
A text belongs to the language that codes it in the fewest bits. The trees don't change while texts
are coded, so all code lengths are computed once and a text is a walk through a table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.labelled import sample_keys
from ridestack.llm.texts import map_texts

ORDER = 3
TRAINING_TEXTS = 300  # of each language
TRAINING_CHARS = 20_000  # longer texts aren't trained on
BYTES_AT_ONCE = 1 << 20
UNDETERMINED = "und"


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode(), np.uint8)


@dataclass
class LanguageModel:
    """`symbol` numbers the known bytes from 1; 0 stands for all others. `context` maps the last
    three symbols to the longest known context, and `bits[context, symbol]` has the code length in
    each language."""

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the text."""
        total, codes, size = np.zeros(len(self.languages)), self.symbol[_bytes(text)], int(self.symbol.max()) + 1
        padded = np.concatenate([np.zeros(ORDER, codes.dtype), codes])
        for start in range(0, len(codes), BYTES_AT_ONCE):
            part = padded[start : start + BYTES_AT_ONCE + ORDER]
            before = (part[:-3] * size + part[1:-2]) * size + part[2:-1]
            places = self.context[before] * size + part[3:]
            total += self.bits.reshape(-1, len(self.languages))[places].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability against the others; `und` if there is no letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())


def _probabilities(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Byte probabilities in contexts with these counts, given those of the next shorter contexts.

    With n bytes seen, d of them different, a seen byte has count / (n + d), and the escape d / (n + d)
    is shared by the unseen ones in proportion to the shorter context.
    """
    seen, n = counts > 0, counts.sum(axis=1, keepdims=True)
    different = seen.sum(axis=1, keepdims=True)
    unseen = np.where(seen, 0, shorter)
    rest = unseen.sum(axis=1, keepdims=True)
    escape = np.where(n > 0, different / np.maximum(n + different, 1), 1.0)
    # If every byte has been seen, there is nothing to escape to.
    seen_share = np.where(rest > 0, 1 - escape, 1.0)
    return seen_share * counts / np.maximum(n, 1) + escape * unseen / np.maximum(rest, 1e-300)


def train(samples: dict[str, list[str]]) -> LanguageModel:
    """Build the context trees from texts of each language."""
    languages = sorted(samples)
    texts = {language: [_bytes(t) for t in samples[language]] for language in languages}
    known = np.unique(np.concatenate([b for parts in texts.values() for b in parts] or [np.zeros(0, np.uint8)]))
    symbol = np.zeros(256, np.int64)
    symbol[known] = np.arange(1, len(known) + 1)
    size = len(known) + 1
    followed: dict[str, list[np.ndarray]] = {}
    for language, parts in texts.items():
        codes = np.concatenate([np.concatenate([np.zeros(ORDER, np.int64), symbol[b]]) for b in parts] or [np.zeros(ORDER, np.int64)])
        grams = ((codes[:-3] * size + codes[1:-2]) * size + codes[2:-1]) * size + codes[3:]
        followed[language] = np.unique(grams[codes[3:] > 0], return_counts=True)
    # A context of length k is the number its last k symbols make; longer ones refer to shorter ones.
    contexts = [np.zeros(1, np.int64)] + [
        np.unique(np.concatenate([grams // size % size**k for grams, _ in followed.values()] or [np.zeros(0, np.int64)]))
        for k in range(1, ORDER + 1)]
    first = np.cumsum([0] + [len(c) for c in contexts])
    bits = np.empty((first[-1], size, len(languages)), np.float32)
    for i, language in enumerate(languages):
        grams, times = followed[language]
        lower = np.full((1, size), 1 / 256)  # without any context, every byte is as likely
        lower[0, 0] = max(256 - len(known), 1) / 256
        for k, own in enumerate(contexts):
            counts = np.zeros((len(own), size))
            np.add.at(counts, (np.searchsorted(own, grams // size % size**k), grams % size), times)
            parent = np.searchsorted(contexts[k - 1], own % size ** (k - 1)) if k else np.zeros(1, np.int64)
            lower = _probabilities(counts, lower[parent])
            bits[first[k] : first[k + 1], :, i] = -np.log2(np.maximum(lower, 1e-30))
    everything = np.arange(size**ORDER)
    context = np.zeros(size**ORDER, np.int32)
    for k in range(1, ORDER + 1):
        tail = everything % size**k
        at = np.minimum(np.searchsorted(contexts[k], tail), max(len(contexts[k]) - 1, 0))
        context = np.where(contexts[k][at] == tail, first[k] + at, context).astype(np.int32) if len(contexts[k]) else context
    return LanguageModel(languages, symbol, context, bits)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Train on a bounded sample: about `TRAINING_TEXTS` texts of each language, of up to
    `TRAINING_CHARS` characters each. Texts without a language take no part."""
    usable = docs.where(F.length(text) <= TRAINING_CHARS)
    chosen = sample_keys(usable, key, language, TRAINING_TEXTS)
    rows = usable.join(F.broadcast(chosen), F.col(key) == F.col("key")).select("label", F.col(text).alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["label"], []).append(row["text"])
    return train(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace the text by `lang_pred` and `score`, the probability of that language.

    Whole texts are coded. A text that is null, empty or without letters is `und` with score 0.
    Repeated rows get equal results, and other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str | None]) -> dict[str, list]:
        found = list(map(shared.value.predict, texts))
        return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return map_texts(docs.drop("lang_pred", "score"), text, predict, {"lang_pred": pa.string(), "score": pa.float64()})
