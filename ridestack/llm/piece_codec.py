"""Encode texts into the ids of a SentencePiece vocabulary, and decode them again.

The segmentation is found by a streaming Viterbi search: it keeps only a window as long as the
longest piece, and writes ids out whenever all paths that are still open share a boundary. So the
memory for one text does not grow with the length of its words.

Vocabularies come in two kinds. Where pieces have log probabilities, the path with the highest sum
wins. Where they have ranks, texts are defined by merging pairs in order of rank. Merging keeps two
neighbouring pieces apart exactly if it does so in a text of these two alone, and each beginning of a
text has one path of such neighbours. The search follows that path, so its ids equal those of merging.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridestack.llm.texts import map_texts

SPACE = "▁"  # how vocabularies write a space
CACHED_WORDS = 1_000_000  # results kept for words up to BLOCK characters, since most words repeat
CACHED_PAIRS = 1_000_000
UNKNOWN_PENALTY = 10.0
BLOCK = 256  # characters a search takes up at a time


class KeptApart(dict[tuple[str, str], bool]):
    """Whether merging the text of two pieces ends with just these two, worked out when first asked for."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        parts = list("".join(pair))
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            top = max(joined)
            if top == -math.inf:
                break
            at = joined.index(top)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(self) >= CACHED_PAIRS:
            self.clear()
        self[pair] = parts == list(pair)
        return self[pair]


class PieceCodec:
    """Pieces with their scores. `scores` maps each piece, with plain spaces, to (id, score).

    Scores are log probabilities or, if `merged`, say which pair is merged first: that with the highest
    score, and the leftmost of equal ones. `byte_ids` holds the ids of the 256 byte pieces; characters
    outside the vocabulary are written as bytes, so every text can be restored exactly. `prefix` is put
    before every text that isn't empty, as vocabularies expect a word to start with a space.
    """

    def __init__(self, scores: dict[str, tuple[int, float]], byte_ids: list[int], prefix: str = " ", merged: bool = False):
        self.byte_ids, self.prefix = byte_ids, prefix
        self.longest = max(map(len, scores), default=1)
        self.unknown = min((score for _, score in scores.values()), default=0.0) - UNKNOWN_PENALTY
        self.ids = {piece: i for piece, (i, _) in scores.items()}
        # Every ending of a piece has an entry, so that a search backwards can stop at the first miss.
        self.endings: dict[str, float | None] = {piece[n:]: None for piece in scores for n in range(1, len(piece))}
        self.endings |= {piece: score or -1e-12 for piece, (_, score) in scores.items()}
        self.surface = {i: piece.encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        # No piece spans a place where a word ends and a space follows, or a line break that is no
        # part of the vocabulary: all paths share those boundaries.
        if any(" " in piece.lstrip(" ") for piece in scores):
            self.words = re.compile("(?s).+")
        elif any("\n" in piece for piece in scores):
            self.words = re.compile(" *[^ ]+| +")
        else:
            self.words = re.compile(r"\n+| *[^ \n]+| +")
        self.merged = merged
        self.cache: dict[str, tuple[int, ...]] = {}
        self.apart = KeptApart({piece: score for piece, (_, score) in scores.items()})

    @classmethod
    def from_file(cls, path: str) -> PieceCodec:
        """Read a vocabulary. Files made by pair merging hold whole numbers, the negative ranks."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
        merged = all(model.get_score(i).is_integer() for i in plain)
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte pieces, so not every text could be restored")
        return cls({model.id_to_piece(i).replace(SPACE, " "): (i, model.get_score(i)) for i in plain}, byte_ids, merged=merged)

    def _follow_merges(self, window: str, last: list[str], start: list[int]) -> None:
        """Extend the last pieces of all beginnings, and where they start, to the end of the window."""
        endings, apart = self.endings, self.apart
        for end in range(len(last), len(window) + 1):
            for at in range(end - 1, -1, -1):
                piece = window[at:end]
                known = endings.get(piece, 0)
                if known:
                    if not last[at] or apart[last[at], piece]:
                        break
                elif known == 0:
                    # A character outside the vocabulary never merges.
                    piece, at = window[end - 1], end - 1
                    break
            last.append(piece)
            start.append(at)

    def _search(self, window: str, best: list[float], start: list[int]) -> None:
        """Extend the best scores, and the starts of the last pieces, to the end of the window."""
        endings, unknown = self.endings, self.unknown
        for end in range(len(best), len(window) + 1):
            top, begin = best[end - 1] + unknown, end - 1
            for at in range(end - 1, -1, -1):
                score = endings.get(window[at:end], 0)
                if score:
                    score += best[at]
                    if score > top:
                        top, begin = score, at
                elif score == 0:
                    break
            best.append(top)
            start.append(begin)

    def _read_off(self, window: str, start: list[int], end: int) -> list[int]:
        """The ids on the best path to `end`."""
        ids: list[int] = []
        while end:
            piece = window[start[end] : end]
            found = self.ids.get(piece)
            ids += [self.byte_ids[b] for b in reversed(piece.encode())] if found is None else [found]
            end = start[end]
        return ids[::-1]

    def stream(self, blocks: Iterable[str]) -> Iterator[int]:
        """Ids of the best segmentation of the joined blocks, each written out once it is certain.

        A later piece can start at most `longest` characters back. When the best paths to all
        those places run through one boundary, nothing before it can change any more.
        """
        extend, first = (self._follow_merges, "") if self.merged else (self._search, 0.0)
        window, best, start = "", [first], [0]
        for block in blocks:
            open_ends = set(range(max(0, len(window) - self.longest + 1), len(window) + 1))
            while len(open_ends) > 1:
                last = max(open_ends)
                open_ends.remove(last)
                open_ends.add(start[last])
            if shared := open_ends.pop():
                yield from self._read_off(window, start, shared)
                window, best, start = window[shared:], best[shared:], [max(s - shared, 0) for s in start[shared:]]
            window += block
            extend(window, best, start)
        yield from self._read_off(window, start, len(window))

    def _word(self, word: str) -> Iterable[int]:
        """The ids of a text between two places that no piece can span."""
        if (known := self.cache.get(word)) is not None:
            return known
        if len(word) > BLOCK:
            return self.stream(word[i : i + BLOCK] for i in range(0, len(word), BLOCK))
        if len(self.cache) >= CACHED_WORDS:
            self.cache.clear()
        found = self.cache[word] = tuple(self.stream([word]))
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; none for an empty one."""
        words = (match[0] for match in self.words.finditer(self.prefix + text)) if text else ()
        return np.fromiter(chain.from_iterable(map(self._word, words)), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids were made from."""
        whole = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return whole.removeprefix(self.prefix)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add `ids`, the pieces of each text, and `restored`, whether decoding them gives the text.

    `vocabulary` is a file that the program starting the job can read; the executors get its
    content. A null text has null ids; an empty one has none. Other columns pass through, those
    named like a result are replaced, and repeated rows are encoded alike. Without `keep_text`, the
    ids take the place of the text, which then needn't travel back from the Python workers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCodec.from_file(vocabulary))

    def encode(texts: list[str | None]) -> dict[str, list]:
        codec = shared.value
        ids = [None if t is None else codec.encode(t) for t in texts]
        restored = [None if t is None else codec.decode(i.tolist()) == t for t, i in zip(texts, ids, strict=True)]
        return {"text_": texts, "ids": ids, "restored": restored}

    plain = docs.drop("ids", "restored")
    kept = {"text_": pa.string()} if keep_text else {}
    coded = map_texts(plain, text, encode, {**kept, "ids": pa.list_(pa.int32()), "restored": pa.bool_()})
    columns = plain.columns if keep_text else [c for c in plain.columns if c != text]
    return coded.withColumnRenamed("text_", text).select(*columns, "ids", "restored")
