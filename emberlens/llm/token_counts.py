"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; a Viterbi
pass over their ends carries the best score and the number of pieces on the
way to it.  Counts equal those of the ``Unigram`` model of the ``tokenizers``
library over words split at white space with the space mark before each: of
equal scores the path whose last piece starts first wins, a character without
a piece costs ten more than the worst piece, and runs of such characters are
one unknown piece.
"""

from __future__ import annotations

import functools
import math
import re
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from emberlens.llm.common import share_package

MARK = "▁"
# Unicode white space, as the tokenizer's splitter has it.
SPLIT = re.compile("[\t-\r \x85\xa0  -     　]+")
OTHER_SEPARATORS = re.compile("[\x1c-\x1f]")
UNKNOWN_PENALTY = 10.0
# Words whose counts a task remembers, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 500_000, 64


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and log probabilities from a SentencePiece file.

    Files made by merging hold ranks, not probabilities; by Zipf's law a
    piece of rank r gets a probability in proportion to 1 / (r + 2.7).  The unknown,
    control and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    total = sum(1 / (r + 2.7) for r in range(1, len(plain) + 1))
    return [(model.id_to_piece(i), -math.log((r + 2.7) * total)) for r, i in enumerate(plain, 1)]


class PieceCounter:
    """Counts the pieces of words for one vocabulary."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.longest = max(len(piece) for piece, _ in vocabulary)
        self.known: dict[str, tuple[int, int, float]] = {}

    def word(self, word: str) -> tuple[int, int, float]:
        """Pieces, unknown pieces and score of one word; a space mark in it starts a new word."""
        if MARK in word:
            parts = [self._part(p) for p in re.findall(f"{MARK}?[^{MARK}]+|{MARK}", word)]
            return sum(p[0] for p in parts), sum(p[1] for p in parts), sum(p[2] for p in parts)
        return self._part(word)

    def _part(self, word: str) -> tuple[int, int, float]:
        text = word if word.startswith(MARK) else MARK + word
        found = self.matches.iter(text)
        end, match = next(found, (len(text), None))
        # By end of path: score, pieces, unknown ones, whether the last is unknown.  Only as many
        # ends as the longest piece reaches back are kept.
        size = self.longest + 1
        best: list = [None] * size
        best[0] = (0.0, 0, 0, False)
        for at in range(len(text)):
            way, single = None, False
            # Matches with one end come longest first, so on equal scores the first start stays.
            while end == at:
                length, score = match
                single = single or length == 1
                before = best[(at + 1 - length) % size]
                if way is None or before[0] + score > way[0]:
                    way = (before[0] + score, before[1] + 1, before[2], False)
                end, match = next(found, (len(text), None))
            if not single:
                before = best[at % size]
                if way is None or before[0] + self.unknown > way[0]:
                    new = 0 if before[3] else 1
                    way = (before[0] + self.unknown, before[1] + new, before[2] + new, True)
            best[(at + 1) % size] = way
        score, pieces, unknown, _ = best[len(text) % size]
        return pieces, unknown, score

    def text(self, text: str | None) -> tuple[int, int, int, float]:
        """Words, pieces, unknown pieces and score of a whole text."""
        text = text or ""
        words = [w for w in SPLIT.split(text) if w] if OTHER_SEPARATORS.search(text) else text.split()
        known, pieces, unknown, score = self.known, 0, 0, 0.0
        for word in words:
            counts = known.get(word)
            if counts is None:
                counts = self.word(word)
                if len(word) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = counts
            pieces += counts[0]
            unknown += counts[1]
            score += counts[2]
        return len(words), pieces, unknown, score


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_tokens, n_unknown, score``.

    ``vocabulary`` is a SentencePiece file that every executor can open.  Null
    and empty texts have no tokens and score 0.  Rows are independent, so null
    or repeated ids and repeated rows give a row each.
    """
    share_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(vocabulary)
        for batch in batches:
            rows = [counter.text(t) for t in batch["text"]]
            out = pd.DataFrame(rows, columns=["n_words", "n_tokens", "n_unknown", "score"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        count, f"doc_id {kind}, n_words long, n_tokens long, n_unknown long, score double")
