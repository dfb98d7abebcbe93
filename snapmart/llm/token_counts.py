"""Counting unigram tokens without building them.

A unigram tokenizer cuts a word into vocabulary pieces so that their scores
add up to the most. To count the tokens, only the best score and its number
of pieces are carried from character to character. An Aho-Corasick automaton
lists the pieces that end at each character, longest first. Of equally good
cuts the one with the longer last piece wins, as in the tokenizer, where the
earlier start comes first. A character without a piece of its own may also be
spelled in bytes, one token each.

Blanks start a new word and no word depends on another, so each task counts
a word once and remembers the number. Null and empty texts have no tokens.
Repeated rows are counted alike, and extra columns are ignored.
"""

from __future__ import annotations

import os
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECES_FILE = "piece_bpe_32k.model"
BLANK_MARK = "▁"
UNKNOWN_PENALTY = 10.0
WORD_CACHE = 500_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The pieces of a vocabulary file with their scores, by id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class WordCounts(dict):
    """Number of tokens of each word; forgets all words when full."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        n = self[word] = self.count(BLANK_MARK + word)
        return n

    def count(self, marked: str) -> int:
        """The number of pieces in the best cut of a marked word."""
        score, pieces = [0.0] * (len(marked) + 1), [0] * (len(marked) + 1)
        ending: list[list[tuple[int, float]]] = [[] for _ in marked]
        for last, found in self.pieces.iter(marked):
            ending[last].append(found)
        for last, found in enumerate(ending):
            best, n = None, 0
            for length, own in found:
                total = own + score[last + 1 - length]
                if best is None or total > best:
                    best, n = total, pieces[last + 1 - length] + 1
            if not found or found[-1][0] > 1:
                total = self.unknown + score[last]
                if best is None or total > best:
                    best, n = total, pieces[last] + len(marked[last].encode())
            score[last + 1], pieces[last + 1] = best, n
        return pieces[-1]

    def of_text(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(" ", BLANK_MARK).split(BLANK_MARK)
        # A text that starts with a blank has its first mark already.
        return sum(map(self.__getitem__, words if words[0] else words[1:]))


@lru_cache(maxsize=1)
def word_counts(path: str) -> WordCounts:
    return WordCounts(read_pieces(path))


def n_tokens(text: str | Column, tokenizer_dir: str | None = None) -> Column:
    """The number of tokens of a text column.

    ``tokenizer_dir`` holds the vocabulary file on every machine; by default
    the environment variable TOKENIZER_DIR names it.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE)

    def counted(texts: pa.Array) -> pa.Array:
        counts = word_counts(path)
        return pa.array((counts.of_text(t.as_py()) for t in texts), pa.int64())

    return F.arrow_udf(counted, "long")(text)


def token_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return docs.select("doc_id", n_tokens("text", tokenizer_dir).alias("n_tokens"))
