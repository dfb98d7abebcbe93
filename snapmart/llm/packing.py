"""Packing tokenised texts into sequences of a fixed length.

Texts are tokenised, ended with a separator and cut only where they are
longer than a sequence. Which pieces share a sequence depends on lengths
alone, so the packing is planned on the histogram of lengths, which has at
most as many entries as a sequence has tokens, however large the corpus.

The plan solves the configuration program: choose how often to use each way
of filling a sequence so that all lengths are covered with the fewest
sequences. Multiplicative weights solve it. Every length has a price that
falls as it gets covered, and a knapsack over lengths finds the filling of
highest price next. The fractional solution is rounded down, and the few
pieces that this leaves go into the best-fitting gaps, longest first.

Each piece then finds its place by arithmetic: it has a number among the
pieces of its length, and the plan says which sequences take which numbers.
No step gathers pieces on the driver or gives one task all of a length.

A null or empty text is its separator alone. Repeated rows and rows without
an id are packed like any other, and extra columns are ignored.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from zlib import crc32

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import map_rows, settled

SEQUENCE_TOKENS = 1024
SEPARATOR = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_CACHE = 300_000

# How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single blank between other characters always starts a new token.
LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")
OTHER_BLANKS = re.compile(r"\s\s|\A\s|\s\Z")

SOLVER_ROUNDS = 500
PRICE_FALL = 0.1
LENGTH_PREMIUM = 1.1


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit numbers; forgets all words when full."""

    def __init__(self, tokenizer_dir: str):
        with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # Added tokens have an id of their own wherever a text spells them. None holds a blank, so words keep them whole.
        with open(os.path.join(tokenizer_dir, TOKENIZER_FILE), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.holds_added = re.compile("|".join(map(re.escape, added))).search
        self.encode, self.encode_added = encoding.encode_ordinary, partial(encoding.encode, allowed_special="all")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        encode = self.encode_added if self.holds_added(word) else self.encode
        ids = self[word] = np.array(encode(word), "<u4").tobytes()
        return ids

    def of_text(self, text: str) -> bytes:
        first, *rest = LONE_BLANK.split(text) if OTHER_BLANKS.search(text) else text.split(" ")
        return b"".join(chain((self[first],), map(self.__getitem__, [" " + word for word in rest])))


@lru_cache(maxsize=1)
def word_tokens(tokenizer_dir: str) -> WordTokens:
    return WordTokens(tokenizer_dir)


def pieces(docs: DataFrame, tokenizer_dir: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32 and the ``part`` of the job that made it."""
    separator = np.array([SEPARATOR], "<u4").tobytes()

    def start():
        tokens = word_tokens(tokenizer_dir)
        part = TaskContext.get().partitionId()

        def each(doc_id: int, text: str | None):
            ids = (tokens.of_text(text) if text else b"") + separator
            n = len(ids) // 4
            begin, end = 0, (n - 1) % sequence_tokens + 1
            number = 0
            while begin < n:
                yield doc_id, number, begin, end - begin, crc32(ids[4 * begin : 4 * end]), part
                begin, end, number = end, end + sequence_tokens, number + 1

        return each

    columns = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long", "part": "int"}
    return map_rows(docs.select("doc_id", "text"), columns, start)


@dataclass(frozen=True)
class Filling:
    """A way to fill a sequence: how many pieces of each length, and how many sequences do so."""

    pieces: tuple[tuple[int, int], ...]
    sequences: int


def best_filling(prices: np.ndarray, room: int) -> np.ndarray:
    """How often to take each length so that the prices add up to the most (a knapsack with repeats)."""
    best, taken = np.zeros(room + 1), np.zeros(room + 1, int)
    for r in range(1, room + 1):
        worth = best[r - 1 :: -1][:r] + prices[1 : r + 1] if r > 1 else prices[1:2]
        length = int(worth.argmax()) + 1
        if worth[length - 1] > best[r - 1]:
            best[r], taken[r] = worth[length - 1], length
        else:
            best[r] = best[r - 1]
    counts = np.zeros(room + 1, int)
    while room:
        counts[taken[room]] += taken[room] > 0
        room -= max(1, taken[room])
    return counts


def fractional_fillings(demand: np.ndarray, room: int, rounds: int) -> dict[tuple[tuple[int, int], ...], float]:
    """Fillings and how often to use each, by multiplicative weights."""
    prices = np.where(demand > 0, (np.arange(room + 1) / room) ** LENGTH_PREMIUM, -1.0)
    usage: dict[tuple[tuple[int, int], ...], float] = defaultdict(float)
    for _ in range(rounds):
        counts = np.minimum(best_filling(prices, room), demand)
        used = np.flatnonzero(counts)
        times = (demand[used] / counts[used]).min()
        usage[tuple((int(x), int(counts[x])) for x in used)] += times
        prices[used] *= (1 - PRICE_FALL) ** (times * counts[used] / demand[used])
    return usage


def plan(lengths: dict[int, int], room: int = SEQUENCE_TOKENS, rounds: int = SOLVER_ROUNDS) -> list[Filling]:
    """Fillings that hold each length as often as it occurs, in about the fewest sequences."""
    left = np.zeros(room + 1, int)
    for length, n in lengths.items():
        left[length] = n
    out = []
    # Round down, full sequences first, never beyond what is left of a length.
    usage = fractional_fillings(left, room, rounds) if left.any() else {}
    for filling, times in sorted(usage.items(), key=lambda x: (-sum(a * n for a, n in x[0]), -x[1], x[0])):
        if sum(a * n for a, n in filling) == room:
            times = min(int(times), *(int(left[a]) // n for a, n in filling))
            if times:
                out.append(Filling(filling, times))
                for a, n in filling:
                    left[a] -= n * times
    return out + best_fit(left, room)


def best_fit(left: np.ndarray, room: int) -> list[Filling]:
    """Place each length, longest first, where it leaves the smallest gap; equal sequences stay together."""
    open_: dict[int, dict[tuple[tuple[int, int], ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            gap = next((g for g in range(length, room) if open_.get(g)), room)
            filling, same = next(iter(open_[gap].items())) if gap < room else ((), n)
            fits = gap // length
            each = min(fits, n)
            times = min(same, n // each)
            if gap < room:
                open_[gap][filling] -= times
                if not open_[gap][filling]:
                    del open_[gap][filling]
            open_[gap - each * length][(*filling, (length, each))] += times
            n -= times * each
    return [Filling(filling, n) for groups in open_.values() for filling, n in groups.items() if n]


def places(fillings: list[Filling]) -> list[tuple[int, int, int, int, int, int]]:
    """Which pieces go where: (length, first number, end, first sequence, pieces in each, offset)."""
    out, numbered, sequence = [], defaultdict(int), 0
    for filling in fillings:
        offset = 0
        for length, each in filling.pieces:
            first = numbered[length]
            numbered[length] += each * filling.sequences
            out.append((length, first, numbered[length], sequence, each, offset))
            offset += each * length
        sequence += filling.sequences
    return out


def packed(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    rounds: int = SOLVER_ROUNDS,
) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``tokenizer_dir`` holds the vocabulary files on every machine; by default
    the environment variable TOKENIZER_DIR names it.
    """
    spark = docs.sparkSession
    made = settled(pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], sequence_tokens))
    # Number the pieces of a length: those of earlier parts come first.
    per_part = made.groupBy("length", "part").agg(F.count("*").alias("n"))
    by_length = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    fillings = plan({length: n for length, n in by_length.items() if length < sequence_tokens}, sequence_tokens, rounds)
    whole = [Filling(((sequence_tokens, 1),), by_length[sequence_tokens])] if sequence_tokens in by_length else []
    place = spark.createDataFrame(
        places(whole + fillings), "length long, first long, end long, sequence long, each long, offset long"
    )
    earlier = per_part.selectExpr(
        "length", "part", "sum(n) over (partition by length order by part rows unbounded preceding) - n as earlier"
    )
    numbered = made.selectExpr(
        "*", "row_number() over (partition by length, part order by doc_id, piece, ids_crc32) - 1 as place_in_part"
    )
    return (
        numbered.join(earlier, ["length", "part"])
        .withColumn("number", F.col("earlier") + F.col("place_in_part"))
        .join(F.broadcast(place_lists(place)), "length")
        .withColumn("place", F.expr("filter(places, p -> number >= p.first and number < p.end)[0]"))
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            "place.sequence + (number - place.first) div place.each as sequence_id",
            "place.offset + (number - place.first) % place.each * length as offset",
        )
    )


def place_lists(place: DataFrame) -> DataFrame:
    """One row for each length; the plan bounds their size, whatever the corpus."""
    return place.groupBy("length").agg(F.collect_list(F.struct("first", "end", "sequence", "each", "offset")).alias("places"))
