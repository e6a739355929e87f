"""Token counts under a unigram vocabulary, without tokenizing each text.

The distinct words of a batch are walked as a trie, depth first: the best score and the token count up
to a character are computed once for all words that begin alike, and the counts at the word ends are
kept. A text's count is the sum over its words.
"""

from __future__ import annotations

import base64
import math
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from affectlab.llm.columns import append_columns, documents
from affectlab.llm.words import split_words

TABLE_BITS = 20


def rank_scores(lines: list[bytes]) -> dict[bytes, float]:
    """Pieces of a rank file with Zipf scores: the log of one over the rank, normalized."""
    ranks = [(base64.b64decode(piece), int(rank)) for piece, rank in (line.split() for line in lines if line.strip())]
    total = math.log(sum(1 / (rank + 1) for _, rank in ranks))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks}


class UnigramCounter:
    """Counts tokens of words, each taken with a space before it; single bytes must be in the vocabulary."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores, self.longest = scores, max(map(len, scores))
        self.known = np.zeros(1 << TABLE_BITS, np.uint64)
        self.known_counts = np.zeros(1 << TABLE_BITS, np.int32)

    def walk(self, words: list[bytes]) -> list[int]:
        """Token counts of distinct words in ascending order.

        The path to the current node is a stack of (score, tokens); a word goes back only to the
        end of what it shares with the one before. Equal scores go to the fewer tokens.
        """
        path, before, out = [(0.0, 0)], b"", []
        look, longest = self.scores.get, self.longest
        for word in words:
            keep = len(os.path.commonprefix((before, word)))
            del path[keep + 1 :]
            for end in range(keep + 1, len(word) + 1):
                best = (-math.inf, 0)
                for start in range(max(0, end - longest), end):
                    value = look(word[start:end])
                    if value is not None:
                        score, tokens = path[start]
                        best = max(best, (score + value, tokens - 1))
                path.append(best)
            out.append(-path[-1][1])
            before = word
        return out

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Tokens of each text; words met before are looked up in a table of fixed size."""
        words = split_words(texts, lower=False)
        slot = (words.hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        counts = self.known_counts[slot].copy()
        new = np.flatnonzero(self.known[slot] != words.hashes)
        keys, first, which = np.unique(words.hashes[new], return_index=True, return_inverse=True)
        spelled = [b" " + words.data[a:b] for a, b in zip(words.starts[new[first]], words.ends[new[first]])]
        order = sorted(range(len(spelled)), key=spelled.__getitem__)
        found = np.zeros(len(keys), np.int32)
        found[order] = self.walk([spelled[i] for i in order])
        counts[new] = found[which]
        place = (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        _, one = np.unique(place, return_index=True)
        self.known[place[one]], self.known_counts[place[one]] = keys[one], found[one]
        total = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        return total[words.first[1:]] - total[words.first[:-1]]


@lru_cache(maxsize=2)
def load_counter(path: str) -> UnigramCounter:
    """The counter of a rank file, loaded once per Python process."""
    with open(path, "rb") as f:
        return UnigramCounter(rank_scores(f.readlines()))


def add_token_counts(df: DataFrame, ranks_path: str, column: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add the number of unigram tokens of ``column`` (null and empty: 0); it replaces a column of that name."""
    df.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def compute(texts: list[bytes], rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(load_counter(SparkFiles.get(name)).count(texts), pa.int64())]

    return append_columns(df, column, f"`{count}` long", compute)


def count_documents(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Unigram token count of every document; the rank file defaults to the one in TOKENIZER_DIR."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return add_token_counts(documents(spark, root).select("doc_id", "text"), path).select("doc_id", "n_tokens")
