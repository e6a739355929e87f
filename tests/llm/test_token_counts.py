"""Token counts against a plain best-segmentation search for each word."""

import math
import os
import random

import pytest

from affectlab.llm.token_counts import UnigramCounter, count_documents, load_counter


def _best(word, scores):
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            if word[start:end] in scores:
                best[end] = max(best[end], (best[start][0] + scores[word[start:end]], best[start][1] - 1))
    return -best[-1][1]


def _expected(text, scores):
    return sum(_best(b" " + w, scores) for w in (text or "").encode().split())


def test_made_up_vocabulary():
    rng = random.Random(6)
    scores = {bytes([b]): -9.0 for b in range(256)}
    scores |= {bytes(rng.choices(b" abc", k=rng.randint(2, 5))): -rng.uniform(2, 12) for _ in range(60)}
    texts = ["".join(rng.choices("abc  \n", k=rng.randint(0, 200))) for _ in range(200)]
    counter = UnigramCounter(scores)
    for _ in range(2):
        assert counter.count([t.encode() for t in texts]).tolist() == [_expected(t, scores) for t in texts]


@pytest.mark.parametrize("rows", [[(1, "The quick brown fox, über-alles 漢字 123!"), (2, None), (3, ""), (3, "x" * 3000), (None, "a a")], []])
def test_documents(spark, documents_of, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scores = load_counter(path).scores
    got = sorted(map(tuple, count_documents(spark, documents_of(rows), path).collect()), key=str)
    assert got == sorted(((i, _expected(t, scores)) for i, t in rows), key=str)
