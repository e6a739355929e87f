"""BPE ids and texts equal those of the tokenizers library; digests describe them."""

import hashlib
import random

import numpy as np
from tokenizers import Tokenizer as Library

from affectlab.llm.bpe import decode, encode, load_tokenizer, tokenize_documents

ODD = [
    "", " ", "a<|endoftext|>b <|endoftext|>", " \x1c a\x1fb  \x85 c d　x​y", "don't we'll\n\n  x  \t\ty   ",
    "x" * 5000, "²½Ⅷ 日本語テキスト😀😁é ｅ́", "\x00\x01 \xa0 \xa0 a", "١٢٣ a1b2 'sx 'S _a_ __", "the the the " * 3000,
]


def _reference(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)


def test_same_ids_and_text_as_the_library(tokenizer_path):
    library, own = Library.from_file(tokenizer_path), load_tokenizer(tokenizer_path)
    rng = random.Random(5)
    letters = "aeth rsn'\n\t .,!09éßñ漢😀²_ΩЖ "
    made_up = ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(2000)]
    texts = ODD + made_up
    for _ in range(2):  # the second time with remembered pieces
        for text, packed in zip(texts, own.encode([t.encode() for t in texts])):
            ids, decoded = _reference(library, text)
            assert packed == ids, text[:80]
            assert own.decode([ids]) == [decoded], text[:80]


def test_documents(spark, documents_of, tokenizer_path):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(50, None), (0, ODD[0]), (None, "no id")]
    got = tokenize_documents(spark, documents_of(rows), tokenizer_path).collect()
    library = Library.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids, decoded = _reference(library, text or "")
        expected.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_clashing_columns_and_empty_table(spark, tokenizer_path):
    df = spark.createDataFrame([("a b", 1, "x")], "text string, IDS int, decoded string")
    out = decode(encode(df, tokenizer_path), tokenizer_path)
    assert out.columns == ["text", "ids", "decoded"] and out.first().decoded == "a b"
    assert decode(encode(df.limit(0), tokenizer_path), tokenizer_path).count() == 0
