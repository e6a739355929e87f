"""Byte-level BPE encoding and decoding of whole texts with a public tokenizer file.

Texts are cut into pieces (a word with its leading space, a number, a run of punctuation). A new
piece is held as one contiguous array of parts and one of the ranks of neighbouring parts: the
lowest rank is found by a scan, its boundary is deleted, and the ranks beside it are looked up
again; ties go to the leftmost pair. Its ids are then kept in a table of fixed size.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.llm.columns import append_columns, documents
from affectlab.llm.words import hash_ranges

# The split pattern of the tokenizer's byte-level pre-tokenizer; \p{White_Space} stands for \s.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Classes of the bytes of texts whose characters beyond ASCII are Latin or Cyrillic letters.
LETTER, DIGIT, OTHER, BLANK, SPACE, GAP = range(6)
CLASSES = np.full(256, OTHER, np.uint8)
CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = LETTER
CLASSES[48:58], CLASSES[9:14], CLASSES[32] = DIGIT, BLANK, SPACE
# First bytes of characters that need the pattern itself: all but U+00C0 to U+027F and U+0400 to U+047F.
UNUSUAL = np.isin(np.arange(256), [0xC2, *range(0xCA, 0xD0), *range(0xD2, 256)])
TABLE_BITS, TABLE_IDS = 19, 8
LONGEST = 48
NO_PAIR = np.int64(1 << 62)


def _byte_letters() -> dict[str, int]:
    """The printable character that the vocabulary writes for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of many ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Tokenizer:
    """A byte-level BPE vocabulary, and the ids of the pieces met so far in a table of fixed size."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        byte_ids = {b[0]: i for i, b in token_bytes.items() if len(b) == 1}
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int64)
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left] << 20 | vocab[right]] = rank << 20 | vocab[left + right]
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.pair_ranks = np.array([self.merges[p] for p in self.pairs.tolist()], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.token_sizes = np.array([len(token_bytes.get(i, b"")) for i in range(max(token_bytes) + 1)])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_data = np.frombuffer(b"".join(token_bytes[i] for i in sorted(token_bytes)), np.uint8)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(PIECES)
        self.known = np.zeros(1 << TABLE_BITS, np.uint64)
        self.known_sizes = np.zeros(1 << TABLE_BITS, np.int64)
        self.known_ids = np.zeros((1 << TABLE_BITS, TABLE_IDS), np.int32)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of whole texts, packed as little-endian unsigned 32-bit integers."""
        data = b"\n".join(texts) + b"\n" * 9
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        starts = self._split(data, texts, begins)
        gaps = np.searchsorted(starts, begins[1:] - 1)
        ends = np.append(starts[1:], begins[-1])
        keep = np.ones(len(starts), bool)
        keep[gaps] = False
        starts, ends = starts[keep], ends[keep]
        keys = hash_ranges(data, starts, ends)
        slot = (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        sizes, at = self.known_sizes[slot], slot * TABLE_IDS
        new = np.flatnonzero((self.known[slot] != keys) | (sizes == 0))
        met, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
        new_sizes, new_ids = self._merge_all(data, starts[new[first]], ends[new[first]])
        new_starts = np.cumsum(new_sizes) - new_sizes
        pool = np.concatenate((self.known_ids.reshape(-1), new_ids))
        sizes[new], at[new] = new_sizes[which], self.known_ids.size + new_starts[which]
        ids = pool[_ranges(at, sizes)].astype("<u4")
        fits = np.flatnonzero(new_sizes <= TABLE_IDS)
        _, one = np.unique(met[fits] >> np.uint64(64 - TABLE_BITS), return_index=True)
        fits = fits[one]
        place = (met[fits] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        self.known[place], self.known_sizes[place] = met[fits], new_sizes[fits]
        row = np.repeat(place, new_sizes[fits])
        self.known_ids[row, _ranges(np.zeros(len(fits), np.int64), new_sizes[fits])] = new_ids[
            _ranges(new_starts[fits], new_sizes[fits])
        ]
        cut = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, begins)] * 4
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip(cut, cut[1:])]

    def _split(self, data: bytes, texts: list[bytes], begins: np.ndarray) -> np.ndarray:
        """Start of every piece, and of the gap after every text.

        A space belongs to the piece after it; of other white space before a piece the last
        character stands alone; an apostrophe takes a short ending (as in it's) with it.
        """
        raw = np.frombuffer(data, np.uint8)
        kind = CLASSES[raw]
        kind[begins[1:] - 1] = GAP
        before, after = np.concatenate(([GAP], kind[:-1])).astype(np.uint8), np.append(kind[1:], GAP).astype(np.uint8)
        blank, blank_before = (kind == SPACE) | (kind == BLANK), (before == SPACE) | (before == BLANK)
        start = np.where(blank, ~blank_before | (after < BLANK), (kind != before) & (before != SPACE))
        start |= kind == GAP
        quote = np.flatnonzero((raw[:-3] == 39) & start[:-3] & (after[:-3] == LETTER))
        one, two = raw[quote + 1], raw[quote + 2]
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
        long = ((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)
        start[quote[short | long] + 1] = False
        end = np.concatenate((quote[short] + 2, quote[long] + 3))
        start[end[kind[end] == LETTER]] = True
        odd = np.flatnonzero(UNUSUAL[raw] | (raw == 0xC3) & np.isin(np.append(raw[1:], 0), (0x97, 0xB7)))
        odd = set(np.unique(np.searchsorted(begins, odd, "right") - 1).tolist())
        if self.split_special:
            odd |= {i for i, t in enumerate(texts) if any(s.encode() in t for s in self.special)}
        for i in odd:
            sizes = [len(p.encode()) for p in self._pieces(texts[i].decode("utf-8", "replace"))]
            start[begins[i] : begins[i + 1] - 1] = False
            start[begins[i] + np.cumsum([0] + sizes[:-1])] = True
        return np.flatnonzero(start[: begins[-1]])

    def _pieces(self, text: str) -> list[str]:
        if not self.split_special:
            return self.pieces.findall(text)
        parts = self.split_special.split(text)
        return [p for part in parts for p in ([part] if part in self.special else self.pieces.findall(part))]

    def _merge_all(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all ids in the order of the pieces."""
        sizes = ends - starts
        found = [None] * len(starts)
        for low, high in ((0, 6), (6, 10), (10, 16), (16, LONGEST)):
            own = np.flatnonzero((sizes > low) & (sizes <= high))
            for part in np.array_split(own, len(own) // 20_000 + 1):
                for rows, parts in self._merge_short(data, starts[part], sizes[part]):
                    for i, ids in zip(part[rows].tolist(), parts):
                        found[i] = ids
        for i in np.flatnonzero(sizes > LONGEST).tolist():
            piece = data[starts[i] : ends[i]]
            own = self.special.get(piece.decode("utf-8", "replace"))
            found[i] = np.array([own] if own is not None else self._merge_long(piece), np.int64)
        for i in self._special_among(data, starts, ends):
            found[i] = np.array([self.special[data[starts[i] : ends[i]].decode()]], np.int64)
        counts = np.array([len(f) for f in found], np.int64)
        return counts, np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)

    def _special_among(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[int]:
        sizes = ends - starts
        return [
            i
            for text in self.special
            for i in np.flatnonzero(sizes == len(text.encode())).tolist()
            if data[starts[i] : ends[i]] == text.encode()
        ]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged id of neighbouring parts, packed so that the lowest rank is the minimum."""
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NO_PAIR)

    def _merge_short(self, data: bytes, starts: np.ndarray, sizes: np.ndarray):
        """Merge many short pieces side by side; yields finished rows and their ids.

        Each row holds a piece's parts in one array and the ranks of neighbours in another. In every
        turn each row finds its lowest rank, deletes that boundary and looks up the ranks beside it.
        """
        if not len(starts):
            return
        width = int(sizes.max())
        raw = np.frombuffer(data + b"\0" * width, np.uint8)
        column = np.arange(width)
        parts = np.where(column < sizes[:, None], self.byte_ids[raw[starts[:, None] + column]], (1 << 20) - 1)
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        rows, sizes = np.arange(len(starts)), sizes.copy()
        while len(rows):
            if parts.shape[1] == 1:
                yield rows, parts
                return
            best = ranks.argmin(axis=1)
            value = ranks[np.arange(len(rows)), best]
            done = value == NO_PAIR
            if done.any():
                ended = np.flatnonzero(done)
                yield rows[ended], [parts[i, :n] for i, n in zip(ended.tolist(), sizes[ended].tolist())]
                parts, ranks, rows, sizes = parts[~done], ranks[~done], rows[~done], sizes[~done]
                best, value = best[~done], value[~done]
            n, row = parts.shape[1], np.arange(len(rows))
            parts[row, best] = value & 0xFFFFF
            parts = parts[np.arange(n) != best[:, None] + 1].reshape(len(rows), n - 1)
            ranks = ranks[np.arange(n - 1) != best[:, None]].reshape(len(rows), n - 2)
            sizes = sizes - 1
            right, left = np.flatnonzero(best < n - 2), np.flatnonzero(best > 0)
            ranks[right, best[right]] = self._rank(parts[right, best[right]], parts[right, best[right] + 1])
            ranks[left, best[left] - 1] = self._rank(parts[left, best[left] - 1], parts[left, best[left]])

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece with a heap of ranks, so that its cost grows with n log n."""
        parts = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank_of = self.merges.get
        heap = [(r, i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank_of(a << 20 | b)) is not None]
        heapify(heap)
        while heap:
            value, i = heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= len(parts) or rank_of(parts[i] << 20 | parts[j]) != value:
                continue
            parts[i], parts[j], after[i] = value & 0xFFFFF, -1, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(parts) and (r := rank_of(parts[a] << 20 | parts[after[a]])) is not None:
                    heappush(heap, (r, a))
        return [p for p in parts if p >= 0]

    def decode(self, packed: list[bytes]) -> list[str]:
        """Texts of packed ids; bytes that are not UTF-8 become replacement characters."""
        ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
        sizes = self.token_sizes[ids]
        data = self.token_data[_ranges(self.token_starts[ids], sizes)].tobytes()
        cut = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([0] + [len(p) // 4 for p in packed])]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cut, cut[1:])]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a JSON file, loaded once per Python process."""
    with open(path, encoding="utf-8") as f:
        return Tokenizer(f.read())


def _shipped(spark: SparkSession, path: str) -> str:
    """Send a driver-side file to every executor and return its name there."""
    spark.sparkContext.addFile(path)
    return path.replace("\\", "/").rsplit("/", 1)[-1]


def encode(df: DataFrame, tokenizer_path: str, column: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``column`` as binary, four little-endian bytes each.

    Null and empty texts get an empty value. An existing column named ``ids`` is replaced.
    """
    name = _shipped(df.sparkSession, tokenizer_path)

    def compute(texts: list[bytes], rows: pa.RecordBatch) -> list[pa.Array]:
        tokenizer = load_tokenizer(SparkFiles.get(name))
        return [pa.array(tokenizer.encode(texts), pa.binary())]

    return append_columns(df, column, f"`{ids}` binary", compute)


def decode(df: DataFrame, tokenizer_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text of packed token ids (null: the empty text). ``decoded`` replaces a column of that name."""
    name = _shipped(df.sparkSession, tokenizer_path)

    def compute(packed: list[bytes], rows: pa.RecordBatch) -> list[pa.Array]:
        tokenizer = load_tokenizer(SparkFiles.get(name))
        return [pa.array(tokenizer.decode(packed), pa.string())]

    return append_columns(df, ids, f"`{decoded}` string", compute)


def encode_and_decode(df: DataFrame, tokenizer_path: str, column: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Both of the above in one pass, so that only one Python process per task loads the tokenizer."""
    name = _shipped(df.sparkSession, tokenizer_path)

    def compute(texts: list[bytes], rows: pa.RecordBatch) -> list[pa.Array]:
        tokenizer = load_tokenizer(SparkFiles.get(name))
        packed = tokenizer.encode(texts)
        return [pa.array(packed, pa.binary()), pa.array(tokenizer.decode(packed), pa.string())]

    return append_columns(df, column, f"`{ids}` binary, `{decoded}` string", compute)


def tokenize_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded text.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or default_tokenizer()
    both = decode(encode(documents(spark, root).select("doc_id", "text"), path).drop("text"), path)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
