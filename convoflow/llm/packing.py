"""Packing of tokenised documents into training sequences of one fixed length.

Pieces of equal length are interchangeable, so the plan is made on the number of pieces per
length (at most ``capacity`` numbers), whatever the size of the corpus. The longest pieces come
first. The gap beside one is looked up among single lengths, then sums of two and of three,
that are still available; a combination that fills it exactly is used as often as its pieces
last. Where none does, the longest piece that fits goes in (best fit) and the rest of the gap
is looked up again.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoflow.llm.storage import staged
from convoflow.operators.sequence import ordered_sequence

CAPACITY = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
# Pieces numbered within one bucket; more pieces make more buckets, not larger ones.
BUCKET_PIECES = 200_000
# Parts of texts whose ids a Python worker remembers at most, and how many it keeps when that is reached.
KNOWN_PARTS, KEPT_PARTS = 400_000, 200_000

# The tokenizer's own split into words, for text of Latin letters, where \w needs no tables.
_WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\s\w]|_)+")
_NOT_LATIN = re.compile("[^\t\n\r -~¡-įĲ-ɏ]")

# Byte-level vocabularies write each byte as one visible character; bytes without one come from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = dict.fromkeys(range(256)) | {b: b for b in _VISIBLE} | {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}


class WordTokenizer(dict):
    """Token ids of texts, from the ids of their parts between white space.

    The tokenizer drops white space and encodes each word by itself, so the ids of a part are
    looked up once and remembered here. Text with other than Latin letters goes through the
    tokenizer as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(word)])

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self._word(part) if part.isalpha() else b"".join(map(self._word, _WORD.findall(part)))
        return ids

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if _NOT_LATIN.search(text):
            return self.encoded(text)
        if len(self) > KNOWN_PARTS:  # the common parts were met first
            kept = list(islice(self.items(), KEPT_PARTS))
            self.clear()
            self.update(kept)
        return b"".join(map(self.__getitem__, text.lower().split()))


_LOADED: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document is its whole text's ids followed by ``end_id``; null text counts as empty, so
    every row yields at least one piece. Only documents longer than ``capacity`` are cut.
    """
    end, most = np.array([end_id], dtype="<u4").tobytes(), capacity * 4

    def cut(batches):
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokenizer.ids(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), most)):
                    part = ids[at : at + most]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                kinds = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _filling(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths whose sum is exactly ``gap``; empty if there are none."""
    if left[gap]:
        return [gap]
    has = left[: gap + 1] > 0
    both = np.flatnonzero(has & has[::-1])
    for a in both[::-1]:
        if a > 0 and (2 * a != gap or left[a] > 1):
            return [int(a), int(gap - a)]
    for a in np.flatnonzero(has)[::-1]:
        rest = int(gap - a)
        both = np.flatnonzero(has[: rest + 1] & has[: rest + 1][::-1])
        for b in both[::-1]:
            three = [int(a), int(b), rest - int(b)]
            if min(three) > 0 and all(left[x] >= n for x, n in Counter(three).items()):
                return three
    return []


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each; every piece is used once."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    out = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            taken, gap = [longest], capacity - longest
            while gap:
                more = _filling(left, gap)
                if not more:
                    fits = np.flatnonzero(left[: gap + 1])
                    more = [int(fits[-1])] if len(fits) else []
                if not more:
                    break
                for x in more:
                    left[x] -= 1
                taken += more
                gap -= sum(more)
            again = min(int(left[x]) // n for x, n in Counter(taken).items())
            for x in taken:
                left[x] -= again
            out.append((taken, again + 1))
    return out


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces in a sequence follow each other without gaps from offset 0. An empty table stays
    empty; repeated rows are packed as often as they occur. The plan has a few entries per
    length and is the only thing that the driver handles. ``cut`` must give the same rows
    whenever it is read, so it should be a written table.
    """
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, sequences = [], 0
    for taken, n in plan(counts, capacity):
        offset = 0
        for length in taken:
            slots.append((length, offset, sequences, n))
            offset += length
        sequences += n
    table = np.array(sorted(slots, key=lambda s: s[0]) or np.zeros((0, 4)), dtype=np.int64).reshape(-1, 4)
    before = np.cumsum(table[:, 3]) - table[:, 3]
    opens = np.append(True, table[1:, 0] != table[:-1, 0])[: len(table)]
    first = before - np.maximum.accumulate(np.where(opens, before, 0))
    shared = cut.sparkSession.sparkContext.broadcast((table, (table[:, 0] << 44) + first, first))

    def placed(batches):
        table, keys, first = shared.value
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_rank"))
            slot = np.searchsorted(keys, (length << 44) + rank - 1, side="right") - 1
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            del columns["_bucket"], columns["_rank"]
            columns |= {"sequence_id": pa.array(table[slot, 2] + rank - 1 - first[slot]), "offset": pa.array(table[slot, 1])}
            yield pa.RecordBatch.from_pydict(columns)

    buckets = max(16, sum(counts.values()) // BUCKET_PIECES)
    ranked = ordered_sequence(
        cut.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))),
        ["length"], ["_bucket"], ["doc_id", "piece", "ids_crc32"], "_rank",
    ).select("_bucket", "_rank", *cut.columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema.fields)
    return ranked.mapInArrow(placed, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack ``documents`` (doc_id, text)."""
    return pack(staged(pieces(documents, tokenizer_path, capacity), "token-pieces"), capacity)
