"""Pack token sequences by histogram: shortest pack first, longest lengths first."""

from __future__ import annotations

import heapq
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cairn.llm.positions import with_positions
from cairn.llm.staging import staged

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 2
# A worker keeps the ids of so many words, and as many again from before; those not met since are forgotten.
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64
# In lower case a dotted capital I ends in a mark that is no letter.
CLOSING_MARK = re.compile(r"([.,])(?<=[^\W\d_\u0130][.,])(?=[ \n])")
# The vocabulary encodes runs of letters, single digits and runs of other characters one by one.
ASCII_PARTS = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")
CONTRACTION_OR_SPECIAL = re.compile(r"[A-Z']|<\|")
# The vocabulary writes bytes as characters: printable ones as themselves, the others from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = dict(zip(PRINTABLE, PRINTABLE)) | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}
# Width of a token id in bytes, and its array type.
ID_TYPES = {2: "H", 4: "I"}


class Encoder(dict):
    """Token ids of texts, as little-endian unsigned numbers of ``id_bytes``.

    The vocabulary never joins characters across a space or line break, nor a
    letter with punctuation that is not an apostrophe, and knows no upper case.
    So a text is encoded word by word, without case and closing marks, and each
    frequent word only once a task.
    """

    def __init__(self, path: str, id_bytes: int = 4):
        super().__init__()
        self.tokenizer, self.kind = Tokenizer.from_file(path), ID_TYPES[id_bytes]
        if self.tokenizer.get_vocab_size() > 256**id_bytes:
            raise ValueError(f"the vocabulary of {path} needs ids of more than {id_bytes} bytes")
        # Without its clean-up steps, which change nothing in a lower-case word of letters.
        self.merges = self.tokenizer.model
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.found(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def found(self, word: str) -> bytes:
        if word.isalpha() and word.islower():
            if word.isascii():
                return self.packed([token.id for token in self.merges.tokenize(word)])
            if is_normalized("NFC", word):
                return self.packed([token.id for token in self.merges.tokenize(word.encode().decode("latin-1").translate(BYTE_CHARACTERS))])
        elif word.isascii() and word.isprintable() and not CONTRACTION_OR_SPECIAL.search(word):
            parts = ASCII_PARTS.findall(word)
            if len(parts) > 1:
                return b"".join(map(self.__getitem__, parts))
        return self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def packed(self, ids: list[int]) -> bytes:
        numbers = array(self.kind, ids)
        if sys.byteorder == "big":
            numbers.byteswap()
        return numbers.tobytes()

    def encode(self, text: str) -> bytes:
        # Special tokens such as <|endoftext|> are matched before case is dropped.
        if "<|" not in text:
            lower = text.lower()
            # The lower case of a capital sigma depends on its place, and that of some marked letters is composed anew.
            if text.isascii() or "\u03a3" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower):
                text = lower
        return b"".join(map(self.__getitem__, CLOSING_MARK.sub(r" \1", text).replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def encoder(path: str, id_bytes: int = 4) -> Encoder:
    return Encoder(path, id_bytes)


def token_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    doc_id: str = "doc_id",
    text: str = "text",
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenise whole texts and cut those longer than a sequence.

    ``tokenizer`` is the path of a word-level BPE file, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Each text is
    followed by ``end_id``; a null text is empty.  Returns one row per piece of
    at most ``capacity`` ids: ``doc_id``, ``start``, ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned numbers of ``id_bytes``:
    2 do for vocabularies of up to 65,536 entries).
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    end, step = end_id.to_bytes(id_bytes, "little"), id_bytes * capacity

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (frame.iloc[at : at + 1000] for frame in frames for at in range(0, len(frame), 1000)):
            rows, last, ids = [], None, b""
            for key, content in zip(frame["doc_id"], frame["text"]):
                # A repeated document often follows itself.
                if content != last:
                    last, ids = content, encoder(path, id_bytes).encode(content) + end
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    rows.append((key, at // id_bytes, len(piece) // id_bytes, len(ids) // id_bytes, piece))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(cut, "doc_id long, start long, length int, doc_tokens long, ids binary")


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Fill packs from a count of pieces by length.

    Lengths are placed longest first, each into the packs with most room; new
    packs open only when none has room, and then take as many as fit.  Equal
    packs are handled as one pattern with a count, so the work depends on the
    number of lengths and not of pieces.  Returns (length, first rank, count,
    first pack, offset): pieces of that length and those ranks lie in
    consecutive packs from that one on, all at that offset.
    """
    room: list[tuple[int, int, int]] = []  # (-free, first pack, count)
    placed, packs = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if room and -room[0][0] >= length:
                free, first, count = heapq.heappop(room)
                used = min(count, left)
                if used < count:
                    heapq.heappush(room, (free, first + used, count - used))
            else:
                free, first, used = -capacity, packs, -(-left // (capacity // length))
                packs += used
            placed.append((length, rank, used, first, capacity + free))
            heapq.heappush(room, (free + length, first, used))
            rank, left = rank + used, left - used
    return placed


def assign_sequences(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Place pieces of 1 to ``capacity`` tokens into sequences with little padding.

    Keeps all columns and adds ``sequence_id`` (from 0, without gaps) and
    ``offset`` (where the piece begins in its sequence; pieces lie end to end).
    ``order`` decides which of several equally long pieces comes first.

    Only the count of pieces by length reaches the driver, at most
    ``capacity`` numbers.  The patterns found there are matched to the pieces
    by their rank among those of equal length.
    """
    # Written first, because ranking reads its input twice and tokenising is dear.
    ranked = with_positions(staged(pieces, "pieces"), length, order)
    histogram = {r[length]: r["count"] for r in ranked.groupBy(length).count().collect()}
    placed = sorted(pack_histogram(histogram, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast(np.array(placed or [(0, 0, 0, 0, 0)], dtype=np.int64))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        table = shared.value
        starts = np.searchsorted(table[:, 0], np.arange(capacity + 2))
        found = np.empty(len(lengths), dtype=np.int64)
        sizes, nth = lengths.to_numpy(), ranks.to_numpy()
        for size in np.unique(sizes):
            rows, low, high = sizes == size, starts[size], starts[size + 1]
            found[rows] = low + np.searchsorted(table[low:high, 1], nth[rows], side="right") - 1
        return pd.DataFrame({"sequence_id": table[found, 3] + nth - table[found, 1], "offset": table[found, 4]})

    return ranked.withColumn("at", place(length, "position")).select(*pieces.columns, "at.sequence_id", "at.offset")
