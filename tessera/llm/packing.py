"""Pack tokenized documents into sequences of a fixed capacity, without padding.

Harmonic packing: lengths fall into classes of reciprocal capacity, and every
sequence of the class ``capacity / k`` holds exactly ``k`` whole documents.
What they leave free is filled with parts of documents that are longer than a
sequence and have to be cut anyway.  Only where none is at hand, shorter
documents are cut too.

Workers pack independently, in one pass and without a shuffle.  Each holds a
bounded number of sequences open.  What is left at a worker's end is joined and
cut into full sequences and ones whose length is a power of two, which need no
padding either.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table

CAPACITY = 2048
END_OF_TEXT = 1
RANK_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"
#: How the tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Sequences that a worker lets wait for a filling, and sequences' worth of parts that it keeps for that.
HELD_SEQUENCES = 64
#: Pieces that a worker returns together.
OUTPUT_ROWS = 1000
#: Sequence numbers a worker has for itself.
WORKER_SEQUENCES = 1 << 33


def load_tokenizer(folder: str):
    """The byte-level BPE tokenizer whose ranks lie in ``folder``."""
    import tiktoken

    with open(os.path.join(folder, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def encoder(folder: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids.

    Very long runs of white space exceed what the faster tokenizer's pattern
    can match; such texts go to the slower one, which gives the same ids.
    """
    fast, slow = load_tokenizer(folder), None

    def encode(text: str) -> np.ndarray:
        nonlocal slow
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            slow = slow or Tokenizer.from_file(os.path.join(folder, VOCABULARY_FILE))
            return np.array(slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def powers_of_two(length: int) -> list[int]:
    """The falling powers of two that add up to ``length``."""
    return [1 << bit for bit in reversed(range(length.bit_length())) if length >> bit & 1]


class SequenceFiller:
    """Places documents in sequences; a piece is (id, start, ids, tokens of its document)."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.next_sequence, self.capacity = first_sequence, capacity
        self.classes: dict[int, list[tuple]] = {}  # whole documents of each class's open sequence
        self.gaps: deque[tuple[int, list[tuple]]] = deque()  # free tokens and pieces of sequences to fill up
        self.parts: deque[tuple] = deque()  # pieces that may be cut
        self.spare = 0  # tokens in parts
        self.placed: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        """Give the pieces a sequence of their own."""
        offset = 0
        for piece in pieces:
            self.placed.append((*piece, self.next_sequence, offset))
            offset += len(piece[2])
        self.next_sequence += 1

    def take(self, length: int) -> list[tuple]:
        """Cut ``length`` tokens from the front of the parts."""
        taken = []
        self.spare -= length
        while length:
            doc, start, ids, tokens = self.parts.popleft()
            taken.append((doc, start, ids[:length], tokens))
            if len(ids) > length:
                self.parts.appendleft((doc, start + length, ids[length:], tokens))
            length -= len(taken[-1][2])
        return taken

    def fill(self, keep: int) -> None:
        """Fill up the waiting sequences, and use all parts beyond ``keep`` tokens for sequences of their own."""
        while self.gaps and self.gaps[0][0] <= self.spare:
            free, pieces = self.gaps.popleft()
            self.close(pieces + self.take(free))
        while self.spare >= keep + self.capacity:
            self.close(self.take(self.capacity))

    def add(self, doc, ids: np.ndarray) -> None:
        piece = (doc, 0, ids, len(ids))
        if len(ids) > self.capacity or len(self.gaps) >= HELD_SEQUENCES:
            self.parts.append(piece)
            self.spare += len(ids)
        else:
            count = self.capacity // len(ids)
            pieces = self.classes.setdefault(count, [])
            pieces.append(piece)
            if len(pieces) == count:
                self.gaps.append((self.capacity - sum(len(p[2]) for p in pieces), self.classes.pop(count)))
        self.fill(HELD_SEQUENCES * self.capacity)

    def finish(self) -> None:
        """Place all that is held, in full sequences and ones as long as a power of two."""
        for pieces in [*self.classes.values(), *(pieces for _, pieces in self.gaps)]:
            self.parts.extend(pieces)
            self.spare += sum(len(p[2]) for p in pieces)
        self.classes, self.gaps = {}, deque()
        self.fill(0)
        for length in powers_of_two(self.spare):
            self.close(self.take(length))


def pack(docs: DataFrame, tokenizer_folder: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: id, ``start``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers,
    ``start`` is its place in the document and ``offset`` its place in the
    sequence.  Every document ends with the id
    ``END_OF_TEXT``, so a null or empty text is one token.  Repeated rows are
    packed as often as they occur.  ``capacity`` is a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def rows_of(filler: SequenceFiller) -> pd.DataFrame:
        placed, filler.placed = filler.placed, []
        return pd.DataFrame([(doc, start, ids.tobytes(), *rest) for doc, start, ids, *rest in placed], columns=columns)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_folder)
        filler = SequenceFiller(TaskContext.get().partitionId() * WORKER_SEQUENCES, capacity)
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                filler.add(doc, np.append(encode(text or ""), np.uint32(END_OF_TEXT)).astype("<u4"))
                if len(filler.placed) > OUTPUT_ROWS:
                    yield rows_of(filler)
        filler.finish()
        yield rows_of(filler)

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(place, f"id {id_type}, start bigint, ids binary, doc_tokens bigint, "
                                   "sequence_id bigint, offset bigint").withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's pieces with their place in the packed sequences and a CRC-32 of their ids.

    ``tokenizer_folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = pack(table(spark, folder, "documents"), tokenizer_folder or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
