"""Sum-of-squares online packing of tokenized documents into fixed-size sequences.

Every document is tokenized whole and ends with an end id. Full windows are cut off
its front; the remainder goes, online, to the open window whose fill level gives the
smallest sum of squared counts of partially filled windows, kept in one array of
counts by level. That rule keeps few windows of any one level, so later documents find
windows that they fill exactly.

Each partition packs its own documents, so nothing is shuffled. Windows still open when
a partition ends (or when more than ``max_open`` are open, which bounds memory) are
emptied into full windows by cutting at their borders; the last tokens of the partition
become sequences whose lengths are powers of two, which need no padding.

A null or empty text is a document of the end id alone. Rows with equal ids are packed
one by one. Every id of every document is in exactly one piece.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rulegate.llm import text as T

#: Bits of a sequence id that number the sequences of one partition.
SEQUENCE_BITS = 36

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


_ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_STOP = np.zeros(256, bool)
_STOP[[ord("."), ord(",")]] = True


class WordIds(dict):
    """Ids of words as little-endian 32-bit bytes, each word tokenized on first use.

    The tokenizer must lower-case texts, drop white space and treat words on either side
    of it independently, and letters or digits apart from a full stop or comma after
    them. So "Word." and "word" share an entry. At most ``limit`` words are remembered.
    """

    def __init__(self, path: str, limit: int = 800_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        with open(path, encoding="utf-8") as f:
            self.tokenizer = Tokenizer.from_str(f.read())
        self.limit = limit
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _add_joined(self, words: list[bytes]) -> None:
        """Tokenize words of letters as one text, cut where its tokens end words."""
        [found] = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        cuts = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()]
        if len(cuts) == len(words) + 1:
            data = ids.tobytes()
            self.update((word, data[a:b]) for word, a, b in zip(words, cuts, cuts[1:]))

    def _add_each(self, words: list[bytes]) -> None:
        for at in range(0, len(words), 4096):
            part = words[at : at + 4096]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            for word, one in zip(part, found):
                self[word] = struct.pack(f"<{len(one)}I", *one.ids)

    def encode(self, texts: list[np.ndarray]) -> list[bytes]:
        """The ids of texts given as UTF-8 bytes; their new words are tokenized together."""
        if len(self) > self.limit:
            self.clear()
        words = []
        for text in texts:
            stops = np.flatnonzero(_ALPHANUMERIC[text[:-1]] & _STOP[text[1:]]) + 1
            words.append(np.insert(text, stops, 32).tobytes().lower().split())
        new = [word for word in set().union(*words) if word not in self]
        letters = [word for word in new if word.decode().isalpha()]
        for at in range(0, len(letters), 4096):
            self._add_joined(letters[at : at + 4096])
        self._add_each([word for word in new if word not in self])
        return [b"".join(map(self.__getitem__, own)) for own in words]


class Packer:
    """Open windows by fill level; a piece is (id, start, doc_tokens, ids)."""

    def __init__(self, size: int, first_id: int, max_open: int):
        self.size, self.next_id, self.max_open = size, first_id, max_open
        self.counts = np.zeros(size, np.int64)
        self.open: dict[int, list[list]] = {}
        self.n_open = 0

    def _close(self, pieces: list) -> Iterator[tuple]:
        at, sequence = 0, self.next_id
        self.next_id += 1
        for key, start, total, ids in pieces:
            yield key, start, len(ids), total, sequence, at, ids
            at += len(ids)

    def level_for(self, n: int) -> int:
        """The fill level (0: a new window) that keeps the sum of squared counts smallest."""
        levels = self.size - n + 1
        change = np.zeros(levels, np.int64)
        change[: self.size - n] += 2 * self.counts[n:] + 1
        change[1:] -= 2 * self.counts[1:levels] - 1
        change[1:][self.counts[1:levels] == 0] = np.iinfo(np.int64).max
        return int(levels - 1 - np.argmin(change[::-1]))

    def add(self, key, ids: np.ndarray) -> Iterator[tuple]:
        total = len(ids)
        whole = total - total % self.size
        for at in range(0, whole, self.size):
            yield from self._close([(key, at, total, ids[at : at + self.size])])
        if whole == total:
            return
        rest = (key, whole, total, ids[whole:].copy())
        n = total - whole
        level = self.level_for(n)
        window = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        window.append(rest)
        if level + n == self.size:
            yield from self._close(window)
            return
        self.open.setdefault(level + n, []).append(window)
        self.counts[level + n] += 1
        self.n_open += 1
        if self.n_open > self.max_open:
            yield from self.empty(last=False)

    def empty(self, last: bool) -> Iterator[tuple]:
        """Cut the open windows into full ones; with ``last``, also the tokens that remain."""
        left = [p for level in sorted(self.open, reverse=True) for w in self.open[level] for p in w]
        self.open, self.n_open = {}, 0
        self.counts[:] = 0
        remaining = sum(len(p[3]) for p in left)
        left.reverse()
        while remaining and (last or remaining >= self.size):
            room = self.size if remaining >= self.size else 1 << (remaining.bit_length() - 1)
            remaining -= room
            pieces = []
            while room:
                key, start, total, ids = left.pop()
                pieces.append((key, start, total, ids[:room]))
                if len(ids) > room:
                    left.append((key, start + room, total, ids[room:]))
                room -= min(room, len(ids))
            yield from self._close(pieces)
        if remaining:
            self.open = {remaining: [left[::-1]]}
            self.counts[remaining] = self.n_open = 1


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows))
    columns[6] = [ids.tobytes() for ids in columns[6]]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 2,
    size: int = 4096,
    id_column: str = "doc_id",
    max_open: int = 4096,
) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``size`` ids.

    Returns ``id_column``, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset in the sequence, and the ids as little-endian
    unsigned 32-bit integers. ``tokenizer_path`` must be readable by the executors.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(size, TaskContext.get().partitionId() << SEQUENCE_BITS, max_open)
        rows: list[tuple] = []
        held, schema = 0, None
        for batch in batches:
            data, offsets = T.byte_column(batch, "text")
            schema = schema or pa.schema(
                [(id_column, batch.schema.field(0).type)]
                + [(n, pa.int64()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
                + [("ids", pa.binary())]
            )
            keys = batch.column(0).to_pylist()
            for lo, hi in T.slices(offsets):
                texts = [data[a:b] for a, b in zip(offsets[lo:hi], offsets[lo + 1 : hi + 1])]
                for key, ids in zip(keys[lo:hi], words.encode(texts)):
                    for piece in packer.add(key, np.frombuffer(ids + end, "<u4")):
                        rows.append(piece)
                        held += piece[2]
                if held > 1 << 20:
                    yield _table(rows, schema)
                    rows, held = [], 0
        rows.extend(packer.empty(last=True))
        if rows:
            yield _table(rows, schema)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col("text").cast("string").alias("text")).mapInArrow(
        pack, f"`{id_column}` {kind}, {PIECES}"
    )
