"""Token ids in compact binary files with random access.

A file holds the documents of one range of ids, in ascending order.  Ids are
stored in blocks of 128 by patched frame of reference: the block's minimum is
subtracted, the differences are packed at the width that fits nine in ten of
them, and those that don't fit stand in an exception list.  An index gives each
block's first byte, so any span of ids is read without what lies before it.

Layout: magic; packed blocks; the columns of ``_COLUMNS``; their lengths as
unsigned 64-bit integers; magic.  All numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.files import new_name, open_file, open_folder
from starmart.llm.tokens import packed_end, word_ids
from starmart.session import run_folder, staged

BLOCK = 128
#: The share of a block's differences, in percent, that its packed width must hold.
PERCENTILE = 90
_MAGIC = b"PFORIDS1"
_COLUMNS = {
    "minimum": "<u4", "width": "u1", "block_start": "<u8",  # by block
    "outlier_at": "<u8", "outlier": "<u4",  # by exception: place in the file, difference from the minimum
    "doc_id": "<i8", "doc_known": "u1", "doc_length": "<u8",  # by document; doc_known is 0 for a null id
}
_AT_ONCE = 2048 * BLOCK


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(values, "<u4").view(np.uint8), bitorder="little")
    bits = bits.reshape(len(values), BLOCK, 32)[:, :, :width]
    return np.packbits(bits.reshape(len(values), -1), axis=1, bitorder="little")


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed), BLOCK, 32), np.uint8)
    bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(packed), BLOCK, width)
    return np.packbits(bits.reshape(-1), bitorder="little").view("<u4").reshape(len(packed), BLOCK)


class IdFileWriter:
    """Writes ids as they come; memory holds the index and one batch of blocks."""

    def __init__(self, out) -> None:
        self.out, self.at, self.n_blocks = out, len(_MAGIC), 0
        self.columns: dict[str, list[np.ndarray]] = {c: [] for c in _COLUMNS}
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        out.write(_MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._index(doc_id=[doc_id or 0], doc_known=[doc_id is not None], doc_length=[len(ids)])
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= _AT_ONCE:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            for i in range(0, whole, _AT_ONCE):
                self._write_blocks(ids[i: min(i + _AT_ONCE, whole)])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _index(self, **columns) -> None:
        for name, values in columns.items():
            self.columns[name].append(np.asarray(values).astype(_COLUMNS[name]))

    def _write_blocks(self, ids: np.ndarray) -> None:
        blocks = ids.reshape(-1, BLOCK)
        minimum = blocks.min(axis=1)
        above = blocks - minimum[:, None]
        nth = -(-BLOCK * PERCENTILE // 100) - 1
        width = np.ceil(np.log2(np.partition(above, nth, axis=1)[:, nth].astype(np.float64) + 1)).astype(np.int64)
        sizes = width * (BLOCK // 8)
        starts = np.cumsum(sizes) - sizes
        packed = np.empty(int(sizes.sum()), np.uint8)
        for w in np.unique(width[width > 0]).tolist():
            rows = np.flatnonzero(width == w)
            packed[starts[rows][:, None] + np.arange(w * BLOCK // 8)] = _pack(above[rows], w)
        row, place = np.nonzero(above >> width[:, None].astype(np.uint64))
        self._index(minimum=minimum, width=width, block_start=self.at + starts,
                    outlier_at=(self.n_blocks + row) * BLOCK + place, outlier=above[row, place])
        self.out.write(packed.tobytes())
        self.at += len(packed)
        self.n_blocks += len(blocks)

    def close(self) -> None:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            self._write_blocks(np.pad(ids, (0, -len(ids) % BLOCK), mode="edge"))
        columns = [np.concatenate(self.columns[c] or [np.array([], t)]) for c, t in _COLUMNS.items()]
        for column in columns:
            self.out.write(column.tobytes())
        self.out.write(np.array([len(c) for c in columns], "<u8").tobytes() + _MAGIC)


class IdFile:
    """Reads any span of ids, or whole documents, from an open file."""

    def __init__(self, file) -> None:
        self.file = file
        end = file.size() - len(_MAGIC) - 8 * len(_COLUMNS)  # of the columns
        tail = file.read_at(file.size() - end, end)
        if tail[-len(_MAGIC):] != _MAGIC:
            raise ValueError("not a token id file, or cut short")
        lengths = np.frombuffer(tail[: -len(_MAGIC)], "<u8").tolist()
        sizes = [n * np.dtype(t).itemsize for n, t in zip(lengths, _COLUMNS.values())]
        at = end - sum(sizes)
        index, done = file.read_at(sum(sizes), at), 0
        for (name, kind), size in zip(_COLUMNS.items(), sizes):
            setattr(self, name, np.frombuffer(index[done: done + size], kind))
            done += size
        self.doc_start = np.cumsum(self.doc_length) - self.doc_length

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids in places ``start`` to ``stop`` (excluded)."""
        if stop <= start:
            return np.array([], "<u4")
        a, b = start // BLOCK, -(-stop // BLOCK)
        width, begin = self.width[a:b], self.block_start[a:b].astype(np.int64)
        end = int(begin[-1]) + int(width[-1]) * BLOCK // 8
        packed = np.frombuffer(self.file.read_at(end - int(begin[0]), int(begin[0])), np.uint8)
        out = np.zeros((b - a, BLOCK), "<u4")
        for w in np.unique(width[width > 0]).tolist():
            rows = np.flatnonzero(width == w)
            out[rows] = _unpack(packed[(begin[rows] - begin[0])[:, None] + np.arange(w * BLOCK // 8)], w)
        i, j = np.searchsorted(self.outlier_at, [a * BLOCK, b * BLOCK])
        out.reshape(-1)[self.outlier_at[i:j].astype(np.int64) - a * BLOCK] = self.outlier[i:j]
        return (out + self.minimum[a:b, None]).reshape(-1)[start - a * BLOCK: stop - a * BLOCK]


def write_id_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of every text to files under ``folder``, in ascending order of ``id_col``.

    Returns one row per file: part, path, n_docs, n_tokens, start (ids in all files
    before it).  A null text is empty; null ids come first, and rows that share an
    id stand next to each other, each with its own ids.  An empty table gives no file.
    """

    end = packed_end(end_id)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, words = TaskContext.get().partitionId(), word_ids(tokenizer)
        writer, n_docs, n_tokens = None, 0, 0
        for batch in batches:
            if writer is None:
                system, root = open_folder(folder)
                name = new_name("ids", part, ".pfor")
                out = system.open_output_stream(f"{root}/{name}")
                writer = IdFileWriter(out)
            for doc_id, known, text in zip(batch["id"], batch["known"], batch["text"]):
                ids = np.frombuffer(words.encode(text) + end, "<u4")
                writer.add(int(doc_id) if known else None, ids)
                n_docs, n_tokens = n_docs + 1, n_tokens + len(ids)
        if writer is not None:
            writer.close()
            out.close()
            yield pd.DataFrame({"part": [part], "path": [f"{folder}/{name}"], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    in_order = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .withColumn("spread", F.xxhash64("text"))
        .repartitionByRange("id", "spread")
        .sortWithinPartitions("id", "spread")
        .select(F.coalesce("id", F.lit(0)).alias("id"), F.col("id").isNotNull().alias("known"),
                F.coalesce("text", F.lit("")).alias("text"))
    )
    files = staged(in_order.mapInPandas(write, "part int, path string, n_docs long, n_tokens long"), "id_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_id_files(files: DataFrame) -> DataFrame:
    """The documents of the files listed by ``write_id_files``: doc_id, start, n_tokens, ids (binary)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["start"]):
                system, at = open_file(path)
                with system.open_input_file(at) as opened:
                    file = IdFile(opened)
                    ends = (file.doc_start + file.doc_length).astype(np.int64)
                    i = 0
                    while i < len(ends):  # whole documents, about 1,000,000 ids at a time
                        first = int(file.doc_start[i])
                        j = max(i + 1, int(np.searchsorted(ends, first + 1_000_000, side="right")))
                        ids = file.read(first, int(ends[j - 1])).tobytes()
                        starts = file.doc_start[i:j].astype(np.int64)
                        cuts = zip(((starts - first) * 4).tolist(), ((ends[i:j] - first) * 4).tolist())
                        yield pd.DataFrame({
                            "doc_id": pd.Series(file.doc_id[i:j]).astype("Int64").where(file.doc_known[i:j] > 0),
                            "start": starts + base, "n_tokens": ends[i:j] - starts,
                            "ids": pd.Series([ids[a:b] for a, b in cuts], dtype=object),
                        })
                        i = j

    n = max(1, files.count())
    return files.repartitionByRange(n, "part").mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")


def write_and_read(docs: DataFrame, tokenizer: str, end_id: int | None = 2) -> DataFrame:
    """Documents as read back from files newly written to the shared work folder."""
    return read_id_files(write_id_files(docs, run_folder(docs.sparkSession, "token_ids"), tokenizer, end_id))
