"""Files of token ids from which single documents can be read.

A file follows the public seekable format of Zstandard: one independent frame for each
document, then a skippable frame with the seek table (each frame's sizes and the low 32 bits
of its XXH64 checksum). Any Zstandard tool can decompress the whole file. A frame holds a
document's ids as little-endian unsigned 32-bit integers; the last frame before the seek table
holds the documents' ids as little-endian signed 64-bit integers, in ascending order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewaudit.llm.storage import filesystem, new_folder, stored
from skewaudit.llm.tokens import shared_encoder

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_ID = np.iinfo(np.int64).min  # stands for a null document id

MANIFEST = "part int, file string, n_documents long, n_ids long"
DIGESTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class TokenFileWriter:
    """Writes documents, given in ascending order of their ids, to an open binary file."""

    def __init__(self, out):
        self.out, self.entries, self.doc_ids = out, [], []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        self._frame(np.array(self.doc_ids, dtype="<i8").tobytes())
        table = np.array(self.entries, dtype=ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), 0x80, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFile:
    """Reads an open, seekable binary file; each call decompresses only the frames asked for."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, 2)
        source.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        source.seek(end - 9 - count * ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(count * ENTRY.itemsize), dtype=ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["stored"], dtype=np.int64)])
        self.doc_ids = np.frombuffer(self._frame(count - 1), dtype="<i8")

    def _frame(self, k: int) -> bytes:
        self.source.seek(int(self.offsets[k]))
        packed = self.source.read(int(self.entries["stored"][k]))
        data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.entries["size"][k]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.entries["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def read(self, doc_id: int) -> list[np.ndarray]:
        """The ids of every document stored under ``doc_id``; none if there is no such document."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [np.frombuffer(self._frame(k), dtype="<u4") for k in range(first, last)]

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        for k, doc_id in enumerate(self.doc_ids.tolist()):
            yield None if doc_id == NO_ID else doc_id, self._frame(k)


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, encoder, writer, n_ids = TaskContext.get().partitionId(), shared_encoder(tokenizer, end_id), None, 0
    files, path = filesystem(folder)
    # Each attempt of a task has a file of its own; the manifest names those that count.
    name = f"part-{part:05d}-{uuid.uuid4().hex}.ids.zst"
    for batch in batches:
        if batch.num_rows and writer is None:
            files.create_dir(path)
            writer = TokenFileWriter(files.open_output_stream(f"{path}/{name}", compression=None))
        texts = (text.as_py() for text in batch.column(1))
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
            writer.add(doc_id, ids)
            n_ids += len(ids) // 4
    if writer:
        writer.close()
        writer.out.close()
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "file": [f"{folder}/{name}"], "n_documents": [len(writer.doc_ids)], "n_ids": [n_ids]}
        )


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Write the token ids of ``docs`` (doc_id, text) to files, in ascending order of doc_id.

    Returns the manifest, one row per file in order of ``part``; files that it doesn't name are
    left over from lost attempts. A null text counts as empty, so it has only the end id; null
    ids come first; repeated rows are all written; an empty table gives no file. ``folder``
    must be one that all executors share; unset, it is a new one below the checkpoint folder.
    """
    folder = folder or new_folder(docs.sparkSession, "token-files")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write = partial(_write_part, folder=folder, tokenizer=tokenizer, end_id=end_id)
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def _read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")])
    for batch in batches:
        for uri, start in zip(*(column.to_pylist() for column in batch.columns)):
            files, path = filesystem(uri)
            rows = []
            with files.open_input_file(path) as source:
                for doc_id, ids in TokenFile(source).documents():
                    rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
            for k in range(0, len(rows), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[k : k + 50_000])], schema=schema)


def read_digests(manifest: DataFrame) -> DataFrame:
    """One row per document of the files: its place in the whole sequence of ids, length and checksum."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, manifest.count())).mapInArrow(_read_part, DIGESTS)
