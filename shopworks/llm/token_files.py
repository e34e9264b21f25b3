"""Token files: one Zstandard frame per document and a seek table at the end.

A file is a run of independent frames, each with a checksum, holding a document's ids as little-endian
unsigned integers.  A last frame lists the documents (id and token count), and a skippable frame in the
Zstandard seekable format gives each frame's compressed size, size and checksum.  A reader fetches the
seek table, then the directory, then only the frames it was asked for; any Zstandard tool can still
decompress the whole file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopworks.llm.tables import in_small_batches, read_table
from shopworks.llm.tokens import text_encoder, tokenizer_path
from shopworks.session import new_run_dir

#: Closes each document.
END_ID = 2
#: Constants of the Zstandard seekable format.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DIRECTORY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("tokens", "<u4")])


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _open(path: str, mode: str):
    """A file in any store that Arrow reaches (local, HDFS, S3, GCS)."""
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
    return store.open_input_file(name) if mode == "r" else store.open_output_stream(name, compression=None)


class TokenFileWriter:
    """Appends documents to one token file."""

    def __init__(self, path: str, level: int = 1):
        import zstandard

        self.file, self.frames, self.documents = _open(path, "w"), [], []
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True, write_content_size=True)

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.file.write(packed)
        self.frames.append((len(packed), len(data), _checksum(data)))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.documents.append((doc_id or 0, doc_id is not None, len(ids) // 4))

    def close(self) -> None:
        self._frame(np.array(self.documents, DIRECTORY).tobytes())
        table = np.array(self.frames, ENTRY).tobytes() + FOOTER.pack(len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()


def read_token_file(path: str, doc_ids: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a token file in stored order; with ``doc_ids``, only their frames are read."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    with _open(path, "r") as file:

        def at(start: int, length: int) -> bytes:
            file.seek(start)
            return file.read(length)

        end = file.size()
        count, _, magic = FOOTER.unpack(at(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = end - FOOTER.size - count * ENTRY.itemsize
        frames = np.frombuffer(at(table, count * ENTRY.itemsize), ENTRY)
        starts = np.concatenate([[0], np.cumsum(frames["packed"], dtype=np.int64)])

        def frame(i: int) -> bytes:
            data = unpack(at(int(starts[i]), int(frames["packed"][i])))
            if len(data) != frames["size"][i] or _checksum(data) != frames["checksum"][i]:
                raise ValueError(f"{path}: frame {i} is damaged")
            return data

        documents = np.frombuffer(frame(count - 1), DIRECTORY)
        wanted = np.arange(len(documents))
        if doc_ids is not None:
            wanted = np.flatnonzero(np.isin(documents["doc_id"], list(doc_ids)) & (documents["has_id"] == 1))
        for i in wanted.tolist():
            yield int(documents["doc_id"][i]) if documents["has_id"][i] else None, np.frombuffer(frame(i), "<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text and write the ids in ascending order of ``doc_id``, one file per task.

    Returns the manifest: ``part`` (order of the files), ``path``, ``documents`` and ``tokens``.  It is
    stored beside the files by Spark's committer, so it names only files of tasks that succeeded; what a
    lost or repeated task leaves is not in it.  NULL texts count as empty and hold ``end_id`` alone;
    rows without ``doc_id`` come first; repeated rows are each written; an empty table gives no files.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, tokens = f"{folder}/{uuid.uuid4().hex}.tokens.zst", None, 0
        for frame in frames:
            out = out or TokenFileWriter(path)
            for doc_id, ids in zip(frame["doc_id"], text_encoder(tokenizer).encode(frame["text"].tolist())):
                out.add(None if pd.isna(doc_id) else int(doc_id), ids + end)
                tokens += len(ids) // 4 + 1
        if out:
            out.close()
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [path], "documents": [len(out.documents)], "tokens": [tokens]})

    spark = docs.sparkSession
    spark.createDataFrame([], "path string").write.parquet(f"{folder}/created")  # makes the folder
    ordered = in_small_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered = ordered.select(F.col("doc_id").cast("string"), "text")  # pandas would make a column with NULLs floats
    ordered.mapInPandas(write, "part int, path string, documents long, tokens long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in zip(frame["path"], frame["start"]):
                rows = []
                for doc_id, ids in read_token_file(path):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per file
    placed = manifest.withColumn("start", F.sum("tokens").over(files) - F.col("tokens"))
    return placed.repartition(max(manifest.count(), 1), "part").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' ids as token files, read the files back and describe each document."""
    docs = read_table(spark, root, "documents")
    return read_token_files(write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), new_run_dir(spark, "tokens")))
