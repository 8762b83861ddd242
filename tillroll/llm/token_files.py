"""Token ids in Arrow files of equal-length sequences.

The documents' ids follow each other in ascending ``doc_id`` order and are cut
into rows of one length: fixed-size lists in record batches of an Arrow IPC
file, with a mask that is false on padding. Any sequence can be read in place
from a memory-mapped file. A second file beside each holds the ``doc_id`` and
token count of its documents.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tokens import default_tokenizer, encoded_documents, encoder
from tillroll.session import fresh_work_path
from tillroll.sources.sinks import stage_table

#: Sequences in a record batch.
BATCH_SEQUENCES = 512

MANIFEST = "part bigint, path string, documents bigint, tokens bigint"


class SequenceWriter:
    """Writes a stream of ids as fixed-size lists with masks."""

    def __init__(self, sink, sequence_length: int, dtype: np.dtype):
        self._length, self._dtype = sequence_length, dtype
        item = pa.from_numpy_dtype(dtype)
        self._schema = pa.schema([("ids", pa.list_(item, sequence_length)), ("mask", pa.list_(pa.bool_(), sequence_length))])
        self._out = pa.ipc.new_file(sink, self._schema)
        self._waiting: list[np.ndarray] = []
        self._count = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self._dtype))
        self._count += len(ids)
        if self._count >= BATCH_SEQUENCES * self._length:
            self._flush(self._count - self._count % self._length)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self._waiting)
        now, rest = ids[:count], ids[count:]
        padded = np.pad(now, (0, -count % self._length))
        mask = np.arange(len(padded)) < count
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (padded, mask)]
        self._out.write_batch(pa.record_batch(lists, schema=self._schema))
        self._waiting, self._count = [rest], len(rest)

    def close(self) -> None:
        if self._count:
            self._flush(self._count)
        self._out.close()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    sequence_length: int = 2048,
) -> DataFrame:
    """Write all documents below ``folder`` and return the list of files.

    ``folder`` is a new folder on storage that all executors share. Every
    attempt of a task writes files of its own and only finished ones are
    listed, so lost executors leave no damage. NULL texts count as empty;
    NULL ids come first. Equal ids stay together in any order.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()

    def write(batches):
        from pyspark import TaskContext

        part, batches = TaskContext.get().partitionId(), iter(batches)
        first = next(batches, None)
        if first is None:
            return
        store, path = pa.fs.FileSystem.from_uri(folder)
        path = f"{path}/{part:06d}-{uuid.uuid4().hex}"
        store.create_dir(os.path.dirname(path), recursive=True)
        dtype = np.dtype("<u2" if encoder(tokenizer_file).vocabulary <= 1 << 16 else "<u4")
        doc_ids, counts = [], []
        with store.open_output_stream(f"{path}.arrow") as sink:
            writer = SequenceWriter(sink, sequence_length, dtype)
            for batch in [first], batches:
                for doc_id, ids in encoded_documents(batch, tokenizer_file, end_id):
                    writer.add(np.frombuffer(ids, "<u4"))
                    doc_ids.append(doc_id)
                    counts.append(len(ids) // 4)
            writer.close()
        index = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
        with store.open_output_stream(f"{path}.documents.arrow") as sink, pa.ipc.new_file(sink, index.schema) as out:
            out.write_table(index, max_chunksize=65_536)
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "path": path, "documents": len(counts), "tokens": sum(counts)}]
        )

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stage_table(ordered.mapInArrow(write, MANIFEST), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document, from the files: place, count and checksum.

    ``start`` counts the ids of all documents before it. The window that adds
    up the files' totals sees one row per file.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    located = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches):
        store, _ = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                yield from _documents(store, file["path"], file["start"])

    # A stated number keeps adaptive execution from reading all files in one task.
    return located.repartition(max(files.count(), 1), "path").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def _sequences(store: pa.fs.FileSystem, path: str):
    """The ids of each record batch, without padding."""
    with store.open_input_file(f"{path}.arrow") as source, pa.ipc.open_file(source) as reader:
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            ids, mask = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask"))
            yield ids[mask].astype("<u4")


def _documents(store: pa.fs.FileSystem, path: str, start: int):
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    blocks, ids = _sequences(store, path), np.empty(0, "<u4")
    with store.open_input_file(f"{path}.documents.arrow") as source, pa.ipc.open_file(source) as reader:
        for i in range(reader.num_record_batches):
            index = reader.get_batch(i)
            rows = []
            for doc_id, count in zip(*(index.column(c).to_pylist() for c in ("doc_id", "n_tokens"))):
                left, checksum = count, 0
                while left > len(ids):
                    checksum, left, ids = zlib.crc32(ids, checksum), left - len(ids), next(blocks)
                checksum, ids = zlib.crc32(ids[:left], checksum), ids[left:]
                rows.append((doc_id, start, count, checksum))
                start += count
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list them as read back."""
    folder = fresh_work_path(spark, "tokens")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return read_token_files(write_token_files(docs, folder), folder)
