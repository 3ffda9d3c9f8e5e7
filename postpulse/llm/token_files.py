"""Token ids in Arrow IPC files of equal-length sequences, read back without copying.

All documents' ids, each followed by an end id, form one long row of tokens in
document order.  It is cut into sequences of one length and written as Arrow
files: column ``ids`` and column ``mask`` are fixed-size lists, so the n-th
sequence lies at a known place of a memory-mapped file.  Bit 1 of a mask value
marks a real token (the last sequence of a file is padded), bit 2 the last
token of a document.  A second file beside each lists its documents.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import read
from postpulse.llm.tokens import encoder, vocabulary_path
from postpulse.session import checkpoint_root

#: Sequences in a record batch of the file.
BATCH_SEQUENCES = 512


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a folder, and the path there."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)


class _SequenceFile:
    """Writes tokens as they come, one record batch of whole sequences at a time."""

    def __init__(self, fs: pafs.FileSystem, path: str, length: int, kind: type):
        self.length, self.kind = length, kind
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length),
                                 "last": pa.list_(pa.bool_(), length)})
        self.sink = fs.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.parts: list[bytes] = []
        self.held = 0

    def add(self, ids: bytes) -> None:
        self.parts.append(ids)
        self.held += len(ids) // 4
        if self.held >= self.length * BATCH_SEQUENCES:
            self._write(self.held // self.length)

    def _write(self, sequences: int) -> None:
        ids = np.frombuffer(b"".join(self.parts), np.uint32)
        ends = np.cumsum([len(p) // 4 for p in self.parts]) - 1
        size = sequences * self.length
        # A part is a document, or the rest of one whose beginning is written already.
        columns = [np.zeros(size, kind) for kind in (self.kind, bool, bool)]
        columns[0][:len(ids[:size])] = ids[:size]
        columns[1][:len(ids)] = True
        columns[2][ends[ends < size]] = True
        for at in range(0, sequences, BATCH_SEQUENCES):
            cut = slice(at * self.length, (at + BATCH_SEQUENCES) * self.length)
            self.writer.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(c[cut]), self.length) for c in columns],
                                                    schema=self.schema))
        done = np.searchsorted(ends, size - 1, "right")
        rest = ids[size:]
        if len(rest):
            first = (ends[done] + 1 - size) * 4
            self.parts = [rest.tobytes()[:first], *self.parts[done + 1:]]
        else:
            self.parts = []
        self.held = len(rest)

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.writer.close()
        self.sink.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, length: int = 2048, end_id: int = 0,
                      partitions: int | None = None) -> DataFrame:
    """Write the ids of ``docs`` in ascending ``doc_id`` order; return one row per file.

    Columns: ``shard`` (order of the files), ``path``, ``n_tokens``, ``start``
    (tokens in the files before it).  A null text is empty, null ids come
    first and repeated ids keep all their rows.  Every attempt of a task writes
    files with names of its own and only the returned ones are read, so a task
    that runs again leaves no damage.
    """
    end = np.uint32(end_id).tobytes()

    def write(batches):
        fs, path = file_system(folder)
        stem = f"{path}/tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        words, out, rows = encoder(tokenizer), None, []
        kind = np.uint16 if max(words.whole.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if out is None:
                    fs.create_dir(path, recursive=True)
                    out = _SequenceFile(fs, f"{stem}.arrow", length, kind)
                ids = words.encode(text.as_py()) + end
                out.add(ids)
                rows.append((doc_id, len(ids) // 4))
        if out is not None:
            out.close()
            doc_ids, sizes = (np.array(x) for x in zip(*rows))
            table = pa.table({"doc_id": pa.array([r[0] for r in rows], pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
            with fs.open_output_stream(f"{stem}.documents.arrow") as sink, pa.ipc.new_file(sink, table.schema) as writer:
                writer.write_table(table)
            yield pa.record_batch({"shard": [TaskContext.get().partitionId()], "path": [stem], "n_tokens": [int(sizes.sum())]})

    ordered = docs.select("doc_id", "text")
    ordered = ordered.repartitionByRange(partitions, "doc_id") if partitions else ordered.repartitionByRange("doc_id")
    files = ordered.sortWithinPartitions("doc_id").mapInArrow(write, "shard long, path string, n_tokens long").collect()
    start, rows = 0, []
    for shard, path, n in sorted(files):
        rows.append((shard, path, n, start))
        start += n
    return docs.sparkSession.createDataFrame(rows, "shard long, path string, n_tokens long, start long")


def open_sequences(fs: pafs.FileSystem, path: str) -> pa.ipc.RecordBatchFileReader:
    """A reader with random access to record batches; local files are memory-mapped."""
    local = isinstance(fs, pafs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else fs.open_input_file(path))


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Per document, from the files alone: its place, size and the checksum of its ids.

    Document ends are taken from the mask and must agree with the list of documents.
    """

    def load(batches):
        fs, _ = file_system(folder)
        for batch in batches:
            for file in batch.to_pylist():
                with fs.open_input_file(f"{file['path']}.documents.arrow") as source:
                    doc_ids = pa.ipc.open_file(source).read_all()["doc_id"].to_pylist()
                reader, at, begun, crc, out = open_sequences(fs, f"{file['path']}.arrow"), 0, 0, 0, []
                for k in range(reader.num_record_batches):
                    sequences = reader.get_batch(k)
                    ids = sequences["ids"].flatten().to_numpy().astype(np.uint32)
                    mask, ends = (sequences[c].flatten().to_numpy(zero_copy_only=False) for c in ("mask", "last"))
                    last = 0
                    for stop in (np.flatnonzero(ends) + 1).tolist():
                        out.append((begun, at + stop - begun, zlib.crc32(ids[last:stop], crc)))
                        begun, last, crc = at + stop, stop, 0
                    crc = zlib.crc32(ids[last:int(mask.sum())], crc)
                    at += len(ids)
                if len(out) != len(doc_ids):
                    raise ValueError(f"{file['path']} marks {len(out)} documents and lists {len(doc_ids)}")
                if out:
                    begins, sizes, crcs = zip(*out)
                    yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "start": np.array(begins) + file["start"],
                                           "n_tokens": np.array(sizes), "ids_crc32": pa.array(crcs, pa.int64())})

    return (files.repartitionByRange(max(1, files.count()), "shard")
            .mapInArrow(load, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids written to Arrow files and read back."""
    folder = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex[:12]}"
    files = write_token_files(read(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), folder)
    return read_documents(files, folder)
