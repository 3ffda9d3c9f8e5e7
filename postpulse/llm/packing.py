"""Pack tokenised documents into sequences of a fixed capacity, wasting as little room as possible.

Placement follows the sum-of-squares rule: keep, for each amount of free room,
the number of open sequences that have just that much, and put the next piece
where the sum of the squares of these numbers becomes smallest.  This keeps
many different gaps on offer, so later pieces find one that fits exactly.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import by_group, read, staged
from postpulse.llm.tokens import encoder, vocabulary_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_TYPES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}

#: Pieces packed together by one task. Each such group leaves at most a few
#: sequences partly empty out of several thousand.
GROUP_PIECES = 16_384


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's ids, then ``end_id``, cut every ``capacity`` ids: one row per piece, without the ids.

    A null text counts as empty and gives one piece that holds only the end id.
    ``start`` counts the document's ids before the piece; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    end = np.uint32(end_id).tobytes()

    def cut(batches):
        ids_of = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(ids_of(text.as_py()) + end)
                rows += [(doc_id, k, at // 4, min(4 * capacity, len(ids) - at) // 4, zlib.crc32(ids[at:at + 4 * capacity]))
                         for k, at in enumerate(range(0, len(ids), 4 * capacity))]
            if rows:
                columns = list(zip(*rows))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, PIECE_TYPES.values())], list(PIECE_TYPES))

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    open_with = np.zeros(capacity + 1, np.int64)
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    closed = np.iinfo(np.int64).max
    for i, size in enumerate(lengths.tolist()):
        # Change of the sum when a gap g becomes g - size; a gap that closes exactly leaves no new one.
        change = 1 - 2 * open_with[size:]
        change[1:] += 1 + 2 * open_with[1:capacity - size + 1]
        change[open_with[size:] == 0] = closed
        change[-1] = 2 * open_with[capacity - size] + 1 if size < capacity else 0
        gap = size + int(change.argmin())
        if gap == capacity:
            number, used = used, used + 1
        else:
            number = members[gap].pop()
            open_with[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            members[gap - size].append(number)
            open_with[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` there, gapless from 0.

    Pieces are dealt evenly into groups by a hash of document and piece; each
    group is packed on its own, longest pieces first, so the work spreads over
    the cluster.  ``pieces`` must be cheap to read twice (a stored table).
    Documents that repeat an id are packed as often as they occur.
    """
    groups = max(1, round(pieces.count() / group_pieces))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares(table["length"].to_numpy(), capacity)
        sequence += table["packing_group"][0].as_py() << 32
        return (table.drop_columns("packing_group").append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    keyed = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return by_group(keyed, ["packing_group"], place, f"{columns}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``; other columns are ignored) and pack all pieces."""
    return pack(staged(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """:func:`pack_documents` with ``ids``, each piece's token ids: all that a training run reads.

    The ids of a sequence are those of its pieces by ``offset``.  Texts are
    tokenised once; only sizes are packed, and the ids join their places.
    """
    end = np.uint32(end_id).tobytes()

    def encode(batches):
        ids_of = encoder(tokenizer).encode
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                texts = [ids_of(t.as_py()) + end for t in part["text"]]
                lengths = np.array([len(t) // 4 for t in texts])
                pieces = -(-lengths // capacity)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(capacity, np.repeat(lengths, pieces) - piece * capacity)
                flat = b"".join(texts)
                offsets = np.concatenate([[0], np.cumsum(length)])
                checks = [zlib.crc32(memoryview(flat)[4 * a:4 * b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))
                rows = pa.array(np.repeat(np.arange(len(texts)), pieces))
                yield pa.record_batch([part["doc_id"].take(rows), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length),
                                       pa.array(checks, pa.int64()), ids], [*PIECE_TYPES, "ids"])

    found = docs.select("doc_id", "text").mapInArrow(encode, f"{PIECES}, ids array<int>")
    pieces = staged(found.withColumn("row", F.monotonically_increasing_id()), "token-ids")
    placed = pack(pieces.drop("ids"), capacity)
    return placed.join(pieces.select("row", "ids").hint("merge"), "row").drop("row")


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 4,096 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), vocabulary_path("word_bpe_49k.json"))
