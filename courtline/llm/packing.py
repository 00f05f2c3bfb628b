"""Packing of tokenised documents into training sequences by concatenating and cutting.

All documents form one stream of ids, cut every ``length`` ids. Two passes find the cuts without a
global sort: the first encodes the texts and notes each document's start within its partition, the
second adds the ids of all partitions before it and cuts at multiples of ``length``. Only the last
sequence needs padding. Each piece is a boundary record that says where its ids lie.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from courtline.llm.bpe import shared_encoder
from courtline.llm.common import documents, slices, starts_of_parts, whole_texts
from courtline.plans.storage import materialize
from courtline.tasks import ship_by_value

ship_by_value(__name__)

#: Ids in a sequence.
SEQUENCE_LENGTH = 2048
#: Id that ends a document.
END_ID = 1

ENCODED = "part int, local_start long, doc_id long, ids binary"
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
PIECES_DDL = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH,
         end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document that lies in one sequence.

    ``ids`` holds the piece's ids (little-endian unsigned 32-bit), ``start`` the ids of the document
    before it, ``sequence_id`` and ``offset`` its place. Every document ends with ``end_id``, so an
    empty or null text is one piece of one id; repeated rows are packed each on their own.
    An empty table gives no rows.
    """
    encoder = shared_encoder(spark, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            ids = [found + end for found in encoder.value.encode(batch.column("text").to_pylist())]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            starts = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), batch.column("doc_id"),
                 pa.array([_narrow(x) for x in ids], pa.binary())], ["part", "local_start", "doc_id", "ids"])

    encoded = materialize(spark, whole_texts(docs).mapInArrow(encode, ENCODED), "encoded_texts")
    sizes = encoded.selectExpr("part", "int((length(ids) - 1) / if(substr(ids, 1, 1) = X'02', 2, 4)) AS n")
    before = starts_of_parts(sizes, "part", "n")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows: list[tuple] = []
            for part, local, doc_id, packed in zip(*(column.to_pylist() for column in batch.columns)):
                ids, first = _widen(packed), before[part] + local
                count = len(ids) // 4
                edges = [0, *range(length - first % length, count, length), count]
                for start, stop in zip(edges, edges[1:]):
                    piece = ids[4 * start:4 * stop]
                    rows.append((doc_id, start, stop - start, zlib.crc32(piece), count, (first + start) // length,
                                 (first + start) % length, piece))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return encoded.mapInArrow(cut, PIECES_DDL)


def _narrow(ids: bytes) -> bytes:
    """Ids with their width in front: two bytes each where all fit, else four."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max(initial=0) < 65536 else b"\x04" + ids


def _widen(packed: bytes) -> bytes:
    return packed[1:] if packed[0] == 4 else np.frombuffer(packed, "<u2", offset=1).astype("<u4").tobytes()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document of the table into sequences of 2,048 ids; one row for each piece."""
    return pack(spark, documents(spark, data_dir)).drop("ids")
