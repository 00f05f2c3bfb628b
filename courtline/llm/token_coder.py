"""Compressed storage of token ids: a context-mixing range coder over independent blocks.

Each id is predicted by three contexts, mixed into one distribution that drives the range coder:

* order 0: how often the id occurs in the segment, from a table in the segment's header;
* order 1: the id that last followed the previous id in this block;
* order 2: the id that last followed the previous two ids in this block.

The weight of orders 1 and 2 is learned while coding, from how often a context with the same record
of hits was right. Every block starts with fresh contexts and carries its own crc32, so a damaged
block costs only itself. The blocks of a segment are coded in step with each other: one numpy
operation handles the same position of all of them.

Segments are rows of a Parquet table, so they are written and committed by Spark on any storage.
Segment layout, little-endian: magic ``CMR1``, header length (u32), zlib-compressed JSON header, then
the blocks' 32-bit code words one block after another.
"""

from __future__ import annotations

import base64
import json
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

MAGIC = b"CMR1"
#: Ids in a block. Contexts start afresh with each block.
BLOCK_IDS = 1024
#: Ids in a segment, the unit of memory in a task.
SEGMENT_IDS = 8_000_000
#: Id appended to every document.
END_ID = 2

#: Precision of the mixed distribution and of the order-0 table.
TOTAL_BITS, TABLE_BITS = 24, 18
#: Contexts of one order in a block (a power of two) and lengths of a record of hits told apart.
CONTEXTS, RECORD = 1024, 4
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
U = np.uint64


class Predictor:
    """The adaptive orders 1 and 2 of many blocks, one position at a time."""

    def __init__(self, blocks: int):
        lanes = np.arange(blocks)
        self.lanes = [lanes * CONTEXTS, (blocks + lanes) * CONTEXTS]
        self.record_lanes = [lanes * RECORD, (blocks + lanes) * RECORD]
        #: For each context the id that followed last, and above its 20 bits how often in a row that was right.
        self.followers = np.zeros(2 * blocks * CONTEXTS, np.int32)
        #: For each block, order and record of hits, how often the next prediction was right, of 65,536.
        self.rates = np.concatenate([np.tile(np.array(start, np.int64), blocks) for start in
                                     ([600, 6000, 20000, 40000], [2000, 20000, 40000, 55000])])
        self.previous = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Predicted ids of order 1 and 2 and their weights out of ``2 ** TOTAL_BITS``."""
        mixed = self.previous * 40503
        self.cells = [self.lanes[0] + (mixed >> 4 & CONTEXTS - 1),
                      self.lanes[1] + (mixed + self.before >> 3 & CONTEXTS - 1)]
        found = [self.followers.take(cells) for cells in self.cells]
        self.guesses, self.hits = [x & ID_MASK for x in found], [x >> ID_BITS for x in found]
        self.slots = [lanes + hits for lanes, hits in zip(self.record_lanes, self.hits)]
        self.weights = [self.rates.take(slots) for slots in self.slots]
        second = self.weights[1] * 200
        first = ((1 << TOTAL_BITS) - (1 << TABLE_BITS) - second) * self.weights[0] >> 16
        return self.guesses[0], self.guesses[1], first, second

    def update(self, ids: np.ndarray) -> None:
        for cells, guess, hits, slots, rate in zip(self.cells, self.guesses, self.hits, self.slots, self.weights):
            hit = guess == ids
            self.rates[slots] = rate + (hit * 65000 - rate >> 5)
            self.followers[cells] = ids + (np.minimum(hits + 1, RECORD - 1) * hit << ID_BITS)
        self.before, self.previous = self.previous, ids


def _table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their shares of ``2 ** TABLE_BITS``, each at least one."""
    values, counts = np.unique(ids, return_counts=True)
    room = (1 << TABLE_BITS) - len(values)
    if room < 0:
        raise ValueError(f"a segment may hold at most {1 << TABLE_BITS} distinct ids")
    shares = 1 + counts * room // counts.sum()
    shares[np.argmax(counts)] += (1 << TABLE_BITS) - shares.sum()
    return values, shares


def encode_ids(ids: np.ndarray, block: int = BLOCK_IDS) -> tuple[dict, bytes]:
    """Header fields and code words of one segment's ids."""
    if not len(ids):
        return {"n": 0}, b""
    values, shares = _table(ids)
    starts = np.zeros(int(values[-1]) + 2, np.int64)
    starts[values + 1] = shares
    starts = np.cumsum(starts)
    steps = min(block, len(ids))
    blocks = -(-len(ids) // steps)
    padded = np.concatenate([ids, np.full(blocks * steps - len(ids), ids[-1])]).reshape(blocks, steps)
    by_step = np.ascontiguousarray(padded.T).astype(np.int64)
    model, lanes = Predictor(blocks), np.arange(blocks)
    low, width = np.zeros(blocks, U), np.full(blocks, 2**64 - 1, U)
    words, sizes = np.zeros((blocks, steps + 2), np.uint32), np.zeros(blocks, np.int64)

    def carry(over: np.ndarray) -> None:
        at = sizes[over] - 1
        while len(over):
            words[over, at] += np.uint32(1)
            more = words[over, at] == 0
            over, at = over[more], at[more] - 1

    for step in range(steps):
        now = by_step[step]
        one, two, first, second = model.predict()
        rest = (1 << TOTAL_BITS) - first - second
        base, end = rest * starts.take(now) >> TABLE_BITS, rest * starts.take(now + 1) >> TABLE_BITS
        start = base + first * (one < now) + second * (two < now)
        share = end - base + first * (one == now) + second * (two == now)
        unit = width >> U(TOTAL_BITS)
        moved = low + unit * start.astype(U)
        carry(np.flatnonzero(moved < low))
        low, width = moved, unit * share.astype(U)
        small = np.flatnonzero(width < U(1 << 32))
        words[small, sizes[small]] = low[small] >> U(32)
        sizes[small] += 1
        low[small] <<= U(32)
        width[small] <<= U(32)
        model.update(now)
    for _ in range(2):
        words[lanes, sizes] = low >> U(32)
        sizes += 1
        low <<= U(32)
    checks = [zlib.crc32(row.astype("<u4").tobytes()) for row in padded]
    pack = lambda x, kind: base64.b64encode(np.asarray(x).astype(kind).tobytes()).decode()
    header = {"n": len(ids), "steps": steps, "values": pack(np.diff(values, prepend=0), "<u4"), "shares": pack(shares, "<u4"),
              "sizes": pack(sizes, "<u4"), "crc32": pack(checks, "<u4")}
    return header, words[np.arange(steps + 2) < sizes[:, None]].astype("<u4").tobytes()


def decode_ids(header: dict, code: bytes) -> np.ndarray:
    """The ids of one segment; raises ValueError where a block fails its checksum."""
    if not header["n"]:
        return np.zeros(0, np.int64)
    unpack = lambda key: np.frombuffer(base64.b64decode(header[key]), "<u4").astype(np.int64)
    values, shares, sizes, steps = np.cumsum(unpack("values")), unpack("shares"), unpack("sizes"), header["steps"]
    starts = np.zeros(int(values[-1]) + 2, np.int64)
    starts[values + 1] = shares
    starts, owner = np.cumsum(starts), np.repeat(values, shares)
    blocks = len(sizes)
    words = np.concatenate([np.frombuffer(code, "<u4"), np.zeros(2, np.uint32)]).astype(U)
    at = np.cumsum(sizes) - sizes
    value = words[at] << U(32) | words[at + 1]
    at += 2
    model, width, out = Predictor(blocks), np.full(blocks, 2**64 - 1, U), np.zeros((steps, blocks), np.int64)
    for step in range(steps):
        one, two, first, second = model.predict()
        rest = (1 << TOTAL_BITS) - first - second
        unit = width >> U(TOTAL_BITS)
        slot = np.minimum(value // unit, U((1 << TOTAL_BITS) - 1)).astype(np.int64)
        swap = one > two
        near, far = np.where(swap, two, one), np.where(swap, one, two)
        same = one == two
        near_weight = np.where(same, first + second, np.where(swap, second, first))
        far_weight = np.where(same, 0, np.where(swap, first, second))
        base = lambda ids: rest * starts.take(ids, mode="clip") >> TABLE_BITS
        near_start, near_end = base(near), base(near + 1) + near_weight
        far_start, far_end = base(far) + near_weight, base(far + 1) + near_weight + far_weight
        plain = slot - near_weight * (slot >= near_end) - far_weight * (slot >= far_end)
        ids = owner.take((((plain + 1) << TABLE_BITS) - 1) // rest, mode="clip")
        ids = np.where((slot >= far_start) & (slot < far_end), far, ids)
        ids = np.where((slot >= near_start) & (slot < near_end), near, ids)
        low_end, high_end = rest * starts.take(ids) >> TABLE_BITS, rest * starts.take(ids + 1) >> TABLE_BITS
        start = low_end + first * (one < ids) + second * (two < ids)
        share = high_end - low_end + first * (one == ids) + second * (two == ids)
        value = value - unit * start.astype(U)
        width = unit * share.astype(U)
        small = np.flatnonzero(width < U(1 << 32))
        value[small] = value[small] << U(32) | words[np.minimum(at[small], len(words) - 1)]
        at[small] += 1
        width[small] <<= U(32)
        out[step] = ids
        model.update(ids)
    out = np.ascontiguousarray(out.T)
    for block, (row, check) in enumerate(zip(out, unpack("crc32"))):
        if zlib.crc32(row.astype("<u4").tobytes()) != check:
            raise ValueError(f"block {block} of a token segment is damaged")
    return out.reshape(-1)[:header["n"]]


def write_segment(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """One segment that holds whole documents: their ids, in order, with the documents' names and lengths."""
    header, code = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
    header |= {"doc_ids": doc_ids, "lengths": [len(x) // 4 for x in ids]}
    packed = zlib.compress(json.dumps(header).encode())
    return MAGIC + len(packed).to_bytes(4, "little") + packed + code


def read_segment(segment: bytes) -> tuple[list[int | None], list[bytes]]:
    """Document names and each document's ids (little-endian unsigned 32-bit) of one segment."""
    if segment[:4] != MAGIC:
        raise ValueError("not a token segment")
    end = 8 + int.from_bytes(segment[4:8], "little")
    header = json.loads(zlib.decompress(segment[8:end]))
    ids, edges = decode_ids(header, segment[end:]).astype("<u4").tobytes(), np.cumsum([0, *header["lengths"]]) * 4
    return header["doc_ids"], [ids[a:b] for a, b in zip(edges, edges[1:])]


def write_token_table(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID,
                      out_path: str | None = None) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending ``doc_id`` order as coded segments.

    Returns the written table: ``part``, ``segment`` (its order within the part), ``n`` (ids in it) and
    ``code``. Null and empty texts hold ``end_id`` alone; rows that repeat an id are all kept; rows
    without an id come first. An empty table gives no segments.
    """
    encoder = shared_encoder(spark, tokenizer)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        names, held, size, segment = [], [], 0, 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"part": part, "segment": segment, "n": size, "code": write_segment(names, held)}],
                                              schema=pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n", pa.int64()), ("code", pa.binary())]))

        for batch in slices(batches):
            names += batch.column("doc_id").to_pylist()
            new = [ids + end for ids in encoder.value.encode(batch.column("text").to_pylist())]
            held += new
            size += sum(map(len, new)) // 4
            if size >= SEGMENT_IDS:
                yield row()
                names, held, size, segment = [], [], 0, segment + 1
        if held:
            yield row()

    ordered = whole_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(spark, ordered.mapInArrow(code, "part int, segment int, n long, code binary"), "token_segments", out_path)


TOKENS_DDL = "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
TOKENS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                    ("ids", pa.binary())])


def read_token_table(segments: DataFrame) -> DataFrame:
    """Every document's ids from written segments, with ``start``, the ids of all documents before it."""
    sizes = segments.select("part", "segment", "n").selectExpr("part * 1048576L + segment AS place", "n")
    before = starts_of_parts(sizes, "place", "n")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            names, ids = read_segment(row["code"])
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            starts = before[row["part"] * 1048576 + row["segment"]] + np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(starts), pa.array(lengths), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], schema=TOKENS)

    return segments.select("part", "segment", "code").mapInArrow(decode, TOKENS_DDL)


def coded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of every document as coded segments and read them back; one row for each document."""
    return read_token_table(write_token_table(spark, documents(spark, data_dir))).drop("ids")
