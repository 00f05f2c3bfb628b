"""Shared helpers of the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.storage import materialize
from courtline.session import table_path
from courtline.tasks import ship_by_value

ship_by_value(__name__)

#: Rows handled at a time inside a task; whole texts of this many documents are in memory at once.
ROWS_AT_ONCE = 512


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` (string, null as empty), and nothing else."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def id_remainder(doc_id: Column | str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a split that no reordering changes."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % modulus


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of at most ``rows`` rows, so that memory does not follow batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(column: pa.Array, rows: int = ROWS_AT_ONCE) -> Iterator[list[str | None]]:
    """The texts of a long Arrow column, ``rows`` at a time."""
    for start in range(0, len(column), rows):
        yield column.slice(start, rows).to_pylist()


class Shared:
    """An object that all tasks read, held by each Python worker between its tasks.

    A broadcast refers to classes by name, which executors may not have installed; here they travel
    with the object. What a task changes in the object stays in that worker.
    """

    def __init__(self, spark: SparkSession, value: object):
        self.held = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self):
        held = self.held.value
        if "value" not in held:
            held["value"] = cloudpickle.loads(held.pop("packed"))
        return held["value"]


def starts_of_parts(counts: DataFrame, part: str, size: str) -> dict[int, int]:
    """Running total of ``size`` before each part, in ascending order of ``part``.

    ``counts`` may hold several rows for a part. One number for each partition reaches the driver.
    """
    total, starts = 0, {}
    for row in sorted(counts.groupBy(part).agg(F.sum(size).alias("n")).collect()):
        starts[row[0]] = total
        total += row[1]
    return starts


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all of them."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def word_hashes(data: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes, starts and ends of all words in an array of bytes.

    A word is a run of bytes of one ``kind``; bytes of kind 0 belong to none. Equal words have equal hashes wherever they stand:
    a word's hash is a difference of prefix sums of byte times power, scaled back to position 0.
    """
    edges = np.flatnonzero(np.diff(kind.astype(np.int8), prepend=0, append=0))
    outside = kind[edges[:-1]] == 0
    starts, ends = edges[:-1][~outside], edges[1:][~outside]
    if len(_POWERS[0]) < len(data) + 1:
        for i, factor in enumerate((_STEP, _BACK)):
            _POWERS[i] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data) * 5 // 4, factor)]))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[0][:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS[1][starts]), starts, ends


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with a line feed after each, and where each text ends."""
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    return (np.frombuffer(b"\n".join([*encoded, b""]), np.uint8), np.cumsum([len(x) + 1 for x in encoded]) - 1)


def look_up(rows: DataFrame, table: DataFrame, key: str, size: str) -> DataFrame:
    """Left-join ``table`` (one row for each ``key``) to ``rows``, although a few keys may hold most rows.

    ``size`` is the number of ``rows`` of each key. Keys of more than one row in a thousand, at most a
    thousand keys, are broadcast, so their rows stay where they are; the rest are joined by a shuffle.
    """
    total = table.agg(F.sum(size)).first()[0] or 0
    hot = table.where(F.col(size) * 1000 > total).select(F.col(key).alias("_hot_key"))
    marked = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    often = marked.where("_hot_key IS NOT NULL").drop("_hot_key").join(F.broadcast(table.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left_semi")), key)
    rarely = marked.where("_hot_key IS NULL").drop("_hot_key").join(table, key, "left")
    return often.unionByName(rarely)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for the pairs ``doc_id``, ``leader``.

    Each round takes the smallest root among a node and its neighbours and then that root's own root, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    ways = F.explode(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a in ("doc_id", "leader") for b in ("doc_id", "leader"))))
    edges = materialize(spark, links.select(ways.alias("e")).select("e.*").distinct(), "duplicate_edges")
    roots = materialize(spark, edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), "duplicate_roots")
    while True:
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"), F.max("root").alias("far"))
        jump = roots.select(F.col("node").alias("near"), F.col("root").alias("beyond"))
        after = materialize(spark, near.join(jump, "near").select(F.col("a").alias("node"), F.col("beyond").alias("root"), (F.col("beyond") != F.col("far")).alias("open")), "duplicate_roots")
        roots = after.select("node", "root")
        if after.where("open").isEmpty():
            return roots
