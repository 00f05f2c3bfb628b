"""Document fingerprints that add up: homomorphic multiset hashes of paragraphs.

A paragraph (a line that is not blank) is hashed to a vector, and a document's fingerprint is the sum
of its paragraphs' vectors modulo powers of two. So the order of paragraphs does not matter, and adding
or subtracting a vector inserts or deletes a paragraph without the rest of the text.

The vector has two parts. ``EXACT`` lanes modulo 2**64 come from a cryptographic hash of the whole
paragraph and decide equality. ``LOOSE`` lanes modulo 2**32 count the paragraph's eight-byte shingles
with random signs; the cosine of two such sums estimates how much text two documents share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.common import documents, slices, whole_texts
from courtline.tasks import ship_by_value

ship_by_value(__name__)

#: Lanes of each part, and bytes in a shingle. Eight bits of a shingle's hash choose its lane and sign.
EXACT, LOOSE, SHINGLE = 8, 128, 8


def text_vector(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Exact and loose lanes of a text; they wrap around at their powers of two."""
    lines = [line for line in text.encode("utf-8", "surrogatepass").split(b"\n") if line.strip()]
    if not lines:
        return np.zeros(EXACT, np.uint64), np.zeros(LOOSE, np.uint32)
    hashes = b"".join([hashlib.blake2b(line, digest_size=8 * EXACT).digest() for line in lines])
    exact = np.frombuffer(hashes, "<u8").reshape(-1, EXACT).sum(axis=0, dtype=np.uint64)
    # Zero bytes after each line keep its shingles apart from the next line's.
    data = np.frombuffer((b"\0" * SHINGLE).join(lines) + b"\0" * SHINGLE, np.uint8)
    shingles = np.ndarray(len(data) - SHINGLE + 1, "<u8", data, strides=(1,))
    inside = (data[:1 - SHINGLE] != 0) & (data[SHINGLE - 1:] != 0)
    lengths = np.array([len(line) for line in lines])
    starts = np.cumsum(lengths + SHINGLE) - lengths - SHINGLE
    inside[starts[lengths < SHINGLE]] = True  # a short line is one shingle
    mixed = shingles[inside] * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(56)
    counts = np.bincount(mixed.astype(np.int64), minlength=2 * LOOSE)
    return exact, (counts[:LOOSE] - counts[LOOSE:]).astype(np.uint32)


def pack_fingerprint(exact: np.ndarray, loose: np.ndarray) -> str:
    return base64.b64encode(exact.astype("<u8").tobytes() + loose.astype("<u4").tobytes()).decode()


def unpack_fingerprint(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = base64.b64decode(fingerprint)
    return np.frombuffer(data, "<u8", EXACT), np.frombuffer(data, "<u4", LOOSE, 8 * EXACT)


def fingerprint(text: str) -> str:
    """Fingerprint of a whole text."""
    return pack_fingerprint(*text_vector(text))


def insert(whole: str, part: str) -> str:
    """Fingerprint after the paragraphs of ``part`` (a fingerprint) are added to ``whole``."""
    return pack_fingerprint(*(a + b for a, b in zip(unpack_fingerprint(whole), unpack_fingerprint(part))))


def delete(whole: str, part: str) -> str:
    """Fingerprint after the paragraphs of ``part`` (a fingerprint) are taken out of ``whole``."""
    return pack_fingerprint(*(a - b for a, b in zip(unpack_fingerprint(whole), unpack_fingerprint(part))))


def likeness(one: str, other: str) -> float:
    """Estimated share of common text, 0 to 1; exactly 1 for equal fingerprints. Its error is about 0.09."""
    if one == other:
        return 1.0
    a, b = (unpack_fingerprint(x)[1].view(np.int32).astype(float) for x in (one, other))
    norm = np.sqrt((a @ a) * (b @ b))
    return float(min(1.0, max(0.0, a @ b / norm))) if norm else 0.0


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``fingerprint`` of every row; blank texts share the zero fingerprint."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], ["doc_id", "text", "fingerprint"])

    return whole_texts(docs).mapInArrow(add, "doc_id long, text string, fingerprint string")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document with the next lower ``doc_id``; after the lowest comes the highest.

    Ids are cut into ranges of about equal size, four for each shuffle partition, and the highest document
    of each range also joins the range above it, so no task orders the whole table. ``doc_id`` must be unique.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    cutter = Bucketizer(splits=[-np.inf, *sorted({0.0, *edges}), np.inf], inputCol="as_double", outputCol="range")
    cut = cutter.transform(docs.withColumn("as_double", F.col("doc_id").cast("double"))).drop("as_double")
    tops = sorted(tuple(row) for row in cut.groupBy("range").agg(F.max("doc_id")).collect())
    above = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    guests = spark.createDataFrame(above, "top long, above double")
    placed = cut.join(F.broadcast(guests), F.col("doc_id") == F.col("top"), "left").select(
        *docs.columns, F.explode(F.array_compact(F.array(
            F.struct("range", F.lit(False).alias("guest")),
            F.when(F.col("top").isNotNull(), F.struct(F.col("above").alias("range"), F.lit(True).alias("guest")))))).alias("place"))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.desc("doc_id"))
    return (placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
            .where("NOT place.guest").drop("place"))


EDITED_DDL = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Compare each document with an edited copy, whose last third is the start of the next document, and with that next document.

    The next document is the one with the next lower ``doc_id``. Null texts count as empty; an empty
    table gives no rows; ``doc_id`` must be unique and not null.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, own, after, beyond in zip(*(column.to_pylist() for column in batch.columns)):
                cut = len(text) // 3
                edited = text[:len(text) - cut] + after[:cut]
                changed = own if edited == text else fingerprint(edited)
                rows.append((doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
                             likeness(own, changed), likeness(own, beyond)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], [x.split()[0] for x in EDITED_DDL.split(", ")])

    paired = with_next(with_fingerprint(docs), ["text", "fingerprint"])
    return paired.select("doc_id", "text", "fingerprint", "next_text", "next_fingerprint").mapInArrow(compare, EDITED_DDL)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its edited copy, and measure how alike they are."""
    return edited_likeness(documents(spark, data_dir))
