"""Choosing training text by importance resampling.

Two generative models over hashed word n-grams are compared: one of the target texts, one of all raw
text. A document's weight is the log ratio of its probability under the two. Adding Gumbel noise to the
weights and taking the top k samples k documents without replacement, in proportion to the ratio.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import documents, joined, mix, slices, whole_texts, word_hashes
from courtline.plans.storage import materialize
from courtline.session import table_path
from courtline.tasks import ship_by_value

ship_by_value(__name__)

#: Hash buckets of the single words, and again of the word pairs.
BUCKETS = 1 << 16
SMOOTHING = 0.2
#: Target documents that the target model learns from, however many are labelled.
TARGET_SAMPLE = 50_000
#: Share of all documents that is sampled where the caller names none.
SAMPLED_SHARE = 0.75

LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Letters, digits and bytes beyond ASCII form words; other signs form words of their own; the rest separates.
KIND = np.array([1 if b >= 128 or chr(b).isalnum() else 2 if b > 32 else 0 for b in range(256)], np.uint8)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of the texts, and the text of each."""
    data, ends = joined(texts)
    data = LOWER[data]
    words, starts, _ = word_hashes(data, KIND[data])
    owner = np.searchsorted(ends, starts)
    inside = owner[:-1] == owner[1:]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[inside]
    buckets = np.concatenate([words % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS) + np.uint64(BUCKETS)])
    return buckets.astype(np.int64), np.concatenate([owner, owner[:-1][inside]])


def log_ratio(docs: DataFrame, target_ids: list[int]) -> np.ndarray:
    """For each bucket, the log ratio of its smoothed probability in the target documents and in all of ``docs``."""
    chosen = docs.sparkSession.sparkContext.broadcast(frozenset(target_ids))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in slices(batches):
            buckets, owner = features(batch.column("text").to_pylist())
            target = np.array([x in chosen.value for x in batch.column("doc_id").to_pylist()], bool)
            totals[0] += np.bincount(buckets, minlength=2 * BUCKETS)
            totals[1] += np.bincount(buckets[target[owner]], minlength=2 * BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])], ["bucket", "n_raw", "n_target"])

    totals = np.zeros((2, 2 * BUCKETS))
    counted = whole_texts(docs).mapInArrow(count, "bucket long, n_raw long, n_target long")
    for bucket, raw, target in counted.groupBy("bucket").agg(F.sum("n_raw"), F.sum("n_target")).collect():
        totals[:, bucket] = raw, target
    parts = (totals + SMOOTHING).reshape(2, 2, BUCKETS)
    logs = np.log(parts / parts.sum(axis=2, keepdims=True))
    return (logs[1] - logs[0]).reshape(-1)


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float | None:
    """The exact k-th largest value of a column without a sort: count in bins, then again inside the bin that holds it.

    None where there are fewer than ``k`` values or ``k`` is not positive. At most ``bins`` counts reach the driver at a time.
    """
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    if low is None or k < 1 or rows.where(value.isNotNull()).count() < k:
        return None
    while low < high:
        place = F.least(F.lit(bins - 1), F.floor((value - low) / (high - low) * bins)).alias("bin")
        counts = rows.where(value.between(low, high)).groupBy(place).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(counts.collect(), key=lambda row: -row.bin):
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def importance_sample(docs: DataFrame, target_ids: list[int], share: float = SAMPLED_SHARE, seed: int = 17) -> DataFrame:
    """Weight every document and sample ``share`` of them.

    Returns ``doc_id``, ``log_weight`` (log of target over raw probability of the whole text),
    ``sample_key`` (weight plus Gumbel noise that depends on id and seed alone) and ``selected``. Empty and
    null texts have weight 0; rows that repeat a document tie and are selected together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(log_ratio(docs, target_ids))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, owner = features(batch.column("text").to_pylist())
            weights = np.bincount(owner, shared.value[buckets], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = whole_texts(docs).mapInArrow(weigh, "doc_id long, log_weight double").withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
    weighed = materialize(docs.sparkSession, weighed, "importance_weights")
    edge = kth_largest(weighed, "sample_key", math.ceil(share * weighed.count()))
    return weighed.withColumn("selected", F.col("sample_key") >= edge if edge is not None else F.lit(False))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents so that they resemble those labelled good and not toxic.

    As large a share of all documents is sampled as these have among the labelled ones; without labels, none.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("wanted")).where("wanted IS NOT NULL")
    labelled, wanted = labels.agg(F.count("*"), F.count_if("wanted")).first()
    share = TARGET_SAMPLE / max(1, wanted)
    chosen = labels.where("wanted").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * TARGET_SAMPLE)
    return importance_sample(documents(spark, data_dir), [row.doc_id for row in chosen.collect()], wanted / max(1, labelled))
