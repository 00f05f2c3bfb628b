"""Near-duplicate detection with Order MinHash and banded alignment.

A text is a sequence of five-word shingles, each labelled with how often it occurred before. For every
hash function, Order MinHash samples the few labelled shingles with the smallest hashes and keeps them in
text order. Two texts share such a sample only if they have much the same shingles in the same order, so
the sketch follows edit similarity, not just the set of words.

Texts that share a sample are candidates. An alignment of their shingle sequences decides: similar are
texts whose longest common subsequence is at least 0.8 of all shingles of both. As that bounds how far
the sequences can shift against each other, only a band around the diagonal is aligned.

Leaders of each group of candidates are aligned with all others first. Between texts that no chain of links
connects by then, parity sketches rule out most pairs, and all others are aligned too: no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import components, documents, joined, look_up, mix, slices, whole_texts, word_hashes
from courtline.llm.shingle_join import bands_of, bits, link_groups
from courtline.plans.storage import materialize
from courtline.tasks import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5
PERCENT = 80
SIMILARITY = PERCENT / 100
#: Hash functions and shingles in each sample. At a similarity of 0.8 a pair is missed less than once in a thousand.
SAMPLES, SAMPLED = 40, 8
#: Texts of fewer shingles are also sampled in this way, as a large sample takes in most of a short text.
SHORT_SHINGLES, SHORT_SAMPLES, SHORT_SAMPLED = 64, 16, 4
#: And texts of very few shingles in this way too.
TINY_SHINGLES, TINY_SAMPLES, TINY_SAMPLED = 12, 12, 2
#: Leaders that each bucket has in turn before all texts not yet connected are compared.
ROUNDS = 2
#: Pairs of one text that are aligned in one task's group.
PAIRS_TOGETHER = 64

WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
SEEDS = mix(np.arange(1, SAMPLES + SHORT_SAMPLES + TINY_SAMPLES + 1, dtype=np.uint64))[:, None]


def shingles(texts: list[str]) -> list[np.ndarray]:
    """Hashes of each text's shingles in text order. A text of one to four words is one shingle."""
    data, ends = joined(texts)
    data = LOWER[data]
    words, starts, _ = word_hashes(data, WORD[data])
    edges = np.searchsorted(starts, [0, *ends])
    rolled = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        rolled[:len(words) - k] = mix(rolled[:len(words) - k] + words[k:] + np.uint64(k))
    out = []
    for a, b in zip(edges, edges[1:]):
        if b - a >= SHINGLE_WORDS or a == b:
            out.append(rolled[a:max(a, b - SHINGLE_WORDS + 1)])
        else:
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole + words[k])
            out.append(whole)
    return out


def label_occurrences(sequence: np.ndarray) -> np.ndarray:
    """Tell repeated shingles apart: each occurrence after the first gets a hash of its own."""
    order = np.argsort(sequence, kind="stable")
    ordered = sequence[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    if len(first) == len(sequence):
        return sequence
    seen = np.empty(len(sequence), np.uint64)
    seen[order] = np.arange(len(sequence)) - np.repeat(first, np.diff(np.append(first, len(sequence))))
    return np.where(seen == 0, sequence, mix(sequence + seen * np.uint64(0x9E3779B97F4A7C15)))


def sketch(sequence: np.ndarray) -> list[int]:
    """Hashes of the text's ordered samples, one for each hash function."""
    labelled, out = label_occurrences(sequence), []
    families = [(SEEDS[:SAMPLES], SAMPLED), (SEEDS[SAMPLES:-TINY_SAMPLES], SHORT_SAMPLED), (SEEDS[-TINY_SAMPLES:], TINY_SAMPLED)]
    for seeds, size in families[:1 + (len(sequence) < SHORT_SHINGLES) + (len(sequence) < TINY_SHINGLES)]:
        size = min(size, len(labelled))
        hashed = (labelled ^ seeds) * np.uint64(0xBF58476D1CE4E5B9)
        hashed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
        places = np.sort(np.argpartition(hashed, size - 1, axis=1)[:, :size], axis=1)
        total = seeds[:, 0]
        for column in labelled[places].T:
            total = mix(total + column)
        out += total.view(np.int64).tolist()
    return out


def similar(one: np.ndarray, other: np.ndarray, threshold: float = SIMILARITY) -> bool:
    """Whether the longest common subsequence is at least ``threshold`` of the shingles of both sequences.

    Aligned bit-parallel: a row of the alignment table within the band is one integer, in which a zero bit
    marks where the common subsequence grows.
    """
    if len(one) < len(other):
        one, other = other, one
    need = threshold * (len(one) + len(other)) / (1 + threshold) - 1e-9
    if len(other) < need or not len(other):
        return False
    if np.array_equal(one, other):
        return True
    if len(np.intersect1d(label_occurrences(one), label_occurrences(other), assume_unique=True)) < need:
        return False  # no alignment matches more than the shingles in common
    band = int(len(one) - need) + 1
    places: dict[int, list[int]] = {}
    for place, value in enumerate(one.tolist()):
        places.setdefault(value, []).append(place)
    width = 2 * band + 1
    full, row, low, length = (1 << width) - 1, (1 << width) - 1, -band, 0
    for step, value in enumerate(other.tolist()):
        if step:
            length += not row & 1
            row, low = row >> 1 | 1 << width - 1, low + 1
        match = 0
        for place in places.get(value, ()):
            if low <= place < low + width:
                match |= 1 << place - low
        if match:
            both = row & match
            row = (row + both | row - both) & full
    return length + width - row.bit_count() >= need


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words_key`` (equal for texts of equal words, null without words) and ``samples`` of every row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shingles(batch.column("text").to_pylist())
            keys = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(
                [sketch(x) if len(x) else [] for x in found], pa.list_(pa.int64()))], ["doc_id", "words_key", "samples"])

    return whole_texts(docs).mapInArrow(add, "doc_id long, words_key binary, samples array<long>")


def aligned(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``doc_id``, ``leader`` whose texts are similar. A leader of many pairs is spread over groups of a bounded size."""
    sizes = pairs.groupBy("leader").agg(F.ceil(F.count("*") / PAIRS_TOGETHER).alias("groups"))
    grouped = pairs.join(sizes, "leader").withColumn("part", F.pmod(F.xxhash64("doc_id"), "groups"))
    leaders = sizes.join(texts.withColumnRenamed("doc_id", "leader"), "leader").select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), F.col("text").alias("leader_text"))
    both = grouped.join(texts, "doc_id").join(leaders, ["leader", "part"]).select("doc_id", "leader", "text", "leader_text")
    # Few bytes, much work: an explicit number of partitions keeps adaptive execution from joining them into one task.
    both = both.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, PAIRS_TOGETHER):
            one, other = (shingles(batch.column(name).to_pylist()) for name in ("text", "leader_text"))
            kept = pa.array([similar(a, b) for a, b in zip(one, other)], pa.bool_())
            yield batch.select(["doc_id", "leader"]).filter(kept)

    return both.mapInArrow(check, "doc_id long, leader long")


def parity_sketches(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``band``, ``size`` and ``bits`` of each text, a row for each band of sizes in which it can meet similar ones."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), shingles(batch.column("text").to_pylist())):
                labelled = label_occurrences(found)
                rows += [(doc_id, low, len(found), bits(labelled, high)) for low, high in bands_of(len(found), PERCENT)]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])], ["doc_id", "band", "size", "bits"])

    return texts.mapInArrow(add, "doc_id long, band long, size long, bits binary")


def connect_rest(shared: DataFrame, middle: DataFrame, texts: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all linked texts, once every pair in a bucket is decided or connected by ``links`` and those found here."""
    spark, roots = shared.sparkSession, components(links)
    placed = shared.select("bucket", "doc_id").join(roots, F.col("doc_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "doc_id"))
    apart = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rest = materialize(spark, shared.select("bucket", "doc_id").join(apart.select("bucket"), "bucket", "left_semi"), "open_buckets")
    if rest.isEmpty():
        return roots
    known = materialize(spark, parity_sketches(texts.join(rest, "doc_id", "left_semi")).join(middle, "doc_id"), "parity_sketches")
    met = rest.join(known.select("doc_id", "band"), "doc_id")
    # Near copies share many samples. Buckets in which the very same texts met count once.
    same = met.groupBy("bucket", "band").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("all")).where("members > 1")
    groups = met.join(same, ["bucket", "band"]).select("doc_id", "band", "members", F.xxhash64("band", "all").alias("bucket")).distinct()
    return link_groups(materialize(spark, groups, "open_groups"), known, lambda pairs: aligned(pairs, texts), PERCENT, links, roots)


def near_duplicates(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: the smallest ``doc_id`` that chains of similar texts lead to.

    Texts of equal words are one text from the start, so copies cost no comparison. Within a bucket of texts
    that share a sample, a leader is compared with all others: the text that shares most samples with others,
    as it lies nearest to the middle of its group. Of the texts unlike it, one leads the next round and is again
    compared with all. After ``rounds`` leaders most similar texts are connected. Every pair of a bucket that is
    not is then decided as well, so the classes do not depend on who led.

    Texts without words (null, empty or signs only) are classes of their own. ``doc_id`` should be unique;
    rows that repeat an id share a class. An empty table gives no rows.
    """
    spark = docs.sparkSession
    drawn = materialize(spark, sketches(docs), "order_minhash")
    worded = drawn.where("words_key IS NOT NULL")
    copies = materialize(spark, worded.groupBy("words_key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("n"), F.min_by("samples", "doc_id").alias("samples")), "distinct_texts")
    places = copies.select(F.col("rep").alias("doc_id"), F.explode("samples").alias("bucket")).distinct()
    shared = places.join(places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")
    shared = materialize(spark, shared, "shared_samples")
    middle = shared.groupBy("doc_id").agg(F.sum("n").alias("near"))
    members = waiting = materialize(spark, shared.join(middle, "doc_id").select("bucket", "doc_id", "near"), "sample_buckets")
    texts = materialize(spark, whole_texts(docs).join(middle, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate_texts")
    links = None
    for turn in range(rounds):
        if turn:
            led = waiting.join(leaders, "bucket").where("doc_id != leader")
            waiting = materialize(spark, led.join(found, ["doc_id", "leader"], "left_anti").select("bucket", "doc_id", "near"), "waiting_members")
            members = members.join(waiting.select("bucket").distinct(), "bucket", "left_semi")
        leaders = waiting.groupBy("bucket").agg(F.max(F.struct("near", "doc_id"))["doc_id"].alias("leader"))
        pairs = members.join(leaders, "bucket").where("doc_id != leader").select("doc_id", "leader").distinct()
        found = materialize(spark, aligned(materialize(spark, pairs, "candidate_pairs"), texts), "similar_pairs")
        links = found if links is None else links.union(found)
    roots = connect_rest(shared, middle, texts, links)
    classes = copies.join(roots, F.col("rep") == F.col("node"), "left").select("words_key", "n", F.coalesce("root", "rep").alias("rep"))
    found = look_up(drawn.select("doc_id", "words_key"), materialize(spark, classes, "text_classes"), "words_key", "n")
    return found.select("doc_id", F.coalesce("rep", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each class the row with the smallest ``doc_id`` stays.

    Of rows that repeat an id one stays. Rows without an id cannot be told apart and all stay.
    """
    kept = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the near-duplicates among all documents; one row for each document with the class it belongs to."""
    return near_duplicates(documents(spark, data_dir))
