"""Language-model scores of documents: prediction by partial matching over bytes, next to a word baseline.

The model is a trie of byte contexts. A byte is coded in the longest context known to the trie; if it was
never seen there, an escape is coded and the next shorter context decides, without the bytes that the
longer one had ruled out (symbol exclusion). A document's score is the log10 probability of its bytes
and its end.

The trie holds every string of the training texts, so it grows with them and is never in one place. A byte's
probability depends only on the string of bytes that ends at it. Each distinct string is therefore scored once,
in the part of the trie that holds its contexts, and the texts look their strings up.

The baseline gives each word its smoothed share of the training words. Frequent strings and words are looked
up in memory; all others in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import Shared, documents, id_remainder, slices, word_hashes
from courtline.plans.storage import materialize
from courtline.tasks import ship_by_value

ship_by_value(__name__)

#: Longest context in bytes.
ORDER = 5
#: Bytes of the strings that every part of the trie holds. There are few of them, as an alphabet has few letters.
SHORT = 3
#: Distinct strings in one part of the trie.
PART_STRINGS = 1 << 17
#: Most strings, and most words, that are looked up in memory.
FREQUENT = 1 << 20
#: Distinct strings and words that a counting task holds before it hands them on.
HELD_COUNTS = 4_000_000
#: Byte that ends a text and stands for everything before it; UTF-8 never holds it.
END = 0xFF

LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = np.array([b not in (32, 9, 10, 11, 12, 13, END) for b in range(256)], np.uint8)
EMPTY = np.uint64(2**64 - 1)


def read(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``ORDER + 1`` bytes that end at each coded byte, the text of each, word hashes, and the text of each word."""
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = LOWER[np.frombuffer(b"".join([bytes([END]) * ORDER, *(x + bytes([END]) * (ORDER + 1) for x in encoded)]), np.uint8)]
    sizes = np.array([len(x) + 1 for x in encoded], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    places = np.arange(len(owner)) + ORDER * (owner + 1)
    strings = np.zeros(len(owner), np.uint64)
    for back in range(ORDER, -1, -1):
        strings = strings << np.uint64(8) | data[places - back]
    words, starts, _ = word_hashes(data, WORD[data])
    return strings, owner, words, np.searchsorted(np.cumsum(sizes + ORDER), starts - ORDER, side="right")


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def count_keys(docs: DataFrame) -> DataFrame:
    """``kind`` (0: byte string, 1: word), ``key``, ``n`` in training texts and ``uses`` in all texts.

    ``docs`` has ``text`` and ``held_out``. Words are counted in training texts only; the end of a text is the word 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[], [], []]  # strings and words of training texts, strings of the others

        def merge(pool: int) -> tuple[np.ndarray, np.ndarray]:
            return add_up(*(np.concatenate(x) for x in zip(*held[pool])))

        def rows() -> Iterator[pa.RecordBatch]:
            for pool in range(3):
                if held[pool]:
                    keys, counts = merge(pool)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), pool % 2, np.int32)), pa.array(keys.view(np.int64)),
                                                      pa.array(counts * (pool < 2)), pa.array(counts)], ["kind", "key", "n", "uses"])
                    held[pool] = []

        for batch in slices(batches):
            strings, owner, words, word_owner = read(batch.column("text").to_pylist())
            learned = np.array(batch.column("learned").to_pylist(), bool)
            known = learned[owner]
            for pool, keys in enumerate((strings[known], np.concatenate([words[learned[word_owner]], np.zeros(learned.sum(), np.uint64)]), strings[~known])):
                held[pool].append(np.unique(keys, return_counts=True))
                if sum(len(x) for x, _ in held[pool]) > HELD_COUNTS:
                    held[pool] = [merge(pool)]
            if sum(len(x) for pool in held for x, _ in pool) > HELD_COUNTS:
                yield from rows()
        yield from rows()

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(~F.col("held_out"), F.lit(False)).alias("learned"))
    counted = texts.mapInArrow(count, "kind int, key long, n long, uses long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


class Table:
    """An open-addressing hash table from unsigned 64-bit keys to their positions, built and read by whole arrays."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys, self.positions = np.full(1 << self.bits, EMPTY), np.zeros(1 << self.bits, np.int32)
        left, slots = np.arange(len(keys)), self.slots(keys)
        while len(left):
            free = self.keys[slots] == EMPTY
            self.keys[slots[free]] = keys[left[free]]
            placed = free & (self.keys[slots] == keys[left])
            self.positions[slots[placed]] = left[placed]
            left, slots = left[~placed], (slots[~placed] + 1) & (1 << self.bits) - 1

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 where it is not in the table."""
        slots = self.slots(keys)
        there = self.keys.take(slots)
        out = np.where(there == keys, self.positions.take(slots), -1)
        left = np.flatnonzero((there != keys) & (there != EMPTY))
        while len(left):
            slots[left] = (slots[left] + 1) & (1 << self.bits) - 1
            there = self.keys[slots[left]]
            same = there == keys[left]
            out[left[same]] = self.positions[slots[left[same]]]
            left = left[~same & (there != EMPTY)]
        return out


class Trie:
    """A part of the context trie with its escape estimates, ready to score."""

    def __init__(self, strings: tuple[np.ndarray, np.ndarray], short: tuple[np.ndarray, np.ndarray]):
        """``strings``: all training strings that share their contexts of ``SHORT`` bytes, with counts; ``short``: all strings of ``SHORT`` bytes."""
        nodes = []
        for k in range(ORDER + 1):
            keys, counts = short if k < SHORT else strings
            nodes.append(add_up(keys & np.uint64((1 << 8 * (k + 1)) - 1), counts))
        contexts = [add_up(keys >> np.uint64(8), counts) for keys, counts in nodes]
        self.nodes, self.contexts = [Table(keys) for keys, _ in nodes], [Table(keys) for keys, _ in contexts]
        self.counts = [np.log10(counts) for _, counts in nodes]
        self.total, self.escape, self.rest, self.next_escape = [], [], [], []
        shapes = []
        for k, ((strings, _), (keys, totals)) in enumerate(zip(nodes, contexts)):
            home = self.contexts[k].find(strings >> np.uint64(8))
            distinct = np.bincount(home, minlength=len(keys))
            shapes.append((totals, distinct))
            self.total.append(np.log10(totals + distinct))
            self.escape.append(_log_share(distinct, totals + distinct))
            if k:
                shorter = nodes[k - 1][1][self.nodes[k - 1].find(strings & np.uint64((1 << 8 * k) - 1))]
                up = self.contexts[k - 1].find(keys & np.uint64((1 << 8 * (k - 1)) - 1))
                below, fewer = (x[up] for x in shapes[k - 1])
                left = below - np.bincount(home, shorter, minlength=len(keys)) + fewer - distinct
                self.rest.append(np.log10(np.maximum(left, 1)))
                self.next_escape.append(_log_share(fewer - distinct, left))
        self.uniform = -np.log10(max(1, 256 - len(nodes[0][0])))

    def score(self, strings: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each string after the bytes before it."""
        out, left = np.zeros(len(strings)), np.arange(len(strings))
        longer = np.full(len(strings), -1)  # the next longer context's position, once one is known
        for k in range(len(self.nodes) - 1, -1, -1):
            own = strings[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            node, before = self.nodes[k].find(own), longer[left]
            seen, started = node >= 0, before >= 0
            home = np.full(len(left), -1)
            need = ~seen | ~started
            home[need] = self.contexts[k].find(own[need] >> np.uint64(8))
            hit = seen & ~started
            out[left[hit]] += self.counts[k][node[hit]] - self.total[k][home[hit]]
            hit = seen & started
            if hit.any():
                out[left[hit]] += self.counts[k][node[hit]] - self.rest[k][before[hit]]
            miss = ~seen & ~started & (home >= 0)
            out[left[miss]] += self.escape[k][home[miss]]
            miss = ~seen & started
            if miss.any():
                out[left[miss]] += self.next_escape[k][before[miss]]
            longer[left] = home
            left = left[~seen]
        out[left] += self.uniform
        return out


def _log_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """log10 of part over whole; 0 where nothing is left, as the escape is then certain."""
    return np.where((whole > 0) & (part > 0), np.log10(np.maximum(part, 1) / np.maximum(whole, 1)), 0.0)


def score_strings(counts: DataFrame) -> DataFrame:
    """``key``, ``uses`` and ``value``, the log10 probability of the last byte, of every string in ``counts``."""
    spark = counts.sparkSession
    strings = counts.where("kind = 0").select("key", "n", "uses")
    ends = strings.where("n > 0").groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * SHORT) - 1)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    short = Shared(spark, (ends["key"].to_numpy().astype(np.uint64), ends["n"].to_numpy().astype(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if held:
            keys, n, uses = (np.concatenate(x) for x in zip(*held))
            trie = Trie((keys[n > 0].astype(np.uint64), n[n > 0]), short.value)
            for at in range(0, len(keys), PART_STRINGS):
                part = slice(at, at + PART_STRINGS)
                yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(uses[part]), pa.array(trie.score(keys[part].astype(np.uint64)))], ["key", "uses", "value"])

    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    return strings.repartition(1 + strings.count() // PART_STRINGS, context).mapInArrow(score, "key long, uses long, value double")


def most_used(table: DataFrame, most: int) -> DataFrame:
    """The rows of the largest ``uses``, at most ``most``; rows of about the same ``uses`` are in or out together."""
    size = F.floor(F.log2("uses") * 8)
    least = None
    for row in sorted(table.groupBy(size.alias("size")).count().collect(), reverse=True):
        most -= row["count"]
        if most < 0:
            break
        least = row["size"]
    return table.where(size >= least if least is not None else F.lit(False))


def in_memory(spark: SparkSession, table: DataFrame) -> Shared:
    """``key`` and ``value`` of a table as a hash table and an array that all tasks read."""
    rows = table.select("key", "value").toArrow()
    return Shared(spark, (Table(rows["key"].to_numpy().astype(np.int64).view(np.uint64)), rows["value"].to_numpy().astype(np.float64)))


def listed(keys: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """The keys of each of ``n`` texts as a list; ``owner`` names each key's text."""
    order = np.argsort(owner, kind="stable")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[order], np.arange(n + 1)).astype(np.int32)), pa.array(keys[order].view(np.int64)))


SCORES_DDL = "row_id long, doc_id long, held_out boolean, n_tokens long, known long, logs double, score double, rare_words array<long>, rare_strings array<long>"


def score_texts(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score every text with models learned from the rows that are not ``held_out`` (a boolean column).

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (words) and ``score`` (bytes), both log10 probabilities. Null and empty
    texts consist of their end. Without training rows every byte is equally likely. Repeated rows are scored
    each on its own. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col(held_out).alias("held_out"))
    counts = materialize(spark, count_keys(rows), "training_counts")
    words = counts.where("kind = 1").select("key", "uses", F.log10(F.col("n") + 1.0).alias("value"))
    tokens, distinct = counts.where("kind = 1").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    strings = materialize(spark, score_strings(counts), "string_scores")
    frequent_words, frequent_strings = (in_memory(spark, most_used(table, FREQUENT)) for table in (words, strings))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            strings, owner, words, word_owner = read(batch.column("text").to_pylist())
            words, word_owner = np.concatenate([words, np.zeros(n, np.uint64)]), np.concatenate([word_owner, np.arange(n)])
            sums, known, rare = [], [], []
            for (table, values), keys, owners in ((frequent_words.value, words, word_owner), (frequent_strings.value, strings, owner)):
                found = table.find(keys)
                seen = found >= 0
                sums.append(pa.array(np.bincount(owners[seen], values[found[seen]], minlength=n), pa.float64()))
                known.append(pa.array(np.bincount(owners[seen], minlength=n)))
                rare.append(listed(keys[~seen], owners[~seen], n))
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), batch.column("doc_id"), batch.column("held_out"), pa.array(np.bincount(word_owner, minlength=n)),
                                              known[0], *sums, *rare], [x.split()[0] for x in SCORES_DDL.split(", ")])

    numbered = rows.withColumn("row_id", F.monotonically_increasing_id()).select("row_id", "doc_id", "held_out", "text")
    scored = materialize(spark, numbered.mapInArrow(score, SCORES_DDL), "text_scores")
    rare = scored.select("row_id", F.lit(1).alias("kind"), F.explode("rare_words").alias("key")).union(scored.select("row_id", F.lit(0), F.explode("rare_strings")))
    values = words.select(F.lit(1).alias("kind"), "key", "value").union(strings.select(F.lit(0), "key", "value"))
    of = lambda kind: F.when(F.col("kind") == kind, F.col("value"))
    rare = rare.join(values, ["kind", "key"]).groupBy("row_id").agg(F.count(of(1)).alias("more"), F.sum(of(1)).alias("more_logs"), F.sum(of(0)).alias("more_score"))
    return scored.join(rare, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models that never saw a seventh of them."""
    return score_texts(documents(spark, data_dir).withColumn("held_out", id_remainder("doc_id", 7) == 2))
