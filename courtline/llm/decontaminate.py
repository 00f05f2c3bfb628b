"""Benchmark decontamination: find test questions and answers inside training texts.

The passages of all benchmark items form one Aho-Corasick automaton, and every document is scanned
once. Matching runs on normalised words (A-Z lower-cased; runs of digits, letters and characters
beyond ASCII); each match is mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import Shared, documents, mix, texts_of
from courtline.plans.storage import materialize
from courtline.session import table_path
from courtline.tasks import ship_by_value

ship_by_value(__name__)

#: Consecutive item words in a window; an item of fewer words is one window.
WINDOW_WORDS = 10
#: Benchmark words of one automaton, on average. A larger benchmark is scanned for in several passes.
WORDS_AT_ONCE = 1_000_000

#: Bytes of words to themselves, A-Z to a-z, all other ASCII to a space.
NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[^ ]+")

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
OVERLAP = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: long, end: long>>>"


def normal_words(text: str | None) -> list[bytes]:
    """Normalised words of a text as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


def window_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of the windows of ``size`` word numbers at ``starts``."""
    total = np.zeros(len(starts), np.uint64)
    for step in range(size):
        total = mix(total + words[starts + step] + np.uint64(step))
    return total


def letters(numbers: np.ndarray) -> str:
    """Three letters for each word number, one of 256 for each place, as the automaton looks through a state's letters in turn."""
    return (numbers[:, None] >> np.array([0, 8, 16]) & 255 | np.array([256, 512, 1024])).astype("<u4").tobytes().decode("utf-32-le")


class Scanner:
    """Finds the windows of some items in texts; built once in each worker from the items that travel to it.

    The automaton reads word numbers. Of long items it holds every second half window, not every window: wherever a whole window
    occurs, one of those halves does. The windows around such a half are then looked up by hash. That takes at most three states for
    each item word instead of one for each letter of every window.
    """

    def __init__(self, items: list[tuple[str, str | None]], size: int = WINDOW_WORDS):
        self.items, self.size, self.half, self.automaton = items, size, (size + 1) // 2, None

    def __getstate__(self) -> dict:
        return {"items": self.items, "size": self.size, "half": self.half, "automaton": None}

    def build(self) -> None:
        self.numbers: dict[bytes, int] = {}
        keys: dict[str, list[int]] = {}
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
        for item, (_, text) in enumerate(self.items):
            words = np.array([self.numbers.setdefault(word, len(self.numbers) + 1) for word in normal_words(text)], np.int64)
            line = letters(words)
            if len(words) < self.size:
                if line:
                    keys.setdefault(line, []).append(item)
                continue
            for start in range(0, len(words) - self.half + 1, self.half):
                keys.setdefault(line[3 * start:3 * (start + self.half)], [])
            hashes.append(np.unique(window_hashes(words.astype(np.uint64), np.arange(len(words) - self.size + 1), self.size)))
            owners.append(np.full(len(hashes[-1]), item, np.int32))
        windows = np.concatenate(hashes)
        order = np.argsort(windows, kind="stable")
        self.windows, self.owners = windows[order], np.concatenate(owners)[order]
        self.automaton = ahocorasick.Automaton()
        for key, short in keys.items():
            self.automaton.add_word(key, (len(key) // 3, short))
        self.automaton.make_automaton()

    def matches(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie inside a window, and the items whose windows occur."""
        if self.automaton is None:
            self.build()
        change, found = np.zeros(len(words) + 1, np.int64), set()
        if not words or not len(self.automaton):
            return change[:-1] > 0, found
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        halves = []
        for place, (length, short) in self.automaton.iter(letters(numbers)):
            end = place // 3
            if short:
                found.update(short)
                change[end + 1 - length] += 1
                change[end + 1] -= 1
            if length == self.half:
                halves.append(end)
        if halves and len(words) >= self.size:
            starts = np.unique(np.array(halves)[:, None] - np.arange(self.half - 1, self.size))
            starts = starts[(starts >= 0) & (starts <= len(words) - self.size)]
            hashes = window_hashes(numbers.astype(np.uint64), starts, self.size)
            first, last = (np.searchsorted(self.windows, hashes, side) for side in ("left", "right"))
            whole = last > first
            np.add.at(change, starts[whole], 1)
            np.add.at(change, starts[whole] + self.size, -1)
            for a, b in set(zip(first[whole].tolist(), last[whole].tolist())):
                found.update(self.owners[a:b].tolist())
        return np.cumsum(change)[:-1] > 0, found

    def scan(self, text: str, earlier: dict | None = None) -> dict:
        """What ``text`` shares with the items, added to what an ``earlier`` scan for other items found."""
        raw = text.encode("utf-8", "surrogatepass")
        normal = raw.translate(NORMAL)
        words = normal.split()
        hit, found = self.matches(words)
        if not found:
            return earlier or {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
        places = np.array([m.span() for m in WORD.finditer(normal)])
        points = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
        starts, ends = points[places[:, 0]] - 1, points[places[:, 1] - 1]
        for span in earlier["spans"] if earlier else ():
            hit[np.searchsorted(starts, span["start"]):np.searchsorted(ends, span["end"], "right")] = True
        edges = np.diff(hit.astype(np.int8), prepend=0, append=0)
        spans = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))]
        items = {self.items[item][0] for item in found}.union(earlier["items"] if earlier else ())
        return {"n_words": len(words), "n_hit": int(hit.sum()), "items": sorted(items), "spans": spans}


def scan_for(scanner: Shared, text: Column, earlier: Column) -> Column:
    """The struct of ``with_overlap`` for each ``text``, on top of the ``earlier`` one."""

    @F.arrow_udf(OVERLAP)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        known = (row for part in texts_of(before) for row in part)
        found = [scanner.value.scan(text or "", next(known)) for part in texts_of(texts) for text in part]
        kinds = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "spans": SPANS}
        return pa.StructArray.from_arrays([pa.array([row[name] for row in found], kind) for name, kind in kinds.items()], list(kinds))

    return scan(text.cast("string"), earlier)


def with_overlap(docs: DataFrame, benchmark: DataFrame, name: str = "overlap", size: int = WINDOW_WORDS, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """``docs`` with a struct column ``name``: what the ``text`` of each row shares with the benchmark.

    ``n_words`` counts the text's words, ``n_hit`` those inside benchmark text; ``items`` lists the ``item_id``
    of items with a matching window (as text, sorted), ``spans`` the matched stretches of the original text.
    Null and empty texts have no words; items without words or without an id match nothing, and repeated
    items count once. A column of that name is replaced.

    A benchmark of more than ``words_at_once`` words is dealt out to several automata. Each scans all texts in a pass of its own and
    adds to what the passes before it found, so a worker holds one at a time; between passes the table is written to the shared folder.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id IS NOT NULL").distinct()
    count = items.select(F.sum(F.size(F.split(F.coalesce("text", F.lit("")), r"[\x00-/:-`{-\x7f]+")))).first()[0] or 0
    parts = 1 + count // words_at_once
    found = docs.withColumn(name, F.lit(None).cast(OVERLAP))
    for part in range(parts):
        if part:
            found = materialize(spark, found, "scanned_texts")
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = found.withColumn(name, scan_for(Shared(spark, Scanner([tuple(row) for row in rows], size)), F.col("text"), F.col(name)))
    return found


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for the windows of all benchmark items and report the overlap of each."""
    found = with_overlap(documents(spark, data_dir).select("doc_id", "text"), spark.read.parquet(table_path(data_dir, "benchmark")), "found")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans")
