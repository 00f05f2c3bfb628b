"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Candidates come from pivotal grams. All bigrams have one order, rare ones first. A word's *prefix* holds its
three first bigrams of that order; of these, two that do not overlap are its *pivots*, chosen by dynamic
programming so that they are as rare as can be. One edit spoils at most one pivot, so of two near words one
has a pivot in the other's prefix.

Where a pivot stands limits the search further. If the edit lies behind the first pivot, all letters up to it are
equal in both words, and so is one half of the letters behind it; if not, the same holds for the second pivot
seen from the end. Pivots and prefixes are therefore joined on the bigram's place, the length and those equal
letters, and what meets is compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import Shared, slices, whole_texts
from courtline.plans.storage import materialize
from courtline.tasks import ship_by_value

ship_by_value(__name__)

#: Runs of Latin letters; only A to Z are lower-cased.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Shorter words have too few bigrams for two pivots and are near too many others to tell.
MIN_LETTERS = 5
#: Rarer words are no evidence of a spelling.
MIN_COUNT = 3
#: A form is at least this many times as frequent as its variant.
DOMINANCE = 2
#: Bigrams are counted in this many slots, whatever the alphabet.
SLOTS = 1 << 16
#: Words that a task counts before it passes them on.
COUNTED_AT_ONCE = 400_000


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts, for words that are long and frequent enough.

    Each task counts its own texts first. Null and empty texts hold no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            kept = {word: n for word, n in counts.items() if len(word) >= min_letters}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                counts.update(LETTERS.findall(text.translate(LOWER) if not text.isascii() else text.lower()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield passed_on()
        yield passed_on()

    counted = whole_texts(docs).select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def slot(gram: str) -> int:
    return zlib.crc32(gram.encode("utf-8", "surrogatepass")) % SLOTS


def gram_frequencies(words: DataFrame) -> np.ndarray:
    """How many bigrams of all words fall into each slot: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: Counter[str] = Counter()
        total = np.zeros(SLOTS, np.int64)

        def settle() -> None:
            for gram, n in grams.items():
                total[slot(gram)] += n
            grams.clear()

        for batch in slices(batches):
            for word in batch.column("word").to_pylist():
                grams.update(map("".join, zip(word, word[1:])))
            if len(grams) > SLOTS:
                settle()
        settle()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["slot", "n"])

    table = np.zeros(SLOTS, np.int64)
    for row in words.select("word").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        table[row["slot"]] = row["n"]
    return table


def prefix_grams(word: str, frequency: dict[str, int]) -> list[tuple[int, str, int]]:
    """Frequency, bigram and place of the three first bigrams in the common order, with all that tie with the third."""
    grams = sorted([(frequency[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1)])
    last = grams[2][:2]
    return [gram for gram in grams if gram[:2] <= last]


def pivots(prefix: list[tuple[int, str, int]]) -> tuple[int, int]:
    """Places of the two bigrams that share no letter and are rarest together.

    Taken by place, the best pair that ends with a bigram adds it to the rarest one that ends before it.
    """
    by_place = sorted(prefix, key=lambda gram: gram[2])
    best, rarest, waiting = None, None, 0
    for frequency, _, place in by_place:
        while by_place[waiting][2] + 2 <= place:
            single = (by_place[waiting][0], by_place[waiting][2])
            rarest = single if rarest is None else min(rarest, single)
            waiting += 1
        if rarest is not None:
            pair = (rarest[0] + frequency, rarest[1], place)
            best = pair if best is None else min(best, pair)
    return best[1], best[2]


def equal_parts(word: str, place: int, length: int, behind: bool) -> list[int]:
    """Keys of what ``word`` shares with a near word of ``length`` letters, if the edit lies on one side of a bigram.

    ``behind`` tells the side; the other side is equal, and of the edited side the first or the last half. A word's own
    length gives the keys under which it is found. Different parts may rarely get one key, so matches are to be compared.
    """
    n = len(word)
    if not behind:  # the same seen from the end
        word, place = word[::-1], n - place - 2
    start = place + 2
    rest = length - start
    half = rest // 2
    found = []
    if rest >= 0:
        if n - start >= half:
            found.append(f"{behind:d}a{place},{length},{word[:start + half]}")
        if n - start >= rest - half:
            found.append(f"{behind:d}b{place},{length},{word[:start]},{word[n - rest + half:]}")
    return [zlib.crc32(key.encode("utf-8", "surrogatepass")) for key in found]


def with_keys(words: DataFrame) -> DataFrame:
    """``word``, ``n``, keys of its ``pivots`` for near words of each length, and keys of its ``prefix``."""
    table = Shared(words.sparkSession, gram_frequencies(words))

    class Frequencies(dict):
        def __missing__(self, gram: str) -> int:
            self[gram] = found = int(table.value[slot(gram)])
            return found

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = Frequencies()
        for batch in slices(batches, 8192):
            probes, places = [], []
            for word in batch.column("word").to_pylist():
                prefix, n = prefix_grams(word, frequency), len(word)
                first, second = pivots(prefix)
                probes.append([key for length in (n - 1, n, n + 1) for place, behind in ((first, True), (second, False))
                               for key in equal_parts(word, place, length, behind)])
                places.append([key for _, _, place in prefix for behind in (True, False) for key in equal_parts(word, place, n, behind)])
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(probes, pa.list_(pa.int64())),
                                              pa.array(places, pa.list_(pa.int64()))], ["word", "n", "pivots", "prefix"])

    return words.select("word", "n").mapInArrow(add, "word string, n long, pivots array<long>, prefix array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for all pairs, both ways, that one inserted, deleted or replaced letter turns into each other."""
    keyed = materialize(words.sparkSession, with_keys(words), "spelling_keys")
    probes = keyed.select("word", "n", F.explode("pivots").alias("key"))
    places = keyed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode("prefix").alias("key"))
    met = probes.join(places, (probes["key"] == places["key"]) & (F.levenshtein("word", "other", 1) == 1))
    ways = F.explode(F.array(F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return met.select(ways.alias("way")).select("way.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following the pairs ``word``, ``form`` ends.

    Each round doubles the steps taken. As every form is more frequent than its variant, chains are short.
    """
    spark = forms.sparkSession
    roots = materialize(spark, forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        after = materialize(spark, roots.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "spelling_roots")
        roots = after.select("word", "root")
        if after.where("beyond IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Tell for each of ``words`` (``word``, ``n``) which word it is probably a variant of.

    ``form`` is the near word of largest ``n`` (of several the first in code-point order), if it is at least twice
    as frequent; ``root`` is where the forms of forms end, or the word itself; ``n_near`` counts near words and
    ``form_n`` is the form's ``n``. Null words and words under five letters are left out; repeated words count
    together. An empty table gives no rows.
    """
    words = words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = materialize(words.sparkSession, words, "spelling_words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("clear", F.coalesce(-F.col("best.less") >= DOMINANCE * F.col("n"), F.lit(False)))
    judged = materialize(words.sparkSession, judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("clear"), F.col("best.other")).alias("form"),
                                                           F.when(F.col("clear"), -F.col("best.less")).alias("form_n")), "spelling_forms")
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
