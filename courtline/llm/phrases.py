"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted in a HAT-trie: a shallow trie over word ids whose leaves are hash containers. Here a leaf holds
all phrases between two prefixes; one that grows too large bursts into two at the prefix in its middle. When a
task's trie holds too many phrases, it spills its largest subtrees as sorted runs. Runs are dealt out by prefix,
and each prefix partition merges its own. So a task's memory does not follow its input, and what is shuffled is
counted already.

Word ids hold within a task only; runs carry the words themselves. A task tells words apart by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.common import documents, joined, look_up, mix, slices, word_hashes
from courtline.plans.storage import materialize
from courtline.tasks import ship_by_value

ship_by_value(__name__)

#: Words of the longest phrases.
LONGEST = 3
MIN_COUNT = 10
#: A phrase is dropped if a longer one accounts for this share of its occurrences, in percent.
ABSORBED = 50
BEST = 2000
#: Scores are whole millionths.
SCALE = 1_000_000
UNKNOWN = "und"

#: Bits of a word id in a phrase's key; three ids fill 63 bits.
ID_BITS = 21
#: Phrases in a container before it bursts, and in a task's trie before it spills; words that a task numbers at a time.
CONTAINER, TRIE, VOCABULARY = 1 << 15, 1_000_000, 250_000
#: Words that enter the trie at once.
WORDS_AT_ONCE = 1 << 18
#: A pair's phrases of three words are dealt over so many partitions, as a frequent pair starts very many.
PREFIX_PARTS = 64

PIECE_ENDS = np.zeros(256, np.uint8)
PIECE_ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 1
IN_WORD = 1 - PIECE_ENDS
IN_WORD[[ord(" "), ord("\t")]] = 0
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words:
    """Ids of the words of one task. The same word in two languages has two ids."""

    def __init__(self) -> None:
        self.ids: dict[int, int] = {}
        self.hashes: list[int] = [0]
        #: What a word adds to a phrase that it begins, and to one that it continues. Id 0 is no word.
        self.first: list[bytes] = [b""]
        self.later: list[bytes] = [b""]

    def __len__(self) -> int:
        return len(self.ids)

    def number(self, hashes: np.ndarray, named) -> np.ndarray:
        """The id of each hash; ``named`` gives language and word at a place whose hash is new."""
        different, places, back = np.unique(hashes, return_index=True, return_inverse=True)
        numbers = np.empty(len(different), np.int64)
        for i, (value, place) in enumerate(zip(different.tolist(), places.tolist())):
            number = self.ids.get(value)
            if number is None:
                number = self.ids[value] = len(self.hashes)
                lang, word = named(place)
                self.hashes.append(value)
                self.first.append(lang + b"\t" + word)
                self.later.append(b" " + word)
            numbers[i] = number
        return numbers[back]


class PhraseTrie:
    """Counts of phrases, each given as a key: the ids of its words from the highest bits down.

    Ascending keys are phrases in trie order, every prefix before what it begins. Container ``i`` holds the keys
    from ``starts[i]`` until the next start.
    """

    def __init__(self, container: int = CONTAINER):
        self.container = container
        self.starts: list[int] = [0]
        self.containers: list[Counter[int]] = [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        edges = [*np.searchsorted(keys, self.starts).tolist(), len(keys)]
        for place in range(len(self.starts) - 1, -1, -1):
            if edges[place] < edges[place + 1]:
                self.containers[place].update(keys[edges[place]:edges[place + 1]].tolist())
                if len(self.containers[place]) > self.container:
                    self.burst(place)

    def burst(self, place: int) -> None:
        """Replace a container by halves, or by more parts if one addition filled it far beyond its size."""
        full, half = self.containers[place], self.container // 2
        keys = sorted(full)
        parts = [keys[start:start + half] for start in range(0, len(keys), half)]
        self.starts[place + 1:place + 1] = [part[0] for part in parts[1:]]
        self.containers[place:place + 1] = [Counter({key: full[key] for key in part}) for part in parts]

    def spill(self, remaining: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until ``remaining`` phrases are left: ascending keys and their counts."""
        held, taken = len(self), []
        for place in sorted(range(len(self.containers)), key=lambda i: -len(self.containers[i])):
            if held > remaining:
                taken.append(place)
                held -= len(self.containers[place])
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for place in sorted(taken):
            full, self.containers[place] = self.containers[place], Counter()
            found = np.fromiter(full.keys(), np.int64, len(full))
            order = np.argsort(found)
            keys.append(found[order])
            counts.append(np.fromiter(full.values(), np.int64, len(full))[order])
        return np.concatenate(keys), np.concatenate(counts)


def phrase_keys(ids: np.ndarray, pieces: np.ndarray, begin: int) -> np.ndarray:
    """Keys of all phrases of one to ``LONGEST`` words that start at the first ``begin`` words and lie within one piece of text."""
    keys = ids << (LONGEST - 1) * ID_BITS
    found = [keys[:begin]]
    for more in range(1, min(LONGEST, len(ids))):
        keys = keys[:-1] | ids[more:] << (LONGEST - 1 - more) * ID_BITS
        found.append(keys[:begin][(pieces[:-more] == pieces[more:])[:begin]])
    return np.concatenate(found)


def packed(phrases: pa.Array, counts: np.ndarray) -> bytes:
    """Phrases and counts as a compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([phrases, pa.array(counts, pa.int64())], ["phrase", "n"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def dealt_run(keys: np.ndarray, counts: np.ndarray, words: Words, partitions: int) -> pa.RecordBatch:
    """A sorted run cut up by prefix partition: its phrases as words again, packed."""
    hashes = np.array(words.hashes, np.uint64)
    parts = [keys >> place * ID_BITS & (1 << ID_BITS) - 1 for place in range(LONGEST - 1, -1, -1)]
    prefix = mix(mix(hashes[parts[0]]) + hashes[parts[1]]) + hashes[parts[2]] % np.uint64(PREFIX_PARTS)
    slots = (mix(prefix) % np.uint64(partitions)).astype(np.int64)
    order = np.argsort(slots, kind="stable")
    slots, counts = slots[order], counts[order]
    names = [pa.array(words.first, pa.binary()), *[pa.array(words.later, pa.binary())] * (LONGEST - 1)]
    phrases = pc.binary_join_element_wise(*(name.take(pa.array(part[order])) for name, part in zip(names, parts)), b"")
    edges = np.flatnonzero(np.diff(slots, prepend=-1, append=-1)).tolist()
    runs = [packed(phrases[start:end], counts[start:end]) for start, end in zip(edges, edges[1:])]
    return pa.RecordBatch.from_arrays([pa.array(slots[edges[:-1]]), pa.array(runs, pa.binary())], ["part", "run"])


def phrase_runs(docs: DataFrame, partitions: int) -> DataFrame:
    """``part`` and ``run``: the phrases of all texts, counted by each task and spilled as sorted runs.

    The empty phrase of a language stands for all its words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, words, totals = PhraseTrie(), Words(), Counter()
        for batch in slices(batches):
            data, ends = joined(batch.column("text").to_pylist())
            data = LOWER[data]
            hashes, starts, stops = word_hashes(data, IN_WORD[data])
            langs = [lang.encode("utf-8", "surrogatepass") for lang in batch.column("lang").to_pylist()]
            codes = {lang: np.uint64(int.from_bytes(blake2b(lang, digest_size=8).digest())) for lang in set(langs)}
            row = np.searchsorted(ends, starts)
            for lang, n in zip(langs, np.bincount(row, minlength=len(langs)).tolist()):
                totals[lang] += n
            own = mix(hashes + np.array([codes[lang] for lang in langs], np.uint64)[row]) if len(hashes) else hashes
            pieces = np.cumsum(PIECE_ENDS[data], dtype=np.int64)[starts]
            for start in range(0, len(own), WORDS_AT_ONCE):
                stretch = slice(start, start + WORDS_AT_ONCE + LONGEST - 1)
                ids = words.number(own[stretch], lambda i: (langs[row[start + i]], data[starts[start + i]:stops[start + i]].tobytes()))
                trie.add(phrase_keys(ids, pieces[stretch], WORDS_AT_ONCE))
                if len(words) > VOCABULARY:
                    yield dealt_run(*trie.spill(0), words, partitions)
                    trie, words = PhraseTrie(), Words()
                elif len(trie) > TRIE:
                    yield dealt_run(*trie.spill(TRIE // 2), words, partitions)
        while len(trie):
            yield dealt_run(*trie.spill(max(0, len(trie) - TRIE // 2)), words, partitions)
        if totals:
            run = packed(pa.array([lang + b"\t" for lang in totals], pa.binary()), np.array(list(totals.values()), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int64()), pa.array([run], pa.binary())], ["part", "run"])

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    return texts.mapInArrow(count, "part long, run binary")


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``phrase`` (language, tab, words) and ``f``, how often it occurs, for phrases of ``min_count`` and more.

    The empty phrase counts all words of its language and is always there. Phrases are dealt over four times as many
    parts as the session shuffles into, so a part's phrases fit into memory wherever shuffles do.
    """

    def merged(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by("phrase", use_threads=False).aggregate([("n", "sum")]).rename_columns(["phrase", "n"])

    def merge(group: pa.Table) -> pa.Table:
        whole, waiting, rows = [], [], 0
        for run in group.column("run"):
            waiting.append(pa.ipc.open_stream(run.as_buffer()).read_all())
            rows += waiting[-1].num_rows
            if rows > max(TRIE // 4, sum(table.num_rows for table in whole)):
                whole, waiting, rows = [merged(whole + waiting)], [], 0
        table = merged(whole + waiting)
        table = table.filter(pc.or_(pc.greater_equal(table["n"], min_count), pc.ends_with(table["phrase"], b"\t")))
        return pa.table([table["phrase"].cast(pa.string()), table["n"]], ["phrase", "f"])

    partitions = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return phrase_runs(docs, partitions).groupBy("part").applyInArrow(merge, "phrase string, f long")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Score the phrases of two and more words in ``counts`` by their weakest cut.

    A cut into parts that occur ``l`` and ``r`` times scores a * a / (l * r) for a phrase that occurs ``a`` times:
    1 if the parts never occur apart. Scores are whole millionths, reckoned with exact decimals.
    """
    spark = counts.sparkSession
    lang = F.expr("left(phrase, length(phrase) - length(substring_index(phrase, '\t', -1)))")
    split = counts.select("phrase", F.col("f").alias("a"), lang.alias("lang"), F.split(F.substring_index("phrase", "\t", -1), " ").alias("words"))
    cuts = split.where(F.size("words") > 1).select("phrase", "a", "lang", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "phrase", "a", "k", F.concat("lang", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ")).alias("head"),
        F.concat("lang", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")).alias("rest"))
    for part, name in (("head", "l"), ("rest", "r")):
        cuts = materialize(spark, look_up(cuts, counts.select(F.col("phrase").alias(part), F.col("f").alias(name)), part, name), "phrase_cuts")
    exact = "cast(a AS decimal(20, 0)) * a * {scale} div (cast(l AS decimal(20, 0)) * r)".format(scale=SCALE)
    return cuts.withColumn("score", F.expr(exact)).groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, best: int = BEST, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``best`` phrases of two and three words of each language, by score, then frequency, then UTF-8 order.

    ``docs`` has ``text`` and ``lang``; rows without a language form the language ``und``. Returns ``lang``, ``rank``,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, ``n``, the words of the language, and ``score``.
    A phrase goes if one longer phrase around it has at least half its occurrences. Null and empty texts hold no phrases;
    an empty table gives no rows.
    """
    spark = docs.sparkSession
    counts = materialize(spark, phrase_counts(docs, min_count), "phrase_counts")
    scored = materialize(spark, scored_phrases(counts), "scored_phrases")
    lang = F.expr("left(phrase, length(phrase) - length(substring_index(phrase, '\t', -1)) - 1)")
    named = scored.select("phrase", lang.alias("lang"), F.substring_index("phrase", "\t", -1).alias("words"), "a", "l", "r", "score")
    parts = named.withColumn("each", F.split("words", " ")).where(F.size("each") > 2)
    within = parts.select("lang", F.col("a").alias("around"), F.explode(F.array(
        *(F.array_join(F.slice("each", start, length), " ") for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)))).alias("words"))
    longer = within.groupBy("lang", "words").agg(F.max("around").alias("around"))
    kept = named.join(longer, ["lang", "words"], "left").where(f"around IS NULL OR 100 * around < {ABSORBED} * a")
    # First the best of each part of a language, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("words")]
    parted = Window.partitionBy("lang", F.pmod(F.xxhash64("words"), F.lit(PREFIX_PARTS))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(parted)).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    totals = counts.where("endswith(phrase, '\t')").select(F.expr("left(phrase, length(phrase) - 1)").alias("lang"), F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", F.col("words").alias("phrase"), "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the collocations of each language in all documents."""
    return collocations(documents(spark, data_dir))
