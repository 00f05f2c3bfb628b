"""Similarity join on sets of word shingles: which texts share at least 85 % of their four-word shingles?

Two sets that are so similar differ in few shingles, at most ``d`` for sets of their sizes. Parity sketches turn
that into equalities and distances. Every shingle is hashed and XORed into a sketch, so what two sets have in common
cancels out, and only shingles in one of them leave a difference.

* *Sections*: the shingles are dealt into more than ``d`` sections, and each section XORs its hashes. By the
  pigeonhole principle similar sets agree in a section. Texts are joined on equal sections; how many sections there
  are depends on the size, so there is a join for each band of sizes.
* *Bits*: each shingle flips one bit of a small sketch. The number of bits in which two sketches differ is a lower
  bound of the shingles that tell the sets apart, which rules out most pairs that met.

What remains is verified on the shingles themselves. Only links between groups not yet connected are looked for, so large
groups of near copies take comparisons of bits, not of texts. Nothing is capped: all links are found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.common import components, documents, joined, look_up, mix, slices, whole_texts, word_hashes
from courtline.plans.storage import materialize
from courtline.tasks import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 4
#: Sections are joined on so many bits of their hashes; texts that meet by chance are told apart later.
KEY_BITS = 48
#: Shingles in common, in percent of those in either set.
SIMILARITY = 85
#: Sizes of each band are below this many times its smallest size.
BAND_RATIO = 1.5
#: Members of a section that are compared in one group; larger ones are compared block by block.
BLOCK = 2048
#: Groups of up to so many texts are compared all at once, others one by one.
SMALL_GROUP = 32
#: Texts of a dense group that are linked to all others in one round.
HUBS = 2
#: Texts verified against one leader in one group.
PAIRS_TOGETHER = 64

IN_WORD = np.ones(256, np.uint8)
IN_WORD[[*b" \t\n\v\f\r"]] = 0
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Hashes of each text's different shingles, ascending. A text of one to three words is one shingle."""
    data, ends = joined(texts)
    data = LOWER[data]
    words, starts, _ = word_hashes(data, IN_WORD[data])
    edges = np.searchsorted(starts, [0, *ends])
    rolled = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        rolled[:len(words) - k] = mix(rolled[:len(words) - k] * np.uint64(3) + words[k:])
    out = []
    for a, b in zip(edges, edges[1:]):
        if b - a >= SHINGLE_WORDS or a == b:
            out.append(np.unique(rolled[a:max(a, b - SHINGLE_WORDS + 1)]))
        else:
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole * np.uint64(5) + words[k])
            out.append(whole)
    return out


def largest_partner(size: int, similarity: int = SIMILARITY) -> int:
    return size * 100 // similarity


def difference(both: int) -> int:
    """Shingles in one of two similar sets but not in both, at most, if the sets have ``both`` shingles together."""
    return both * (100 - SIMILARITY) // (100 + SIMILARITY)


def bands_of(size: int, similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Smallest and largest size of the bands in which a set of ``size`` meets others: its own, and the next if partners may lie there."""
    low = 1
    while True:
        high = int(low * BAND_RATIO) + 1
        if size < high:
            return [(low, high - 1)] + ([(high, int(high * BAND_RATIO))] if largest_partner(size, similarity) >= high else [])
        low = high


def sections(found: np.ndarray, low: int, high: int) -> np.ndarray:
    """Keys of the sections of a set in one band.

    Sections without shingles say little and are left out. Should a set have so many of them that no other need
    be equal, they are kept; then two such sets meet there.
    """
    most = difference(2 * high)
    count = most + 3 + most // 32
    places = (found >> np.uint64(20)) % np.uint64(count)
    order = np.argsort(places, kind="stable")
    used, starts = np.unique(places[order], return_index=True)
    keys = mix(np.bitwise_xor.reduceat(found[order], starts) + mix(used + np.uint64(low << 32)))
    if count - len(used) >= count - difference(len(found) + min(largest_partner(len(found)), high)):
        keys = np.concatenate([keys, mix(mix(np.setdiff1d(np.arange(count, dtype=np.uint64), used) + np.uint64(low << 32)))])
    return keys >> np.uint64(64 - KEY_BITS)


def bits(found: np.ndarray, high: int) -> bytes:
    """The parity sketch of a set: at least two bits for each shingle of the largest set in its band."""
    width = max(64, 1 << (2 * high - 1).bit_length())
    return np.packbits(np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width).astype(np.uint8) & 1).tobytes()


def sketches(docs: DataFrame) -> DataFrame:
    """A row for each text and band: ``doc_id``, ``size``, ``set_key`` (equal for equal sets, null without words), ``band``,
    ``sections`` and ``bits``. The first row of a text has ``own`` set."""
    names = ["doc_id", "size", "set_key", "own", "band", "sections", "bits"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text").to_pylist())):
                key = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
                # Sets too small to differ from a similar one are found by their key alone.
                bands = bands_of(len(found)) if difference(len(found) + largest_partner(len(found))) else []
                rows += [(doc_id, len(found), key, i == 0, low, sections(found, low, high).view(np.int64), bits(found, high)) for i, (low, high) in enumerate(bands)]
                if not bands:
                    rows.append((doc_id, len(found), key, True, 0, [], b""))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    return whole_texts(docs).mapInArrow(add, "doc_id long, size long, set_key binary, own boolean, band long, sections array<long>, bits binary")


class Group:
    """Texts that met in a section: their ids, sizes, components, whether they are settled, and their sketches as words of bits."""

    def __init__(self, rows: pa.Table, similarity: int):
        self.similarity = similarity
        self.doc_id, self.size, self.root, self.near = (rows[name].to_numpy() for name in ("doc_id", "size", "root", "near"))
        self.settled = rows["settled"].to_numpy(zero_copy_only=False)
        self.bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(self.doc_id), -1)

    def alike(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Of the pairs of places, whether they may be similar, lie in different components and are both open."""
        small, large = np.minimum(self.size[one], self.size[other]), np.maximum(self.size[one], self.size[other])
        open_pairs = (self.root[one] != self.root[other]) & ~self.settled[one] & ~self.settled[other] & (small * 100 >= large * self.similarity)
        apart = np.zeros(np.broadcast_shapes(one.shape, other.shape), np.int64)
        for word in self.bits.T:
            apart += np.bitwise_count(word[one] ^ word[other])
        return open_pairs & (apart <= (small + large) * (100 - self.similarity) // (100 + self.similarity))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs that may be similar."""
        ones, others, places = [], [], np.arange(len(self.doc_id))
        for start in range(0, len(places), 64):
            one, other = np.nonzero(self.alike(places[start:start + 64, None], places[None, start:]))
            later = other > one
            ones.append(one[later] + start)
            others.append(other[later] + start)
        return np.concatenate(ones), np.concatenate(others)


def possible_links(groups: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Compare the sketches within each group: ``doc_id``, ``leader`` for pairs that may be similar.

    Of a dense group only the pairs of a few ``HUBS`` are returned, those nearest to the middle. These rows name the group,
    which is to be compared again once the hubs' links are known; in all others ``bucket`` is null.
    """
    keys = ["bucket", "one_block", "other_block"]
    fields = ["doc_id", "leader", *keys]

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        named = np.stack([rows[key].to_numpy() for key in keys])
        width = np.array([len(x) for x in rows["bits"].to_pylist()])
        edges = np.flatnonzero(np.concatenate([[True], (named[:, 1:] != named[:, :-1]).any(0), [True]]))
        sizes = np.diff(edges)
        member_of = np.repeat(np.arange(len(sizes)), sizes)
        small = sizes[member_of] <= SMALL_GROUP
        for bits_of_sketch in np.unique(width[small]):
            chosen = np.flatnonzero(small & (width == bits_of_sketch))
            group, texts, place = member_of[chosen], Group(rows.take(pa.array(chosen)), similarity), np.arange(len(chosen))
            for step in range(1, SMALL_GROUP):
                place = place[place + step < len(chosen)]
                place = place[group[place] == group[place + step]]
                if not len(place):
                    break
                one = place[texts.alike(place, place + step)]
                yield links(texts, one, one + step, None)
        for at in np.flatnonzero(sizes > SMALL_GROUP):
            texts = Group(rows.slice(edges[at], sizes[at]), similarity)
            one, other = texts.pairs()
            if len(one) <= 2 * sizes[at]:
                yield links(texts, one, other, None)
                continue
            one, other = np.concatenate([one, other]), np.concatenate([other, one])
            degree, covered = np.bincount(one, minlength=sizes[at]), np.zeros(sizes[at], bool)
            for _ in range(HUBS):
                left = np.where(covered, 0, degree)
                if not left.any():
                    break
                hub = np.argmax(np.where(2 * left >= left.max(), texts.near, -1))
                reached = other[one == hub]
                covered[reached] = covered[hub] = True
                yield links(texts, reached, np.full(len(reached), hub), named[:, edges[at]])

    def links(texts: Group, one: np.ndarray, other: np.ndarray, group: np.ndarray | None) -> pa.RecordBatch:
        named = [pa.nulls(len(one), pa.int64()) if group is None else pa.array(np.full(len(one), value)) for value in (group if group is not None else keys)]
        return pa.RecordBatch.from_arrays([pa.array(texts.doc_id[one]), pa.array(texts.doc_id[other]), *named], fields)

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= 2 * BLOCK:
                table = pa.Table.from_batches(held)
                same = np.ones(rows, bool)
                for key in keys:
                    values = table[key].to_numpy()
                    same &= values == values[-1]
                last = int(np.argmax(same))  # the last group may go on in the next batch
                if last:
                    yield from compare(table.slice(0, last))
                    held, rows = table.slice(last).to_batches(), rows - last
        if rows:
            yield from compare(pa.Table.from_batches(held))

    dealt = groups.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(whole_groups, "doc_id long, leader long, bucket long, one_block long, other_block long")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``doc_id``, ``leader`` whose shingle sets are similar.

    A leader's text is sent once for every ``PAIRS_TOGETHER`` texts to compare, which follow it in the same partition.
    """
    sizes = pairs.groupBy("leader").agg(F.ceil(F.count("*") / PAIRS_TOGETHER).alias("parts"))
    members = pairs.join(sizes, "leader").select("leader", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), "doc_id", F.lit(1).alias("turn"))
    leaders = sizes.select("leader", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("leader").alias("doc_id"), F.lit(0).alias("turn"))
    rows = members.union(leaders).join(texts, "doc_id").repartition("leader", "part").sortWithinPartitions("leader", "part", "turn")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading = None
        for batch in slices(batches, PAIRS_TOGETHER):
            kept = []
            for turn, found in zip(batch.column("turn").to_pylist(), shingle_sets(batch.column("text").to_pylist())):
                if turn == 0:
                    leading = found
                    kept.append(False)
                    continue
                common = len(np.intersect1d(found, leading, assume_unique=True))
                kept.append(common * 100 >= (len(found) + len(leading) - common) * SIMILARITY)
            yield batch.select(["doc_id", "leader"]).filter(pa.array(kept, pa.bool_()))

    return rows.mapInArrow(check, "doc_id long, leader long")


def link_groups(shared: DataFrame, known: DataFrame, verify: Callable[[DataFrame], DataFrame], similarity: int = SIMILARITY,
                links: DataFrame | None = None, roots: DataFrame | None = None) -> DataFrame:
    """``node`` and ``root`` of all linked texts, once every pair of texts that met is ruled out, verified or connected by other links.

    ``shared`` has ``doc_id``, ``band``, ``bucket`` and its number of ``members``; ``known`` the ``size``, ``near`` and ``bits`` of each
    ``doc_id`` and ``band``. ``verify`` returns the similar ones of pairs ``doc_id``, ``leader``; ``links`` are those known before and
    ``roots`` their components.
    """
    spark = shared.sparkSession
    blocks = F.ceil(F.col("members") / BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    waiting = shared.select("doc_id", "band", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")).select(
        "doc_id", "band", "bucket", F.least("own", "other").alias("one_block"), F.greatest("own", "other").alias("other_block"), F.lit(False).alias("settled"))
    keys = ["bucket", "one_block", "other_block"]
    while True:
        groups = waiting.join(known, ["doc_id", "band"])
        groups = groups.withColumn("root", F.col("doc_id")) if roots is None else groups.join(roots, F.col("doc_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "doc_id"))
        found = materialize(spark, possible_links(groups.select(*keys, "doc_id", "size", "root", "near", "settled", "bits"), similarity), "possible_links")
        pairs = materialize(spark, found.select(F.least("doc_id", "leader").alias("doc_id"), F.greatest("doc_id", "leader").alias("leader")).distinct(), "possible_pairs")
        # One link for each text first; most others then lie within a component.
        likely = pairs.groupBy("doc_id").agg(F.min("leader").alias("leader"))
        for turn in range(2):
            checked = materialize(spark, verify(likely), "similar_sets")
            links = checked if links is None else links.union(checked)
            roots = components(links)
            if turn == 0:
                ends = [roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root")) for name in ("doc_id", "leader")]
                apart = pairs.join(likely, ["doc_id", "leader"], "left_anti").join(ends[0], "doc_id", "left").join(ends[1], "leader", "left")
                likely = materialize(spark, apart.where("doc_id_root IS NULL OR leader_root IS NULL OR doc_id_root != leader_root").select("doc_id", "leader"), "possible_pairs")
        hubs = materialize(spark, found.where("bucket IS NOT NULL").select(*keys, F.col("leader").alias("doc_id")).distinct(), "settled_texts")
        if hubs.isEmpty():
            break
        again = waiting.join(hubs.select(*keys).distinct(), keys, "left_semi").join(hubs.withColumn("now", F.lit(True)), [*keys, "doc_id"], "left")
        waiting = materialize(spark, again.select("doc_id", "band", *keys, (F.col("settled") | F.col("now").isNotNull()).alias("settled")), "waiting_texts")
    return roots


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row: the smallest ``doc_id`` that chains of similar texts lead to.

    Texts with equal sets are one text from the start. Texts without words (null, empty or blank) have no shingles and are
    linked with nothing. ``doc_id`` should be unique; rows that repeat an id share a component. An empty table gives no rows.
    """
    spark = docs.sparkSession
    drawn = materialize(spark, sketches(docs), "set_sketches")
    copies = materialize(spark, drawn.where("own AND set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("n")), "distinct_sets")
    distinct = drawn.where("band > 0").join(copies.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id", "band"])
    met = Window.partitionBy("bucket")
    places = distinct.select("doc_id", "band", F.explode("sections").alias("bucket")).repartition("bucket")
    # Near copies agree in many sections. Those in which the very same texts met count once, as one bucket.
    grouped = places.select("doc_id", "band", F.count("*").over(met).alias("members"), F.bit_xor(F.xxhash64("doc_id")).over(met).alias("bucket"))
    shared = materialize(spark, grouped.where("members > 1").distinct(), "shared_sections")
    # Sketches go only to texts that met others; block by block where very many met.
    near = shared.groupBy("doc_id").agg(F.sum("members").alias("near"))
    texts = materialize(spark, whole_texts(docs).join(near, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "met_texts")
    known = materialize(spark, drawn.where("band > 0").join(near, "doc_id").select("doc_id", "band", "size", "near", "bits").dropDuplicates(["doc_id", "band"]), "met_sketches")
    roots = link_groups(shared, known, lambda pairs: verified(pairs, texts))
    classes = copies.join(roots, F.col("rep") == F.col("node"), "left").select("set_key", "n", F.coalesce("root", "rep").alias("rep"))
    named = look_up(drawn.where("own").select("doc_id", "size", "set_key"), materialize(spark, classes, "set_classes"), "set_key", "n")
    return named.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("rep", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all documents with similar sets of shingles; one row for each document."""
    return similar_texts(documents(spark, data_dir))
