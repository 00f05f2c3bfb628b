"""Shingle joins, collocations and spelling variants against plain versions on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import phrases, shingle_join, spelling
from tests.llm.conftest import words


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def roots_by_all_pairs(sets):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and common * 100 >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}


@pytest.fixture(scope="module")
def near_copies(spark):
    """Made-up texts: chains and dense groups of copies with changed words, of 1 to 400 words, and texts that share a passage."""
    rng, texts, passage = random.Random(5), [], words(random.Random(1), 30)
    for size in (1, 3, 4, 8, 9, 12, 20, 60, 150, 400):
        base = words(rng, size)
        for _ in range(60 if size == 150 else 12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 40))):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            texts.append(" ".join(copy if rng.random() < 0.8 else copy[:-1]))
    texts += [" ".join(words(rng, 60) + passage) for _ in range(40)]
    texts += [None, "", " \t\n", texts[0].upper(), texts[-1]]
    rng.shuffle(texts)
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").cache()


def expected_components(docs):
    sets = {}
    for row in docs.collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", lowered(row["text"]))
        sets[row["doc_id"]] = {tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))} if found else set()
    roots = roots_by_all_pairs(sets)
    return {i: (len(sets[i]), roots[i]) for i in sets}


def test_components_equal_all_pairs(near_copies):
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in shingle_join.similar_texts(near_copies).collect()}
    assert got == expected_components(near_copies)


def test_components_with_small_blocks(near_copies, monkeypatch):
    for name, value in (("BLOCK", 16), ("SMALL_GROUP", 4), ("HUBS", 1), ("PAIRS_TOGETHER", 3)):
        monkeypatch.setattr(shingle_join, name, value)
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in shingle_join.similar_texts(near_copies).collect()}
    assert got == expected_components(near_copies)


def test_similar_sets_always_agree_in_a_section():
    rng = np.random.default_rng(2)
    for size in [6, 7, 8, 12, 13, 30, 31, 100, 700] * 20:
        one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        most = shingle_join.difference(2 * len(one))
        gone = most // 2
        other = np.unique(np.concatenate([one[gone:], rng.integers(0, 2**63, most - gone).astype(np.uint64)]))
        common = len(np.intersect1d(one, other))
        assert common * 100 < 85 * (len(one) + len(other) - common) or any(
            set(shingle_join.sections(one, *band)) & set(shingle_join.sections(other, *band))
            for band in set(shingle_join.bands_of(len(one))) & set(shingle_join.bands_of(len(other))))


def expected_collocations(docs, min_count):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for row in docs.collect():
        lang = row["lang"] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(row["text"])):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    for lang, each in counts.items():
        known, rows = {p: a for p, a in each.items() if len(p) > 1 and a >= min_count}, []
        for phrase, a in known.items():
            around = max((b for q, b in known.items() if len(q) > len(phrase) and phrase in (q[:2], q[1:])), default=-1)
            if 100 * around < 50 * a:
                score, k = min((1_000_000 * a * a // (each[phrase[:k]] * each[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), each[phrase[:k]], each[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:2000])]
    return sorted(out)


@pytest.mark.parametrize("trie", [None, 400])
def test_collocations_equal_plain_counts(spark, monkeypatch, trie):
    """Made-up texts; with a tiny trie, containers burst and runs are spilled all the time."""
    if trie:
        for name, value in (("TRIE", trie), ("CONTAINER", 20), ("VOCABULARY", 100), ("WORDS_AT_ONCE", 37)):
            monkeypatch.setattr(phrases, name, value)
    rng = random.Random(4)
    known = words(rng, 40) + ["Éa", "x\x0b", "naïve"]
    rows = [(i, "".join(rng.choice(known[:rng.randint(3, 43)]) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rng.randint(0, 120))),
             rng.choice(["en", "de", None])) for i in range(300)]
    docs = spark.createDataFrame(rows + [(999, None, "en")], "doc_id long, text string, lang string")
    expected = expected_collocations(docs, 5)
    assert sorted(map(tuple, phrases.collocations(docs, min_count=5).collect())) == expected and len(expected) > 50


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_001, 3_000_000_000_007, 9_000_000_000_011
    counts = spark.createDataFrame([("en\tx y", a), ("en\tx", left), ("en\ty", right)], "phrase string, f long")
    assert phrases.scored_phrases(counts).first()["score"] == 1_000_000 * a * a // (left * right)


def test_variants_equal_all_pairs(spark):
    rng = random.Random(6)
    known = {w: rng.randint(3, 400) for w in words(rng, 500, "abeno")}
    for word in list(known):
        for _ in range(3):
            i = rng.randrange(len(word))
            known[rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("abeé") + word[i:], word[:i] + "n" + word[i + 1:]])] = rng.randint(3, 400)
    known = {w: n for w, n in known.items() if len(w) >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    beside = {w: [v for v in known if near(w, v)] for w in known}
    best = {w: min(found, key=lambda v: (-known[v], v)) for w, found in beside.items() if found}
    form = {w: v for w, v in best.items() if known[v] >= 2 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n, len(beside[w]), known[form[w]] if w in form else None) for w, n in known.items()}
    rows = spark.createDataFrame([*known.items(), ("abc", 5), (None, 3)], "word string, n long")
    assert {tuple(row) for row in spelling.spelling_variants(rows).collect()} == expected and form


def test_words_are_counted_as_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Señor SEÑOR señor's 1señor"), (2, None), (3, "señor_señor")], "doc_id long, text string")
    assert {tuple(row) for row in spelling.count_words(docs, min_count=1).collect()} == {("señor", 5), ("seÑor", 1)}


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    sizes = {(row["doc_id"], row["n_shingles"]) for row in shingle_join.similar_texts(odd_docs).collect()}
    assert {(2, 0), (3, 0), (4, 0), (7, 2), (None, 1)} <= sizes and shingle_join.similar_texts(odd_docs).count() == odd_docs.count()
    assert phrases.collocations(odd_docs.withColumn("text", F.repeat("text", 12))).where("phrase = 'words and'").isEmpty()
    for found in (shingle_join.similar_texts(no_docs), phrases.collocations(no_docs), spelling.spelling_variants(spelling.count_words(no_docs))):
        assert found.isEmpty()
    assert spelling.spelling_variants(spelling.count_words(odd_docs)).count() > 0
