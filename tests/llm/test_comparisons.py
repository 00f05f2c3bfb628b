import random
import re

import numpy as np
import pytest

from courtline.llm import decontaminate, fingerprints, order_minhash
from tests.llm.conftest import words


def common_subsequence(one, other):
    row = [0] * (len(other) + 1)
    for x in one:
        diagonal = 0
        for j, y in enumerate(other, 1):
            diagonal, row[j] = row[j], diagonal + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_banded_alignment_equals_the_full_table():
    rng, alike = random.Random(4), 0
    for _ in range(1500):
        one = [rng.randrange(rng.choice([3, 50])) for _ in range(rng.randrange(1, 40))]
        other = list(one)
        for _ in range(rng.randrange(8)):
            place = rng.randrange(len(other) + 1)
            other[place:place + rng.randrange(2)] = [rng.randrange(50)] * rng.randrange(2)
        length = common_subsequence(one, other)
        want = bool(other) and length / (len(one) + len(other) - length) >= 0.8
        alike += want
        assert order_minhash.similar(np.array(one, np.uint64), np.array(other, np.uint64)) == want
    assert 300 < alike < 1400


def test_near_copies_share_a_class_and_others_stay_apart(spark, odd_docs, no_docs):
    rng = random.Random(8)
    rows, groups = [], {}
    for group in range(12):
        text = words(rng, rng.randint(60, 300))
        for copy in range(rng.randint(1, 6)):
            own = list(text)
            if copy:
                own[rng.randrange(len(own))] = "changed"
            groups[len(rows)] = group
            rows.append((len(rows), " ".join(own)))
    passage = words(rng, 55)  # shared by texts that differ otherwise
    for _ in range(30):
        groups[len(rows)] = len(rows) + 1000
        rows.append((len(rows), " ".join(words(rng, 40) + passage + words(rng, 40))))
    found = {row.doc_id: row.class_id for row in order_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first = {group: min(i for i in groups if groups[i] == group) for group in groups.values()}
    assert found == {i: first[group] for i, group in groups.items()}
    odd = {row.doc_id: row.class_id for row in order_minhash.near_duplicates(odd_docs).collect()}
    assert odd[7] == 7 and odd[2] == 2 and odd[3] == 3 and odd[5] == 5 and len(odd) == 9
    kept = order_minhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, odd))
    assert order_minhash.near_duplicates(no_docs).count() == 0


def test_pairs_unlike_all_leaders_are_linked(spark):
    """Made-up texts: 70 pairs of near copies, all of them versions of one text that are just too different from each other."""
    rng, texts = random.Random(21), []
    base = words(rng, 800)

    def changed(text, n):
        places = set(rng.sample(range(5, 795, 6), n))
        return [words(rng, 1)[0] + "x" if i in places else word for i, word in enumerate(text)]

    for _ in range(70):
        version = changed(base, 3)
        texts += [" ".join(changed(version, 8)), " ".join(changed(version, 8))]
    found = order_minhash.shingles(texts)
    samples = [set(order_minhash.sketch(one)) for one in found]
    expected = list(range(len(texts)))
    for i, one in enumerate(found):
        for j in range(i):
            if expected[i] != expected[j] and samples[i] & samples[j] and order_minhash.similar(one, found[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    assert 40 < len(set(expected)) < 80
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.doc_id: row.class_id for row in order_minhash.near_duplicates(docs).collect()} == dict(enumerate(expected))


def test_short_texts_with_one_word_more_share_a_sample():
    rng = random.Random(15)
    for _ in range(2000):
        text = words(rng, 9)
        one, other = order_minhash.shingles([" ".join(text[:8]), " ".join(text)])
        assert order_minhash.similar(one, other) and set(order_minhash.sketch(one)) & set(order_minhash.sketch(other))


@pytest.mark.parametrize("words_at_once", [decontaminate.WORDS_AT_ONCE, 25])
def test_benchmark_windows_match_a_plain_search(spark, odd_docs, no_docs, words_at_once):
    rng = random.Random(5)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    normal = lambda text: word.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    items = [(i, " ".join(words(rng, n, "abé"))) for i, n in enumerate([3, 10, 11, 25, 1, 40])] + [(6, None), (7, "..."), (None, "plain words")]
    texts = []
    for i in range(60):
        part = (rng.choice(items[:6])[1]).split()
        cut = part[rng.randrange(2) * len(part) // 3:]
        texts.append((i, "; ".join(words(rng, 20) + [w.upper() if w.isascii() else w for w in cut] + words(rng, 5, "ab"))))
    docs = spark.createDataFrame(texts + [(99, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in decontaminate.with_overlap(docs, benchmark, "o", words_at_once=words_at_once).collect():
        own, hit, matched = normal(row.text), set(), set()
        for item, text in items:
            parts = normal(text)
            for start in range(max(1, len(parts) - 9) if parts and item is not None else 0):
                window = parts[start:start + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        matched.add(str(item))
        assert (row.o.n_words, row.o.n_hit, row.o["items"]) == (len(own), len(hit), sorted(matched))
        assert sum(len(normal(row.text[s.start:s.end])) for s in row.o.spans) == len(hit)
    assert decontaminate.with_overlap(odd_docs, benchmark, "o", words_at_once=words_at_once).where("o.n_hit > 0").count() == 0
    assert decontaminate.with_overlap(no_docs, benchmark, "o").count() == 0
    assert decontaminate.with_overlap(docs, benchmark.limit(0), "o").where("o.n_hit = 0 AND size(o.spans) = 0").count() == 61


def test_windows_of_repeated_words_match_a_plain_search():
    rng = random.Random(6)
    for size in (1, 2, 3, 10):
        items = [(str(i), " ".join(rng.choice("ab") for _ in range(rng.randrange(30)))) for i in range(12)]
        scanner = decontaminate.Scanner(items, size)
        for _ in range(60):
            own = [rng.choice("aabbc") for _ in range(rng.randrange(60))]
            hit, matched = set(), set()
            for item, text in items:
                parts = text.split()
                for start in range(max(1, len(parts) - size + 1) if parts else 0):
                    window = parts[start:start + size]
                    for at in range(len(own) - len(window) + 1):
                        if own[at:at + len(window)] == window:
                            hit.update(range(at, at + len(window)))
                            matched.add(item)
            found = scanner.scan(" ".join(own))
            assert (found["n_words"], found["n_hit"], found["items"]) == (len(own), len(hit), sorted(matched))


def test_fingerprints_add_up_and_ignore_order():
    a, b, c = "first paragraph\nshort", "another one, longer than that", "x"
    whole = fingerprints.fingerprint(f"{a}\n{b}\n\n{c}")
    assert whole == fingerprints.fingerprint(f"{c}\n{b}\n{a}")
    assert fingerprints.insert(fingerprints.fingerprint(f"{a}\n{c}"), fingerprints.fingerprint(b)) == whole
    assert fingerprints.delete(whole, fingerprints.fingerprint(b)) == fingerprints.fingerprint(f"{a}\n{c}")
    assert whole != fingerprints.fingerprint(f"{a}\n{b}\n{c}\n{c}")


def test_likeness_follows_the_shared_text(spark, no_docs):
    rng = random.Random(6)
    rows = [(3 * i + 5, "\n".join(" ".join(words(rng, 12)) for _ in range(20))) for i in range(40)] + [(1000, None), (1001, "")]
    found = {row.doc_id: row for row in fingerprints.edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts, order = {i: t or "" for i, t in rows}, sorted((i for i, _ in rows), reverse=True)
    for doc_id, after in zip(order, order[1:] + order[:1]):
        row, text = found[doc_id], texts[doc_id]
        edited = text[:len(text) - len(text) // 3] + texts[after][:len(text) // 3]
        assert row.n_chars == len(text) and row.edited_fingerprint == fingerprints.fingerprint(edited)
        if text and texts[after]:
            assert abs(row.near_edited - 2 / 3) < 0.3 and row.near_next < 0.35
    assert len(found) == len(rows) and fingerprints.edited_likeness(no_docs).count() == 0
