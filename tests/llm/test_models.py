import math
import random

import numpy as np
from pyspark.sql import functions as F

from courtline.llm import language_id, ppm, resampling
from tests.llm.conftest import words


def test_language_network_on_texts_it_never_saw(spark, odd_docs, no_docs):
    rng = random.Random(7)
    alphabets = {"aa": "abcdeimnorst", "bb": "aeioukljvzpé", "cc": "дежиклмнопрс"}
    rows = [(i, " ".join(words(rng, 60, alphabets[lang])), lang) for i, lang in enumerate(rng.choices(list(alphabets), k=900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit_languages(docs.where("doc_id < 600"))
    found = docs.where("doc_id >= 600").select("lang", language_id.identify(spark, docs, network).alias("f")).collect()
    assert np.mean([row.lang == row.f.lang_pred for row in found]) > 0.97 and all(0 <= row.f.score <= 1 for row in found)
    odd = {row.doc_id: row.f.lang_pred for row in odd_docs.select("doc_id", language_id.identify(spark, odd_docs, network).alias("f")).collect()}
    assert odd[2] == odd[3] == odd[4] == odd[9] == "und" and odd[5] != "und"
    nothing = language_id.fit_languages(no_docs)
    assert nothing.predict(["text", None]) == (["und", "und"], [0.0, 0.0])


def test_scores_are_probabilities_and_word_counts_are_exact(spark, odd_docs, no_docs):
    rng = random.Random(9)
    vocabulary = words(rng, 80)
    rows = [(i, " ".join(rng.choices(vocabulary, k=40)), i % 5 == 0) for i in range(200)] + [(300, None, False), (301, "Wörter  NEU\t!", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    seen: dict = {}
    tokens = lambda text: ("".join(c.lower() if c.isascii() else c for c in text or "")).split() + [None]
    for _, text, held_out in rows:
        for token in tokens(text) if not held_out else []:
            seen[token] = seen.get(token, 0) + 1
    total = sum(seen.values())
    for row in ppm.score_texts(docs).collect():
        own = tokens(rows[row.doc_id][1] if row.doc_id < 200 else dict((r[0], r[1]) for r in rows)[row.doc_id])
        base = sum(math.log10((seen.get(t, 0) + 1) / (total + len(seen) + 1)) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in seen for t in own), total)
        assert abs(row.base_score - base) < 1e-9 * abs(base) + 1e-12 and row.score <= 0
    counts = ppm.count_keys(docs.withColumn("held_out", F.lit(False))).where("kind = 0").toArrow()
    keys, n = counts["key"].to_numpy().astype(np.uint64), counts["n"].to_numpy()
    trie = ppm.Trie((keys, n), ppm.add_up(keys & np.uint64((1 << 8 * ppm.SHORT) - 1), n))
    strings, *_ = ppm.read([rows[1][1], "never seen: é☃ 77"])
    for string in strings[::7]:
        following = (int(string) >> 8 << 8) + np.arange(256)
        assert abs((10 ** trie.score(following.astype(np.uint64))).sum() - 1) < 1e-9
    assert ppm.score_texts(odd_docs.withColumn("held_out", F.lit(True))).count() == odd_docs.count()
    assert ppm.score_texts(no_docs.withColumn("held_out", F.lit(False))).count() == 0


def test_a_context_seen_once_counts_in_a_large_corpus(spark, monkeypatch):
    rng = random.Random(14)
    filler = " ".join(words(rng, 50))
    once = "".join(rng.choices("0123456789", k=400))  # made-up digits, in one training text only
    rows = [(i, filler * 10, False) for i in range(400)] + [(1000, once, False), (1001, once, True), (1002, once[::-1], True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = {row.doc_id: row.score for row in ppm.score_texts(docs).collect()}
    assert found[1001] == found[1000] > -0.4 * len(once) > found[1002]
    monkeypatch.setattr(ppm, "FREQUENT", 100)
    monkeypatch.setattr(ppm, "PART_STRINGS", 200)
    joined = {row.doc_id: row.score for row in ppm.score_texts(docs).collect()}
    assert joined.keys() == found.keys() and all(abs(joined[i] - found[i]) < 1e-6 for i in found)


def test_kth_largest_is_exact(spark):
    rng = random.Random(2)
    values = [rng.choice([rng.gauss(0, 1), 0.5, -1e6]) for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 7, 250, 500):
        assert resampling.kth_largest(rows, "v", k, bins=8) == sorted(values, reverse=True)[k - 1]
    assert resampling.kth_largest(rows, "v", 501) is None and resampling.kth_largest(rows, "v", 0) is None


def test_resampling_prefers_text_like_the_target(spark, odd_docs, no_docs):
    rng = random.Random(12)
    good, bad = words(rng, 200), words(rng, 200, "xyzqw")
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=50))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.importance_sample(docs, list(range(1, 100, 2)), share=0.5).collect()
    chosen = [row.doc_id for row in found if row.selected]
    assert len(found) == 400 and len(chosen) == 200 and np.mean([i % 2 for i in chosen]) > 0.98
    assert resampling.importance_sample(odd_docs, []).count() == odd_docs.count()
    assert resampling.importance_sample(no_docs, [1]).count() == 0


def test_sample_size_follows_the_labels(spark, tmp_path):
    rng = random.Random(13)
    good, bad = words(rng, 200), words(rng, 200, "xyzqw")
    rows = [(i, " ".join(rng.choices(good if i % 4 == 0 else bad, k=50))) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0), 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    chosen = [row.doc_id for row in resampling.resampled_documents(spark, str(tmp_path)).collect() if row.selected]
    assert len(chosen) == 50 and all(i % 4 == 0 for i in chosen)
