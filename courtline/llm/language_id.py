"""Language identification with a byte convolutional network.

Bytes are embedded, convolved with filters of several widths, max-pooled over a window of fixed length
and classified by a softmax. The network is trained in numpy on a bounded, balanced sample of labelled
windows. To score, embedding and filters are folded into tables of byte pairs, so a convolution is two lookups.
Every window of a whole text is scored, and the text takes the language with the highest mean
probability, weighted by the bytes in each window.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import Shared, documents, id_remainder, texts_of
from courtline.tasks import ship_by_value

ship_by_value(__name__)

WINDOW_BYTES = 256
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4), 8, 8
#: Labelled windows taken for each language, one from a document, however large the table.
WINDOWS_PER_LANGUAGE = 2500
#: Windows convolved at once, so that the intermediate values stay in cache.
WINDOWS_AT_ONCE = 64
UNKNOWN = "und"
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fixed-length windows over all bytes of the texts, the text each belongs to, and its bytes in use."""
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    counts = np.array([-(-len(x) // WINDOW_BYTES) for x in encoded], np.int64)
    data = b"".join([x.ljust(n * WINDOW_BYTES, b"\0") for x, n in zip(encoded, counts.tolist())])
    cut = LOWER[np.frombuffer(data, np.uint8).reshape(-1, WINDOW_BYTES)]
    return cut, np.repeat(np.arange(len(texts)), counts), (cut != 0).sum(axis=1)


class ByteNetwork:
    """The trained network: languages and parameters. Training and scoring compute the same function."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.parameters = {"embedding": rng.normal(0, 0.5, (256, EMBEDDING)), "out": rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))),
                           "out_bias": np.zeros(len(languages)), "bias": np.zeros(len(WIDTHS) * FILTERS)}
        for width in WIDTHS:
            self.parameters[f"filter{width}"] = rng.normal(0, (width * EMBEDDING) ** -0.5, (width * EMBEDDING, FILTERS))
        self.parameters = {name: value.astype(np.float32) for name, value in self.parameters.items()}

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.parameters["bias"], 0) @ self.parameters["out"] + self.parameters["out_bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; max pooling passes them to one position for each filter."""
        p = self.parameters
        embedded, rows, pooled, places = p["embedding"][data], np.arange(len(data))[:, None], [], []
        for width in WIDTHS:
            patches = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1)[:, :WINDOW_BYTES - WIDTHS[-1] + 1].transpose(0, 1, 3, 2)
            convolved = patches.reshape(len(data), -1, width * EMBEDDING) @ p[f"filter{width}"]
            places.append(convolved.argmax(axis=1))
            pooled.append(convolved.max(axis=1))
        pooled = np.concatenate(pooled, axis=1)
        error = self._softmax(pooled)
        error[np.arange(len(data)), labels] -= 1
        error /= len(data)
        hidden = np.maximum(pooled + p["bias"], 0)
        back = (error @ p["out"].T) * (hidden > 0)
        found = {"out": hidden.T @ error, "out_bias": error.sum(axis=0), "bias": back.sum(axis=0), "embedding": np.zeros_like(p["embedding"])}
        for i, width in enumerate(WIDTHS):
            own = back[:, i * FILTERS:(i + 1) * FILTERS]
            used = data[rows[:, :, None], places[i][:, :, None] + np.arange(width)]
            patches = p["embedding"][used].reshape(len(data), FILTERS, -1)
            found[f"filter{width}"] = np.einsum("bfk,bf->kf", patches, own)
            share = own[:, :, None] * p[f"filter{width}"].T[None]
            np.add.at(found["embedding"], used.reshape(-1), share.reshape(-1, EMBEDDING))
        return found

    def train(self, data: np.ndarray, labels: np.ndarray, epochs: int = 4, batch: int = 128, rate: float = 0.01) -> ByteNetwork:
        """Fit by Adam with a falling step size; the same rows give the same network."""
        rng, step = np.random.default_rng(11), 0
        first, second = ({name: np.zeros_like(x) for name, x in self.parameters.items()} for _ in range(2))
        steps = epochs * -(-len(data) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(data))
            for start in range(0, len(data), batch):
                chosen, step = order[start:start + batch], step + 1
                for name, slope in self.gradients(data[chosen], labels[chosen]).items():
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.99 * second[name] + 0.01 * slope**2
                    scale = rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                    self.parameters[name] -= (scale * first[name] / (second[name] ** 0.5 + 1e-8)).astype(np.float32)
        return self

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What each pair of bytes adds to every filter, as the first two bytes under it and as the next two."""
        p, tables = self.parameters, [[], []]
        for width in WIDTHS:
            single = [p["embedding"] @ part for part in p[f"filter{width}"].reshape(width, EMBEDDING, FILTERS)]
            single += [np.zeros_like(single[0])] * (4 - width)
            for table, k in zip(tables, (0, 2)):
                table.append((single[k][:, None] + single[k + 1][None]).reshape(65536, FILTERS))
        return np.concatenate(tables[0], axis=1), np.concatenate(tables[1], axis=1)

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities of windows."""
        if not hasattr(self, "tables"):
            self.tables = self.pair_tables()
        pooled = np.empty((len(data), len(WIDTHS) * FILTERS), np.float32)
        for start in range(0, len(data), WINDOWS_AT_ONCE):
            chunk = data[start:start + WINDOWS_AT_ONCE]
            pairs = chunk[:, :-1].astype(np.int64) << 8 | chunk[:, 1:]
            found = self.tables[0].take(pairs[:, :-2], axis=0)
            found += self.tables[1].take(pairs[:, 2:], axis=0)
            while found.shape[1] > 1:  # halving keeps each maximum a pass over long rows
                half = found.shape[1] // 2
                found, rest = found[:, :-half], found[:, -half:]
                np.maximum(found[:, :half], rest, out=found[:, :half])
            pooled[start:start + len(chunk)] = found[:, 0]
        return self._softmax(pooled)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and probability of each text; ``und`` and 0 for a null text or one without a letter."""
        known = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known and self.languages:
            data, owner, used = windows([texts[i] for i in known])
            total = np.zeros((len(known), len(self.languages)))
            np.add.at(total, owner, self.probabilities(data) * used[:, None])
            total /= total.sum(axis=1, keepdims=True)
            for i, row in zip(known, total):
                names[i], scores[i] = self.languages[int(row.argmax())], min(1.0, float(row.max()))
        return names, scores


def fit_languages(labelled: DataFrame, per_language: int = WINDOWS_PER_LANGUAGE) -> ByteNetwork:
    """Train on about ``per_language`` windows of each ``lang``, chosen by a hash of id and text.

    Rows without ``text`` or ``lang`` are not used. One window from a document, at a place that the hash
    decides, reaches the driver. A table without labelled text gives a network without languages.
    """
    rows = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL AND text != ''")
    counts = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return ByteNetwork([])
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - WINDOW_BYTES)) + 1
    taken = rows.where(chance < shares[F.col("lang")]).select("lang", F.expr("text").substr(place.cast("int"), F.lit(WINDOW_BYTES)).alias("text"))
    sample = sorted(tuple(row) for row in taken.limit(2 * per_language * len(counts)).collect())
    languages = sorted({lang for lang, _ in sample})
    data, owner, _ = windows([text for _, text in sample])
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return ByteNetwork(languages).train(data[first], np.array([languages.index(lang) for lang, _ in sample]))


def identify(spark: SparkSession, docs: DataFrame, network: ByteNetwork) -> Column:
    """A column expression over ``text``: struct of ``lang_pred`` and ``score``."""
    shared = Shared(spark, network)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in texts_of(texts):
            for total, found in zip((names, scores), shared.value.predict(part)):
                total += found
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(docs["text"].cast("string"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text alone, with a network that never saw a quarter of the documents."""
    docs = documents(spark, data_dir)
    held_out = id_remainder("doc_id", 4) == 2
    network = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(spark, docs, network).alias("found")).select("doc_id", "held_out", "found.*")
