import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, row_id string, root string"


def words(rng: random.Random, n: int, letters: str = "abcdeilmnorst") -> list[str]:
    """Invented words, made up for the tests."""
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null and empty texts, a missing id, a repeated row, a very long text, and columns whose names operators use."""
    rng = random.Random(3)
    long_text = " ".join(words(rng, 30_000))
    texts = [(1, "Plain words, and some more. <|im_start|>"), (2, None), (3, ""), (4, "  \n\n "), (5, long_text), (6, "a\x01b\x1c 12 日本語 🙂 <|endoftext|> and <|endoftext|>on"),
             (7, "Plain words, and some more."), (7, "Plain words, and some more."), (None, "no id here"), (9, "1 2 3 ... !!")]
    return spark.createDataFrame([(i, t, "en", None, None, "x", "y", "z") for i, t in texts], SCHEMA).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
