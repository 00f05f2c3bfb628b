"""Token ids of whole texts from a tokenizer file, with a memory of words already seen.

A byte-level BPE never merges across a space that follows a visible character: its split pattern
always starts a new piece there. Words recur far more often than texts, so each distinct word is
encoded once and a text's ids are joined from its words. The result equals encoding the whole text
at once.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from courtline.llm.common import Shared
from courtline.tasks import ship_by_value

ship_by_value(__name__)

#: Words after which a Python worker's memory starts a new generation; the generation before stays at hand.
REMEMBERED_WORDS = 400_000
#: New words that are encoded as one text.
WORDS_AT_ONCE = 2000
#: Marks that form a piece of their own after letters.
MARKS = ".,;:!?"
#: How byte-level vocabularies spell a space.
SPACE = "\u0120"
#: A space at which a text may not be cut, because no visible character is beside it.
NO_CUT = re.compile(r"\s (?:\s|$)")
#: The spaces at which a text with such places may be cut.
CUT = re.compile(r"(?<=\S) ")


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; travels to tasks as the tokenizer's JSON.

    Ids are those of the library's plain call: a special token's name inside a text becomes that token.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self.tokenizer = None
        #: Ids of each word with the space before it.
        self.seen: dict[str, bytes] = {}
        self.seen_before: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {"tokenizer_json": self.tokenizer_json, "tokenizer": None, "seen": {}, "seen_before": {}}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
            self.tokenizer.encode_special_tokens = True
            self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
            names = self.tokenizer.get_vocab(with_added_tokens=True)
            self.id_bytes = np.zeros(max(names.values()) + 1, np.int64)
            self.id_bytes[list(names.values())] = [len(name) for name in names]
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words: letters with marks after them as two pieces each, all others many at a time."""
        letters = {word: word.rstrip(MARKS) for word in words}
        letters = {word: plain for word, plain in letters.items() if plain.isalpha()}
        new = [plain for plain in set(letters.values()) if plain not in self.seen]
        if new:
            self._encode([])
            (spelled, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(" " + " ".join(new))
            split = self.tokenizer.model.tokenize
            self.seen.update((plain, array("I", [token.id for token in split(SPACE + name)]).tobytes())
                             for plain, name in zip(new, spelled.split(SPACE)[1:]))
        marks = list({word[len(plain):] for word, plain in letters.items()})
        marks = dict(zip(marks, (ids.tobytes() for ids in self._encode(marks))))
        self.seen.update([(word, self.seen[plain] + marks[word[len(plain):]]) for word, plain in letters.items()])
        alone = [word for word in words if not word or word[-1].isspace()]
        self.seen.update(zip(alone, (ids.tobytes() for ids in self._encode([" " + word for word in alone]))))
        words = [word for word in words if word and word not in letters and not word[-1].isspace()]
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start:start + WORDS_AT_ONCE]
            ids = self._encode([" " + " ".join(some)])[0]
            ends = np.cumsum([len(word.encode()) + 1 for word in some])
            stops = 4 * (np.searchsorted(np.cumsum(self.id_bytes[ids]), ends) + 1)
            packed, stops = ids.tobytes(), [0, *stops.tolist()]
            self.seen.update((word, packed[a:b]) for word, a, b in zip(some, stops, stops[1:]))

    def _join(self, cut: pa.ListArray) -> list[bytes]:
        """Ids of texts that are cut into words: each distinct word is looked up once, and Arrow lines up the rest."""
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen, self.seen_before = {}, self.seen
        coded, starts = cut.flatten().dictionary_encode(), cut.offsets.to_numpy()
        words = coded.dictionary.to_pylist()
        new = [word for word in words if word not in self.seen]
        self.seen.update((word, self.seen_before[word]) for word in new if word in self.seen_before)
        self._learn([word for word in new if word not in self.seen_before])
        ids = pa.array(map(self.seen.__getitem__, words), pa.large_binary()).take(coded.indices)
        places, packed = np.frombuffer(ids.buffers()[1], np.int64), memoryview(ids.buffers()[2] or b"")
        first = self._encode([words[i] for i in coded.indices.take(pa.array(starts[:-1])).to_pylist()])
        return [own.tobytes() + packed[a:b] for own, a, b in zip(first, places[starts[:-1] + 1].tolist(), places[starts[1:]].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes, four for each id."""
        self._encode([])
        named = [i for i, text in enumerate(texts) if any(name in text for name in self.special)]
        if named:  # words alone don't show special tokens
            self.tokenizer.encode_special_tokens = False
            whole = dict(zip(named, (ids.tobytes() for ids in self._encode([texts[i] for i in named]))))
            self.tokenizer.encode_special_tokens = True
            others = iter(self.encode([text for i, text in enumerate(texts) if i not in whole]))
            return [whole[i] if i in whole else next(others) for i in range(len(texts))]
        odd = [NO_CUT.search(text) is not None for text in texts]
        plain = pa.array([text for text, is_odd in zip(texts, odd) if not is_odd], pa.large_string())
        plain = iter(self._join(pc.split_pattern(plain, " ")) if len(plain) else [])
        others = [CUT.split(text) for text, is_odd in zip(texts, odd) if is_odd]
        others = iter(self._join(pa.array(others, pa.list_(pa.large_string()))) if others else [])
        return [next(others if is_odd else plain) for is_odd in odd]


def shared_encoder(spark: SparkSession, path: str | None = None) -> Shared:
    """The encoder of one tokenizer file for all tasks. A worker keeps it, and the pieces seen, between tasks."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return Shared(spark, TextEncoder(file.read()))
