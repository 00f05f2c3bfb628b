import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtline.llm import bpe, packing, token_coder



def expected_ids(docs, end):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    return [(row.doc_id, tokenizer.encode(row.text or "", add_special_tokens=False).ids + [end]) for row in docs.collect()]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_cached_pieces_give_the_ids_of_whole_texts():
    rng = random.Random(1)
    signs = [" ", "  ", "\n", ".", ",", ".,", "'s", "don't", "ab", "É", "½", "\t", "\x1c", "<|endoftext|>", "7", " ", "🙂", "_", "x."]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        found = bpe.TextEncoder(file.read()).encode(texts)
    for text, ids, whole in zip(texts, found, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.ids, repr(text)


@pytest.mark.parametrize("ids", [[], [5], [0] * 9000, list(range(5000)), [70000, 3, 70000], ([1, 2, 3, 4] * 3000)[:-1]])
def test_coder_returns_what_it_was_given(ids):
    header, code = token_coder.encode_ids(np.array(ids, np.int64))
    assert token_coder.decode_ids(header, code).tolist() == ids


def test_predictable_ids_take_less_room_and_damage_is_noticed():
    rng = np.random.default_rng(2)
    phrase = rng.integers(0, 50_000, 300)
    ids = np.tile(phrase, 100)
    segment = token_coder.write_segment([1], [ids.astype("<u4").tobytes()])
    assert len(segment) < len(ids)  # under a byte an id
    damaged = bytearray(segment)
    damaged[-len(segment) // 4] ^= 0x55
    with pytest.raises(ValueError):
        token_coder.read_segment(bytes(damaged))


def test_token_table_keeps_every_document(spark, odd_docs, no_docs):
    rows = token_coder.read_token_table(token_coder.write_token_table(spark, odd_docs)).collect()
    want = sorted(expected_ids(odd_docs, 2), key=lambda x: (x[0] is not None, x[0]))
    rows.sort(key=lambda row: row.start)
    start = 0
    for row, (doc_id, ids) in zip(rows, want, strict=True):
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), crc(ids))
        start += len(ids)
    assert token_coder.read_token_table(token_coder.write_token_table(spark, no_docs)).count() == 0


def test_packing_cuts_one_stream_without_gaps(spark, odd_docs, no_docs):
    pieces = sorted(packing.pack(spark, odd_docs.repartition(3), length=64).collect(), key=lambda p: (p.sequence_id, p.offset))
    place = 0
    for piece in pieces:
        assert piece.sequence_id * 64 + piece.offset == place and piece.offset + piece.length <= 64
        assert crc(np.frombuffer(piece.ids, "<u4")) == piece.ids_crc32 and len(piece.ids) == 4 * piece.length
        place += piece.length
    want = expected_ids(odd_docs, 1)
    assert place == sum(len(ids) for _, ids in want)
    joined = b"".join(p.ids for p in pieces if p.doc_id == 5)
    assert np.frombuffer(joined, "<u4").tolist() == dict(want)[5]
    assert packing.pack(spark, no_docs).count() == 0




def test_encoder_equals_whole_text_encoding(monkeypatch):
    """Made-up texts of letters, marks and every sort of white space, with a memory that starts new generations often."""
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    encoder, draw = bpe.TextEncoder(tokenizer.to_str()), random.Random(1)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    signs = [" "] * 8 + [*"ab.,'s1\n\n\t\r\x1c\x1f\x85\xa0　​é日😀_-́\x00", "<|endoftext|>", "'ll", " the"]
    for _ in range(40):
        texts = ["".join(draw.choices(signs, k=draw.randint(0, 14))) for _ in range(100)]
        whole = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
        assert encoder.encode(texts) == whole
