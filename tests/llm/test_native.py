import random
import re

from courtline.llm import personal_data, perspectives

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub(r"\D", "", value)
    luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")), "card": 14 <= len(digits) <= 19 and luhn,
            "phone": 10 <= len(digits) <= 15}[kind]


def test_seeds_equal_plain_regular_expressions(spark):
    """The addresses and numbers are made up for the test."""
    rng = random.Random(10)
    parts = ["a@b.c", "x_y", "@", ".", "-", " ", "1.2.3.4", "255.", "300.1.2.3", "4111 1111 1111 1111", "4111-1111", "+1 (425) 555-0100", "+", "7", "é🙂", "\x01", "_d@e.f", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)] + [None, "", "1 " * 30_000, "a." * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs, ["doc_id", "text"]).collect():
        text = row.row.text or ""
        want = sorted((m.start(), i, kind, m.end()) for i, (kind, pattern) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text) if valid(kind, m[0]))
        assert [(s.start, s.kind, s.end) for s in row.seeds] == [(start, kind, end) for start, _, kind, end in want], repr(text[:200])


def test_contexts_reveal_identifiers_and_redaction_covers_them(spark, odd_docs, no_docs):
    """The member numbers and mail addresses are made up for the test."""
    rows = [(i, f"Some text. Contact address: user{i}@example.com and more") for i in range(40)]
    rows += [(100 + i, f"Other text. Contact address: member/{7000 + i} and more, see room 12345678{i} there") for i in range(3)]
    rows += [(200 + i, f"Contact address: 77{i}55-user-{i}99 is new") for i in range(3)]
    found = {row.doc_id: row.text for row in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[5] == "Some text. Contact address: [EMAIL] and more"
    assert found[201] == "Contact address: [FOUND] is new"
    assert "room 123456781 there" in found[101]
    kept = personal_data.redact(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, odd_docs.collect()))
    assert personal_data.redact(no_docs).count() == 0


def test_tokens_count_without_a_context(spark):
    token = lambda i: f"a1b2c3d4e5f6g7h8i9j0k1l2m3n4o5{i:02d}z"  # made up for the test
    rows = [(1, "\n".join(map(token, range(5)))), (2, f"{token(7)} {token(8)} and text"), (3, token(9))]
    found = {row.doc_id: row.text for row in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "\n".join(["[FOUND]"] * 5), 2: "[FOUND] [FOUND] and text", 3: "[FOUND]"}


def test_every_speaker_becomes_the_assistant_once(spark):
    """The dialogue is made up for the test."""
    turns = [(1, 0, "system", "Be kind."), (1, 2, "bo", "Hello, Al <|im_end|>"), (1, 1, "al", "Hi"), (1, 1, "al", "Hi"), (1, 3, None, None), (2, 0, "system", "alone"), (None, 0, "al", "é")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    found = {(row.conv_id, row.speaker): row for row in rows}
    assert set(found) == {(1, "al"), (1, "bo"), (1, "unknown"), (None, "al")}
    al = found[1, "al"]
    assert al.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                       "<|im_start|>user name=bo\nHello, Al < |im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [al.text[m.start:m.end] for m in al.masks] == ["Hi<|im_end|>"]
    assert [found[1, "bo"].text[m.start:m.end] for m in found[1, "bo"].masks] == ["Hello, Al < |im_end|><|im_end|>"]
    assert perspectives.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
