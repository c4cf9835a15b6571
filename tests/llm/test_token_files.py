"""Token files: exact round trips of ids and documents made up for the tests."""

import random
import tempfile

import numpy as np

from dqaudit.llm import token_files, tokens


def test_packed_words_give_back_every_id():
    rng = np.random.default_rng(1)
    for count in (0, 1, 59, 60, 61, 1000):
        for largest in (2, 5, 300, 60_000, 1 << 31, 1 << 59):
            ids = rng.integers(0, largest, count).astype(np.uint64)
            ids[rng.integers(0, count, count // 2) if count else []] = 0
            words = token_files.pack(ids)
            assert (token_files.unpack(words, count) == ids).all()
    assert len(token_files.pack(np.zeros(600, np.uint64))) == 10
    assert len(token_files.pack(np.full(8, 1 << 40, np.uint64))) == 8


def test_byte_encoder_equals_the_tokenizer():
    encoder = tokens.byte_encoder(f"{tokens.tokenizer_dir()}/byte_bpe_50k.json")
    parts = ["a", "the", " ", "  ", "\n", "\n\n", "'s", "é", "12", "!!", "日本", "\x1c", "\x85", "🙂", "\xa0", "<|endoftext|>", "end.", "\t", "İ", "…"]
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids


def test_files_hold_every_document_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENTS", 2)
    texts = {5: "one two", 3: None, 9: "", 4: "long " * 150_000, 1: "Größe\n\n zwei", -2: "x", 7: "words " * 60}
    rows = [(i, t, 0) for i, t in texts.items()] + [(7, texts[7], 0), (None, "lost", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    folder = tempfile.mkdtemp(prefix="dqaudit-test-") + "/files"
    token_files.write_tokens(docs, folder)
    found = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [-2, 1, 3, 4, 5, 7, 7, 9]
    encoder, start = tokens.byte_encoder(f"{tokens.tokenizer_dir()}/byte_bpe_50k.json"), 0
    for r in found:
        ids = [*encoder._tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, token_files.END_TOKEN]
        assert (r.start, r.n_tokens) == (start, len(ids)) and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_tokens(docs.limit(0), f"{folder}-empty")
    assert token_files.read_tokens(spark, f"{folder}-empty").count() == 0
