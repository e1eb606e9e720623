"""Word-table BPE against the tokenizer library on whole texts."""

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from marquee.llm.word_bpe import decode, encode, encode_and_back, token_digests, vocabulary_text


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_text_match_the_library(spark, path):
    rng = random.Random(2)
    parts = ["the", " the", "  ", "\n", "\n\n ", "don't", "'S", "ß", "日本語", " ", " ", "\x1c", "\x85", "123", "½", "é", "<|endoftext|>", " <|endoftext|> ", "🙂", "...", " #$", "\t", "\r\n", "​", "\x00"]
    rows = [(i, "".join(rng.choices(parts, k=rng.choice([1, 5, 60])))) for i in range(300)]
    rows += [(400, None), (401, ""), (None, "no id"), (402, "long " * 200_000), (403, " " * 1_000_000 + "a"), rows[0]]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids", "2 as id", "3 as decoded")
    plain = Tokenizer.from_file(path)
    expected = []
    for i, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        expected.append((i, ids, plain.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, list(r.ids), r.decoded) for r in encode_and_back(frame, vocabulary_text(path)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    steps = decode(encode(frame, vocabulary_text(path)), vocabulary_text(path))
    assert sorted(((r.doc_id, list(r.ids), r.decoded) for r in steps.collect()), key=str) == sorted(expected, key=str)


def test_digests(spark, path, scratch):
    texts = {1: "A line\nand  another.", 2: "", 3: None, 4: "½ <|endoftext|>"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    plain = Tokenizer.from_file(path)
    digest = lambda text: sha256(text.encode()).hexdigest()
    for row in token_digests(spark, scratch, path).collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(texts[row.doc_id] or ""))


def test_empty_table(spark, path):
    assert encode_and_back(spark.createDataFrame([], "doc_id long, text string"), vocabulary_text(path)).collect() == []
