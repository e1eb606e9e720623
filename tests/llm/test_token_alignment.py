"""Aligned tokens of two vocabularies against a plain comparison of their ends."""

import os
import random
from collections import Counter, deque

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm import token_alignment
from marquee.llm.token_alignment import align, model_pieces, with_counts
from marquee.llm.word_bpe import id_pieces, vocabulary_text


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def brute_force(texts, model):
    """Per text (n_a, n_b, groups, links) from the libraries' own ids of the whole text."""
    a, b = Tokenizer.from_str(vocabulary_text()), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    a_bytes, b_bytes = id_pieces(vocabulary_text()), model_pieces(b)
    out = []
    for text in texts:
        x = a.encode(" " + text, add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(a_bytes[i] for i in x) != whole or b"".join(b_bytes[i] for i in y) != whole:
            x, y = [], []
        groups, links, left, right, u, v = [], [], [], [], 0, 0
        todo = deque((i, len(a_bytes[i])) for i in x), deque((i, len(b_bytes[i])) for i in y)
        while todo[0] or todo[1]:
            if u <= v:
                i, n = todo[0].popleft()
                left.append(i)
                u += n
            else:
                i, n = todo[1].popleft()
                right.append(i)
                v += n
            if u == v:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                links.append((left[-1], right[-1]))
                left, right = [], []
        out.append((len(x), len(y), ";".join(groups), links))
    return out


@pytest.mark.parametrize("common", [0, 40, 1 << 18])
def test_matches_brute_force(spark, model, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "STRETCH", 16)
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    rng = random.Random(5)
    parts = ["the", " the", " ", "  ", "\n", " \n ", "don't", "Straße", "日本語", " ", "\x85", "123", "é", "<|endoftext|>", "<s>", "<0x41>", "🙂", "\t", "\x00", " antidisestablishment", "é"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 4, 50]))) for _ in range(150)]
    texts += ["a▁b", "", None, " ", "  ", "x", "x " * 20_000, "y" * 5_000, " " * 1_000_000 + "a", texts[0]]
    frame = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 as links", "2 as id")
    expected = brute_force(texts, model)
    counts = Counter(pair for *_, links in expected for pair in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    got = {r.doc_id or 0: r for r in with_counts(align(frame, vocabulary_text(), model)).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        row = got[i]
        assert (row.n_a, row.n_b, row.groups, row.n_groups) == (n_a, n_b, groups, len(links)), texts[i]
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == highest[x[1]] for x in links)
    assert expected[150][:2] == (0, 0) and expected[0][0] > 0


def test_empty_table(spark, model):
    assert with_counts(align(spark.createDataFrame([], "doc_id long, text string"), vocabulary_text(), model)).collect() == []
