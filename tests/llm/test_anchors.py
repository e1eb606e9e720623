"""Recurring passages: what many texts share is handed out once."""

import random

from marquee.llm.anchors import passages, recurring_runs
from marquee.llm.repeated_passages import GRAM, _cut_words, _word_symbols, ranked_texts


def test_a_passage_shared_by_all_partitions_is_handed_out_once(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    shared = " ".join(word() for _ in range(60))
    rows = [(i, " ".join([word() for _ in range(30)] + [shared] + [word() for _ in range(30)])) for i in range(40)]
    docs = ranked_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(20), "doc_id", "text")
    found = passages(docs, recurring_runs(docs, _word_symbols, 20, GRAM), _cut_words, 20).collect()
    # Runs at the passage's ends depend on the words around it; the others are the same in all 40 texts.
    inside = [bytes(r.passage) for r in found if bytes(r.passage).decode() in shared]
    assert inside and len(set(inside)) == len(inside)


def test_a_frequent_phrase_brings_no_different_passages_together(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    phrase = " ".join(word() for _ in range(GRAM + 4))
    rows = [(i, " ".join([*(word() for _ in range(30)), phrase, *(word() for _ in range(30))])) for i in range(300)]
    docs = ranked_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    assert recurring_runs(docs, _word_symbols, 20, GRAM).count() == 0
