"""Removal of repeated byte strings and word spans against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from eventlens.llm import span_dedup, suffix_dedup


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = ["a", "the", "é", "word", "zz", "漢字", "Q"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 80))) for _ in range(6)]
    texts: list[str | None] = [None, "", "a", "ab" * 300, "aaaa " * 90, " \n\t "]
    for _ in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=rng.randint(0, 50))) for _ in range(3)]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[-3:]


def brute(rows: list, window: int) -> list[np.ndarray]:
    """Which units of each row lie in a window that starts in two places."""
    seen = Counter(tuple(r[i:i + window]) for r in rows for i in range(len(r) - window + 1))
    masks = []
    for r in rows:
        mask = np.zeros(len(r), bool)
        for i in range(len(r) - window + 1):
            if seen[tuple(r[i:i + window])] > 1:
                mask[i:i + window] = True
        masks.append(mask)
    return masks


def test_suffix_order_is_sorted():
    rng = np.random.default_rng(1)
    for top in (2, 4, 200):
        data = np.zeros(3000 + 60, np.uint8)
        data[:3000] = rng.integers(0, top, 3000)
        data[2999] = 0
        order = suffix_dedup.suffix_order(data, 3000, 40)
        assert sorted(order.tolist()) == list(range(3000))
        keys = [data[i:i + 40].tobytes() for i in order]
        assert keys == sorted(keys)


def test_repeated_strings_equal_brute_force(spark):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(4)
    raw = [(t or "").encode() for t in texts]
    for length in (200, 40):
        got = {r["doc_id"]: r for r in suffix_dedup.drop_repeated_strings(docs, length=length).collect()}
        assert len(got) == len(texts)
        for i, (data, mask) in enumerate(zip(raw, brute(raw, length))):
            spans = int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum())
            kept = bytes(b for b, gone in zip(data, mask) if not gone)
            assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(data), mask.sum(), spans, kept)


def test_repeated_spans_equal_brute_force(spark):
    texts = made_up_texts(2)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(4)
    split = [(t or "").encode().split() for t in texts]
    for length in (35, 8):
        got = {r["doc_id"]: r for r in span_dedup.drop_repeated_spans(docs, length=length).collect()}
        for i, (own, mask) in enumerate(zip(split, brute(split, length))):
            kept = b" ".join(w for w, gone in zip(own, mask) if not gone)
            assert (got[i]["n_words"], got[i]["n_removed"], bytes(got[i]["kept"])) == (len(own), mask.sum(), kept)


def test_repeated_and_empty_rows(spark):
    schema = "doc_id long, text string"
    rows = [(1, "b" * 10 + "xyz" * 70), (1, "b" * 10 + "xyz" * 70), (None, "q" * 150), (1, "other")]
    got = suffix_dedup.drop_repeated_strings(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["n_bytes"], r["n_removed"]) for r in got) == [(5, 0), (150, 0), (220, 220), (220, 220)]
    assert suffix_dedup.drop_repeated_strings(spark.createDataFrame([], schema)).count() == 0


def test_many_texts_under_one_id_and_under_none(spark):
    # Texts made up for the test: all start with a number of their own, and every second one ends in a common passage.
    rng = random.Random(3)
    passage = " ".join(str(rng.randrange(10**6)) for _ in range(12))
    texts = [" ".join([f"{i:05d}", *(str(rng.randrange(10**6)) for _ in range(i % 9 + 8))]) + (f" {passage}" if i % 2 else "") for i in range(6000)]
    docs = spark.createDataFrame([(7 if i % 4 < 2 else None, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    for drop, units, glue, length in ((suffix_dedup.drop_repeated_strings, [t.encode() for t in texts], b"", 40),
                                      (span_dedup.drop_repeated_spans, [t.encode().split() for t in texts], b" ", 8)):
        expected = []
        for own, mask in zip(units, brute(units, length)):
            kept = [own[i:i + 1] if glue == b"" else own[i] for i in np.flatnonzero(~mask)]
            expected.append((int(mask.sum()), glue.join(kept)))
        assert sorted((r["n_removed"], bytes(r["kept"])) for r in drop(docs, length=length).collect()) == sorted(expected)
