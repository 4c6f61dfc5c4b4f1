"""Encodings and prefix counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm import bpe, token_counts

# Texts made up for the test.
ODD = [None, "", " ", "a", "aaaaaaa aaaa", "Hello  World\n\n  it's we'RE 12345 é́ İSTANBUL ΟΔΟΣ 你好 \U0001f600\U0001f468‍\U0001f469",
       "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>", "don'trell !!'re ...  \t\r\n end  ", "z" * 5000, "  nb\x00\x1f"]


def made_up_texts(n: int = 300) -> list[str | None]:
    rng = random.Random(3)
    parts = ["the", "ation", "er", "re", " ", "  ", "\n", "'s", "'ll", "12", "7", "ü", "ß", "é", "A", "Th", "!", "...", "Ж", "漢", "\U0001f600", "q", "zx", "aa"]
    return ODD + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(n)]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding_equal_the_library():
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    own = bpe.load_encoder(open(path("word_bpe_49k.json"), encoding="utf-8").read())
    texts = made_up_texts()
    for text, ids in zip(texts, own.encode(texts, {})):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_prefix_counts_equal_encodings_of_the_prefixes():
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    own = token_counts.load_counter(open(path("byte_bpe_50k.json"), encoding="utf-8").read())
    for text in made_up_texts():
        words = own.split(text)
        assert "".join(words) == (text or "")
        assert sum(map(own.count, words)) == len(library.encode(text or "", add_special_tokens=False).ids), text
        for word in words[:20]:
            if word.isalpha():
                counts = own.prefix_counts(word.encode())
                for n in range(1, min(len(word), 40)):
                    assert counts[len(word[:n].encode())] == len(library.encode(word[:n]).ids)


@pytest.mark.parametrize("budget", [1, 5, 17])
def test_truncation_keeps_the_budget(budget):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    own = token_counts.load_counter(open(path("byte_bpe_50k.json"), encoding="utf-8").read())
    for text in filter(None, made_up_texts(100)):
        words = own.split(text)
        ends = list(np.cumsum([own.count(w) for w in words]))
        cut = own.fitting_chars(words, ends, budget)
        assert len(library.encode(text[:cut]).ids) <= budget or cut == 0
        assert cut == len(text) or ends[-1] > budget


def test_queries_over_odd_rows(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts(20))] + [(None, "a null id", "y"), (0, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(str(tmp_path / "documents.parquet"))
    encoded = bpe.document_encodings(spark, str(tmp_path)).collect()
    counted = token_counts.document_token_counts(spark, str(tmp_path)).collect()
    assert len(encoded) == len(counted) == len(rows)
    texts = {i: t or "" for i, t, _ in rows[:-2]}
    assert all(r["n_bytes"] == len(texts[r["doc_id"]].encode()) for r in counted if r["doc_id"])
