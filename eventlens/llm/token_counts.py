"""Exact token counts at every prefix of a text, without encoding it again.

A byte-pair encoding is valid when each two neighbouring tokens would stay
apart if they were encoded alone.  So the last token of every prefix of a word
follows from the last tokens of its shorter prefixes, and the count of a
prefix is one more than the count before its last token.  These tables are
kept by distinct word; sums over a text's words give the count at any place,
which answers length limits and truncation.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bpe import byte_symbols
from eventlens.llm.flat import slices
from eventlens.session import ship_package

# Pattern of the byte-level vocabulary family that splits a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
# A task keeps the prefix tables of so many distinct words, or of words with so many bytes.
KNOWN_WORDS, KNOWN_BYTES = 300_000, 8_000_000
NEVER = 1 << 60


class PrefixCounter:
    """Token counts at all prefixes of words, for a byte-level vocabulary file."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        vocab = parts["model"]["vocab"]
        plain = {c: b for b, c in enumerate(byte_symbols())}
        self.tokens = {bytes(plain[c] for c in name): number for name, number in vocab.items()}
        self.longest = max(map(len, self.tokens))
        self.special = {t["content"] for t in parts["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.word_pattern = regex.compile(WORD_PATTERN)
        self.rank, self.halves = {}, {}
        for rank, pair in enumerate(parts["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.rank[vocab[a], vocab[b]] = rank
            self.halves.setdefault(vocab[a + b], (vocab[a], vocab[b], rank))
        self.edges: tuple[dict, dict] = ({}, {})
        self.apart: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Symbols that stand at one side of a token while it is built, each with the rank of the merge that ends it."""
        found = self.edges[side].get(token)
        if found is None:
            if token in self.halves:
                *half, rank = self.halves[token]
                inner = self.edge(half[side], side)
                found = [*inner[:-1], (inner[-1][0], rank), (token, NEVER)]
            else:
                found = [(token, NEVER)]
            self.edges[side][token] = found
        return found

    def first_crossing(self, left: int, right: int) -> int:
        """Rank of the first merge that would join the end of one token with the start of the next."""
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.rank.get((x, y), NEVER)
            if rank < x_until and rank <= y_until:
                return rank
            if x_until == y_until == NEVER:
                return NEVER
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def is_whole(self, token: int) -> bool:
        """Whether a token's own bytes are encoded as that one token."""
        found = self.whole.get(token)
        if found is None:
            a, b, rank = self.halves.get(token, (0, 0, 0))
            found = token not in self.halves or (self.is_whole(a) and self.is_whole(b) and self.first_crossing(a, b) == rank)
            self.whole[token] = found
        return found

    def prefix_counts(self, word: bytes) -> list[int]:
        """Tokens of each prefix of a word, from the empty one to the whole word."""
        counts, last = [0], [-1]
        tokens, apart = self.tokens, self.apart
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = tokens.get(word[start:end])
                if token is None:
                    continue
                before = last[start]
                if before < 0:
                    fits = self.is_whole(token)
                else:
                    fits = apart.get((before, token))
                    if fits is None:
                        fits = apart[before, token] = self.is_whole(token) and self.first_crossing(before, token) == NEVER
                if fits:
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def split(self, text: str | None) -> list[str]:
        if not text:
            return []
        parts = self.special_split.split(text) if self.special_split else [text]
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.word_pattern.findall(part))]

    def table(self, word: str) -> array:
        """Tokens of each prefix of a word, by bytes; a special token counts as a whole."""
        return array("i", (0, 1) if word in self.special else self.prefix_counts(word.encode()))

    def count(self, word: str) -> int:
        return self.table(word)[-1]

    def fitting_chars(self, words: list[str], before: list[int], budget: int, known: dict[str, array] | None = None) -> int:
        """Characters of the longest prefix of a text with at most ``budget`` tokens.

        A text is never cut inside a contraction or a special token, nor between
        a word and the blank before it, as the rest would then split otherwise.
        ``known`` holds the tables of words that were counted before.
        """
        at = next((i for i, n in enumerate(before) if n > budget), len(words))
        if at == len(words):
            return sum(map(len, words))
        chars, word, left = sum(map(len, words[:at])), words[at], budget - (before[at - 1] if at else 0)
        if word in CONTRACTIONS or word in self.special:
            return chars
        counts = (known or {}).get(word) or self.table(word)
        cuts = range(len(word) - 1, 1 if word[0] == " " else 0, -1)
        return chars + next((n for n in cuts if counts[len(word[:n].encode())] <= left), 0)


@cache
def load_counter(spec: str) -> PrefixCounter:
    return PrefixCounter(spec)


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` with n_bytes, n_tokens and fitting_chars.

    ``fitting_chars`` is the length of the longest prefix with at most
    ``budget`` tokens.  Whole texts are counted, without begin and end tokens;
    a null or empty text has none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known, volume = load_counter(spec.value), {}, 0
        for batch in batches:
            for part in slices(batch, "_text"):
                if len(known) > KNOWN_WORDS or volume > KNOWN_BYTES:
                    known.clear()
                    volume = 0
                totals, fitting = [], []
                for words in map(counter.split, part.column("_text").to_pylist()):
                    for word in words:
                        if word not in known:
                            known[word] = counter.table(word)
                            volume += len(known[word])
                    counts = [known[w][-1] for w in words]
                    totals.append(sum(counts))
                    fitting.append(sum(map(len, words)) if totals[-1] <= budget
                                   else counter.fitting_chars(words, list(accumulate(counts)), budget, known))
                columns = [part.column(i) for i in range(len(keep) + 1)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())], names=schema.names)

    chosen = docs.select(*keep, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                         F.col(text).alias("_text"))
    schema = chosen.drop("_text").schema.add("n_tokens", "long").add("fitting_chars", "long")
    return chosen.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds the limit, and how much of it would fit."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(docs, path, limit).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")
