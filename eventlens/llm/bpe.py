"""Byte-pair encoding and decoding of whole texts with batched numpy merges.

The words of many texts are merged together.  Their symbols lie in one flat
array; each round finds the lowest-ranked pair of every word by binary search
over the sorted pair keys and merges it.  A word that occurs again in the
same task is taken from a table of finished words.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.flat import slices
from eventlens.session import ship_package

NEVER = np.int64(2**62)
KNOWN_WORDS = 300_000


@cache
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, and the other bytes
    take the code points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordEncoder:
    """Encoder of a vocabulary file whose words end in a marked symbol.

    The file normalises text to composed lower case, drops white space and
    splits the rest into words with its own pattern.
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.names = [name for name, _ in sorted({**vocab, **self.special}.items(), key=lambda x: x[1])]
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.word_pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.inner = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.final = np.array([vocab[c + end] for c in byte_symbols()], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and where each word begins."""
        encoded = [w.encode() for w in words]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(words)), size)
        last = np.cumsum(size) - 1
        symbols[last] = self.final[data[last]]
        ready = []
        rank = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.pair_ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            least = np.minimum.reduceat(rank, starts)
            size = np.diff(np.append(starts, len(symbols)))
            open_words = np.repeat(least < NEVER, size)
            ready.append((word[~open_words], symbols[~open_words]))
            symbols, word, rank, least = symbols[open_words], word[open_words], rank[open_words], np.repeat(least, size)[open_words]
            hit = np.flatnonzero(rank == least)
            if len(hit) == 0:
                break
            # Of overlapping hits, as in a run of one letter, every second one counts.
            fresh = np.concatenate([[True], np.diff(hit) != 1])
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            hit = (np.cumsum(keep) - 1)[hit]
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            changed = np.unique(np.concatenate([hit, hit[hit > 0] - 1]))
            rank[changed] = NEVER
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.pair_ranks(symbols[changed], symbols[changed + 1])
        word, symbols = (np.concatenate(x) for x in zip(*ready)) if ready else (np.zeros(0, np.int64),) * 2
        order = np.argsort(word, kind="stable")
        return symbols[order].astype("<u4"), np.searchsorted(word[order], np.arange(len(words) + 1))

    def split(self, text: str | None) -> list[str]:
        """Words and special tokens of a text, in order."""
        if not text:
            return []
        parts = self.special_split.split(text) if self.special_split else [text]
        found = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(part)
            elif part:
                # A capital sigma becomes the plain small one, also at a word's end.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += self.word_pattern.findall(plain)
        return found

    def encode(self, texts: list[str | None], known: dict[str, bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each text.  ``known`` keeps finished words between calls."""
        split = [self.split(t) for t in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = list({w for words in split for w in words} - known.keys() - self.special.keys())
        if new:
            ids, bounds = self.merge(new)
            data, bounds = ids.tobytes(), (bounds * 4).tolist()
            known.update(zip(new, [data[a:b] for a, b in zip(bounds, bounds[1:])]))
        for name, number in self.special.items():
            known[name] = np.array([number], "<u4").tobytes()
        return [b"".join([known[w] for w in words]) for words in split]

    def decode(self, ids: bytes) -> str:
        """Names of the tokens, joined by blanks, as a vocabulary file without a decoder has it."""
        names = self.names
        return " ".join([names[i] for i in np.frombuffer(ids, "<u4").tolist()])


@cache
def load_encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 decode: bool = False) -> DataFrame:
    """The columns in ``keep`` with n_tokens and token_ids, and with ``decode`` also the decoded text.

    ``token_ids`` holds little-endian unsigned 32-bit numbers.  Whole texts are
    encoded without begin and end tokens; a special token's text inside a
    document becomes that token.  A null or empty text has no tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = load_encoder(spec.value), {}
        for batch in batches:
            for part in slices(batch, "_text"):
                ids = encoder.encode(part.column("_text").to_pylist(), known)
                columns = [part.column(i) for i in range(len(keep))]
                columns += [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([encoder.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    chosen = docs.select(*keep, F.col(text).alias("_text"))
    schema = chosen.drop("_text").schema.add("n_tokens", "long").add("token_ids", "binary")
    if decode:
        schema = schema.add("decoded", "string")
    names = schema.names
    return chosen.mapInArrow(encode, schema)


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs, path, decode=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
