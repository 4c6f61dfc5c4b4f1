"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash

from eventlens.llm import simhash
from eventlens.llm.flat import whole_groups


def brute_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(codes: list[int], bits: int = 3) -> list[int]:
    root = list(range(len(codes)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(codes))]


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n ", "One", "one", "one two", "é É A", "İx \x1f y"]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([5, 60, 400]))
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs.repartition(5)).collect()}
    codes = [brute_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] & (2**64 - 1) for i in range(len(texts))] == codes
    assert [got[i]["component_id"] for i in range(len(texts))] == brute_groups(codes)


def test_index_finds_every_link_of_a_chain():
    rng = np.random.default_rng(1)
    codes = [0]
    for _ in range(3000):
        codes.append(codes[-1] ^ int(sum(1 << int(b) for b in rng.choice(48, 3, replace=False)) if rng.random() < 0.8 else rng.integers(0, 2**48)))
    codes = np.unique(np.array(codes, np.uint64))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    got = simhash.linked_roots(np.zeros(len(codes), int), codes, np.arange(len(codes)), 3)
    assert got.tolist() == brute_groups(codes.tolist())


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicate_groups(spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "zz")], schema)).collect()
    assert sorted(f"{r.doc_id} {r.component_id}" for r in rows) == ["7 7", "7 7", "None 7", "None None"]


def test_crowded_blocks_are_split_without_losing_a_link(spark):
    rng = random.Random(8)
    codes = {0, 2**64 - 1}
    for _ in range(60):
        # One block in common, so that all of these meet under its value.
        code = rng.getrandbits(48) << 16 | 7
        for _ in range(4):
            codes.add(code)
            for bit in rng.sample(range(64), 3):
                code ^= 1 << bit
    table = spark.createDataFrame([(c - (c >> 63 << 64),) for c in codes], "fingerprint long")
    for bits in (0, 1, 3):
        want = {tuple(sorted(p)) for p in itertools.combinations(codes, 2) if (p[0] ^ p[1]).bit_count() <= bits}
        for crowded in (1, 20, 10**6):
            groups = defaultdict(list)
            for *key, code in simhash.equal_bit_groups(table, bits, crowded).collect():
                groups[tuple(key)].append(code & (2**64 - 1))
            met = {tuple(sorted(p)) for members in groups.values() for p in itertools.combinations(members, 2)}
            assert want <= met


def test_groups_do_not_depend_on_splitting(spark):
    docs = spark.createDataFrame([(i, f"a b c d e f g h i j k l m n o p q r s t u v w x y z {i % 40}") for i in range(200)], "doc_id long, text string")
    plain, split = (sorted(simhash.near_duplicate_groups(docs, crowded=n).collect()) for n in (10**6, 1))
    assert plain == split


def test_tables_of_whole_groups():
    keys = np.repeat(np.arange(9), [1, 5, 1, 1, 12, 2, 1, 1, 3])
    batches = pa.table({"k": keys}).to_batches(max_chunksize=4)
    tables = [t.column("k").to_pylist() for t in whole_groups(iter(batches), ["k"], 3)]
    assert sum(tables, []) == keys.tolist() and len(tables) > 3
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
    assert not list(whole_groups(iter([]), ["k"], 3))
