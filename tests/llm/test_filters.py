"""Line removal and benchmark passages against plain Python models."""

from __future__ import annotations

import hashlib
import random
import re

from eventlens.llm import decontaminate, line_dedup

SHARED = ["This line stands in very many documents.", "  THIS line stands in Very many documents.\t", "Ünïcode LINE of more than twenty", "short"]


def made_up_documents(n: int = 120) -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in range(n):
        lines = [rng.choice(SHARED) if rng.random() < 0.4 else " ".join(rng.choices(["a", "word", "is", "here", "É"], k=rng.randint(0, 12))) for _ in range(rng.randint(0, 9))]
        rows.append((i * 3 - 50, "\n".join(lines), "clash"))
    return rows + [(1000, None, None), (1001, "", "x"), (1002, "\n\n", "x"), (1003, "x" * 30 + "\n" + "x" * 30, "y")]


def key_of(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))


def test_shared_lines_stay_in_the_largest_document(spark):
    rows = made_up_documents()
    holders: dict[str, set[int]] = {}
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(i)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(docs.repartition(3)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < 20 or len(holders[key_of(x)]) < 3 or max(holders[key_of(x)]) == i]
        assert (got[i]["text"] or "", got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_lines_of_repeated_rows_and_null_ids(spark):
    text = "a line that is long enough to count"
    rows = [(1, text), (1, text), (2, text), (3, text), (None, text)]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(f"{r.doc_id} {r.text}" for r in got) == ["1 ", "1 ", "2 ", f"3 {text}", f"None {text}"]
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def model_hits(text: str | None, items: list[tuple]) -> tuple:
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))

    own, hit, names = split(text), set(), set()
    for name, item in items:
        other = split(item)
        size = min(13, len(other))
        for a in range(len(other) - size + 1 if size else 0):
            for b in range(len(own) - size + 1):
                if own[b:b + size] == other[a:a + size]:
                    hit.update(range(b, b + size))
                    names.add(str(name))
    return len(own), len(hit), sorted(names)


def test_passages_equal_the_model_with_one_block_and_with_many(spark):
    rng = random.Random(8)
    vocabulary = ["the", "Of", "é", "x1", "漢字", "and", "zebra"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 6, 12, 13, 14, 40])))) for i in range(3, 25)]
    items += [(99, None), (98, " ., "), (3, items[0][1])]
    items = [x for x in items if x[1] is None or len(x[1].split()) > 2]
    rows = [(0, None), (1, ""), (2, "the"), (3, "!!")]
    for i in range(4, 90):
        noise = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(3)]
        rows.append((i, "; ".join([noise[0], (rng.choice(items)[1] or "").upper().replace("É", "é"), noise[1]])))
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, items int")
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (500_000, 40):
        got = decontaminate.find_passages(docs.repartition(3), table, block_windows=block).collect()
        found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got}
        assert found == {i: model_hits(t, items) for i, t in rows}
    assert decontaminate.find_passages(docs, table.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_passages(docs.limit(0), table).count() == 0


def test_document_digests(spark, tmp_path):
    spark.createDataFrame([(1, "One two three\nfour")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(5, "two THREE")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    row = decontaminate.document_contamination(spark, str(tmp_path)).first()
    assert tuple(row) == (1, 4, 2, 1, hashlib.sha256(b"5").hexdigest(), True)
    assert line_dedup.document_lines(spark, str(tmp_path)).first()["kept_sha256"] == hashlib.sha256(b"One two three\nfour").hexdigest()
