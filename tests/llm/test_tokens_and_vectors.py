"""Packing, token files and vector search against round trips and brute force."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyfold.llm import nearest
from skyfold.llm.nearest import cells, nearest_vectors
from skyfold.llm.packing import END_ID, packed
from skyfold.llm.token_scan import documents_in

TEXTS = [None, "", "one", "one", "a <|endoftext|> b", "Ünïcode   text\r\n\n  next 12345's", "word " * 5000, *(f"text {k} " * (k % 90) for k in range(300))]


def test_packing_round_trip(spark):
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, offset long").repartition(3)
    rows = packed(docs).toPandas()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    for doc, own in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*reference.encode(TEXTS[doc] or "", add_special_tokens=False).ids, END_ID]
        assert set(own["doc_tokens"]) == {len(ids)} and own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    assert rows["doc_id"].nunique() == len(TEXTS)
    sizes = rows.sort_values("offset").groupby("sequence_id")["length"].sum()
    assert all(n == 1024 or n & (n - 1) == 0 for n in sizes)
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered["offset"] == ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]).all()
    assert packed(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packed(docs, window=1000)


@pytest.mark.parametrize("block_bytes", [8, 64, 1 << 20])
def test_documents_in_token_files(spark, block_bytes):
    folder = tempfile.mkdtemp(prefix="tokens-", dir=spark.conf.get("spark.checkpoint.dir"))
    draw = np.random.default_rng(1)
    files = {"empty": [], "ends": [0, 0, 0], "open": [5, 6], "long": [7] * 500 + [0, 3], "mixed": (draw.integers(0, 6, 400)).tolist()}
    want, listed = set(), []
    for name, ids in files.items():
        path = f"{folder}/{name}.bin"
        np.array(ids, "<u2").tofile(path)
        listed.append((path, 2 * len(ids), "extra"))
        start = number = 0
        for k, token in enumerate(ids, 1):
            if token == 0 or k == len(ids):
                want.add((path, number, start, k - start, token == 0))
                start, number = k, number + 1
    found = documents_in(spark.createDataFrame(listed, "path string, length long, block string"), block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_nearest_vectors_recall_and_order(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 32))
    vectors = (centres[draw.integers(0, 40, 2000)] + 0.3 * draw.normal(size=(2000, 32))).round(3)
    vectors[7] = vectors[5]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5001, [0.0] * 32, "x"), (5002, [float("nan")] * 32, "x"), (5003, [None] * 32, "x"), (5004, [], "x"), (5005, [1.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, place string")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0 or vec_id = 5 or vec_id > 4999")).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, own in found.groupby("query_id"):
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        hits += len(set(np.lexsort((np.arange(2000), far))[:10]) & set(own["vec_id"]))
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], far[own["vec_id"]], rtol=1e-12)
        assert own[["score", "vec_id"]].apply(tuple, axis=1).is_monotonic_increasing
    assert found["query_id"].nunique() == 41 and hits >= 0.9 * 410
    assert found[found["query_id"] == 5].iloc[0]["vec_id"] == 7
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_cells_narrow_the_search_as_tables_grow():
    draw = np.random.default_rng(5)
    shares = []
    for total in (2_000, 20_000):
        bits = (total // 32).bit_length() - 1
        vectors, looks = draw.normal(size=(total, 32)), round(2 ** (bits * 0.6))
        own, near = cells(vectors, 0, bits, 1), cells(vectors[:50], 0, bits, looks)
        assert (near[:, :1] == own[:50]).all() and all(len(set(n)) == looks for n in near.tolist())
        shares.append(np.mean([np.isin(own, n).mean() for n in near]))
    assert shares[1] < 0.6 * shares[0]


def test_nearest_cells_come_in_order_of_their_gap():
    vectors = np.random.default_rng(6).normal(size=(5, 4))
    whole = cells(vectors, 3, 5, 32)
    assert all(sorted(row) == list(range(32)) for row in whole.tolist())
    assert (cells(vectors, 3, 5, 7) == whole[:, :7]).all()


def test_large_cells_lengths_and_repeated_ids(spark, monkeypatch):
    """One direction holds most vectors, two lengths are mixed, one id has two vectors, one row is there twice."""
    monkeypatch.setattr(nearest, "BLOCK", 50)
    draw = np.random.default_rng(7)
    close = np.ones(16) + 0.01 * draw.normal(size=(400, 16))
    rows = [(k, v.tolist()) for k, v in enumerate([*close, *draw.normal(size=(100, 16)), *draw.normal(size=(20, 3))])]
    rows += [(3, close[8].tolist()), (4, close[4].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, table.where("vec_id < 10 or vec_id > 510")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == [*range(10), *range(511, 520)]
    hits = 0
    for query, own in found.items():
        far: dict[int, float] = {}
        for vector in (np.array(v) for k, v in rows if k == query):
            for k, v in rows:
                if k != query and len(v) == len(vector):
                    far[k] = min(far.get(k, np.inf), float(np.sqrt(((np.array(v) - vector) ** 2).sum())))
        want = sorted(far, key=lambda k: (far[k], k))[:10]
        assert [rank for rank, _, _ in sorted(own)] == list(range(1, 11))
        assert all(np.isclose(score, far[k], rtol=1e-12) for _, k, score in own)
        hits += len(set(want) & {k for _, k, _ in own})
    assert hits >= 0.9 * 10 * len(found)


@pytest.mark.parametrize(("different", "copies"), [(4, 1), (10, 1), (1, 30)])
def test_nearest_vectors_are_complete_in_sparse_cells(spark, different, copies):
    vectors = np.tile(np.random.default_rng(3).normal(size=(different, 64)), (copies, 1))
    vectors = np.concatenate([vectors, np.random.default_rng(4).normal(size=(1, 64))])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_vectors(table, table).collect()}
    want = {}
    for query, vector in enumerate(vectors):
        far = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        others = [k for k in np.lexsort((np.arange(len(far)), far)).tolist() if k != query]
        want |= {(query, place): k for place, k in enumerate(others[:10], 1)}
    assert found == want
