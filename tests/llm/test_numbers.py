"""Token files, vector search and source mixing."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import made
from pyspark.sql import functions as F
from tidings.llm import jobs, mixing, rans, search, token_files, tokens
from tidings.session import fresh_dir


@pytest.mark.parametrize("n", [0, 1, rans.LANES, rans.LANES * rans.STRIDE + 5])
def test_coded_ids_round_trip_and_restart_at_checkpoints(n):
    ids = (np.random.default_rng(n).pareto(1, n) * 3).astype(np.uint32) % 40_000
    table = rans.Table.of_counts(*np.unique(ids, return_counts=True))
    block = rans.encode(ids, table)
    assert (rans.decode(block, table) == ids).all()
    if n > rans.LANES * rans.STRIDE:
        assert (rans.decode(block, table, first=1) == ids[rans.LANES * rans.STRIDE :]).all()
        with pytest.raises(ValueError):
            rans.decode(block[:-1] + bytes([block[-1] ^ 1]), table)


PIECES = ["don't", "'s", "'", "it's", "a", "B", "é", "e\u0301", "7", "42", "\u20e3", ".", ",", "...", "(", "\"", "…", "½", " ", "\n", "<|endoftext|>", "日本", "🙂", "_", "x-ray", "!'t"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=14).map("".join), max_size=8))
def test_ids_of_words_are_those_of_the_whole_text(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, counts = tokens.encoder(tokens.load(path)).encode(pa.array(texts, pa.string()))
    whole = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)] if texts else []
    assert counts.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 400)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = tokens.WordEncoder(tokens.load(path)), Tokenizer.from_file(path)
    for n in range(0, 3000, 300):
        text = " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(n, n + 350))
        assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_hold_what_the_tokenizer_gives(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    values = made.texts()
    out = fresh_dir(spark, "test_tokens")
    token_files.write_token_files(made.documents(spark, values), out, path)
    got = token_files.read_token_files(spark, out).orderBy("doc_id").collect()
    start, tokenizer = 0, Tokenizer.from_file(path)
    for i, (r, text) in enumerate(zip(got, values, strict=True)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (3 * i + 1, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    out = fresh_dir(spark, "test_tokens")
    token_files.write_token_files(made.empty(spark), out, path)
    assert token_files.read_token_files(spark, out).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 4) / 2 for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}  # ties
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, [1.0]), (905, []), (906, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    whole = {i: np.floor(1024 * v) for i, v in vectors.items()} | {904: np.array([1024.0]), 905: np.zeros(0), 906: np.zeros(0)}
    want = []
    for q in [i for i in whole if i % 50 == 0 or i >= 904]:
        scored = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:10])]
    queries = table.filter("vec_id % 50 = 0 or vec_id > 900")
    for block in (search.BLOCK, 3):
        assert sorted(map(tuple, search.top_k(queries, table, block=block).collect())) == sorted(want)
    assert search.top_k(queries.limit(0), table).count() == 0


def test_mixing_reaches_target_shares_and_repeats_itself(spark):
    sizes = {"a": 6000, "b": 1500, None: 500}
    rows = [(i * 10 + k, "x" * 10, s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame([*rows, (-1, None, "empty")], "doc_id long, text string, source string")
    weights = {"a": 1, "b": 2, None: 1, "empty": 0}
    mixed = mixing.mix_sources(docs, weights)
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert {s: count[s] / 8000 for s in sizes} == pytest.approx({"a": 0.25, "b": 0.5, None: 0.25}, abs=0.02)
    again = mixing.mix_sources(docs.repartition(7), weights)
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0
    copies = mixed.filter("source = 'b'").groupBy("doc_id").agg(F.count("*").alias("n")).groupBy("n").count()
    twice = {r.n: r["count"] for r in copies.collect()}[2] / 1500
    mean = 8000 * 0.5 / 1500
    assert twice == pytest.approx(np.exp(-mean) * mean**2 / 2, abs=0.04)
    assert mixing.mix_sources(made.empty(spark)).count() == 0


def test_token_files_keep_the_random_order_of_mixed_documents(spark):
    rows = [(i, f"text {i}", "small" if i < 100 else "big") for i in range(600)]
    docs = spark.createDataFrame([(i, t * (1 if s == "small" else 50), s) for i, t, s in rows], "doc_id long, text string, source string")
    mixed = jobs.with_mixed_sources(spark, docs, "")
    ids = [r.doc_id for r in jobs.as_shuffled_token_files(spark, mixed, "").orderBy("start").collect()]
    assert ids == [r.doc_id for r in mixed.orderBy(mixing.shuffled()).collect()]
    assert len(ids) > len(set(ids)) and ids != sorted(ids)
    assert sum(a == b for a, b in zip(ids, ids[1:], strict=False)) < (len(ids) - len(set(ids))) / 4


def test_documents_without_an_id_come_first_in_token_files(spark):
    docs = spark.createDataFrame([(5, "b"), (None, "a"), (2, None), (None, "c")], "doc_id long, text string")
    rows = jobs.as_token_files(spark, docs, "").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 2, 5]
