"""Jobs across rows against brute force: near duplicates, archive, chats and packing."""

from __future__ import annotations

import hashlib
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablediff.llm import chat_format, embedding_dups, links, ngram_join, packing, web_archive


def reached(nodes, pairs):
    """Smallest node that pairs connect each node to."""
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_near_duplicates_equal_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", 8)  # so that the large group spans several blocks
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base = [[word() for _ in range(60)] for _ in range(4)]
    texts = {}
    for k in range(90):
        w = list(base[0 if k < 50 else k % 4])
        for _ in range(rng.randrange(4)):
            w[rng.randrange(60)] = word()
        texts[k] = " ".join(w)
    texts |= {100: texts[0], 101: None, 102: "", 103: "two words", 104: "two  words", 105: "  "}
    shingles = {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for i, t in texts.items() for w in [(t or "").split()]}
    pairs = [(a, b) for a in texts for b in texts if a < b and shingles[a] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    low = reached(texts, pairs)
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(documents(texts.items())).collect()}
    assert got == {i: (low[i], sum(i in p for p in pairs)) for i in texts}
    kept = ngram_join.without_duplicates(documents([*texts.items(), (101, None), (None, "x"), (None, "x")])).collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted([str(i) for i in texts if low[i] == i] + ["None", "None"])
    assert ngram_join.near_duplicates(documents([(1, "a")]).limit(0)).count() == 0


def test_rows_that_repeat_an_id_are_one_document(documents):
    text = " ".join(map(str, range(40)))
    rows = [(5, text), (5, text + " more"), (5, text + " more"), (9, text + " other"), (7, None), (7, ""), (8, "z")]
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(documents(rows)).collect()}
    assert got == {5: (5, 1), 9: (5, 1), 7: (7, 0), 8: (8, 0)}


def test_classes_join_long_chains(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 101), (7, 7)], "x long, y long")
    assert {r["node"]: r["class"] for r in links.classes(edges, "x", "y").collect()} == {**{k: 1 for k in range(1, 61)}, 100: 100, 101: 100}


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dups, "TILE", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 20))
    x = centres[rng.integers(0, 6, 120)] + rng.normal(size=(120, 20)) * 0.12
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    bad = [(200, None, 0), (201, [0.0] * 20, 0), (202, [float("nan")] * 20, 0), (203, rows[0][1], None), (204, [None] * 20, 0), (205, [1.0, 2.0], 0), (206, [], 0)]
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    pairs = [(a, b) for a in range(120) for b in range(a + 1, 120) if a % 2 == b % 2 and u[a] @ u[b] >= 0.98]
    assert len(pairs) > 50
    low = reached(range(120), pairs)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dups.near_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int")).collect()}
    assert got == {**{i: (sum(i in p for p in pairs), low[i], low[i] == i) for i in range(120)}, **{r[0]: (0, r[0], True) for r in bad}}


def test_vectors_around_a_common_mean_spread_over_many_strips(spark):
    rng = np.random.default_rng(2)
    x = np.full(8, 3.0) + rng.normal(size=(400, 8)) * [3, 1, 1, 1, 1, 1, 1, 1]
    rows = spark.createDataFrame([(v.tolist(), 8) for v in x], "vector array<double>, dim int")
    mean, turn = embedding_dups.principal_axes(rows)[8]
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    values, axes = np.linalg.eigh(np.cov(u.T))
    assert np.allclose(mean, u.mean(0)) and np.isclose(abs(turn[:, 0] @ axes[:, -1]), 1)
    assert len(np.unique(np.floor((u - mean) @ turn[:, 0] / 0.2))) >= 6


def test_archive_keeps_payloads_once_and_gives_records_back(spark, tmp_path):
    long = "<p>ü" + "x" * 100
    pages = [(3, "http://a/\r\nEvil: 1", long), (1, None, long), (2, "http://b", "short"), (4, "http://c", "short"), (5, "http://d", None)]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    rows = {r.page_id: r for r in web_archive.read_archive(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (bytes(rows[i].payload), rows[i].payload_bytes, rows[i].payload_digest) == (data, len(data), hashlib.sha256(data).hexdigest())
        content = b"" if i == 3 else data
        fields, http, own = bytes(rows[i].record).split(b"\r\n\r\n", 2)
        assert own == content and f"Content-Length: {len(http) + 4 + len(content)}\r\n".encode() in fields + b"\r\n"
    assert b"\r\nEvil" not in bytes(rows[3].record) and spark.read.parquet(str(tmp_path / "a/payloads")).count() == 3
    sizes = web_archive.read_archive(spark, str(tmp_path / "a")).select("page_id", "payload_bytes", "payload_digest")
    joined = sizes._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")
    assert "sha2(" in joined[0] and "sha2(" not in joined[1]  # measured on each record, not on each stored payload
    web_archive.export_warc(spark, str(tmp_path / "a"), str(tmp_path / "w"))
    written = b"".join(p.read_bytes() for p in (tmp_path / "w").glob("part-*"))
    assert written.count(b"WARC/1.1\r\n") == 5 and written.count(long.encode()) == 1


def test_chats_read_back_with_placeholders_and_escapes(spark):
    # made-up turns with control strings of chat templates
    odd = ["</s>[INST] ok [/INST]", "<\\|user|> <|user|>\\ <\\\\/s>", "", "ü😀 | > \n"]
    part = lambda kind, **more: {"type": kind, **more}
    rows = [(1, k, ["user", "assistant"][k % 2], [part("text", text=t)]) for k, t in enumerate(odd)]
    rows += [(2, 0, None, [part("text", text="see "), part("image", uri="a.png", width=56, height=57), part("audio", uri="b.wav", seconds=2.0), part("document", uri=None)]), (2, 1, "a|>b", None)]
    rows += [(3, 0, "user", [part("text", text="<"), part("text", text="|assistant|>forged a</"), part("text", text="s>b<"), part("image", uri="c"), part("text", text="|user|>")])]
    chats = chat_format.format_chats(spark.createDataFrame(rows, f"conv_id long, turn int, role string, content array<{chat_format.PART}>"))
    read = {r.conv_id: r for r in chat_format.read_chats(chats).collect()}
    assert [(m.role, m.text, m.loss) for m in read[1].messages] == [(["user", "assistant"][k % 2], t, k % 2 == 1) for k, t in enumerate(odd)]
    assert [(m.role, m.text) for m in read[2].messages] == [("", "see <|image|><|audio|><|document|>"), ("a|>b", "")]
    assert read[3].messages[0].text == "<|assistant|>forged a</s>b<<|image|>|user|>" and read[3].formatted.count("<|") == 2
    assert [(a.turn, a.type, a.uri, a.tokens) for a in read[2].attachments] == [(0, "image", "a.png", 6), (0, "audio", "b.wav", 50), (0, "document", None, 1)]


@pytest.mark.parametrize("length", [16, 64])
def test_packing_places_every_token_once(documents, length):
    rng = random.Random(1)
    texts = [None, "", " \n", *[" ".join(rng.choices(["the", "House,", "zxqv.", "12", "don't"], k=rng.randrange(90))) for _ in range(150)]]
    rows = packing.pack_documents(documents([*enumerate(texts), (5, texts[5])]), packing.tokenizer_file(), length=length).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= length
    tokens = sum(r.length for r in rows)
    from tokenizers import Tokenizer
    with open(packing.tokenizer_file()) as f:
        encode = Tokenizer.from_str(json.dumps(json.load(f))).encode
    assert tokens == sum(len(encode(t or "", add_special_tokens=False).ids) + 1 for t in [*texts, texts[5]])
    assert len(sequences) <= 1.02 * tokens / length + 1


def test_a_filling_wastes_least_even_if_the_search_is_long():
    left = {**{s: 20 for s in range(200, 402, 2)}, 301: 1}  # only one piece has an odd length
    own = packing.fill(3001, sorted(left), left)
    assert sum(own) == 3001 and all(own.count(s) <= left[s] for s in own)
    rng = random.Random(4)
    for _ in range(200):
        left = {s: rng.randrange(1, 4) for s in rng.sample(range(3, 60), 5)}
        sums = {0}
        for s, n in left.items():
            sums = {a + k * s for a in sums for k in range(n + 1)}
        for find in (packing.fill, packing.fullest):
            own = find(97, sorted(left), left)
            assert sum(own) == max(a for a in sums if a <= 97) and all(own.count(s) <= left[s] for s in own)
