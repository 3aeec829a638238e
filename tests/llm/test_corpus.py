"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import time
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import (
    byte_pairs,
    exact_dedup,
    html_text,
    kept,
    language_id,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_files,
    tokens,
    toxicity,
    vector_search,
)
from tablewright.llm.tokens import SPLIT_PATTERN, TextEncoder, broadcast_file, tokenizer_file
from tablewright.session import new_run_dir

DOCS = "doc_id BIGINT, text STRING, lang STRING, slot STRING"
ODD = [
    (1, None, None, "x"), (2, "", "en", None), (3, "  \n ", "en", None), (4, "One word", None, None),
    (5, "ONE WORD", "en", None), (5, "ONE WORD", "en", None), (6, "é " * 3000, "fr", None),
    (7, "a" * 5000, "en", None), (None, "no id", "en", None), (8, "one  word", "en", None), (9, "ÉCOLE", "fr", None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return broadcast_file(spark, tokenizer_file("byte_bpe_50k.json"))


def _words(rng, n, letters="abcdefgh"):
    return [("".join(rng.choices(letters, k=rng.randint(2, 5)))) for _ in range(n)]


def test_text_encoder_equals_the_tokenizer():
    with open(tokenizer_file("byte_bpe_50k.json"), "rb") as f:
        encoder = TextEncoder(f.read())
    texts = [r[1] or "" for r in ODD] + ["a \n b", " \n a", "it's  ok 'll", "x   ", "a\0b c", "<|endoftext|> a", "　 x"]
    texts += ["a \u00a0 \u00a0 b", "\u00a0 \u00a0", "x" + " \u00a0" * 9 + " y"]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want


def test_encoders_forget_words_beyond_their_memory(monkeypatch):
    with open(tokenizer_file("byte_bpe_50k.json"), "rb") as f:
        encoder = TextEncoder(f.read())
    rng = random.Random(16)
    texts = [" ".join(_words(rng, 300)) for _ in range(20)]
    want = encoder.encode(texts)
    monkeypatch.setattr(tokens, "CACHED_BYTES", 20_000)
    monkeypatch.setattr(tokens, "CHARACTERS_AT_ONCE", 1_000)
    encoder.words.tidy()
    assert encoder.encode(texts) == want
    assert encoder.words.held < 20_000 + 600 * (10 + tokens.ENTRY_BYTES + 20)


def test_tasks_that_keep_nothing_leave_no_memory_behind(monkeypatch):
    given_back = []
    monkeypatch.setattr(kept, "give_back", lambda: given_back.append(len(kept._kept)))
    kept.keep("words", lambda: ["word"])
    task = kept.keeps_nothing(lambda batches: (2 * b for b in batches))
    assert list(task(iter([1, 2]))) == [2, 4]
    assert given_back[-2:] == [0, 0]  # before the first batch and after the last


def test_byte_pairs_equal_the_public_encoder(spark, odd):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        codec = byte_pairs.BytePairCodec(f.read())
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.tokens, special_tokens={})
    rng = random.Random(3)
    texts = ["", "ab" * 900, "=" * 777, *("".join(rng.choices("aethn и日=", k=rng.randint(1, 1500))) for _ in range(40))]
    ids = codec.encode(texts)
    assert [np.frombuffer(x, "<i4").tolist() for x in ids] == [public.encode_ordinary(t) for t in texts]
    ranks = broadcast_file(spark, path)
    rows = odd.withColumn("ids", byte_pairs.encoder(ranks)("text")).withColumn("back", byte_pairs.decoder(ranks)("ids"))
    assert all((r["back"] and bytes(r["back"]).decode()) == (r["text"] or r["back"]) for r in rows.collect())
    both = rows.withColumn("both", byte_pairs.round_trip(ranks)("text")).collect()
    assert all((r["both"]["ids"], r["both"]["bytes"]) == (r["ids"], r["back"]) for r in both)


def test_elias_fano_selects_every_value():
    rng = np.random.default_rng(5)
    for n, top in ((0, 1), (1, 1), (700, 3), (2000, 5000)):
        values = np.cumsum(rng.integers(0, top, n))
        coded = token_files.EliasFano(token_files.EliasFano.encode(values))
        assert coded.values().tolist() == values.tolist()
        assert [coded.select(i) for i in range(0, n, 7)] == values[::7].tolist()


def test_token_files_and_packing_hold_all_ids(spark, odd, empty, vocabulary):
    encoder = TextEncoder(vocabulary.value)
    ids = [(i, x + b"\0\0\0\0") for (i, *_), x in zip(ODD, encoder.encode([r[1] or "" for r in ODD]), strict=True)]
    folder = new_run_dir(spark, "test-tokens")
    token_files.write_token_files(odd, vocabulary, folder)
    start, want = 0, []
    for i, x in sorted(ids, key=lambda r: (r[0] is not None, r[0])):
        want.append((i, start, len(x) // 4, crc32(x)))
        start += len(x) // 4
    got = [tuple(r) for r in token_files.read_token_offsets(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[1]) == want

    packed = packing.pack(packing.pieces_of(odd, vocabulary, capacity=64), capacity=64).toPandas()
    assert packed["length"].sum() == start and packed["length"].max() <= 64
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 64
    assert packing.pack(packing.pieces_of(empty, vocabulary)).count() == 0


def test_packing_exchanges_save_sequences(spark):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 3000).tolist()
    rows = [(i, 0, 0, n, 0) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, packing.PIECE_SCHEMA)
    used = packing.pack(pieces, 100, group_pieces=200).select("sequence_id").distinct().count()
    bound = packing.least_bins(np.array(lengths), 100)
    assert bound <= used <= bound * 1.03
    # Halves and a bit more never share a bin.
    assert packing.least_bins(np.array([51] * 10), 100) == 10


def test_exact_copies(odd, empty):
    got = exact_dedup.mark_copies(odd).collect()
    groups = {}
    for i, text, *_ in ODD:
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in text or ""), []).append(i)
    want = sorted(
        (str(i), str(max((x for x in ids if x is not None), default=None)), len(ids)) for ids in groups.values() for i in ids
    )
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in got) == want
    assert exact_dedup.drop_copies(odd).count() == len(groups)
    assert exact_dedup.drop_copies(odd).columns == odd.columns
    assert exact_dedup.mark_copies(empty).count() == 0


def test_directory_splits_overfull_buckets(spark):
    entries = spark.range(4000).selectExpr("xxhash64(id) AS key")
    rows = exact_dedup.directory(entries, bucket_entries=600).collect()
    assert {r["depth"] for r in rows} == {3}
    assert {r["bucket"] for r in rows} == set(range(8))


def test_copies_are_found_in_split_buckets(spark):
    rows = [(i, f"text {i % 700}") for i in range(2000)] + [(i, "one hot text") for i in range(2000, 3000)]
    got = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), bucket_entries=50).collect()
    ids = {}
    for i, text in rows:
        ids.setdefault(text, []).append(i)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == {
        i: (max(ids[text]), len(ids[text]), i == max(ids[text])) for i, text in rows
    }
    assert len(got) == len(rows)


def test_colliding_texts_are_chained(spark, tmp_path):
    # Three texts share a hash value; one of them has two copies.
    rows = spark.createDataFrame(
        [(1, 7, "a"), (2, 7, "b"), (3, 7, "a"), (4, 7, "c"), (5, -7, "d")], "doc_id BIGINT, key BIGINT, text_sha256 STRING"
    )
    buckets, index = exact_dedup.build_index(rows, str(tmp_path), bucket_entries=2)
    found = {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in index.collect()}
    assert found == {"a": (3, 2), "b": (2, 1), "c": (4, 1), "d": (5, 1)}
    assert exact_dedup.in_buckets(rows, buckets).count() == 5


def test_signatures_of_the_same_sets_become_one():
    # Signatures 1 and 4 have the same sets, 2 and 9 run over the end of a batch, 3 has one set twice.
    batches = [
        [(1, 10), (1, 20), (2, 30)], [(2, 30), (2, 40), (3, 10), (3, 10), (4, 20), (4, 10), (4, 10), (9, 50)],
        [], [(9, 60)], [(9, 70)],
    ]
    found = near_duplicates._shared(
        pa.RecordBatch.from_arrays([pa.array([r[i] for r in b], pa.int64()) for i in (0, 1)], ["signature", "node"])
        for b in [[(0, 5)], *batches]
    )
    sets = {}
    for row in pa.Table.from_batches(found).to_pylist():
        sets.setdefault(row["signature"], set()).add(row["node"])
    assert sorted(map(sorted, sets.values())) == [[10, 20], [30, 40], [50, 60, 70]]


def test_near_copies_equal_brute_force(spark, empty):
    rng = random.Random(11)
    texts = [" ".join(_words(rng, rng.randint(0, 90))) for _ in range(60)]
    for i in range(0, 60, 3):  # families of edited copies, large enough to be compared in blocks
        for _ in range(rng.choice([1, 2, 25])):
            words = texts[i].split()
            for _ in range(rng.randint(0, 3) if words else 0):
                words[rng.randrange(len(words))] = "zz" + str(rng.random())
            texts.append(" ".join(words))
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(len(texts), None, None, None)]
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").split()
        sets[i] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    least = dict(zip(sets, sets, strict=True))
    for _ in range(len(sets)):
        before = dict(least)
        for a in sets:
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    got = near_duplicates.components(spark.createDataFrame(rows, DOCS), words=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), least[i]) for i in sets}
    assert near_duplicates.drop_near_copies(empty).count() == 0


def test_links_grow_with_the_copies(spark, monkeypatch):
    """Near copies of one text that each replace other words, so that many pairs are not similar."""
    counts = []
    linked = near_duplicates.connected_components
    monkeypatch.setattr(
        near_duplicates, "connected_components",
        lambda nodes, edges: counts.append(edges.count()) or linked(nodes, edges),
    )
    rng = random.Random(17)
    base = _words(rng, 200)
    for copies in (100, 400):
        rows = []
        for i in range(copies):
            words = list(base)
            for at in rng.sample(range(200), rng.randint(0, 4)):
                words[at] = f"zz{rng.random()}"
            rows.append((i, " ".join(words), None, None))
        near_duplicates.components(spark.createDataFrame(rows, DOCS), words=4, percent=85).count()
        counts.append(None)
    few, many = counts[: counts.index(None)], counts[counts.index(None) + 1 : -1]
    assert few[-1] < 2 * 3 * 100 and many[-1] < 2 * 3 * 400


def test_near_copies_with_repeated_or_missing_ids(spark):
    rng = random.Random(12)
    a, b, c, d = (" ".join(_words(rng, 60)) for _ in range(4))
    rows = [(1, a), (7, a + " x"), (7, b), (None, c), (None, c + " x"), (3, d), (3, d), (None, d + " x"), (4, "")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)
    kept = [(r["doc_id"], r["text"].removesuffix(" x")) for r in near_duplicates.drop_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (7, b), (None, c), (3, d), (4, "")], key=str)


def test_shards_are_even_and_stable(odd):
    names = [f"s{i}" for i in range(10)]
    owners = sharding.slot_owners(names, 1009)
    assert max(map(owners.count, range(10))) - min(map(owners.count, range(10))) <= 1
    fewer = sharding.slot_owners(names[:-1], 1009)
    assert sum(a != b for a, b in zip(owners, fewer, strict=True)) < 1009 // 4
    placed = sharding.place(odd, names, slots=1009)
    assert placed.columns == ["doc_id", "text", "lang", "slot", "shard"] and placed.count() == len(ODD)
    assert all(owners[r["slot"]] == r["shard"] for r in placed.collect())


def test_tree_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(700, 6)).round(1)
    rows = [(i, v) for i, v in enumerate(data.tolist())]
    odd_rows = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (None, [1.0] * 6), (903, [])]
    table = spark.createDataFrame(rows + odd_rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    vectors = vector_search.whole_vectors(table)
    got = vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(256 * data.astype(np.float32).astype(float)).astype(int)
    want = set()
    for q in range(0, 700, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_languages_of_held_out_texts(spark, odd, empty):
    rng = random.Random(4)
    rows = [(i, " ".join(_words(rng, 40, letters)), lang, None)
            for i in range(300) for lang, letters in [(("aa", "abcdefg"), ("bb", "efghijk"), ("cc", "ijklmab"))[i % 3]]]
    docs = spark.createDataFrame(rows, DOCS)
    predict = language_id.predictor(spark, language_id.train(docs.where("doc_id < 200")))
    found = docs.where("doc_id >= 200").select("lang", predict("text").alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang_pred"] for r in found) >= 0.95 * len(found)
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    unknown = {r["doc_id"]: r["p"]["lang_pred"] for r in odd.select("doc_id", predict("text").alias("p")).collect()}
    assert unknown[1] == unknown[2] == unknown[3] == "und" != unknown[4]
    assert language_id.train(empty).predict("text") == ("und", 0.0)


def test_toxicity_of_held_out_texts(spark, odd, empty):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        words, toxic = _words(rng, 50), i % 5 == 0
        if toxic:  # made-up stand-ins for insults
            words[rng.randrange(50)] = words[rng.randrange(50)] = "badword" + "xyz"[i % 3]
        rows.append((i, " ".join(words), None, None))
        labels.append((i, int(i % 7 == 0), int(toxic)))
    docs, categories = spark.createDataFrame(rows, DOCS), ("other", "toxic")
    marks = spark.createDataFrame(labels, "doc_id BIGINT, other INT, toxic INT")
    chain = toxicity.train(docs, marks.where("doc_id < 400"), categories)
    predict = toxicity.predictor(spark, chain, categories)
    found = docs.where("doc_id >= 400").select("doc_id", predict("text").alias("p")).collect()
    assert sum((r["p"]["toxic"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in found) >= 0.97 * len(found)
    assert odd.select(predict("text").alias("p")).where("p.toxic IS NULL").count() == 0
    assert toxicity.train(empty, marks, categories) == []


def test_quality_of_held_out_texts(spark, odd, empty):
    rng = random.Random(14)
    rows = [(i, " ".join(_words(rng, 40)) if i % 4 else "ab | " * 30, None, None) for i in range(400)]
    described = lambda df: df.select("doc_id", quality.describer()("text").alias("statistics"))
    docs = described(spark.createDataFrame(rows, DOCS))
    marks = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1), (2, None)], "doc_id BIGINT, quality INT")
    predict = quality.predictor(spark, quality.train(docs.where("doc_id < 300"), marks))
    found = docs.where("doc_id >= 300").select("doc_id", predict("statistics").alias("p")).collect()
    assert all((r["p"] >= 0.7) == (r["doc_id"] % 4 > 0) for r in found)
    scores = {r["doc_id"]: r["p"] for r in described(odd).select("doc_id", predict("statistics").alias("p")).collect()}
    assert scores[1] == scores[2] == scores[3] == pytest.approx(0.75) and all(0 <= p <= 1 for p in scores.values())
    assert quality.train(described(empty), marks).scores(np.zeros((1, quality.STATISTICS))).tolist() == [0.5]
    only = quality.train(docs, marks.where("quality = 1"))
    assert only.scores(np.zeros((1, quality.STATISTICS))).tolist() == [1.0]


def test_covariances_of_few_texts_shrink_more():
    rng = np.random.default_rng(15)
    rows = rng.normal(size=(4000, 4)) @ np.array([[1, 0.9, 0, 0], [0, 0.4, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]])

    def apart(n: int) -> float:  # how far the whitened statistics still depend on each other
        some = rows[:n]
        model = quality._gaussian(n, some.sum(axis=0), some.T @ some, n, np.ones(4))
        left = model.whiten @ np.cov(some.T) @ model.whiten.T
        return float(np.abs(left - np.eye(4)).max())

    assert apart(4000) < 0.1 < apart(6)


@pytest.mark.parametrize(("html", "text"), [
    ("<p>a<p>b <i>c</i><ul><li>x<li>y</ul>z", "a\n\nb c\n\n- x\n- y\n\nz"),
    ("<table><tr><th>k<th>value<tr><td>long key<td>2</table>", "k         value\nlong key  2"),
    ("a<div hidden>b</div><span style='display: none'>c</span><script>d</script>&amp;", "a&"),
    ("<b title='the hidden gem'>a</b><b class=\"nav hidden lg:block\">b</b><b aria-hidden=true>c</b>", "abc"),
    ("<b style='overflow: hidden !important'>a</b><b data-style='display:none'>b</b>", "ab"),
    ("a<b HIDDEN=''>b</b><b id=x style=\"color:red; Visibility : hidden\">c</b><b style=display:none>d</b>", "a"),
    ("a<b style='background:url(a;b);display:none!important;display:block'>b</b>", "a"),
    ("<b style='display:none;display:inline'>a</b>", "a"),
    ("<html><head><title>T</title><p>Text", "Text"),
    ("<head>\n<meta charset=utf-8><title>T</title>\nText <i>on</i>", "Text on"),
    ("<head><noscript><img src=x>no</noscript><style>s</style></head><body>Text", "Text"),
    ("<ol><li>a<li>b</ol><pre>x\n  y</pre>", "1. a\n2. b\n\nx\n  y"),
    ("", ""), ("<", "<"), ("<!-- open", ""), ("<div>" * 5000 + "deep", "deep"),
    ("<div>" * 300 + "a<div hidden>b<div>c</div>d</div>e" + "</div>" * 300 + "f", "ae\nf"),
    ("<div hidden>" + "<div>" * 400 + "</div>" * 400 + "b</div>c", "c"),
    ("<table><tr><td colspan=2>wide<td>x<tr><td>a<td>b<td>c</table>", "wide  x\na  b  c"),
    ("<table><tr><td colspan='2'>very wide<td>x<tr><td>a<td>b<td>c</table>", "very wide  x\na  b       c"),
    ("a<b style='visibility:hidden'>b<i style='visibility:visible'>c</i>d</b>", "ac"),
    ("a<b style='display:none'>b<i style='visibility:visible'>c</i></b>", "a"),
    ("<svg><title>t</title><text>Label</text></svg><textarea>x &amp; y</textarea>", "Label\n\nx & y"),
    ("<p title=a>b>c</p>", "b>c"), ("<p title='a>b'>c</p>", "c"), ("<p class=\"a\"\">b</p>c", "b\n\nc"), ("a<p title", "a"),
])
def test_pages_read_as_shown(html, text):
    assert html_text.visible_text(html) == text


@pytest.mark.parametrize("part", [
    "<a ", "<a '", "<a b='", "<a b='>", "<div>", "</div>", "<p><button>", "<b><table>", "<td><p>", "<div hidden>", "<!", "&", "<textarea>",
])
def test_long_pages_take_little_time(part):
    started = time.monotonic()
    html_text.visible_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 20


def test_tokenizer_folder_is_given():
    assert os.environ["TOKENIZER_DIR"]
