"""The corpus queries and the pipeline over a small folder of made-up tables."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pytest
from tablewright.llm import queries
from tablewright.llm.tokens import TextEncoder, tokenizer_file
from tablewright.session import new_run_dir

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
LETTERS = {"aa": "abcdefg", "bb": "ijklmno"}


def _text(rng, lang, n=60):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    """Two made-up languages; every tenth text holds a stand-in for an insult, some texts are copies."""
    rng, docs = random.Random(21), []
    for i in range(400):
        lang = ("aa", "bb")[i % 2]
        docs.append([i, _text(rng, lang) + (" badword" if i % 10 == 0 else ""), lang, "s", None])
    docs[101][1] = docs[1][1].upper()
    docs[203][1] = docs[3][1].replace(docs[3][1].split()[30], "changed", 1)
    docs += [[400, None, "aa", "s", 0], [401, "", None, None, 0], [402, "12 34", None, None, 5]]
    folder = new_run_dir(spark, "test-tables")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 7 > 0), int(i % 10 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    vectors = [(i, np.random.default_rng(i).normal(size=4).tolist()) for i in range(120)]
    spark.createDataFrame(vectors, "vec_id BIGINT, embedding ARRAY<FLOAT>").write.parquet(f"{folder}/embeddings.parquet")
    pages = [(1, "u", "<p>a<p>b"), (2, None, None)]
    spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING").write.parquet(f"{folder}/pages.parquet")
    return folder, docs


@pytest.mark.parametrize(("query", "columns"), [
    (queries.document_languages, "doc_id held_out lang_pred score"),
    (queries.document_copies, "doc_id keep_id group_size kept text_sha256"),
    (queries.document_shards, "doc_id slot shard"),
    (queries.document_toxicity, "doc_id low_quality_score toxic_score is_toxic"),
    (queries.page_texts, "page_id url text"),
    (queries.document_token_offsets, "doc_id start n_tokens ids_crc32"),
    (queries.nearest_vectors, "query_id rank vec_id score"),
    (queries.document_token_round_trip, "doc_id n_tokens ids_sha256 decoded_sha256"),
    (queries.near_copy_components, "doc_id n_shingles component_id"),
    (queries.document_quality, "doc_id held_out score predicted"),
])
def test_queries_return_all_rows(spark, tables, query, columns):
    folder, docs = tables
    found = query(spark, folder)
    assert found.columns == columns.split()
    rows = found.collect()
    assert len(rows) == {"page_id": 2, "query_id": 15}.get(found.columns[0], len(docs))
    if "held_out" in found.columns:
        assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)


def test_packed_pieces_hold_the_ids_of_the_tokenizer(spark, tables):
    folder, docs = tables
    with open(tokenizer_file(queries.SEQUENCE_TOKENIZER), "rb") as f:
        tokenizer = TextEncoder(f.read()).tokenizer
    rows = queries.packed_sequences(spark, folder).orderBy("doc_id", "piece").collect()
    assert [r["doc_id"] for r in rows] == [d[0] for d in docs]  # none is long enough to be cut
    for row, doc in zip(rows, docs, strict=True):
        ids = np.array([*tokenizer.encode(doc[1] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row["piece"], row["start"], row["length"], row["ids_crc32"]) == (0, 0, len(ids), crc32(ids.tobytes()))
