"""The corpus queries over the smallest tables: columns, folds and digests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from callscope.llm import packing, queries

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text for r in queries.documents(spark, TABLES).collect()}


@pytest.mark.parametrize(("query", "folds", "fold"), [
    (queries.document_languages, 4, 2), (queries.toxicity_scores, 4, 2), (queries.language_model_scores, 10, 0),
])
def test_held_out_documents(spark, texts, query, folds, fold):
    found = query(spark, TABLES).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in found)
    if query is queries.toxicity_scores:
        assert all(r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in found)


def test_token_digests(spark, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in queries.packed_sequences(spark, TABLES).collect():
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())


@pytest.mark.parametrize("query", [
    queries.near_duplicate_groups, queries.quality_flags, queries.documents_without_repeated_lines, queries.source_mixture, queries.exact_duplicate_groups, queries.fingerprint_groups,
])
def test_each_document_comes_back(spark, texts, query):
    assert sorted(r.doc_id for r in query(spark, TABLES).select("doc_id").collect()) == sorted(texts)
