"""The chain from documents to tokens on null, repeated, empty and clashing input."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from ratecraft.llm import language_id, secrets
from tests.llm.conftest import invented_text

SCHEMA = "doc_id long, text string, lang string, source string, secrets string, score int, n_words int, hits string"
#: A made-up credential.
KEY = "password = hunter2hunter2"


@pytest.fixture()
def folder(spark, tmp_path):
    """A data folder of a few documents; their further columns are named like results."""
    passage = invented_text(70, 15)
    texts = [(1, invented_text(71, 90)), (2, invented_text(71, 90)), (3, None), (4, ""), (5, "?! 123"),
             (None, invented_text(72, 60)), (6, invented_text(73, 40) + " " + KEY + " end"),
             (7, invented_text(74, 30) + " " + passage + " " + invented_text(75, 30)), (7, invented_text(76, 50))]
    rows = [(i, t, "xx", "made up", "clash", 1, 2, "clash") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", passage), (None, None)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema == spark.read.parquet(f"{folder}/documents.parquet").schema, name
        kept.append(sorted((r.doc_id or 0 for r in docs.collect())))
    assert kept == [[0, 1, 2, 6, 7, 7], [0, 1, 6, 7, 7], [0, 1, 6, 7], [0, 1, 6, 7]]
    masked = [r for r in docs.collect() if r.doc_id == 6]
    assert "hunter2" not in masked[0].text and masked[0].text.endswith(" end") and masked[0].secrets == "clash"


def test_the_whole_chain_and_empty_tables(spark, folder, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    assert corpus_pipeline.run(spark, folder).count() == 4
    empty = tmp_path / "empty"
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0


def test_masking_keeps_a_column_named_like_the_findings(spark):
    docs = spark.createDataFrame([(1, f"a {KEY} b", "own"), (2, None, None)], "doc_id long, text string, secrets string")
    found = {r.doc_id: (r.text, r.secrets) for r in secrets.mask_secrets(docs, None).collect()}
    assert found[1][1] == "own" and "hunter2" not in found[1][0] and found[2] == (None, None)


def test_later_stages_get_the_language_that_was_found(spark):
    # Made-up texts in two alphabets stand for two languages.
    one, other = "abra dabra bada raba ", "\u043c\u0430\u043c\u0430 \u0440\u0430\u043c\u0430 "
    rows = [(i, (one if i % 2 else other) * 20, "aa" if i % 2 else "bb") for i in range(20)]
    rows += [(20, one * 20, None), (21, other * 20, None), (22, other * 20, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language_id.fit_languages(docs.where("doc_id < 20"))
    found = language_id.drop_unidentified(docs, known)
    assert {r.doc_id: r.lang for r in found.collect() if r.doc_id >= 20} == {20: "aa", 21: "bb", 22: "bb"}
