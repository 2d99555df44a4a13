"""The whole corpus preparation on small tables; all texts, insults and personal data are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quadra.llm.bpe import BytePairTokenizer

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _write_tables(spark, folder, texts, toxic, items):
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic), 1) for i in texts], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def _decoded(spark, folder):
    tokenizer = BytePairTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = corpus_pipeline.run(spark, folder)
    return {r.doc_id: bytes(r.text).decode() for r in ids.select("doc_id", tokenizer.decode(F.col("token_ids")).alias("text")).collect()}


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(500)]
    texts = {i: " ".join(rng.choices(words, k=60)) for i in range(600)}
    toxic = {i for i in texts if i % 3 == 0}
    for i in toxic:
        texts[i] += " you badword"
    item = " ".join(rng.choices(words, k=30))
    texts |= {1000: texts[1], 1001: f"{texts[2]} {item} {texts[4]}", 1002: f"{texts[5]} {texts[7]} write to a.b@example.com now", 1003: None, 1004: ""}
    _write_tables(spark, str(tmp_path), texts, toxic, [item])
    kept = _decoded(spark, str(tmp_path))
    expected = {i: t for i, t in texts.items() if i not in toxic and i not in (1000, 1001, 1004)}
    expected |= {1002: texts[1002].replace("a.b@example.com", "<EMAIL>"), 1003: ""}
    assert kept == expected


@pytest.mark.parametrize("texts", [{}, {1: None, 2: None}])
def test_tables_without_text(spark, tmp_path, texts):
    _write_tables(spark, str(tmp_path), texts, set(), [])
    assert _decoded(spark, str(tmp_path)) == ({1: ""} if texts else {})
