"""Each stage on rows with null, repeated and clashing columns, and all of them in a row."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

TEXTS = [" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue", "grey")]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_every_text_stays_once_whatever_its_id(spark, stage):
    red, green, blue, grey = TEXTS
    rows = [(None, red), (1, red), (None, green), (None, green), (2, blue), (2, grey), (3, blue), (3, blue), (0, grey)]
    found = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert found.columns == ["doc_id", "text"]
    kept = {text: doc_id for doc_id, text in found.collect()}
    assert found.count() == len(kept) == 4
    last = stage is corpus_pipeline.drop_exact_copies
    assert kept == {red: 1, green: None, blue: 3 if last else 2, grey: 2 if last else 0}


DOCUMENTS = "doc_id long, text string, lang string, source string, row_id string"


def test_stages_keep_columns_with_clashing_names(spark):
    rows = spark.createDataFrame([(i, text, "aa", "s", f"own {i}") for i, text in enumerate(TEXTS + TEXTS[:1])], DOCUMENTS)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        found = stage(spark, rows, "")
        assert found.columns == rows.columns
        assert all(r["row_id"] == f"own {r['doc_id']}" for r in found.collect())


def test_texts_without_letters_are_rejected(spark):
    rows = [(i, text, "aa" if i % 2 else "bb", "s", "") for i, text in enumerate(["der die das und nicht", "the one with this and that"] * 50)]
    rows += [(200, None, "aa", "s", ""), (201, "", "aa", "s", ""), (202, "12 34 !", "aa", "s", "")]
    found = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert {r["doc_id"] for r in found.collect()} == set(range(100))


def test_mix_takes_whole_rows_in_training_order(spark):
    rows = [(i, f"word{i} " * (1 + i % 5), "aa", "ab"[i % 2], "") for i in range(200)] + [(None, None, "aa", None, ""), (None, "", "aa", None, "")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = [tuple(r) for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert set(found) <= set(rows)
    words = {source: sum(len(r[1].split()) for r in found if r[3] == source) for source in "ab"}
    assert words["a"] == pytest.approx(600 * 5 / 7, abs=6) and words["b"] == pytest.approx(600 * 2 / 7, abs=6)


def test_tokens_of_odd_texts(spark):
    rows = [(1, None, "aa", "s", ""), (2, "", "aa", "s", ""), (3, "some words", "aa", "s", "")]
    found = {r["doc_id"]: r for r in corpus_pipeline.encode_tokens(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()}
    assert [found[i]["n_tokens"] for i in (1, 2)] == [0, 0] and found[3]["n_tokens"] == len(found[3]["token_ids"]) >= 2


def test_all_stages_in_a_row(spark, tmp_path):
    texts = [" ".join(f"{'der und nicht' if i % 2 else 'the and with'} wort{i * j}" for j in range(1, 30)) for i in range(60)]
    rows = [(i, text, "aa" if i % 2 else "bb", "s", "") for i, text in enumerate(texts + texts[:20] + ["!!"])]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in found.select("doc_id").collect()} == {*range(20, 80)}
    assert found.where(F.col("n_tokens") == 0).count() == 0
