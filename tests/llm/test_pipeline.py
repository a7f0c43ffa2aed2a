"""The pipeline stage by stage on a small table with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _row_number string"


def words(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared = words(1, 60)
    # An invented key, made up for this test.
    found = {i: words(100 + i, 80) for i in range(8)}
    found |= {8: found[0], 9: found[1].replace(" ", " x ", 1), 10: f"{words(2, 50)} {shared} {words(3, 40)}"}
    found |= {11: f"{words(4, 50)} {shared} {words(5, 40)}", 12: f"{words(6, 40)} token = {'Zq81' * 6}", 13: "too short"}
    return found | {14: None, 15: "", 16: "the same words again " * 50}


def test_stages_keep_clean_documents_once(spark, texts, tmp_path):
    rows = [(i, t, "en", "s", len(t or ""), "kept") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_row_number"]
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    # One of each pair of copies stays.
    assert len({0, 8} & set(left)) == len({1, 9} & set(left)) == 1
    assert set(left) - {0, 1, 8, 9} == {*range(2, 8), 10, 11, 12}
    assert all(left[i] == texts[i] for i in left if i not in (11, 12))
    assert left[11].split() == words(4, 50).split() + words(5, 40).split()
    assert "Zq81" not in left[12]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == set(left)


def test_empty_documents_give_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
