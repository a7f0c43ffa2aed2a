import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import credit
from marketlens.plans.documents import merchant_documents
from marketlens.sources import files, rcfile


def _write(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_read_baskets_java_split(spark, tmp_path):
    p = _write(str(tmp_path / "b"), "tea,bun,jam\n,a,,b,,\n\n,,\n 00123,（大）\n")
    got = [r["items"] for r in files.read_baskets(spark, p, ",").collect()]
    assert got == [["tea", "bun", "jam"], ["", "a", "", "b"], [""], [], [" 00123", "（大）"]]
    t = _write(str(tmp_path / "t"), "4\t4\t19\n")
    assert files.read_baskets(spark, t, "\t", "int").first()["items"] == [4, 4, 19]


def test_read_vectors_and_failure(spark, tmp_path):
    p = _write(str(tmp_path / "v"), "0.5 1.0 9.2\n-3 2e1 7\n")
    assert [r["features"] for r in files.read_vectors(spark, p).collect()] == [[0.5, 1.0, 9.2], [-3.0, 20.0, 7.0]]
    bad = _write(str(tmp_path / "bad"), "0.5 x 9.2\n")
    with pytest.raises(Exception):
        files.read_vectors(spark, bad).collect()


def test_read_libsvm_fills_positions(spark, tmp_path):
    p = _write(str(tmp_path / "l"), "1 1:0.5 4:2\n0 2:3.5\n")
    got = [(r["label"], r["features"]) for r in files.read_libsvm(spark, p, 5).collect()]
    assert got == [(1.0, [0.5, 0.0, 0.0, 2.0, 0.0]), (0.0, [0.0, 3.5, 0.0, 0.0, 0.0])]


def test_documents_keep_text_and_absent_fields(spark, tmp_path):
    # Made-up documents with a leading ideographic space and a missing field.
    p = _write(str(tmp_path / "d"), '{"id":"1","merchant_id":"m","item_name":"　茶（大）","list_price":2.5}\n'
                                     '{"id":"2","merchant_id":"n","item_name":"x","category":"c","list_price":1}\n')
    rows = merchant_documents(spark, p, "m").collect()
    assert len(rows) == 1 and rows[0]["item_name"] == "　茶（大）" and rows[0]["category"] is None


def test_write_text_parts_and_single_file(spark, tmp_path):
    df = spark.range(100).select(F.col("id").alias("uid"), (F.col("id") / 7).alias("score")).repartition(4)
    many, one = str(tmp_path / "many"), str(tmp_path / "one")
    credit.write_scores(df, many)
    credit.write_scores(df, one, single_file=True)
    def parts(path):
        return [f for f in os.listdir(path) if f.startswith("part-")]

    assert len(parts(one)) == 1 and len(parts(many)) >= 1
    back = sorted(tuple(r) for r in credit.read_scores(spark, one).collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_write_delimited_per_group(spark, tmp_path):
    df = spark.createDataFrame([("m1", ["a", "b"], "c", 0.5), ("m2", ["x"], "y", 1.0)],
                               "merchant_id string, antecedent array<string>, consequent string, confidence double")
    out = str(tmp_path / "rules")
    files.write_delimited(df, out, "\x01", ["merchant_id"])
    assert sorted(d for d in os.listdir(out) if d.startswith("merchant_id=")) == ["merchant_id=m1", "merchant_id=m2"]
    lines = {r["value"] for r in spark.read.text(os.path.join(out, "merchant_id=m1")).collect()}
    assert lines == {"[a, b]\x01c\x010.5"}


def test_read_tree_gives_file_paths(spark, tmp_path):
    _write(str(tmp_path / "tree" / "train" / "dt=1"), "a\nb\n")
    _write(str(tmp_path / "tree" / "test"), "c\n")
    rows = files.read_tree(spark, str(tmp_path / "tree")).collect()
    assert sorted(r["value"] for r in rows) == ["a", "b", "c"]
    assert all("/tree/" in r["path"] for r in rows)


def test_rcfile_needs_a_catalog(spark):
    with pytest.raises(RuntimeError, match="enableHiveSupport"):
        rcfile.read_rcfile(spark, "anything")


def test_numbered_lines_across_splits_and_feature_rows(spark, sf, tmp_path):
    rows = spark.read.parquet(f"{sf}/loan_lines.parquet").orderBy("path", "line_no").collect()
    root = tmp_path / "exports"
    by_file = {}
    for r in rows:
        by_file.setdefault(r["path"], []).append(r)
    for path, rs in by_file.items():
        # Repeated (path, line_no) rows are copies: write each line once, in order.
        seen = {}
        for r in rs:
            seen[r["line_no"]] = r["line"]
        assert sorted(seen) == list(range(1, len(seen) + 1))
        target = root / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("".join(seen[i].rstrip("\r") + "\n" for i in sorted(seen)), encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = {(r["path"], r["line_no"]): r["line"] for r in files.read_numbered_lines(spark, str(root)).collect()}
        good, bad = credit.read_feature_rows(spark, str(root))
        good_keys = {(r["path"], r["line_no"]) for r in good.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(r["path"], r["line_no"]): r["line"].rstrip("\r") for r in rows}
    assert got == want
    table_good = {(r["path"], r["line_no"]) for r in credit.loan_lines_ingest(spark, sf).collect()}
    assert good_keys == table_good
    assert bad.count() == len(want) - len(table_good)


def test_read_partition_prunes(spark, tmp_path):
    df = spark.createDataFrame([("20151217", 1), ("20151218", 2), ("20151218", 3)], "dt string, v int")
    df.write.partitionBy("dt").parquet(str(tmp_path / "p"))
    one = files.read_partition(spark, str(tmp_path / "p"), "dt", "20151218")
    assert sorted(r["v"] for r in one.collect()) == [2, 3]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_run_sql_and_joins(spark):
    from marketlens.operators import text as txt
    from marketlens.operators.relational import join_predictions, run_sql

    a = spark.createDataFrame([(1, 1, 5.0), (1, 1, 5.0), (2, 2, 3.0)], "u int, i int, rating double")
    p = spark.createDataFrame([(1, 1, 4.5)], "u int, i int, prediction double")
    assert join_predictions(a, p, ["u", "i"]).count() == 2
    n = run_sql(spark, "SELECT count(*) AS n FROM r WHERE u = :u", {"r": a}, {"u": 2}).first()["n"]
    assert n == 1
    vocab = spark.createDataFrame([("a", 7), ("b", 7), ("c", 9)], "term string, term_index int")
    w = spark.createDataFrame([(7, 0.5), (9, 1.5)], "term_index int, weight double")
    assert sorted(tuple(r) for r in txt.join_terms(vocab, w).select("term", "weight").collect()) == [
        ("a", 0.5), ("b", 0.5), ("c", 1.5)]


def test_latest_partition_skips_uncommitted_folders(spark, tmp_path):
    from marketlens.session import latest_partition

    def folder(name, *files):
        d = tmp_path / "t" / name
        d.mkdir(parents=True)
        for f in files:
            if f == "_temporary":
                (d / f).mkdir()
            else:
                (d / f).write_text("")

    assert latest_partition(spark, str(tmp_path / "t"), "batch") is None
    folder("batch=0", "part-0.parquet", "_SUCCESS")
    folder("batch=3", "_temporary")  # a write still in progress
    folder("batch=2", "part-0.parquet")  # committed without a success marker
    folder("batch=x", "part-0.parquet")
    folder("other=5", "part-0.parquet", "_SUCCESS")
    root = str(tmp_path / "t")
    assert latest_partition(spark, root, "batch") == 2
    assert latest_partition(spark, root, "batch", before=2) == 0
    assert latest_partition(spark, root, "other") == 5


def test_null_columns_stay_empty_fields(spark, tmp_path):
    df = spark.createDataFrame([(1, None, 3, "a"), (None, None, None, "a")], "x int, y int, z int, g string")
    files.write_text(df, str(tmp_path / "t"), ["x", "y", "z"], ",")
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "t")).collect()) == [",,", "1,,3"]
    files.write_delimited(df, str(tmp_path / "d"), "|", ["g"])
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "d" / "g=a")).collect()) == ["1||3", "||"]


def test_fields_and_splits_mind_a_final_carriage_return(spark):
    from marketlens.functions.text import java_split
    from marketlens.operators.features import parse_feature_lines

    line = spark.createDataFrame([("a b  \r",)], "s string").select(java_split("s", " ").alias("t")).first()["t"]
    assert line == ["a", "b", "", "\r"]
    rows = [("train/a", 1, "1,5,7\r,2"), ("train/a", 2, "1,5,7,2\r")]
    parsed = parse_feature_lines(spark.createDataFrame(rows, "path string, line_no bigint, line string"), 2)
    assert {r["line_no"]: r["valid"] for r in parsed.collect()} == {1: False, 2: True}
