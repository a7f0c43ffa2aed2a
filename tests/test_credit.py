import pytest
from table_checks import assert_same, write_tables
from pyspark.sql import functions as F

from marketlens.operators import boosting, features, metrics
from marketlens.plans import credit

LINE_SCHEMA = "path string, line_no bigint, line string"


def _line(label, uid, fields):
    head = [] if label is None else [str(label)]
    return ",".join(head + [str(uid)] + fields)


def _fields(n=40, **over):
    f = [str(float(i)) for i in range(n)]
    for k, v in over.items():
        f[int(k[1:])] = v
    return f


def _lines():
    # Made-up export lines: valid ones, a trailing carriage return, truncated, empty and unparsable lines.
    tr, te = "train/dt=1/part-0.csv", "test/dt=1/part-0.csv"
    return [
        (tr, 1, _line(1, 900, _fields(f1='"-1"', f2='"5"', f3="-1"))),
        (tr, 2, _line(0, 901, _fields(f1='"2"', f2='"7"')) + "\r"),
        (tr, 3, _line(0, 902, _fields(f1='"2"', f2='"7"'))[:30]),
        (tr, 4, ""),
        (tr, 5, _line(1, 903, _fields(f4="NA"))),
        (tr, 6, _line(2, 904, _fields())),
        (te, 1, _line(None, 905, _fields(f1='"0"', f2='"9"', f3="-1"))),
        (te, 2, _line(None, 905, _fields(f1='"0"', f2='"9"', f3="-1"))),
        (te, 3, _line(None, 906, _fields(f5='"3"'))),
        ("other/x.csv", 1, _line(None, 1, _fields())),
    ]


def test_ingest_quarantines_malformed_lines(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), loan_lines=(_lines(), LINE_SCHEMA))
    good = {(r["path"][:5], r["line_no"]) for r in credit.loan_lines_ingest(spark, root).collect()}
    assert good == {("train", 1), ("train", 2), ("test/", 1), ("test/", 2), ("test/", 3)}
    bad = {(r["path"][:5], r["line_no"]) for r in credit.quarantined_lines(spark, root).collect()}
    assert bad == {("train", 3), ("train", 4), ("train", 5), ("train", 6), ("other", 1)}
    row = credit.loan_lines_ingest(spark, root).where("line_no = 2 AND split = 'train'").first()
    assert row["fields"][1] == '"2"' and row["label"] == 0.0 and row["uid"] == 901
    assert_same(credit.loan_lines_ingest(spark, root), root, credit.LOAN_LINES_INGEST_SQL)


def test_profile_and_encoding_examples(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), loan_lines=(_lines(), LINE_SCHEMA))
    prof = {r["feature"]: r for r in credit.profile_categories(spark, root).collect()}
    assert set(prof) == {1, 2}
    assert (prof[1]["min"], prof[1]["max"], prof[1]["cardinality"]) == (-1, 2, 4)
    assert (prof[2]["min"], prof[2]["max"], prof[2]["cardinality"]) == (5, 7, 8)
    assert {r["max_bins"] for r in prof.values()} == {32}
    enc = {(r["split"], r["uid"]): r["features"] for r in credit.encode_features(spark, root).collect()}
    assert enc[("train", 900)][1:4] == [0.0, 5.0, 0.0]
    assert enc[("train", 901)][1:3] == [3.0, 7.0]
    assert enc[("test", 905)][1:4] == [1.0, 0.0, 0.0]
    assert enc[("test", 906)][5] == 0.0
    unseen = {(r["uid"], r["feature"]) for r in credit.unseen_codes(spark, root).collect()}
    assert unseen == {(905, 2), (906, 5)}


def test_credit_sql_on_tables(spark, sf, odd):
    for root in (sf, odd):
        assert_same(credit.loan_lines_ingest(spark, root), root, credit.LOAN_LINES_INGEST_SQL)
        assert_same(credit.profile_categories(spark, root), root, credit.PROFILE_CATEGORIES_SQL)


def test_categorical_features_reach_the_trees(spark, sf):
    from marketlens.operators.supervised import forest_classifier

    prep = credit.prepare(spark, sf)
    model = forest_classifier(prep.train, trees=5, depth=5, bins=prep.profile.max_bins)
    assert " in {" in model.toDebugString or "not in {" in model.toDebugString


def test_scoring_jobs(spark, sf, tmp_path):
    res = credit.forest_regression_scoring(spark, sf, str(tmp_path / "rf"))
    scores = res.scores.collect()
    n_test = credit.loan_lines_ingest(spark, sf).where("split = 'test'").count()
    assert len(scores) == n_test and all(0 <= r["score"] <= 1 for r in scores)
    assert res.holdout_auc > 0.5 and "seed" in res.split
    assert spark.read.text(str(tmp_path / "rf")).count() == n_test
    cls = credit.forest_classifier_scoring(spark, sf, str(tmp_path / "rfc")).scores.collect()
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in cls)
    by_uid = {}
    for r in cls:
        by_uid.setdefault(r["uid"], set()).add((r["prediction"], r["probability"]))
    assert all(len(v) == 1 for v in by_uid.values())


def test_evaluations_have_consistent_counts(spark, sf):
    f = credit.credit_forest_classifier_eval(spark, sf).first()
    assert f["errors"] <= f["test_rows"] and f["error_rate"] == pytest.approx(f["errors"] / f["test_rows"])
    assert f["auc_score"] > 0.5
    r = credit.credit_forest_regressor_eval(spark, sf).first()
    assert r["test_rows"] == f["test_rows"] and r["auc"] > 0.5
    s = credit.credit_linear_svm_eval(spark, sf).first()
    assert s["test_rows"] == f["test_rows"] and 0 <= s["auc"] <= 1
    g = credit.credit_gbt_classifier_eval(spark, sf).first()
    assert g["test_rows"] == f["test_rows"] and g["auc"] > 0.5


def test_regularized_boosting_loss_never_rises(spark):
    import random

    rnd = random.Random(4)
    rows = []
    for i in range(600):
        x = [rnd.random() for _ in range(4)]
        rows.append((float(x[0] > 0.5) if rnd.random() < 0.9 else float(x[0] <= 0.5), x))
    df = spark.createDataFrame(rows, "label double, features array<double>")
    model = boosting.fit_regularized_boosting(df, n_features=4, trees=6, depth=3, bins=16)
    assert len(model.train_loss) == 6
    assert all(b <= a + 1e-12 for a, b in zip(model.train_loss, model.train_loss[1:]))
    scored = model.score(df)
    auc = metrics.area_under_roc(scored.withColumn("label", F.col("label").cast("int")), "label", "score")
    assert auc > 0.85
    first = model.trees[0][0]
    assert first[0][0] == 0


def test_boosting_eval_job(spark, sf):
    row = credit.credit_regularized_boosting_eval(spark, sf).first()
    loss = row["train_loss"]
    assert len(loss) == 10 and all(b <= a + 1e-12 for a, b in zip(loss, loss[1:]))
    assert row["auc"] > 0.5


def test_feature_metadata_declares_nominal_features():
    prof = features.CategoryProfile({3: (0, 4, 5)}, 32)
    meta = features.feature_metadata(prof, 5)["ml_attr"]
    assert meta["num_attrs"] == 5
    assert meta["attrs"]["nominal"] == [{"idx": 3, "name": "f3", "num_vals": 5}]


@pytest.mark.parametrize(
    "job",
    [credit.credit_forest_classifier_eval, credit.credit_forest_regressor_eval, credit.credit_forest_classifier_scoring,
     credit.credit_forest_regression_scoring, credit.credit_gbt_regressor_scoring],
)
def test_trees_fit_on_fewer_rows_than_codes(spark, data_root, job):
    root = f"{data_root}/sf0.001"
    got = job(spark, root).collect()
    ingested = credit.loan_lines_ingest(spark, root)
    assert len(got) == (1 if "eval" in job.__name__ else ingested.where("split = 'test'").count())


def test_feature_drift_matches_sql(spark, sf, odd):
    for root in (sf, odd):
        assert_same(credit.credit_feature_drift(spark, root), root, credit.CREDIT_FEATURE_DRIFT_SQL)


def test_feature_drift_of_equal_new_and_absent_rows(spark):
    schema = "split string, fields array<string>"
    fields = [["1", '"3"'], ["2.5", "-1"], ["2.5", '"4"']]
    train = spark.createDataFrame([("train", f) for f in fields], schema)
    test = spark.createDataFrame([("test", f) for f in fields], schema)
    same = features.feature_drift(train.union(test), 2).collect()
    assert [abs(r["psi"]) < 1e-12 for r in same] == [True, True]
    new = spark.createDataFrame([("test", ["9", '"5"'])], schema)
    drifted = {r["feature"]: r for r in features.feature_drift(train.union(new), 2).collect()}
    assert drifted[1]["unseen_codes"] == 1 and drifted[1]["psi"] > 0
    assert drifted[1]["train_missing"] == pytest.approx(1 / 3) and drifted[1]["test_missing"] == 0
    alone = features.feature_drift(train, 3).collect()
    assert len(alone) == 3 and all(r["psi"] is None and r["test_missing"] is None for r in alone)
