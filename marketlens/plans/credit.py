"""Credit-scoring jobs over raw export lines: ingest, profile, encode, fit, evaluate, score.

Training rows (``train/`` files) carry a 0/1 label; rows to score (``test/``
files) do not. The category profile is fitted on all training rows before
any split, and the same encoder serves training and scoring. Hold-out
figures always come from the 30 % side of a keyed split of the training
rows, never from rows a model was fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import boosting, features, metrics, supervised
from marketlens.operators.relational import split_by_key
from marketlens.session import cut_lineage, scratch_path, table
from marketlens.sources.files import read_delimited, read_numbered_lines, write_text

N_FEATURES = 40
HOLDOUT_SEED = 2016
HOLDOUT_SPLIT = f"train rows keyed by (path, line_no), xxhash64 seed {HOLDOUT_SEED}, 70/30"


def loan_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed rows of the credit export lines (malformed lines are quarantined)."""
    good, _ = features.ingest_feature_lines(table(spark, root, "loan_lines"), N_FEATURES)
    return good


def read_feature_rows(spark: SparkSession, export_root: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows and quarantined lines of an export folder tree (``train/...`` and ``test/...`` files)."""
    lines = read_numbered_lines(spark, export_root)
    return features.ingest_feature_lines(lines, N_FEATURES)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Path and line number of every malformed export line."""
    return features.ingest_feature_lines(table(spark, root, "loan_lines"), N_FEATURES)[1]


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid and quarantined line counts per split."""
    parsed = features.parse_feature_lines(table(spark, root, "loan_lines"), N_FEATURES)
    return parsed.groupBy("split").agg(
        F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("quarantined")
    )


LOAN_LINES_INGEST_SQL = r"""
WITH p AS (
  SELECT path, line_no,
         CASE WHEN starts_with(path, 'train/') THEN 'train' WHEN starts_with(path, 'test/') THEN 'test' END AS split,
         string_split(regexp_replace(line, '\s+$', ''), ',') AS parts
  FROM loan_lines
), f AS (
  SELECT *, CASE WHEN split = 'train' THEN parts[1] END AS label_s,
         CASE WHEN split = 'train' THEN parts[2] ELSE parts[1] END AS uid_s,
         CASE WHEN split = 'train' THEN parts[3:] ELSE parts[2:] END AS fields
  FROM p
)
SELECT split, path, line_no, TRY_CAST(label_s AS DOUBLE) AS label, TRY_CAST(uid_s AS BIGINT) AS uid, fields
FROM f
WHERE split IS NOT NULL
  AND len(parts) = CASE WHEN split = 'train' THEN 42 ELSE 41 END
  AND regexp_full_match(uid_s, '-?[0-9]+') AND TRY_CAST(uid_s AS BIGINT) IS NOT NULL
  AND (split = 'test' OR (regexp_full_match(label_s, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(label_s AS DOUBLE) IN (0, 1)))
  AND len(list_filter(fields, lambda x: NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?|"-?[0-9]+"'))) = 0
"""


def profile_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categorical features of all training rows with code ranges, cardinalities and max_bins."""
    train = loan_lines_ingest(spark, root).where(F.col("split") == "train")
    return features.profile_categories(train)


PROFILE_CATEGORIES_SQL = "WITH v AS (" + LOAN_LINES_INGEST_SQL + """),
c AS (
  SELECT u.pos - 1 AS feature, CAST(replace(u.value, '"', '') AS INTEGER) AS code
  FROM v, unnest(v.fields) WITH ORDINALITY AS u(value, pos)
  WHERE v.split = 'train' AND starts_with(u.value, '"')
), g AS (
  SELECT CAST(feature AS INTEGER) AS feature, min(code) AS min, max(code) AS max,
         CAST(CASE WHEN min(code) < 0 THEN max(code) - min(code) + 1 ELSE max(code) + 1 END AS INTEGER) AS cardinality
  FROM c GROUP BY feature
)
SELECT feature, min, max, cardinality, CAST(greatest(max(cardinality) OVER (), 32) AS INTEGER) AS max_bins FROM g
"""


def credit_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature of the rows to be scored has drifted from the training rows."""
    return features.feature_drift(loan_lines_ingest(spark, root), N_FEATURES)


CREDIT_FEATURE_DRIFT_SQL = "WITH v AS (" + LOAN_LINES_INGEST_SQL + """),
c AS (
  SELECT v.split, CAST(u.pos - 1 AS INTEGER) AS feature, u.value = '-1' AS missing,
         CASE WHEN starts_with(u.value, '"') THEN CAST(replace(u.value, '"', '') AS BIGINT) END AS code,
         CASE WHEN u.value <> '-1' THEN TRY_CAST(u.value AS DOUBLE) END AS number
  FROM v, unnest(v.fields) WITH ORDINALITY AS u(value, pos)
), r AS (
  SELECT feature, number, count(*) OVER (PARTITION BY feature ORDER BY number) AS reached,
         count(*) OVER (PARTITION BY feature) AS total
  FROM c WHERE split = 'train' AND number IS NOT NULL
), cuts AS (
  SELECT feature, j, min(number) AS cut FROM r, range(1, 10) AS s(j) WHERE 10 * reached >= j * total GROUP BY feature, j
), g AS (
  SELECT c.feature, missing, code, CASE WHEN number IS NOT NULL THEN
           (SELECT count(*) FROM cuts WHERE cuts.feature = c.feature AND cut < number) END AS part,
         count(*) FILTER (WHERE split = 'train') AS train, count(*) FILTER (WHERE split = 'test') AS test
  FROM c GROUP BY ALL
), s AS (
  SELECT *, train / nullif(sum(train) OVER w, 0) AS p, test / nullif(sum(test) OVER w, 0) AS q
  FROM g WINDOW w AS (PARTITION BY feature)
)
SELECT feature, sum((greatest(q, 0.0001) - greatest(p, 0.0001)) * ln(greatest(q, 0.0001) / greatest(p, 0.0001))) AS psi,
       coalesce(sum(p) FILTER (WHERE missing), 0) AS train_missing,
       coalesce(sum(q) FILTER (WHERE missing), 0) AS test_missing,
       CAST(coalesce(sum(test) FILTER (WHERE code IS NOT NULL AND train = 0), 0) AS BIGINT) AS unseen_codes
FROM s GROUP BY feature
"""


@dataclass
class Prepared:
    """Encoded rows with vectors, the collected profile, and the keyed hold-out split of train rows."""

    rows: DataFrame
    profile: features.CategoryProfile

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

    def holdout(self) -> tuple[DataFrame, DataFrame]:
        sides = split_by_key(self.train, ["path", "line_no"], (0.7, 0.3), HOLDOUT_SEED, ("fit", "holdout"), "_side")
        return sides.where("_side = 'fit'"), sides.where("_side = 'holdout'")


def prepare(spark: SparkSession, root: str, categorical: bool = True) -> Prepared:
    """Ingest, profile the training rows, encode every row and attach ML vectors."""
    rows = loan_lines_ingest(spark, root).cache()
    profile = features.CategoryProfile.collect(features.profile_categories(rows.where(F.col("split") == "train")))
    encoded = features.encode_features(rows, profile, N_FEATURES)
    vectors = features.as_vectors(encoded, profile if categorical else None, N_FEATURES)
    return Prepared(vectors, profile)


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    """Every ingested row as 40 encoded doubles, using the training profile."""
    enc = prepare(spark, root).rows
    return enc.select("split", "uid", "label", "features")


def unseen_codes(spark: SparkSession, root: str) -> DataFrame:
    """(uid, feature) pairs whose category code was never seen in training."""
    return features.unseen_codes(prepare(spark, root).rows)


def _auc(df: DataFrame, score: str) -> float | None:
    return metrics.area_under_roc(df, "label", score)


@dataclass
class ScoringResult:
    """Scores of the rows to score, the hold-out AUC and how the hold-out split was made."""

    scores: DataFrame
    holdout_auc: float | None
    split: str = HOLDOUT_SPLIT


def _scoring_job(spark: SparkSession, root: str, fit, score_col, out_path: str | None, categorical: bool = True,
                 columns: tuple[str, ...] = ("uid", "score"), text_columns: tuple[str, ...] = ("uid", "score")
                 ) -> ScoringResult:
    prep = prepare(spark, root, categorical)
    bins = prep.profile.max_bins
    fit_rows, held = prep.holdout()
    check = fit(fit_rows, bins).transform(held)
    auc = _auc(check.withColumn("score", score_col()), "score")
    model = fit(prep.train, bins)
    scored = model.transform(prep.test).withColumn("score", score_col())
    if "probability" in columns:
        scored = scored.withColumn("probability", F.col("score"))
    out = cut_lineage(scored.select(*columns))
    write_text(out, out_path or scratch_path(spark, "credit-scores"), list(text_columns))
    return ScoringResult(out, auc)


def forest_regression_scoring(spark: SparkSession, root: str, out_path: str | None = None) -> ScoringResult:
    """50-tree regression forest fitted on all training rows; scores every row to score."""
    return _scoring_job(
        spark, root,
        lambda df, bins: supervised.forest_regressor(df, trees=50, depth=8, bins=bins),
        lambda: F.col("prediction"), out_path,
    )


def credit_forest_regression_scoring(spark: SparkSession, root: str) -> DataFrame:
    """(uid, score) of the 50-tree regression forest for every row to score."""
    return forest_regression_scoring(spark, root).scores


def gbt_regressor_scoring(spark: SparkSession, root: str, out_path: str | None = None) -> ScoringResult:
    """30 rounds of squared-loss boosted trees fitted on all training rows; scores every row to score."""
    return _scoring_job(
        spark, root,
        lambda df, bins: supervised.gbt_regressor(df, iters=30, depth=5, bins=bins),
        lambda: F.col("prediction"), out_path,
    )


def credit_gbt_regressor_scoring(spark: SparkSession, root: str) -> DataFrame:
    """(uid, score) of the boosted regression trees for every row to score."""
    return gbt_regressor_scoring(spark, root).scores


def forest_classifier_scoring(spark: SparkSession, root: str, out_path: str | None = None) -> ScoringResult:
    """30-tree classification forest fitted on all training rows: class and probability per row to score."""
    return _scoring_job(
        spark, root,
        lambda df, bins: supervised.forest_classifier(df, trees=30, depth=5, bins=bins),
        lambda: supervised.positive_probability(), out_path,
        columns=("uid", "prediction", "probability"), text_columns=("uid", "prediction"),
    )


def credit_forest_classifier_scoring(spark: SparkSession, root: str) -> DataFrame:
    """(uid, prediction, probability) of the classification forest for every row to score."""
    return forest_classifier_scoring(spark, root).scores


def _one_row(spark: SparkSession, row: dict, schema: str) -> DataFrame:
    names = [f.split()[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(row[n] for n in names)], schema)


def credit_forest_classifier_eval(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out error and AUC (of hard predictions and of probabilities) of the 30-tree forest."""
    prep = prepare(spark, root)
    fit_rows, held = prep.holdout()
    model = supervised.forest_classifier(fit_rows, trees=30, depth=5, bins=prep.profile.max_bins)
    scored = model.transform(held).withColumn("p1", supervised.positive_probability()).cache()
    err = metrics.classification_error(scored).first().asDict()
    row = {**err, "auc": _auc(scored, "prediction"), "auc_score": _auc(scored, "p1")}
    scored.unpersist()
    return _one_row(spark, row, "test_rows bigint, errors bigint, error_rate double, auc double, auc_score double")


def credit_forest_regressor_eval(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out MSE and AUC of the 50-tree regression forest used as a ranking score."""
    prep = prepare(spark, root)
    fit_rows, held = prep.holdout()
    model = supervised.forest_regressor(fit_rows, trees=50, depth=8, bins=prep.profile.max_bins)
    scored = model.transform(held).cache()
    row = {"test_rows": scored.count(), "mse": metrics.mean_squared_error(scored), "auc": _auc(scored, "prediction")}
    scored.unpersist()
    return _one_row(spark, row, "test_rows bigint, mse double, auc double")


def credit_gbt_classifier_eval(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out error and AUC of 3 rounds of log-loss boosted trees, all features continuous."""
    prep = prepare(spark, root, categorical=False)
    fit_rows, held = prep.holdout()
    model = supervised.gbt_classifier(fit_rows, iters=3, depth=5)
    scored = model.transform(held).withColumn("p1", supervised.positive_probability()).cache()
    err = metrics.classification_error(scored).first().asDict()
    row = {**err, "auc": _auc(scored, "p1")}
    scored.unpersist()
    return _one_row(spark, row, "test_rows bigint, errors bigint, error_rate double, auc double")


def credit_linear_svm_eval(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out AUC of the raw margins of a hinge-loss linear classifier."""
    prep = prepare(spark, root, categorical=False)
    fit_rows, held = prep.holdout()
    model = supervised.linear_svm(fit_rows, iters=100, reg=0.01)
    scored = model.transform(held).withColumn("margin", supervised.raw_margin()).cache()
    row = {"test_rows": scored.count(), "auc": _auc(scored, "margin")}
    scored.unpersist()
    return _one_row(spark, row, "test_rows bigint, auc double")


def credit_regularized_boosting_eval(spark: SparkSession, root: str, lam: float = 1.0, rate: float = 0.3,
                                     gamma: float = 0.0) -> DataFrame:
    """Hold-out AUC and per-tree training loss of histogram-split regularised boosting."""
    prep = prepare(spark, root, categorical=False)
    fit_rows, held = prep.holdout()
    model = boosting.fit_regularized_boosting(fit_rows, "features", "label", N_FEATURES, trees=10, depth=5,
                                              bins=36, lam=lam, rate=rate, gamma=gamma)
    scored = model.score(held).cache()
    row = {"test_rows": scored.count(), "auc": _auc(scored, "score"), "train_loss": model.train_loss}
    scored.unpersist()
    return _one_row(spark, row, "test_rows bigint, auc double, train_loss array<double>")


SCORE_SCHEMA = "uid bigint, score double"


def write_scores(scores: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``uid,score`` lines; parallel part files unless ``single_file`` is asked for."""
    write_text(scores, path, ["uid", "score"], ",", single_file)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read ``uid,score`` lines back with a fixed schema, failing on malformed lines."""
    return read_delimited(spark, path, SCORE_SCHEMA, ",")
