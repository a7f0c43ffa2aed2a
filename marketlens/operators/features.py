"""Credit-scoring feature preparation: line parsing, category profiles, encoding.

Raw export lines are ``label,uid,f0..`` (train) or ``uid,f0..`` (test). A
double-quoted integer is a category code and a bare ``-1`` is a missing
value, so the fields are kept as text until the profile of the training rows
says which positions are categorical. The profile has one row per feature
and is the only thing that reaches the driver; encoding is then a plain
projection with the profile inlined as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage

NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
FIELD = r'^(-?[0-9]+(\.[0-9]+)?|"-?[0-9]+")\z'
MIN_BINS = 32
# Kinds of fields, and the least share that a group counts with in the stability index.
MISSING, CODE, RANGE = 0, 1, 2
LEAST_SHARE = 0.0001


def parse_feature_lines(lines: DataFrame, n_features: int = 40) -> DataFrame:
    """Split raw lines and flag each as valid or not; adds split, label, uid, fields, valid."""
    clean = F.regexp_replace("line", r"\s+\z", "")
    parts = F.split(clean, ",", -1)
    side = F.when(F.col("path").startswith("train/"), "train").when(F.col("path").startswith("test/"), "test")
    staged = lines.select("path", "line_no", side.alias("split"), parts.alias("_p"))
    labeled = F.col("split") == "train"
    label_s = F.when(labeled, F.try_element_at("_p", F.lit(1)))
    uid_s = F.when(labeled, F.try_element_at("_p", F.lit(2))).otherwise(F.try_element_at("_p", F.lit(1)))
    fields = F.when(labeled, F.slice("_p", 3, n_features)).otherwise(F.slice("_p", 2, n_features))
    expected = F.when(labeled, n_features + 2).otherwise(n_features + 1)
    label_ok = ~labeled | (label_s.rlike(NUMBER) & label_s.try_cast("double").isin(0.0, 1.0))
    valid = (
        F.col("split").isNotNull()
        & (F.size("_p") == expected)
        & uid_s.rlike(r"^-?[0-9]+\z")
        & uid_s.try_cast("long").isNotNull()
        & label_ok
        & F.forall(fields, lambda x: x.rlike(FIELD))
    )
    return staged.select(
        "split",
        "path",
        "line_no",
        label_s.try_cast("double").alias("label"),
        uid_s.try_cast("long").alias("uid"),
        fields.alias("fields"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def ingest_feature_lines(lines: DataFrame, n_features: int = 40) -> tuple[DataFrame, DataFrame]:
    """Valid typed rows, and the quarantined ``(split, path, line_no)`` of every other line."""
    parsed = parse_feature_lines(lines, n_features)
    good = parsed.where("valid").drop("valid")
    bad = parsed.where(~F.col("valid")).select("split", "path", "line_no")
    return good, bad


def _quoted(x: Column) -> Column:
    return x.startswith('"')


def _code(x: Column) -> Column:
    return F.regexp_replace(x, '"', "").try_cast("int")


def profile_categories(rows: DataFrame) -> DataFrame:
    """Categorical features of the given rows with code range, cardinality and tree bin count."""
    cells = rows.select(F.posexplode("fields").alias("feature", "value")).where(_quoted(F.col("value")))
    prof = cells.groupBy("feature").agg(F.min(_code(F.col("value"))).alias("min"), F.max(_code(F.col("value"))).alias("max"))
    card = F.when(F.col("min") < 0, F.col("max") - F.col("min") + 1).otherwise(F.col("max") + 1)
    prof = prof.withColumn("cardinality", card.cast("int"))
    # The profile has one row per feature, so this window is feature-sized.
    bins = F.greatest(F.max("cardinality").over(Window.partitionBy()), F.lit(MIN_BINS))
    return prof.select(
        F.col("feature").cast("int"), F.col("min").cast("int"), F.col("max").cast("int"), "cardinality",
        bins.cast("int").alias("max_bins"),
    )


@dataclass
class CategoryProfile:
    """The collected training profile: feature -> (min, max, cardinality), plus max_bins."""

    ranges: dict[int, tuple[int, int, int]]
    max_bins: int

    @classmethod
    def collect(cls, profile: DataFrame) -> CategoryProfile:
        rows = profile.collect()
        ranges = {r["feature"]: (r["min"], r["max"], r["cardinality"]) for r in rows}
        bins = max([r["max_bins"] for r in rows], default=MIN_BINS)
        return cls(ranges, bins)


def _encode_field(x: Column, rng: tuple[int, int, int] | None) -> tuple[Column, Column]:
    """Encoded double and an 'unseen code' flag for one field."""
    number = x.try_cast("double")
    quoted = _quoted(x)
    if rng is None:
        return F.when(quoted, F.lit(0.0)).when(x == "-1", F.lit(0.0)).otherwise(number), quoted
    lo, hi, _ = rng
    code = _code(x)
    seen = code.between(lo, hi)
    shift = lo if lo < 0 else 0
    enc = F.when(quoted & seen, (code - F.lit(shift)).cast("double")).when(quoted, F.lit(0.0))
    return enc.when(x == "-1", F.lit(0.0)).otherwise(number), quoted & ~seen


def encode_features(rows: DataFrame, profile: CategoryProfile, n_features: int = 40) -> DataFrame:
    """Rows with ``features array<double>`` and an ``unseen`` list of features with codes outside training."""
    encoded, unseen = [], []
    for j in range(n_features):
        enc, flag = _encode_field(F.element_at("fields", j + 1), profile.ranges.get(j))
        encoded.append(enc)
        unseen.append(F.when(flag, F.lit(j)))
    return rows.withColumn("features", F.array(*encoded)).withColumn(
        "unseen", F.filter(F.array(*unseen), lambda v: v.isNotNull())
    )


def unseen_codes(encoded: DataFrame) -> DataFrame:
    """(uid, feature) pairs whose quoted code was outside the training range."""
    return encoded.select("uid", F.explode("unseen").alias("feature"))


def feature_metadata(profile: CategoryProfile | None, n_features: int) -> dict:
    """ML attribute metadata declaring the categorical features and their cardinalities."""
    nominal, numeric = [], []
    for j in range(n_features):
        if profile is not None and j in profile.ranges:
            nominal.append({"idx": j, "name": f"f{j}", "num_vals": int(profile.ranges[j][2])})
        else:
            numeric.append({"idx": j, "name": f"f{j}"})
    attrs = {}
    if numeric:
        attrs["numeric"] = numeric
    if nominal:
        attrs["nominal"] = nominal
    return {"ml_attr": {"attrs": attrs, "num_attrs": n_features}}


def as_vectors(encoded: DataFrame, profile: CategoryProfile | None, n_features: int = 40,
               out: str = "vector") -> DataFrame:
    """Add an ML vector column; with a profile its categorical features are declared as such."""
    meta = feature_metadata(profile, n_features)
    return encoded.withColumn(out, array_to_vector("features").alias(out, metadata=meta))


def decile_cuts(counts: DataFrame) -> DataFrame:
    """Per feature the nine numbers that cut its rows into tenths, from ``(feature, number, n)``.

    Cut ``j`` is the least number with at least ``j`` tenths of the rows at or
    below it. Numbers are dealt out in ranges, so that a feature with very
    many different numbers is ranked by several tasks; only the sum of each
    range meets those of the others.
    """
    ranges = counts.repartitionByRange("feature", "number").withColumn("part", F.spark_partition_id())
    ranges = cut_lineage(ranges)
    feature = Window.partitionBy("feature")
    below = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("feature", "part").agg(F.sum("n").alias("rows")).select(
        "feature", "part", F.coalesce(F.sum("rows").over(below), F.lit(0)).alias("before"), F.sum("rows").over(feature).alias("total")
    )
    so_far = F.col("before") + F.sum("n").over(Window.partitionBy("feature", "part").orderBy("number"))
    reached = ranges.join(sums, ["feature", "part"]).select("feature", "number", "total", so_far.alias("reached"))
    cuts = [F.min(F.when(F.col("reached") * 10 >= F.col("total") * j, F.col("number"))) for j in range(1, 10)]
    return reached.groupBy("feature").agg(F.array(*cuts).alias("cuts"))


def feature_drift(rows: DataFrame, n_features: int = 40) -> DataFrame:
    """Population stability index of every feature between the ``train`` and ``test`` rows.

    A field belongs to the group of missing values, to its category code, or to
    one of ten number ranges cut at the deciles of the training rows. Fields
    are counted by value first, so everything after that works on distinct
    values. Without rows on one side the index is null, as are that side's
    shares.
    """
    field = F.col("field")
    kind = F.when(field == "-1", MISSING).when(_quoted(field), CODE).otherwise(RANGE)
    code = F.when(_quoted(field), F.regexp_replace(field, '"', "").try_cast("long"))
    number = F.when(~_quoted(field) & (field != "-1"), field.try_cast("double"))
    cells = rows.select("split", F.posexplode("fields").alias("feature", "field"))
    counts = cut_lineage(
        cells.groupBy("feature", kind.alias("kind"), code.alias("code"), number.alias("number")).agg(
            F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")
        )
    )
    cuts = decile_cuts(counts.where((F.col("kind") == RANGE) & (F.col("train") > 0)).select("feature", "number", F.col("train").alias("n")))
    in_range = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda cut: cut < F.col("number")))
    group = F.when(F.col("kind") == RANGE, in_range.cast("long")).otherwise(F.col("code"))
    groups = counts.join(cuts, "feature", "left").groupBy("feature", "kind", group.alias("group")).agg(
        F.sum("train").alias("train"), F.sum("test").alias("test")
    )
    # One feature has as many groups as codes, so this window stays small.
    feature = Window.partitionBy("feature")
    shares = groups.select(
        "*", *[F.try_divide(F.col(side), F.sum(side).over(feature)).alias(f"{side}_share") for side in ("train", "test")]
    )
    p, q = (F.when(F.col(c).isNotNull(), F.greatest(c, F.lit(LEAST_SHARE))) for c in ("train_share", "test_share"))
    missing = F.col("kind") == MISSING

    def share_missing(side: str) -> Column:
        known = F.col(f"{side}_share").isNotNull()
        return F.sum(F.when(known, F.when(missing, F.col(f"{side}_share")).otherwise(0.0)))

    drift = shares.groupBy("feature").agg(
        F.sum((q - p) * F.log(q / p)).alias("psi"),
        share_missing("train").alias("train_missing"),
        share_missing("test").alias("test_missing"),
        F.sum(F.when((F.col("kind") == CODE) & (F.col("train") == 0), F.col("test")).otherwise(0)).alias("unseen_codes"),
    )
    features = rows.sparkSession.range(n_features).select(F.col("id").cast("int").alias("feature"))
    return features.join(drift, "feature", "left").fillna(0, ["unseen_codes"])
