"""Statistics and evaluation metrics as aggregations.

Rank-based measures (Spearman, exact AUC) first group rows by value, so the
ordered pass runs over distinct values only, and that pass is itself split
into value-range buckets (see ``ordered_prefix``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.relational import ordered_prefix
from marketlens.session import cut_lineage


def pearson_expr(x: str, y: str) -> F.Column:
    """Sample Pearson correlation; null for a constant column or fewer than two rows."""
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(denom > 0, F.covar_samp(x, y) / denom)


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: rows with both values and their Pearson correlation."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return both.agg(F.count(F.lit(1)).alias("n"), pearson_expr(x, y).alias("pearson"))


def average_ranks(counts: DataFrame, col: str, out: str) -> DataFrame:
    """Each value of ``col`` with its 1-based rank among rows counted in ``_n``; ties share their mean position."""
    values = counts.groupBy(col).agg(F.sum("_n").alias("_c"))
    ranked = ordered_prefix(values, [col], "_c", "_before")
    return ranked.select(col, (F.col("_before") + (F.col("_c") + 1) / 2.0).alias(out))


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: rows with both values and the Pearson correlation of their average ranks.

    Only distinct pairs of values, with their counts, are joined to the ranks,
    so a value that most rows share weighs no more than any other.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    pairs = cut_lineage(both.groupBy(x, y).agg(F.count(F.lit(1)).alias("_n")))
    rows = pairs.agg(F.sum("_n")).first()[0] or 0
    ranked = pairs.join(average_ranks(pairs, x, "_rx"), x).join(average_ranks(pairs, y, "_ry"), y)
    # The mean of all average ranks is known, so one pass gives the centred sums.
    dx, dy = F.col("_rx") - (rows + 1) / 2.0, F.col("_ry") - (rows + 1) / 2.0
    spread = F.sqrt(F.sum(F.col("_n") * dx * dx) * F.sum(F.col("_n") * dy * dy))
    return ranked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n"),
        F.when(spread > 0, F.sum(F.col("_n") * dx * dy) / spread).alias("spearman"),
    )


def correlations(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row over rows having both values: n, Pearson and Spearman correlation."""
    both = pearson(df, x, y).unionByName(spearman(df, x, y), allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in ("n", "pearson", "spearman")])


def mean_squared_error(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Mean squared difference, without a square root."""
    return df.agg(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).first()[0]


def classification_error(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, misclassified rows and their share."""
    out = df.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(label) != F.col(prediction)).alias("errors"),
    )
    return out.withColumn("error_rate", F.col("errors") / F.col("test_rows"))


def area_under_roc(df: DataFrame, label: str = "label", score: str = "score") -> float | None:
    """Exact area under the ROC curve of ``score`` against a 0/1 ``label``; ties count half.

    ``AUC = sum over scores of pos(s) * (neg below s + neg(s) / 2) / (P * N)``.
    """
    per_score = df.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )
    ranked = ordered_prefix(per_score, [score], "_neg", "_neg_below")
    row = ranked.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_area"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    ).first()
    if not row["_p"] or not row["_n"]:
        return None
    return float(row["_area"]) / (float(row["_p"]) * float(row["_n"]))
