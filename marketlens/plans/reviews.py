"""Review text jobs: segmentation, nouns, term statistics, document numbering, splits.

Reviews may repeat a row; rows sharing a review_id are copies and count once
(except in ``word_count``, which counts every text line as it comes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import keep_terms, lexicon_terms, segment, segmentation_pattern
from marketlens.operators import text as txt
from marketlens.operators.relational import drop_repeats, index_rows, split_by_key
from marketlens.session import cut_lineage, scratch_path, table
from marketlens.sources.files import write_text

NOUN_TAG = "n"


def distinct_reviews(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """One row per review_id (rows sharing a review_id are copies)."""
    return drop_repeats(table(spark, root, "reviews"), "review_id", columns, by_key=True)


def lexicon_pattern(spark: SparkSession, root: str) -> str:
    """Segmentation pattern built from the lexicon table."""
    return segmentation_pattern(lexicon_terms(table(spark, root, "lexicon")))


def nouns_of(spark: SparkSession, root: str) -> list[str]:
    """Lexicon terms tagged exactly as nouns."""
    lex = table(spark, root, "lexicon")
    return lexicon_terms(lex, where=F.col("pos") == NOUN_TAG)


def tokenize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Per review, its words in text order by forward longest match with the lexicon."""
    pattern = lexicon_pattern(spark, root)
    return distinct_reviews(spark, root, ["text"]).select("review_id", segment("text", pattern).alias("tokens"))


def noun_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per review, only the tokens the lexicon tags as nouns, in order."""
    nouns = nouns_of(spark, root)
    return tokenize_reviews(spark, root).select("review_id", keep_terms("tokens", nouns).alias("nouns"))


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Raw term counts per review in long form."""
    return txt.term_frequencies(tokenize_reviews(spark, root), "review_id")


def hash_vocabulary(spark: SparkSession, root: str, num_features: int = 1 << 20) -> DataFrame:
    """Every corpus term with its hashed index and how many other terms share it."""
    terms = txt.explode_terms(tokenize_reviews(spark, root).select("tokens"))
    return txt.hash_vocabulary(terms, num_features)


def review_count(spark: SparkSession, root: str) -> int:
    """Number of distinct reviews (the document count N), from the ids alone."""
    return table(spark, root, "reviews").select("review_id").distinct().count()


def idf_fit(spark: SparkSession, root: str, min_doc_freq: int = 0) -> DataFrame:
    """Inverse document frequency of every term over all reviews."""
    tf = txt.term_frequencies(tokenize_reviews(spark, root), "review_id")
    return txt.idf_fit(tf, review_count(spark, root), min_doc_freq)


def review_tfidf(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Long-form term frequencies and their TF-IDF weights.

    The term-frequency table feeds both the document frequencies and the
    join, so it is materialised once in the checkpoint folder instead of
    segmenting every review twice.
    """
    tf = cut_lineage(txt.term_frequencies(tokenize_reviews(spark, root), "review_id"))
    return tf, txt.tfidf(tf, txt.idf_fit(tf, review_count(spark, root)), "review_id")


def tfidf(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """TF-IDF weight of every term in every review; both tables are also written as text."""
    tf, weights = review_tfidf(spark, root)
    base = out_path or scratch_path(spark, "review-tfidf")
    weights = cut_lineage(weights)
    write_text(tf, f"{base}/tf")
    write_text(weights, f"{base}/tfidf")
    return weights


def term_weights(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-zero (term, weight) pairs over the whole review corpus."""
    return txt.term_weights(review_tfidf(spark, root)[1])


def merchant_review_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and word, the rated reviews that use it and their mean stars.

    Reviews are counted per item first and items rolled up to merchants, so a
    large merchant's reviews meet as one row per item and word.
    """
    rated = distinct_reviews(spark, root, ["text", "item_id", "stars"]).where(F.col("stars").isNotNull())
    words = rated.select("item_id", "stars", F.array_distinct(segment("text", lexicon_pattern(spark, root))).alias("terms"))
    # explode_outer, as a plain one would run the segmentation in a filter of its own first.
    per_item = words.select("item_id", "stars", F.explode_outer("terms").alias("term")).where("term is not null").groupBy(
        "item_id", "term"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"))
    goods = table(spark, root, "goods").select("item_id", "merchant_id")
    return per_item.join(goods, "item_id").groupBy("merchant_id", "term").agg(
        F.sum("n").alias("reviews"), (F.sum("stars") / F.sum("n")).alias("mean_stars")
    )


def index_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive 0-based document numbers in review_id order."""
    ids = table(spark, root, "reviews").select("review_id").distinct()
    return index_rows(ids, "review_id", "doc_index")


INDEX_REVIEWS_SQL = """
SELECT review_id, row_number() OVER (ORDER BY review_id) - 1 AS doc_index
FROM (SELECT DISTINCT review_id FROM reviews)
"""


def split_train_test(spark: SparkSession, root: str, seed: int = 111) -> DataFrame:
    """Seeded 70/30 split decided by review_id alone."""
    ids = table(spark, root, "reviews").select("review_id").distinct()
    return split_by_key(ids, ["review_id"], (0.7, 0.3), seed)


def word_count(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Occurrences of each space-separated token over all review text lines, also written as text."""
    counts = cut_lineage(txt.word_count(table(spark, root, "reviews"), "text"))
    write_text(counts, out_path or scratch_path(spark, "word-count"), sep="\t")
    return counts


WORD_COUNT_SQL = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM reviews WHERE text IS NOT NULL),
toks AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM lines
)
SELECT token, count(*) AS count FROM (SELECT unnest(t) AS token FROM toks) GROUP BY token
"""
