"""Text mining operators in long form: term counts, IDF, TF-IDF, vocabularies.

Documents are rows ``(doc keys..., tokens array<string>)``. Per-document work
(term counts) stays on the partition that holds the document; corpus-wide
statistics (document frequencies) are partial aggregates by term, and the
document count is a single scalar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import HASH_FEATURES, java_split, term_index
from marketlens.session import cut_lineage


def _keys(doc: str | Sequence[str]) -> list[str]:
    return [doc] if isinstance(doc, str) else list(doc)


def term_frequencies(docs: DataFrame, doc: str | Sequence[str], tokens: str = "tokens") -> DataFrame:
    """Occurrences of every term in every document: ``(doc..., term, tf)``."""
    keys = _keys(doc)
    terms = explode_terms(docs.select(*keys, tokens), tokens)
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def explode_terms(docs: DataFrame, tokens: str = "tokens", out: str = "term") -> DataFrame:
    """One row per token occurrence.

    ``explode_outer`` plus a null filter, rather than ``explode``: a plain
    explode makes Spark infer ``size(tokens) > 0`` and push it into the scan,
    which would evaluate the segmentation expression a second time.
    """
    others = [c for c in docs.columns if c != tokens]
    return docs.select(*others, F.explode_outer(tokens).alias(out)).where(F.col(out).isNotNull())


def document_frequencies(tf: DataFrame) -> DataFrame:
    """Documents containing each term, from a long-form term-frequency table."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_fit(tf: DataFrame, n_docs: int, min_doc_freq: int = 0) -> DataFrame:
    """``idf = ln((N + 1) / (df + 1))``, or 0 for terms in fewer than ``min_doc_freq`` documents."""
    dfs = document_frequencies(tf)
    idf = F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
    return dfs.select(
        "term", F.col("df").cast("long"), F.when(F.col("df") < min_doc_freq, 0.0).otherwise(idf).alias("idf")
    )


def tfidf(tf: DataFrame, idf: DataFrame, doc: str | Sequence[str]) -> DataFrame:
    """``weight = tf * idf`` per (document, term), not normalised; zero weights kept."""
    keys = _keys(doc)
    joined = tf.join(idf.select("term", "idf"), "term")
    return joined.select(*keys, "term", (F.col("tf") * F.col("idf")).alias("weight"))


def term_weights(weights: DataFrame) -> DataFrame:
    """Distinct non-zero ``(term, weight)`` pairs over the corpus."""
    return weights.where(F.col("weight") != 0).select("term", "weight").distinct()


def corpus_tfidf_pairs(docs: DataFrame, doc: str | Sequence[str], tokens: str = "tokens") -> DataFrame:
    """Tokenised documents to their distinct non-zero (term, weight) pairs.

    The term-frequency table is used twice (document frequencies and the
    join), so it is materialised once in the checkpoint folder.
    """
    tf = cut_lineage(term_frequencies(docs, doc, tokens))
    n = docs.count()
    return term_weights(tfidf(tf, idf_fit(tf, n), doc))


def hash_vocabulary(terms: DataFrame, num_features: int = HASH_FEATURES, term: str = "term") -> DataFrame:
    """Distinct terms with their hashed index and the number of other terms sharing it."""
    vocab = terms.select(term).distinct().withColumn("term_index", term_index(term, num_features))
    shared = vocab.groupBy("term_index").agg((F.count(F.lit(1)) - 1).alias("collisions"))
    return vocab.join(shared, "term_index").select(term, "term_index", F.col("collisions").cast("long"))


def join_terms(vocabulary: DataFrame, weights: DataFrame) -> DataFrame:
    """Put words back on hashed weights: every term of an index gets every weight of that index."""
    return vocabulary.select("term_index", "term").join(weights, "term_index", "inner")


def item_corpus_weights(occurrences: DataFrame, doc: str, item: str, n_docs: int) -> DataFrame:
    """Per item: occurrences, documents containing it, and ``total * ln((N+1)/(df+1))``.

    One aggregation by item; no document list is ever gathered into a row.
    """
    agg = occurrences.groupBy(item).agg(
        F.count(F.lit(1)).alias("total"), F.count_distinct(doc).alias("df")
    )
    idf = F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
    return agg.select(item, "total", "df", (F.col("total") * idf).alias("weight"))


def word_count(texts: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each space-separated token over all text lines.

    Texts split into lines at every newline; a line splits at every single
    space with Java's rule that trailing empty tokens are dropped.
    """
    lines = texts.where(F.col(text).isNotNull()).select(F.explode(F.split(text, "\n", -1)).alias("line"))
    toks = lines.select(F.explode(java_split("line", " ")).alias("token"))
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
