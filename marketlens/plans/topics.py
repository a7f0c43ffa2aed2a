"""Topic and embedding jobs over the nouns of the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import topics
from marketlens.plans.reviews import noun_terms

TOPICS = 6
SEED = 7


def fit_review_topics(spark: SparkSession, root: str) -> topics.TopicModel:
    """Six-topic EM LDA on the reviews' noun TF-IDF vectors (20 iterations, fixed seed)."""
    nouns = noun_terms(spark, root).cache()
    return topics.lda_fit(nouns, "review_id", "nouns", k=TOPICS, iters=20, seed=SEED, optimizer="em")


def vocabulary_size(spark: SparkSession, root: str) -> int:
    """Number of distinct nouns the topic model is fitted over."""
    return len(fit_review_topics(spark, root).vocabulary)


def review_topics_lda(spark: SparkSession, root: str) -> DataFrame:
    """Each review's three strongest topics with their shares."""
    return topics.top_topics_per_document(fit_review_topics(spark, root), "review_id", 3)


def describe_topics(spark: SparkSession, root: str) -> DataFrame:
    """The five strongest nouns of every topic."""
    return topics.describe_topics(fit_review_topics(spark, root), 5)


def top_documents_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """The ten reviews most representative of every topic."""
    return topics.top_documents_per_topic(fit_review_topics(spark, root), "review_id", 10)


def topic_term_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every vocabulary noun in every topic."""
    return topics.topic_term_matrix(fit_review_topics(spark, root))


def _noun_vectors(spark: SparkSession, root: str):
    nouns = noun_terms(spark, root).cache()
    return topics.word2vec_fit(nouns, "nouns", size=100, min_count=5, window=5, iters=1, seed=SEED), nouns


def word2vec_vectors(spark: SparkSession, root: str) -> DataFrame:
    """A 100-dimensional vector for every noun occurring at least five times."""
    model, _ = _noun_vectors(spark, root)
    return topics.word_vectors(model)


def embedding_topics(spark: SparkSession, root: str) -> DataFrame:
    """Per review: its dominant word-cluster topic, that topic's share, and the review's mean noun vector."""
    model, nouns = _noun_vectors(spark, root)
    return topics.embedding_topics(nouns, "review_id", "nouns", model, k=TOPICS, seed=SEED)
