"""Topic models and word embeddings over token sequences.

LDA runs on TF-IDF vectors over a counted vocabulary, so every topic keeps
term names and the topic-term matrix stays vocabulary-sized. Per-document
rankings (strongest topics) are array operations on each row; per-topic
rankings (strongest documents) use a grouped limit that trims each map task
to ``n`` rows per topic before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, KMeans, LDAModel
from pyspark.ml.feature import IDF, CountVectorizer, CountVectorizerModel, Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


@dataclass
class TopicModel:
    """Fitted LDA with its vocabulary and the weighted corpus it was fitted on."""

    model: LDAModel
    vocabulary: list[str]
    corpus: DataFrame  # doc key, "tfidf" vector, only documents with a non-zero weight


def tfidf_vectors(docs: DataFrame, doc: str, tokens: str) -> tuple[DataFrame, CountVectorizerModel]:
    """TF-IDF vectors over every term that occurs; idf = ln((N+1)/(df+1)) over all documents."""
    terms = docs.select(F.explode(tokens).alias("t")).distinct().count()
    cv = CountVectorizer(inputCol=tokens, outputCol="_tf", minDF=1.0, minTF=1.0, vocabSize=max(1, terms)).fit(docs)
    tf = cv.transform(docs)
    idf = IDF(inputCol="_tf", outputCol="tfidf", minDocFreq=0).fit(tf)
    return idf.transform(tf).select(doc, tokens, "tfidf"), cv


def nonzero_documents(docs: DataFrame, tokens: str, n_docs: int) -> DataFrame:
    """Documents with at least one term of non-zero IDF (a term missing from some document).

    Terms present in every document have IDF 0; there are few of them (at
    most the vocabulary), and the test is an array filter on each row.
    """
    terms = docs.select(F.explode(F.array_distinct(tokens)).alias("t")).groupBy("t").count()
    everywhere = [r["t"] for r in terms.where(F.col("count") >= n_docs).collect()]
    weighted = F.size(F.filter(tokens, lambda t: ~t.isin(everywhere))) if everywhere else F.size(tokens)
    return docs.where(weighted > 0)


def lda_fit(docs: DataFrame, doc: str, tokens: str, k: int = 6, iters: int = 20, seed: int = 7,
            optimizer: str = "em") -> TopicModel:
    """LDA (expectation-maximisation by default) on the documents' TF-IDF vectors."""
    n = docs.count()
    vectors, cv = tfidf_vectors(docs, doc, tokens)
    corpus = cut_lineage(nonzero_documents(vectors, tokens, n).select(doc, "tfidf"))
    lda = LDA(k=k, maxIter=iters, seed=seed, optimizer=optimizer, featuresCol="tfidf")
    return TopicModel(lda.fit(corpus), list(cv.vocabulary), corpus)


def _mixtures(tm: TopicModel, doc: str) -> DataFrame:
    scored = tm.model.transform(tm.corpus)
    return scored.select(doc, vector_to_array("topicDistribution").alias("_mix"))


def top_topics_per_document(tm: TopicModel, doc: str, n: int = 3) -> DataFrame:
    """Each document's ``n`` strongest topics: ``(doc, rank, topic, weight)``, ties to the lower topic."""
    mix = _mixtures(tm, doc)
    pairs = F.transform("_mix", lambda w, i: F.struct(w.alias("weight"), i.alias("topic")))
    ordered = F.array_sort(
        pairs,
        lambda a, b: F.when(a["weight"] > b["weight"], -1)
        .when(a["weight"] < b["weight"], 1)
        .when(a["topic"] < b["topic"], -1)
        .when(a["topic"] > b["topic"], 1)
        .otherwise(0),
    )
    top = mix.select(doc, F.posexplode(F.slice(ordered, 1, n)).alias("_pos", "_t"))
    return top.select(
        doc, (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_t.topic").cast("int").alias("topic"),
        F.col("_t.weight").alias("weight"),
    )


def topic_term_matrix(tm: TopicModel) -> DataFrame:
    """Probability of every vocabulary term in every topic (each topic sums to 1).

    Terms are put back by a join with the fitted vocabulary, which the model
    holds, not a literal array in the plan.
    """
    spark = SparkSession.active()
    size = len(tm.vocabulary)
    topics = tm.model.describeTopics(size)
    vocab = spark.createDataFrame(list(enumerate(tm.vocabulary)), "_idx int, term string")
    # Each topic row carries all its weights, so the total is an array sum
    # on that row: no window and no shuffle.
    total = F.aggregate("termWeights", F.lit(0.0), lambda acc, w: acc + w)
    long = topics.select(
        F.col("topic").cast("int").alias("topic"),
        total.alias("_total"),
        F.explode(F.arrays_zip("termIndices", "termWeights")).alias("_e"),
    ).select(
        "topic",
        F.col("_e.termIndices").cast("int").alias("_idx"),
        (F.col("_e.termWeights") / F.col("_total")).alias("weight"),
    )
    return long.join(vocab, "_idx").select("topic", "term", "weight")


def describe_topics(tm: TopicModel, n: int = 5) -> DataFrame:
    """The ``n`` strongest terms of every topic, ties by term."""
    matrix = topic_term_matrix(tm)
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    ranked = matrix.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("topic", F.col("rank").cast("int"), "term", "weight")


def top_documents_per_topic(tm: TopicModel, doc: str, n: int = 10) -> DataFrame:
    """The ``n`` documents with the largest share of each topic, ties by document key."""
    mix = _mixtures(tm, doc).select(doc, F.posexplode("_mix").alias("topic", "weight"))
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc(doc))
    ranked = mix.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(F.col("topic").cast("int"), F.col("rank").cast("int"), doc, "weight")


def word2vec_fit(sentences: DataFrame, tokens: str, size: int = 100, min_count: int = 5, window: int = 5,
                 iters: int = 1, seed: int = 7, partitions: int | None = None) -> Word2VecModel:
    """Skip-gram word vectors from token sequences.

    Training is spread over ``partitions`` tasks (default: the session's
    shuffle partitions) whose updates Spark averages; a single partition
    would push the whole corpus through one task.
    """
    if partitions is None:
        partitions = int(sentences.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    w2v = Word2Vec(vectorSize=size, minCount=min_count, windowSize=window, maxIter=iters, seed=seed,
                   inputCol=tokens, outputCol="_docvec", numPartitions=partitions)
    return w2v.fit(sentences)


def word_vectors(model: Word2VecModel) -> DataFrame:
    """``(term, vector array<double>)`` for every word of the model."""
    return model.getVectors().select(F.col("word").alias("term"), vector_to_array("vector").alias("vector"))


def embedding_topics(sentences: DataFrame, doc: str, tokens: str, model: Word2VecModel, k: int = 6,
                     seed: int = 7) -> DataFrame:
    """Document vectors and word-cluster topics from word vectors.

    Word vectors are clustered into ``k`` topics by k-means; a document's
    topic mixture is the share of its (known) words in each cluster, and its
    vector is the mean of its word vectors.
    """
    vectors = model.getVectors()
    clusters = KMeans(k=k, seed=seed, featuresCol="vector", predictionCol="topic").fit(vectors)
    word_topic = clusters.transform(vectors).select(F.col("word").alias("_w"), F.col("topic").cast("int"))
    words = sentences.select(doc, F.explode(tokens).alias("_w")).join(word_topic, "_w")
    counts = words.groupBy(doc, "topic").agg(F.count(F.lit(1)).alias("_c"))
    share = counts.withColumn("share", F.col("_c") / F.sum("_c").over(Window.partitionBy(doc)))
    best = share.withColumn(
        "_r", F.row_number().over(Window.partitionBy(doc).orderBy(F.desc("share"), "topic"))
    ).where("_r = 1")
    doc_vec = model.transform(sentences).select(doc, vector_to_array("_docvec").alias("vector"))
    return best.join(doc_vec, doc).select(doc, "topic", F.col("share").alias("weight"), "vector")
