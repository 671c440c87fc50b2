"""Topic modelling of posts with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    posexplode,
    size,
)

from threadlake.functions.time import utc_week
from threadlake.operators.keyed import first_per_key
from threadlake.operators.parsing import compute_once, repartition_if_needed
from threadlake.plans.models.posts import tokenize_post, term_hasher
from threadlake.runtime.scratch import materialize_with_count

NUM_WORD_BUCKETS = 1 << 18
WORDS_PER_TOPIC = 8
# Language-independent stop word threshold: a word's document frequency may not exceed this share
# of the posts plus the margin.
_MOST_POSTS_SHARE, _MOST_POSTS_MARGIN = 0.1, 100
_MAX_ITERATIONS = 30


@dataclass(frozen=True)
class TopicModel:
    """A fitted pipeline mapping ``terms`` to a topic distribution, and each topic's top words."""

    pipeline: PipelineModel
    top_words: list[str]


def fit_topic_model(posts: DataFrame, topics: int = 20, seed: int = 0) -> TopicModel:
    """Fit a topic model on the full title and content of all posts.

    Words are hashed into a fixed number of buckets, and only stop words are excluded. Each
    iteration samples as many posts as the corpus holds, so every post is used about once in each.
    """
    hasher = term_hasher(NUM_WORD_BUCKETS)
    documents = compute_once(
        repartition_if_needed(posts), "terms", tokenize_post()
    ).select("terms")
    documents, num_documents = materialize_with_count(
        hasher.transform(documents.filter(size("terms") > 0))
    )
    max_doc_freq = num_documents * _MOST_POSTS_SHARE + _MOST_POSTS_MARGIN
    vectorizer = CountVectorizer(
        inputCol="slots",
        outputCol="features",
        vocabSize=NUM_WORD_BUCKETS,
        maxDF=max_doc_freq,
    ).fit(documents)
    vocabulary = vectorizer.vocabulary
    if not vocabulary:
        raise ValueError("There are no words to learn topics from")
    lda = LDA(
        k=topics,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
    )
    lda_model = lda.fit(vectorizer.transform(documents))

    topic_rows = sorted(lda_model.describeTopics(WORDS_PER_TOPIC).collect())
    topic_buckets = [
        [vocabulary[index] for index in row.termIndices] for row in topic_rows
    ]
    word_by_bucket = _top_word_per_bucket(
        documents, {bucket for buckets in topic_buckets for bucket in buckets}
    )
    top_words = [
        " ".join(word_by_bucket[bucket] for bucket in buckets)
        for buckets in topic_buckets
    ]
    return TopicModel(PipelineModel([hasher, vectorizer, lda_model]), top_words)


def topic_shares(posts: DataFrame, model: TopicModel) -> DataFrame:
    """Return the mean ``share`` and ``posts`` count per community, week and topic.

    Posts with no in-vocabulary words are excluded. Shares sum to 1 within each community and week.
    A null community or week forms its own group.
    """
    distributions = model.pipeline.transform(
        repartition_if_needed(posts).withColumn("terms", tokenize_post())
    )
    return (
        compute_once(distributions, "mix", vector_to_array(col("topicDistribution")))
        .filter(array_max("mix") > 0)
        .select(
            "community_id",
            utc_week("created_at").alias("week"),
            posexplode("mix").alias("topic", "share"),
        )
        .groupBy("community_id", "week", "topic")
        .agg(count("*").alias("posts"), avg("share").alias("share"))
        .withColumn("top_words", lit(model.top_words)[col("topic")])
    )


def _top_word_per_bucket(documents: DataFrame, buckets: set[str]) -> dict[str, str]:
    """Return the most frequent word in each of a small set of hash buckets."""
    occurrences = documents.select(inline(arrays_zip("slots", "terms"))).filter(
        col("slots").isin(buckets)
    )
    term_counts = occurrences.groupBy("slots", "terms").count()
    return dict(
        first_per_key(term_counts, ["slots"], desc("count"), "terms")
        .drop("count")
        .collect()
    )
