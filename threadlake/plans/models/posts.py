"""Classify posts using features available at creation time. Votes and counts are never used.

Each ``train_`` function saves its model to a directory, and the matching ``predict_`` function
needs only that directory, so scoring can run as a separate job.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    try_parse_url,
)

from threadlake.functions.text import words
from threadlake.operators.parsing import repartition_if_needed
from threadlake.runtime.scratch import materialize_with_count

# Limit the size of the model, which is sent to every task. Terms share hash buckets, so the
# vocabulary is not truncated.
NUM_TERM_BUCKETS = 1 << 20
MAX_MODEL_WEIGHTS = 1 << 24
MIN_POSTS_PER_TERM = 5


def tokenize_post() -> Column:
    """Tokenize a post's title and content into words."""
    return words(concat_ws(" ", "title", "content"))


def term_hasher(num_buckets: int) -> SQLTransformer:
    """Build a pipeline stage that hashes ``terms`` to bucket IDs in the ``slots`` column."""
    hash_expr = f"transform(terms, term -> string(pmod(xxhash64(term), {num_buckets})))"
    return SQLTransformer(statement=f"SELECT *, {hash_expr} AS slots FROM __THIS__")


def train_outcome_model(posts: DataFrame, label_column: str, model_dir: str) -> None:
    """Fit a logistic regression for a boolean label on post text, link, author and community.

    Regularization scales with the inverse square root of the post count, as does the noise in a
    term's coefficient, so one setting works for any input size.
    """
    label = col(label_column).cast("double").alias("label")
    training_data, num_posts = _prepare_training_data(
        repartition_if_needed(posts).select(_outcome_features().alias("terms"), label)
    )
    classifier = LogisticRegression(
        family="binomial",
        regParam=1 / math.sqrt(num_posts),
        elasticNetParam=0.8,
        maxIter=25,
        tol=1e-4,
    )
    Pipeline(stages=[*_build_vectorizer_stages(num_posts), classifier]).fit(
        training_data
    ).save(model_dir)


def predict_outcome(posts: DataFrame, model_dir: str) -> DataFrame:
    """Add the positive-class ``probability`` from a saved model. Unseen terms are ignored."""
    scored = PipelineModel.load(model_dir).transform(
        posts.withColumn("terms", _outcome_features())
    )
    probability = vector_to_array(col("probability"))[1]
    return scored.select(*posts.columns, probability.alias("probability"))


def train_community_model(posts: DataFrame, model_dir: str) -> None:
    """Train a text classifier to predict a post's community, using posts that have one.

    Most communities have too few posts to estimate their own word frequencies. Complement naive
    Bayes (Rennie et al., 2003) estimates those of all the other communities instead.
    """
    labelled = repartition_if_needed(posts.filter(isnotnull("community_id")))
    training_data, num_posts = _prepare_training_data(
        labelled.select(_text_features().alias("terms"), "community_id")
    )
    label_indexer = StringIndexer(inputCol="community_id", outputCol="label").fit(
        training_data
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_id", labels=label_indexer.labels
    )
    idf = IDF(inputCol="features", outputCol="weighted")
    classifier = NaiveBayes(featuresCol="weighted", modelType="complement")
    pipeline = Pipeline(
        stages=[
            *_build_vectorizer_stages(num_posts, len(label_indexer.labels)),
            idf,
            classifier,
            label_converter,
        ]
    )
    pipeline.fit(label_indexer.transform(training_data)).save(model_dir)


def predict_community(posts: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_id``, the community predicted from each post's text."""
    scored = PipelineModel.load(model_dir).transform(
        posts.withColumn("terms", _text_features())
    )
    return scored.select(*posts.columns, "predicted_id")


def _text_features() -> Column:
    """Return a post's distinct words plus a sentinel token that prevents an empty vocabulary."""
    return array_append(array_distinct(tokenize_post()), "is:post")


def _outcome_features() -> Column:
    categorical_features = {
        "author": col("author_id"),
        "community": col("community_id"),
        "host": try_parse_url("url", lit("HOST")),
        "link": isnotnull("url"),
        "question": col("title").contains("?"),
    }
    tokens = (
        concat(lit(f"{name}:"), value.cast("string"))
        for name, value in categorical_features.items()
    )
    return concat(_text_features(), array_compact(array(*tokens)))


def _prepare_training_data(df: DataFrame) -> tuple[DataFrame, int]:
    training_data, num_posts = materialize_with_count(df)
    if not num_posts:
        raise ValueError("There are no posts to learn from")
    return training_data, num_posts


def _build_vectorizer_stages(
    num_posts: int, num_classes: int = 1
) -> tuple[SQLTransformer, CountVectorizer]:
    """Build the term hashing and count vectorization stages.

    The vocabulary can hold every bucket; it only serves to drop unused buckets from small models.
    """
    num_buckets = min(NUM_TERM_BUCKETS, MAX_MODEL_WEIGHTS // num_classes)
    min_doc_freq = min(MIN_POSTS_PER_TERM, num_posts)
    vectorizer = CountVectorizer(
        inputCol="slots",
        outputCol="features",
        vocabSize=num_buckets,
        minDF=min_doc_freq,
    )
    return term_hasher(num_buckets), vectorizer
