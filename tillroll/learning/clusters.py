"""Cluster receipts with k-means on their merchant and line item tokens."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame

from tillroll.operators.frames import extend, project, summarize
from tillroll.operators.receipts import PURCHASE_TOKENS
from tillroll.sources.scratch import materialize

NUM_FEATURES = 2**14
WORD_SETS_PER_TASK = 50_000


def _unit_vectors(df: DataFrame) -> DataFrame:
    hashed = HashingTF(
        inputCol="words", outputCol="present", numFeatures=NUM_FEATURES, binary=True
    ).transform(df)
    return Normalizer(inputCol="present", outputCol="features").transform(hashed)


def cluster_purchases(
    receipts: DataFrame, *columns: str, groups: int = 20, seed: int = 0
) -> DataFrame:
    """Return ``columns`` and a zero-based ``group_id`` for each receipt. Identical word sets share a cluster."""
    tokenized = materialize(
        project(receipts, *columns, words=f"sort_array({PURCHASE_TOKENS})"), "word-sets"
    )
    word_sets = summarize(tokenized, ["words"], files="count(*)")
    num_sets = word_sets.count()
    if num_sets < 2:
        return project(tokenized, *columns, group_id="0")
    # Even with a seed, k-means initialization depends on partitioning and row order, so derive both from the data.
    partitioned = word_sets.repartition(
        math.ceil(num_sets / WORD_SETS_PER_TASK), "words"
    ).sortWithinPartitions("words")
    kmeans = KMeans(
        k=groups,
        seed=seed,
        maxIter=10,
        solver="row",
        weightCol="weight",
        predictionCol="group_id",
    )
    model = kmeans.fit(_unit_vectors(extend(partitioned, weight="double(files)")))
    return model.transform(_unit_vectors(tokenized)).select(*columns, "group_id")
