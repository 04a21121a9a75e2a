"""Widget recommendations using cluster-based collaborative filtering.

Users are clustered by k-means on their full launch histories, TF-IDF weighted to emphasize rare
widgets. Each cluster ranks all widgets by user count within the cluster, then by overall user
count. Unlike counting widget co-occurrences or scoring every user-widget pair, this scales
linearly with the size of the history.
"""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    flatten,
    isnotnull,
    lit,
    log2,
    sequence,
)

from pitchlake.functions.times import as_utc
from pitchlake.operators.ordering import top_n_per_key, take_ranges
from pitchlake.operators.staging import materialize

_NUM_HASH_FEATURES = 2**12

_USER_WIDGET_KEY = ["user_id", "widget_id"]


def build_launch_history(launches: DataFrame, until: datetime) -> DataFrame:
    """Count launches per user and widget before ``until``, dropping rows with nulls."""
    valid_launches = launches.dropna().filter(col("launched_at") < as_utc(until))
    return valid_launches.groupBy(*_USER_WIDGET_KEY).agg(count("*").alias("launches"))


def suggest_widgets(
    history: DataFrame, top_n: int = 5, num_clusters: int = 32
) -> DataFrame:
    """Recommend up to ``top_n`` widgets that each user has not launched, ranked by ``place``.

    ``history`` comes from :func:`build_launch_history` and is read repeatedly, so materialize it.
    """
    users = materialize(cluster_users(history, num_clusters))
    cluster_popularity = (
        history.join(users, "user_id").groupBy("taste", "widget_id").count()
    )
    rankings = (
        history.groupBy("widget_id")
        .agg(count("*").alias("users"))
        .withColumn("taste", explode(sequence(lit(0), lit(num_clusters - 1))))
        .join(cluster_popularity, ["taste", "widget_id"], "left")
    )
    # Each user has one ranking, so its first tried + top_n rows always hold their best new widgets.
    ranges = users.withColumns(
        {"first_rank": lit(1), "last_rank": col("tried") + top_n}
    )
    order_by = [desc_nulls_last("count"), desc("users"), "widget_id"]
    candidates = take_ranges(rankings, ranges, "taste", order_by).join(
        history, _USER_WIDGET_KEY, "left_anti"
    )
    return top_n_per_key(candidates, ["user_id"], ["rank"], top_n).select(
        "user_id", "place", "widget_id"
    )


def cluster_users(history: DataFrame, num_clusters: int) -> DataFrame:
    """Return each user's cluster id ``taste`` (below ``num_clusters``) and widget count ``tried``."""
    widget_terms = array_repeat("widget_id", (1 + log2("launches")).cast("int"))
    users = materialize(
        history.groupBy("user_id").agg(
            count("*").alias("tried"),
            flatten(collect_list(widget_terms)).alias("widgets"),
        )
    )
    single_cluster = users.selectExpr("user_id", "tried", "0 AS taste")
    if users.isEmpty():
        return single_cluster
    stages = [
        HashingTF(
            inputCol="widgets", outputCol="counts", numFeatures=_NUM_HASH_FEATURES
        ),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    users = Pipeline(stages=stages).fit(users).transform(users)
    effective_k = users.select("features").distinct().limit(num_clusters).count()
    if effective_k < 2:
        return single_cluster
    model = KMeans(k=effective_k, seed=0, maxIter=10, predictionCol="taste").fit(users)
    return model.transform(users).select(*single_cluster.columns)


def hit_rate(
    recommendations: DataFrame, history: DataFrame, launches: DataFrame
) -> DataFrame:
    """Return ``test_users``, the number of known users who launched a known widget that was new to
    them, and ``hit_share``, the fraction of those users who launched a recommended widget.
    """
    new_interactions = (
        launches.dropna()
        .select(*_USER_WIDGET_KEY)
        .distinct()
        .join(history, _USER_WIDGET_KEY, "left_anti")
        .join(history.select("user_id").distinct(), "user_id", "left_semi")
        .join(history.select("widget_id").distinct(), "widget_id", "left_semi")
    )
    return (
        new_interactions.join(recommendations, _USER_WIDGET_KEY, "left")
        .groupBy("user_id")
        .agg(bool_or(isnotnull("place")).cast("int").alias("hit"))
        .agg(count("*").alias("test_users"), avg("hit").alias("hit_share"))
    )
