"""Streaming queries that write exactly one result per incoming report or request, using stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from placewise.operators.clustering.kmeans import Centres
from placewise.operators.distributions import describe_all_dates
from placewise.operators.features import Scaling
from placewise.operators.requests import answer_distribution_requests
from placewise.plans.checkpoints import measure
from placewise.sources.merges import append_new_keys
from placewise.sources.outputs import load
from placewise.streaming.runner import start


def assign_revisions(
    revisions: DataFrame, model_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each typed revision's nearest `cluster` and its `distance` to `revision_clusters`.

    `model_dir` must contain the `model` and `scaling` tables written by a k-means report or
    `store_group_model`. Both result columns are null for a revision with a missing feature.
    """
    spark = revisions.sparkSession
    scaling = Scaling.from_table(load(spark, model_dir, "scaling"))
    centroids = Centres.from_table(load(spark, model_dir, "model"))
    distance = centroids.distance().alias("distance")
    assignments_df = centroids.assign(scaling.apply(revisions)).select(
        "revision_id", "location", "cluster", distance
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        append_new_keys(
            batch_df.distinct(), output_dir, "revision_clusters", "revision_id"
        )

    return start(assignments_df, write_batch, output_dir, "revision_clusters", interval)


def answer_requests(
    requests: DataFrame, panel: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append the answer to each `distribution` request to `distribution_answers`.

    The panel is static, so its summary statistics are computed once at startup. Each micro-batch only
    performs a lookup, so its cost is independent of the panel size.
    """
    summary_stats = measure(describe_all_dates(panel))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        append_new_keys(
            answer_distribution_requests(summary_stats, batch_df),
            output_dir,
            "distribution_answers",
            "request_id",
        )

    return start(requests, write_batch, output_dir, "distribution_answers", interval)
