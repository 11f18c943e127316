"""Upsert corrections and late-arriving reports: full panel rows with a `revision_id` and `received_at` timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.plans.checkpoints import checkpoint
from placewise.plans.joins import lookup

REPORT_KEY = ("iso_code", "date")


def get_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the typed revisions whose `REPORT_KEY` columns are all non-null."""
    return revisions.dropna(subset=list(REPORT_KEY))


def rejected_revisions(revisions: DataFrame, date: Column) -> DataFrame:
    """Return the distinct raw revisions that lack an ISO code or a valid `date`, each with a `reason`."""
    reason = F.when(F.col("iso_code").isNull(), "missing code").when(
        date.isNull(), "missing or invalid date"
    )
    return (
        revisions.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def get_latest_reports(df: DataFrame) -> DataFrame:
    """Return the most recently received row per ISO code and date, breaking ties by highest `revision_id`.

    Spark keeps only the top row per key in each input partition, so hot keys do not skew the shuffle.
    """
    latest_first = Window.partitionBy(*REPORT_KEY).orderBy(
        F.desc("received_at"), F.desc("revision_id")
    )
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def add_revision_columns(panel: DataFrame) -> DataFrame:
    """Add null `revision_id` and `received_at` columns, which track the revision each row came from."""
    return panel.selectExpr(
        "*", "bigint(NULL) AS revision_id", "CAST(NULL AS timestamp_ntz) AS received_at"
    )


def apply_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revision of each report into `current`.

    Initialize `current` with `add_revision_columns`. Previously applied revisions are deduplicated together with
    the new ones, so the upsert is idempotent and independent of how revisions are ordered or batched.
    """
    upserts, unchanged = split_upserts_and_unchanged(current, revisions)
    return upserts.unionByName(unchanged)


def split_upserts_and_unchanged(
    current: DataFrame, revisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the two parts of `apply_revisions`: the latest revision per key, and the unchanged original rows."""
    is_revision = F.col("revision_id").isNotNull()
    incoming = get_valid_revisions(revisions).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz")
    )
    all_revisions = current.filter(is_revision).unionByName(
        incoming, allowMissingColumns=True
    )
    upserts = checkpoint(get_latest_reports(all_revisions.select(*current.columns)))
    # Earlier revisions already replaced their original rows, so the anti join only needs the incoming keys.
    incoming_keys = incoming.select(*REPORT_KEY).distinct()
    return upserts, lookup(
        current.filter(~is_revision), incoming_keys, REPORT_KEY, "left_anti"
    )
