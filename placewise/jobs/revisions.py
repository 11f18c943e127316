"""Incrementally update stored tables as revisions arrive. The cost scales with the amount of data affected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.functions.parsing import parse_date
from placewise.operators.bands import compute_quantile_bands
from placewise.operators.revisions import (
    REPORT_KEY,
    get_valid_revisions,
    apply_revisions,
    rejected_revisions,
    add_revision_columns,
    split_upserts_and_unchanged,
)
from placewise.operators.series import filter_by_dates
from placewise.plans.checkpoints import checkpoint, measure
from placewise.plans.joins import group_for_broadcast, lookup
from placewise.plans.parallel import run_concurrently
from placewise.sources.merges import append_new_keys
from placewise.sources.outputs import load, store
from placewise.sources.panel import cast_panel_types
from placewise.sources.tables import VersionedTable


def get_revised_panel_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the `revised_panel` table, the merge target for revisions. It is partitioned by month."""
    return VersionedTable(
        spark, f"{out}/revised_panel", partition_by=F.trunc("date", "month")
    )


def create_target_if_missing(panel: DataFrame, out: str) -> None:
    """Initialize `revised_panel` from a typed panel. An existing table is kept, since it may contain revisions."""
    target = get_revised_panel_table(panel.sparkSession, out)
    if not target.exists():
        target.replace(target.gathered(add_revision_columns(panel)))


def merge_deliveries(raw_revisions_df: DataFrame, out: str) -> None:
    """Upsert all-string revisions into `revised_panel` and append invalid ones to `rejected_revisions`.

    Only the affected month partitions are read and rewritten. Readers see the previous version of the table until
    the merge completes. The merge is idempotent: replaying the same revisions leaves the rows unchanged.

    Partitions are rewritten in groups whose revised keys are small enough to broadcast. This avoids shuffling
    unchanged rows, unless the revised keys of a single month exceed the broadcast limit.
    """
    spark = raw_revisions_df.sparkSession

    def quarantine_rejected() -> None:
        rejected_df = rejected_revisions(raw_revisions_df, parse_date("date"))
        append_new_keys(rejected_df, out, "rejected_revisions", "revision_id")

    def upsert_valid() -> None:
        revisions_df = checkpoint(
            get_valid_revisions(cast_panel_types(raw_revisions_df))
        )
        create_target_if_missing(
            revisions_df.drop("revision_id", "received_at").limit(0), out
        )
        target = get_revised_panel_table(spark, out)
        month_groups = group_for_broadcast(
            target.partitions_of(revisions_df.select(*REPORT_KEY))
        )
        target.replace_in_steps(
            (_merge_revised_months(target, months, revisions_df), months)
            for months in month_groups
        )

    run_concurrently(spark, quarantine_rejected, upsert_valid)


def write_bands(panel: DataFrame, out: str) -> DataFrame:
    """Write the quantile bands of total cases to the `bands` table, with `refreshed` set to false for every date."""
    return store(_compute_bands(panel, refreshed=False), out, "bands")


def refresh_bands(panel: DataFrame, revisions_df: DataFrame, out: str) -> DataFrame:
    """Recompute `bands` for the dates affected by the typed `revisions_df`. Dates left with no values are removed.

    `panel` is the panel that the bands describe: either the revised panel or the output of `add_revision_columns`.
    It may or may not already include these revisions.
    """
    affected_dates = measure(
        get_valid_revisions(revisions_df).select("date").distinct()
    )
    revised_df = apply_revisions(
        checkpoint(filter_by_dates(panel, affected_dates.frame)), revisions_df
    )
    unchanged_df = lookup(
        load(panel.sparkSession, out, "bands"), affected_dates, ["date"], "left_anti"
    )
    return store(
        unchanged_df.unionByName(_compute_bands(revised_df, refreshed=True)),
        out,
        "bands",
    )


def _merge_revised_months(
    target: VersionedTable, months: list[str], revisions_df: DataFrame
) -> DataFrame:
    upserts_df, unchanged_df = split_upserts_and_unchanged(
        target.read(months), target.within(revisions_df, months)
    )
    return target.gathered(upserts_df).unionByName(unchanged_df)


def _compute_bands(panel: DataFrame, refreshed: bool) -> DataFrame:
    return (
        compute_quantile_bands(panel)
        .drop("measure_name")
        .withColumn("refreshed", F.lit(refreshed))
    )
