"""Panel analyses applied to non-epidemiological datasets."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.jobs.any_panel import analyse_panel
from placewise.plans.checkpoints import new_scratch_dir
from placewise.plans.parallel import run_concurrently
from placewise.sources.datasets import read_table
from placewise.sources.roles import Roles

SOURCES = {
    "lineitem": Roles(
        entity="l_suppkey",
        date="l_shipdate",
        measures=("l_extendedprice", "l_discount"),
        group="l_returnflag",
        denominator="l_quantity",
        rates=("l_discount",),
    ),
    "events": Roles(
        entity="user_id", date="ts", measures=("value",), group="event_type"
    ),
}


def analyse_any_panel(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return daily bands for shipments by supplier and events by user; also write their catalogs and features."""
    out = out or new_scratch_dir(spark, "panels")

    def compute_source_bands(source: str) -> DataFrame:
        results = analyse_panel(
            read_table(spark, data_dir, source), SOURCES[source], f"{out}/{source}"
        )
        return results["bands"].select(F.lit(source).alias("source"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(compute_source_bands, source) for source in SOURCES)
        ),
    )
