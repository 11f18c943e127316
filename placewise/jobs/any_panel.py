"""Basic analyses for any table of entities and dates, such as sales by supplier or events by user."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from placewise.operators.bands import (
    BAND_LEVELS,
    compute_quantile_bands,
    count_reporting_places,
)
from placewise.operators.catalogs import build_directory
from placewise.operators.features import prepare_features, z_score_column_names
from placewise.plans.parallel import run_concurrently
from placewise.sources.outputs import store
from placewise.sources.roles import Roles


def analyse_panel(
    df: DataFrame, roles: Roles, out: str, levels: Mapping[str, float] = BAND_LEVELS
) -> dict[str, DataFrame]:
    """Write the tables below and return them by name. `roles` is validated against `df` before any write.

    - `entities`: each `entity` with its latest `name` and its `position` in key order.
    - `dates`: each `date` with its row count, `n_rows`.
    - `bands`: per measure and date, the number of entities with a positive value (`n_entities`) and the quantile bands
      of those values, excluding roll-ups. If there is a denominator, non-rate measures are scaled per million of it.
    - `features`: the latest value and z-score of each measure for entities that have all of them, ready for clustering.
    """
    panel, aliases = roles.panel(df), roles.aliases
    measures = list(aliases.values())

    def build_bands() -> DataFrame:
        scale_kwargs = {
            "per_million": roles.denominator is not None,
            "rates": [aliases[rate] for rate in roles.rates],
        }
        counts_df = count_reporting_places(
            panel, measures, **scale_kwargs
        ).withColumnRenamed("n_places", "n_entities")
        joined_df = counts_df.join(
            compute_quantile_bands(panel, measures, levels, **scale_kwargs),
            ["measure_name", "date"],
        )
        return joined_df.replace(measures, list(aliases), "measure_name")

    def build_features() -> DataFrame:
        points_df = prepare_features(
            panel.withColumn("location", panel.iso_code), measures, keep=()
        ).points
        return points_df.select(
            "location", *measures, *z_score_column_names(measures)
        ).toDF(roles.entity, *aliases, *z_score_column_names(aliases))

    builders = {
        "bands": build_bands,
        "features": build_features,
        "entities": lambda: build_directory(panel).toDF("entity", "name", "position"),
        "dates": lambda: panel.groupBy("date")
        .count()
        .dropna()
        .toDF("date", "n_rows")
        .orderBy("date"),
    }

    def write_table(name: str) -> DataFrame:
        return store(builders[name](), out, name)

    return dict(
        zip(
            builders,
            run_concurrently(
                df.sparkSession, *(partial(write_table, name) for name in builders)
            ),
        )
    )
