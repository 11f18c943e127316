"""Map any table of entities and dates to the panel schema by assigning roles to its columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.sources.panel import require_columns, cast_panel_types


@dataclass(frozen=True)
class Roles:
    """Identifies a table's entity key (`entity`), date column (`date`) and value columns (`measures`).

    Rows with a null `group` are roll-ups; if `group` is not set, no rows are. Measures can be scaled per million of
    `denominator`, except those listed in `rates`. `name` is the display name column and defaults to the entity key.
    """

    entity: str
    date: str
    measures: Sequence[str]
    group: str | None = None
    denominator: str | None = None
    rates: Sequence[str] = ()
    name: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.measures, str) or not self.measures:
            raise ValueError("Name the measures in a list of at least one column")
        if len(
            set(
                columns := [
                    self.entity,
                    *self.measures,
                    *(f"z_{m}" for m in self.measures),
                ]
            )
        ) < len(columns):
            raise ValueError(
                f"The entity, the measures and their z-scores need distinct names, not {columns}"
            )
        if unknown_rates := [rate for rate in self.rates if rate not in self.measures]:
            raise ValueError(
                f"Rates must be among the measures: {', '.join(unknown_rates)}"
            )

    @property
    def aliases(self) -> dict[str, str]:
        """The alias of each measure in `panel`, which prevents collisions with the library's own column names."""
        return {
            measure: f"measure_{index}" for index, measure in enumerate(self.measures)
        }

    def panel(self, df: DataFrame) -> DataFrame:
        """Convert `df` to a typed panel with measures renamed to their `aliases`. Raise if a mapped column is missing.

        Strings are parsed as in any panel, and infinities and NaN become null. Timestamps are truncated to dates
        regardless of the session time zone: `timestamp_ntz` uses its local date and `timestamp` its UTC date.
        """
        role_columns = [
            self.entity,
            self.date,
            *self.measures,
            self.group,
            self.denominator,
            self.name,
        ]
        require_columns(df, [name for name in role_columns if name is not None])
        date = _quoted_column(self.date)
        if dict(df.dtypes)[self.date] == "timestamp":
            date = F.date_from_unix_date(
                F.floor(F.unix_seconds(date) / 86_400).cast("int")
            )
        renamed_df = df.select(
            _quoted_column(self.entity).alias("iso_code"),
            (F.lit("") if self.group is None else _quoted_column(self.group)).alias(
                "continent"
            ),
            _quoted_column(self.name or self.entity).alias("location"),
            date.alias("date"),
            (
                F.lit(None)
                if self.denominator is None
                else _quoted_column(self.denominator)
            ).alias("population"),
            *(
                _quoted_column(measure).alias(alias)
                for measure, alias in self.aliases.items()
            ),
        )
        numeric_columns = ["population", *self.aliases.values()]
        finite_exprs = {
            name: F.expr(f"nanvl({name} % double('inf'), NULL)")
            for name in numeric_columns
        }
        return cast_panel_types(renamed_df, numeric_columns).withColumns(finite_exprs)


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
