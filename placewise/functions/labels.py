"""Human-readable cluster labels, derived from each cluster's high and low features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from placewise.functions.vectors import typed_literal


@dataclass(frozen=True)
class LabelRule:
    """A rule that assigns at most one tag to a cluster.

    If some of its features are high and others low, `if_high` takes precedence. With `needs_agreement`, such a
    conflict produces no tag.
    """

    features: tuple[str, ...]
    if_high: str
    if_low: str | None = None
    needs_agreement: bool = False

    def tag(self, high: Column, low: Column) -> Column:
        """Return the tag for a cluster with the given high and low features, or null if none applies."""
        rule_features = F.lit(list(self.features))
        is_high = F.arrays_overlap(high, rule_features)
        is_low = F.arrays_overlap(low, rule_features)
        tag = F.when(is_high, self.if_high).when(is_low, self.if_low)
        return F.when(is_high != is_low, tag) if self.needs_agreement else tag


# Rules for economy, mortality, spread, age, density and vaccination. Tags appear in the label in this order.
EPIDEMIC_RULES = (
    LabelRule(
        ("gdp_per_capita", "human_development_index"),
        "developed",
        "developing",
        needs_agreement=True,
    ),
    LabelRule(
        ("total_deaths_per_million", "new_deaths_per_million"),
        "high health impact",
        "low health impact",
    ),
    LabelRule(("total_cases_per_million", "new_cases_per_million"), "high spread"),
    LabelRule(("aged_65_older",), "ageing"),
    LabelRule(("population_density",), "dense"),
    LabelRule(
        ("people_fully_vaccinated_per_hundred",), "well covered", "poorly covered"
    ),
)


def cluster_label(
    high: Column,
    low: Column,
    size: Column,
    rules: Sequence[LabelRule] = EPIDEMIC_RULES,
    display_names: Mapping[str, str] | None = None,
) -> Column:
    """A label such as `developed, ageing (12 places)`.

    `high` and `low` are arrays of feature names, most extreme first. Where no rule applies the label
    names the first two of each, by their display names if given; failing that it says `average`.
    """
    display_name_map = typed_literal(dict(display_names or {}), "map<string,string>")

    def format_top_features(features: Column, prefix: str) -> Column:
        return F.transform(
            F.slice(features, 1, 2),
            lambda feature: F.concat(
                F.lit(prefix),
                F.coalesce(F.try_element_at(display_name_map, feature), feature),
            ),
        )

    tags = F.concat_ws(", ", *(rule.tag(high, low) for rule in rules))
    top_features = F.concat_ws(
        ", ", format_top_features(high, "high "), format_top_features(low, "low ")
    )
    description = F.coalesce(
        F.nullif(tags, F.lit("")), F.nullif(top_features, F.lit("")), F.lit("average")
    )
    return F.format_string("%s (%d places)", description, size)
