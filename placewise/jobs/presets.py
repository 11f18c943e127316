"""Configuration of the analyses included in the report. The defaults match the published edition."""

import datetime
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from placewise.columns import FEATURE_COLUMNS, MEASURE_COLUMNS
from placewise.operators.bands import REPORT_LEVELS
from placewise.operators.clustering.density import EPS, MIN_SAMPLES
from placewise.operators.clustering.study import MAX_K, Method
from placewise.operators.series import DEFAULT_PLACE_POSITIONS

_VIEW_LIST_FIELDS = (
    "distributions",
    "total_cases_boxes",
    "new_cases_boxes",
    "measure_boxes",
)


@dataclass(frozen=True)
class View:
    """One measure on one date, given in `yyyy-MM-dd` format."""

    measure: str
    date: str
    per_million: bool = False

    @property
    def day(self) -> datetime.date:
        """The `date` field parsed as a `datetime.date`."""
        return datetime.date.fromisoformat(self.date)


@dataclass(frozen=True)
class Presets:
    """Report parameters. They are validated on construction, so an invalid value fails the run before any write."""

    code_positions: Sequence[int] = DEFAULT_PLACE_POSITIONS
    map_dates: Sequence[str] = ("2020-05-31", "2021-03-07", "2021-12-05")
    distributions: Sequence[View] = (
        View("total_cases", "2020-05-31"),
        View("total_deaths", "2021-03-07"),
        View("new_deaths", "2021-12-05"),
    )
    total_cases_boxes: Sequence[View] = (
        View("total_cases", "2020-05-31", per_million=True),
        View("total_cases", "2021-06-06", per_million=True),
    )
    new_cases_boxes: Sequence[View] = (
        View("new_cases", "2020-05-31", per_million=True),
        View("new_cases", "2021-09-05", per_million=True),
    )
    measure_boxes: Sequence[View] = (
        View("total_deaths", "2020-09-06"),
        View("new_deaths", "2021-06-06"),
        View("reproduction_rate", "2022-03-06"),
        View("icu_patients", "2022-12-25"),
    )
    band_levels: Mapping[str, float] = field(default_factory=REPORT_LEVELS.copy)
    features: Sequence[str] = FEATURE_COLUMNS
    k: int = 4
    max_k: int = MAX_K
    eps: float = EPS
    min_samples: int = MIN_SAMPLES

    def __post_init__(self) -> None:
        if unknown_measures := sorted(
            {view.measure for view in self.views} - set(MEASURE_COLUMNS)
        ):
            raise ValueError(
                f"The presets name unknown measures: {', '.join(unknown_measures)}"
            )
        for measure, views in (
            ("total_cases", self.total_cases_boxes),
            ("new_cases", self.new_cases_boxes),
        ):
            if any(view.measure != measure for view in views):
                raise ValueError(
                    f"{measure}_boxes may only show {measure}; use measure_boxes for others"
                )
        if not all(
            getattr(self, name)
            for name in (*_VIEW_LIST_FIELDS, "map_dates", "features")
        ):
            raise ValueError("Every section of the report needs at least one preset")
        if not all(
            isinstance(position, int) and position >= 0
            for position in self.code_positions
        ):
            raise ValueError(f"Code positions count from 0: {self.code_positions}")
        if not all(0 <= level <= 1 for level in self.band_levels.values()):
            raise ValueError(
                f"Band levels must lie between 0 and 1: {dict(self.band_levels)}"
            )
        if self.k is None or self.max_k < 2:
            raise ValueError("The report needs a fixed k, and a max_k of 2 or more")
        for date_str in (*self.map_dates, *(view.date for view in self.views)):
            datetime.date.fromisoformat(date_str)
        self.methods()

    @classmethod
    def from_json(cls, json_str: str) -> "Presets":
        """Parse presets from a JSON object with any subset of the fields. Each view is an object of `View` fields."""
        overrides = json.loads(json_str)
        if unknown_keys := sorted(
            set(overrides) - {preset.name for preset in fields(cls)}
        ):
            raise ValueError(f"Unknown presets: {', '.join(unknown_keys)}")
        views = {
            name: [View(**view) for view in overrides[name]]
            for name in _VIEW_LIST_FIELDS
            if name in overrides
        }
        return cls(**overrides | views)

    @property
    def views(self) -> list[View]:
        """The views from all report sections."""
        return [view for name in _VIEW_LIST_FIELDS for view in getattr(self, name)]

    @property
    def map_days(self) -> list[datetime.date]:
        """The `map_dates` field parsed as `datetime.date` values."""
        return list(map(datetime.date.fromisoformat, self.map_dates))

    def methods(self) -> dict[str, Method]:
        """Return the config for each clustering section of the report."""
        return {
            "cluster_report_kmeans_auto": Method("kmeans"),
            "cluster_report_dbscan": Method(
                "dbscan", eps=self.eps, min_samples=self.min_samples
            ),
            "cluster_report_kmeans_fixed": Method("kmeans", self.k),
            "cluster_report_mixture": Method("gmm", self.k),
        }
