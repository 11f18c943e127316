"""Column names and roles for the panel schema.

Each panel row is one report for one place and date. `iso_code` is the key for time series and maps, and `location`
is the key for clustering and the graph. A null `continent` marks a roll-up row, which aggregates a whole region.
Use `sources.roles.Roles` to map a table with different column names to this schema.
"""

ID_COLUMNS = ("iso_code", "continent", "location")

# Epidemic measures reported by each place.
MEASURE_COLUMNS = (
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "reproduction_rate",
    "icu_patients",
    "hosp_patients",
    "total_tests",
    "new_tests",
    "positive_rate",
    "tests_per_case",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "new_vaccinations",
    "vaccinations_per_hundred",
)

# Measures that are already ratios, so histograms and bands leave them unscaled.
RATE_COLUMNS = ("reproduction_rate", "positive_rate", "tests_per_case")

# Default clustering features.
FEATURE_COLUMNS = (
    "total_cases_per_million",
    "total_deaths_per_million",
    "gdp_per_capita",
    "human_development_index",
    "aged_65_older",
    "population_density",
)

# All features referenced by the cluster label rules.
LABEL_FEATURE_COLUMNS = (
    *FEATURE_COLUMNS,
    "people_fully_vaccinated_per_hundred",
    "new_cases_per_million",
    "new_deaths_per_million",
)

NUMERIC_COLUMNS = ("population", *MEASURE_COLUMNS, *LABEL_FEATURE_COLUMNS)
PANEL_COLUMNS = (*ID_COLUMNS, "date", *NUMERIC_COLUMNS)

# Cluster id for noise points and for places with no cluster assignment.
UNASSIGNED_CLUSTER = -1

# Partition column for tables that are queried by date. Holds the first day of the row's month.
MONTH_COLUMN = "report_month"

# Partition column for tables that track previously seen ids. Holds the range that the row's id falls in.
ID_RANGE_COLUMN = "id_range"
