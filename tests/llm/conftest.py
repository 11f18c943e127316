import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Use multiple shuffle partitions, but keep the count low because each Python task has a fixed overhead."""
    settings("spark.sql.shuffle.partitions", 3)
