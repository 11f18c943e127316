import numpy as np
import pytest
from placewise.operators import components
from placewise.plans.arrays import create_small_dataframe
from placewise.sources.outputs import load
from tests.building import place_name
from tests.comparing import assert_same_rows

_rng = np.random.default_rng(3)
# Covers unrounded values, a heavily duplicated value, differences on a rounding boundary, and extreme values.
_EDGE_CASE_HDI = [-0.01, 0.0, -0.0, 71.2, 1e300, 1e300]
HDI = np.concatenate(
    [
        _rng.uniform(0.4, 0.7, 150),
        [0.805] * 100,
        np.arange(750, 870, 5) / 1000,
        _EDGE_CASE_HDI,
    ]
)
NAMES = [place_name(i) for i in range(len(HDI))]
CLUSTERS = _rng.integers(-1, 3, len(HDI))
RATES = _rng.uniform(0, 1e5, len(HDI))
SIMILARITY_SCORES = np.maximum(0, 5 - np.rint(np.abs(HDI[:, None] - HDI) * 100)).astype(
    int
)
EDGE_WEIGHTS = SIMILARITY_SCORES - 5 * np.eye(len(HDI), dtype=int)
NODE_SCHEMA = "location string, hdi double, cluster int, own_rate double"


@pytest.mark.parametrize("edges_per_task", [100_000, 150])
def test_connected_components_of_chain_star_and_pair(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", edges_per_task)
    chain = np.random.default_rng(0).permutation(400).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1199, leaf) for leaf in range(1000, 1200)),
        (2001, 2000),
        (3000, 3000),
    ]
    result = components.connected_components(
        create_small_dataframe(spark, edges * 2, "src bigint, dst bigint")
    )
    assert_same_rows(
        result.frame,
        [
            (node, node // 1000 * 1000)
            for node in (*chain, *range(1000, 1200), 2000, 2001)
        ],
    )
