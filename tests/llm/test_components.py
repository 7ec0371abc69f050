import random

import pytest

from tests.llm import brute_force
from tests.llm.tables import assert_rows
from tickframe.llm import components
from tickframe.llm.joins import BROADCAST_BYTES_SETTING, prefilter_by_keys


def test_long_paths_and_star_graphs_converge_in_few_passes(spark, monkeypatch):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1500), 500)
    edges = [
        *zip(range(499), range(1, 500)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((9999, leaf) for leaf in range(2000, 2300)),
    ]
    edges += [(5000, 5000), (5001, 5002), (5002, 5001)]
    passes = []
    original_moved_edges = components._moved_edges
    monkeypatch.setattr(
        components,
        "_moved_edges",
        lambda *args, **kwargs: passes.append(1)
        or original_moved_edges(*args, **kwargs),
    )
    components_df = components.connected_components(
        spark.createDataFrame([*edges, (None, 7)], "a BIGINT, b BIGINT")
    )
    assert_rows(
        components_df,
        (
            (node, root)
            for node, root in brute_force.components(edges).items()
            if node != root
        ),
    )
    assert len(passes) < 20


@pytest.mark.parametrize(("bound", "rows"), [(10_000, 3), (100, 10)])
def test_keys_are_broadcast_only_within_size_limit(spark, settings, bound, rows):
    with settings({BROADCAST_BYTES_SETTING: bound}):
        assert prefilter_by_keys(spark.range(10), spark.range(3)).count() == rows
