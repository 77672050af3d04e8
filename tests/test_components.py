import random

from wakeline.operators.components import connected_components


def components(spark, links):
    rows = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_in_random_order_is_one_component(spark):
    nodes = list(range(1000))
    random.Random(1).shuffle(nodes)
    got = components(spark, list(zip(nodes, nodes[1:])))
    assert got == {n: 0 for n in range(1000)}


def test_stars_cycles_loops_nulls_and_repeats(spark):
    links = [(9, 5), (5, 9), (5, 7), (20, 21), (21, 22), (22, 20), (3, 3), (None, 4), (4, None)]
    assert components(spark, links) == {5: 5, 7: 5, 9: 5, 20: 20, 21: 20, 22: 20}


def test_no_links(spark):
    assert components(spark, []) == {}
