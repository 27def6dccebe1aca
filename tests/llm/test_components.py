from spendcast.llm.components import connected_components


def test_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(7, 20), (5, 5), (None, 3), (3, 2), (2, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(20, 60)]} | {2: 2, 3: 2}
    assert found == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
