"""Connected components of made-up graphs."""

from beatline.llm import components


def test_stars_need_no_round(spark, monkeypatch):
    written, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or stored(df, name))
    stars = spark.createDataFrame([(1, 4), (7, 1), (2, 3), (3, 2), (9, 9)], "a long, b long")
    assert set(map(tuple, components.connected_components(stars).collect())) == {(1, 1), (4, 1), (7, 1), (2, 2), (3, 2)}
    assert len(written) == 1


def test_chains_and_rings_end_at_their_smallest_node(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, 52), (51, 52), (50, 51), (60, 62), (61, 62), (61, 63)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 50 for i in range(50, 53)}, **{i: 60 for i in range(60, 64)}}
