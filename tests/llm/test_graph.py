"""Connected components of links between ids of any size."""

from __future__ import annotations

from revlens.llm.graph import components


def test_ids_near_the_ends_of_their_range(spark):
    top, low = 2**63 - 1, -(2**63)
    links = [(top, top - 1), (top - 1, top - 2), (low, low + 5), (7, 7), *((top - 2, top - k) for k in range(10, 300))]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    least = top - 299
    assert got == {i: least for link in links if link[0] > 7 for i in link if i != least} | {low + 5: low}
