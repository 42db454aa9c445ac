"""Joins of rows to groups of very different sizes, and components of graphs with a hub."""

from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.groups import join_groups


def test_every_row_gets_its_group_whatever_its_size(spark):
    rows = spark.createDataFrame([(i, None if i % 50 == 0 else i % 7 if i < 100 else 99) for i in range(300)], "id long, k long")
    groups = rows.where("k is not null and k != 3").groupBy(F.col("k").alias("of")).agg(F.count("*").alias("n"))
    sizes = {r["of"]: r["n"] for r in groups.collect()}
    want = sorted((r.id, r.k, sizes[r.k]) for r in rows.collect() if r.k in sizes)
    for largest in (1, 3, 100):
        found = join_groups(rows, groups, "k", "of", "n", largest)
        assert sorted((r.id, r.k, r.n) for r in found.collect()) == want


def test_components_of_a_hub_a_chain_and_a_ring(spark):
    links = [(500, i) for i in range(501, 600)] + [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30), (40, 40)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 500 for i in range(501, 600)} | {i: 0 for i in range(1, 21)} | {31: 30, 32: 30}
