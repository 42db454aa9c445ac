"""Customer groups against union-find, and sanction matches against all-pairs distances, on rows made up for the tests."""

import random

from ledgerlake.operators.components import connected
from ledgerlake.operators.similar import similar_texts
from ledgerlake.plans.screening import customer_groups, sanction_matches


def _roots(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def _partition(roots):
    groups = {}
    for node, root in roots:
        groups.setdefault(root, set()).add(node)
    return {frozenset(g) for g in groups.values()}


def test_connected_equals_union_find(spark):
    draw = random.Random(1)
    chain = [(i, i + 1) for i in range(1000)]
    star = [(5000, 5001 + i) for i in range(500)]
    loose = [(draw.randrange(6000, 6400), draw.randrange(6000, 6400)) for _ in range(260)]
    links = chain + star + loose + [(9000, 9000)]
    draw.shuffle(links)
    found = connected(spark.createDataFrame(links, "a long, b long"))
    want = {group for group in _partition(_roots(links).items()) if len(group) > 1}
    assert _partition((r.node, r.root) for r in found.collect()) == want
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_customer_groups_equal_union_find(spark):
    draw = random.Random(2)
    rows = []
    for i in range(900):
        phone = "+15550000000" if i % 3 == 0 else draw.choice([None, f"+1555{draw.randrange(400):07d}"])  # a third shares one phone
        rows.append((f"CUS-{draw.random():.9f}", draw.choice(["Ann Lee", "Bo Ek", None]), phone, draw.choice([None, f"m{draw.randrange(900)}@example.com"]),
                     draw.choice([None, f"19{draw.randrange(50, 99)}-0{draw.randrange(1, 9)}-01"])))
    rows += [(f"Z{i:04d}", None, f"+1777{i // 2:07d}", f"z{(i + 1) // 2}@example.com", None) for i in range(1000)]  # a chain
    customers = spark.createDataFrame(rows, "customer_id string, name string, phone string, email string, dob string")
    first, links = {}, []
    for key, name, phone, email, dob in rows:
        links.append((key, key))
        for value in (("p", phone), ("e", email), ("n", name, dob)):
            if None not in value:
                links.append((first.setdefault(value, key), key))
    roots = _roots(links)
    size = {g: sum(r == g for r in roots.values()) for g in set(roots.values())}
    found = {r.customer_id: (r.group_id, r.group_size) for r in customer_groups(customers.repartition(5)).collect()}
    assert found == {k: (r, size[r]) for k, r in roots.items()}
    assert found["Z0999"] == ("Z0000", 1000)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_equal_all_pairs(spark):
    draw = random.Random(4)
    text = lambda: "".join(draw.choices("abé😀 ", k=draw.randrange(0, 8)))
    left, right = ([text() for _ in range(150)] + [None, "", "a long name of many letters"] for _ in range(2))
    pairs = similar_texts(*(spark.createDataFrame([(t,) for t in side], "name string") for side in (left, right)))
    want = {(a, b, d) for a in left for b in right if a is not None and b is not None and (d := _distance(a, b)) <= 2}
    found = [tuple(r) for r in pairs.collect()]
    assert set(found) == want and len(found) == len(want)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_shortened_forms_are_never_broadcast(spark, tmp_path):
    names = [(f"Name {i}",) for i in range(40)]
    spark.createDataFrame(names, "name string").write.parquet(f"{tmp_path}/names")  # files so small that Spark would broadcast them
    side = spark.read.parquet(f"{tmp_path}/names")
    pairs = similar_texts(side, side)
    assert pairs.where("distance = 0").count() == 40
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_each_customer_and_entry_of_a_name_gives_a_row(spark):
    customers = spark.createDataFrame([("C1", "Jon Smith"), ("C2", "Jon Smith"), ("C3", "John Smyth"), ("C4", None), ("C5", "Jane Doe")], "customer_id string, name string")
    sanctions = spark.createDataFrame([("S1", "A", "John Smith", "HIGH"), ("S2", "B", "John Smith", "low"), ("S3", "A", "Someone Else", "HIGH")],
                                      "sanction_id string, list_name string, entity_name string, risk_level string")
    found = sorted((r.customer_id, r.sanction_id, r.distance, r.list_name) for r in sanction_matches(customers, sanctions).collect())
    assert found == [(c, s, 1, x) for c in ("C1", "C2", "C3") for s, x in (("S1", "A"), ("S2", "B"))]
