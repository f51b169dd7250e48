"""Vector search and near-duplicates against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id long, links long"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 16))
    near = base[draw.integers(0, 40, 500)] + draw.normal(size=(500, 16)) * 0.25
    near[100:140] = near[0]  # copies
    return [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(near)]


@pytest.fixture(scope="module")
def table(spark, rows):
    odd = [(906, [2.0] * 3), (907, [0.0] * 16 + [3.0]), (908, [0.0] * 16 + [1.0]), (900, None), (901, []), (902, [float("nan")] * 16), (903, [0.0] * 16), (904, [1.0] * 3), (905, [None] + [1.0] * 15), (None, rows[0][1]), rows[1]]
    return spark.createDataFrame([(*r, 0, 7, 7) for r in rows + odd], SCHEMA)


def test_top_inner_products_are_exact(table, rows):
    v = {i: np.floor(1024 * np.array(x)).astype(np.int64) for i, x in rows} | {903: np.zeros(16, np.int64)}
    want = []
    for q in (i for i in v if i % 100 == 0):
        best = sorted((-int(v[q] @ x), i) for i, x in v.items() if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    got = vectors.top_inner_products(table, F.col("vec_id") % 100 == 0, stripe_rows=60, block_queries=2)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert vectors.top_inner_products(table.where("false"), F.col("vec_id") % 100 == 0).count() == 0


def test_near_duplicates_find_the_links(table, rows):
    x = np.array([v for _, v in rows])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(table, block_rows=16).collect()}
    assert set(got) == {i for i, _ in rows} | set(range(900, 909))
    found = np.array([got[i]["n_links"] for i, _ in rows])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.9 * linked.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903, 905))
    assert {i: (got[i]["n_links"], got[i]["component_id"]) for i in (904, 906, 907, 908)} == {904: (1, 904), 906: (1, 904), 907: (1, 907), 908: (1, 907)}
    group = np.arange(len(rows))  # the least vector reachable over links
    while (least := np.where(linked, group[None, :], group[:, None]).min(axis=1)).tolist() != group.tolist():
        group = least
    found = np.array([got[i]["component_id"] for i, _ in rows])
    assert len(set(group.tolist())) < len(rows) / 2 and (found == group).mean() >= 0.9 and (found >= group).all()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())
    assert vectors.near_duplicate_vectors(table.where("false")).count() == 0
