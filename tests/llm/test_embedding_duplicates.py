"""Vector links against a brute-force comparison in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from lakeport.llm import embedding_duplicates as E

SCHEMA = "id long, v array<float>, Node string, cell int"


def brute(rows, least=0.95):
    """Links and component of each row, by comparing every two rows."""
    good = {i: np.array(v, float) for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    links, comp = [0] * len(rows), list(range(len(rows)))

    def find(x):
        while comp[x] != x:
            x = comp[x]
        return x

    for i in good:
        for j in good:
            if i < j and len(good[i]) == len(good[j]) and good[i] @ good[j] >= least * np.sqrt(good[i] @ good[i]) * np.sqrt(good[j] @ good[j]):
                links[i] += 1
                links[j] += 1
                comp[find(i)] = find(j)
    least_id = {}
    for i, (key, _) in enumerate(rows):
        least_id[find(i)] = min(key, least_id.get(find(i), key))
    return sorted((key, links[i], least_id[find(i)]) for i, (key, _) in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vectors = [*rng.normal(size=(60, 16))]
    # Neighbours at many distances, many of them close to the threshold.
    vectors += [v + rng.normal(size=16) * s for v in vectors[:30] for s in (0.02, 0.3, 0.31, 0.33, 0.35)]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900 + i, rows[3][1]) for i in range(20)] + [(3, rows[3][1]), (950, [2 * x for x in rows[3][1]])]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 16, [None] * 16, [inf] + [1.0] * 15, [nan] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [1e-38] * 16, [3e38] * 16, [-0.0] * 15 + [1.0], [0.0] * 15 + [1.0]]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("cell_rows", [8192, 60])
def test_links_are_those_of_brute_force(spark, rows, monkeypatch, cell_rows):
    # With small cells they are cut into tiles; one cell for all keeps the search exact.
    monkeypatch.setattr(E, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(E, "coordinates_for", lambda n, dims: 0)
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in E.similar_vectors(df, "id", "v").collect()) == brute(rows)


def test_many_cells_find_nearly_all_links(spark, rows, monkeypatch):
    want = brute(rows)
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    for m in (1, 2):
        monkeypatch.setattr(E, "coordinates_for", lambda n, dims, m=m: m)
        got = sorted(tuple(r) for r in E.similar_vectors(df, "id", "v").collect())
        assert all(g[1] <= w[1] for g, w in zip(got, want, strict=True))  # no link is made up or counted twice
        assert sum(g[1] for g in got) >= 0.95 * sum(w[1] for w in want)


def test_other_rows_do_not_decide_which_vectors_meet(spark, monkeypatch):
    rng = np.random.default_rng(8)
    one = rng.normal(size=(300, 64))
    aside = rng.normal(size=(300, 64))
    aside -= (aside * one).sum(1, keepdims=True) / (one**2).sum(1, keepdims=True) * one
    two = one + aside * 0.32 * np.linalg.norm(one, axis=1, keepdims=True) / np.linalg.norm(aside, axis=1, keepdims=True)  # cosine 0.952
    pairs = [(i, v.tolist(), "x", 1) for i, v in enumerate([*one, *two])]
    more = [(1000 + i, v.tolist(), "x", 1) for i, v in enumerate(rng.normal(size=(1500, 64)))]
    monkeypatch.setattr(E, "CELL_ROWS", 700)
    few, many = ({r.id: r.n_links for r in E.similar_vectors(spark.createDataFrame(rows, SCHEMA), "id", "v").collect()} for rows in (pairs, pairs + more))
    assert few == {i: many[i] for i in few}
    assert len({E.coordinates_for(n, 64) for n in (1, 10**4, 10**6, 10**9)}) == 1
    assert sum(few.values()) >= 0.99 * 600


def test_empty_table(spark):
    assert E.similar_vectors(spark.createDataFrame([], SCHEMA), "id", "v").count() == 0


def test_rounding_errors_are_bounded():
    vectors = np.random.default_rng(1).normal(size=(200, 64))
    code, scale, error = E.quantise(vectors)
    unit = E.unit_vectors(vectors)
    coded = code * scale[:, None].astype(float)
    bound = error[:, None] + error + error[:, None].astype(float) * error
    assert (np.abs(unit @ unit.T - coded @ coded.T) <= bound).all()
    assert bound.max() < 0.02
