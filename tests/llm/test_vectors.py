"""Links and neighbours of vectors against comparisons of all pairs."""

import numpy as np
import pytest

from kicksnap.llm import lattice_links, nearest, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, vector string"


def made_up_vectors(groups=30, length=64):
    """Invented vectors: near copies around the wanted cosine, exact copies, scaled copies, odd rows."""
    rng = np.random.default_rng(4)
    rows = []
    for g in range(groups):
        centre = rng.normal(size=length)
        for _ in range(rng.integers(1, 25)):
            rows.append((centre + rng.normal(size=length) * rng.choice([0.05, 0.15, 0.22]), g % 3))
    rows += [(rows[0][0], 0)] * 40 + [(rows[5][0] * 7, rows[5][1]), (rows[9][0], 2), (-rows[3][0], 0)]
    data = [(i * 3, [float(v) for v in np.float32(x)], label, "x", "y") for i, (x, label) in enumerate(rows)]
    odd = [None, [], [0.0] * length, [float("nan")] + [1.0] * (length - 1), [float("inf")] * length, [None] + [1.0] * (length - 1), [1.0, 2.0]]
    data += [(5000 + 20 * i, x, 0, None, None) for i, x in enumerate(odd)] + [(6000, data[0][1], None, None, None)]
    return data


def usable(rows):
    return [r for r in rows if r[1] and len(r[1]) == 64 and all(v is not None and np.isfinite(v) for v in r[1]) and any(r[1])]


@pytest.mark.parametrize("most", [7, 1024])
def test_links_equal_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(vectors, "BLOCK", most)
    data = made_up_vectors()
    good = [r for r in usable(data) if r[2] is not None]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    near = (x @ x.T >= 0.93) & (label[:, None] == label[None, :])
    ids = np.array([r[0] for r in good])
    root = ids.copy()
    for _ in range(len(ids)):
        root = np.minimum(root, np.where(near, root[None, :], 1 << 40).min(axis=1))
    want = {r[0]: (0, r[0], True) for r in data} | {int(i): (int(n) - 1, int(r), bool(i == r)) for i, n, r in zip(ids, near.sum(axis=1), root)}
    got = lattice_links.link_vectors(spark.createDataFrame(data, SCHEMA))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == want


def test_lattice_points_are_nearest():
    x = np.random.default_rng(2).normal(size=(500, 8)) * 2
    own = lattice_links.nearest_lattice_points(x)
    off = ((x - own) ** 2).sum(axis=1)
    assert len(lattice_links.STEPS) == 240 and (off <= 1 + 1e-9).all()
    for step in lattice_links.STEPS:
        assert (((x - own - step) ** 2).sum(axis=1) >= off - 1e-9).all()


@pytest.mark.parametrize("most", [50, 4096])
def test_neighbours(spark, monkeypatch, most):
    monkeypatch.setattr(nearest, "BLOCK", most)
    data = made_up_vectors()
    good = usable(data)
    got = nearest.nearest(spark.createDataFrame(data, SCHEMA), "vec_id % 20 = 0").collect()
    hits, all_ = 0, 0
    for q in (r for r in good if r[0] % 20 == 0):
        others = [(-float((np.array(q[1]) * np.array(r[1])).sum()), r[0]) for r in good if r[0] != q[0]]
        want = sorted(others)[:20]
        mine = sorted((r.rank, -r.score, r.vec_id) for r in got if r.query_id == q[0])
        assert [m[0] for m in mine] == list(range(1, 21)) and [m[1:] for m in mine] == sorted(m[1:] for m in mine)
        assert all((s, i) in others for _, s, i in mine)
        hits, all_ = hits + len({i for _, i in want} & {m[2] for m in mine}), all_ + 20
    assert {r.query_id for r in got} == {r[0] for r in good if r[0] % 20 == 0}
    assert hits / all_ > 0.9


def test_few_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0], 1) for i in (0, 0, 1, 2)], "vec_id long, embedding array<double>, label int")
    got = nearest.nearest(rows, "vec_id = 0").orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 1, 1.0), (2, 2, 1.0)]
    assert nearest.nearest(rows.limit(0), "vec_id = 0").count() == 0 == lattice_links.link_vectors(rows.limit(0)).count()
    assert sorted((r.vec_id, r.n_links) for r in lattice_links.link_vectors(rows).collect()) == [(0, 1), (0, 1), (1, 1), (2, 1)]


def test_repeated_rows_take_one_place(spark):
    x = np.random.default_rng(6).normal(size=(60, 8))
    want = [int(i) for i in np.argsort(-(x @ x[0])) if i][:20]
    ids = np.concatenate([np.arange(60), np.arange(60), np.full(30, want[0])])
    made = x[ids] * np.append(np.ones(120), 1 - np.arange(30) / 1000)[:, None]
    _, row, _ = nearest.best_pairs(x[:1], np.array([0]), made, ids, 20)
    assert ids[row].tolist() == want
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, made)], "vec_id long, embedding array<double>")
    got = nearest.nearest(rows, "vec_id = 0").orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 21)) and len({r.vec_id for r in got}) == 20
