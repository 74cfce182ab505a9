"""Vector search and hard negatives against scoring every row."""

import numpy as np
import pytest

from connlens.llm import near_vectors
from connlens.llm.hard_negatives import Block, hard_negatives, integer_vectors
from connlens.llm.near_vectors import build_index, embedding_neighbours, nearest_vectors, scan_block, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key string, vector string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def table():
    """Vectors around a few centres, many equal ones and some that take no part."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + draw.normal(size=24) * 0.6).astype(np.float32).tolist(), i % 4) for i in range(900)]
    rows += [(900 + i, rows[17][1], i % 2) for i in range(300)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [NAN] + [1.0] * 23, [INF] * 24, [1.0, 2.0]]
    return rows, [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 1)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "k", "v") for i, v, label in rows], SCHEMA)


def test_neighbours_found(spark, table):
    rows, odd = table
    usable = usable_vectors(frame(spark, rows + odd))
    assert usable.count() == len(rows)
    found = nearest_vectors(usable.where("vec_id % 20 = 0"), build_index(usable), 10).collect()
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    hits = 0
    for q in ids[ids % 20 == 0]:
        away = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        near = [i for i in np.lexsort((ids, away)) if i != q][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert mine == sorted(mine, key=lambda r: (r[2], r[1]))
        assert all(abs(away[v] - s) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(near))
    assert hits >= 0.95 * len(found)


def test_few_vectors(spark, table):
    rows, odd = table
    three = usable_vectors(frame(spark, rows[:3] + odd))
    assert {(r.query_id, r.rank) for r in nearest_vectors(three, build_index(three)).collect()} == {(q, k) for q in range(3) for k in (1, 2)}
    one = usable_vectors(frame(spark, rows[:1]))
    assert nearest_vectors(one, build_index(one)).count() == 0
    assert build_index(usable_vectors(frame(spark, odd[:-1]).limit(0))) is None


def test_job_reads_its_table(spark, table, tmp_path):
    frame(spark, table[0][:50]).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert [r.query_id for r in embedding_neighbours(spark, str(tmp_path)).collect()] == [0] * 10


def test_scan_gives_up_far_candidates(table):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 128)) * np.linspace(0.5, 3, 3000)[:, None]
    rotation, _ = np.linalg.qr(draw.normal(size=(128, 128)))
    turned = vectors @ rotation
    columns = [turned[:, a : a + near_vectors.COLUMNS].T for a in range(0, 128, near_vectors.COLUMNS)]
    rows, away = scan_block(vectors[0], turned[0], vectors, columns, 10)
    exact = np.sqrt(((vectors - vectors[0]) ** 2).sum(axis=1))
    assert set(np.argsort(exact)[:10]) <= set(rows) and len(rows) < 200
    assert np.allclose(away, exact[rows])


def expected_negatives(rows, every):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    matrix = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    for a in np.flatnonzero(ids % every == 0):
        scores = matrix @ matrix[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            yield from ((ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(near[:3], 1))


def test_hard_negatives_are_exact(spark, table):
    rows, odd = table
    rows = [*rows, (5000, [-x for x in rows[40][1]], 77), (5001, rows[40][1], 77)]
    vectors = integer_vectors(frame(spark, [*rows, *[r for r in odd if r[1] != [0.0] * 24], (6000, rows[0][1], None), (6001, [1e30] * 24, 1)]))
    assert vectors.count() == len(rows)
    found = hard_negatives(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert sorted(map(tuple, found)) == sorted(expected_negatives(rows, 20))
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_bounds_shrink_the_candidates():
    draw = np.random.default_rng(3)
    columns = draw.integers(-200, 200, size=(64, 2000)).astype(float)
    block, anchor, left = Block(np.arange(2000), np.zeros(2000), columns), np.round(400 * 0.8 ** np.arange(64)), []

    def ruled_out(least, most):
        left.append(len(least))
        return most < np.partition(least, -5)[-5]

    rows, scores = block.scores(anchor, np.arange(2000), ruled_out)
    exact = anchor @ columns
    assert set(np.argsort(-exact)[:5]) <= set(rows) and np.array_equal(scores, exact[rows])
    assert left[2] < 200
