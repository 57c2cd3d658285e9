import numpy as np

from meterbook.llm.vector_search import nearest_vectors, scaled_vectors


def test_results_equal_brute_force_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(8)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(draw.normal(size=(300, 8)) * draw.uniform(0.1, 3, (300, 1)))]
    rows += [(300 + k, rows[7][1]) for k in range(40)]  # one crowded place
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = scaled_vectors(table)
    whole = {k: np.floor(1024 * np.array(v, np.float32).astype(np.float64)).astype(np.int64) for k, v in rows}
    got = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0").union(vectors.where("vec_id = 20")), k=5, pivots=6, rings=8, block=16).collect()
    want = []
    for query in range(0, 340, 20):
        best = sorted((-int(v @ whole[query]), k) for k, v in whole.items() if k != query)[:5]
        want += [(query, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    two = scaled_vectors(spark.createDataFrame([(0, [1.0]), (1, [2.0, 1.0])], schema))
    assert [tuple(r) for r in nearest_vectors(two, two.where("vec_id = 0")).collect()] == [(0, 1, 1, 1024 * 2048)]
    none = scaled_vectors(spark.createDataFrame([], schema))
    assert nearest_vectors(none, none).count() == 0
