"""Whitened embeddings against a full eigendecomposition in numpy."""

import numpy as np

from reconcile.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_components_equal_a_full_eigendecomposition(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((400, 40)) * np.linspace(3, 0.5, 40) @ np.linalg.qr(random.standard_normal((40, 40)))[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors.astype(np.float32))]
    rows += [(1000 + i, rows[7][1], 0) for i in range(300)]  # copies of one vector count once
    odd = [None, [], [1.0], [None, *rows[0][1][1:]], [float("nan"), *rows[0][1][1:]], [float("inf"), *rows[0][1][1:]]]
    table = spark.createDataFrame(rows + [(5000 + i, v, None) for i, v in enumerate(odd)], SCHEMA)
    found = whitened_components(table, 5).toPandas()
    assert len(found) == 5 * len(rows) and set(found["component"]) == {1, 2, 3, 4, 5}

    whole = {i: np.floor(64 * np.array(v)).astype(np.int64) + 1_000_000 for i, v, _ in rows}
    fit = np.unique(list(whole.values()), axis=0)
    n, sums = len(fit), fit.sum(0)
    covariance = ((n * fit - sums) / n).T @ ((n * fit - sums) / n) / n
    values, directions = (x[..., ::-1][..., :5] for x in np.linalg.eigh(covariance))
    apart = n * np.array(list(whole.values())) - sums
    wanted = apart / n @ directions / np.sqrt(values)
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[list(whole)].to_numpy()
    assert np.abs(got * np.sign((got * wanted).sum(0)) - wanted).max() < 1e-9
    firsts = found.groupby("vec_id").first().loc[list(whole)]
    assert (firsts["deviation"].to_numpy() == (apart**2).sum(1)).all() and set(found["n"]) == {n}
    assert np.allclose(found.groupby("component")["explained"].first(), values / np.trace(covariance), rtol=1e-12)
    assert found["identity_error"].max() < 1e-10


def test_few_or_equal_vectors_have_no_directions(spark):
    assert whitened_components(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whitened_components(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)).collect() == []
    two = whitened_components(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 3.0], 0)], SCHEMA)).collect()
    assert sorted(abs(row["whitened"]) for row in two) == [1.0, 1.0]
