import zlib

import numpy as np
import pyarrow as pa

from skyledger.llm import quality
from skyledger.llm.texts import text_blocks


def gaussian_log_density(x, mean, spread):
    gap = x - mean
    return -0.5 * (gap @ np.linalg.inv(spread) @ gap + np.log(np.linalg.det(spread)))


def test_scores_are_density_differences():
    random = np.random.default_rng(0)
    rows = [random.normal(size=(50, 3)), random.normal(1, 2, size=(80, 3))]
    counts = np.array([50.0, 80.0])
    model = quality.QualityModel.fit(
        counts, np.array([r.sum(0) for r in rows]), np.array([r.T @ r for r in rows]), shrinkage=0.1
    )
    every = np.concatenate(rows)
    target, densities = np.diag(every.var(axis=0)), []
    for r in rows:
        weight = 0.1 + 0.9 * 3 / (3 + len(r))
        spread = (1 - weight) * np.cov(r.T, bias=True) + weight * target
        densities.append(gaussian_log_density(every[7], r.mean(0), spread) + np.log(len(r)))
    assert np.isclose(model.scores(every[7:8])[0], 1 / (1 + np.exp(densities[0] - densities[1])))


def test_blocks_do_not_change_features():
    texts = ["A word word,  two\n| x#", "", None, "é É 12", " ", "end"]
    together = quality.text_features(next(text_blocks(pa.array(texts))))
    alone = [quality.text_features(next(text_blocks(pa.array([t], pa.string()))))[0] for t in texts]
    assert np.allclose(together, alone)
    assert not together[1].any()


def test_held_out_accuracy(spark, sf001):
    from skyledger.sources.tables import read_table

    scores = quality.quality_scores(spark, sf001)
    rows = scores.join(read_table(spark, sf001, "labels"), "doc_id").filter("held_out").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    for row in scores.limit(50).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_odd_and_missing_labels(spark):
    docs = spark.createDataFrame(
        [(i, t) for i, t in enumerate([None, "", "a b", "a b", "x" * 10**6])], "doc_id bigint, text string"
    ).selectExpr("*", "1 AS score", "2 AS label")
    for labels in ([], [(1, None), (2, 7)], [(i, 1) for i in range(5)]):
        marked = spark.createDataFrame(labels, "doc_id bigint, quality int")
        rows = quality.score_quality(docs, quality.fit_quality(docs, marked)).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
        assert rows[0].score == rows[1].score
    empty = docs.limit(0)
    assert quality.score_quality(empty, quality.fit_quality(empty, marked)).count() == 0
