"""Line labels and document quality: probabilities by enumeration, held-out labels and odd rows."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from paylake.llm.jobs import quality_scores
from paylake.llm.line_quality import BINS, MEASURES, line_features, marginals, score_quality, train


def test_marginals_equal_an_enumeration_of_all_labels():
    rng = np.random.default_rng(3)
    rows = np.array([0, 4, 5, 11])
    scores, steps = rng.normal(size=(11, 2)), rng.normal(size=(2, 2))
    good, moved = marginals(scores, steps, rows)
    want, pairs = np.zeros(11), np.zeros((2, 2))
    for a, b in zip(rows, rows[1:]):
        paths = list(itertools.product((0, 1), repeat=b - a))
        weights = np.exp([sum(scores[a + i, x] for i, x in enumerate(p)) + sum(steps[x, y] for x, y in zip(p, p[1:])) for p in paths])
        for p, w in zip(paths, weights / weights.sum()):
            want[a:b] += w * np.array(p)
            for x, y in zip(p, p[1:]):
                pairs[x, y] += w
    assert np.allclose(good, want) and np.allclose(moved, pairs)


def test_lines_see_their_neighbours_but_not_those_of_other_texts():
    columns, points, rows = line_features(pa.array(["Ab ab\n\nab", None, "x"]))
    assert (points.tolist(), rows.tolist()) == ([5, 0, 2, 0, 1], [0, 3, 4, 5])
    none, step = 3 * MEASURES * BINS, MEASURES * BINS
    before, after = columns[:, MEASURES : 2 * MEASURES], columns[:, 2 * MEASURES :]
    assert (before[1] == columns[0, :MEASURES] + step).all() and (after[0] == columns[1, :MEASURES] + 2 * step).all()
    assert (before[[0, 3, 4]] == none).all() and (after[[2, 3, 4]] == none).all()


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.97


def test_odd_rows(spark):
    # Made-up texts: plain sentences are good, shouted ones bad.
    good, bad = "the weather was nice and we went for a walk", "BUY NOW!!! BUY NOW!!! BUY NOW!!!"
    rows = [(i, f"{good} {i}", 1) for i in range(30)] + [(100 + i, f"{bad} {i}", 0) for i in range(30)]
    labelled = spark.createDataFrame([*rows, (200, None, 1), (201, good, None), (202, good, 7)], "doc_id long, text string, quality int")
    docs = spark.createDataFrame([(1, good), (2, bad), (3, None), (4, ""), (5, "\n" * 40_000), (None, bad * 50_000), (1, good)], "score long, text string")
    found = score_quality(docs, train(labelled), carry=("score",)).toDF("quality", "lines", "id").collect()
    scores = {r["id"]: r["quality"] for r in found}
    assert len(found) == 7 and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] > 0.7 > scores[2] and scores[3] == scores[4] and scores[None] < 0.7
    assert {r["id"]: len(r["lines"]) for r in found}[5] == 40_001
    assert score_quality(docs.limit(0), train(labelled)).collect() == []
    untrained = train(labelled.withColumn("quality", F.lit(None).cast("int")))
    assert all(abs(r["score"] - 0.5) < 1e-9 for r in score_quality(docs, untrained).collect())
