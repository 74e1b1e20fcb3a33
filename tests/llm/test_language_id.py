"""Language labels on held-out texts, mixed texts and odd rows."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from paylake.llm.jobs import language_id
from paylake.llm.language_id import Model, identify_languages, train, viterbi

#: Made-up training texts of one sentence each.
TEXTS = {
    "en": "the weather was nice and we walked along the river with our friends this evening",
    "de": "das wetter war schön und wir gingen heute abend mit unseren freunden den fluss entlang",
    "ru": "погода была хорошая и мы гуляли вдоль реки с нашими друзьями этим вечером",
    "ja": "今日は天気がよかったので友達と川に沿って歩きました",
}


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    sizes = [4, 0, 6, 1]
    rows = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(size=(rows[-1], 3))
    got = viterbi(scores, rows, 0.7)
    value = lambda path, s: sum(s[i, k] for i, k in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
    for a, b in zip(rows, rows[1:]):
        best = max((value(p, scores[a:b]) for p in itertools.product(range(3), repeat=b - a)), default=0)
        assert abs(value(got[a:b], scores[a:b]) - best) < 1e-9


def test_mixed_and_odd_texts(spark):
    model = Model.fit(list(TEXTS.values()), list(TEXTS))
    mixed = TEXTS["en"] + ". " + TEXTS["ru"] + " " + TEXTS["ru"]
    rows = [(1, mixed), (2, None), (3, ""), (4, "12 !? \n"), (5, TEXTS["ja"]), (6, "İx " + TEXTS["de"] * 2000), (7, "ελλάδα")]
    df = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in identify_languages(df, model).collect()}
    assert [s["lang"] for s in found[1]["spans"]] == ["en", "ru"]
    assert mixed[found[1]["spans"][1]["start"] :].startswith("погода")
    assert {i: r["lang_pred"] for i, r in found.items() if i != 7} == {1: "ru", 2: "und", 3: "und", 4: "und", 5: "ja", 6: "de"}
    assert found[7]["lang_pred"] in TEXTS
    assert identify_languages(df.limit(0), model).collect() == []
    nothing = train(df.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r["lang_pred"] for r in identify_languages(df, nothing).collect()} == {"und"}


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_id(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97
