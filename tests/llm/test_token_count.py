"""Token counts against the tokenizer run on whole texts."""

import os
import random

import pytest
import sentencepiece

from paylake.llm.token_count import Counter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [
    "", " ", "   ", "a", " a", "a ", "a  b", "  a   b  ", "\u2581", "x\u2581y", "\u2581 \u2581a", "<s>a</s> <unk>", "a\tb\n\nc", "\x00",
    "é e\u0301 \ufb01 \u3000x \xa0 y", "漢字かな交じり文 한국어", "🙂🙂 \U0001f469\u200d\U0001f52c", "don't 12,345.67", "a" * 3000, " " * 100 + "b",
]


def test_counts_match_the_tokenizer():
    model, count = sentencepiece.SentencePieceProcessor(model_file=PATH), Counter(PATH)
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("ab \u2581é\n.1", k=rng.randint(1, 40))) for _ in range(3000)]
    assert [count(t) for t in texts] == [len(model.encode(t)) for t in texts]


def test_a_table(spark, small):
    model = sentencepiece.SentencePieceProcessor(model_file=PATH)
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()] + [(-1, None), (-2, "")]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), PATH, limit=500).collect()
    want = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows}
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == want
    assert all(r["over_limit"] == (r["n_tokens"] > 500) for r in found)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []


def test_a_model_file_must_exist():
    with pytest.raises(RuntimeError, match="No such file"):
        Counter("/no/such.model")
