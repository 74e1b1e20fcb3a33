"""Document quality from labels of lines.

A linear-chain conditional random field labels each line of a text good or bad. It sees how the line is
written (capitals, signs, digits, repeated words, length) and the same of the lines around it. A
document's quality is the mean probability that its lines are good, weighted by their length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.spans import MARKS, POINT, first_equal, scan, transducer
from paylake.llm.words import chunks

CAPITALS, DIGITS = bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("0"), ord("9") + 1))
SENTENCE, SIGNS = b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~"
TABLE = transducer(marks=(CAPITALS, DIGITS, SENTENCE, SIGNS))
#: Upper bounds of the bins for shares of a line, and for its length in words and its characters a word.
SHARES, LENGTHS, WIDTHS = (0, 0.01, 0.03, 0.1, 0.2, 0.4, 0.7), (0, 2, 5, 10, 25, 60, 150), (2, 3, 4.5, 6, 8, 12, 25)
BINS = len(SHARES) + 1
#: Measures of a line: shares of capitals, digits, sentence marks, other signs, words seen before in the line, words
#: seen before in the text; words; characters a word.
MEASURES = 8
#: Columns of a line's features: its own measures, those of the line before and of the line after.
FEATURES = 3 * MEASURES


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of each line (one column each), the lines' code points and each text's first line.

    A null or empty text has one empty line.
    """
    lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    rows = np.concatenate([[0], np.cumsum(pc.list_value_length(lines).to_numpy(zero_copy_only=False))]).astype(np.int64)
    found = scan(pc.list_flatten(lines), TABLE)
    words, points = np.diff(found.words), found.count(POINT) - 1
    line = np.repeat(np.arange(len(words)), words)
    text = np.repeat(np.arange(len(texts)), np.diff(rows))
    spans, own = np.arange(len(line)), np.maximum(words, 1)
    again = [np.bincount(line[first_equal(found.data, found.starts, found.ends, g) != spans], minlength=len(words)) / own for g in (line, text[line])]
    shares = [found.count(bit) / np.maximum(points, 1) for bit in MARKS[:4]]
    bins = [np.searchsorted(SHARES, s) for s in (*shares, *again)]
    bins += [np.searchsorted(LENGTHS, words), np.searchsorted(WIDTHS, points / own)]
    plain = np.stack(bins, axis=1) + np.arange(MEASURES) * BINS
    around, count = np.full((len(plain) + 2, MEASURES), -1), MEASURES * BINS
    around[1:-1] = plain
    before, after = around[:-2].copy(), around[2:].copy()
    before[rows[:-1]], after[rows[1:] - 1] = -1, -1
    columns = np.concatenate([plain, np.where(before < 0, 3 * count, before + count), np.where(after < 0, 3 * count, after + 2 * count)], axis=1)
    return columns, points, rows


def marginals(scores: np.ndarray, steps: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected steps between labels, by the forward-backward algorithm.

    ``scores`` has a column for bad and one for good; all texts move ahead together, the longest first.
    """
    sizes = np.diff(rows)
    order = np.argsort(-sizes, kind="stable")
    begins, longest = rows[:-1][order], int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(longest), side="left")
    forward, backward, moved = scores.copy(), np.zeros_like(scores), np.zeros((2, 2))
    for t in range(1, longest):
        at = begins[: active[t]] + t
        forward[at] += np.logaddexp(forward[at - 1, :1] + steps[0], forward[at - 1, 1:] + steps[1])
    for t in range(longest - 1, 0, -1):
        at = begins[: active[t]] + t
        ahead = scores[at] + backward[at]
        backward[at - 1] = np.logaddexp(steps[:, 0] + ahead[:, :1], steps[:, 1] + ahead[:, 1:])
        pairs = forward[at - 1][:, :, None] + steps + ahead[:, None, :]
        moved += np.exp(pairs - np.logaddexp.reduce(pairs, axis=(1, 2), keepdims=True)).sum(0)
    both = forward + backward
    return np.exp(both[:, 1] - np.logaddexp(both[:, 0], both[:, 1])), moved


@dataclass(frozen=True)
class LineModel:
    """Weight of each feature for a good line, against a bad one, and of each step between labels."""

    weights: np.ndarray
    steps: np.ndarray

    def scores(self, columns: np.ndarray) -> np.ndarray:
        good = self.weights[columns].sum(1) + self.weights[-1]
        return np.stack([np.zeros(len(good)), good], axis=1)

    @classmethod
    def fit(cls, columns: np.ndarray, rows: np.ndarray, labels: np.ndarray, rounds: int = 150, decay: float = 1e-3) -> "LineModel":
        """Maximum likelihood of the labels with a penalty on large weights, by Adam; a text's label holds for its lines."""
        size = 3 * MEASURES * BINS + 2
        model, texts = cls(np.zeros(size), np.zeros((2, 2))), max(1, len(labels))
        gold = np.repeat(labels, np.diff(rows)).astype(float)
        stays = np.bincount(labels.astype(int), weights=np.diff(rows) - 1, minlength=2)
        moments = [[np.zeros_like(t), np.zeros_like(t)] for t in (model.weights, model.steps)]
        for step in range(1, rounds + 1):
            good, moved = marginals(model.scores(columns), model.steps, rows)
            slope = np.bincount(columns.ravel(), weights=np.repeat(gold - good, FEATURES), minlength=size)
            slope[-1] = (gold - good).sum()
            for theta, g, m in zip((model.weights, model.steps), (slope, np.diag(stays) - moved), moments):
                g = g / texts - decay * theta
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g**2
                theta += 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
        return model

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Quality of each text, probability that each line is good, and each text's first line."""
        columns, points, rows = line_features(texts)
        good, _ = marginals(self.scores(columns), self.steps, rows)
        weight = points + 1.0
        return np.clip(np.add.reduceat(good * weight, rows[:-1]) / np.add.reduceat(weight, rows[:-1]), 0, 1), good, rows


def train(labelled: DataFrame, sample: int = 2000, longest: int = 50_000, text_col: str = "text", label_col: str = "quality") -> LineModel:
    """Model from about ``sample`` texts of up to ``longest`` characters, labelled 1 (good) or 0 (bad).

    The sample is drawn by a hash of the text, so it doesn't depend on order or partitioning; copies of a
    text with one label count once. Other labels and null texts don't count. Without any labels every score is 0.5.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & (F.length("text") <= longest)
    )
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    share = sample / max(1, known.count())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, _, rows = line_features(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array((rows * FEATURES).astype(np.int32)), pa.array(columns.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["label"], lists], names=["label", "columns"])

    drawn = known.where(draw < share).distinct().mapInArrow(features, "label int, columns array<int>").toArrow()
    drawn = drawn.sort_by([("label", "ascending")]).combine_chunks()
    sizes = pc.list_value_length(drawn["columns"]).to_numpy() // FEATURES
    columns = pc.list_flatten(drawn["columns"]).to_numpy().reshape(-1, FEATURES)
    return LineModel.fit(columns, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), drawn["label"].to_numpy())


def score_quality(docs: DataFrame, model: LineModel, carry: tuple[str, ...] = (), text_col: str = "text") -> DataFrame:
    """One row per document: ``score`` (0 to 1), ``lines``, the probability that each line is good, and the ``carry`` columns.

    A null or empty text is judged as one empty line. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in chunks(batch["text"]):
                scores, good, rows = model.judge(part)
                lines = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(good.astype(np.float32)))
                yield pa.RecordBatch.from_arrays([pa.array(scores), lines, batch["rest"].slice(done, len(part))], names=["score", "lines", "rest"])
                done += len(part)

    docs = docs.select(F.col(text_col).alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("rest"))
    found = docs.mapInArrow(run, f"score double, lines array<float>, rest {docs.schema['rest'].dataType.simpleString()}")
    return found.select("score", "lines", *[F.col(f"rest.{c}").alias(c) for c in carry])
