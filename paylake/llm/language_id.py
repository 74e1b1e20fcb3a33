"""Languages of whole texts, with spans for texts that mix them.

Words are runs of letters. A word's script leaves only the languages that were seen in that script.
Character 3- and 4-grams score the word in each of them, and a Viterbi search with a penalty for
every change of language labels the words of the whole text. The document's language is the one that
covers most letters. A span whose letters follow each other far more oddly than those of the training
texts is in none of the learned languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: First code point of each script range; ranges of no listed script count as the one before them.
SCRIPTS = {
    "Latin": 0x0000, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590, "Arabic": 0x0600, "Indic": 0x0900,
    "Thai": 0x0E00, "Tibetan": 0x0F00, "Georgian": 0x10A0, "Hangul": 0x1100, "Ethiopic": 0x1200, "Khmer": 0x1780,
    "Latin more": 0x1E00, "Greek more": 0x1F00, "Kana": 0x3040, "Han": 0x3400, "Hangul syllables": 0xAC00, "Han more": 0xF900,
}
SLOTS = 1 << 16
#: Loss in log-likelihood for a change of language between two words.
SWITCH = 10.0
#: A span is odd if a letter's mean log-likelihood lies this far below that of the language's training texts.
ODD = 12.0
#: Characters scored at a time, unless one document is longer.
CHUNK = 3_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram slots of every letter (two columns), first letter, code point and start of each word, words by text."""
    lower = [t.lower() for t in texts]
    points = np.frombuffer(("\n" + "\n".join(lower) + "\n\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.flatnonzero(_letters()[points])
    plain = np.where(_letters()[points], points, 0).astype(np.uint64)
    three = (plain[at - 1] * np.uint64(0x9E3779B1) + plain[at]) * np.uint64(0x85EBCA77) + plain[at + 1]
    four = three * np.uint64(0xC2B2AE3D) + plain[at + 2] + np.uint64(1)
    slots = np.stack([(x * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64) for x in (three, four)], axis=1)
    first = np.flatnonzero(np.diff(at, prepend=-1) > 1)
    ends = np.cumsum([len(t) + 1 for t in lower]) if lower else np.zeros(0, np.int64)
    starts = np.concatenate([[0], ends]).astype(np.int64)
    return slots, first, points[at[first]], at[first] - 1, np.searchsorted(at[first], starts + 1)


@dataclass(frozen=True)
class Model:
    """Per language: log-probabilities of n-gram slots (two orders), its scripts, and a letter's mean log-likelihood."""

    languages: tuple[str, ...]
    grams: np.ndarray
    scripts: np.ndarray
    usual: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[str]) -> "Model":
        languages = tuple(sorted(set(labels)))
        counts = np.full((2, SLOTS, len(languages)), 0.02)
        scripts = np.zeros((len(SCRIPTS), len(languages)))
        for text, label in zip(texts, labels):
            slots, _, points, _, _ = _words([text])
            of = languages.index(label)
            for order in (0, 1):
                counts[order, :, of] += np.bincount(slots[:, order], minlength=SLOTS)
            scripts[:, of] += np.bincount(_script(points), minlength=len(SCRIPTS))
        used = scripts > 0.02 * np.maximum(scripts.sum(0), 1)
        shares = counts / counts.sum(1, keepdims=True)
        grams = np.log(shares).astype(np.float32)
        return cls(languages, grams, used, (shares * grams).sum((0, 1)))

    def label(self, texts: list[str]) -> list[list[tuple[str, int, int, int, bool]]]:
        """Spans (language, first character, first word, letters, whether it reads like that language) of each text.

        Offsets hold for lower-cased text.
        """
        slots, first, points, begins, rows = _words(texts)
        if not len(first) or not self.languages:
            return [[] for _ in texts]
        plain = scores = np.add.reduceat(self.grams[0][slots[:, 0]] + self.grams[1][slots[:, 1]], first)
        fits = self.scripts[_script(points)]
        scores = np.where(~fits & fits.any(1, keepdims=True), scores - 1e4, scores)
        states = viterbi(scores, rows, SWITCH)
        letters = np.concatenate([[0], np.cumsum(np.diff(first, append=len(slots)))])
        change = np.diff(states, prepend=-1) != 0
        change[rows[:-1][rows[:-1] < len(states)]] = True
        spans = np.flatnonzero(change)
        ends = np.append(spans[1:], len(states))
        of = np.searchsorted(rows, spans, side="right") - 1
        size = letters[ends] - letters[spans]
        likely = np.add.reduceat(plain[np.arange(len(states)), states].astype(np.float64), spans) / size
        reads = likely > self.usual[states[spans]] - ODD
        out: list[list[tuple[str, int, int, int, bool]]] = [[] for _ in texts]
        offsets = np.cumsum([0] + [len(t.lower()) + 1 for t in texts])
        for i, a, n, fit in zip(of.tolist(), spans.tolist(), size.tolist(), reads.tolist()):
            out[i].append((self.languages[states[a]], int(begins[a] - offsets[i]), a - int(rows[i]), n, fit))
        return out


def _script(points: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.array(list(SCRIPTS.values())), points, side="right") - 1


def viterbi(scores: np.ndarray, rows: np.ndarray, switch: float) -> np.ndarray:
    """Best state of every word, for all texts at once; ``rows`` holds each text's first word and the end."""
    sizes = np.diff(rows)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = rows[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(int(sizes[0])), side="left")
    best, previous = np.zeros((len(order), scores.shape[1]), np.float64), np.zeros(scores.shape, np.uint16)
    own = np.arange(scores.shape[1], dtype=np.uint16)
    for t, n in enumerate(active.tolist()):
        at, now = begins[:n] + t, best[:n]
        if t:
            top = now.argmax(1)
            moved = now[np.arange(n), top][:, None] - switch
            stay = now >= moved
            previous[at] = np.where(stay, own, top[:, None])
            np.maximum(now, moved, out=now)
        now += scores[at]
    state, out = best.argmax(1), np.zeros(len(scores), np.int64)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begins[:n] + t
        out[at] = state[:n]
        state[:n] = previous[at, state[:n]]
    return out


def train(labelled: DataFrame, sample: int = 500, longest: int = 20_000, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Model from about ``sample`` texts of up to ``longest`` characters per language.

    The sample is drawn by a hash of the text, so that it doesn't depend on order or partitioning, and
    copies of a text count once.
    Rows with a null text or language don't count. The model and the counts sent to the executors have
    one entry per language.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.length("text").between(1, longest)
    )
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    rows = known.join(F.broadcast(counts), "lang").where(draw < F.lit(sample) / F.col("n")).select("text", "lang").distinct().collect()
    return Model.fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(
    docs: DataFrame, model: Model, carry: tuple[str, ...] = (), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score``, ``known``, ``spans`` and the ``carry`` columns.

    ``score`` is the part of all letters that lies in spans of the predicted language, ``known`` the part
    in spans that read like their language; random letters and other languages do not. Each span has
    its language, first character and number of letters. A text that is null or has no letters is
    ``und`` with scores 0 and no spans. An empty table gives an empty result.
    """

    def judge(texts: list[str]) -> Iterator[tuple]:
        for spans in model.label(texts):
            letters: dict[str, int] = {}
            for lang, _, _, n, _ in spans:
                letters[lang] = letters.get(lang, 0) + n
            lang = max(sorted(letters), key=letters.get) if letters else UNKNOWN
            found = [{"lang": s[0], "start": s[1], "letters": s[3]} for s in spans]
            every = max(1, sum(letters.values()))
            yield lang, letters.get(lang, 0) / every, sum(s[3] for s in spans if s[4]) / every, found

    kind = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("letters", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, held, size = batch["text"].to_pylist(), [], [], 0
            for text in texts:
                held.append(text or "")
                size += len(held[-1])
                if size > CHUNK:
                    found += judge(held)
                    held, size = [], 0
            found += judge(held) if held else []
            columns = [pa.array([x[i] for x in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.float64(), kind))]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns, batch["rest"]], names=["id", "lang_pred", "score", "known", "spans", "rest"])

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("rest"))
    rest = docs.schema["rest"].dataType.simpleString()
    schema = f"id long, lang_pred string, score double, known double, spans array<struct<lang:string,start:long,letters:long>>, rest {rest}"
    return docs.mapInArrow(run, schema).select(F.col("id").alias(id_col), "lang_pred", "score", "known", "spans", *[F.col(f"rest.{c}").alias(c) for c in carry])
