"""Exact token counts for SentencePiece BPE models, mostly without running the tokenizer.

The model writes a blank as U+2581 and merges characters into vocabulary pieces. If no piece holds
a blank after another character, no merge crosses the start of a word, so a text's count is the sum
over its pre-tokens: blanks and the word that follows them. Encoding every vocabulary word once
proves which of them come out as one token; these count as 1 wherever they occur. The tokenizer
merges only the remaining pre-tokens, each distinct one once as long as it is remembered.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "\u2581"
#: Distinct pre-tokens that a worker remembers, and the longest of them in characters.
REMEMBERED, LONGEST = 1_000_000, 48
_PRETOKEN = re.compile(" +[^ ]*")


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> set[str]:
    """The words that the model encodes as one token. Fails for a model whose pieces span words."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    probe = "\ufb01 \uff21  e\u0301 "
    if any(BLANK in p.lstrip(BLANK) for p in pieces) or model.decode(model.encode(probe)) != probe:
        raise ValueError("the model joins or rewrites words, so words can't be counted one by one")
    words = [p[1:] for p in pieces if p[0] == BLANK and p.strip(BLANK)]
    return {w for w, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1}


class Counter:
    """Token counts of texts for one model file."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.whole = dict.fromkeys(whole_tokens(self.model), 1)
        self.whole[""] = len(self.model.encode("a ")) - len(self.model.encode("a"))  # a blank at the end of a text
        self.known = dict(self.whole)

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        text = " " + text.replace(BLANK, " ")
        if "  " in text or text[-1] == " ":
            parts = [p[1:] for p in _PRETOKEN.findall(text)]
        else:
            parts = text[1:].split(" ")
        counts = list(map(self.known.get, parts))
        if None in counts:
            new = list({p for p, n in zip(parts, counts) if n is None})
            found = dict(zip(new, map(len, self.model.encode(new, num_threads=1))))
            counts = [found[p] if n is None else n for p, n in zip(parts, counts)]
            if len(self.known) + len(found) > REMEMBERED:
                self.known = dict(self.whole)
            self.known.update((p, n) for p, n in found.items() if len(p) <= LONGEST)
        return sum(counts)


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """One counter per model and worker process."""
    return Counter(path)


def count_tokens(
    docs: DataFrame, model: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` of UTF-8, ``n_tokens``, and whether they pass ``limit``.

    ``model`` is the path of a SentencePiece BPE file that every executor can open. No begin, end or
    other special tokens are added, and their strings inside a text are plain text. Null and empty
    texts have no bytes and no tokens; an empty table gives an empty result. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model)
        for batch in batches:
            tokens = pa.array([count(x.as_py()) for x in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], tokens], names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).cast("long").alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = sized.mapInArrow(run, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
