"""Token counts of a SentencePiece BPE model by a whole-token shortcut.

No piece of such a vocabulary continues past a word end into the next space, so merges never
cross that border and a text's tokens are the tokens of its pre-tokens: a run of spaces with the
word behind it. Ahead of the job, every vocabulary string that forms a pre-token is encoded alone;
those that stay one token are proven, and their occurrences are counted without any merging. Only
the remaining pre-tokens are merged, each distinct one once per cache generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.text_batches import chunks, text_bytes

SPACE_MARK = "▁"
CACHE_ENTRIES = 1_000_000
_PRE_TOKEN = re.compile(" +[^ ]*")


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def whole_tokens(processor: sentencepiece.SentencePieceProcessor) -> set[str]:
    """Vocabulary strings, as pre-tokens with a leading space, that encode alone as one token.

    Raises ValueError if a piece holds a space mark behind another character: merges could then
    cross a pre-token border and counting by pre-token would be wrong.
    """
    special = (processor.is_control, processor.is_unknown, processor.is_byte, processor.is_unused)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())
              if not any(test(i) for test in special)]
    if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
        raise ValueError("a piece crosses a word border; this vocabulary can't be counted by words")
    words = [piece.replace(SPACE_MARK, " ") for piece in pieces if piece[0] == SPACE_MARK]
    # The model itself puts one space before a text, so the pre-token's first space is left out.
    # That can't be done for a single space, which has nothing to merge and is a piece of its own.
    return {word for word, ids in zip(words, processor.encode([w[1:] for w in words]), strict=True)
            if len(ids) == 1 or word == " "}


class TokenCounter:
    """Counts tokens of texts; holds the proven whole tokens and a bounded cache of the rest.

    Both are keyed by the pre-token without its first space.
    """

    def __init__(self, model: bytes):
        self._processor = load_model(model)
        self._proven = {word[1:]: 1 for word in whole_tokens(self._processor)}
        self._known = dict(self._proven)

    def __call__(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text, as ``len(processor.encode(text))`` gives it."""
        words = [_split(text.replace(SPACE_MARK, " ")) for text in texts]
        if len(self._known) > CACHE_ENTRIES:
            self._known = dict(self._proven)
        rest = list(set(chain.from_iterable(words)).difference(self._known))
        if rest:
            self._known.update(zip(rest, map(len, self._processor.encode(rest)), strict=True))
        return [sum(map(self._known.__getitem__, own)) for own in words]


def _split(text: str) -> list[str]:
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return [word[1:] for word in _PRE_TOKEN.findall(" " + text)]
    return text.split(" ")


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    """One counter per worker process, so that tasks share its cache."""
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model: bytes, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Return (id, n_bytes, n_tokens): size in UTF-8 and number of tokens of each whole text.

    ``model`` is the content of a SentencePiece BPE model file. No begin or end token is counted.
    One row comes back per input row, repeated ids included; a null or empty text has 0 of both.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in chunks(batches):
            counts = counter([text or "" for text in batch.column("text").to_pylist()])
            sizes = np.diff(text_bytes(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_column))
