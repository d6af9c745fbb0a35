"""Language identification by a convolutional network over bytes, written in numpy.

A text is cut into windows of fixed length. Each byte has a small vector; filters of several widths
run over a window, each filter's strongest response is kept, and a softmax layer turns these into
language probabilities. A text's probabilities are the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.sampling import bounded_sample
from lodestar.llm.text_batches import chunks

WINDOW = 160
BYTE_SIZE = 8
FILTERS = {2: 8, 3: 12, 4: 12}
MOST_TRAINING_ROWS = 4_000
WINDOWS_PER_TEXT = 3
UNKNOWN = "und"
_BATCH = 64


def text_windows(text: str) -> np.ndarray:
    """All windows of a text's lower-cased UTF-8 bytes, each byte in one window; zeros fill the last."""
    raw = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    windows = np.zeros((max(1, -(-len(raw) // WINDOW)), WINDOW), dtype=np.uint8)
    windows.ravel()[:len(raw)] = raw
    return windows


@dataclass
class ByteConvNet:
    """Weights of the network and the languages that it tells apart."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @staticmethod
    def start(languages: list[str], rng: np.random.Generator) -> ByteConvNet:
        widest, count = max(FILTERS), sum(FILTERS.values())
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return ByteConvNet(languages, draw(256, BYTE_SIZE), draw(widest * BYTE_SIZE, count) * _filter_mask(),
                           np.zeros(count, np.float32), draw(count, len(languages)),
                           np.zeros(len(languages), np.float32))

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The byte vectors under the widest filter, at every place of every window."""
        flat = self.vectors[windows].reshape(len(windows), -1)
        return sliding_window_view(flat, max(FILTERS) * BYTE_SIZE, axis=1)[:, ::BYTE_SIZE]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window, computed in batches that fit the CPU's cache."""
        found = []
        for at in range(0, len(windows), _BATCH):
            patches = self.patches(windows[at:at + _BATCH])
            responses = patches.reshape(-1, patches.shape[-1]) @ self.filters
            strongest = responses.reshape(*patches.shape[:2], -1).max(axis=1)
            found.append(_softmax(np.maximum(strongest + self.bias, 0) @ self.output + self.output_bias))
        return np.concatenate(found)


def _filter_mask() -> np.ndarray:
    """Filters narrower than the widest see only their first bytes."""
    widths = np.repeat(list(FILTERS), list(FILTERS.values()))
    return (np.arange(max(FILTERS) * BYTE_SIZE)[:, None] < widths * BYTE_SIZE).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, rate: float = 0.01,
          seed: int = 3) -> ByteConvNet:
    """Fit by Adam steps on small batches; ``labels`` are places in ``languages``."""
    rng = np.random.default_rng(seed)
    net = ByteConvNet.start(languages, rng)
    names = ["vectors", "filters", "bias", "output", "output_bias"]
    mean = {n: np.zeros_like(getattr(net, n)) for n in names}
    spread = {n: np.zeros_like(getattr(net, n)) for n in names}
    mask, step = _filter_mask(), 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), _BATCH):
            rows = order[at:at + _BATCH]
            step += 1
            for name, slope in _slopes(net, windows[rows], labels[rows], mask).items():
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.001 * (slope ** 2 - spread[name])
                change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(spread[name] / (1 - 0.999 ** step)) + 1e-8)
                setattr(net, name, (getattr(net, name) - rate * change).astype(np.float32))
    return net


def _slopes(net: ByteConvNet, windows: np.ndarray, labels: np.ndarray, mask: np.ndarray) -> dict[str, np.ndarray]:
    count = len(windows)
    patches = net.patches(windows)
    responses = (patches.reshape(-1, patches.shape[-1]) @ net.filters).reshape(count, patches.shape[1], -1)
    place = responses.argmax(axis=1)
    strongest = np.take_along_axis(responses, place[:, None], axis=1)[:, 0] + net.bias
    hidden = np.maximum(strongest, 0)
    error = _softmax(hidden @ net.output + net.output_bias)
    error[np.arange(count), labels] -= 1
    error /= count
    back = (error @ net.output.T) * (strongest > 0)
    seen = patches[np.arange(count)[:, None], place]
    vectors = np.zeros_like(net.vectors)
    covered = windows[np.arange(count)[:, None, None], place[:, :, None] + np.arange(max(FILTERS))]
    parts = (back[:, :, None] * net.filters.T[None]).reshape(*covered.shape, BYTE_SIZE)
    np.add.at(vectors, covered.ravel(), parts.reshape(-1, BYTE_SIZE))
    return {"vectors": vectors, "filters": np.einsum("nf,nfp->pf", back, seen) * mask, "bias": back.sum(axis=0),
            "output": hidden.T @ error, "output_bias": error.sum(axis=0)}


def learn_languages(docs: DataFrame, most_rows: int = MOST_TRAINING_ROWS, id_column: str = "doc_id",
                    text_column: str = "text", language_column: str = "lang") -> ByteConvNet | None:
    """Fit on up to ``WINDOWS_PER_TEXT`` random windows of about ``most_rows`` labelled texts.

    Returns None if no row has both a language and a text.
    """
    known = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(language_column).alias("language"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found: list[tuple[int, str, bytes]] = []
            for number, language, text in zip(*[batch.column(c).to_pylist() for c in ("id", "language", "text")],
                                              strict=True):
                windows = text_windows(text)
                chosen = np.random.default_rng(len(text)).permutation(len(windows))[:WINDOWS_PER_TEXT]
                found += [(number, language, windows[i].tobytes()) for i in chosen]
            numbers, languages, raw = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, batch.column("id").type), pa.array(languages),
                                              pa.array(raw, pa.binary())], ["id", "language", "window"])

    sample = bounded_sample(known, "id", most_rows)
    kind = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(run, f"id {kind}, language string, window binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (str(row[0]), bytes(row[2])))
    languages = sorted({row[1] for row in rows})
    windows = np.frombuffer(b"".join(bytes(row[2]) for row in rows), dtype=np.uint8).reshape(-1, WINDOW)
    return train(windows, np.array([languages.index(row[1]) for row in rows]), languages)


def identify_languages(docs: DataFrame, net: ByteConvNet | None, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Return (id, lang_pred, score) for every row, from all of its text.

    A null text, or one without a letter, is ``und`` with score 0; so is every text without a net.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = batch.column("text").to_pylist()
            lettered = batch.column("lettered").to_pylist()
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            known = [i for i, has_letter in enumerate(lettered) if has_letter and net]
            if known:
                windows = [text_windows(texts[i]) for i in known]
                ends = np.cumsum([len(own) for own in windows])
                chances = np.add.reduceat(net.probabilities(np.concatenate(windows)),
                                          ends - [len(own) for own in windows])
                chances /= np.array([len(own) for own in windows])[:, None]
                for i, own in zip(known, chances, strict=True):
                    names[i], scores[i] = net.languages[own.argmax()], min(1.0, float(own.max()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names), pa.array(scores, pa.float64())],
                                             ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_column))
