"""Personal data and credentials in text: fixed formats, and more spans chosen by boosted trees.

Mail addresses, IP addresses, card and phone numbers of standard form are always reported. Beyond
them, generous generators propose candidate spans (long numbers, long mixed tokens, spelled-out
mail addresses), which may overlap. Those that strict rules know as private are always reported,
however rare they are. Boosted trees judge the others by format and context; a span is reported if
its score passes a threshold that was calibrated for few false reports.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.boosting import BoostedTrees, fit_boosted_trees
from lodestar.llm.text_batches import chunks
from lodestar.operators.relational import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("number", "secret", "spelled_email")
KINDS = BASE_KINDS + ADDED_KINDS
#: Different training examples of each kind and label; equal ones are counted, however many they are.
MOST_EXAMPLES = 10_000
#: What a kind and label with more examples than this weighs when trees are fitted.
EVEN_WEIGHT = 2_000
LEVELS = 48
PRECISION = 0.98
CONTEXT = 24

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits: if it fails at the run's start, it fails behind it.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# National phone numbers of ten digits and identity numbers, by the way that they are grouped.
_NATIONAL = re.compile(
    r"(?<![0-9A-Za-z])(?:(?:1[ .-])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[ .-][0-9]{4}"
    r"|(?!000|666|9)[0-9]{3}-[0-9]{2}-[0-9]{4})(?![.-]?[0-9A-Za-z])")

_GENERATORS = {
    "number": re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,24}(?![0-9A-Za-z])"),
    "secret": re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"),
    "spelled_email": re.compile(
        r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64} ?[(\[]?\b(?:at|AT)\b[)\]]? ?[A-Za-z0-9-]{1,64}"
        r"(?: ?[(\[]?\b(?:dot|DOT)\b[)\]]? ?[A-Za-z0-9-]{1,64}){1,4}"),
}
# Names under which credentials are assigned, and keys that show by their form who issued them.
_CREDENTIAL_NAMES = re.compile(r"(?i)(token|secret|password|passwd|api[_-]?key|access[_-]?key|credential)")
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
_ISSUED_KEY = re.compile(r"A[KS]IA[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{36,}|AIza[A-Za-z0-9_-]{35}"
                         r"|[prs]k_(?:live|test)_[A-Za-z0-9]{16,}|xox[abeprs]-[A-Za-z0-9-]{10,}")
_CONTACT_NAMES = re.compile(r"(?i)(phone|tel|mobile|call|fax|card|account|mail|contact)")
_TOP_LEVEL = re.compile(r"(?i)\b(?:[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|app|dev)$")
# What directly introduces a person's number, and what introduces numbers and digests of things.
_OWN_NUMBER = re.compile(
    r"(?i)(?<![^\W\d_])(?:(?:tele|cell)?phone|telefon|tel[eé]fono|t[eé]l|mobile|cell|call|fax|account|acct|konto|card"
    r"|ssn|passport)(?:[ -]?(?:number|no|nr|is|us|at|on|me))*[ .:#='\"]*$")
_THING = re.compile(r"(?i)(?<![^\W\d_])(?:build|version|release|revision|isbn|commit|sha-?[0-9]*|md5|digest|checksum"
                    r"|hash|uuid|base64)[ .,:#='\"]*$")
_PLAIN_NUMBER = re.compile(
    r"(?:19|20)[0-9]{2}([.-])[01][0-9]\1[0-3][0-9]|[0-3]?[0-9]([.-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}"
    r"|[0-9]+\.[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+")
_LETTER_AT_DIGIT = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Looks back from each @, so that long texts without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end, "email"
        else:
            end = at + 1
        at = text.find("@", end)


def base_spans(text: str) -> list[Span]:
    """Spans of standard form, by start and then kind: leftmost matches that don't overlap in a kind."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
                found.append((*match.span(), "ip"))
        for match in _CARD.finditer(text):
            digits = re.sub("[ -]", "", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*match.span(), "card"))
        for match in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(match[0])) <= 15:
                found.append((*match.span(), "phone"))
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data; spans of different kinds can overlap."""
    kinds = ["number", "secret"] if _DIGIT.search(text) else []
    if re.search(r"\b(?:dot|DOT)\b", text):
        kinds.append("spelled_email")
    found = [(*match.span(), kind) for kind in kinds for match in _GENERATORS[kind].finditer(text)
             if kind != "secret" or _DIGIT.search(match[0])]
    if kinds[:1] == ["number"]:
        # One that other digits stand next to is only a part of a longer candidate.
        found += {(*match.span(), "number") for match in _NATIONAL.finditer(text)}.difference(found)
    return in_order(found)


def level(count: int) -> int:
    """Small counts as they are, larger ones by their order of magnitude; below ``LEVELS``."""
    return count if count < 32 else min(LEVELS - 1, 32 + int(6 * log2(count / 32)))


def features(text: str, span: Span) -> list[int]:
    """Kind and format of a candidate, without the words around it that :func:`evidence` goes by.

    If trees saw those words, they would take every candidate without them for clean. All values are
    levels from 0 to ``LEVELS`` - 1, so that equal candidates can be counted.
    """
    start, end, kind = span
    own, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    digits = [c for c in own if c in "0123456789"]
    letters = [c for c in own if c.isalpha()]
    changes = sum((a in "0123456789") != (b in "0123456789") for a, b in zip(own, own[1:], strict=False))
    shares = [
        len(digits) / len(own), sum(c.isupper() for c in letters) / max(1, len(letters)), len(set(own)) / len(own),
        changes / len(own), len(digits) >= 14 and passes_luhn("".join(digits)), "@" in before or "@" in after,
        before[-1:].isalnum() or after[:1].isalnum(),
    ]
    counts = [len(own), len(digits), sum(c in " ().-" for c in own), sum(c in "+/_-" for c in own)]
    return [KINDS.index(kind), *map(level, counts), *[int((LEVELS - 1) * share) for share in shares]]


def overlaps(spans: list[Span], known: list[Span]) -> list[list[Span]]:
    """For each span, the known ones that it overlaps; ``known`` must be in order."""
    starts, reach = [span[0] for span in known], list(accumulate((span[1] for span in known), max))
    found = []
    for start, end, _ in spans:
        i, own = bisect_left(starts, end), []
        while i and reach[i - 1] > start:
            i -= 1
            if known[i][1] > start:
                own.append(known[i])
        found.append(own)
    return found


def evidence(text: str, span: Span, over: list[Span]) -> int | None:
    """1 if a candidate is surely private, 0 if it surely is not, None if that is unclear.

    The rules are too strict to find all; the clear candidates are the training examples. A number
    is private if it is a card or phone number of standard form, is grouped like a national phone
    or identity number, or follows a word for such a number; it is clean if it is a date, a decimal
    or a long number without a valid checksum. A token is private if it is assigned to a
    credential's name or has the form of an issued key; it is clean if its letters and digits stand
    apart, as in paths. A spelled-out address is private if a contact word introduces it; it is clean
    if it can't end in a top-level domain. ``over`` are the spans of standard form that it overlaps.
    """
    start, end, kind = span
    own, before = text[start:end], text[max(0, start - CONTEXT):start]
    if over:
        # Reported anyway: cards and phones only show what private numbers look like.
        whole = kind == "number" and any(a <= start and end <= b and k in ("card", "phone") for a, b, k in over)
        return 1 if whole else None
    if kind == "spelled_email":
        return 1 if _CONTACT_NAMES.search(before) else None if _TOP_LEVEL.search(own) else 0
    if kind == "number":
        if _PLAIN_NUMBER.fullmatch(own):
            return 0
        if _OWN_NUMBER.search(before) or _NATIONAL.fullmatch(own):
            return 1
        digits = "".join(_DIGIT.findall(own))
        return 0 if _THING.search(before) or len(digits) >= 14 and not passes_luhn(digits) else None
    if _CREDENTIAL_NAMES.search(before) and _ASSIGNED.search(before) or _ISSUED_KEY.fullmatch(own):
        return 1
    return 0 if _THING.search(before) or not _LETTER_AT_DIGIT.search(own) else None


@dataclass
class SpanModel:
    """Boosted trees and the least score at which a candidate of each kind is reported."""

    trees: BoostedTrees | None
    thresholds: dict[str, float]

    def choose(self, text: str, known: list[Span]) -> list[Span]:
        """Accepted candidates, best first where they overlap; none that overlap a known span.

        Surely private ones need no model and come before all others; trees judge the unclear ones.
        """
        found = candidates(text)
        over = overlaps(found, known)
        labels = [evidence(text, span, own) for span, own in zip(found, over, strict=True)]
        scores = np.array([2.0 * (label or 0) for label in labels])
        unclear = [i for i, span in enumerate(found)
                   if labels[i] is None and not over[i] and span[2] in self.thresholds]
        if unclear and self.trees is not None:
            scores[unclear] = self.trees.predict(np.array([features(text, found[i]) for i in unclear]))
        chosen: list[Span] = []
        taken: list[tuple[int, int]] = []
        for i in np.argsort(-scores, kind="stable"):
            start, end, kind = found[i]
            at = bisect_left(taken, (start, end))
            free = (not at or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0])
            if free and not over[i] and scores[i] >= self.thresholds.get(kind, 2.0):
                chosen.append(found[i])
                taken.insert(at, (start, end))
        return chosen


def fit_span_model(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> SpanModel:
    """Fit on two thirds of the candidates and set each kind's threshold on the rest.

    Each row stands for ``weights`` equal candidates. The threshold is the lowest score from which on
    at least ``PRECISION`` of the held-out candidates are private. Without enough of them, only surely
    private spans of the kind are reported.
    """
    if weights.sum() < 30 or y.min() == y.max():
        return SpanModel(None, {})
    held = np.random.default_rng(5).binomial(weights.astype(np.int64), 1 / 3)
    fitted = weights > held
    # A kind and label with very many examples must not drown those with few.
    _, group = np.unique(np.column_stack([x[:, 0], y]), axis=0, return_inverse=True)
    even = np.minimum(1, EVEN_WEIGHT / np.bincount(group, weights))[group] * (weights - held)
    trees = fit_boosted_trees(x[fitted], y[fitted], row_share=1.0, counts=even[fitted])
    scores, thresholds = trees.predict(x), {}
    for kind in ADDED_KINDS:
        own = np.flatnonzero((x[:, 0] == KINDS.index(kind)) & (held > 0))
        own = own[np.argsort(-scores[own], kind="stable")]
        private, count = np.cumsum(y[own] * held[own]), np.cumsum(held[own])
        # A threshold lets in all candidates of its score.
        last = np.append(scores[own][1:] < scores[own][:-1], True)[:len(own)]
        good = np.flatnonzero(last & (private >= PRECISION * count))
        if len(good) and private[good[-1]] >= 5:
            thresholds[kind] = max(0.5, float(scores[own[good[-1]]]) - 1e-9)
    return SpanModel(trees, thresholds)


def learn_spans(docs: DataFrame, most_examples: int = MOST_EXAMPLES, text_column: str = "text") -> SpanModel:
    """Fit on all candidates of all texts whose label is clear.

    Equal examples are counted where the texts are read. If a kind and label has more than
    ``most_examples`` different ones, neighbouring levels of their features are joined, in steps down
    to two levels each, until there are no more; every candidate still counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([label for label, _ in seen], pa.int64()),
                 pa.array([row for _, row in seen], pa.list_(pa.int32())), pa.array(seen.values(), pa.int64())],
                ["label", "row", "count"])

        for batch in chunks(batches):
            for text in batch.column("text").to_pylist():
                spans = candidates(text)
                for span, over in zip(spans, overlaps(spans, base_spans(text)), strict=True):
                    label = evidence(text, span, over)
                    if label is not None:
                        seen[label, tuple(features(text, span))] += 1
            if len(seen) > MOST_EXAMPLES:
                yield rows()
                seen.clear()
        yield rows()

    def counted(rows: DataFrame) -> DataFrame:
        return materialize(rows.groupBy("label", "row").agg(F.sum("count").alias("count")))

    texts = docs.select(F.col(text_column).cast("string").alias("text")).where(F.col("text").rlike("[0-9]|dot|DOT"))
    examples, step = counted(texts.mapInArrow(run, "label long, row array<int>, count long")), 1
    while 2 * step < LEVELS and not (examples.groupBy("label", F.col("row")[0]).count()
                                     .where(F.col("count") > most_examples).isEmpty()):
        step *= 2
        # Each level becomes the highest one that it is joined with, so thresholds hold for single levels too.
        joined = F.transform("row", lambda value, place: F.when(place == 0, value).otherwise(
            value - value % step + (step - 1)))
        examples = counted(examples.select("label", joined.alias("row"), "count"))
    found = sorted((row, label, count) for label, row, count in examples.collect())
    if not found:
        return SpanModel(None, {})
    x, y, weights = (np.array(column, dtype=float) for column in zip(*found, strict=True))
    return fit_span_model(x, y, weights)


def redact(text: str, spans: list[Span]) -> str:
    """Put the kind in angle brackets in place of each span; overlapping spans go as one."""
    parts, end = [], 0
    for start, stop, kind in in_order(spans):
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def find_personal_data(docs: DataFrame, model: SpanModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Return (id, spans, redacted) for every row.

    ``spans`` is an array of (start, end, kind), in code points, end exclusive, by start and then
    kind; spans of different kinds may overlap. ``redacted`` is the text with each span replaced
    by its kind; it is null where the text is null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in chunks(batches):
            texts, spans = batch.column("text").to_pylist(), []
            for i, text in enumerate(texts):
                known = base_spans(text or "")
                own = in_order(known + model.choose(text or "", known))
                spans.append([{"start": a, "end": b, "kind": kind} for a, b, kind in own])
                texts[i] = redact(text, own) if own else text
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(spans, kind_type), pa.array(texts, pa.string())],
                ["id", "spans", "redacted"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, spans array<struct<start: int, end: int, kind: string>>, redacted string")
            .withColumnRenamed("id", id_column))


def redact_documents(docs: DataFrame, model: SpanModel, text_column: str = "text",
                     length_column: str | None = None) -> DataFrame:
    """The same rows and columns with the text redacted, and its length kept true if it has a column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = names.index(text_column)
        for batch in batches:
            texts = []
            for text in batch.column(place).to_pylist():
                known = base_spans(text or "")
                own = known + model.choose(text or "", known)
                texts.append(redact(text, own) if own else text)
            columns = [pa.array(texts, pa.string()) if i == place else column
                       for i, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = docs.columns
    result = docs.mapInArrow(run, docs.schema)
    if length_column in names:
        kind = docs.schema[length_column].dataType
        result = result.withColumn(length_column, F.length(text_column).cast(kind))
    return result
