"""Text quality scores from a sparse ensemble of rules.

Boosted trees over text statistics propose rules: every path from a root to a node is a conjunction
of comparisons. A logistic model with a lasso penalty weighs the rules and drops most of them. What
is left is compiled into one Spark column expression, so scoring needs no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.boosting import BoostedTrees, Tree, fit_boosted_trees, sigmoid
from lodestar.llm.sampling import bounded_sample
from lodestar.llm.text_outliers import SPACE

MOST_TRAINING_ROWS = 12_000

#: A comparison (statistic, threshold, at most) holds if the statistic is at most, or above, it.
Comparison = tuple[str, float, bool]


def text_shape(text: Column) -> dict[str, Column]:
    """Statistics of a text whose words are in the column ``_words``, by name."""
    words = F.greatest(F.size("_words"), F.lit(1))
    chars = F.greatest(F.length(text), F.lit(1))

    def share(unwanted: str) -> Column:
        return F.length(F.regexp_replace(text, unwanted, "")) / chars

    repeats = F.size(F.filter("_words", lambda word, i: word == F.get("_words", i - 1)))
    return {
        "words": F.size("_words").cast("double"),
        "word_length": F.length(F.regexp_replace(text, SPACE, "")) / words,
        "distinct": F.size(F.array_distinct("_words")) / words,
        "repeats": repeats / words,
        "capitals": share(r"[^\p{Lu}]+"),
        "symbols": share(r"[^#*$%&|<>]+"),
        "marks": share(r"[^!?]+"),
        "stops": share(r"[^.,;:]+"),
        "digits": share(r"[^0-9]+"),
        "lines": share(r"[^\n]+"),
    }


def with_text_shape(docs: DataFrame, text_column: str) -> tuple[DataFrame, list[str]]:
    """Replace the text by its statistics; a null text counts as empty."""
    others = [c for c in docs.columns if c != text_column]
    rows = docs.select(*others, F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    shape = text_shape(F.col("_text"))
    # Behind a generator the statistics are plain columns: no filter or rule repeats their work.
    stats = F.inline(F.array(F.struct(*[column.alias(name) for name, column in shape.items()])))
    return rows.select(*[F.col(f"`{c}`") for c in others], stats), list(shape)


@dataclass
class RuleEnsemble:
    """Weighted conjunctions of comparisons of statistics, and an intercept."""

    intercept: float
    rules: list[tuple[tuple[Comparison, ...], float]]

    def column(self) -> Column:
        """The probability of good quality as an expression over statistics columns."""
        total = F.lit(self.intercept)
        for comparisons, weight in self.rules:
            tests = [F.col(name) <= limit if most else F.col(name) > limit for name, limit, most in comparisons]
            total = total + F.when(reduce(Column.__and__, tests), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _paths(tree: Tree, names: list[str], node: int = 0,
           above: tuple[Comparison, ...] = ()) -> list[tuple[Comparison, ...]]:
    found = [above] if above else []
    if tree.feature[node] >= 0:
        name, limit = names[tree.feature[node]], tree.threshold[node]
        found += _paths(tree, names, tree.left[node], (*above, (name, limit, True)))
        found += _paths(tree, names, tree.right[node], (*above, (name, limit, False)))
    return found


def extract_rules(model: BoostedTrees, names: list[str]) -> list[tuple[Comparison, ...]]:
    """The distinct rules of all trees; the order of comparisons doesn't matter."""
    return sorted({tuple(sorted(set(path))) for tree in model.trees for path in _paths(tree, names)})


def fit_lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and sparse weights of a logistic model, by accelerated proximal gradient steps."""
    rows = np.column_stack([np.ones(len(x)), x])
    weights = ahead = np.zeros(rows.shape[1])
    size = 4 * len(x) / max(np.linalg.norm(rows, 2) ** 2, 1e-9)
    for step in range(steps):
        moved = ahead - size * rows.T @ (sigmoid(rows @ ahead) - y) / len(x)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - size * penalty, 0)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return float(weights[0]), weights[1:]


def fit_rule_ensemble(x: np.ndarray, y: np.ndarray, names: list[str], penalty: float = 5e-4) -> RuleEnsemble:
    """Fit to statistics ``x`` and labels ``y`` in {0, 1}.

    With labels of one kind only, the score is a constant near that label; without any, 0.5.
    """
    if len(y) == 0 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    rules = extract_rules(fit_boosted_trees(x, y, trees=30, depth=3), names)
    columns = {name: x[:, i] for i, name in enumerate(names)}
    holds = np.column_stack([
        np.logical_and.reduce([columns[n] <= limit if most else columns[n] > limit for n, limit, most in rule])
        for rule in rules]).astype(float) if rules else np.zeros((len(y), 0))
    intercept, weights = fit_lasso(holds, y, penalty)
    return RuleEnsemble(intercept, [(rule, float(w)) for rule, w in zip(rules, weights, strict=True)
                                    if abs(w) > 1e-4])


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_TRAINING_ROWS,
                  id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> RuleEnsemble:
    """Fit on the texts of about ``most_rows`` labelled documents (1 good, 0 bad; null is left out)."""
    known = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("_label"))
    ids = bounded_sample(known, "_id", most_rows)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text_in"))
    rows, names = with_text_shape(texts.join(F.broadcast(ids), "_id"), "_text_in")
    table = np.array(rows.orderBy("_id").select("_label", *names).collect(), dtype=float).reshape(-1, 1 + len(names))
    return fit_rule_ensemble(table[:, 1:], table[:, 0], names)


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Return (id, score) for every row: from 0 to 1, the higher the better; null texts are empty."""
    rows, _ = with_text_shape(docs.select(F.col(id_column), F.col(text_column).alias("_text_in")), "_text_in")
    return rows.select(id_column, ensemble.column().alias("score"))


def keep_good_texts(docs: DataFrame, ensemble: RuleEnsemble, least: float, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose score is at least ``least``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.col(text_column).alias("_text_in"))
    rows, _ = with_text_shape(rows, "_text_in")
    return rows.where(ensemble.column() >= least).select("_row.*")
