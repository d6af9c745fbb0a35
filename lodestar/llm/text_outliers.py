"""Quality rules from text statistics, with DataFrame functions only.

Fixed rules reject very short and highly repetitive texts. The others are judged by how unusual
they are among texts of their own language and source: the mean and covariance of a vector of
transformed statistics are estimated robustly (minimum covariance determinant, by concentration
steps from several starts, of which the one with the smallest determinant counts), and texts beyond a Mahalanobis distance are rejected. Every group has its own estimate, which
leans on that of its language, and this on that of all texts, the more the fewer texts it rests on.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.id_sets import broadcast_if_small
from lodestar.operators.relational import materialize

SPACE = r"[\x20\x09-\x0D]+"
CORE_SHARE = 0.75
STEPS = 3
#: By how much the covariance of the nearest 75 percent falls short of that of all rows, for normally
#: distributed vectors of four statistics: 0.75 over the chance that a chi-squared variable with six
#: degrees of freedom stays below the 0.75 quantile of one with four.
CONSISTENCY = 1.4864
#: A group's estimate counts as if so many texts of the next larger group were added to it.
BORROWED = 100
#: The distance that 99.9 percent of normally distributed vectors of four statistics stay within.
FARTHEST = 4.3
#: Additive part of each variance: differences below this scale never make a text unusual.
FLOORS = {"word_length": 0.35, "symbols": 0.12, "repeats": 0.12, "lines": 0.15}


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, kept columns, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) per row.

    A word is a run of characters other than ASCII white space; a null text has none.
    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words inside 3-word windows that occur at least twice in the text.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    triples = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))
    ordered = F.when(F.size(F.array_distinct("_triples")) < F.size("_triples"), F.sort_array(
        F.transform("_triples", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    repeated = F.sort_array(F.transform(
        F.filter("_ordered", lambda t, i: F.coalesce(
            (t["hash"] == F.get("_ordered", i - 1)["hash"]) | (t["hash"] == F.get("_ordered", i + 1)["hash"]),
            t["hash"] == F.get("_ordered", i - 1)["hash"], t["hash"] == F.get("_ordered", i + 1)["hash"])),
        lambda t: t["at"]))
    covered = F.aggregate(
        F.transform("_repeated", lambda at, i: F.least(F.coalesce(F.get("_repeated", i + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda have, more: have + more)
    kept = [F.col(name) for name in keep]
    return (docs.select(F.col(id_column), *kept, text.alias("_text"))
            .withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
            .withColumn("_lines", lines)
            .withColumn("_triples", triples)
            .withColumn("_ordered", ordered)
            .withColumn("_repeated", repeated)
            .select(id_column, *keep,
                    F.size("_words").cast("long").alias("n_words"),
                    F.length(F.regexp_replace("_text", SPACE, "")).cast("long").alias("word_chars"),
                    F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                    F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")))


def _vector() -> dict[str, Column]:
    """Transformed statistics; the added counts keep short texts from looking extreme."""
    words = F.col("n_words")
    return {
        "word_length": (F.col("word_chars") + 5 * 30) / (words + 30),
        "symbols": F.sqrt(F.col("n_symbols") / (words + 30)),
        "repeats": F.sqrt(F.col("n_repeat_words") / (words + 30)),
        "lines": F.sqrt(F.col("n_dup_lines") / (words / 10 + 10)),
    }


def _moments(rows: DataFrame, names: list[str]) -> DataFrame:
    """Number and mean of each group's nearest rows, and the covariance that they stand for."""
    sums = [F.avg(a).alias(f"mean_{a}") for a in names]
    sums += [(CONSISTENCY * F.covar_pop(a, b)).alias(f"cov_{a}_{b}") for a, b in _pairs(names)]
    return rows.groupBy("group").agg(F.count("*").alias("count"), *sums)


def _pairs(names: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]


def _starts(judged: DataFrame, names: list[str]) -> DataFrame:
    """Three first estimates of each group, named ``<start> <group>``.

    Medians with the floors as scales, medians with quartile ranges as scales, and the plain moments.
    """
    quartiles = {n: F.percentile_approx(n, [0.25, 0.5, 0.75]) for n in names}
    stats = materialize(judged.groupBy("group").agg(
        *[q.alias(f"quartiles_{n}") for n, q in quartiles.items()], *[F.avg(n).alias(f"plain_{n}") for n in names],
        *[F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in _pairs(names)]))
    medians = [F.get(f"quartiles_{n}", F.lit(1)).alias(f"mean_{n}") for n in names]
    # 1.35 standard deviations lie between the quartiles of a normal distribution.
    spread = {n: (F.get(f"quartiles_{n}", F.lit(2)) - F.get(f"quartiles_{n}", F.lit(0))) / 1.35 for n in names}

    def start(number: int, centre: list[Column], covariance) -> DataFrame:
        return stats.select(F.concat(F.lit(f"{number} "), "group").alias("group"), *centre,
                            *[covariance(a, b).alias(f"cov_{a}_{b}") for a, b in _pairs(names)])

    return (start(0, medians, lambda a, b: F.lit(0.0))
            .unionByName(start(1, medians, lambda a, b: spread[a] * spread[a] if a == b else F.lit(0.0)))
            .unionByName(start(2, [F.col(f"plain_{n}").alias(f"mean_{n}") for n in names],
                               lambda a, b: F.col(f"cov_{a}_{b}"))))


def _smallest(moments: DataFrame, names: list[str]) -> DataFrame:
    """Of each group's estimates, that with the smallest determinant; the first start wins ties."""
    factors = _estimates(moments, names)
    size = reduce(add, [F.log(F.col(f"low_{n}_{n}")) for n in names])
    start, group = F.substring_index("group", " ", 1), F.expr("substring(group, instr(group, ' ') + 1)")
    columns = moments.columns[1:]
    best = (moments.join(factors.select("group", size.alias("_size")), "group")
            .groupBy(group.alias("group")).agg(F.min_by(F.struct(*columns), F.struct("_size", start)).alias("best")))
    return best.select("group", "best.*")


def _blended(moments: DataFrame, levels: DataFrame, names: list[str]) -> DataFrame:
    """Moments of the smallest groups, each with ``BORROWED`` texts of the next larger group added.

    ``levels`` has each smallest group's keys, from the largest group that it belongs to down to its own.
    """
    top, *lower = levels.columns
    whole = moments.join(F.broadcast(levels.select(F.col(top).alias("group")).distinct()), "group", "left_semi")
    result = levels.join(F.broadcast(whole.withColumnRenamed("group", top).drop("count")), top)
    for level in lower:
        own = moments.select(F.col("group").alias(level), *[F.col(c).alias(f"own_{c}") for c in moments.columns[1:]])
        result = result.join(broadcast_if_small(own), level, "left")
        count = F.coalesce("own_count", F.lit(0))
        share = count / (count + BORROWED)
        step = {a: F.coalesce(F.col(f"own_mean_{a}") - F.col(f"mean_{a}"), F.lit(0.0)) for a in names}
        result = result.select(
            *levels.columns, *[(F.col(f"mean_{a}") + share * step[a]).alias(f"mean_{a}") for a in names],
            *[(share * F.coalesce(f"own_cov_{a}_{b}", F.lit(0.0)) + (1 - share) * F.col(f"cov_{a}_{b}")
               + share * (1 - share) * step[a] * step[b]).alias(f"cov_{a}_{b}") for a, b in _pairs(names)])
    return result.withColumnRenamed(levels.columns[-1], "group")


def _estimates(table: DataFrame, names: list[str]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group, from its moments."""
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            before = [F.col(f"low_{a}_{c}") * F.col(f"low_{b}_{c}") for c in names[:j]]
            rest = reduce(lambda x, y: x - y, before, F.col(f"cov_{a}_{b}") + (FLOORS[a] ** 2 if a == b else 0.0))
            table = table.withColumn(f"low_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"low_{b}_{b}"))
    return table.select("group", *[c for c in table.columns if c.startswith(("mean_", "low_"))])


def _distances(rows: DataFrame, estimates: DataFrame, names: list[str]) -> DataFrame:
    """Add ``distance``: the Mahalanobis distance of each row from its group's centre."""
    kept = rows.columns
    joined = rows.join(broadcast_if_small(materialize(estimates)), "group", "left")
    for i, a in enumerate(names):
        solved = [F.col(f"low_{a}_{b}") * F.col(f"_z_{b}") for b in names[:i]]
        rest = reduce(lambda x, y: x - y, solved, F.col(a) - F.col(f"mean_{a}"))
        joined = joined.withColumn(f"_z_{a}", rest / F.col(f"low_{a}_{a}"))
    square = reduce(add, [F.col(f"_z_{a}") * F.col(f"_z_{a}") for a in names])
    return joined.select(*[c for c in kept if c != "distance"], F.sqrt(square).alias("distance"))


def _core(rows: DataFrame) -> DataFrame:
    """The share of each group's rows that lie nearest to its centre."""
    limits = rows.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
    return (rows.join(broadcast_if_small(materialize(limits)), "group")
            .where(F.col("distance") <= F.col("limit")).drop("limit"))


def robust_moments(rows: DataFrame, names: list[str]) -> DataFrame:
    """Number of core rows, mean and covariance of each ``group`` by its minimum covariance determinant.

    All starts of all groups take their concentration steps in the same passes over the rows.
    """
    starts = _starts(rows, names)
    rows = rows.select(*names, F.explode(F.array(
        *[F.concat(F.lit(f"{i} "), "group") for i in range(3)])).alias("group"))
    moments = starts
    for _ in range(STEPS):
        moments = materialize(_moments(_core(_distances(rows, _estimates(moments, names), names)), names))
    return materialize(_smallest(moments, names))


def judge_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                group_columns: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Return (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    distance, kept) for every row.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated 3-word windows.
    ``kept``: the base rules hold and the text lies within the distance limit of its group. Texts
    that fail the base rules take no part in the estimates. A null is a group value of its own. The
    estimate of a small group leans on the texts that share all but the last of ``group_columns``, and
    so on up to all texts. Repeated rows are judged one by one.
    """
    groups = {f"_group_{i}": F.col(name).cast("string") for i, name in enumerate(group_columns)}
    stats = text_statistics(docs.select(id_column, text_column, *[c.alias(n) for n, c in groups.items()]),
                            id_column, text_column, tuple(groups))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    vector = _vector()
    names = list(vector)
    # The keys of the groups that a text belongs to, from all texts down to its own kind.
    levels = {f"_level_{i}": F.concat(F.lit(f"{i} "), F.to_json(F.struct(*list(groups)[:i])) if i else F.lit(""))
              for i in range(len(groups) + 1)}
    stats = materialize(stats.withColumn("base_failed", failed).withColumns(levels).withColumns(vector).drop(*groups))
    judged = stats.where("not base_failed").select(*names, F.explode(F.array(*levels)).alias("group"))
    moments = robust_moments(judged, names)
    estimates = _estimates(_blended(moments, materialize(stats.select(*levels).distinct()), names), names)
    result = _distances(stats.withColumnRenamed(list(levels)[-1], "group"), estimates, names)
    near = F.coalesce(F.col("distance") <= FARTHEST, F.lit(True))
    return result.select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "distance", (~F.col("base_failed") & near).alias("kept"))
