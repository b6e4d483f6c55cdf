"""A quality classifier made of rules that run as Spark column expressions.

Plain statistics of a text (its share of capitals, of symbols, of repeated
words, ...) are computed in one pass.  Small decision trees fitted on labelled
texts supply rules: each path from a root is a conjunction of comparisons, such
as "many symbols and few distinct words".  A logistic regression with an L1
penalty gives most of them no weight; the rest make a score that anyone can
read, and that runs without Python or a model server.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.common import SPACE, as_row, stored

#: Labelled texts used for fitting, at most; more would hardly change so small a model.
FIT_ROWS = 20_000

_NUMBER = r"-?[0-9.]+(?:E-?[0-9]+)?"
_STEP = re.compile(rf"^\s*(If|Else) \(feature ([0-9]+) (<=|>) ({_NUMBER})\)$")


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; all are 0 for a missing or empty text."""
    text = F.coalesce(text, F.lit(""))
    size = F.char_length(text)
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    n_words = F.size(words)

    def part(characters: str) -> Column:
        """The share of characters that are in a set."""
        return _ratio(size - F.char_length(F.regexp_replace(text, f"[{characters}]+", "")), size)

    return {
        "log_words": F.log1p(n_words.cast("double")),
        "word_length": _ratio(size, n_words),
        "capitals": part(r"\p{Lu}"),
        "digits": part("0-9"),
        "symbols": part(r"#$%&*+<=>@\\^_`{|}~\[\]"),
        "marks": part("!?"),
        "stops": part(".,;:"),
        "breaks": part(r"\n"),
        # On a log scale, since a long text repeats common words without being dull.
        "variety": _ratio(F.log1p(F.size(F.array_distinct(words))), F.log1p(n_words)),
    }


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0).cast("double")


@dataclass(frozen=True)
class Rule:
    """Comparisons that must all hold: (statistic, whether it must be above, limit)."""

    tests: tuple[tuple[str, bool, float], ...]

    def holds(self) -> Column:
        found = F.lit(True)
        for name, above, limit in self.tests:
            found = found & ((F.col(name) > limit) if above else (F.col(name) <= limit))
        return found


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights; the score of a text is their logistic sum."""

    base: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The score, 0 to 1, over columns named like the statistics."""
        total = F.lit(self.base)
        for rule, weight in self.rules:
            total = total + F.when(rule.holds(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path below a root in Spark's printed form of a tree ensemble, once each."""
    rules: dict[Rule, None] = {}
    path: list[tuple[str, bool, float]] = []
    for line in description.splitlines():
        if line.strip().startswith("Tree "):
            base = len(line) - len(line.lstrip()) + 2
        if step := _STEP.match(line):
            depth = len(line) - len(line.lstrip()) - base
            del path[depth:]
            path.append((names[int(step[2])], step[3] == ">", float(step[4])))
            rules[Rule(tuple(sorted(set(path))))] = None
    return list(rules)


def fit_rules(labelled: DataFrame, names: list[str], label_col: str = "label", trees: int = 24, depth: int = 3, penalty: float = 0.0001, seed: int = 7) -> RuleEnsemble:
    """Fit an ensemble on a table of statistics and 0/1 labels.

    Needs both labels; with fewer, the score is the share of label 1 (a half
    without any rows).
    """
    rows = stored(labelled.select(*names, F.col(label_col).cast("double").alias("label")).where("label is not null"))
    seen = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    good, n = seen.get(1.0, 0), sum(seen.values())
    if len(seen) < 2:
        return RuleEnsemble({0: 0.0}.get(n, 20.0 if good else -20.0), ())
    whole = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("features", "label")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=seed, featureSubsetStrategy="onethird").fit(whole)
    rules = tree_rules(forest.toDebugString, names)
    held = [f"rule{i}" for i in range(len(rules))]
    table = rows.select("label", *[r.holds().cast("double").alias(h) for r, h in zip(rules, held)])
    table = stored(VectorAssembler(inputCols=held, outputCol="features").transform(table).select("features", "label"))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=100, standardization=False).fit(table)
    weights = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleEnsemble(float(lasso.intercept), tuple(weights))


def learn_quality(
    docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", fit_rows: int = FIT_ROWS
) -> RuleEnsemble:
    """Rules learned from labelled texts.

    ``labels`` holds ``id_col`` and ``label_col`` (1 good, 0 bad, null unknown) for some rows; of
    several labels for one document the lowest counts.  Rows where ``held_out``, an
    expression over ``doc_id``, is true are never learned from.  Of the other documents up to
    ``fit_rows`` are used, chosen by a hash of the id, and only their texts are looked at.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("doc_id")).agg(F.min(label_col).alias("label"))
    ids = docs.select(F.col(id_col).alias("doc_id")).where(~F.coalesce(held_out, F.lit(False))).distinct()
    chosen = stored(ids.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = texts.dropDuplicates(["doc_id"])
    statistics = text_statistics(F.col("text"))
    return fit_rules(texts.select(*[c.alias(k) for k, c in statistics.items()], "label"), list(statistics))


def score_quality(
    docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", fit_rows: int = FIT_ROWS
) -> DataFrame:
    """Score texts by what labelled ones have in common: see :func:`learn_quality`.

    Returns ``doc_id``, ``held_out`` and ``score``, one row for each row of ``docs``; other
    columns are left out, and only the text bears on the score.  Missing texts count as
    empty and are scored like others.
    """
    model = learn_quality(docs, labels, held_out, id_col, text_col, label_col, fit_rows)
    statistics = [c.alias(k) for k, c in text_statistics(F.col(text_col)).items()]
    own = docs.select(F.col(id_col).alias("doc_id"), *statistics)
    return own.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score().alias("score"))


def keep_good(docs: DataFrame, model: RuleEnsemble, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose own text scores ``least`` or more, with all their columns."""
    statistics = [c.alias(k) for k, c in text_statistics(F.col(text_col)).items()]
    # A filter would be moved below the statistics, and compute them again for every rule.  It isn't
    # moved below a running number.
    rows = docs.select(as_row(docs), *statistics, F.monotonically_increasing_id().alias("_number"))
    return rows.where((model.score() >= least) & (F.col("_number") >= 0)).select("_row.*")
