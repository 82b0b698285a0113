"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees grown on labelled statistics yield conjunctive rules, a lasso-penalised
logistic regression weighs them, and the rules of non-zero weight are compiled into one
Spark column expression over the text.  Scoring is a plain projection or filter: it needs no
shuffle, no stored model and no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from runlake.functions.bind import let

Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold


def text_statistics(text: Column) -> Column:
    """Statistics of a whole text as a struct of doubles; null counts as empty, and every value is finite."""
    text = F.coalesce(text, F.lit(""))

    def share(others: str) -> Column:
        """Share of the characters that is left without runs of ``others``."""
        return F.length(F.regexp_replace(text, others, "")) / F.greatest(F.length(text), F.lit(1))

    def of_words(words: Column) -> Column:
        n, distinct = F.size(words).cast("double"), F.size(F.array_distinct(words)).cast("double")
        return F.struct(
            share(r"[^\p{Lu}]+").alias("upper_share"),
            share(r"[\p{L}\p{N}\s.,]+").alias("sign_share"),
            share(r"[^0-9]+").alias("digit_share"),
            (distinct / n).alias("distinct_share"),
            # Stays level as texts grow longer, which the plain share does not.
            (F.log1p(distinct) / F.log1p(n)).alias("log_distinct_share"),
            (F.length(text) / n).alias("word_length"),
            F.log1p(n).alias("log_words"))

    return let(F.split(F.trim(text), r"\s+"), of_words)


def rule_holds(statistics: Column, conditions: tuple[Condition, ...]) -> Column:
    holds = F.lit(True)
    for name, sign, threshold in conditions:
        holds = holds & (statistics[name] <= threshold if sign == "<=" else statistics[name] > threshold)
    return holds


@dataclass(frozen=True)
class RuleModel:
    """An intercept and weighted rules, each a conjunction of conditions."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self, text: Column) -> Column:
        """Probability of label 1, between 0 and 1, as one expression that reads the text's statistics once."""
        def total(statistics: Column) -> Column:
            weights = [F.when(rule_holds(statistics, c), F.lit(w)).otherwise(F.lit(0.0)) for w, c in self.rules]
            return sum(weights, F.lit(self.intercept))

        return 1 / (1 + F.exp(-let(text_statistics(text), total)))


def tree_rules(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """The path to every node below the root, read from a tree's printed form.

    Each ``If`` or ``Else`` line holds one condition and is indented by its depth.
    """
    rules, path = [], []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [(depth, c) for depth, c in path if depth < len(found[1])]
            path.append((len(found[1]), (names[int(found[2])], found[3], float(found[4]))))
            rules.append(tuple(c for _, c in path))
    return rules


def train_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Fits the ensemble on ``labelled``: ``statistics`` and ``label`` (0 or 1).

    Without labelled rows the score is 0.5 everywhere; with a single label it is that label's.
    """
    rows = labelled.filter("label IS NOT NULL").select(F.col("label").cast("double").alias("label"), "statistics").repartition(4).cache()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        rows.unpersist()
        return RuleModel({0.0: -10.0, 1.0: 10.0}.get(next(iter(counts), None), 0.0), ())
    names = rows.schema["statistics"].dataType.names
    features = rows.select("label", array_to_vector(F.array(*[F.col("statistics")[n] for n in names])).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed).fit(features)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString, names)})
    if not rules:  # the statistics tell the labels in no way apart
        rows.unpersist()
        return RuleModel(10.0 if counts[1.0] > counts[0.0] else -10.0, ())
    held = [rule_holds(F.col("statistics"), r).cast("double") for r in rules]
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        rows.select("label", array_to_vector(F.array(*held)).alias("features")))
    rows.unpersist()
    weighed = zip(lasso.coefficients.toArray().tolist(), rules, strict=True)
    return RuleModel(float(lasso.intercept), tuple((w, r) for w, r in weighed if w))


def train_on_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       max_rows: int = 20_000, seed: int = 7) -> RuleModel:
    """Learns from at most ``max_rows`` random rows of ``labels`` (``id_col``, ``label`` 0 or 1) and their texts.

    Labels without a document are ignored, and so are other columns.  Repeated ids count each time.
    """
    total = labels.count()
    drawn = labels.select(F.col(id_col).alias("id"), "label")
    if total > max_rows:
        drawn = drawn.sample(0.95 * max_rows / total, seed).limit(max_rows)
    # At most max_rows pairs of numbers are broadcast; only their documents' statistics are computed.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    return train_rules(texts.select("label", text_statistics(F.col("text")).alias("statistics")))
