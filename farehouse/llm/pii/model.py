"""Gradient-boosted trees that separate PII from false matches, with calibrated thresholds.

The trees are trained with MLlib and compiled to a single SQL expression, so candidates are scored
within their document's row and no shuffle is needed to join them back.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from farehouse.llm.columns import sanitize_text
from farehouse.llm.pii.candidates import extract_candidate_spans
from farehouse.llm.pii.examples import generate_examples
from farehouse.llm.pii.kinds import ENTITY_TYPES
from farehouse.storage.scratch import materialize

MAX_EXAMPLES = 10_000

# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
FALSE_NEGATIVE_COST = 3.0

# Subsample features at each split to avoid overfitting to an artifact of the training examples.
_GBT_PARAMS = {
    "maxIter": 24,
    "maxDepth": 7,
    "stepSize": 0.3,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.6",
    "seed": 1,
}
_NUM_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """A ``probability`` SQL expression over ``candidate.features`` and per-type ``thresholds``."""

    probability: str
    thresholds: tuple[float, ...]


@lru_cache(maxsize=1)
def default_model(spark: SparkSession) -> SpanModel:
    """Return a corpus-independent model, fitted once per session on synthetic examples."""
    return fit_span_model(generate_examples(spark, MAX_EXAMPLES))


def fit_span_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> SpanModel:
    """Fit a span classifier on at most ``max_examples`` rows, sampled by hash.

    Each row has a ``text`` and its ground-truth ``spans``, each with a ``kind`` (the entity type
    name), a ``start`` and an ``end``. Three quarters of the texts train the trees. The rest are
    held out to calibrate margins into probabilities (Platt scaling) and to select, per entity type,
    the threshold that minimizes the total cost of false negatives and false positives.
    """
    sample_df = examples.orderBy(xxhash64("text")).limit(max_examples)
    labelled_df = materialize(_label_candidates(sample_df), "span-examples")
    train_df = labelled_df.where("fold > 0")
    holdout_df = labelled_df.where("fold = 0")
    if holdout_df.select("label").distinct().count() < 2:
        raise ValueError("the examples need both personal data and look-alikes")

    features_df = train_df.select(
        "label", array_to_vector("candidate.features").alias("features")
    )
    gbt_model = GBTClassifier(**_GBT_PARAMS).fit(features_df)
    ensemble_sql = " + ".join(
        f"{weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    margins_df = holdout_df.select(
        "label", "candidate.span.kind", expr(ensemble_sql).alias("margin")
    )
    margins_df = materialize(margins_df, "span-margins")
    platt_model = LogisticRegression(regParam=1e-3, maxIter=15).fit(
        margins_df.withColumn("features", array_to_vector(array("margin")))
    )
    (slope,) = platt_model.coefficients.toArray().tolist()

    def calibrate(margin_sql: str) -> str:
        return f"1 / (1 + exp(-({platt_model.intercept!r}D + {slope!r}D * ({margin_sql}))))"

    scored_rows = margins_df.withColumn(
        "probability", expr(calibrate("margin"))
    ).collect()
    rows_by_type = (
        [row for row in scored_rows if row.kind == i] for i in range(len(ENTITY_TYPES))
    )
    return SpanModel(
        calibrate(ensemble_sql),
        tuple(_select_threshold(rows, false_negative_cost) for rows in rows_by_type),
    )


def _label_candidates(examples: DataFrame) -> DataFrame:
    candidate_span = col("candidate.span")
    entity_name = lit([entity.name for entity in ENTITY_TYPES])[candidate_span["kind"]]
    is_pii = exists(
        "spans",
        lambda true_span: (true_span["kind"] == entity_name)
        & (true_span["start"] == candidate_span["start"])
        & (true_span["end"] == candidate_span["end"]),
    )
    candidates_df = examples.withColumn(
        "candidate", explode(extract_candidate_spans(sanitize_text("text")))
    )
    return candidates_df.select(
        "candidate",
        coalesce(is_pii, lit(False)).cast("double").alias("label"),
        pmod(F.hash("text"), lit(_NUM_FOLDS)).alias("fold"),
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert an MLlib tree dump ("If (feature 3 <= 0.5)", "Else ...", "Predict: 1") to SQL."""
    tokens = next(lines).strip(" )").split()
    if tokens[0] == "Predict:":
        return f"{tokens[1]}D"
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(candidate.features[{tokens[2]}] <= {tokens[4]}D, {left_sql}, {_tree_to_sql(lines)})"


def _select_threshold(scored_rows: Sequence[Row], false_negative_cost: float) -> float:
    """Return the lowest-cost threshold, breaking ties toward the theoretical break-even point."""
    break_even = 1 / (1 + false_negative_cost)

    def cost(threshold: float) -> tuple[float, float]:
        misclassified = (
            row
            for row in scored_rows
            if (row.probability >= threshold) != bool(row.label)
        )
        return sum(
            false_negative_cost if row.label else 1 for row in misclassified
        ), abs(threshold - break_even)

    return min([break_even, *(step / 20 for step in range(1, 20))], key=cost)
