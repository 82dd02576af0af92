"""URL filtering with rules and logistic regression on hashed character n-grams, using only built-in Spark functions.

Matching rules take precedence, and the model classifies the remaining URLs. It is trained on a table of labelled
URLs, with one aggregation per iteration to compute the loss and gradient. The weights are embedded in the query
plan as a literal, so inference is a projection with no join or shuffle.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    log1p,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    translate,
    when,
)

from kinledger.llm.expressions import let, sanitise_text
from kinledger.llm.rows import bounded_sample
from kinledger.sources.storage import materialize

NGRAM_LENGTHS = (3, 4, 5)
# The weight vector has one entry per hash bucket, followed by the intercept.
NUM_BUCKETS = 2**14
MAX_TRAINING_URLS = 5_000
RIDGE, MOST_STEPS, LEAST_GRADIENT = 1e-4, 20, 1e-3


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, applied to paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host (with ASCII letters lowercased) and the path from a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``; the path runs from there to ``?`` or ``#``.
    """
    host, path = (
        regexp_extract(sanitise_text(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias(
        "path"
    )


def train_url_model(
    labelled_df: DataFrame,
    url_column: str = "url",
    label_column: str = "blocked",
    most_urls: int = MAX_TRAINING_URLS,
) -> np.ndarray:
    """Train on at most ``most_urls`` distinct URLs with balanced class weights, and return the model weights.

    Rows with a null URL or label are ignored, and conflicting labels for a URL are averaged into a soft label.
    Returns all-zero weights unless both classes are present.
    """
    raw_labels = labelled_df.select(
        col(url_column).alias("url"), col(label_column).cast("boolean").alias("label")
    )
    urls = (
        raw_labels.dropna()
        .groupBy("url")
        .agg(avg(col("label").cast("double")).alias("label"))
    )
    sample = bounded_sample(urls, "url", most_urls).select(
        "label", *parse_host_and_path("url")
    )
    examples = materialize(
        sample.select("label", _hash_ngram_features().alias("features"))
    )
    label, margin = col("label"), col("margin")
    num_blocked, num_allowed = examples.agg(F.sum(label), F.sum(1 - label)).first()
    if not num_blocked or not num_allowed:
        return np.zeros(NUM_BUCKETS + 1)

    blocked_weight = label / (2 * num_blocked)
    allowed_weight = (1 - label) / (2 * num_allowed)
    loss = blocked_weight * _softplus(-margin) + allowed_weight * _softplus(margin)
    error = allowed_weight * _sigmoid(margin) - blocked_weight * _sigmoid(-margin)
    is_intercept = col("feature") == NUM_BUCKETS
    feature_value = when(is_intercept, 1.0).otherwise(1 / sqrt(size("features")))
    aggs = F.sum(error * feature_value).alias("slope"), F.sum(
        when(is_intercept, loss).otherwise(0.0)
    ).alias("loss")

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scored_df = examples.withColumn("margin", _margin(col("features"), weights))
        exploded_df = scored_df.withColumn(
            "feature", explode(array_append("features", NUM_BUCKETS))
        )
        features, gradients, losses = map(
            np.array, zip(*exploded_df.groupBy("feature").agg(*aggs).collect())
        )
        l2_gradient = RIDGE * np.append(weights[:-1], 0)
        return (
            losses.sum() + l2_gradient @ weights / 2,
            np.bincount(features, gradients) + l2_gradient,
        )

    return _minimise_lbfgs(objective, np.zeros(NUM_BUCKETS + 1))


def classify_urls(
    pages: DataFrame,
    weights: np.ndarray,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` for each row.

    The longest matching rule determines the verdict, with block rules taking precedence on ties. If no rule matches,
    ``rule`` is null and the URL is blocked when its score exceeds ``threshold``. A URL that is null or has no ``://``
    gets an empty host and path; long URLs are not truncated. IDs pass through unchanged, and rows are not deduplicated.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed_df = pages.select(
        col(id_column).alias("page_id"), *parse_host_and_path(url_column)
    )
    scored_df = parsed_df.withColumn(
        "block_score",
        _sigmoid(
            let(_hash_ngram_features(), lambda features: _margin(features, weights))
        ),
    )
    prediction = when(col("block_score") > threshold, "block").otherwise("allow")
    return scored_df.select(
        *parsed_df.columns,
        best_match[0].alias("rule"),
        coalesce(best_match[1], prediction).alias("verdict"),
        "block_score",
    )


def _hash_ngram_features() -> Column:
    """Return the distinct n-gram hash buckets of ``host`` and ``path``, padded with boundary markers. Never empty."""

    def hash_ngrams(column: str, length: int) -> Column:
        padded = concat(lit("^^"), col(column), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(column), ngram), lit(NUM_BUCKETS))
        )

    return array_distinct(
        concat(
            *(
                hash_ngrams(column, n)
                for column in ("host", "path")
                for n in NGRAM_LENGTHS
            )
        )
    )


def _margin(features: Column, weights: np.ndarray) -> Column:
    """Compute the log-odds of blocking from the L2-normalised feature vector."""
    # Passing the weights as JSON sends them to the JVM in one call; the optimizer constant-folds them into an array.
    weight_array = from_json(
        lit(json.dumps(weights.round(6).tolist())), "array<double>"
    )
    total = let(
        weight_array,
        lambda lookup: aggregate(
            features, lit(0.0), lambda acc, bucket: acc + lookup[bucket]
        ),
    )
    return float(weights[NUM_BUCKETS]) + total / sqrt(size(features))


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _softplus(value: Column) -> Column:
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS, which needs far fewer Spark jobs than gradient descent.

    The step size is halved whenever a step fails to reduce the loss.
    """
    loss, gradient = objective(weights)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    step_size = 1.0
    scale = 1 / max(np.linalg.norm(gradient), LEAST_GRADIENT)
    for _ in range(MOST_STEPS):
        if np.linalg.norm(gradient) < LEAST_GRADIENT:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        direction = scale * direction
        for step, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
            )

        step = step_size * direction
        new_loss, new_gradient = objective(weights + step)
        if new_loss < loss:
            grad_delta = new_gradient - gradient
            history.append((step, grad_delta))
            weights = weights + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
            scale = step @ grad_delta / (grad_delta @ grad_delta)
        else:
            step_size /= 2
    return weights
