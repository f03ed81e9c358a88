"""From a row's logits, one `array<double>` in label order, to probabilities and predictions."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_position,
    exp,
    expr,
    get,
    greatest,
    lit,
    ln,
    log1p,
    rint,
    transform,
    when,
    zip_with,
)

from nichemap.functions.columns import ColumnOrName, as_column, let

_MEAN_PRECISION = 1e9


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _sum_shifted_exp(logits: ColumnOrName, max_logit: Column) -> Column:
    """Sum exp(logit - max_logit) over the logits. Subtracting the maximum prevents overflow."""
    return aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit))


def softmax(logits: ColumnOrName) -> Column:
    """Convert logits to probabilities that sum to 1."""

    def normalize(max_logit: Column) -> Column:
        return let(
            _sum_shifted_exp(logits, max_logit),
            lambda total: transform(logits, lambda x: exp(x - max_logit) / total),
        )

    return let(array_max(logits), normalize)


def sigmoid(logits: ColumnOrName) -> Column:
    """Convert each logit to an independent score between 0 and 1."""
    return transform(logits, lambda logit: 1 / (1 + exp(-logit)))


def argmax(scores: ColumnOrName) -> Column:
    """Return the label id with the highest score, breaking ties by lowest id."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def top_probability(logits: ColumnOrName) -> Column:
    """Return the maximum softmax probability."""
    return let(
        array_max(logits), lambda max_logit: 1 / _sum_shifted_exp(logits, max_logit)
    )


def indices_meeting_threshold(scores: ColumnOrName, threshold: float) -> Column:
    """Return the label ids that score at least `threshold`, in ascending order."""
    return array_compact(
        transform(scores, lambda score, index: when(score >= threshold, index))
    )


def log_loss(logits: ColumnOrName, true_id: ColumnOrName) -> Column:
    """Return the negative natural log of the true label's probability. The result is finite for any logits."""
    return (
        array_max(logits)
        - get(logits, as_column(true_id))
        - ln(top_probability(logits))
    )


def binary_log_loss(logits: ColumnOrName, true_ids: ColumnOrName) -> Column:
    """Return the binary cross-entropy of the `sigmoid` scores, summed over all labels."""
    softplus = transform(
        logits, lambda logit: greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit)))
    )
    return _array_sum(softplus) - _array_sum(
        transform(true_ids, lambda index: get(logits, index))
    )


def vector_sum(element_sql: str, size: int) -> Column:
    """Aggregate rows into an array whose entry k is the sum of `element_sql` with {k} substituted."""
    sums = (f"sum({element_sql.format(k=k)})" for k in range(size))
    return expr(f"array({', '.join(sums)})")


def mean_logits(*logits: ColumnOrName) -> Column:
    """Average each label's logit across several models (soft voting).

    Means are rounded to nine decimals so floating-point error does not break ties, e.g. 0.1 + 0.2 vs 0.3 + 0.0.
    """
    sums = reduce(lambda left, right: zip_with(left, right, lambda x, y: x + y), logits)
    return transform(
        sums,
        lambda total: rint(total * (_MEAN_PRECISION / len(logits))) / _MEAN_PRECISION,
    )
