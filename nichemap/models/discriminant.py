"""A first classification layer for an encoder, from one pass over the training rows.

Under a random head, the first steps of fine-tuning pull the encoder towards directions that mean nothing, and undo what
it knows (Kumar et al., 2022). So the head starts as the linear discriminant of the encoder's own text vectors.

That needs only their sums and products. Each task sends on one matrix of those, as integers, so neither the layout of
the rows nor a retried task changes the head.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nichemap.models.epochs import target_matrix
from nichemap.models.transformer import Transformer
from nichemap.models.workers import broadcast_loader

# Embeddings are quantised to this step. They are normalised, so a batch's products stay exact in double precision.
_QUANTIZATION_STEP = 2.0**-12

# Fraction of the mean variance added to the covariance diagonal, so that low-variance directions do not dominate.
RIDGE = 0.3
# Pseudo-count that shrinks each label's mean towards the global mean, which reduces noise for rare labels.
AVERAGE_ROWS = 10


def fit_new_labels(
    model: Transformer, examples: DataFrame, multi_label: bool
) -> Transformer:
    """Fit LDA weights for each label whose head weights are all zero. Other labels and the encoder are unchanged.

    `examples` must be non-empty, with token ids in `input` and label ids in `targets`. Biases are set so that the
    mean embedding is assigned each label's prior probability. A label with no examples only gets a low bias.
    """
    tensors = model.tensors()
    width = model.architecture.width
    is_new = ~tensors["head.weight"].any(axis=0)
    if not is_new.any():
        return model
    cross_products, (totals,), label_sums = np.vsplit(
        _moments(model, examples), [width, width + 1]
    )
    row_count = totals[-1]
    label_counts = label_sums[:, -1]
    mean = totals[:-1] / row_count
    covariance = cross_products[:, :-1] / row_count - np.outer(mean, mean)
    mean_offsets = (label_sums[:, :-1].T - np.outer(mean, label_counts)) / (
        label_counts + AVERAGE_ROWS
    )

    ridge = max(RIDGE * covariance.trace() / width, _QUANTIZATION_STEP**2)
    weights = np.linalg.solve(covariance + ridge * np.eye(width), mean_offsets)
    priors = (label_counts + 1) / (row_count + 2)
    bias = np.log(priors / (1 - priors) if multi_label else priors) - mean @ weights
    for name, fitted in (("head.weight", weights), ("head.bias", bias)):
        tensors[name] = np.where(
            is_new, fitted.astype(model.weights.dtype), tensors[name]
        )
    return Transformer.of_tensors(model.architecture, tensors)


def _moments(model: Transformer, examples: DataFrame) -> np.ndarray:
    """Sum the outer product of (embedding, 1, targets) and (embedding, 1) over all rows."""
    get_model = broadcast_loader(lambda: model)
    architecture = model.architecture
    shape = (architecture.width + 1 + architecture.labels, architecture.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in filter(len, batches):
            targets = target_matrix(
                pa.chunked_array([batch["targets"]]), architecture.labels
            )
            terms = np.rint(
                np.column_stack(
                    [get_model().vectors(batch["input"]), np.ones(len(batch)), targets]
                )
                / _QUANTIZATION_STEP
            )
            total += (terms.T @ terms[:, : shape[1]]).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    partial_sums = examples.select("input", "targets").mapInArrow(
        sum_partition, "cell long, total long"
    )
    totals = partial_sums.groupBy("cell").agg(
        F.sum(col("total").cast("decimal(28, 0)")).cast("double").alias("total")
    )
    return (
        totals.toArrow().sort_by("cell")["total"].to_numpy().reshape(shape)
        * _QUANTIZATION_STEP**2
    )
