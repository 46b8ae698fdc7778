"""Distributed scoring of item bytes with a model the caller supplies.

The model is given as a *loader*: a picklable function returning a callable that maps a list of
``bytes`` to a 2-D array of probabilities. Each Python worker calls the loader once and keeps the
model for every batch it scores; rows travel to Python as Arrow batches, and the bytes do not come
back in the output. Scores are wide, so a worker scores and returns few items at a time, however many arrive together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

ModelLoader = Callable[[], Callable[[list], "object"]]

SCORED_ROWS = 250

_MODELS: dict = {}


def _model_for(loader: ModelLoader, call: str):
    # one model per worker process: that of the latest call
    if call not in _MODELS:
        _MODELS.clear()
        _MODELS[call] = loader()
    return _MODELS[call]


def score_table(scored: DataFrame, model: str) -> DataFrame:
    """Inference results in the layout of ``class_scores``, so that they can drive every query on scores."""
    probabilities = F.col("probabilities").cast("array<float>").alias("probabilities")
    return scored.select("item_id", F.lit(model).alias("model"), F.current_timestamp().alias("scored_at"), probabilities)


def batch_inference(
    items: DataFrame,
    loader: ModelLoader,
    keep: tuple[str, ...] = ("item_id", "path"),
    content: str = "content",
    rows: int = SCORED_ROWS,
) -> DataFrame:
    """(keep..., probabilities array<double>) for every row of ``items``, scored from its bytes, at most ``rows`` in one call."""
    import numpy as np
    import pyarrow as pa

    from tagsight.session import ship_package

    ship_package(items.sparkSession)
    out_schema = StructType(
        [*(StructField(c, items.schema[c].dataType if c in items.columns else StringType()) for c in keep),
         StructField("probabilities", ArrayType(DoubleType()))]
    )

    call = uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model_for(loader, call)
        for batch in batches:
            for begin in range(0, batch.num_rows, rows):
                some = batch.slice(begin, rows)
                found = np.asarray(model(some.column(content).to_pylist()), dtype="float64")
                ends = pa.array(np.arange(len(found) + 1, dtype="int32") * found.shape[1])
                scores = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*(some.column(c) for c in keep), scores], [*keep, "probabilities"])

    return items.select(*keep, F.col(content)).mapInArrow(score, out_schema)
