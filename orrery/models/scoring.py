"""Scoring with models trained outside the cluster.

:func:`score_batches` wraps a predict function factory with
``pyspark.ml.functions.predict_batch_udf``: each Python worker builds the
model once (loading it from wherever it was saved) and then scores Arrow
batches of rows, so the model is never shipped with every row and the data
never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOP_K_TYPE = T.StructType([
    T.StructField("top_ids", T.ArrayType(T.IntegerType())),
    T.StructField("top_probs", T.ArrayType(T.DoubleType())),
])


def score_batches(df: DataFrame, make_predict_fn: Callable, input_col: str, input_len: int,
                  return_type: T.DataType = TOP_K_TYPE, batch_size: int = 4096, out_col: str = "scored") -> DataFrame:
    """Add ``out_col`` with the model's output for every row, scored in batches.

    ``make_predict_fn()`` returns ``predict(inputs: np.ndarray) -> dict | np.ndarray``
    for an ``(batch, input_len)`` array; it runs once per Python worker."""
    udf = predict_batch_udf(make_predict_fn, return_type=return_type, batch_size=batch_size,
                            input_tensor_shapes=[[input_len]])
    return df.withColumn(out_col, udf(F.col(input_col)))


def next_token_distributions(examples: DataFrame, make_predict_fn: Callable, length: int = 10,
                             batch_size: int = 4096) -> DataFrame:
    """Score word examples ``(doc_id, pos, context, target)`` with a next-token
    model: ``(doc_id, pos, target, top_ids, top_probs, target_prob)``, where
    ``target_prob`` is the probability given to the true next token when it is
    among the model's top ids.

    Spark keeps the input row of each example while Python scores it, and spills what does not fit.  An example
    cut from a longer array would keep all of that array, so each is first copied into a row of its own."""
    own = F.array(F.struct("doc_id", "pos", "target", F.col("context").cast("array<float>").alias("_ctx")))
    scored = score_batches(examples.select(F.inline(own)), make_predict_fn, "_ctx", length, batch_size=batch_size)
    hit = F.array_position(F.col("scored.top_ids"), F.col("target"))
    target_prob: Column = F.when(hit > 0, F.element_at(F.col("scored.top_probs"), hit.cast("int")))
    return scored.select("doc_id", "pos", "target", F.col("scored.top_ids").alias("top_ids"),
                         F.col("scored.top_probs").alias("top_probs"), target_prob.alias("target_prob"))
