"""Helpers for running Python functions over size-bounded text batches in Spark tasks."""

from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the text; this keeps them close to CPU cache size.
SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit.

    Batches are copied several times in transit, so Spark's 64 MB default uses hundreds of MB per task.
    """
    spark.conf.set(
        _MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, "8000000")
    )


def clean_text(text: Column | str) -> Column:
    """Prepare text for UDFs by replacing invalid UTF-8 and converting nulls to empty strings."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of whole texts, each at most ``max_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)])]


def map_texts(
    func: Callable[[pa.Array], Mapping], schema_ddl: str, text: Column | str
) -> Column:
    """Apply ``func`` to each slice of texts and return a struct column matching ``schema_ddl``."""
    limit_arrow_batch_size(SparkSession.active())
    schema = arrow_schema(schema_ddl)

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(texts[chunk]), schema)
            for chunk in slice_by_bytes(texts)
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and run it twice.
    return F.arrow_udf(process_batch, schema_ddl).asNondeterministic()(clean_text(text))


def cache_per_worker(factory: Callable, *args: object) -> Callable:
    """Broadcast plain ``args`` and return a getter that calls ``factory(*args)`` once per worker.

    Python workers retain broadcast values between tasks, so the object cached there is reused.
    """
    broadcast_state = SparkSession.active().sparkContext.broadcast({"arguments": args})

    def get_or_create():
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
