"""Arrow UDF utilities for the few helpers that must run as Python on the executors."""

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Nested Python objects use far more memory than Arrow data, so each batch is converted in chunks of this size.
DECODE_BATCH_SIZE = 500


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def decoder_udf(
    decode: Callable[[bytes], tuple], schema: StructType
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that decodes each value of a binary column into a struct. Null is treated as empty bytes."""
    register_module_by_value(decode.__module__)
    arrow_type = to_arrow_type(schema)

    def decode_batch(values: pa.Array) -> pa.Array:
        chunks = (
            values.slice(i, DECODE_BATCH_SIZE).to_pylist()
            for i in range(0, len(values) + 1, DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                pa.array([decode(value or b"") for value in chunk], arrow_type)
                for chunk in chunks
            ]
        )

    return F.arrow_udf(decode_batch, schema)
