"""Results that a vectorised function computes for each row, beside the row's other columns."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def with_results(docs: DataFrame, inputs: Sequence[Column], run: Callable[[Batches], Batches],
                 results: Mapping[str, str], without: str) -> DataFrame:
    """``docs`` with the columns ``results`` (name to type) in place of column ``without``.

    ``run`` gets batches of the row's other columns, packed as one column, and ``inputs``. It returns
    the packed column as it came, and the results. A column named like a result is replaced.
    """
    others = [c for c in docs.columns if c.lower() not in {without.lower(), *results}]
    row = F.struct(F.lit(0).alias("none"), *[docs[c].alias(f"c{n}") for n, c in enumerate(others)])
    packed = docs.select(row.alias("row"), *[x.alias(f"input{n}") for n, x in enumerate(inputs)])
    made = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in results.items()))
    return packed.mapInArrow(run, StructType([packed.schema["row"], *made])).select(
        *[F.col("row")[f"c{n}"].alias(c) for n, c in enumerate(others)], *results)
