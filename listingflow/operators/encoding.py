"""Dense integer codes for string identifiers, assigned without a single-task step.

A code is a value's 0-based rank: most frequent value first, ties by value in
code-point order (the order ``StringIndexer`` uses by default). Rather than
collecting the labels on the driver or numbering rows with a global window (one
task), the values are range-partitioned in that order, numbered within each
partition, and offset by the sizes of the partitions before them. The numbered
table is written once to the shared checkpoint folder, so sampled range bounds
cannot change between the actions that read it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.sources.scratch import materialize, materialize_by

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   num_partitions: int | None = None, by: str | None = None) -> DataFrame:
    """Add ``name``: the row's dense 0-based position in the total order ``order``.

    ``order`` must be a total order over the rows (ties would be numbered
    arbitrarily). The per-partition offsets table has one row per range partition,
    so broadcasting it is bounded by the partition count, not by the data. The numbered
    rows are stored so that grouping and joining them by column ``by`` needs no shuffle.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_row_id", F.monotonically_increasing_id()))
    numbered = materialize_by(numbered, by, "positions") if by else materialize(numbered, "positions")
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (numbered.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn(name, F.col("_start") + F.col("_row_id").bitwiseAND(F.lit(_LOCAL_MASK)))
            .drop("_row_id", "_part", "_start"))


def with_arrivals(df: DataFrame, group: str, name: str = "position") -> DataFrame:
    """Add ``name``: the row's dense 0-based position among the rows with its value of ``group``, in input order.

    Rows stay in their tasks, where each group's rows are put side by side. Only the number of rows of
    each group in each task is gathered, and broadcast.
    """
    arrived = df.withColumn("_arrival", F.monotonically_increasing_id()).sortWithinPartitions(group, "_arrival")
    numbered = materialize(arrived.drop("_arrival").withColumn("_row_id", F.monotonically_increasing_id()), "arrivals")
    task = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    runs = numbered.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(
        F.min("_row_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("_group", "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (numbered.join(F.broadcast(starts), (F.col(group) == F.col("_group")) & (task == F.col("_task")))
            .withColumn(name, F.col("_row_id") + F.col("_shift")).drop("_row_id", "_group", "_task", "_shift"))


def fit_index(df: DataFrame, col: str, num_partitions: int | None = None) -> DataFrame:
    """Dictionary ``(value, code, rows)`` for the non-null values of ``col``.

    ``rows`` counts the rows holding the value; codes are dense, most frequent
    first, ties by value. Values are whole cells: nothing is split or trimmed.
    """
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    coded = with_positions(counts, [F.col("rows").desc(), F.col("value").asc()], "code", num_partitions)
    return coded.select("value", F.col("code").cast("int").alias("code"), "rows")


def fit_indexes(df: DataFrame, cols, num_partitions: int | None = None) -> dict[str, DataFrame]:
    """Dictionaries for several columns at once: ``{col: (value, code, rows)}``.

    All columns are numbered in a single range-partitioned pass ordered by
    ``(column, rows desc, value)``; each code is the position minus the first
    position of its column (a table with one row per column, broadcast).
    """
    counts = None
    for c in cols:
        one = (df.where(F.col(c).isNotNull())
               .groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(c).alias("_kind"), "value", "rows"))
        counts = one if counts is None else counts.unionByName(one)
    order = [F.col("_kind").asc(), F.col("rows").desc(), F.col("value").asc()]
    numbered = with_positions(counts, order, "_pos", num_partitions, by="value")
    firsts = F.broadcast(numbered.groupBy("_kind").agg(F.min("_pos").alias("_first")))
    coded = numbered.join(firsts, "_kind").select(
        "_kind", "value", (F.col("_pos") - F.col("_first")).cast("int").alias("code"), "rows")
    return {c: coded.where(F.col("_kind") == c).drop("_kind") for c in cols}


def extend_index(dictionary: DataFrame, df: DataFrame, col: str,
                 num_partitions: int | None = None) -> DataFrame:
    """Keep every code of ``dictionary`` and give values of ``col`` it lacks new codes.

    New values are numbered after the largest existing code, most frequent first,
    ties by value, so codes stay stable keys across repeated ingests. ``rows``
    becomes the count in ``df`` for values present there and keeps the saved count
    otherwise.
    """
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    next_code = dictionary.agg(F.max("code")).first()[0]
    next_code = 0 if next_code is None else int(next_code) + 1
    unseen = counts.join(dictionary.select("value"), "value", "left_anti")
    fresh = with_positions(unseen, [F.col("rows").desc(), F.col("value").asc()], "_pos", num_partitions)
    fresh = fresh.select("value", (F.col("_pos") + F.lit(next_code)).cast("int").alias("code"), "rows")
    kept = (dictionary.select("value", "code", F.col("rows").alias("_saved"))
            .join(counts, "value", "left")
            .select("value", "code", F.coalesce("rows", "_saved").alias("rows")))
    return kept.unionByName(fresh)


def apply_index(df: DataFrame, dictionary: DataFrame, col: str, out_col: str,
                on_unseen: str = "error") -> DataFrame:
    """Add ``out_col``, the code of ``col`` from ``dictionary``.

    ``on_unseen`` is ``"error"`` (a value without a code fails the job, as it does
    with ``StringIndexer``) or ``"null"`` (it gets a null code). The join is an equi-join
    on the value; adaptive execution broadcasts the dictionary when its measured
    size is small and otherwise uses a sort-merge join with skew splitting.
    """
    d = dictionary.select(F.col("value").alias("_dict_value"), F.col("code").alias(out_col))
    out = df.join(d, F.col(col) == F.col("_dict_value"), "left").drop("_dict_value")
    if on_unseen == "error":
        out = out.withColumn(out_col, F.when(
            F.col(out_col).isNull() & F.col(col).isNotNull(),
            F.raise_error(F.concat(F.lit(f"unseen value in {col}: "), F.col(col)))
        ).otherwise(F.col(out_col)))
    return out


def decode_index(df: DataFrame, dictionary: DataFrame, code_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``, the original value whose code ``code_col`` holds."""
    d = dictionary.select(F.col("code").alias("_dict_code"), F.col("value").alias(out_col))
    return df.join(d, F.col(code_col) == F.col("_dict_code"), "left").drop("_dict_code")
