"""Cleaning of raw listing rows: projection, parsing, completeness and deduplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.functions.parsing import (
    is_blank, parse_count, parse_decimal, split_category,
)
from listingflow.schemas import FLOAT_COLUMNS, PARSED_COLUMNS, RAW_COLUMNS


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new``; a frame without ``old`` is returned unchanged."""
    return df.withColumnRenamed(old, new) if old in df.columns else df


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Lift the fields of struct column ``col`` to top-level columns."""
    return df.select(f"{col}.*")


def cast_columns(df: DataFrame, types: dict) -> DataFrame:
    """Convert the named columns (``{name: type}``) in one projection, null when a value does not fit."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def conformed_columns(df: DataFrame, schema: T.StructType) -> list[Column]:
    """Columns that fit ``df`` to ``schema``: fields matched by exact name, absent ones null.

    A present field of another type is converted with ``try_cast``, so a value that
    does not fit becomes null rather than failing the job.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(f"`{field.name}`")
            if present[field.name] != field.dataType:
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return cols


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit ``df`` to ``schema`` (see :func:`conformed_columns`); extra fields are dropped."""
    return df.select(*conformed_columns(df, schema))


def parse_listings(raw: DataFrame) -> DataFrame:
    """Parse raw listing rows: drop links, split the category, parse the numbers.

    Output columns are the parsed listing columns, raw ids unchanged.
    """
    parsed = {c: parse_decimal(c) for c in FLOAT_COLUMNS}
    parsed["rating_count"] = parse_count("rating_count")
    parsed["category_list"] = split_category("category")
    cols = [parsed.get(c, F.col(c)).alias(c) for c in PARSED_COLUMNS]
    return raw.select(*cols)


def _missing(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_complete(df: DataFrame, cols=None) -> Column:
    """True when none of ``cols`` (default: all) is null or NaN."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = cols or df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~_missing(c, types[c])
    return cond


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Drop rows with a null or NaN in any column of ``subset`` (default: all columns)."""
    return df.where(is_complete(df, subset))


# Order in which raw columns are checked when naming why a row was rejected.
REJECT_ORDER = [
    "product_name", "discounted_price", "actual_price", "discount_percentage", "rating",
    "rating_count", "about_product", "user_name", "review_title", "review_content",
    "product_id", "user_id", "review_id", "category",
]


def _parsed_value(name: str) -> Column:
    if name in FLOAT_COLUMNS:
        return parse_decimal(name)
    if name == "rating_count":
        return parse_count(name)
    if name == "category":
        return split_category(name)
    return F.col(name)


def first_failure(order=REJECT_ORDER) -> Column:
    """Name of the first column that is null or NaN after parsing, or null if none."""
    checks = []
    for name in order:
        v = _parsed_value(name)
        bad = v.isNull()
        if name in FLOAT_COLUMNS:
            bad = bad | F.isnan(v)
        checks.append(F.when(bad, F.lit(name)))
    return F.coalesce(*checks)


def rejected_listings(raw: DataFrame) -> DataFrame:
    """Raw rows that fail the completeness check, unchanged, with the first failing column."""
    return (raw.select(*RAW_COLUMNS, first_failure().alias("reason"))
            .where(F.col("reason").isNotNull()))


def complete_listings(raw: DataFrame) -> DataFrame:
    """Parsed rows with every non-link field present (before removing duplicate reviews)."""
    return drop_incomplete(parse_listings(raw))


# Survivor order among copies of one review: these first, then every other column.
DEDUP_ORDER = ["product_id", "actual_price", "rating_count"]


def dedup_by_key(df: DataFrame, keys, order_by=None) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (default: all other columns ascending).

    Planned as a per-key ``row_number`` filter, which Spark turns into a group limit
    on both sides of the shuffle, so a key with very many copies is cut down to one
    row per input partition before it is exchanged.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = list(order_by or [])
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    order = [F.col(c).asc() for c in order_by + rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_reviews(complete: DataFrame) -> DataFrame:
    """One complete parsed row per review id cell: smallest by product, price, count, then the rest."""
    return dedup_by_key(complete, "review_id", DEDUP_ORDER)


def stage_counts(raw: DataFrame) -> DataFrame:
    """Rows as read, rows complete after parsing, and distinct review ids among complete rows."""
    parsed = parse_listings(raw)
    ok = is_complete(parsed)
    return parsed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(ok).alias("rows_complete"),
        F.count_distinct(F.when(ok, F.col("review_id"))).alias("rows_kept"),
    )


def filter_equals(df: DataFrame, conditions: dict) -> DataFrame:
    """Rows whose columns equal every given text exactly (AND); a null never matches."""
    cond = F.lit(True)
    for name, value in conditions.items():
        cond = cond & F.coalesce(F.col(name) == F.lit(value), F.lit(False))
    return df.where(cond)


# Columns parsed by the digits-and-dots float rule and the digits-only integer rule.
_FLOAT_RULE = set(FLOAT_COLUMNS)
_INT_RULE = {"rating_count"}


def quality_report(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls, blanks and values the number rules cannot parse.

    One pass over the data: every count is a conditional sum in a single global
    aggregate, then unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in RAW_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(is_blank(c)).alias(f"{c}__blanks"))
        if c in _FLOAT_RULE:
            bad = F.col(c).isNotNull() & parse_decimal(c).isNull()
        elif c in _INT_RULE:
            bad = F.col(c).isNotNull() & parse_count(c).isNull()
        else:
            bad = F.lit(False)
        aggs.append(F.count_if(bad).alias(f"{c}__unparseable"))
    wide = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col("rows"),
                     F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__blanks").alias("blanks"),
                     F.col(f"{c}__unparseable").alias("unparseable")) for c in RAW_COLUMNS]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


