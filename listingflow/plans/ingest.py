"""Ingest: raw listing rows to curated review documents with dense id codes.

Order of work: drop the links, split the category, parse the numbers, drop rows
with any missing field, keep one row per review id, code the review, product and
user ids, and drop the raw ids. The codes are fitted and looked up first, on the ids of the
rows that will be kept. So whole rows move once: they are written to files grouped by review id, where
they are compared with their duplicates and receive their codes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.cleaning import (
    DEDUP_ORDER, complete_listings, conform_schema, dedup_reviews, is_complete, parse_listings,
)
from listingflow.operators.encoding import (
    apply_index, decode_index, extend_index, fit_indexes, with_positions,
)
from listingflow.sources.scratch import materialize, materialize_by
from listingflow.schemas import CURATED_COLUMNS, CURATED_SCHEMA, ID_COLUMNS

#: Kinds of ids, as dictionaries name them.
KINDS = ("product", "user", "review")
CODE_COLUMNS = [f"{kind}_id_indexed" for kind in KINDS]
#: Whole rows that one task compares, on large inputs. More groups would make many small files.
GROUP_ROWS = 100_000


@dataclass
class IngestResult:
    """The three id dictionaries, the stage counts and the curated rows of one ingest run.

    Whole rows are moved when the curated ones are first asked for; the dictionaries do not need them.
    """

    dictionaries: DataFrame
    counts: DataFrame
    put_together: Callable[[], DataFrame]

    @cached_property
    def curated(self) -> DataFrame:
        return self.put_together()


def ingest_listings(raw: DataFrame, num_partitions: int | None = None,
                    saved: DataFrame | None = None) -> IngestResult:
    """Run the ingest over raw listing rows (16 text columns, bound by name).

    With ``saved`` dictionaries (as returned by an earlier run), existing codes are
    kept and only unseen ids get new codes after each kind's largest code, so a
    review keeps its code across ingests.
    """
    complete, parsed = complete_listings(raw), parse_listings(raw)
    ids = _kept_ids(complete, num_partitions)
    rows_kept = ids.count()
    counts = parsed.agg(F.count(F.lit(1)).alias("rows_read"),
                        F.count_if(is_complete(parsed)).alias("rows_complete")).withColumn(
        "rows_kept", F.lit(rows_kept).cast("bigint"))
    if saved is None:
        dictionaries, codes = _new_codes(ids, num_partitions), ids.withColumnRenamed("place", "review_id_indexed")
    else:
        dictionaries = _extended_codes(ids, saved, num_partitions)
        codes = apply_index(ids, dictionaries["review"], "review_id", "review_id_indexed")
    for kind in ("user", "product"):  # the ids lie grouped by user
        codes = apply_index(codes, dictionaries[kind], f"{kind}_id", f"{kind}_id_indexed")

    def curated() -> DataFrame:
        groups = max(raw.sparkSession.sparkContext.defaultParallelism, rows_kept // GROUP_ROWS)
        rows = dedup_reviews(materialize_by(complete, "review_id", "complete-listings", groups))
        return conform_schema(rows.join(codes.select("review_id", *CODE_COLUMNS), "review_id"), CURATED_SCHEMA)

    named = [dictionaries[kind].select(F.lit(kind).alias("kind"), "value", "code", "rows") for kind in KINDS]
    return IngestResult(dictionaries=reduce(DataFrame.unionByName, named), counts=counts, put_together=curated)


def _kept_ids(complete: DataFrame, num_partitions: int | None) -> DataFrame:
    """The ids of the rows that ``dedup_reviews`` keeps, and each one's ``place`` in the order of review ids.

    The columns that come first in the order of survivors nearly always tell the ids. Only where rows that are equal
    in those have different users are whole rows compared.
    """
    first = Window.partitionBy("review_id").orderBy(*DEDUP_ORDER)
    found = materialize_by(complete.select("review_id", "user_id", *DEDUP_ORDER), "review_id", "complete-ids")
    ahead = (found.withColumn("_rank", F.rank().over(first)).where("_rank = 1")
             .groupBy("review_id").agg(F.min("product_id").alias("product_id"), F.min("user_id").alias("user_id"),
                                       (F.min("user_id") != F.max("user_id")).alias("_open")))
    placed = (with_positions(ahead, [F.col("review_id").asc()], "place", num_partitions, by="user_id")
              .withColumn("place", F.col("place").cast("int")))
    unsettled = placed.where("_open").select("review_id")
    ids = placed.select(*ID_COLUMNS, "place")
    if unsettled.isEmpty():
        return ids
    settled = materialize(dedup_reviews(complete.join(unsettled, "review_id", "left_semi"))
                          .select("review_id", F.col("user_id").alias("_user")), "compared-reviews")
    return ids.join(settled, "review_id", "left").select(
        "product_id", F.coalesce("_user", "user_id").alias("user_id"), "review_id", "place")


def _new_codes(ids: DataFrame, num_partitions: int | None) -> dict[str, DataFrame]:
    """A dictionary for each kind of id; reviews are coded in the order of their ids, others by frequency."""
    found = fit_indexes(ids, ["product_id", "user_id"], num_partitions)
    return {"product": found["product_id"], "user": found["user_id"], "review": ids.select(
        F.col("review_id").alias("value"), F.col("place").alias("code"), F.lit(1).cast("bigint").alias("rows"))}


def _extended_codes(ids: DataFrame, saved: DataFrame, num_partitions: int | None) -> dict[str, DataFrame]:
    """The saved dictionaries with codes for the ids that they lack."""
    return {kind: materialize(extend_index(saved.where(F.col("kind") == kind).select("value", "code", "rows"),
                                           ids, f"{kind}_id", num_partitions), f"{kind}-dictionary") for kind in KINDS}


def uncoded_ids(raw: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Ids of raw rows that the dictionaries have no code for: ``kind``, ``value`` and ``rows`` holding it."""
    ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("value")) for kind in KINDS])
    counted = (raw.select(F.inline(ids)).where(F.col("value").isNotNull())
               .groupBy("kind", "value").agg(F.count("*").alias("rows")))
    return counted.join(dictionaries.select("kind", "value"), ["kind", "value"], "left_anti")


def raw_ids(coded: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Each combination of product, user and review codes in ``coded``, with the raw ids that they stand for."""
    found = coded.select(*CODE_COLUMNS).distinct()
    for kind in KINDS:
        d = dictionaries.where(F.col("kind") == kind).select("value", "code")
        found = decode_index(found, d, f"{kind}_id_indexed", f"{kind}_id")
    return found


def decode_ids(curated: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Restore the raw product, user and review ids on curated rows from the dictionaries.

    The codes are looked up without the rest of the rows, which then move once and not for each dictionary.
    """
    found = raw_ids(curated, dictionaries).withColumnsRenamed({c: f"_{c}" for c in CODE_COLUMNS})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CODE_COLUMNS]
    return curated.join(found, same, "left").select(*CURATED_COLUMNS, "product_id", "user_id", "review_id")
