"""Cosine similarity of unit TF-IDF vectors, ranking, and duplicate descriptions."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.encoding import with_positions

#: Vectors in one block when many anchors are compared with all texts.
ANCHOR_BLOCK = 4096
#: Anchors of a block that are compared at once.
ANCHOR_LINES = 256


def anchor_similarity(vectors: DataFrame, anchor: Vector, id_cols) -> DataFrame:
    """``(id..., similarity)``: dot product of every unit vector with the anchor's.

    Each row is scored where it lies; only the one anchor vector travels.
    """
    ids = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    products = ElementwiseProduct(scalingVec=anchor, inputCol="vector", outputCol="products").transform(vectors)
    return products.select(*ids, F.aggregate(
        F.unwrap_udt("products")["values"], F.lit(0.0), lambda total, x: total + x).alias("similarity"))


def similar_to_anchors(vectors: DataFrame, anchors: DataFrame, id_col: str, k: int = 20,
                       block: int = ANCHOR_BLOCK) -> DataFrame:
    """For each anchor the ``k`` most similar texts: ``(anchor_id, id, similarity, rank)``.

    ``vectors`` holds ``id_col`` and a dense ``vector``; ``anchors`` lists ids in
    ``id_col``, where repeats and ids without a vector count for nothing. Both sides are
    cut into blocks of about ``block`` vectors. A task has one block of anchors, which meets the
    blocks of texts one after the other, and keeps ``k`` candidates for each anchor. So neither the
    anchors nor the catalogue need to fit in one task or on the driver.
    """
    wanted = vectors.join(anchors.select(id_col).distinct(), id_col, "left_semi")
    text_blocks = max(1, math.ceil(vectors.count() / block))
    anchor_blocks = max(1, math.ceil(wanted.count() / block))

    def in_blocks(rows: DataFrame, blocks: int, name: str) -> DataFrame:
        members = F.collect_list(F.struct(F.col(id_col).alias("id"), "vector"))
        return (rows.groupBy(F.pmod(F.xxhash64(id_col), F.lit(blocks)).alias(f"{name}_block"))
                .agg(members.alias(name)).select(
                    f"{name}_block", F.col(f"{name}.id").alias(f"{name}_ids"),
                    F.flatten(f"{name}.vector").alias(f"{name}_values")))

    asked = in_blocks(wanted, anchor_blocks, "anchor")
    texts = in_blocks(vectors, text_blocks, "text").withColumn(
        "anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)).cast("array<long>")))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, anchor_ids, found = None, None, None

        def batch_of_found() -> pa.RecordBatch:
            places, ids, scores = found
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(anchor_ids, ids.shape[1])), *[pa.array(x.ravel()) for x in (ids, scores, places)]],
                ["anchor_id", id_col, "similarity", "place"])

        for batch in batches:
            for row in range(batch.num_rows):
                ids, anchor_values, text_ids, text_values = (
                    column[row].values.to_numpy(zero_copy_only=False) for column in batch.columns[1:])
                nearest = _nearest(anchor_values.reshape(len(ids), -1), text_ids, text_values.reshape(len(text_ids), -1), k)
                if now == (now := batch.column(0)[row].as_py()):
                    both = [np.concatenate(pair, 1) for pair in zip(found, nearest)]
                    first = np.lexsort((both[1], -both[0]), axis=1)[:, :k]
                    found = [np.take_along_axis(x, first, 1) for x in both]
                    continue
                if found is not None:
                    yield batch_of_found()
                anchor_ids, found = ids, nearest
        if found is not None:
            yield batch_of_found()

    kind = vectors.schema[id_col].dataType.simpleString()
    # The texts are repeated for each block of anchors: too much to broadcast. A merge join also leaves each block's rows together.
    pairs = texts.join(asked.hint("merge"), "anchor_block").select(
        "anchor_block", "anchor_ids", "anchor_values", "text_ids", "text_values")
    found = pairs.mapInArrow(best, f"anchor_id {kind}, {id_col} {kind}, similarity double, place long")
    order = Window.partitionBy("anchor_id").orderBy(F.col("place").desc(), F.col(id_col).asc())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("anchor_id", id_col, "similarity", "rank"))


def _nearest(anchors: np.ndarray, ids: np.ndarray, texts: np.ndarray, k: int) -> list[np.ndarray]:
    """For each anchor (a line) the ``k`` most similar texts: rounded similarities in millionths, ids, similarities."""
    by_id = np.argsort(ids, kind="stable")
    ids, texts, parts = ids[by_id], texts[by_id], []
    for start in range(0, len(anchors), ANCHOR_LINES):
        scores = anchors[start:start + ANCHOR_LINES] @ texts.T
        places = np.floor(scores * 1e6 + 0.5).astype(np.int64)
        order = np.arange(len(ids)) - places * len(ids)  # by place descending, then id
        first = np.argpartition(order, k - 1, axis=1)[:, :k] if k < len(ids) else np.broadcast_to(np.arange(len(ids)), order.shape)
        parts.append((np.take_along_axis(places, first, 1), ids[first], np.take_along_axis(scores, first, 1)))
    return [np.concatenate(x) for x in zip(*parts)]


def similarity_order(id_cols) -> list[Column]:
    """Similarity descending after rounding to 6 places, then the ids ascending."""
    ids = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    return [F.round("similarity", 6).desc()] + [F.col(c).asc() for c in ids]


def rank_similar(scores: DataFrame, id_cols, k: int | None = 20) -> DataFrame:
    """The first ``k`` rows by similarity (a top-k, not a full sort); ``k=None`` ranks all.

    With ``k=None`` a 1-based ``rank`` column is added; ranks are assigned by range
    partitioning in that order and offsetting per-partition positions, so no single
    task sees every score.
    """
    order = similarity_order(id_cols)
    if k is not None:
        return scores.orderBy(*order).limit(k)
    ranked = with_positions(scores, order, "rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def duplicate_groups(descriptions: DataFrame, id_col: str = "product_id_indexed",
                     text_col: str = "about_product") -> DataFrame:
    """Products whose description equals another product's: ``(id, group_id, group_size)``.

    Groups are aggregated (with partial aggregation, so one very common text is
    combined before the shuffle) and joined back on the text's SHA-256.
    """
    descriptions = descriptions.select(id_col, F.unhex(F.sha2(text_col, 256)).alias("text_key"))
    groups = (descriptions.groupBy("text_key")
              .agg(F.min(id_col).alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return (descriptions.join(groups, "text_key")
            .select(id_col, F.col("group_id").cast("int").alias("group_id"), "group_size"))
