"""Top-k most similar products for every product, exact or approximate.

Products with the same description have the same vector, so they are first
collapsed into groups (identified by their smallest product code); a very common
description then costs one group, not a quadratic number of pairs. Group
neighbours are found in two ways:

* approximate: several random signature orders (random-hyperplane signs, then a
  random projection) number the groups with distributed positions; each group is
  compared only with the groups in its own and the next window of ``window``
  positions. Pairs per group are bounded by ``orders * 3 * window`` whatever the
  catalogue size, and every window holds exactly ``window`` groups, so no key is hot.
* exact: the vectors are cut into blocks, and every block is multiplied with every other one in
  a task of its own. The work grows with the square of the number of different descriptions,
  but only ``k`` candidates for each group leave a task.

Group lists are then expanded to products: each product takes its own group's
other members (similarity of the vector with itself) and the members of its
group's neighbour groups, ranked by similarity rounded to 6 places, then code.
"""

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.encoding import with_positions
from listingflow.operators.similarity import similar_to_anchors
from listingflow.operators.text import TextVectors
from listingflow.sources.scratch import materialize

def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays of doubles (summed in index order)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def _literal(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def description_groups(descriptions: DataFrame, id_col: str, text_col: str, width: int):
    """``(members, vectors)``: product -> group, and one unit vector per group.

    Vectors are computed per product (IDF counts products) and each group takes
    the vector of its smallest product.
    """
    keyed = descriptions.select(id_col, F.unhex(F.sha2(text_col, 256)).alias("text_key"))
    groups = keyed.groupBy("text_key").agg(F.min(id_col).alias("gid"))
    members = keyed.join(groups, "text_key").select(F.col(id_col).alias("pid"), "gid")
    per_product = TextVectors(descriptions, id_col, width, text_col).dense()
    group_vectors = (per_product.join(groups.select(F.col("gid").alias(id_col), "gid"), id_col, "left_semi")
                     .select(F.col(id_col).alias("gid"), "vector"))
    return members, group_vectors


def _scored(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(a, b, similarity)`` for candidate group pairs."""
    va = vectors.select(F.col("gid").alias("a"), F.col("vector").alias("_va"))
    vb = vectors.select(F.col("gid").alias("b"), F.col("vector").alias("_vb"))
    return (pairs.join(va, "a").join(vb, "b")
            .select("a", "b", dot(F.col("_va"), F.col("_vb")).alias("similarity")))


def _top_groups(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("a").orderBy(F.round("similarity", 6).desc(), F.col("b").asc())
    return (scored.dropDuplicates(["a", "b"])
            .withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).drop("_r"))


def approximate_pairs(vectors: DataFrame, width: int, orders: int = 4, bits: int = 2,
                      window: int = 16, seed: int = 7) -> DataFrame:
    """Candidate group pairs ``(a, b)``, both directions, from sorted neighbourhoods.

    Vectors are centred on their mean first: TF-IDF vectors of one catalogue sit in
    a narrow cone, and hyperplanes through the origin would rarely separate them.
    """
    rng = random.Random(seed)
    mean = vectors.agg(F.array(*[F.avg(F.col("vector")[i]) for i in range(width)])).first()[0]
    centred = vectors.select("gid", F.zip_with("vector", _literal(mean), lambda x, y: x - y).alias("_c"))
    found = None
    for _ in range(orders):
        planes = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(bits)]
        direction = [rng.gauss(0, 1) for _ in range(width)]
        sig = sum((F.when(dot(F.col("_c"), _literal(p)) > 0, F.lit(1 << j)).otherwise(F.lit(0))
                   for j, p in enumerate(planes)), F.lit(0))
        keyed = centred.select("gid", sig.alias("_sig"), dot(F.col("_c"), _literal(direction)).alias("_proj"))
        placed = with_positions(keyed, [F.col("_sig").asc(), F.col("_proj").asc(), F.col("gid").asc()], "_pos")
        blocks = placed.select("gid", F.floor(F.col("_pos") / F.lit(window)).alias("_blk"))
        near = blocks.select(F.col("gid").alias("b"), F.explode(F.array(
            F.col("_blk"), F.col("_blk") - 1)).alias("_blk"))
        pairs = (blocks.select(F.col("gid").alias("a"), "_blk").join(near, "_blk")
                 .where(F.col("a") != F.col("b")).select("a", "b"))
        pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        found = pairs if found is None else found.unionByName(pairs)
    return found.distinct()


def refine(top: DataFrame, vectors: DataFrame, k: int, rounds: int = 2) -> DataFrame:
    """Neighbour descent: each round scores the neighbours of neighbours (and of
    reverse neighbours) and keeps the best ``k`` per group.

    A round reads at most ``k`` entries per list on each side of the join, so the
    candidates of a group are bounded by ``k * k`` plus ``k`` per group listing it;
    the total is linear in the number of groups.
    """
    for _ in range(rounds):
        edges = top.select("a", "b")
        forward = (edges.join(edges.select(F.col("a").alias("b"), F.col("b").alias("c")), "b")
                   .select("a", F.col("c").alias("b")))
        backward = (edges.select(F.col("b").alias("a"), F.col("a").alias("m"))
                    .join(edges.select(F.col("a").alias("m"), F.col("b").alias("c")), "m")
                    .select("a", F.col("c").alias("b")))
        fresh = forward.unionByName(backward).where(F.col("a") != F.col("b")).distinct()
        top = _top_groups(_scored(fresh, vectors).unionByName(top.select("a", "b", "similarity")), k)
        # Each round reads the previous lists three times: cut the lineage.
        top = materialize(top, "neighbour-lists")
    return top


def exact_top_groups(vectors: DataFrame, k: int) -> DataFrame:
    """``(a, b, similarity)``: every group's true ``k`` nearest groups, by comparing blocks of all vectors."""
    found = similar_to_anchors(vectors, vectors, "gid", k + 1)  # a group is among its own nearest, or behind k others
    return _top_groups(found.where("anchor_id <> gid").select(F.col("anchor_id").alias("a"), F.col("gid").alias("b"), "similarity"), k)


def expand_to_products(members: DataFrame, vectors: DataFrame, group_top: DataFrame, k: int) -> DataFrame:
    """``(anchor_id, product_id, similarity, rank)`` from group neighbour lists."""
    by_code = Window.partitionBy("gid").orderBy(F.col("pid").asc())
    first_members = members.withColumn("_m", F.row_number().over(by_code)).where(F.col("_m") <= k + 1).drop("_m")
    own = (first_members.join(vectors.select("gid", dot(F.col("vector"), F.col("vector")).alias("similarity")), "gid")
           .select(F.col("gid").alias("a"), F.col("pid").alias("b_pid"), "similarity"))
    others = (group_top.join(first_members.select(F.col("gid").alias("b"), F.col("pid").alias("b_pid")), "b")
              .select("a", "b_pid", "similarity"))
    order = [F.round("similarity", 6).desc(), F.col("b_pid").asc()]
    shortlist = (own.unionByName(others)
                 .withColumn("_r", F.row_number().over(Window.partitionBy("a").orderBy(*order)))
                 .where(F.col("_r") <= k + 1).drop("_r"))
    per_anchor = (members.join(shortlist.withColumnRenamed("a", "gid"), "gid")
                  .where(F.col("pid") != F.col("b_pid")))
    ranked = per_anchor.withColumn("rank", F.row_number().over(
        Window.partitionBy("pid").orderBy(*order)).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("pid").alias("anchor_id"), F.col("b_pid").alias("product_id_indexed"),
                         "similarity", "rank")


def all_anchor_neighbours(descriptions: DataFrame, id_col: str = "product_id_indexed",
                          text_col: str = "about_product", k: int = 20, width: int = 20,
                          exact: bool = True, orders: int = 4, window: int = 16, bits: int = 2,
                          rounds: int = 2) -> DataFrame:
    """For every product, its ``k`` most similar other products (exact or approximate).

    The approximate lists come from sorted neighbourhoods refined by ``rounds`` of neighbour descent.
    """
    members, vectors = description_groups(descriptions, id_col, text_col, width)
    vectors = materialize(vectors, "group-vectors")
    if exact:
        group_top = exact_top_groups(vectors, k)
    else:
        seed_pairs = approximate_pairs(vectors, width, orders=orders, bits=bits, window=window)
        group_top = refine(materialize(_top_groups(_scored(seed_pairs, vectors), k), "neighbour-lists"), vectors, k, rounds)
    out = expand_to_products(members, vectors, group_top, k)
    return out.select(F.col("anchor_id").cast("int"), F.col("product_id_indexed").cast("int"),
                      F.col("similarity").cast("double"), "rank")

