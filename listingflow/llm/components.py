"""Connected groups of a graph whose links are rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.sources.scratch import materialize

#: A graph of at most so many links is finished in one task.
SMALL_LINKS = 200_000


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` for each node in ``links`` (columns a and b); a group is named by one of its nodes.

    In each round every node joins the first of its neighbours and itself, in an order drawn for the
    round, and links between joined nodes become the next graph. It has a fraction of the nodes, also
    for long chains. Once at most ``SMALL_LINKS`` links are left, one task joins the rest. Each round's rows are
    written to the checkpoint folder, so that neither the plan nor a lost executor's work grows with the rounds.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    groups, turn = None, 0

    def drawn(node: str) -> Column:
        return F.struct(F.xxhash64(F.lit(turn), node).alias("draw"), F.col(node).alias("node"))

    while links.count() > SMALL_LINKS:
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(drawn("b")).alias("first"))
        joined = materialize(first.select("a", F.least("first", drawn("a"))["node"].alias("least")), "joined")
        turn += 1
        of_a = joined.select("a", F.col("least").alias("least_a"))
        of_b = joined.select(F.col("a").alias("b"), F.col("least").alias("least_b"))
        if groups is None:
            groups = joined.select(F.col("a").alias("node"), F.col("least").alias("group"))
        else:
            groups = _renamed(groups, joined.select("a", F.col("least").alias("into")))
        links = materialize(links.join(of_a, "a").join(of_b, "b").where("least_a <> least_b")
                            .select(F.least("least_a", "least_b").alias("a"), F.greatest("least_a", "least_b").alias("b"))
                            .distinct(), "links")
    kind = links.schema["a"].dataType.simpleString()
    rest = links.coalesce(1).mapInArrow(_joined, f"a {kind}, into {kind}")
    return materialize(rest.toDF("node", "group"), "groups") if groups is None else _renamed(groups, rest)


def _renamed(groups: DataFrame, names: DataFrame) -> DataFrame:
    """``groups`` with the group ``a`` called ``into``."""
    return materialize(groups.join(names, groups["group"] == names["a"], "left")
                       .select("node", F.coalesce("into", "group").alias("group")), "groups")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of all links and the smallest node that it is connected with."""
    batches = list(batches)
    if not sum(batch.num_rows for batch in batches):
        return
    ends = pa.chunked_array([batch.column(c) for c in (0, 1) for batch in batches]).combine_chunks()
    nodes = ends.unique()
    nodes = nodes.take(pc.sort_indices(nodes))
    a, b = pc.index_in(ends, nodes).to_numpy().reshape(2, -1)
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        low = np.minimum(least[a], least[b])
        for end in (a, b):  # the node that an end was joined with joins the smaller one too
            np.minimum.at(least, before[end], low)
            np.minimum.at(least, end, low)
        while (least[least] != least).any():
            least = least[least]
    yield pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(least))], ["a", "into"])
