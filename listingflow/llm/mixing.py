"""Mixing of sources to target weights in equal blocks of words.

Each source has a target: its weight's share of the mix, at most ``max_repeats`` times its size. The
mix consists of equal blocks of words. The Sainte-Lague method deals the blocks: the next block goes
to the source with the highest quotient of target over 2 x blocks + 1. In the same way each source's
blocks are dealt to its shards by their size, which gives every shard a whole number.

In a shard, the documents lie in seeded order on a ring. The shard's blocks follow each other on the
ring from a seeded start, so all but two documents are taken whole, and a ring that is passed again
takes its documents again.

Only the sizes and places of documents are sorted, never their texts. Of each shard, the two documents in
which its blocks begin and end are then enough to tell how often any other is taken, so texts stay where
they are. A shard has about ``SHARD_WORDS`` words, however large its source is. One row for each shard, and so
for that many words, passes through the driver and is sent to all executors.

Defined results: null sizes count as 0; the null source is a source; rows without words are never
taken; rows equal in all columns are taken alike, and where a block begins or ends in them, each gives an equal
part in whole words. The result depends on the rows and the seed alone, not on their order. An empty table gives
an empty result. Rows keep their columns; a column named like a result is replaced.
"""

from __future__ import annotations

import heapq
import math
import random
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]"
#: Words in a block.
BLOCK_WORDS = 64
#: About the number of words in a shard.
SHARD_WORDS = 100_000_000
#: Results of ``mix``.
RESULTS = ("source_size", "target", "taken", "pieces")


def count_words(text: Column) -> Column:
    """Words of the text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(votes: Sequence[float], seats: int) -> list[int]:
    """Seats for each vote by highest quotients votes / (2 x seats + 1); ties go to the first."""
    total, parties = sum(votes), len(votes)
    if total <= 0 or seats <= 0:
        return [0] * parties
    # Rounding votes by any divisor gives the method's result for some number of seats; this one is
    # a little below the number wanted, and the rest is dealt one by one.
    won = [0] * parties
    if seats > parties:
        won = [math.floor(v * (seats - parties) / total + 0.5) for v in votes]
    quotients = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, won)) if v > 0]
    heapq.heapify(quotients)
    for _ in range(seats - sum(won)):
        _, i = quotients[0]
        won[i] += 1
        heapq.heapreplace(quotients, (-votes[i] / (2 * won[i] + 1), i))
    return won


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, max_repeats: int) -> list[float]:
    """Words wanted from each source: ``share`` of all words by weight, none above ``max_repeats`` times its size."""
    left, open_ = share * sum(sizes), list(range(len(sizes)))
    wanted = [0.0] * len(sizes)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if not weight or left * weights[i] / weight > max_repeats * sizes[i]]
        for i in full or open_:
            wanted[i] = float(max_repeats * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(wanted[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return wanted


def mix(docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], size: str = "size",
        source: str = "source", id: str = "doc_id", share: float = 1.5, max_repeats: int = 2,
        seed: int = 17, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``taken`` (words, repeats counted) and ``pieces``.

    ``pieces`` lists the ranges of words (first, and one behind the last) that the mix takes, one for
    each time. ``weights`` is by source, or a sequence that is dealt again and again to the sources
    in order of their names by code point, null last.
    """
    spark, row = docs.sparkSession, F.struct(*[docs[c] for c in docs.columns])
    rows = docs.select(row.alias("row"), docs[source].cast("string").alias("of"),
                       F.coalesce(docs[size], F.lit(0)).cast("long").alias("words"), F.xxhash64(F.lit(seed), docs[id], row).alias("draw"))
    places = materialize(rows.groupBy("of", "draw", "words").agg(F.count("*").alias("copies")), "places")
    sizes = {r["of"]: r["size"] for r in places.groupBy("of").agg(F.sum(F.col("words") * F.col("copies")).alias("size")).collect()}
    counts = spark.createDataFrame([(of, max(1, math.ceil(n / SHARD_WORDS))) for of, n in sizes.items()], "counted string, shards long")

    def sharded(some: DataFrame) -> DataFrame:
        return some.join(F.broadcast(counts), some["of"].eqNullSafe(counts["counted"])).withColumn(
            "shard", F.pmod("draw", "shards")).drop("counted", "shards")

    laid = sharded(places).withColumn("span", F.col("words") * F.col("copies"))
    shards: dict[str | None, dict[int, int]] = defaultdict(dict)
    for r in laid.groupBy("of", "shard").agg(F.sum("span").alias("ring")).collect():
        shards[r["of"]][r["shard"]] = r["ring"]
    rings = spark.createDataFrame(_rings(shards, weights, share, max_repeats, block_words, seed),
                                  "ring_of string, ring_shard long, source_size long, target double, ring long, start long, chosen long")
    placed = _with_edges(sharded(rows), _edges(laid, rings))

    def piece(lap: int) -> Column:
        """The words taken in a lap. A row beside the edges is one step long, and taken whole or not at all."""
        offset = F.col("at") + F.lit(lap) * F.col("ring")
        first = F.greatest(F.col("start") - offset, F.lit(0))
        last = F.least(F.col("start") + F.col("chosen") - offset, F.col("steps"))
        first, last = (F.when(F.col("on_edge"), F.floor(x / F.col("copies"))).otherwise(x * F.col("words")) for x in (first, last))
        return F.when(first < last, F.struct(first.alias("first"), last.alias("last")))

    placed = placed.withColumn("pieces", F.array_compact(F.array(*[piece(n) for n in range(max_repeats + 1)])))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"])
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in RESULTS],
                         "source_size", "target", taken.alias("taken"), "pieces")


def _rings(shards: Mapping[str | None, Mapping[int, int]], weights: Mapping | Sequence, share: float,
           max_repeats: int, block_words: int, seed: int) -> list[tuple]:
    """For each source and shard the words on its ring, where its blocks start, and the words chosen."""
    sources = sorted(shards, key=lambda s: (s is None, s or ""))
    sizes = [sum(shards[s].values()) for s in sources]
    by_source = [weights[s] if isinstance(weights, Mapping) else weights[i % len(weights)] for i, s in enumerate(sources)]
    wanted = targets(sizes, by_source, share, max_repeats)
    blocks = apportion(wanted, round(sum(wanted) / block_words))
    found = []
    for source, total, target, seats in zip(sources, sizes, wanted, blocks):
        rings = sorted(shards[source].items())
        for (shard, ring), quota in zip(rings, apportion([words for _, words in rings], seats)):
            start = random.Random(f"{seed} {source} {shard}").randrange(max(1, math.ceil(ring / block_words))) * block_words
            found.append((source, shard, total, target, ring, start, min(quota * block_words, max_repeats * ring)))
    return found


def _edges(laid: DataFrame, rings: DataFrame) -> DataFrame:
    """``rings`` with ``edges``: the places, in order, in which the chosen words begin and end."""
    before = Window.partitionBy("of", "shard").orderBy("draw", "words").rowsBetween(Window.unboundedPreceding, -1)
    on_ring = (laid.withColumn("at", F.coalesce(F.sum("span").over(before), F.lit(0)))
               .join(F.broadcast(rings), F.col("of").eqNullSafe(F.col("ring_of")) & (F.col("shard") == F.col("ring_shard"))))

    def holds(word: Column) -> Column:
        at = F.pmod(word, F.greatest("ring", F.lit(1)))
        return (F.col("at") <= at) & (at < F.col("at") + F.col("span"))

    found = (on_ring.where(holds(F.col("start")) | holds(F.col("start") + F.col("chosen")))
             .groupBy(F.col("of").alias("edge_of"), F.col("shard").alias("edge_shard"))
             .agg(F.sort_array(F.collect_list(F.struct("draw", "words", "at", "span", "copies"))).alias("edges")))
    return rings.join(found, F.col("ring_of").eqNullSafe(F.col("edge_of")) & (F.col("ring_shard") == F.col("edge_shard")), "left").drop(
        "edge_of", "edge_shard")


def _with_edges(rows: DataFrame, rings: DataFrame) -> DataFrame:
    """Each row with its ring, and with its place if it is an edge, else with that behind the last edge before it."""
    before = F.filter("edges", lambda e: F.struct(e["draw"], e["words"]) <= F.struct("draw", "words"))
    on_edge = F.coalesce((F.col("edge.draw") == F.col("draw")) & (F.col("edge.words") == F.col("words")), F.lit(False))
    behind = F.coalesce(F.col("edge.at") + F.col("edge.span"), F.lit(0))
    return (rows.join(F.broadcast(rings), F.col("of").eqNullSafe(F.col("ring_of")) & (F.col("shard") == F.col("ring_shard")))
            .withColumn("edge", F.try_element_at(before, F.lit(-1)))
            .withColumn("on_edge", on_edge).withColumn("at", F.when(F.col("on_edge"), F.col("edge.at")).otherwise(behind))
            .withColumn("steps", F.when(F.col("on_edge"), F.col("edge.span")).otherwise(1)).withColumn("copies", F.col("edge.copies")))


def taken_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """A row for each piece that the mix takes, with ``text`` cut to its words and without the results of ``mix``.

    A document that is taken whole keeps its text as it is.
    """
    rows = mixed.withColumn("piece", F.explode("pieces"))
    words = rf"(?:{WHITE_SPACE}*+{WORD}+)"
    pattern = F.concat(F.lit("^" + words + "{"), F.col("piece.first"), F.lit("}+(" + words + "{"),
                       F.col("piece.last") - F.col("piece.first"), F.lit("}+)"))
    whole = (F.col("piece.first") == 0) & (F.col("piece.last") == count_words(F.col(text)))
    cut = F.when(whole, F.col(text)).otherwise(F.call_function("regexp_extract", F.col(text), pattern, F.lit(1)))
    return rows.withColumn(text, cut).drop("piece", *RESULTS)
