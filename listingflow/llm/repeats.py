"""Removal of long repeated passages with suffix arrays.

Every byte is found that lies in a string of ``min_length`` bytes which also starts somewhere else in
the corpus, in the same text or in another one.

1. **Shards by content.** A window of ``min_length`` bytes belongs to the smallest hash among the
   short strings in it, its anchor. Equal windows have equal anchors, wherever they lie, so they meet
   in one shard. Neighbouring windows mostly share an anchor; such a run is one row. Anchors that
   occur once are dropped early.
2. **Suffix arrays.** Runs with equal texts are collapsed and counted. In each shard the different
   texts of an anchor are sorted by all their suffixes (Larsson and Sadakane), and Kasai's common
   prefixes tell which windows have an equal neighbour.
3. **Merging.** The texts of a very frequent anchor are split over several shards. Each sends the
   sorted hashes of its windows, cut into ranges; every range is merged by binary search.
4. The repeated windows go back to all their occurrences, and each text loses what they cover.

All work is by rows of bounded size: a run holds ``min_length`` minus ``GRAM`` + 1 windows at most, and long texts
are read in blocks. Hashes decide only where texts meet and which texts are equal (128 bits in all).

Defined results: a null text counts as empty, and texts shorter than ``min_length`` lose nothing. All
copies of a passage go, the first one too. Repeated rows count as other places. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.suffix_array import common_prefixes, joined, suffix_array
from listingflow.llm.text_bytes import gram_hashes, mixed, small_pieces, text_bytes

#: Bytes of the short strings that are anchors; a power of two below ``min_length``.
GRAM = 64
#: Windows that are hashed at once.
BLOCK = 1 << 18
#: Different texts of one anchor in one shard, and bytes that one suffix array sorts.
SHARD_TEXTS = 2048
SHARD_BYTES = 1_000_000


def repeated_spans(docs: DataFrame, text: str = "text", id: str = "doc_id", min_length: int = 200) -> DataFrame:
    """The repeated byte ranges of each text that has any.

    Returns text_key and row_key (hashes of the text, and of it with the identifier) and spans, a list
    of (first, last) with the byte behind the last one. Spans may overlap and come in any order.
    """
    texts = _keyed(docs, text, id)
    runs = texts.mapInArrow(
        lambda batches: _runs(batches, min_length),
        "anchor long, content long, text_key long, row_key int, start int, windows int, places int")
    anchors = runs.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor")
    found = runs.join(anchors, "anchor", "left_semi").checkpoint()

    copies = found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.max("places").alias("places"),
        F.min(F.struct("text_key", "row_key", "start", "windows")).alias("one"))
    copies = copies.checkpoint()
    different = (copies.groupBy("anchor")
                 .agg(F.count("*").alias("texts"), F.max("places").alias("most"))
                 .where("texts > 1 or most > 1").drop("most").checkpoint())
    compared = _matches(texts, copies.join(different, "anchor"), min_length)
    whole = copies.where("copies > 1").select(
        "anchor", "content", F.lit(0).alias("first"), F.col("one.windows").alias("last"))
    repeated = compared.unionByName(whole)
    spans = found.join(repeated, ["anchor", "content"]).select(
        "text_key", "row_key",
        F.struct((F.col("start") + F.col("first")).alias("first"),
                 (F.col("start") + F.col("last") + (min_length - 1)).alias("last")).alias("span"))
    return spans.groupBy("text_key", "row_key").agg(F.collect_set("span").alias("spans"))  # equal rows share a key


def remove_repeats(docs: DataFrame, text: str = "text", id: str = "doc_id", min_length: int = 200) -> DataFrame:
    """``id``, n_bytes, removed (disjoint byte ranges, in order) and kept (the remaining bytes), by row."""
    texts = _keyed(docs, text, id)
    spans = repeated_spans(docs, text, id, min_length)
    schema = f"id {docs.schema[id].dataType.simpleString()}, n_bytes long, removed array<struct<first: int, last: int>>, kept binary"
    return texts.join(spans, ["text_key", "row_key"], "left").select("id", "text", "spans").mapInArrow(_cut, schema)


def _keyed(docs: DataFrame, text: str, id: str) -> DataFrame:
    whole = F.coalesce(docs[text], F.lit(""))
    return docs.select(docs[id].alias("id"), whole.alias("text"), F.xxhash64(whole).alias("text_key"),
                       F.hash(docs[id], whole).alias("row_key"))


def _runs(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """Rows of neighbouring windows with the same anchor, and a hash of the text they cover.

    ``places`` is 2 where windows of one run may be equal to each other, else 1.
    """
    reach = min_length - GRAM + 1
    for batch in small_pieces(batches, 1, BLOCK):
        data, bounds = text_bytes(batch.column(1))
        last = bounds[1:] - min_length + 1  # behind the last window of each text
        parts = []
        for at in range(0, len(data) - min_length + 1, BLOCK):
            grams = gram_hashes(data[at:at + BLOCK + min_length - 1], GRAM)
            anchor = _window_minimum(grams, reach)
            inner = bounds[(bounds > at) & (bounds < at + len(anchor))] - at
            change = np.concatenate([[True], anchor[1:] != anchor[:-1]])
            change[inner] = True
            first = np.flatnonzero(change)
            row = np.searchsorted(bounds, first + at, "right") - 1
            end = np.minimum(np.append(first[1:], len(anchor)), last[row] - at)
            # An anchor that leaves the windows but stays their minimum occurs in them twice.
            again = np.concatenate([[0], np.cumsum((grams[:len(anchor) - 1] == anchor[:-1]) & (anchor[1:] == anchor[:-1]))])
            good = end > first
            first, end, row = first[good], end[good], row[good]
            pieces = -(-(end - first) // reach)
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.repeat(first, pieces) + nth * reach
            end = np.minimum(start + reach, np.repeat(end, pieces))
            row = np.repeat(row, pieces)
            twice = again[np.minimum(end, len(again) - 1)] > again[start]
            parts.append((anchor[start], _content(grams, start, end - start + min_length - 1), row,
                          start + at - bounds[row], end - start, np.where(twice, 2, 1)))
        if not parts:
            continue
        anchor, content, row, start, windows, places = (np.concatenate(x) for x in zip(*parts))
        keys = batch.select([2, 3]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), *keys.columns,
             *(pa.array(x.astype(np.int32)) for x in (start, windows, places))],
            ["anchor", "content", "text_key", "row_key", "start", "windows", "places"])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:])


def _content(grams: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of the ``size`` bytes from ``start`` on, from the hashes of short strings that cover them."""
    result = mixed(size.astype(np.uint64))
    for at in range(0, int(size.max(initial=0)), GRAM):
        result = mixed(result ^ grams[start + np.minimum(at, size - GRAM)])
    return result


def _matches(texts: DataFrame, runs: DataFrame, min_length: int) -> DataFrame:
    """Ranges of repeated windows (anchor, content, first, last) in runs whose anchor has different texts.

    ``runs`` has a row for each anchor and content with ``one`` of its places and the number of ``texts`` of the anchor.
    """
    split = F.ceil(F.col("texts") / SHARD_TEXTS).cast("int")
    places = runs.select("one.text_key", "one.row_key", F.struct(
        "anchor", "content", "one.start", "one.windows", split.alias("shards"),
        F.pmod("content", split).cast("int").alias("shard")).alias("run"))
    places = places.groupBy("text_key", "row_key").agg(F.collect_list("run").alias("runs"))
    schema = "anchor long, content long, shards int, shard int, text binary"
    cut = texts.join(places, ["text_key", "row_key"]).select("text", "runs").mapInArrow(
        lambda batches: _run_texts(batches, min_length), schema)
    # A number keeps small partitions apart: sorting suffixes takes far longer than reading them.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut.repartition(parts, "anchor", "shard").sortWithinPartitions("anchor", "shard", "content")
    compared = dealt.mapInArrow(
        lambda batches: _compare(batches, min_length),
        "anchor long, content long, first int, last int, shards int, part int, windows binary").checkpoint()
    merged = (compared.where("windows is not null").groupBy("anchor", "part")
              .applyInArrow(_merge, "anchor long, content long, first int, last int"))
    return compared.where("windows is null").select("anchor", "content", "first", "last").unionByName(merged)


def _run_texts(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in small_pieces(batches, 0, SHARD_BYTES):
        data, bounds = text_bytes(batch.column(0))
        runs = batch.column(1).flatten()
        counts = np.diff(batch.column(1).offsets.to_numpy())
        anchor, content, start, windows, shards, shard = runs.flatten()
        begin = np.repeat(bounds[:-1], counts) + start.to_numpy()
        size = windows.to_numpy() + min_length - 1
        for at in range(0, len(begin), 4096):  # the texts overlap, so they take more room than the whole
            rows = slice(at, at + 4096)
            ends = np.cumsum(size[rows])
            picked = np.arange(ends[-1]) + np.repeat(begin[rows] - ends + size[rows], size[rows])
            cut = pa.Array.from_buffers(pa.binary(), len(ends), [
                None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(data[picked])])
            yield pa.RecordBatch.from_arrays(
                [x[at:at + 4096] for x in (anchor, content, shards, shard)] + [cut],
                ["anchor", "content", "shards", "shard", "text"])


def _compare(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows by suffix arrays; for anchors that are split over shards also the hashes of all windows."""
    for batch in _whole_shards(batches):
        data, bounds = text_bytes(batch.column("text"))
        symbols, starts, ends = joined(data, bounds)
        windows = np.diff(bounds) - min_length + 1
        order = suffix_array(symbols, starts, ends)
        here, before, shared = common_prefixes(symbols, starts, ends, order, windows)
        equal = np.zeros(len(symbols) + 1, bool)
        equal[here[shared >= min_length]] = True
        equal[before[shared >= min_length]] = True
        edges = np.flatnonzero(np.append(False, equal[:-1]) != equal)
        first, last = edges[::2], edges[1::2]  # none reaches into the next text, whose windows begin later
        row = np.searchsorted(starts, first, "right") - 1
        n = len(row)
        taken = batch.select(["anchor", "content"]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays(
            [*taken.columns, pa.array((first - starts[row]).astype(np.int32)), pa.array((last - starts[row]).astype(np.int32)),
             pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], RESULTS)
        yield from _split_windows(batch, data, bounds, windows, min_length)


#: Columns of ``_compare``.
RESULTS = ["anchor", "content", "first", "last", "shards", "part", "windows"]
#: What a shard tells of a window: its hash, and where it begins in which text.
WINDOW = np.dtype([("hash", "<u8"), ("content", "<i8"), ("at", "<i4")])


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``SHARD_BYTES`` that end where an anchor's shard ends; each text once."""
    held: list[pa.RecordBatch] = []
    for batch in small_pieces(_once(batches), 4, SHARD_BYTES // 4):
        key = np.stack([batch.column(0).to_numpy(), batch.column(3).to_numpy()])
        if held:
            last = [held[-1].column(c)[-1].as_py() for c in (0, 3)]
            new = np.flatnonzero((key != np.array(last)[:, None]).any(0))
            if sum(b.nbytes for b in held) >= SHARD_BYTES // 2 and len(new):
                if new[0]:
                    held.append(batch.slice(0, int(new[0])))
                yield pa.concat_batches(held)
                held, batch = [], batch.slice(int(new[0]))
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows without those that equal the row before in anchor and content, as equal documents give."""
    last = None
    for batch in batches:
        if batch.num_rows:
            keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            new = np.append(last is None or (keys[:, 0] != last).any(), (keys[:, 1:] != keys[:, :-1]).any(0))
            last = keys[:, -1]
            yield batch if new.all() else batch.filter(pa.array(new))


def _split_windows(batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray, windows: np.ndarray,
                   min_length: int) -> Iterator[pa.RecordBatch]:
    """For each anchor that is split over shards, its windows here in ranges of their hashes, each sorted."""
    shards, anchors = batch.column("shards").to_numpy(), batch.column("anchor").to_numpy()
    contents = batch.column("content").to_numpy()
    for anchor in np.unique(anchors[shards > 1]):
        rows = np.flatnonzero(anchors == anchor)
        parts = int(shards[rows[0]])
        told = np.zeros(windows[rows].sum(), WINDOW)
        told["content"] = np.repeat(contents[rows], windows[rows])
        told["at"] = np.arange(len(told)) - np.repeat(np.cumsum(windows[rows]) - windows[rows], windows[rows])
        begin = np.repeat(bounds[rows], windows[rows]) + told["at"]
        told["hash"] = _content(gram_hashes(data, GRAM), begin, np.full(len(begin), min_length))
        told.sort(order="hash")
        splitters = (np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))
        cuts = [0, *np.searchsorted(told["hash"], splitters).tolist(), len(told)]
        ranges = [(n, told[a:b].tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        n = len(ranges)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, anchor)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()),
             pa.array(np.full(n, parts, np.int32)), pa.array([p for p, _ in ranges], pa.int32()),
             pa.array([w for _, w in ranges], pa.binary())], RESULTS)


def _merge(table: pa.Table) -> pa.Table:
    """Windows of one range of hashes that several shards of an anchor hold, by binary search in each other's lists."""
    lists = [np.frombuffer(x, WINDOW) for x in table.column("windows").to_pylist()]
    hashes = np.sort(np.concatenate([np.unique(x["hash"]) for x in lists]))
    shared = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
    found = []
    for told in lists:
        at = np.searchsorted(shared, told["hash"])
        hit = at < len(shared)
        hit[hit] = shared[at[hit]] == told["hash"][hit]
        found.append(told[hit])
    told = np.concatenate(found)
    told = told[np.lexsort((told["at"], told["content"]))]
    new = np.ones(len(told), bool)
    new[1:] = (told["content"][1:] != told["content"][:-1]) | (told["at"][1:] != told["at"][:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(told)) - 1 if len(told) else first
    return pa.table({
        "anchor": pa.array(np.full(len(first), table.column("anchor")[0].as_py(), np.int64)),
        "content": told["content"][first], "first": told["at"][first], "last": told["at"][last] + np.int32(1)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that their spans cover."""
    for batch in small_pieces(batches, 1, SHARD_BYTES):
        data, bounds = text_bytes(batch.column(1))
        spans = batch.column(2)
        edges = np.zeros(len(data) + 1, np.int32)
        row = np.repeat(np.arange(batch.num_rows), spans.fill_null([]).value_lengths().to_numpy())
        first, last = (x.to_numpy() for x in spans.flatten().flatten())
        np.add.at(edges, bounds[row] + first, 1)
        np.add.at(edges, bounds[row] + last, -1)
        covered = np.cumsum(edges)[:-1] > 0
        bound = np.zeros(len(data) + 1, bool)
        bound[bounds] = True
        begin = np.flatnonzero(covered & (bound[:-1] | ~np.append(False, covered[:-1])))
        stop = np.flatnonzero(covered & (bound[1:] | ~np.append(covered[1:], False))) + 1
        of = np.searchsorted(bounds, begin, "right") - 1
        kept = np.concatenate([[0], np.cumsum(~covered)])[bounds]
        ranges = [pa.array((x - bounds[of]).astype(np.int32)) for x in (begin, stop)]
        removed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)),
            pa.StructArray.from_arrays(ranges, ["first", "last"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(bounds)), removed,
             pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~covered])])],
            ["id", "n_bytes", "removed", "kept"])
