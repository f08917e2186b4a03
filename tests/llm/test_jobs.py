"""The jobs over whole tables: which rows they learn from, what they count, and how well they predict."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import tiktoken

from listingflow.llm import jobs, language_id, sharding
from listingflow.llm.vocabulary import SPLIT_PATTERN, read_ranks, vocabulary_path
from tests.conftest import tables


def documents(spark, scale):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{tables(scale)}/documents.parquet").collect()}


def by_id(rows):
    return {r["doc_id"]: r for r in rows.collect()}


def test_repeated_passages_of_all_documents(spark):
    data = {i: (r["text"] or "").encode() for i, r in documents(spark, "sf0.001").items()}
    counts = Counter(t[i:i + 200] for t in data.values() for i in range(len(t) - 199))
    found = by_id(jobs.remove_repeated_passages(spark, tables("sf0.001")))
    assert found.keys() == data.keys()
    for doc_id, text in data.items():
        covered = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if counts[text[i:i + 200]] > 1:
                covered[i:i + 200] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~covered[:-1]])
        spans = int((covered & ~np.append(False, covered[:-1])).sum())
        assert tuple(found[doc_id]) == (doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest())


def test_mix_of_all_documents(spark):
    docs, found = documents(spark, "sf0.01"), by_id(jobs.mix_sources(spark, tables("sf0.01")))
    sizes, taken = Counter(), Counter()
    for doc_id, row in found.items():
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", docs[doc_id]["text"] or ""))
        assert 0 <= row["taken"] <= 2 * row["size"]
        sizes[docs[doc_id]["source"]] += row["size"]
        taken[docs[doc_id]["source"]] += row["taken"]
    for doc_id, row in found.items():
        source = docs[doc_id]["source"]
        assert row["source_size"] == sizes[source] and abs(taken[source] - row["target"]) <= 64
    targets = {docs[i]["source"]: row["target"] for i, row in found.items()}
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1
    # Sources below twice their size share by weight.
    weights = {s: jobs.SOURCE_WEIGHTS[n % 3] for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    shares = {targets[s] / weights[s] for s in sizes if targets[s] < 2 * sizes[s] - 1e-6}
    assert max(shares) - min(shares) < 1e-3


def test_tokens_of_all_lines(spark):
    path = vocabulary_path(jobs.VOCABULARY)
    known = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    found = by_id(jobs.count_section_tokens(spark, tables("sf0.001")))
    for doc_id, row in documents(spark, "sf0.001").items():
        line_of = [n for n, line in enumerate((row["text"] or "").split("\n")) for _ in range(len(line.encode()) + 1)]
        counts, at = [0] * (line_of[-1] + 1), 0
        for token in known.encode_ordinary(row["text"] or ""):
            size = len(known.decode_single_token_bytes(token))
            shares = Counter(line_of[at:at + size])
            counts[max(shares, key=lambda n: (shares[n], -n))] += 1
            at += size
        assert found[doc_id]["section_tokens"] == counts and found[doc_id]["n_tokens"] == sum(counts)


def test_shards_of_all_documents(spark):
    found = by_id(jobs.shard_documents(spark, tables("sf0.01")))
    assert found.keys() == documents(spark, "sf0.01").keys()
    assert {r["shard"] for r in found.values()} <= set(jobs.SHARD_NAMES)
    # The table is filled in turns: no shard has two slots more than another.
    slots = Counter(sharding.lookup_table(jobs.SHARD_NAMES))
    assert max(slots.values()) - min(slots.values()) <= 1 and sum(slots.values()) == sharding.SLOTS
    none = spark.createDataFrame([], "doc_id long")
    assert sharding.place(none, jobs.SHARD_NAMES).isEmpty()


def test_languages_of_documents_not_learned_from(spark):
    docs, found = documents(spark, "sf0.01"), by_id(jobs.identify_languages(spark, tables("sf0.01")))
    right = []
    for doc_id, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        if not any(map(str.isalpha, docs[doc_id]["text"] or "")):
            assert row["lang_pred"] == "und"
        elif row["held_out"] and docs[doc_id]["lang"]:
            right.append(row["lang_pred"] == docs[doc_id]["lang"])
    assert np.mean(right) > 0.95


def test_texts_without_letters_have_no_language(spark):
    learned = {"xa": b"some made up words", "xb": b"andere erdachte worte"}
    texts = spark.createDataFrame([("½ ²",), ("١٢ 3",), (None,), ("½ a",)], "text string")
    assert [r["lang_pred"] == "und" for r in language_id.identify(texts, learned).collect()] == [True, True, True, False]


def test_quality_of_documents_not_learned_from(spark):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tables('sf0.01')}/labels.parquet").collect()}
    scores = defaultdict(list)
    for doc_id, row in by_id(jobs.score_quality(spark, tables("sf0.01"))).items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= jobs.GOOD_SCORE)
        if row["held_out"] and labels.get(doc_id) is not None:
            scores[labels[doc_id]].append(row["score"])
    better = np.array(scores[1])[:, None] - np.array(scores[0])
    assert ((better > 0) + (better == 0) / 2).mean() > 0.95
