"""Mixing, sharding, language and quality models. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from listingflow.llm import language_id, mixing, quality_model, sharding

#: Frequent syllables of three invented languages.
SYLLABLES = {"xa": "ka to mi sha ren".split(), "xb": "blo gru fim zed wox".split(), "xc": "élu ñor çat süp öme".split()}


def words(lang: str, seed: int, count: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 3))) for _ in range(count))


def test_apportionment_follows_highest_quotients():
    draw = random.Random(5)
    for _ in range(200):
        votes = [draw.choice([0, 1, 5, 50, 500]) * draw.random() for _ in range(draw.randint(1, 8))]
        seats = draw.randint(0, 60)
        won = [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        assert mixing.apportion(votes, seats) == won


def test_targets_share_what_full_sources_leave():
    assert mixing.targets([100, 100, 1000], [3, 1, 2], 1.5, 2) == pytest.approx([200, 1450 / 3, 2900 / 3][:1] + [200, 1400])
    assert mixing.targets([], [], 1.5, 2) == []
    assert mixing.targets([0, 10], [1, 1], 1.5, 2) == [0, 15]


@pytest.fixture(scope="module")
def mixed(spark):
    rows = [(n, words("xa", n, 40 + n % 50), "big" if n % 3 else "small", "kept") for n in range(600)]
    rows += [(None, "a b c", None, None), (700, None, None, None), (701, " ", "big", None), (1, "same id", "small", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    sized = docs.withColumn("size", mixing.count_words(F.col("text")))
    return sized, mixing.mix(sized, {"big": 1, "small": 4, None: 1}, block_words=16)


def test_mix_meets_its_targets(mixed):
    docs, mix = mixed
    rows = mix.collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in ("big", "small", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 16
        assert own[0]["source_size"] == sum(r["size"] for r in own)
    again = mixing.mix(docs.repartition(7), {"big": 1, "small": 4, None: 1}, block_words=16)
    assert Counter((r["doc_id"], r["taken"]) for r in again.collect()) == Counter((r["doc_id"], r["taken"]) for r in rows)


def test_taken_texts_hold_the_words_taken(mixed):
    _, mix = mixed
    taken = Counter()
    for r in mixing.taken_texts(mix.drop("source")).collect():
        taken[r["doc_id"]] += len((r["text"] or "").split())
    assert +taken == +sum((Counter({r["doc_id"]: r["taken"]}) for r in mix.collect()), Counter())


def test_mix_of_many_shards_and_equal_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1_500)
    rows = [(n, 20 + n % 60, "ab"[n % 2]) for n in range(800)] + [(900, 7, "a")] * 300 + [(901, 0, "b")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string")
    found = mixing.mix(docs, [1, 3], block_words=8).collect()
    assert len(found) == len(rows) and len({r["taken"] for r in found if r["doc_id"] == 900}) == 1
    for source in "ab":
        own = [r for r in found if r["source"] == source]
        # Each shard takes whole blocks. One that ends within the 300 equal rows is shared by them in whole words.
        shards = -(-own[0]["source_size"] // 1_500)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 8 * shards + (600 if source == "a" else 0)
        assert all(sum(p["last"] - p["first"] for p in r["pieces"]) == r["taken"] <= 2 * r["size"] for r in own)
    # All but the two documents at the edges of each shard are taken whole.
    cut = [r for r in found if r["doc_id"] != 900 and r["size"] and r["taken"] % r["size"]]
    assert len(cut) <= 2 * sum(-(-r // 1_500) for r in {r["source_size"] for r in found})
    assert mixing.mix(docs.limit(0), [1, 3]).count() == 0


def test_shards_get_equal_slots_and_few_documents_move(spark):
    names = [f"s{n}" for n in range(20)]
    owners = sharding.lookup_table(names, 2003)
    assert set(Counter(owners).values()) == {100, 101}
    fewer = sharding.lookup_table(names[:-1], 2003)
    moved = sum(a != b for a, b in zip(owners, fewer) if a != 19)
    assert moved < 0.15 * len(owners)
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, None)], "doc_id long, shard string")
    placed = sharding.place(docs, names, slots=2003).collect()
    assert len(placed) == 4 and len({(r["doc_id"], r["shard"]) for r in placed}) == 2
    with pytest.raises(ValueError, match="not prime"):
        sharding.lookup_table(names, 2001)


def test_copies_do_not_fill_a_language_sample(spark):
    lang = next(iter(SYLLABLES))
    texts = [words(lang, n, 20) for n in range(5)]
    learned = language_id.learn_languages(spark.createDataFrame([(t, lang) for t in texts] * 10, "text string, lang string"), sample_rows=5)
    assert all(language_id.letters(t).encode() in learned[lang] for t in texts)


def test_languages_are_told_apart(spark):
    rows = [(n, words(lang, n, 5 + n % 60), lang) for lang in SYLLABLES for n in range(60)]
    learned = language_id.learn_languages(spark.createDataFrame(rows + [(0, None, "xa"), (0, "text", None)], "doc_id long, text string, lang string"))
    assert sorted(learned) == sorted(SYLLABLES)
    new = [(n, words(lang, n + 1000, 30).upper(), lang) for lang in SYLLABLES for n in range(20)]
    odd = [(None, None, "xa"), (1, "", None), (2, "123 !!", None)]
    found = language_id.identify(spark.createDataFrame(new + odd, "doc_id long, text string, score string"), learned).collect()
    right = sum(r["lang_pred"] == lang for r, (_, _, lang) in zip(found, new))
    assert right >= 58
    assert [(r["lang_pred"], r["score"], r["accepted"]) for r in found[-3:]] == [("und", 0.0, False)] * 3
    assert language_id.identify(spark.createDataFrame(odd, "doc_id long, text string, lang string"), {}).count() == 3


def test_quality_is_learned(spark):
    good = [(n, words("xa", n, 50)) for n in range(200)]
    bad = [(n + 200, " ".join(w + "###" for w in words("xa", n, 50).split())) for n in range(200)]
    docs = spark.createDataFrame(good + bad + [(900, None), (901, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n < 200)) for n in range(0, 400, 2)] + [(1, None)], "doc_id long, quality int")
    model = quality_model.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(docs, model).collect()}
    assert all((scores[n] > 0.5) == (n < 200) for n in range(1, 400, 2))
    assert all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]
    unlabelled = quality_model.train(docs, labels.where("false"))
    assert {round(r["score"], 6) for r in quality_model.score(docs, unlabelled).collect()} == {0.5}
    assert quality_model.score(docs.where("false"), model).count() == 0


def test_pairs_explain_what_single_measures_cannot():
    draw = np.random.default_rng(3)
    values = draw.random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(values[:3000], labels[:3000])
    assert model.pairs[0] == (0, 1)
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
