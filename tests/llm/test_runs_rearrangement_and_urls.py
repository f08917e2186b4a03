"""Periodic runs, fill-in-the-middle rearrangement and URL rules against plain computations.

All texts, URLs and rules are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from listingflow.llm import fill_in_middle, jobs, periodic_runs, url_rules

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words, min_length=6, min_exponent=4):
    """Brute force: for each period, the longest stretches in which words that far apart are equal."""
    found = {}
    for q in range(1, len(words) // min_exponent + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(min_length, min_exponent * q):
                found.setdefault((at, end + q - at), q)  # periods rise, so the first is the smallest
            at = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_texts():
    """Few different words, so that runs of all periods overlap, nest and touch the ends."""
    draw = random.Random(3)
    texts = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "\n" + "a\tb " * 400 + "a", "é 🙂 " * 9, "x" + " a b c" * 4 + " a b",
             "a b " * 5 + "c " + "a b " * 5 + "c " + ("a b " * 5 + "c ") * 3]
    for n in range(300):
        words = [draw.choice("abc"[:2 + n % 2]) for _ in range(draw.randrange(60))]
        at, q = draw.randrange(len(words) + 1), draw.randrange(1, 12)
        texts.append(draw.choice(["", " "]) + " ".join(words[:at] + words[at:at + q] * draw.randrange(7) + words[at:]))
    return texts


def test_periodic_runs(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic_runs.find_runs(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        words = re.findall(WORD, texts[r["doc_id"]] or "")
        runs = plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == runs, words
        assert r["collapsed"] == collapsed(words, runs)


def test_other_limits_for_runs(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in periodic_runs.find_runs(docs, min_length=3, min_exponent=3).collect():
        assert [tuple(x) for x in r["runs"]] == plain_runs(re.findall(WORD, texts[r["doc_id"]] or ""), 3, 3)


def test_long_texts_of_one_word_and_of_pairs(spark):
    docs = spark.createDataFrame([(1, "a " * 300_000), (2, "a b " * 100_000 + "a")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in periodic_runs.find_runs(docs).collect()}
    assert found[1]["runs"] == [(0, 300_000, 1)] and found[1]["collapsed"] == "a"
    assert found[2]["runs"] == [(0, 200_001, 2)] and found[2]["collapsed"] == "a b"


def test_the_run_that_fits_most_often(spark):
    texts = ["a b " * 5 + "x " + "c d e " * 5 + "c", "a b " * 5 + "x " + "c d e " * 5, "none", None]
    rows = {r["doc_id"]: r for r in jobs.report_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [tuple(rows[n])[1:6] for n in range(4)] == [
        (2, 11, 16, 3, 5333), (2, 0, 10, 2, 5000), (0, None, None, None, None), (0, None, None, None, None)]
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"0,10,2\n11,15,3\n").hexdigest()
    assert rows[3]["runs_sha256"] == rows[3]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(5)
    texts = [None, "", " ", "\n\n", "one", " one", "one ", "has <P> inside", "ends in <", "S> é 🙂 <M", "a\x0bb\x1cc\u00a0d"]
    texts += ["".join(draw.choice(["é", "word", "🙂<", ">", " ", "\n", "\t "]) for _ in range(draw.randrange(40))) for _ in range(300)]
    rows = [(n, t, "kept") for n, t in enumerate(texts)] + [(None, "no identifier here", "kept"), (None, None, None)] + [(7, "again", "x")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, form string")


def rearranged(doc_id, text, seed=42):
    """The same rearrangement by slicing strings."""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    first, last = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:last]), "".join(units[last:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearrangement_and_return(documents):
    made = fill_in_middle.rearrange(documents)
    expected = Counter((r["doc_id"], *rearranged(r["doc_id"], r["text"] or "")) for r in documents.collect())
    rows = made.collect()
    assert Counter((r["doc_id"], r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in rows) == expected
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert all(r["output_sha256"] == hashlib.sha256(r["output"].encode()).hexdigest() for r in rows)
    back = fill_in_middle.restore(made).collect()
    assert Counter((r["doc_id"], r["restored"]) for r in back) == Counter((r["doc_id"], r["text"] or "") for r in documents.collect())
    assert all(r["restored_sha256"] == hashlib.sha256(r["restored"].encode()).hexdigest() for r in back)


def test_pieces_are_cut_without_copying():
    whole = [fill_in_middle.Piece(memoryview(b"abc"), 0, 3), fill_in_middle.Piece(memoryview(b"defg"), 1, 4)]
    parts = fill_in_middle.cut(whole, [0, 2, 3, 6])
    assert [fill_in_middle.content(p) for p in parts] == [b"", b"ab", b"c", b"efg", b""]
    assert fill_in_middle.digest(whole) == hashlib.sha256(b"abcefg").hexdigest()


RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "Example.com", "/de/a"), ("allow", "org", None),
         ("block", "a.org", ""), ("allow", "x.net", "/same"), ("block", "x.net", "/same"), ("block", None, "/"), ("block", "", "/")]


def decided(url):
    """Host, path, rule and verdict by trying every rule."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate({c: c + 32 for c in range(65, 91)}), found[2]) if found else ("", "")
    fitting = [(len(of) + len(under or ""), len(of), verdict, of.lower() + (under or "")) for verdict, of, under in RULES
               if of and (host == of.lower() or host.endswith("." + of.lower())) and path.startswith(under or "")]
    best = max(fitting, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://A.B.Net/x?y#z", "https://www.example.net/en/1#top",
            "https://www.example.net/en", "http://notnet/", "ftp://example.com/de/abc", "http://m.example.com/de/b", "http://É.Org?q=a://b.net/",
            "x://a.org/1://b.net/", "http://b.a.org", "http://x.net/same/", "http://a.net\n/\nb", "http://net./", "http://" + "a." * 30_000 + "net/" + "b/" * 30_000]
    pages = spark.createDataFrame([(n, u, "clash") for n, u in enumerate(urls * 2)] + [(None, urls[5], None)], "page_id long, url string, Path string")
    rows = url_rules.judge_urls(pages, url_rules.rule_table(RULES, pages)).collect()
    assert Counter(tuple(r) for r in rows) == Counter((r["page_id"], r["url"], *decided(r["url"])) for r in pages.collect())
    nothing = url_rules.judge_urls(pages, url_rules.rule_table(RULES, pages).where("false"), otherwise="block")
    assert {(r["rule"], r["verdict"]) for r in nothing.collect()} == {(None, "block")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, url string")
    made = fill_in_middle.rearrange(none)
    for result in (periodic_runs.find_runs(none), made, fill_in_middle.restore(made),
                   url_rules.judge_urls(none, url_rules.rule_table(RULES, none))):
        assert result.count() == 0


def test_common_prefixes_of_sorted_suffixes():
    """Against sorting lists of words."""
    draw = np.random.default_rng(1)
    texts = [draw.integers(1, 4, n).tolist() + [0] for n in (0, 1, 50, 200, 3)] + [[1, 2] * 40 + [0]]
    codes, text = np.array(sum(texts, [])), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    order = periodic_runs.sorted_suffixes(codes, text)
    assert order.tolist() == sorted(range(len(codes)), key=lambda i: (text[i], codes[i:].tolist()))
    for (a, b), n in zip(zip(order, order[1:]), periodic_runs.common_prefixes(codes, order)[1:]):
        same = 0
        while text[a] == text[b] and codes[a + same] == codes[b + same]:
            same += 1
        assert n == same
