"""Allow and block rules for URLs, looked up by hash.

A rule names a host and the start of a path. It fits a URL on that host or any of its subdomains whose path
starts like that. Of the rules that fit a URL the longest decides.

Each URL is expanded into the host suffixes and path prefixes that could be a rule: for every number of
host labels and every length of path that some rule has, one expression. These meet the rules in an
equi-join on the first bytes of their SHA-256. Then the full digest is confirmed, and the longest rule
taken. All of it runs on the distinct hosts and paths, in built-in expressions, so a URL that many pages
share is judged once, and no list of rules is too long.

Only the shapes of rules (labels and path length) come to the driver: as many as rules differ in
them, a few hundred for a long list.

Defined results: the host lies behind the first ``://``, up to ``/``, ``?`` or ``#``, in lower case (A to Z
only); the path goes on from there up to ``?`` or ``#``. A URL that is null or has no ``://`` has neither,
and no rule fits it. Rules without a host fit nothing; a null path counts as empty. Of equally long
rules the longer host decides, and of equal ones a block. Repeated rows have equal results. An empty
table gives an empty result. Rows keep their columns; a column named like a result is replaced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Host and path of a URL.
PARTS = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Hexadecimal digits of a digest on which URLs and rules are joined.
JOINED_DIGITS = 8
RESULTS = ("host", "path", "rule", "verdict")


def lower_case(host: Column) -> Column:
    """The host with A to Z in lower case."""
    return F.translate(host, CAPITALS, CAPITALS.lower())


def host_of(url: Column) -> Column:
    return lower_case(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    """A digest of an expression; neither part of a URL holds the sign between them."""
    return F.sha2(F.concat(host, F.lit("#"), path), 256)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the rule that decides) and ``verdict``.

    ``rules`` has columns host, path and verdict (allow or block). ``otherwise`` is the verdict where
    none fits.
    """
    kept = [c for c in pages.columns if c.lower() not in RESULTS]
    split = pages.select(*[pages[c].alias(f"c{n}") for n, c in enumerate(kept)],
                         host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    decided = deciding_rules(split.select("host", "path").distinct(), rules)
    return split.join(decided, ["host", "path"], "left").select(
        *[F.col(f"c{n}").alias(c) for n, c in enumerate(kept)],
        "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def deciding_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for each host and path in ``urls`` that a rule fits."""
    listed = (rules.where("host <> ''").select(lower_case(F.col("host")).alias("of"), F.coalesce("path", F.lit("")).alias("under"), "verdict")
              .groupBy("of", "under").agg(F.max("verdict").alias("verdict"))  # block comes after allow
              .withColumn("rule_digest", _digest(F.col("of"), F.col("under"))))
    shapes = listed.select(_labels(F.col("of")), F.length("under")).distinct().collect()
    expressions = F.filter(F.array(*[
        F.when(F.length("path") >= length, _digest(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))
        for labels, length in sorted(shapes)]), lambda x: x.isNotNull()) if shapes else F.array().cast("array<string>")
    expanded = urls.where("host <> ''").withColumn("digest", F.explode(F.array_distinct(expressions)))
    met = expanded.withColumn("start", F.substring("digest", 1, JOINED_DIGITS)).join(
        listed.withColumn("start", F.substring("rule_digest", 1, JOINED_DIGITS)), "start").where("digest = rule_digest")
    size = F.struct((F.length("of") + F.length("under")).alias("all"), F.length("of").alias("host"))
    longest = F.max_by(F.struct(F.concat("of", "under").alias("rule"), "verdict"), size)
    return met.groupBy("host", "path").agg(longest.alias("longest")).select("host", "path", "longest.*")


def rule_table(rules: list[tuple[str, str, str]], like: DataFrame) -> DataFrame:
    """``rules`` (verdict, host, path) as a table in the session of ``like``."""
    return like.sparkSession.createDataFrame(rules, "verdict string, host string, path string")
