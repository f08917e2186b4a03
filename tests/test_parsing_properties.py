import re
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from listingflow.functions import parse_count, parse_price, split_category

# Characters seen around formatted numbers: digits, separators, currency and units.
ALPHABET = "0123456789.,₹Rs %KkMe-+|  x"


def _float_rule(text):
    kept = re.sub(r"[^0-9.]", "", text)
    if not re.fullmatch(r"[0-9]*\.?[0-9]*", kept) or kept in ("", "."):
        return None
    return struct.unpack("f", struct.pack("f", float(kept)))[0]


def _int_rule(text):
    kept = re.sub(r"[^0-9]", "", text)
    if kept == "" or int(kept) > 2147483647:
        return None
    return int(kept)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=40, max_size=80))
def test_number_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    rows = df.select("raw", parse_price("raw").alias("f"), parse_count("raw").alias("i")).collect()
    for r in rows:
        want = _float_rule(r.raw)
        if want is None:
            assert r.f is None, r.raw
        else:
            assert r.f is not None and abs(r.f - want) <= abs(want) * 1.2e-7, r.raw
        assert r.i == _int_rule(r.raw), r.raw


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab|, &", max_size=10), min_size=20, max_size=40))
def test_split_then_join_gives_the_path_back(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "c string")
    for r in df.select("c", split_category("c").alias("l")).collect():
        assert "|".join(r.l) == r.c
        assert r.l == r.c.split("|")
