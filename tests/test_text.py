import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from streamtally.functions.routing import key_hash_partition
from streamtally.functions.text import decode_utf8, is_malformed_utf8, space_split
from tests.helpers import java_split

# Tokenizer edge cases: value, expected tokens of Java's split(" ").
EDGE_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a\nb c", ["a\nb", "c"]),
    ("a \n", ["a", "\n"]),
    ("a b", ["a b"]),
    ("A a a,", ["A", "a", "a,"]),
    ("你好 世界", ["你好", "世界"]),
    ("a\r\n b", ["a\r\n", "b"]),
    ("😀  é", ["😀", "", "é"]),
    (None, None),
]


def test_space_split_edge_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(EDGE_CASES)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", space_split("v").alias("t")).collect()}
    for i, (_, want) in enumerate(EDGE_CASES):
        assert got[i] == want, EDGE_CASES[i]


def test_space_split_matches_java_on_all_short_strings(spark):
    alphabet = ["a", " ", "\n", "\t", " "]
    values = ["".join(p) for n in range(0, 5) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.t for r in df.select("v", space_split("v").alias("t")).collect()}
    assert all(got[v] == java_split(v) for v in values)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "b", " ", "\t", "é", "　"]), max_size=12), min_size=1, max_size=20))
def test_space_split_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", space_split("v").alias("t")).collect():
        assert r.t == java_split(r.v)


def test_decode_replaces_each_malformed_sequence(spark):
    # Made-up byte strings, some deliberately malformed, to exercise the repair rules.
    samples = [
        b"a\xffb",
        b"\xe0\xa0",
        b"ok \xc3\xa9",
        b"\xf0\x9f\x98\x80x",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"",
        None,
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, b binary")
    rows = {r.i: r for r in df.select("i", decode_utf8("b").alias("t"), is_malformed_utf8("b").alias("bad")).collect()}
    for i, s in enumerate(samples):
        if s is None:
            assert rows[i].t is None and rows[i].bad is False
            continue
        expected = s.decode("utf-8", "replace")
        assert rows[i].t == expected
        try:
            s.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert rows[i].bad == (not valid)


def test_key_hash_partition_matches_crc32(spark):
    import zlib

    keys = ["u-0001", "", "ü", "u-deadbeef", None, "你好"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.p for r in df.select(key_hash_partition(F.col("k"), 6).alias("p")).collect()]
    want = [0 if k is None else zlib.crc32(k.encode("utf-8")) % 6 for k in keys]
    assert got == want
