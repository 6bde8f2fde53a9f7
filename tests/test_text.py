"""Tokenizer and decoding rules on hand-made lines, including the edge cases that
documents without odd spacing never exercise."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.functions.text import decode_utf8, is_well_formed_utf8, split_words
from tests.brute import java_space_split

# Each pair is a message and the tokens Java's String.split(" ") returns for it.
CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a\nb c", ["a\nb", "c"]),
    ("a \n", ["a", "\n"]),
    ("A a a,", ["A", "a", "a,"]),
    ("你好 世界", ["你好", "世界"]),
    ("a b", ["a b"]),
    ("  a  b  ", ["", "", "a", "", "b"]),
    (None, None),
]


def test_split_matches_java(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "line string")
    got = [r.t for r in df.select(split_words("line").alias("t")).collect()]
    assert got == [t for _, t in CASES]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "b", " ", "\t", "\n", " ", "é"]), max_size=12), min_size=1, max_size=20))
def test_split_property(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.t for r in df.select(split_words("line").alias("t")).collect()]
    assert got == [java_space_split(s) for s in lines]


# Byte strings, some deliberately ill-formed for the test: a stray byte, an encoded
# surrogate, an overlong NUL, a cut four-byte sequence, a code point past U+10FFFF.
BYTES = [
    b"a\xffb",
    b"\xed\xa0\x80",
    b"\xc0\x80",
    b"\xf0\x9f\x98",
    b"\xf4\x90\x80\x80",
    b"ab\xe2\x82",
    b"\xe2\x82\xacx",
    b"ok",
    b"",
    None,
]


def test_decode_replaces_maximal_subparts(spark):
    df = spark.createDataFrame([(b,) for b in BYTES], "v binary")
    rows = df.select(decode_utf8("v").alias("t"), is_well_formed_utf8("v").alias("ok")).collect()
    for b, r in zip(BYTES, rows):
        if b is None:
            assert r.t is None and r.ok is None
            continue
        assert r.t == b.decode("utf-8", "replace")
        try:
            b.decode("utf-8", "strict")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r.ok == valid


def test_valid_utf8_round_trips(spark):
    texts = ["plain", "ümlaut", "é", "😀 emoji", "", "tab\tnew\nline"]
    df = spark.createDataFrame([(t.encode("utf-8"),) for t in texts], "v binary")
    back = [r.t.encode("utf-8") for r in df.select(decode_utf8("v").alias("t")).collect()]
    assert back == [t.encode("utf-8") for t in texts]
