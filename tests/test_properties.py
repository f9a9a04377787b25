"""Generated inputs: the column expressions agree with plain-Python definitions."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rebatewise.functions.parse import parse_money
from rebatewise.functions.text import WHITESPACE_CHARS, clean_id, snake_case, trim_edges

EDGE = list(" \t\n\r\x0b\x0c\xa0  　\x85")
BODY = st.text(alphabet=st.sampled_from(list("ab Z09.-_é漢$,") + [" "]), max_size=8)
PADDED = st.builds(lambda left, body, right: "".join(left) + body + "".join(right),
                   st.lists(st.sampled_from(EDGE), max_size=3), BODY,
                   st.lists(st.sampled_from(EDGE), max_size=3))


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(PADDED, min_size=20, max_size=60))
def test_trim_matches_python_strip(spark, values):
    assert _eval(spark, values, trim_edges) == [v.strip(WHITESPACE_CHARS) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(PADDED, st.builds(lambda s: s + ".0", PADDED)), min_size=20,
                max_size=60))
def test_clean_id_matches_python(spark, values):
    def want(v):
        t = v.strip(WHITESPACE_CHARS)
        t = t[:-2] if t.endswith(".0") else t
        return t or None
    assert _eval(spark, values, clean_id) == [want(v) for v in values]


MONEY = st.builds(
    lambda sign, dollar, whole, frac, pad: f"{pad}{sign}{dollar}{whole}{frac}{pad}",
    st.sampled_from(["", "-"]), st.sampled_from(["", "$"]),
    st.integers(0, 10**9).map(lambda n: f"{n:,}" if n % 3 == 0 else str(n)),
    st.one_of(st.just(""), st.text(alphabet="0123456789", min_size=1, max_size=8)
              .map(lambda d: "." + d)),
    st.sampled_from(["", " ", "\t"]),
)


JUNK = st.sampled_from(["n/a", "NaN", "(12.50)", "", "  ", "1.2.3", "--5", "abc"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(MONEY, JUNK), min_size=20, max_size=60))
def test_money_matches_python_decimal(spark, values):
    def want(v):
        t = v.strip()
        for ch in "$, \t\n\x0b\x0c\r":
            t = t.replace(ch, "")
        if not t or not all(c in "0123456789.-" for c in t):
            return None
        try:
            d = Decimal(t)
        except InvalidOperation:
            return None
        return d.quantize(Decimal("0.00000001"))
    got = _eval(spark, values, lambda c: parse_money(trim_edges(c)))
    assert got == [want(v) for v in values]


@given(st.text(alphabet=st.sampled_from(list("aBcD xY-_9")), min_size=1, max_size=20))
def test_snake_case_is_idempotent(name):
    once = snake_case(name)
    assert snake_case(once) == once
    assert once == once.lower()
