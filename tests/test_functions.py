"""Column helpers: trimming, parsing, ids and hashes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rebatewise.functions.hashing import keyed_fingerprint, surrogate_key
from rebatewise.functions.parse import parse_date, parse_money, to_long_id, whole_number
from rebatewise.functions.text import clean_id, clean_text, snake_case


def test_snake_case_examples_and_idempotence():
    cases = {"Net Amount": "net_amount", "partner-ID": "partner_id", "HTTPCode": "http_code",
             "TranDate": "tran_date", "  affiliate_id ": "affiliate_id"}
    for raw, want in cases.items():
        assert snake_case(raw) == want
        assert snake_case(snake_case(raw)) == want


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_money(spark):
    got = _one_col(spark, ["$1,234.50", " -5 ", "(5)", "", "NaN", "n/a", None, "0.004"],
                   lambda c: parse_money(clean_text(c)))
    assert got == [Decimal("1234.5"), Decimal("-5"), None, None, None, None, None,
                   Decimal("0.004")]


def test_parse_money_to_cents_rounds_half_away_from_zero(spark):
    got = _one_col(spark, ["0.004", "0.005", "-0.005", "12.345"],
                   lambda c: parse_money(c, "decimal(18,2)"))
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), Decimal("12.35")]


def test_to_long_id(spark):
    assert _one_col(spark, ["5001.0", "2.5", "3.5", "x", " 7 ", None], to_long_id) == \
        [5001, 2, 4, None, 7, None]


def test_whole_number(spark):
    assert _one_col(spark, ["3.0", "3", "2.5", "junk", None], whole_number) == \
        [3, 3, None, None, None]


def test_parse_date_layouts_and_impossible_dates(spark):
    got = _one_col(spark, ["2024-01-05", " 2024-01-17T00:00:00 ", "1/9/2025", "01/09/2025",
                           "2024-02-30", "2023-13-01", "not-a-date", "", None], parse_date)
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 17), dt.date(2025, 1, 9),
                   dt.date(2025, 1, 9), None, None, None, None, None]


def test_trim_removes_tabs_and_no_break_spaces(spark):
    got = _one_col(spark, ["\t Harbor  ", "  ", " A  B ", None], clean_text)
    assert got == ["Harbor", None, "A  B", None]


def test_clean_id_drops_float_suffix(spark):
    assert _one_col(spark, [" 201.0 ", "100", "", "5001.00", None], clean_id) == \
        ["201", "100", None, "5001.00", None]


def test_fingerprint_known_answer(spark):
    df = spark.createDataFrame([("1002", "2026-04"), (None, "2026-04")], "a string, m string")
    got = [r[0] for r in df.select(keyed_fingerprint("affiliate", ["a", "m"])).collect()]
    assert got[0] == "affiliate_37764b1c91ca1513"
    assert got[1].startswith("affiliate_") and got[1] != got[0]


def test_surrogate_key_keeps_null_slots(spark):
    df = spark.createDataFrame([("T1", None, "m"), ("T1", "m", None)], "a string, b string, c string")
    k = [r[0] for r in df.select(surrogate_key(["a", "b", "c"])).collect()]
    assert k[0] != k[1] and len(k[0]) == 32
