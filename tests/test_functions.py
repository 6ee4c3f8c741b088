"""Column functions on hand-made values, including the edge cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tabspark import functions as fn


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_discount(spark):
    raw = ["12,5", "1.234,56", "7abc", "", "%10", "-5", " 15 ", "9,99", "abc", None, " 12",
           "0,005", "12.", ".5"]
    want = ["12.50", "1.23", "7.00", "0.00", "0.00", "-5.00", "15.00", "9.99", "0.00", "0.00",
            "12.00", "0.01", "12.00", "0.50"]
    got = one_col(spark, raw, "string", fn.parse_discount)
    assert [str(x) for x in got] == want


def test_normalize_note(spark):
    # made-up notes, padded with the kinds of white space a till sends
    raw = [" şekersiz ", "şekersiz", "ŞEKERSİZ", "\t\n", "", None, " sıcak　",
           "a  b", "🍓 "]
    want = ["şekersiz", "şekersiz", "ŞEKERSİZ", None, None, None, "sıcak", "a  b", "🍓"]
    assert one_col(spark, raw, "string", fn.normalize_note) == want


def test_truncate_description_counts_code_points(spark):
    s250, s251 = "a" * 250, "b" * 251
    emoji = "🍓" * 251
    got = one_col(spark, [s250, s251, emoji, None], "string", fn.truncate_description)
    assert got[0] == s250
    assert got[1] == "b" * 247 + "..."
    assert got[2] == "🍓" * 247 + "..."
    assert got[3] is None
    again = one_col(spark, got[:3], "string", fn.truncate_description)
    assert again == got[:3]


def test_week_labels(spark):
    days = [dt.datetime(2021, 1, 1, 12), dt.datetime(2021, 1, 4), dt.datetime(2025, 1, 1),
            dt.datetime(2024, 12, 30, 23, 59)]
    got = one_col(spark, days, "timestamp_ntz", lambda c: fn.period_label(c, "weekly"))
    assert got == ["2021-00", "2021-01", "2025-01", "2024-53"]
    got = one_col(spark, days[:1], "timestamp_ntz", lambda c: fn.period_label(c, "other"))
    assert got == ["2021-01-01"]


def test_business_day(spark):
    times = [dt.datetime(2024, 3, 2, 5, 0), dt.datetime(2024, 3, 2, 3, 59),
             dt.datetime(2024, 3, 2, 6, 0), dt.datetime(2024, 3, 2, 4, 0)]
    days = one_col(spark, times, "timestamp_ntz", fn.business_day)
    assert days == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 2),
                    dt.date(2024, 3, 1)]
    covered = one_col(spark, times, "timestamp_ntz", fn.business_covered)
    assert covered == [False, True, True, True]
    assert fn.business_range("2024-03-02 05:00:00") == (
        dt.datetime(2024, 3, 1, 6), dt.datetime(2024, 3, 2, 4))


def test_money_texts(spark):
    vals = [Decimal("1234.50"), Decimal("-5.00"), Decimal("0.00"), Decimal("12345678.90")]
    assert one_col(spark, vals, "decimal(10,2)", fn.format_money) == [
        "1234.50", "-5.00", "0.00", "12345678.90"]
    assert one_col(spark, vals[:2], "decimal(10,2)", lambda c: fn.format_money(c, True)) == [
        "₺1234.50", "₺-5.00"]


def test_payment_text(spark):
    got = one_col(spark, ["cash:50.00|veresiye:40.00", None, "credit_card:10.00|kart:5.00",
                          "discount:1.00|meal_card:2.50"], "string", fn.payment_text)
    assert got == ["Nakit (₺50.00), Veresiye (₺40.00)", "-",
                   "Kredi Kartı (₺10.00), kart (₺5.00)", "İskonto (₺1.00), Yemek Çeki (₺2.50)"]


def test_in_range_defaults_to_the_day(spark):
    start, end = fn.resolve_range(None, None, dt.datetime(2024, 3, 2, 15, 0))
    assert start == dt.datetime(2024, 3, 2)
    assert end == dt.datetime(2024, 3, 2, 23, 59, 59, 999000)
    times = [dt.datetime(2024, 3, 2, 0, 0), dt.datetime(2024, 3, 2, 23, 59, 59),
             dt.datetime(2024, 3, 3, 0, 0), dt.datetime(2024, 3, 1, 23, 59, 59)]
    got = one_col(spark, times, "timestamp_ntz",
                  lambda c: fn.in_range(c, as_of=dt.datetime(2024, 3, 2, 15)))
    assert got == [True, True, False, False]


def test_customer_label(spark):
    df = spark.createDataFrame([("Ali", "0555 1"), ("Can", None), ("Eda", "")],
                               "name string, phone string")
    got = [r[0] for r in df.select(fn.customer_label("name", "phone")).collect()]
    assert got == ["Ali  - 0555 1", "Can ", "Eda "]


def test_parse_amount(spark):
    raw = ["₺1.234,50", "50", "12,5", "-7", "abc", "", None, "₺ 40,00"]
    got = one_col(spark, raw, "string", fn.parse_amount)
    assert [None if x is None else str(x) for x in got] == [
        "1.23", "50.00", "12.50", "7.00", None, None, None, "40.00"]
