"""Column functions on hand-written values, including awkward ones."""

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import (
    clean_email,
    clean_name,
    date_key,
    flag_before,
    item_part,
    month_label,
    name_part,
    parse_date,
    parse_decimal,
    parse_int,
    sales_amount,
    year_month,
)

D = decimal.Decimal


def one_column(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_parse_int_is_strict(spark):
    values = ["3", "+3", "-12", " 3", "3 ", "1.5", "x", "", None, "99999999999", "3\n", "٣"]
    assert one_column(spark, values, parse_int) == [3, 3, -12, None, None, None, None, None, None, None, None, None]


def test_parse_date_is_strict(spark):
    values = ["2020-01-15", "2021-02-30", "20200115", "31/12/2020", "not-a-date", "", None, " 2020-01-15", "2020-1-15"]
    assert one_column(spark, values, parse_date) == [dt.date(2020, 1, 15)] + [None] * 8


def test_parse_decimal_is_strict(spark):
    values = ["12.3456", "12.34567", "1.5", "-0.50", "+7", "N/A", "1.", ".5", "1e3", None]
    assert one_column(spark, values, parse_decimal) == [D("12.3456"), None, D("1.5"), D("-0.5"), D("7"), None, None, None, None, None]


def test_clean_name_trims_only_spaces(spark):
    nbsp = " Ana "
    values = [" Ana Lima ", "  ", "", None, "Jo  de", nbsp, "\tKai"]
    assert one_column(spark, values, clean_name) == ["Ana Lima", "Unknown", "Unknown", "Unknown", "Jo  de", nbsp, "\tKai"]


def test_clean_email(spark):
    values = [" ANA@Example.com ", "  ", None, "Zoë@X.test"]
    assert one_column(spark, values, clean_email) == ["ana@example.com", "", "unknown@unknown.com", "zoë@x.test"]


def test_cleaning_is_idempotent(spark):
    values = [" Ana  Lima ", "ÉLODIE@Mail.COM ", "  "]
    assert one_column(spark, values, lambda c: clean_name(clean_name(c))) == one_column(spark, values, clean_name)
    assert one_column(spark, values, lambda c: clean_email(clean_email(c))) == one_column(spark, values, clean_email)


def test_name_parts(spark):
    values = ["Jo de Souza", "Unknown", "Ana  Lima", "Kai "]
    assert one_column(spark, values, lambda c: name_part(c, 0)) == ["Jo", "Unknown", "Ana", "Kai"]
    assert one_column(spark, values, lambda c: name_part(c, 1)) == ["de", None, "", ""]


def test_item_parts(spark):
    values = ["Mountain-100 Black, 42", "Water Bottle", "Jersey, M, Blue", " a , b "]
    assert one_column(spark, values, lambda c: item_part(c, 0)) == ["Mountain-100 Black", "Water Bottle", "Jersey", "a"]
    assert one_column(spark, values, lambda c: item_part(c, 1)) == ["42", None, "M", "b"]


def test_calendar_attributes(spark):
    days = [dt.date(2019, 8, 1), dt.date(2020, 1, 5), dt.date(5, 12, 31)]
    assert one_column(spark, days, date_key, "d date") == [20190801, 20200105, 51231]
    assert one_column(spark, days, month_label, "d date") == ["Aug-2019", "Jan-2020", "Dec-0005"]
    assert one_column(spark, days, year_month, "d date") == ["201908", "202001", "000512"]


def test_month_label_ignores_locale_settings(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert one_column(spark, [dt.date(2019, 8, 1)], month_label, "d date") == ["Aug-2019"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sales_amount_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, D("1.0000"), D("0.0050")), (-1, D("1.0000"), D("-0.0050")), (3, D("4.9900"), D("1.1976")), (None, D("1"), D("1")), (2, D("1"), None)],
        "q int, p decimal(18,4), t decimal(18,4)",
    )
    got = [r[0] for r in df.select(sales_amount(F.col("q"), F.col("p"), F.col("t"))).collect()]
    assert got == [D("1.01"), D("-1.01"), D("16.17"), None, None]


def test_sales_amount_overflow_is_null(spark):
    df = spark.createDataFrame([(2000000000, D("99999999999999.0000"), D("0"))], "q int, p decimal(18,4), t decimal(18,4)")
    assert df.select(sales_amount(F.col("q"), F.col("p"), F.col("t"))).first()[0] is None


def test_flag_before(spark):
    days = [dt.date(2019, 7, 31), dt.date(2019, 8, 1), None]
    assert one_column(spark, days, flag_before, "d date") == [True, False, False]


def python_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def python_decimal(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,4})?", text):
        return None
    value = D(text)
    return value if abs(value) < D(10) ** 14 else None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


TEXT = st.one_of(
    st.text(alphabet="0123456789+-. ax", max_size=14),
    st.from_regex(r"\A[+-]?[0-9]{1,12}(\.[0-9]{0,6})?\Z"),
    st.from_regex(r"\A(19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]\Z"),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_parsers_match_a_direct_reading_of_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_int(F.col("s")), parse_decimal(F.col("s")), parse_date(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [(python_int(v), python_decimal(v), python_date(v)) for v in values]
