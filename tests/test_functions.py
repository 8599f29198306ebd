"""Column functions on small hand-built rows (values are made up for the tests)."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tripyard.functions import columns as C


def one(spark, expr, value=None, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_payment_description(spark):
    df = spark.createDataFrame([(None,), (1,), (2,), (6,), (7,), (0,)], "p int")
    got = [r[0] for r in df.select(C.payment_description("p")).collect()]
    assert got == ["EMPTY", "Credit card", "Cash", "Voided trip", "EMPTY", "EMPTY"]


def base_id_reference(text):
    """Plain-Python statement of the base id rule, used as the oracle."""
    if text is None or len(text) < 2 or not text[1:].isascii() or not text[1:].isdigit():
        return None
    n = int(text[1:])
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return prefix + format(n, "03x")


def test_base_id_matches_python_rule(spark):
    values = ["B02884", "B02883", "B02885", "B05000", None, " B01234", "UNKNOWN", "B", "B00000", "B1", "X99999999"]
    df = spark.createDataFrame([(v,) for v in values], "b string")
    got = [r[0] for r in df.select(C.base_id("b")).collect()]
    assert got == [base_id_reference(v) for v in values]
    assert got[:4] == ["s/b44", "a/b43", "e/b45", "e/1388"]


def test_base_id_python_udf_agrees(spark):
    from tripyard.functions.udfs import base_id_rule, base_id_udf, register

    df = spark.range(0, 3000).select(F.format_string("B%05d", "id").alias("b"))
    diff = df.where(~C.base_id("b").eqNullSafe(base_id_udf("b"))).count()
    assert diff == 0
    values = ["B02884", None, " B01234", "UNKNOWN", "B", "B00000"]
    assert [base_id_rule(v) for v in values] == [base_id_reference(v) for v in values]
    register(spark)
    assert spark.sql("SELECT base_id('B05000') AS b").first().b == "e/1388"


def test_surrogate_key_hashes_vendor_and_microsecond_time(spark):
    ts = dt.datetime(2020, 1, 2, 3, 4, 5)
    df = spark.createDataFrame([(2, ts)], "v int, t timestamp")
    got = df.select(C.surrogate_key(F.col("v"), C.timestamp_text("t"))).first()[0]
    assert got == hashlib.md5(b"2-2020-01-02 03:04:05.000000").hexdigest()


def test_surrogate_key_marks_null(spark):
    df = spark.createDataFrame([("B1", None)], "b string, t timestamp")
    got = df.select(C.surrogate_key(F.col("b"), C.timestamp_text("t"))).first()[0]
    assert got == hashlib.md5(b"B1-_null_").hexdigest()


def test_quarter_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 29, 23, 0),)], "t timestamp")
    row = df.select(C.quarter_label("t").alias("q"), C.prior_year_label("t").alias("p")).first()
    assert (row.q, row.p) == ("2020/Q1", "2019/Q1")


def test_growth_pct(spark):
    df = spark.createDataFrame([(150.0, 100.0), (10.0, None), (10.0, 0.0)], "c double, p double")
    got = [r[0] for r in df.select(C.growth_pct("c", "p")).collect()]
    assert got == [50.0, None, None]


def test_loose_numbers(spark):
    df = spark.createDataFrame([("1.0",), ("112",), ("",), ("N/A",), (" 3 ",), ("1.4e0",), (None,)], "v string")
    ints = [r[0] for r in df.select(C.int_from_text("v")).collect()]
    assert ints == [1, 112, None, None, 3, 1, None]
    decs = [r[0] for r in df.select(C.decimal_from_text("v")).collect()]
    assert [None if d is None else float(d) for d in decs] == [1.0, 112.0, None, None, 3.0, 1.4, None]


def test_epoch_millis_truncates(spark):
    got = one(spark, C.from_epoch_millis(F.col("v")), "1700000000123.456")
    assert got == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)


def test_split_item_missing_position_is_null(spark):
    df = spark.createDataFrame([("1, 2",)], "v string")
    row = df.select(C.split_item("v", ", ", 1).alias("a"), C.split_item("v", ", ", 5).alias("b")).first()
    assert (row.a, row.b) == ("2", None)


def test_date_range_filter_includes_whole_last_day(spark):
    rows = [(dt.datetime(2019, 10, 1, 0, 0),), (dt.datetime(2019, 11, 1, 23, 59, 59),), (dt.datetime(2019, 11, 2, 0, 0),)]
    df = spark.createDataFrame(rows, "t timestamp")
    assert df.where(C.date_range_filter("t", "2019-10-01", "2019-11-01")).count() == 2


def test_seconds_and_days_between(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 59), dt.datetime(2020, 1, 2, 0, 1))], "a timestamp, b timestamp")
    row = df.select(C.seconds_between("a", "b").alias("s"), C.days_between("a", "b").alias("d")).first()
    assert (row.s, row.d) == (120, 1)
