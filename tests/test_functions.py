"""Column expressions against hand-worked values."""

from pyspark.sql import functions as F

from shopstream.functions import json as js
from shopstream.functions.dates import age_in_365_day_years, strict_date
from shopstream.functions.text import mask_name, mask_phone, plain_decimal, slice_text, tokens
from shopstream.functions.time import day_of, hour_of


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_day_and_hour_in_zone(spark):
    ms = 1594828800000
    assert one_col(spark, [ms], lambda c: day_of(c), "bigint") == ["2020-07-15"]
    assert one_col(spark, [ms], lambda c: hour_of(c), "bigint") == ["16"]
    assert one_col(spark, [ms], lambda c: day_of(c, "Asia/Shanghai"), "bigint") == ["2020-07-16"]
    assert one_col(spark, [ms], lambda c: hour_of(c, "Asia/Shanghai"), "bigint") == ["00"]


def test_mask_name(spark):
    assert one_col(spark, ["Alice", "张三", "", None], mask_name) == ["A**", "张**", "**", None]


def test_mask_phone(spark):
    got = one_col(spark, ["13812345678", "+8613812345678", "1381234567", "138-1234-5678", None,
                          "1381234567813812345678"], mask_phone)
    assert got == ["138****5678", "+861****345678", "1381234567", "138-1234-5678", None,
                   "138****5678138****5678"]


def test_plain_decimal(spark):
    got = one_col(spark, ["10.5", "-3", "12,50", "", None, "1e3", "7.", "+2.345"], plain_decimal)
    assert [None if g is None else str(g) for g in got] == ["10.50", "-3.00", None, None, None, None, None, "2.35"]


def test_age_in_365_day_years(spark):
    got = one_col(spark, ["2000-07-20", "2000-07-21", "0000-00-00", "1990/5/3", "2001-02-30", None,
                          "2021-07-15", "2022-07-16"], lambda c: age_in_365_day_years(c, "2020-07-15"))
    # A birthday after the as-of day gives a negative age, truncated toward zero.
    assert got == [20, 19, None, None, None, None, -1, -2]


def test_strict_date(spark):
    got = one_col(spark, ["2026-05-07", "2026-5-7", "2026-02-30", "x", None], lambda c: strict_date(c).cast("string"))
    assert got == ["2026-05-07", None, None, None, None]


def test_tokens(spark):
    got = one_col(spark, ["小米Play 手机 4GB+64GB", None, "  ", "ＡＢ café", "T恤 XL"], tokens)
    assert got == [["小", "米", "play", "手", "机", "4gb", "64gb"], [], [], ["ａｂ", "café"], ["t", "恤", "xl"]]


def test_slice_text(spark):
    got = one_col(spark, ["2026-05-03T10:11:12", "2026-05-03", None, "2026"], lambda c: slice_text(c, 12, 2))
    assert got == ["10", None, None, None]


def test_json_objects_and_fields(spark):
    # Made-up message bodies covering every shape the intake sees.
    bodies = ['{"mid":"m1","ts":"x","n":37}', "[]", "null", '{"lo', None, "", "ping",
              '{"a": {"b": [1, 2]},\n "mid": 5}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        js.parse_json_object(F.col("body")).alias("o"))
    rows = df.select(
        F.col("o").isNotNull().alias("is_obj"),
        js.field_text(F.col("o"), "n").alias("n"),
        js.is_nonempty_string_field(F.col("o"), "mid").alias("has_mid"),
    ).collect()
    assert [r.is_obj for r in rows] == [True, False, False, False, False, False, False, True]
    assert rows[0].n == "37" and rows[0].has_mid is True
    assert rows[7].has_mid is False


def test_with_field_replaces_ts(spark):
    import json

    df = spark.createDataFrame([('{"ts":"old","k":{"x":[1,null]},"s":"v"}',)], "body string")
    out = df.select(js.with_field(js.parse_json_object(F.col("body")), "ts", F.lit(5).cast("bigint"))).first()[0]
    assert json.loads(out) == {"ts": 5, "k": {"x": [1, None]}, "s": "v"}
