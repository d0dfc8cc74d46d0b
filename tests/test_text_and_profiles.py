"""Tokenising, word counts, ad-log parsing, JSON profiles and the SQL-registered functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickpulse.functions import udfs
from clickpulse.functions.text import split_keep_inner
from clickpulse.operators import ads, profiles as profile_ops, words
from clickpulse.sources import ad_log, profiles, text


def test_split_follows_jvm_rules(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), ("a\tb",), (None,)], "value string")
    got = [r.t for r in df.select(split_keep_inner("value", " ").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb"], None]


def test_word_count_matches_brute_force(spark):
    lines = ["hello hi", "hello world", "hi  Hello", "", "   ", "é é"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.word: r["count"] for r in words.word_count(df).collect()}
    want: dict[str, int] = {}
    for line in lines:
        toks = line.split(" ")
        while toks and toks[-1] == "":
            toks.pop()
        if line == "":
            toks = [""]
        for t in toks:
            want[t] = want.get(t, 0) + 1
    assert got == want


def test_tokenize_positions(spark):
    df = spark.createDataFrame([(" a  b ", 1)], "value string, arrival_ts int")
    got = [(r.word, r.position) for r in words.tokenize_lines(df).orderBy("position").collect()]
    assert got == [("", 0), ("a", 1), ("", 2), ("b", 3)]


def test_ad_log_parsing_and_rankings(spark):
    lines = [
        "1709337500000 1 5 20 9", "1709337501000 1 6 21 9", "1709337502000 1 5 20 2",
        "1709337503000 1 5 22 10", "1709337504000 1 5 22 3", "1709337505000 2 7 23 9",
        "1709337506000 3 7", "x 1 5 20 9", "1709337507000  4 5 20 9 ",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    fields = ad_log.ad_log_fields(df)
    top = sorted(tuple(r) for r in ads.top_ads_by_province(fields.where(F.col("province").isin("1", "2"))).collect())
    # Province counts need only five fields, so the line with a non-numeric time counts too.
    assert top == [("1", "10", 1, 2), ("1", "2", 1, 3), ("1", "9", 3, 1), ("2", "9", 1, 1)]
    parsed = ad_log.parse_ad_log(df)
    valid = ad_log.valid_ad_clicks(parsed).collect()
    assert len(valid) == 7  # the short line and the non-numeric time are quarantined
    shifted = [r for r in valid if r.ts_ms == 1709337507000][0]
    assert (shifted.province, shifted.city, shifted.ad_id) == ("", "4", "20")


# Profile lines are made up for the test, including malformed and mistyped ones.
PROFILE_LINES = [
    '{"id":1, "name":"Ann", "age":18}',
    '{"age":19, "id":2, "name":"Bo", "tags":["x"]}',
    '{"id":3, "name":"Straße", "age":20}',
    '{"id":4, "name":null, "age":"21"}',
    '{"id":5, "name":"Cy", "age":22.5}',
    '{"id":6, "name":7}',
    '{"id":7, "name":"Di", "ag',
    '[1, 2]',
]


def test_profiles_are_typed_strictly(spark):
    df = spark.createDataFrame([(v,) for v in PROFILE_LINES], "value string")
    got = sorted(tuple(r) for r in profiles.profiles(df).collect())
    assert got == [(1, "Ann", 18), (2, "Bo", 19), (3, "Straße", 20), (4, None, None), (5, "Cy", None), (6, None, None)]
    quarantined = profiles.parse_json_lines(df).where("status = 'quarantined'").select("value").collect()
    assert sorted(r.value for r in quarantined) == sorted(PROFILE_LINES[6:])


def test_only_a_whole_line_is_one_object(spark):
    # Made-up lines with something after their object, or with brackets that could hide it.
    bad = ['{"id":2} trailing', '{"id":3}{"id":4}', '{"id":3},{"id":4}', '{"id":3}] x', '{"id":3}} x', '{"id":3}]}', "", "7", None]
    good = ['  {"id":5, "name":"]}"} ', '{"id":1,"id":6}', "{}"]
    df = spark.createDataFrame([(v,) for v in bad + good], "value string")
    assert sorted(map(tuple, profiles.profiles(df).collect()), key=str) == [(5, "]}", None), (6, None, None), (None, None, None)]
    quarantined = profiles.parse_json_lines(df).where("status = 'quarantined'").collect()
    assert sorted(str(r.value) for r in quarantined) == sorted(map(str, bad))
    # The repeated key is allowed for these frames alone.
    repeated = spark.sql("""SELECT try_parse_json('{"id":1,"id":6}') IS NULL AS refused""")
    assert repeated.first().refused


def test_city_remark_merges_counts(spark):
    # Made-up clicks of three groups.
    rows = [("a", "Alpha", 2), ("a", "Beta", 1), ("a", "Alpha", 2), ("a", "Gamma", 1), ("a", "Beta", 2), ("b", "Beta", 1),
            ("b", "Alpha", 1), ("c", None, 5)]
    spark.createDataFrame(rows, "area string, city string, n bigint").createOrReplaceTempView("remark_clicks")
    udfs.register(spark)
    got = dict(map(tuple, spark.sql("SELECT area, city_remark(city, n) FROM remark_clicks GROUP BY area").collect()))
    assert got == {"a": "Alpha:50.00%, Beta:37.50%, 其他:12.50%", "b": "Alpha:50.00%, Beta:50.00%", "c": ""}
    got = dict(map(tuple, spark.sql("SELECT area, city_remark(city) FROM remark_clicks GROUP BY area").collect()))
    assert got["a"] == "Alpha:40.00%, Beta:40.00%, 其他:20.00%"


def test_adults_means_and_sql_functions(spark):
    df = spark.createDataFrame([(v,) for v in PROFILE_LINES], "value string")
    p = profiles.profiles(df)
    assert [r.id for r in profile_ops.adult_profiles(p).collect()] == [3]
    assert profile_ops.mean_age(p).collect()[0].mean_age == 19.0
    assert profile_ops.mean_age_sql(p.repartition(3)).collect()[0].mean_age == 19.0
    assert profile_ops.mean_age(p.where("age is null")).collect()[0].mean_age is None
    assert profile_ops.mean_age_sql(p.where("age is null")).collect()[0].mean_age is None
    upper = {r.id: r.name_upper for r in profile_ops.upper_names_sql(p).collect()}
    assert upper[3] == "STRASSE" and upper[4] is None and upper[1] == "ANN"


def test_inferred_schema_widens_mixed_types_to_text(spark):
    df = spark.createDataFrame([(v,) for v in PROFILE_LINES], "value string")
    inferred = profiles.read_with_inferred_schema(df)
    types = dict(inferred.dtypes)
    assert types["id"] == "bigint" and types["age"] == "string" and "tags" in types
    assert inferred.count() == 6


def test_text_roundtrip(spark, tmp_path):
    values = ["a b", "", "  ", "x\ty", "é", "ab\r", "\r", "a\rb"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    back = text.text_roundtrip(df, str(tmp_path / "lines"))
    assert sorted(r.value for r in back.collect()) == sorted(values)
    import pytest
    from pyspark.errors import PySparkException

    with pytest.raises(PySparkException):
        text.write_lines(df, str(tmp_path / "lines"))


def test_declared_boolean_and_double_fields(spark):
    from pyspark.sql import types as T

    # Made-up records for the test.
    lines = ['{"ok": true, "score": 1.5}', '{"ok": "yes", "score": 2}', '{"ok": false, "score": "3"}']
    schema = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("score", T.DoubleType())])
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [tuple(r)[:2] for r in profiles.parse_json_lines(df, schema).collect()]
    assert got == [(True, 1.5), (None, 2.0), (False, None)]
