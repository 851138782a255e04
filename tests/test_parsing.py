
from tierline.functions.parsing import is_padded, is_unparseable, parse_exact, parse_trimmed
from tierline.sources.csv_schema import infer_types


def values(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "v string")


def test_parse_trimmed_accepts_padding_and_rejects_junk(spark):
    df = values(spark, ["12", " 12 ", "NA", "", None, "1.5", "+7", "99999999999"])
    got = [r[0] for r in df.select(parse_trimmed("v", "INT")).collect()]
    assert got == [12, 12, None, None, None, None, 7, None]


def test_white_space_of_any_kind_around_values(spark):
    pad = " \t\n\r\f\v"
    expected = {"INT": ("-12", -12), "DOUBLE": ("1.5e1", 15.0), "TIMESTAMP": ("2024-01-04 19:40:08", None)}
    for kind, (text, value) in expected.items():
        df = values(spark, [pad + text + pad, text, text + pad + "x", pad])
        padded, plain, *junk = (r[0] for r in df.select(parse_trimmed("v", kind)).collect())
        assert padded == plain is not None and junk == [None, None]
        assert value is None or plain == value


def test_double_and_timestamp_shapes(spark):
    df = values(spark, ["2.5", " 0 ", "1e3", "NaN", "Infinity", "1d", ".5"])
    got = [r[0] for r in df.select(parse_trimmed("v", "DOUBLE")).collect()]
    assert got == [2.5, 0.0, 1000.0, None, None, None, 0.5]
    ts = values(spark, ["2024-01-04 19:40:08", "2024-02-30 00:00:00", "2024-01-04", "x"])
    got = [r[0] for r in ts.select(parse_trimmed("v", "TIMESTAMP")).collect()]
    assert got[0] is not None and got[1:] == [None, None, None]


def test_unparseable_and_padded_flags(spark):
    df = values(spark, ["NA", "  0 ", "3", "", "   ", None])
    rows = df.select(is_unparseable("v", "INT").alias("bad"), is_padded("v", "INT").alias("pad")).collect()
    assert [(r.bad, r.pad) for r in rows] == [
        (True, False), (False, True), (False, False), (False, False), (False, False), (False, False)
    ]


def test_exact_parse_refuses_padding(spark):
    df = values(spark, [" 3", "3"])
    assert [r[0] for r in df.select(parse_exact("v", "INT")).collect()] == [None, 3]


def test_type_inference_picks_narrowest(spark):
    rows = [
        ("1", "1", "1.5", "2024-01-01 00:00:00", "NA", None, " 2"),
        ("2", "3000000000", "2", "2024-01-02 10:00:00", "3", None, "4"),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    got = {r.column_name: r.inferred_type for r in infer_types(df).collect()}
    assert got == {"a": "INT", "b": "BIGINT", "c": "DOUBLE", "d": "TIMESTAMP", "e": "STRING", "f": "STRING",
                   "g": "STRING"}
    assert [r.position for r in infer_types(df).orderBy("position").collect()] == list(range(1, 8))
