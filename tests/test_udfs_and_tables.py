from pyspark.sql import functions as F

from fareway.functions import scalar as S
from fareway.operators.tables import sink_dataset_layout, table_describe


def test_python_udf_matches_native_label(spark):
    df = spark.createDataFrame([(c,) for c in ["B02884", "B00009", "B00010", " b00021 ", None, "Bx", "B00000"]],
                               "code string")
    got = df.select(S.base_code_label("code").alias("a"), S.base_code_label_udf()("code").alias("b")).collect()
    assert all(r.a == r.b for r in got)


def test_sql_macro(spark):
    S.register_sql_macro(spark, "payment_label", "code INT", "STRING",
                         "CASE code WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' ELSE 'Unknown' END")
    got = [r[0] for r in spark.sql("SELECT payment_label(c) FROM VALUES (1), (2), (9) AS t(c)").collect()]
    assert got == ["Credit card", "Cash", "Unknown"]


def test_dataset_layout_and_describe(spark, scratch):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    paths = sink_dataset_layout({"alpha": a, "beta": a.select("id")}, scratch, "raw")
    assert set(paths) == {"alpha", "beta"}
    assert spark.read.parquet(paths["beta"]).columns == ["id"]
    a.createOrReplaceTempView("alpha_view")
    desc = table_describe(spark).filter(F.col("table_name") == "alpha_view").collect()
    assert [(r.ordinal, r.column_name) for r in desc] == [(1, "id"), (2, "s")]


def test_url_parameter_and_safe_divide(spark):
    df = spark.createDataFrame([("https://example.com/p?a=1&utm_source=news", 4.0, 0.0)], "u string, x double, y double")
    r = df.select(S.url_parameter("u", "utm_source").alias("p"), S.safe_divide("x", "y").alias("d")).first()
    assert r.p == "news" and r.d is None
