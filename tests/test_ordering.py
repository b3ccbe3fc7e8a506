"""Block-wise row numbers equal one row_number over the whole group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlens.operators.ordering import numbered_within


def test_numbers_equal_a_window_over_the_whole_group(spark):
    rows = []
    # one hot group holding most rows, a few small groups, null block values
    for n in range(5000):
        rows.append(("hot", None if n % 97 == 0 else f"f{n % 7}", None if n % 89 == 0 else f"u{n % 13}", n % 11, n))
    for n in range(40):
        rows.append((f"g{n % 4}", f"f{n % 3}", None, n % 5, 10_000 + n))
    df = spark.createDataFrame(rows, "grp string, fund string, underlying string, days int, line bigint")
    got = numbered_within(
        df, ["grp"], [F.col("fund"), F.col("underlying")], [F.col("days"), F.col("line")], "pos"
    )
    whole = Window.partitionBy("grp").orderBy(
        F.col("fund").asc_nulls_first(), F.col("underlying").asc_nulls_first(), "days", "line"
    )
    want = df.withColumn("pos", F.row_number().over(whole).cast("int"))
    cols = ["grp", "fund", "underlying", "days", "line", "pos"]
    def by_line(df):
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: r[4])

    assert by_line(got) == by_line(want)
    assert got.columns == cols


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "grp string, k int")
    assert numbered_within(df, ["grp"], [F.col("k")], [F.col("k")], "pos").count() == 0
