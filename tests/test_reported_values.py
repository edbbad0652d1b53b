"""Hand-written rows, made up for these tests, that once gave wrong results."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from almanac.functions import exact, html
from almanac.plans import quality, series
from almanac.streaming.jobs import read_stream


def _exact(total):
    """A stored total as a Python fraction."""
    return None if total is None else sum((Fraction(p.units) * Fraction(10) ** (24 * p.sign * p.order)
                                           for p in total), Fraction(0))


def test_sums_are_exact_for_numbers_of_any_size(spark):
    rng = random.Random(5)
    rows = [("given", "a", v) for v in ["1e20", "1e-13", "5", "x", None]]
    rows += [("null", "a", "x"), ("zero", "a", "1e400"), ("zero", "a", "-1e400"), ("tiny", "a", "1e-16"),
             ("tiny", "b", "2e-16"), ("half", "a", "-500000000000"), ("half", "b", "500000000000"),
             ("half", "b", "-1e12"), ("long", "a", "9" * 70 + "." + "9" * 70), ("long", "b", "1e70")]
    for g in range(60):
        for y in "abc":
            for _ in range(rng.randint(1, 6)):
                digits = str(rng.choice([1, 5, 10 ** 12, 10 ** 24 - 1, rng.randrange(10 ** 30)]))
                cut = rng.randint(1, len(digits))
                text = digits[:cut] + ("." + digits[cut:] if digits[cut:] else "")
                rows.append((f"g{g}", y, rng.choice(["", "-", "+"]) + text + rng.choice(["", "", f"e{rng.randint(-60, 60)}"])))
    want = {}
    for s, y, v in rows:
        old = want.setdefault((s, y), None)
        if v not in ("x", None):
            want[s, y] = (old or 0) + Fraction(v)
    df = spark.createDataFrame(rows, "s string, y string, v string")
    found = exact.totals(exact.sum_parts(df, ["s", "y"], "v"), ["s", "y"]).withColumn("d", exact.as_double(F.col("total")))
    got = found.collect()
    assert {(r.s, r.y): _exact(r.total) for r in got} == want
    assert all(r.d == pytest.approx(float(want[r.s, r.y]), rel=1e-14, abs=0) for r in got if r.total is not None)
    # Equal sums have equal totals, and totals sort by value.
    order = [want[r.s, r.y] for r in sorted((r for r in got if r.total is not None), key=lambda r: r.total)]
    assert order == sorted(order)
    assert len({str(r.total) for r in got if r.total is not None}) == len(set(order))
    pairs = found.alias("a").join(found.alias("b"), F.expr("a.s = b.s and a.y < b.y"))
    for r in pairs.select("a.s", "a.y", F.col("b.y").alias("z"),
                          exact.difference(F.col("a.total"), F.col("b.total")).alias("gap")).collect():
        assert _exact(r.gap) == want[r.s, r.y] - want[r.s, r.z]


def test_texts_of_one_number_have_one_key(spark):
    texts = ["1.50", "1.5", "15e-1", "+1.5", "-1.5", "0", "-0e99", "1e3", "1000", "1e-16", "10e-17", "2e-16",
             "1e30", "1" + "0" * 30, "-1e30", "x", "1234567890123", "1234567890123.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    keys = {r.t: r.k for r in df.select("t", exact.number_key(F.col("t")).alias("k")).collect()}
    assert keys.pop("x") is None
    assert all((keys[a] == keys[b]) == (Fraction(a) == Fraction(b)) for a in keys for b in keys)


def test_tiny_and_huge_values_decide_reports(spark):
    rows = [("S", "2014", "Q01", "1e-16"), ("S", "2015", "Q01", "2e-16"), ("B", "2014", "Q01", "1e30"),
            ("B", "2015", "Q01", "1e30"), ("B", "2015", "Q02", "1e-16")]
    obs = spark.createDataFrame([(1, i, "f", *r, None, None, None) for i, r in enumerate(rows)],
                                "load_id long, line_no long, file_name string, series_id string, year string, period string,"
                                " value string, footnote_codes string, published_at timestamp_ntz, loaded_at timestamp_ntz")
    assert {r.series_id: (r.year, r.total_value) for r in series.best_period(obs).collect()} == {
        "S": ("2015", 2e-16), "B": ("2015", 1e30)}
    assert {r.series_id: r.change for r in series.year_over_year(obs).where("year = 2015").collect()} == {
        "S": 1e-16, "B": 1e-16}
    assert {r.series_id: r.mean_value for r in series.series_range_stats(obs).collect()}["B"] == pytest.approx(2e30 / 3)
    twice = obs.unionAll(obs.withColumn("value", F.lit("3e-16")))
    assert {r.n_values for r in quality.conflicting_observations(twice).collect()} == {2}


def test_comment_marks_inside_scripts_hide_nothing(spark):
    pages = ['<script>var s="<!--";</script><a href="kept.txt">', '<!-- <script> --><a href="b.txt">',
             '<!-- <a href="no.txt"> --><script><a href="no.txt"></script>']
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r[0] for r in df.select(html.listed_names("html")).collect()] == [["kept.txt"], ["b.txt"], []]


def test_a_row_counts_once_per_footnote(spark):
    obs = spark.createDataFrame([("R, R",), ("R,P",)], "footnote_codes string")
    lists = spark.createDataFrame([], "list_name string, code string, code_text string")
    assert {r.code: r.n_rows for r in quality.footnote_summary(obs, lists).collect()} == {"R": 2, "P": 1}


def test_tables_stored_as_folders_can_be_streamed(spark, tmp_dir):
    spark.range(10).repartition(3).write.parquet(f"{tmp_dir}/t.parquet")
    spark.range(10, 12).write.parquet(f"{tmp_dir}/t-later.parquet")
    spark.range(99).write.parquet(f"{tmp_dir}/tother.parquet")
    query = (read_stream(spark, tmp_dir, "t").writeStream.trigger(availableNow=True).format("memory")
             .queryName("streamed").option("checkpointLocation", f"{tmp_dir}/c").start())
    query.awaitTermination()
    assert spark.table("streamed").count() == 12
