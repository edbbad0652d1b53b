"""Cleaning and ranking rules of the series reports on small hand-built rows."""

import datetime as dt

from almanac.plans import series
from almanac.plans.cleaning import clean_observations

OBS_SCHEMA = ("load_id bigint, line_no bigint, file_name string, series_id string, year string, "
              "period string, value string, footnote_codes string, published_at timestamp_ntz, "
              "loaded_at timestamp_ntz")
T0 = dt.datetime(2020, 1, 1)


def obs(spark, rows):
    full = [(1, i + 2, "f.data", s, y, p, v, None, T0, T0) for i, (s, y, p, v) in enumerate(rows)]
    return spark.createDataFrame(full, OBS_SCHEMA)


# Made-up series lines; BADNUM carries a value that is not a number on purpose.
FIXTURE = [
    ("PRS30006032 ", "2012", "Q01", "   1.5"),
    ("PRS30006032 ", "2013", "Q01", "   0.5"),
    ("PRS30006032 ", "2013", "Q02", "   2.0"),
    ("PRS30006032 ", "2018", "Q01", "  -1.0"),
    ("PRS30006032 ", "2020", "Q01", "  0.25"),
    ("TIE", "2014", "Q01", "3.0"),
    ("TIE", "2015", "Q01", "1.0"),
    ("TIE", "2015", "Q02", "2.0"),
    ("ROLLUP", "2014", "Q01", "4.0"),
    ("ROLLUP", "2015", "Q01", "3.0"),
    ("ROLLUP", "2015", "Q05", "3.0"),
    ("NEG", "2014", "Q01", "-2.0"),
    ("NEG", "2015", "Q01", None),
    ("ALLNULL", "2014", "Q01", None),
    ("BADNUM", "2014", "Q01", "-"),
]


def test_best_period_fixture(spark):
    got = [tuple(r) for r in series.best_period(obs(spark, FIXTURE)).collect()]
    assert got == [
        ("ALLNULL", "2014", None),
        ("BADNUM", "2014", None),
        ("NEG", "2014", -2.0),
        ("PRS30006032", "2013", 2.5),
        ("ROLLUP", "2015", 6.0),
        ("TIE", "2014", 3.0),
    ]


def test_null_year_loses_ties_and_null_total_ranks_last(spark):
    rows = [("A", None, "Q01", "5"), ("A", "2001", "Q01", "5"), ("B", "2001", "Q01", None),
            ("B", None, "Q01", "1"), ("C", None, "Q01", "1")]
    got = {r.series_id: (r.year, r.total_value) for r in series.best_period(obs(spark, rows)).collect()}
    assert got == {"A": ("2001", 5.0), "B": (None, 1.0), "C": (None, 1.0)}


def test_exact_decimal_sum_has_no_float_drift(spark):
    rows = [("S", "2001", "Q01", "0.1")] * 10 + [("S", "2002", "Q01", "1.0")]
    got = {r.year: r.total_value for r in series.period_totals_report(obs(spark, rows)).collect()}
    # 0.1 summed ten times is exactly 1.0 as a decimal; the tie goes to 2001.
    assert got["2001"] == 1.0
    assert series.best_period(obs(spark, rows)).first().year == "2001"


def test_value_parsing(spark):
    # "\u00a01" has a non-breaking space, which trimming keeps; "12\n" ends in a
    # line break.  Neither is a number.
    rows = [("S", "2001", "Q01", v) for v in
            ["  1.5", "-", "", "   ", None, "1e3", "+2", "abc", "1.", "-0.25", "\u00a01", " 1",
             "12\n"]]
    vals = [r.value for r in clean_observations(obs(spark, rows)).orderBy("line_no").collect()]
    assert vals == [1.5, None, None, None, None, 1000.0, 2.0, None, None, -0.25, None, 1.0, None]


def test_trim_removes_only_spaces(spark):
    rows = [("\tS ", " 2001 ", " Q01", "1")]
    r = clean_observations(obs(spark, rows)).first()
    assert (r.series_id, r.year, r.period) == ("\tS", "2001", "Q01")


def test_top_k_rank_one_equals_best(spark):
    df = obs(spark, FIXTURE)
    top = {(r.series_id, r.year) for r in series.top_k_periods(df, 3).filter("rank = 1").collect()}
    best = {(r.series_id, r.year) for r in series.best_period(df).collect()}
    assert top == best
    counts = {r.series_id: r["count"] for r in series.top_k_periods(df, 3).groupBy("series_id").count().collect()}
    assert counts["PRS30006032"] == 3 and counts["TIE"] == 2 and counts["ALLNULL"] == 1


def test_range_stats_rules(spark):
    annual = spark.createDataFrame(
        [(2012 + i, 90 + 10 * i, "N") for i in range(8)], "year int, population bigint, nation string")
    r = series.range_stats(annual).first()
    assert r.mean_population == 125.0 and abs(r.stddev_population - 18.708287) < 1e-6
    one = series.range_stats(annual, 2013, 2013).first()
    assert one.mean_population == 100.0 and one.stddev_population is None
    none = series.range_stats(annual, 1900, 1901).collect()
    assert len(none) == 1 and none[0].mean_population is None


def test_enrich_series_joins_on_year_text(spark):
    rows = [("WXS00000000 ", "2018", "Q01", "-1.0"), ("WXS00000000", "2013", "Q01", "0.5"),
            ("WXS00000000", "2012", "Q01", "1.5"), ("WXS00000000", "2020", "Q01", "0.25"),
            ("WXS00000000", "2013", "Q02", "9"), ("wxs00000000", "2013", "Q01", "9")]
    annual = spark.createDataFrame([(2012, 90), (2013, 100), (2018, 150), (2018, 151)],
                                   "year int, population bigint")
    got = [tuple(r) for r in series.enrich_series(obs(spark, rows), annual).collect()]
    assert [g[1] for g in got] == ["2018", "2018", "2013", "2012"]
    assert ("WXS00000000", "2013", "Q01", 0.5, 100) in got
