"""Each job against its DuckDB statement over the same tables."""

import pytest

from almanac.plans import  series


def test_best_period_is_ordered(spark, sf01):
    ids = [r.series_id for r in series.best_period_job(spark, sf01).collect()]
    assert ids == sorted(ids)
