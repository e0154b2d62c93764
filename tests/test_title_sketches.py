"""Merged monthly sketches against exact counts of distinct titles."""

from __future__ import annotations

import os

import pytest

from marquee.plans import reports
from tests.conftest import data_root, duck

EXACT = """
WITH months AS (SELECT DISTINCT date_trunc('month', date)::DATE AS month FROM revenue_store)
SELECT month, count(DISTINCT title) FILTER (WHERE date >= month), count(DISTINCT title)
FROM months JOIN revenue_store ON date >= month - INTERVAL 11 MONTH AND date < month + INTERVAL 1 MONTH
GROUP BY month
"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_titles_of_a_year_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r[0]: r[1:] for r in reports.stored_title_sketches(spark, data_dir).collect()}
    exact = {r[0]: r[1:] for r in duck(data_dir).execute(EXACT).fetchall()}
    assert got.keys() == exact.keys() and len(got) > 12
    for month, counts in exact.items():
        assert got[month] == pytest.approx(counts, rel=0.05)
