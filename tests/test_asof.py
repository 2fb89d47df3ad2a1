"""Features, charts, reports and cores against plain statements of them."""

import datetime as dt
import os
from collections import Counter

import pytest

from reelstat import jobs
from reelstat.operators import expected_sql as sql
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]
CASES = {"monthly_charts": sql.MONTHLY_CHARTS, "panel_to_silver": sql.PANEL_SILVER}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_job_matches_statement(spark, folder, name):
    path = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, path), duck(path), CASES[name])


@pytest.mark.parametrize("folder", FOLDERS)
def test_features_match_statement(spark, folder):
    path = os.path.join(data_root(), folder)
    number = lambda mean: -1.0 if mean is None else mean
    split = lambda rows: {r[:6] + r[7:8]: (number(r[6]), number(r[8])) for r in rows}
    found, expected = split(rows_of_spark(jobs.rating_features(spark, path))), split(rows_of_duck(duck(path), sql.RATING_FEATURES))
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(means) for key, means in expected.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_totals_count_each_rating_and_user_once(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = {(g, y): (n, users) for g, y, n, users in rows_of_duck(duck(path), sql.GENRE_YEAR_USERS)}
    found = jobs.genre_year_totals(spark, path).collect()
    assert {(r.genre, r.rating_year): r.n_ratings for r in found} == {line: n for line, (n, _) in exact.items()}
    for r in found:
        users = exact[r.genre, r.rating_year][1]
        assert abs(r.n_users_est - users) <= max(1, 0.05 * users if users >= 20 else 1)


def test_features_read_the_feed_once_for_rows_and_once_per_total(spark, small_dir):
    plan = jobs.rating_features(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3
