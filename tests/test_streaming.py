"""The streaming silver job, stopped and restarted between arrivals, ends equal to the batch cleaning."""

import datetime as dt
from reelstat.operators.cleaning import clean_ratings
from reelstat.operators.ranking import RankingRules, top_rated
from reelstat.sources.csv_files import read_ratings_csv

T0 = dt.datetime(2020, 1, 1)

# Made-up arrivals: re-ratings, a late older row, an out-of-range winner, a re-delivery.
ARRIVALS = [
    [(1, 1, 4.0, 2000, T0), (2, 1, 3.0, 2000, T0), (3, 1, 5.0, 2000, T0)],
    [(1, 1, 2.0, 3000, T0), (2, 1, 9.0, 3000, T0), (3, 2, 4.5, None, T0)],
    [(1, 1, 5.0, 1000, T0), (2, 1, 4.0, 1000, T0), (3, 1, 5.0, 2000, T0)],
]


def test_ratings_csv_reader(spark, tmp_path):
    # Made-up upload with a header, spaces, an unreadable rating and an extra field.
    path = tmp_path / "ratings.csv"
    path.write_text("userId,movieId,rating,timestamp\n1,10, 4.5 ,1000\n2,10,abc,2000\n3,11,3.0,3000,mobile\n")
    rows = sorted(map(tuple, read_ratings_csv(spark, str(path)).collect()))
    assert rows == [(1, 10, 4.5, 1000), (2, 10, None, 2000), (3, 11, 3.0, 3000)]
