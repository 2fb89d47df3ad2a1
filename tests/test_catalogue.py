"""The catalogue as CSV files and as one row per movie."""

import pytest

from reelstat.config import MOVIES_SCHEMA
from reelstat.operators import expected_sql as sql
from reelstat.operators.catalogue import one_row_per_movie
from reelstat.session import new_work_dir
from reelstat.sources.csv_files import read_catalogue_csv, write_catalogue_csv
from reelstat.sources.tables import read_movies
from tests.compare import assert_same, duck, rows_of_spark

# Made up for the test: values that CSV files easily damage.
ODD = [(1, " a ,b", None), (2, "", "x"), (3, 'q "x" \\', "a\\b"), (4, '\\"', "l1\nl2"), (5, None, None), (6, "end\\", ""), (7, '\\\\"a', " "), (8, '"', '""')]


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_values_survive_a_csv_file(spark, escape):
    movies, path = spark.createDataFrame(ODD, MOVIES_SCHEMA), new_work_dir(spark, "catalogue-csv")
    write_catalogue_csv(movies, path, escape)
    assert rows_of_spark(read_catalogue_csv(spark, path, escape=escape)) == rows_of_spark(movies)
    written = {r[0] for r in spark.read.text(path).collect()}
    assert {"movieId,title,genres", '"1"," a ,b",', '"2","","x"', '"5",,'} <= written


def test_one_row_per_movie(spark, small_dir):
    assert_same(one_row_per_movie(read_movies(spark, small_dir)), duck(small_dir), sql.ONE_ROW_PER_MOVIE)
    rows = [(1, " B (1999) ", "Drama| drama|"), (1, "C", None), (1, "B (1999)", "action|(no genres listed)"), (2, " ", None), (3, "A (1999)\n", "")]
    found = {tuple(r) for r in one_row_per_movie(spark.createDataFrame(rows, MOVIES_SCHEMA)).selectExpr("movie_id", "title", "release_year", "concat_ws(',', genres)", "n_titles").collect()}
    assert found == {(1, "B (1999)", 1999, "action,drama", 2), (2, None, None, "", 0), (3, "A (1999)\n", None, "", 1)}
