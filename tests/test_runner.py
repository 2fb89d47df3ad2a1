"""The command-line runner takes rating and catalogue CSV files to silver and gold."""

import os

from reelstat.__main__ import main
from reelstat.session import new_work_dir
from reelstat.sources.parquet_io import read_published, read_silver


def test_csv_to_gold(spark, tmp_path):
    # Made-up uploads: a re-rating, an orphan, a quoted title with a comma, a bad rating.
    ratings = tmp_path / "ratings.csv"
    ratings.write_text(
        "userId,movieId,rating,timestamp\n"
        "1,10,5.0,946683000\n2,10,4.0,946684800\n2,10,1.0,900000000\n"
        "1,20,4.5,1000000000\n2,20,4.5,1000000000\n3,99,4.0,1000000000\n4,20,abc,1000000000\n"
    )
    movies = tmp_path / "movies.csv"
    movies.write_text('movieId,title,genres\n10,"Alpha, The (1999)",Drama|Crime\n20,"Say ""Hi"", Bob (2001)",Drama\n')
    root = new_work_dir(spark, "test-runner")
    main(["csv-to-gold", "--ratings", str(ratings), "--movies", str(movies), "--root", root, "--min-votes", "2", "--top-n", "2"])
    silver = read_silver(spark, f"{root}/silver/ratings")
    assert silver.count() == 5
    top = {r.movie_id: (r.avg_rating, r.n_votes) for r in read_published(spark, f"{root}/gold", "top_rated").collect()}
    assert top == {10: (4.5, 2), 20: (4.5, 2)}
    genres = [(r.genre, r.genre_rank, r.title) for r in read_published(spark, f"{root}/gold", "top_per_genre").collect()]
    assert genres == [("Crime", 1, "Alpha, The (1999)"), ("Drama", 1, "Alpha, The (1999)"), ("Drama", 2, 'Say "Hi", Bob (2001)')]
    assert sorted(os.listdir(root.removeprefix("file:") + "/gold")) == ["top_per_genre", "top_rated", "top_rated_enriched"]
