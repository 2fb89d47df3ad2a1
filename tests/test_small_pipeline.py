"""A small hand-written upload run from CSV files through silver to gold, checked at every step."""

from reelstat.config import CleaningRules, RankingRules
from reelstat.plans.gold import orphan_summary, silver_to_gold
from reelstat.plans.silver import bronze_to_silver
from reelstat.session import new_work_dir
from reelstat.sources.csv_files import read_catalogue_csv, read_ratings_csv

# Made-up upload: re-ratings, a missing time, bounds, an off-grid value, orphans,
# null keys, an unreadable rating, NaN and an out-of-range value.
RATINGS = """userId,movieId,rating,timestamp
1,10,5.0,946683000
2,10,4.0,946684800
2,10,1.0,900000000
3,10,9.0,1000000000
3,10,3.0,950000000
1,20,4.5,1000000000
2,20,4.5,1000000000
3,20,4.5,1000000000
1,30,5.0,
2,30,4.0,1000000000
1,40,0.5,1000000000
2,40,3.3,1000000000
1,50,5.0,1000000000
1,60,5.0,1000000000
2,60,5.0,1000000000
1,99,4.0,1000000000
2,99,4.0,1000000000
,10,4.0,1000000000
4,,4.0,1000000000
4,10,abc,1000000000
5,10,NaN,1000000000
6,10,0.0,1000000000
"""

# Made-up catalogue: quoted titles with commas and quotes, sentinel and empty genres.
MOVIES = '''movieId,title,genres
10,"Alpha, The (1999)",Drama|Crime
20,"Say ""Hi"", Bob (2001)",Drama
30,Gamma (2002),Drama|Comedy
40,Delta (2003),(no genres listed)
50,Epsilon (2004),Comedy
60,Zeta (2005),
70,Eta (2006),Horror
'''


def test_small_upload_end_to_end(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(RATINGS)
    (tmp_path / "movies.csv").write_text(MOVIES)
    root = new_work_dir(spark, "test-small")
    bronze = read_ratings_csv(spark, str(tmp_path / "ratings.csv"))
    movies = read_catalogue_csv(spark, str(tmp_path / "movies.csv"))

    silver = bronze_to_silver(spark, bronze, f"{root}/silver", CleaningRules(), audit_path=f"{root}/audit")
    assert [(r.step, r.rows_kept) for r in silver.funnel.orderBy("step_order").collect()] == [
        ("raw", 22), ("complete", 18), ("deduplicated", 16), ("in_range", 14)
    ]
    assert {(r[0], r[1]) for r in silver.rows_per_year.collect()} == {(None, 1), (1999, 1), (2000, 1), (2001, 11)}
    kept = {(r.user_id, r.movie_id): r.rating for r in silver.silver.collect()}
    assert kept[(2, 10)] == 4.0 and (3, 10) not in kept

    gold = silver_to_gold(spark, silver.silver, movies, f"{root}/gold", RankingRules(min_votes=2, top_n=2), audit_path=f"{root}/audit")
    assert [tuple(r) for r in gold.top_rated.collect()] == [
        (60, 5.0, 2), (20, 4.5, 3), (10, 4.5, 2), (30, 4.5, 2), (40, 1.9, 2)
    ]
    assert [(r.genre, r.genre_rank, r.title) for r in gold.top_per_genre.collect()] == [
        ("Comedy", 1, "Gamma (2002)"),
        ("Crime", 1, "Alpha, The (1999)"),
        ("Drama", 1, 'Say "Hi", Bob (2001)'),
        ("Drama", 2, "Alpha, The (1999)"),
    ]
    assert tuple(orphan_summary(gold.orphan_keys).first()) == (2, 1)
    assert [tuple(r) for r in spark.read.parquet(f"{root}/audit/orphan_keys").collect()] == [(99, 2)]
    written = {r.step: r.rows_dropped for r in spark.read.parquet(f"{root}/audit/funnel").collect()}
    assert written == {"raw": 0, "complete": 4, "deduplicated": 2, "in_range": 2}
