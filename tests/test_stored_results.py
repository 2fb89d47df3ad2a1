"""What jobs leave in their folders: stored lines, stored order, repaired years."""

from reelstat.operators import expected_sql as sql
from reelstat.plans.files import ingest_files
from reelstat.plans.silver import bronze_to_silver, repair_times
from reelstat.session import new_work_dir
from reelstat.sources.csv_lines import quarantine_lines
from reelstat.sources.parquet_io import publish
from reelstat.sources.tables import read_rating_lines, read_ratings
from tests.compare import assert_same, duck, rows_of_spark


def test_good_quarantined_and_skipped_lines_are_all_lines(spark, small_dir):
    lines = read_rating_lines(spark, small_dir)
    run = ingest_files(spark, lines, new_work_dir(spark, "ingested"))
    assert run.good.count() + run.quarantine.count() + run.skipped.count() == lines.count()
    assert rows_of_spark(run.quarantine) == rows_of_spark(quarantine_lines(lines)) and run.quarantine.count() > 0


def test_files_of_a_sorted_table_follow_one_another(spark):
    root = new_work_dir(spark, "published")
    publish({"numbers": spark.range(1000, numPartitions=4).selectExpr("id * 7 % 1000 AS n").repartitionByRange(4, "n").sortWithinPartitions("n")}, root)
    rows = spark.read.parquet(f"{root}/numbers").selectExpr("n", "_metadata.file_name AS file").collect()
    assert len({r.file for r in rows}) > 1
    assert [r.n for r in sorted(rows, key=lambda r: (r.file, r.n))] == list(range(1000))


def test_repaired_silver_has_true_years_only(spark, small_dir):
    ratings, root = read_ratings(spark, small_dir), new_work_dir(spark, "repair")
    assert bronze_to_silver(spark, ratings, f"{root}/silver").silver.where("rating_year > 2100").count() > 0
    silver = repair_times(spark, ratings, f"{root}/silver", audit_path=f"{root}/audit").silver
    assert_same(silver, duck(small_dir), sql.SILVER_WITH_TRUE_TIMES)
    assert silver.where("rating_year > 2100").count() == 0
    assert spark.read.parquet(f"{root}/audit/corrected_times").first()[0] == ratings.where("rated_at >= 100000000000").count()
