"""Uploaded rating lines: the Spark parse equals a plain Python reading of the same rules."""

import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelstat.sources import csv_lines
from tests.conftest import data_root

HEADER = "userId,movieId,rating,timestamp"
WHOLE = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$")


def fields_of(text):
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    cleaned = []
    for f in out:
        f = f.strip(" ")
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1]
        cleaned.append(f.strip(" "))
    return cleaned


def whole(f):
    if f is None or not WHOLE.match(f):
        return None
    v = int(f)
    return v if -(2**63) <= v < 2**63 else None


def decimal(f):
    if f is None or not DECIMAL.match(f):
        return None
    return float(f)


def typed(fs):
    def get(i):
        return fs[i] if i < len(fs) else None

    return (whole(get(0)), whole(get(1)), decimal(get(2)), whole(get(3)))


def classify(line_no, line):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 or text.strip(" ") == "" or text.startswith("#"):
        return "skipped", None
    fs = fields_of(text)
    if text == HEADER:
        return "rejected", "header"
    if len(fs) != 4:
        return "rejected", "field_count"
    if any(f == "" for f in fs):
        return "rejected", "empty_field"
    w = typed(fs)
    if None in (w[0], w[1], w[3]) or not DECIMAL.match(fs[2]):
        return "rejected", "not_a_number"
    return "good", None


def norm(v):
    return "NaN" if isinstance(v, float) and v != v else v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lines(request, spark):
    return spark.read.parquet(os.path.join(data_root(), request.param, "rating_lines.parquet"))


def test_lenient_scan(lines):
    want = Counter()
    for r in lines.collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text.strip(" ") == "" or text == HEADER:
            continue
        want[(r.file_name, r.line_no, *map(norm, typed(fields_of(text))))] += 1
    got = Counter((r.file_name, r.line_no, *map(norm, r[2:])) for r in csv_lines.scan_lines(lines).collect())
    assert got == want


def test_strict_ingest_and_quarantine(lines):
    good, bad = Counter(), Counter()
    for r in lines.collect():
        cls, reason = classify(r.line_no, r.line)
        if cls == "good":
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            good[(r.file_name, r.line_no, *map(norm, typed(fields_of(text))))] += 1
        elif cls == "rejected":
            bad[(r.file_name, r.line_no, r.line, reason)] += 1
    assert Counter((r.file_name, r.line_no, *map(norm, r[2:])) for r in csv_lines.ingest_lines(lines).collect()) == good
    assert Counter(tuple(r) for r in csv_lines.quarantine_lines(lines).collect()) == bad


def test_file_summary_adds_up(lines):
    for r in csv_lines.file_summary(lines).collect():
        assert r.n_good + r.n_rejected + r.n_skipped == r.n_lines


def test_edge_lines(spark):
    landed = dt.datetime(2020, 1, 1)
    # Made-up upload covering each failure of the strict reading.
    rows = [
        ("f", 1, HEADER, landed),
        ("f", 2, '1,2," 4.5 ",3', landed),
        ("f", 3, "1,2,4,5,6", landed),
        ("f", 4, "1,,4.0,3", landed),
        ("f", 5, "user1,2,4.0,3", landed),
        ("f", 6, "1,2,NaN,3\r", landed),
        ("f", 7, HEADER, landed),
        ("f", 8, "#junk", landed),
        ("f", 9, "", landed),
        ("f", 10, "1,2,4.0,99999999999999999999", landed),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp")
    reasons = {r.line_no: r.reason for r in csv_lines.quarantine_lines(df).collect()}
    assert reasons == {3: "field_count", 4: "empty_field", 5: "not_a_number", 7: "header", 10: "not_a_number"}
    good = {r.line_no: r for r in csv_lines.ingest_lines(df).collect()}
    assert set(good) == {2, 6}
    assert good[2].rating == 4.5
    scanned = {r.line_no for r in csv_lines.scan_lines(df).collect()}
    assert scanned == {2, 3, 4, 5, 6, 8, 10}


def test_daily_quality_matches_file_summary(lines):
    files = csv_lines.file_summary(lines).collect()
    days = {}
    for f in files:
        d = f.received_at.astimezone(dt.timezone.utc).date() if f.received_at.tzinfo else f.received_at.date()
        t = days.setdefault(d, [0, 0, 0, 0, 0])
        for i, v in enumerate((1, f.n_lines, f.n_good, f.n_rejected, f.n_skipped)):
            t[i] += v
    got = {r.landing_date: [r.n_files, r.n_lines, r.n_good, r.n_rejected, r.n_skipped] for r in csv_lines.daily_quality(lines).collect()}
    assert got == days


def test_silver_from_all_sources(spark):
    import duckdb
    import pandas as pd

    from reelstat import jobs
    from reelstat.operators import expected_sql as sql
    from tests.compare import rows_of_duck, rows_of_spark

    folder = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(os.path.join(folder, "rating_lines.parquet")).collect()
    parsed = []
    for r in lines:
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text.strip(" ") == "" or text == HEADER:
            continue
        parsed.append((*typed(fields_of(text)), r.received_at))
    files = pd.DataFrame(parsed, columns=["user_id", "movie_id", "rating", "rated_at", "ingested_at"]).astype(
        {"user_id": "Int64", "movie_id": "Int64", "rated_at": "Int64", "rating": "float64"}
    )
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("file_rows", files)
    con.execute(
        f"CREATE VIEW ratings AS SELECT user_id, movie_id, rating, rated_at, ingested_at::TIMESTAMPTZ AS ingested_at "
        f"FROM read_parquet('{os.path.join(folder, 'ratings.parquet')}') "
        f"UNION ALL SELECT user_id, movie_id, rating, rated_at, timezone('UTC', ingested_at) FROM file_rows"
    )
    assert rows_of_spark(jobs.silver_from_all_sources(spark, folder)) == rows_of_duck(con, sql.CLEAN_RATINGS)


def test_long_lines_parse_in_proportion_to_their_length(spark):
    long = ['"a,b",' * 150_000 + "end", "," * 1_000_000, '"' + "," * 1_000_000]  # made up: broken uploads
    fields = spark.createDataFrame([(x,) for x in long], "line string").select(F.size(csv_lines.split_fields(F.col("line"))))
    assert sorted(r[0] for r in fields.collect()) == [150_001, 1_000_001, 1_000_001]


def test_commas_split_where_an_even_number_of_quotes_follows(spark):
    import random

    rng = random.Random(4)
    lines = ["".join(rng.choices('a,, "', k=rng.randrange(12))) for _ in range(300)]

    def fields(line):
        parts = re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)
        return [re.sub(r'^"(.*)"$', r"\1", p.strip(" ")).strip(" ") for p in parts]

    table = spark.createDataFrame([(x,) for x in lines], "line string")
    for line, found in table.select("line", csv_lines.split_fields(F.col("line"))).collect():
        assert found == fields(line)
