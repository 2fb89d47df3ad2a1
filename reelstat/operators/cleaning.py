"""Bronze-to-silver cleaning of a ratings feed, with its audit.

The rules run in this order, which the audit counts depend on:

1. derive ``rating_date`` and ``rating_year`` (by default in UTC) from ``rated_at``;
2. drop rows that lack a required value: by default a user, a movie, or a rating that is a number;
3. keep one row per (user_id, movie_id): the latest ``rated_at`` (null counts as
   earliest), then the higher rating, then the earlier ``ingested_at``;
4. drop that row unless its rating lies in the closed valid range.

Step 3 runs before step 4, so an out-of-range re-rating removes the pair even
when an older row was valid.

Deduplication is an aggregation, not a window: each task first reduces its own
rows to one winner per pair (partial aggregation), so a pair repeated millions
of times never lands whole in one task.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.config import PAIR_KEY, CleaningRules
from reelstat.functions.calendar import with_calendar

_DEFAULT = CleaningRules()


def is_complete(required: Sequence[str] = _DEFAULT.required) -> Column:
    """True when every required column has a value; a rating must be a number."""
    found = [F.col(c).isNotNull() & ~F.isnan(c) if c == "rating" else F.col(c).isNotNull() for c in required]
    return functools.reduce(Column.__and__, found)


def in_range(rules: CleaningRules = _DEFAULT) -> Column:
    """True when the rating lies in ``[rules.low, rules.high]``; false for null and NaN."""
    rating = F.col("rating")
    return rating.isNotNull() & ~F.isnan(rating) & rating.between(rules.low, rules.high)


def drop_incomplete(df: DataFrame, required: Sequence[str] = _DEFAULT.required) -> DataFrame:
    """Keep rows with all required values: by default a user, a movie and a usable rating."""
    return df.where(is_complete(required))


def keep_in_range(df: DataFrame, rules: CleaningRules = _DEFAULT) -> DataFrame:
    """Keep rows whose rating lies in the valid closed range (half-star grid not enforced)."""
    return df.where(in_range(rules))


def winner_order(columns: Sequence[str]) -> list[Column]:
    """Sort key of the surviving row of a pair, compared field by field, greatest wins.

    Latest ``rated_at`` (a null sorts lowest), then the higher rating, then the
    earliest ``ingested_at`` when the feed carries it.
    """
    order = [F.col("rated_at"), F.col("rating")]
    if "ingested_at" in columns:
        order.append((-F.unix_micros(F.col("ingested_at"))).alias("_first_ingested"))
    return order


def latest_per_pair(
    df: DataFrame, keys: Sequence[str] = PAIR_KEY, where: Column | None = None, totals: Mapping[str, Column] | None = None
) -> DataFrame:
    """One row per key: the latest rating row, by :func:`winner_order`.

    Planned as a partial aggregation before the shuffle on the key, then a
    final one after it.  Identical rows tie and any one of them survives.  With
    ``where``, only rows for which it is true compete, and a key without any gets
    nulls.  ``totals`` are further aggregates to add as columns.
    """
    columns = df.columns
    order = winner_order(columns)
    in_order = ["rated_at", "rating"]
    rest = [c for c in columns if c not in keys and c not in in_order]
    row = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(order)], *[F.col(c).alias(c) for c in rest])
    best = F.max(row if where is None else F.when(where, row)).alias("_best")
    totals = totals or {}
    picked = {"rated_at": F.col("_best._k0"), "rating": F.col("_best._k1")}
    return df.groupBy(*keys).agg(best, *[c.alias(name) for name, c in totals.items()]).select(
        *[F.col(c) if c in keys else picked[c].alias(c) if c in picked else F.col(f"_best.{c}").alias(c) for c in columns], *totals
    )


def deduplicate(df: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Keep the latest complete row per (user_id, movie_id), with no range check."""
    return latest_per_pair(drop_incomplete(df), keys)


def clean_ratings(df: DataFrame, rules: CleaningRules = _DEFAULT) -> DataFrame:
    """The silver rows: calendar columns, completeness, latest per pair, valid range.

    The calendar columns depend on each row alone, so they are derived after
    deduplication: the same rows result, and the shuffle carries two fewer columns.
    """
    latest = latest_per_pair(drop_incomplete(df, rules.required))
    return keep_in_range(with_calendar(latest, time_zone=rules.time_zone), rules)


def clean_votes(df: DataFrame, rules: CleaningRules = _DEFAULT) -> DataFrame:
    """The rows of :func:`clean_ratings` without their ``ingested_at``, for statistics.

    Rows of a pair that tie in all but their arrival are the same vote, so arrival times
    need not be read, compared or shuffled.
    """
    votes = df.select(*PAIR_KEY, "rating", "rated_at")
    return clean_ratings(votes, rules)


STEPS = ["raw", "complete", "deduplicated", "in_range"]


def cleaning_funnel(df: DataFrame, rules: CleaningRules = _DEFAULT) -> DataFrame:
    """Rows kept and dropped by each cleaning rule, in one scan and one shuffle.

    Rows are grouped once by (completeness, user, movie); each group carries
    its row count and its winner's rating, and one global aggregate turns the
    groups into the four counts.  Output: ``step_order``, ``step``,
    ``rows_kept``, ``rows_dropped``.
    """
    groups = (
        df.select(*PAIR_KEY, "rating", "rated_at", *(["ingested_at"] if "ingested_at" in df.columns else []))
        .withColumn("_complete", is_complete())
        .groupBy("_complete", *PAIR_KEY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(winner_order(df.columns))])).alias("w"),
        )
    )
    winner_ok = F.col("w._k1").between(rules.low, rules.high) & ~F.isnan(F.col("w._k1"))
    totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("raw"),
        F.coalesce(F.sum(F.when(F.col("_complete"), F.col("n"))), F.lit(0)).alias("complete"),
        F.count_if(F.col("_complete")).alias("deduplicated"),
        F.count_if(F.col("_complete") & winner_ok).alias("in_range"),
    )
    return funnel_rows(totals)


def funnel_rows(totals: DataFrame) -> DataFrame:
    """Turn a one-row table of step counts into the four-row funnel."""
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("step_order"), F.lit(s).alias("step"), F.col(s).cast("bigint").alias("rows_kept"))
                    for i, s in enumerate(STEPS)
                ]
            )
        ).alias("s")
    ).select("s.*")
    previous = F.lag("rows_kept").over(Window.orderBy("step_order"))
    return stacked.select(
        F.col("step_order").cast("int").alias("step_order"),
        "step",
        "rows_kept",
        F.coalesce(previous - F.col("rows_kept"), F.lit(0)).cast("bigint").alias("rows_dropped"),
    )


def cleaning_rejects(df: DataFrame, rules: CleaningRules = _DEFAULT) -> DataFrame:
    """Every input row the cleaning removed, with ``reason``.

    Reasons: ``incomplete``, ``duplicate`` (a complete row that lost to another
    row of its pair) and ``out_of_range`` (the pair's winner lies outside the
    valid range).  Identical rows are first counted together, so the join of
    rows to their pair's winner sees one row per distinct value, not one per
    copy; the copies are expanded again at the end.  Removed rows plus the clean
    rows give back the input as a multiset.
    """
    columns = df.columns
    incomplete = df.where(~is_complete()).withColumn("reason", F.lit("incomplete"))
    complete = drop_incomplete(df)
    copies = complete.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    # The winner of a pair is one of its distinct values, so it is picked from
    # the counted values rather than from every copy.
    winners = latest_per_pair(copies.select(*columns)).select(
        *PAIR_KEY, F.struct(*[c for c in columns if c not in PAIR_KEY]).alias("_winner")
    )
    labelled = copies.join(winners, PAIR_KEY, "inner")
    mine = F.struct(*[F.col(c) for c in columns if c not in PAIR_KEY])
    is_winner = _null_safe_struct_eq(mine, F.col("_winner"), [c for c in columns if c not in PAIR_KEY])
    winner_ok = in_range(rules)
    # The winning value keeps one copy (clean, or rejected as out of range);
    # its other copies and every other value are duplicates.
    exploded = labelled.select(
        *columns,
        F.explode(
            F.when(
                is_winner,
                F.array(
                    F.struct(F.when(~winner_ok, F.lit("out_of_range")).alias("reason"), F.lit(1).cast("bigint").alias("n")),
                    F.struct(F.lit("duplicate").alias("reason"), (F.col("_copies") - 1).alias("n")),
                ),
            ).otherwise(F.array(F.struct(F.lit("duplicate").alias("reason"), F.col("_copies").alias("n"))))
        ).alias("_part"),
    ).where(F.col("_part.reason").isNotNull() & (F.col("_part.n") > 0))
    rejected = expand_counts(exploded.select(*columns, F.col("_part.reason").alias("reason"), F.col("_part.n").alias("_n")), "_n")
    return incomplete.select(*columns, "reason").unionByName(rejected)


# Largest number of copies one task expands for one counted row.
COPIES_PER_TASK = 1_000_000


def expand_counts(df: DataFrame, count: str, chunk: int = COPIES_PER_TASK) -> DataFrame:
    """Repeat each row ``count`` times, dropping the count column.

    A row counted millions of times is first cut into chunks of at most
    ``chunk`` copies, and the chunks are spread over tasks before they are
    expanded, so no single task writes out a hot value alone.
    """
    n = F.col(count)
    chunks = df.select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), ((n - 1) / chunk).cast("bigint"))).alias("_chunk")
    ).withColumn("_size", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk))
    spread = chunks.repartition("_chunk", *[c for c in df.columns if c != count])
    return spread.select(
        *[c for c in df.columns if c != count],
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_size"))).alias("_copy"),
    ).drop("_copy")


def _null_safe_struct_eq(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Field-wise equality where null equals null and NaN equals NaN."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & left.getField(f).eqNullSafe(right.getField(f))
    return cond
