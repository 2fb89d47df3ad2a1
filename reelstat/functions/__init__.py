"""Column expressions shared by the operators: calendar, rounding, genres, CSV fields."""

from reelstat.functions.calendar import rating_date, rating_year, with_calendar
from reelstat.functions.genres import genre_tokens
from reelstat.functions.stats import exact_sum, mean_half_up

__all__ = [
    "rating_date",
    "rating_year",
    "with_calendar",
    "genre_tokens",
    "exact_sum",
    "mean_half_up",
]
