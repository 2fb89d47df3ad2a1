"""Genre tokens of a catalogue ``genres`` value."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstat.config import GENRE_SEPARATOR


def genre_tokens(genres: Column, separator: str = GENRE_SEPARATOR) -> Column:
    """Split a genre list on a literal separator.

    Tokens keep their case and spaces; empty tokens stay (``'Drama|'`` gives
    ``'Drama'`` and ``''``).  A null list gives a null array, which ``explode``
    turns into no row.
    """
    return F.split(genres, re.escape(separator), -1)
