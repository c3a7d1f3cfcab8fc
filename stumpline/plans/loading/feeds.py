"""Definitions of the three feeds and the cleaning applied before loading their serving tables.

Cleaning preserves every row, including duplicates, and passes unknown columns through.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import year
from pyspark.sql.types import StructType

from stumpline.functions.text import EMPTY_AS_NULL_SQL
from stumpline.functions.times import parse_day
from stumpline.operators.cleaning import (
    cast_int_lenient,
    flag_equals,
    map_string_columns,
    trim_strings,
    year_from_text,
)
from stumpline.operators.totals import with_group_total
from stumpline.plans.records import by_season
from stumpline.sources import schemas
from stumpline.sources.tables import Partitioning

# Columns cast to integers during loading.
MATCH_NUMERIC_COLUMNS = ("player_id", "result_margin", "target_runs", "target_overs")
PLAYER_NUMERIC_COLUMNS = ("average",)


def clean_matches(
    matches: DataFrame, trim_first: bool = False, parse_dates: bool = False
) -> DataFrame:
    """Derive ``season`` and ``rained``, trim strings and cast numeric columns to int.

    The season and rain flag are derived before trimming, so whitespace can make them incorrect.
    This keeps new loads consistent with existing data; set ``trim_first`` to opt out. With
    ``parse_dates``, the season is the year of a valid date in any supported format, or null.
    """
    cleaned = (
        (trim_strings(matches) if trim_first else matches)
        .transform(year_from_text)
        .transform(flag_equals)
        .transform(trim_strings)
        .transform(cast_int_lenient, MATCH_NUMERIC_COLUMNS)
    )
    if parse_dates:
        return cleaned.withColumn("season", year(parse_day("date")).cast("string"))
    return cleaned


def clean_deliveries(deliveries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Trim strings and add ``runs_per_over``, using ``within`` as extra grouping columns."""
    return with_over_totals(trim_strings(deliveries), within)


def clean_players(players: DataFrame) -> DataFrame:
    """Trim strings and truncate the batting average to an int."""
    return trim_strings(cast_int_lenient(players, PLAYER_NUMERIC_COLUMNS))


def with_over_totals(deliveries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Set ``runs_per_over`` on each row to the total runs of its over."""
    return with_group_total(
        deliveries, [*within, *schemas.OVER_KEY], "total_runs", "runs_per_over"
    )


def empty_strings_to_null(records: DataFrame) -> DataFrame:
    """Replace empty strings with null so that cleaning is consistent across input formats."""
    return map_string_columns(records, EMPTY_AS_NULL_SQL)


@dataclass(frozen=True)
class Feed:
    """Configuration for loading a feed.

    If ``schema`` is None, it is inferred. ``required`` lists the columns that ``clean`` uses, and
    ``layout`` returns the serving table's partitioning.
    """

    table: str
    task_id: str
    schema: StructType | None
    required: tuple[str, ...]
    clean: Callable[[DataFrame], DataFrame]
    layout: Callable[[], Partitioning | None] = lambda: None

    def inferred(self) -> "Feed":
        """Return a copy of this feed that uses schema inference, for files from another source."""
        return replace(self, schema=None)


MATCHES = Feed(
    "matches",
    "run_matches",
    schemas.MATCHES,
    ("date", "method", *MATCH_NUMERIC_COLUMNS),
    clean_matches,
    by_season,
)
DELIVERIES = Feed(
    "deliveries",
    "run_deliveries",
    schemas.DELIVERIES,
    (*schemas.OVER_KEY, "total_runs"),
    clean_deliveries,
)
PLAYERS = Feed(
    "players", "run_players", schemas.PLAYERS, PLAYER_NUMERIC_COLUMNS, clean_players
)

# Keyed by serving table name, in report order.
FEEDS = {feed.table: feed for feed in (MATCHES, DELIVERIES, PLAYERS)}
