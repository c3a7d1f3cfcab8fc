"""Twenty20 cricket scoring rules, as column expressions over delivery records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, split, when

from stumpline.functions import ColumnOrName
from stumpline.functions.numbers import safe_ratio
from stumpline.functions.text import fully_matches

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
WICKETS_PER_INNINGS = 10
LAST_OVER = OVERS_PER_INNINGS - 1

# Dismissal types credited to the bowler.
BOWLER_DISMISSALS = (
    "caught",
    "bowled",
    "lbw",
    "stumped",
    "caught and bowled",
    "hit wicket",
)


def batter_runs() -> Column:
    """Return the runs off the bat, treating null as 0."""
    return coalesce("batter_runs", lit(0))


def total_runs() -> Column:
    """Return the runs off the bat plus extras, treating null as 0."""
    return coalesce("total_runs", lit(0))


def runs_conceded() -> Column:
    """Return the runs charged to the bowler, which exclude byes and leg byes."""
    return when(_extras_type_in("byes", "legbyes"), 0).otherwise(total_runs())


def is_legal() -> Column:
    """Return whether the delivery counts toward the over."""
    return ~_extras_type_in("wides", "noballs")


def is_faced() -> Column:
    """Return whether the delivery counts as a ball faced by the batter."""
    return ~_extras_type_in("wides")


def is_wicket() -> Column:
    """Return whether a wicket fell on the delivery."""
    return col("is_wicket").eqNullSafe(1)


def is_bowlers_wicket() -> Column:
    """Return whether the delivery has a dismissal credited to the bowler."""
    return coalesce(col("dismissal_kind").isin(*BOWLER_DISMISSALS), lit(False))


def is_boundary() -> Column:
    """Return whether the batter hit a four or a six."""
    return batter_runs().isin(4, 6)


def in_regular_innings() -> Column:
    """Return whether the delivery is in innings 1 or 2; later innings are tiebreakers."""
    return col("inning").isin(1, 2)


def in_regular_over() -> Column:
    """Return whether the over number is in the valid range for an innings."""
    return col("over").between(0, LAST_OVER)


def ball_sort_key() -> Column:
    """Encode (over, ball) as one bigint sort key, which Spark can aggregate without a sort."""
    return col("over").cast("bigint") * 2**32 + (col("ball").cast("bigint") + 2**31)


def phase() -> Column:
    """Return the innings phase of the delivery's over: powerplay, middle or death."""
    over = col("over")
    return when(over <= 5, "powerplay").when(over <= 14, "middle").otherwise("death")


def run_rate(runs: ColumnOrName, balls: ColumnOrName) -> Column:
    """Return runs per over, or null if ``balls`` is 0."""
    return safe_ratio(runs, balls, per=BALLS_PER_OVER)


def strike_rate(runs: ColumnOrName, balls: ColumnOrName) -> Column:
    """Return runs per 100 balls, or null if ``balls`` is 0."""
    return safe_ratio(runs, balls, per=100)


def parse_target(text: Column) -> Column:
    """Parse a target score of one to four digits; return null for anything else."""
    return when(fully_matches(text, "[0-9]{1,4}"), text.try_cast("int"))


def overs_as_balls(text: Column) -> Column:
    """Convert overs notation to a count of legal balls: ``9.2`` is nine overs and two balls."""
    overs, balls = (get(split(text, r"\."), index).try_cast("int") for index in (0, 1))
    return when(
        fully_matches(text, r"[0-9]{1,2}(\.[0-5])?"),
        overs * BALLS_PER_OVER + coalesce(balls, lit(0)),
    )


def _extras_type_in(*extras_types: str) -> Column:
    return coalesce(col("extras_type").isin(*extras_types), lit(False))
