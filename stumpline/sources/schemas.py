"""Schema and key definitions for the feeds and the run history."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INNINGS_KEY = ("match_id", "inning")
OVER_KEY = (*INNINGS_KEY, "over")
BALL_KEY = (*OVER_KEY, "ball")
BALL_ORDER = ("over", "ball")
RUN_KEY = ("dag_id", "run_id")

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE, _TIME = DoubleType(), TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Numbers entered manually by scorers are declared as strings, so load jobs can cast them leniently.
MATCHES = _build_schema(
    id=_LONG,
    season=_TEXT,
    date=_TEXT,
    city=_TEXT,
    venue=_TEXT,
    match_type=_TEXT,
    team1=_TEXT,
    team2=_TEXT,
    toss_winner=_TEXT,
    toss_decision=_TEXT,
    winner=_TEXT,
    result=_TEXT,
    result_margin=_TEXT,
    target_runs=_TEXT,
    target_overs=_TEXT,
    method=_TEXT,
    player_id=_TEXT,
    notes=_TEXT,
    record_id=_LONG,
    sent_at=_TIME,
)

DELIVERIES = _build_schema(
    match_id=_LONG,
    inning=_INT,
    over=_INT,
    ball=_INT,
    batting_team=_TEXT,
    bowling_team=_TEXT,
    batter=_TEXT,
    non_striker=_TEXT,
    bowler=_TEXT,
    batter_runs=_INT,
    extra_runs=_INT,
    total_runs=_INT,
    extras_type=_TEXT,
    is_wicket=_INT,
    player_dismissed=_TEXT,
    dismissal_kind=_TEXT,
    fielder=_TEXT,
    commentary=_TEXT,
    bowled_at=_TIME,
    record_id=_LONG,
    sent_at=_TIME,
)

PLAYERS = _build_schema(
    player_id=_LONG,
    name=_TEXT,
    team=_TEXT,
    role=_TEXT,
    batting_hand=_TEXT,
    bowling_style=_TEXT,
    country=_TEXT,
    born=_TEXT,
    average=_TEXT,
    strike_rate=_DOUBLE,
    profile=_TEXT,
    record_id=_LONG,
    sent_at=_TIME,
)

STOPPAGES = _build_schema(
    match_id=_LONG,
    inning=_INT,
    over=_INT,
    ball=_INT,
    wickets_lost=_INT,
    balls_left=_INT,
    balls_left_after=_INT,
    cause=_TEXT,
    record_id=_LONG,
    sent_at=_TIME,
)

LANDING_FILES = _build_schema(
    file_id=_LONG, entity=_TEXT, path=_TEXT, landed_at=_TIME, content=_TEXT
)

TASK_RUNS = _build_schema(
    dag_id=_TEXT,
    run_id=_LONG,
    task_id=_TEXT,
    state=_TEXT,
    execution_date=_TIME,
    try_number=_INT,
    start_date=_TIME,
    end_date=_TIME,
)

TASK_TABLES = _build_schema(task_id=_TEXT, table_name=_TEXT, report_order=_INT)

LOAD_AUDIT = _build_schema(
    run_id=_LONG, table_name=_TEXT, inserted_rows=_LONG, loaded_at=_TIME
)

LOG_FILES = _build_schema(path=_TEXT, modified_at=_TIME, content=_TEXT)

# Schema of each table in a data directory, keyed by table name.
TABLES = {
    "matches_raw": MATCHES,
    "deliveries_raw": DELIVERIES,
    "players_raw": PLAYERS,
    "stoppages_raw": STOPPAGES,
    "landing_files": LANDING_FILES,
    "task_runs": TASK_RUNS,
    "task_tables": TASK_TABLES,
    "load_audit": LOAD_AUDIT,
    "log_files": LOG_FILES,
}
