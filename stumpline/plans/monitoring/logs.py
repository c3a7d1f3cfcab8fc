"""Log analysis for failed tasks. Log lines have the format ``<time> <LEVEL> <message>``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    median,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from stumpline.functions.times import SECONDS_PER_DAY, seconds_between
from stumpline.operators.joins import lookup
from stumpline.plans.monitoring.runs import FAILED, LOG_ROOT, in_state, with_log_path
from stumpline.sources.schemas import RUN_KEY
from stumpline.sources.workspace import checkpoint_df

PLACEHOLDER = "<*>"

# (?md) lets ^ match after every LF, but not after other line separators.
_ERROR_LINE_PATTERN = r"(?md)^[^ \n]++ ERROR ([A-Za-z]++):"
_LEVEL_AND_MESSAGE_PATTERN = r"(?md)^\S++ ([A-Z]++ \S[^\r\n]*+)"
_PARAMETER_PATTERN = r'"[^"]*+"|[0-9]++(?:\.[0-9]++)*+'


def failure_causes(
    task_runs: DataFrame, log_files: DataFrame, log_root: str = LOG_ROOT
) -> DataFrame:
    """Count failures by task and by the cause in the log's first error line."""
    parsed_cause = nullif(regexp_extract("content", _ERROR_LINE_PATTERN, 1), lit(""))
    # Extract the cause before the join to avoid shuffling the log text.
    causes = log_files.select(
        col("path").alias("log_path"),
        coalesce(parsed_cause, lit("no_error_line")).alias("cause"),
    )
    return (
        _failed_tasks(task_runs, log_root)
        .join(causes, "log_path", "left")
        .fillna({"cause": "no_log"})
        .groupBy("task_id", "cause")
        .agg(count("*").alias("failures"), *_occurrence_aggregates())
    )


def incident_templates(
    task_runs: DataFrame,
    log_files: DataFrame,
    log_root: str = LOG_ROOT,
    min_variants: int = 3,
) -> DataFrame:
    """Return the message templates in each failed task's log, with a line count and an example.

    Indented stack trace lines belong to the preceding message and are skipped.
    """
    messages = log_files.select(
        col("path").alias("log_path"),
        regexp_extract_all("content", lit(_LEVEL_AND_MESSAGE_PATTERN), 1).alias(
            "messages"
        ),
    )
    masked = regexp_replace("message", _PARAMETER_PATTERN, PLACEHOLDER)
    incident_key = [*RUN_KEY, "task_id", "execution_date"]
    lines = checkpoint_df(
        _failed_tasks(task_runs, log_root)
        .join(messages, "log_path")
        .select(*incident_key, explode("messages").alias("message"))
        .withColumn("shape", trim(regexp_replace(masked, r"\s+", " ")))
    )
    templates = learn_templates(lines.select("shape").distinct(), min_variants)
    return (
        lookup(lines, templates, ["shape"])
        .groupBy(*incident_key, "template")
        .agg(count("*").alias("lines"), F.min("message").alias("example"))
    )


def learn_templates(shapes: DataFrame, min_variants: int = 3) -> DataFrame:
    """Map each distinct message ``shape`` to a ``template`` with its parameters masked.

    Shapes are grouped into families by token count and first two tokens. A token's support is the
    number of shapes in its family that have it at the same position. Constant tokens are shared by
    all variants of a message, so a token is treated as a parameter if its support is below the
    shape's median and at least ``min_variants`` distinct tokens occur at its position.
    """
    tokens = split("shape", " ")
    family = concat_ws(" ", size(tokens), F.slice(tokens, 1, 2))
    # Key tokens by a hash of their shape to avoid shuffling the full text with every token.
    hashed_shapes = shapes.withColumn("digest", sha2("shape", 256))
    token_positions = hashed_shapes.select(
        "digest", family.alias("family"), posexplode(tokens).alias("place", "word")
    )
    support = token_positions.groupBy("family", "place", "word").agg(
        count("*").alias("support")
    )
    variant_counts = support.groupBy("family", "place").agg(
        count("*").alias("variants")
    )
    token_stats = lookup(support, variant_counts, ["family", "place"])

    def mask_parameter(token: Column) -> Column:
        is_parameter = (token["variants"] >= min_variants) & (
            token["support"] < col("typical_support")
        )
        return when(is_parameter, PLACEHOLDER).otherwise(token["word"])

    sorted_tokens = sort_array(
        collect_list(struct("place", "word", "support", "variants"))
    )
    templates = (
        lookup(token_positions, token_stats, ["family", "place", "word"])
        .groupBy("digest")
        .agg(sorted_tokens.alias("words"), median("support").alias("typical_support"))
        .select(
            "digest",
            array_join(transform("words", mask_parameter), " ").alias("template"),
        )
    )
    return hashed_shapes.join(templates, "digest").drop("digest")


def template_catalogue(incidents: DataFrame, new_within_days: int = 30) -> DataFrame:
    """Aggregate occurrence statistics per template and flag new templates.

    A template ``is_new`` if it first appeared within ``new_within_days`` of the latest failure.
    """
    latest_failure = incidents.select(F.max("execution_date")).scalar()
    age_days = seconds_between("first_seen", latest_failure) / SECONDS_PER_DAY
    return (
        incidents.groupBy("template")
        .agg(
            count("*").alias("incidents"),
            F.sum("lines").alias("lines"),
            *_occurrence_aggregates(),
            F.min("example").alias("example"),
        )
        .select(substring_index("template", " ", 1).alias("level"), "*")
        .withColumn("is_new", age_days <= new_within_days)
    )


def _failed_tasks(task_runs: DataFrame, log_root: str) -> DataFrame:
    return with_log_path(task_runs.filter(in_state(FAILED)), log_root)


def _occurrence_aggregates() -> list[Column]:
    return [
        count_distinct("dag_id").alias("workflows"),
        F.min("execution_date").alias("first_seen"),
        F.max("execution_date").alias("last_seen"),
    ]
