"""In-match forecasting models, trained on earlier matches and evaluated on later ones."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from stumpline.functions import scoring
from stumpline.functions.numbers import total
from stumpline.functions.scoring import (
    LAST_OVER,
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
)
from stumpline.plans.cricket.scorecards import over_scores
from stumpline.plans.records import get_current_balls, current_matches
from stumpline.sources.warehouse import Warehouse
from stumpline.sources.workspace import checkpoint_df

TRAINING_CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)
MODEL_ERRORS = "model_errors"

HALFWAY_OVER = 9
# Cap on the required runs per over. Above this rate, all chases are equally unwinnable.
MAX_REQUIRED_RATE = 36


def chase_win_model(
    matches: DataFrame,
    deliveries: DataFrame,
    warehouse: Warehouse,
    training_cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the win probability of full-length chases after each over except the last."""
    chases = (
        current_matches(matches)
        .filter(col("result").isin("runs", "wickets"))
        .filter(col("target_overs") == str(OVERS_PER_INNINGS))
        .select(
            "match_id",
            scoring.parse_target(col("target_runs")).alias("target"),
            (col("result") == "wickets").alias("chaser_won"),
            (col("sent_at") < training_cutoff).alias("trains"),
        )
        .filter(col("target").isNotNull())
    )
    cumulative_window = Window.partitionBy("match_id").orderBy("over")
    chase_states = (
        get_current_balls(deliveries)
        .filter((col("inning") == 2) & col("over").between(0, LAST_OVER - 1))
        .transform(over_scores)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("runs", "wickets")}
        )
        .join(chases, "match_id")
        .withColumn("label", col("chaser_won").cast("double"))
    )

    # The standard deviation of the remaining runs scales with sqrt(overs left), so the log-odds of
    # winning follow the margin over the required rate multiplied by that square root.
    overs_left = LAST_OVER - col("over")
    runs_needed = greatest(col("target") - col("runs"), lit(0))
    required_rate = least(runs_needed / overs_left, lit(MAX_REQUIRED_RATE))
    scale = sqrt(overs_left)
    wickets_lost = least("wickets", lit(WICKETS_PER_INNINGS))
    features = [
        scale,
        scale * required_rate,
        scale * wickets_lost,
        scale * wickets_lost * wickets_lost,
    ]

    predictions = train_and_score(
        chase_states, features, "binomial", warehouse, "chase_win", lit(0.5)
    )
    return predictions.select(
        "match_id", "over", "chaser_won", col("forecast").alias("win_probability")
    )


def innings_score_model(
    deliveries: DataFrame,
    warehouse: Warehouse,
    training_cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the final score of each completed first innings from its first ten overs."""
    is_first_half = col("over") <= HALFWAY_OVER
    is_all_out = count_if(scoring.is_wicket()) >= WICKETS_PER_INNINGS
    is_complete = bool_or(col("over") == LAST_OVER) | is_all_out
    innings = (
        get_current_balls(deliveries)
        .filter(col("inning") == 1)
        .groupBy("match_id")
        .agg(
            total(when(is_first_half, col("total_runs"))).alias("halfway_runs"),
            count_if(is_first_half & scoring.is_wicket()).alias("lost"),
            total("total_runs").alias("final_runs"),
            (F.min("sent_at") < training_cutoff).alias("trains"),
            (bool_or(is_first_half) & bool_or(~is_first_half) & is_complete).alias(
                "usable"
            ),
        )
        .filter("usable")
        .withColumn("label", col("final_runs").cast("double"))
    )
    runs = col("halfway_runs")
    wickets_lost = col("lost")
    features = [runs, wickets_lost * wickets_lost]
    predictions = train_and_score(
        innings, features, "gaussian", warehouse, "innings_score", runs * 2.0
    )
    return predictions.select(
        "match_id",
        "halfway_runs",
        "final_runs",
        col("forecast").alias("predicted_runs"),
    )


def train_and_score(
    examples: DataFrame,
    features: Sequence[Column],
    family: str,
    warehouse: Warehouse,
    model_name: str,
    fallback_prediction: Column,
) -> DataFrame:
    """Fit a GLM for ``label`` where ``trains`` is true and return holdout rows with a ``forecast``.

    The model is saved under ``models/<model_name>`` and reloaded for scoring. Its mean squared
    error is logged to ``model_errors``, along with that of a baseline predicting the training mean.
    If the training set is empty, no model is fitted and ``fallback_prediction`` is used instead.
    """
    feature_vector = array_to_vector(
        array(*(feature.cast("double") for feature in features))
    )
    examples = checkpoint_df(examples).withColumn("features", feature_vector)
    training_df = examples.filter("trains")
    holdout_df = examples.filter(~col("trains"))
    training_rows, training_mean = training_df.agg(count("*"), avg("label")).first()

    model_id, path = uuid.uuid4().hex, None
    if training_rows:
        path = warehouse.path(f"models/{model_name}/{model_id}")
        regression = GeneralizedLinearRegression(
            family=family, regParam=1e-3, tol=1e-4, predictionCol="forecast"
        )
        regression.fit(training_df).save(path)
        predictions = GeneralizedLinearRegressionModel.load(path).transform(holdout_df)
    else:
        predictions = holdout_df.withColumn("forecast", fallback_prediction)

    label = col("label")
    metrics = predictions.agg(
        lit(model_name).alias("model"),
        lit(path).cast("string").alias("path"),
        lit(training_rows).cast("bigint").alias("training_rows"),
        count("*").alias("scored_rows"),
        avg((col("forecast") - label) ** 2).alias("mean_squared_error"),
        avg((lit(training_mean) - label) ** 2).alias("baseline_mean_squared_error"),
        current_timestamp().alias("trained_at"),
    )
    warehouse.journal(MODEL_ERRORS).append(metrics, f"{model_name}-{model_id}")
    return predictions
