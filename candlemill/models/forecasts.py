"""Spark ML forecasting models trained across all symbols.

Each model is trained on the dates before ``first_test_date``, saved to ``model_path`` as a
``PipelineModel``, and applied to the dates from then on. Features use only past data.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.measures import is_positive
from candlemill.functions.times import (
    MINUTE,
    bucket_start,
    date_literal,
    exchange_minute,
    is_weekday,
    is_on_or_after,
    utc_date,
)
from candlemill.operators.bars import current_bars
from candlemill.operators.movers import (
    MOVERS_PER_SIDE,
    has_category,
    compute_open_to_close_returns,
)
from candlemill.operators.ranking import get_top_and_bottom_k
from candlemill.sources.scratch import materialize

log = logging.getLogger(__name__)

VOLUME_SLOT_MINUTES = 15


def forecast_volatility(
    bars: DataFrame, first_test_date: date, model_path: str
) -> DataFrame:
    """Forecast the daily mean log bar range from its one-day lag and trailing five-day average."""
    high, low = F.col("high"), F.col("low")
    daily_ranges = (
        current_bars(bars)
        .filter(is_positive("low", "high") & (low < high))
        .groupBy("symbol", utc_date("timestamp").alias("trade_date"))
        .agg(F.avg(F.ln(high - low) - F.ln(low)).alias("actual"))
    )
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    features = {
        "last_day": F.lag("actual").over(date_window),
        "last_week": F.avg("actual").over(date_window.rowsBetween(-5, -1)),
    }
    examples = daily_ranges.withColumns(
        {**features, "day_no": F.row_number().over(date_window)}
    )
    train_df, test_df = _train_test_split(
        examples.filter(F.col("day_no") > 5), "trade_date", first_test_date
    )

    # The tolerance only matters if the features are collinear and the solver has to iterate.
    regression = LinearRegression(labelCol="actual", solver="normal", tol=1e-14)
    model = _train(train_df, [_build_assembler([*features]), regression], model_path)
    scored = _predict(model, test_df, F.col("prediction"), untrained=F.lit(None))
    return scored.select("symbol", "trade_date", "actual", "predicted")


def forecast_volume(
    bars: DataFrame, first_test_date: date, model_path: str
) -> DataFrame:
    """Forecast each bar's log volume from the time of day and the symbol's earlier volume.

    A symbol's bars within a 15-minute slot share the same features. A regression on slots weighted
    by bar count is therefore equivalent to a regression on bars, with far fewer rows.
    """
    slots = (
        _compute_log_volumes(bars)
        .groupBy("symbol", "slot")
        .agg(F.count("*").alias("bars"), F.avg("actual").alias("level"))
    )
    slot_window = Window.partitionBy("symbol").orderBy("slot")

    def trailing_weighted_mean(frame_start: int) -> Column:
        frame = slot_window.rowsBetween(frame_start, -1)
        return F.sum(F.col("level") * F.col("bars")).over(frame) / F.sum("bars").over(
            frame
        )

    lookbacks = {
        "all_slots": Window.unboundedPreceding,
        "recent_slots": -8,
        "last_slot": -1,
    }
    features = {
        name: F.coalesce(trailing_weighted_mean(start), F.lit(0.0))
        for name, start in lookbacks.items()
    }
    features["is_new"] = F.row_number().over(slot_window) == 1
    time_of_day = (exchange_minute("slot") / VOLUME_SLOT_MINUTES).cast("int")
    examples = slots.withColumns(
        {**features, "time_of_day": time_of_day, "day": utc_date("slot")}
    )
    train_df, test_df = _train_test_split(examples, "day", first_test_date)

    stages = [
        OneHotEncoder(inputCol="time_of_day", outputCol="clock", handleInvalid="keep"),
        _build_assembler([*features, "clock"]),
        LinearRegression(
            labelCol="level", weightCol="bars", solver="normal", regParam=1e-3
        ),
    ]
    model = _train(train_df, stages, model_path)
    scored = _predict(model, test_df, F.col("prediction"), untrained=F.col("all_slots"))
    predictions = scored.select("symbol", "slot", "predicted")
    test_volumes = _compute_log_volumes(
        bars.filter(is_on_or_after("timestamp", first_test_date))
    )
    return test_volumes.join(predictions, ["symbol", "slot"]).drop("slot")


def _compute_log_volumes(bars: DataFrame) -> DataFrame:
    slot = bucket_start("timestamp", VOLUME_SLOT_MINUTES * MINUTE).alias("slot")
    traded_bars = current_bars(bars).filter(is_positive("volume"))
    return traded_bars.select(
        "symbol", slot, "timestamp", F.ln("volume").alias("actual")
    )


def forecast_movers(
    bars: DataFrame, first_test_date: date, model_path: str, category: str = "stocks"
) -> DataFrame:
    """Predict, from earlier days only, the probability that a symbol is a weekday's top mover.

    Volatility clusters in time and some symbols are consistently more volatile, so the features
    are the magnitudes of the symbol's earlier returns and how often it has been a mover.
    """
    returns = materialize(
        compute_open_to_close_returns(bars)
        .filter(has_category(category) & is_weekday("trade_day"))
        .select("symbol", "trade_day", "return_pct")
    )
    movers = get_top_and_bottom_k(
        returns, ["trade_day"], "return_pct", MOVERS_PER_SIDE, "symbol"
    )
    mover_flags = movers.select("symbol", "trade_day", F.lit(True).alias("is_mover"))
    labelled = returns.join(mover_flags, ["symbol", "trade_day"], "left").fillna(
        {"is_mover": False}
    )

    date_window = Window.partitionBy("symbol").orderBy("trade_day")
    month_window = date_window.rowsBetween(-20, -1)
    recent_window = date_window.rowsBetween(-3, -1)
    # Approximately the log of the absolute return in tenths of a percent.
    log_abs_return = F.log1p(1000 * F.abs("return_pct"))
    label = F.col("is_mover").cast("double")
    features = {
        "usual_size": F.avg(log_abs_return).over(month_window),
        "recent_size": F.avg(log_abs_return).over(recent_window),
        "mover_share": F.avg(label).over(month_window),
        "is_new": (F.row_number().over(date_window) == 1).cast("double"),
    }
    examples = labelled.withColumns({**features, "label": label}).fillna(
        0.0, [*features]
    )
    train_df, test_df = _train_test_split(examples, "trade_day", first_test_date)

    classifier = LogisticRegression(
        family="binomial", regParam=1e-3, probabilityCol="class_probabilities"
    )
    model = _train(train_df, [_build_assembler([*features]), classifier], model_path)
    probability = vector_to_array(F.col("class_probabilities"))[1]
    scored = _predict(model, test_df, probability, untrained=F.col("mover_share"))
    return scored.select(
        "symbol", "trade_day", "is_mover", F.col("predicted").alias("probability")
    )


def _train_test_split(
    examples: DataFrame, date_col: str, first_test_date: date
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(examples)
    is_test = F.col(date_col) >= date_literal(first_test_date)
    return materialized.filter(~is_test), materialized.filter(is_test)


def _build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def _train(train_df: DataFrame, stages: list, path: str) -> PipelineModel | None:
    """Fit and save a model, or return None if ``train_df`` is empty. ``path`` must not exist."""
    if train_df.isEmpty():
        log.warning("There are no training examples, so no model is saved to %s", path)
        return None
    model = Pipeline(stages=stages).fit(train_df)
    model.save(path)
    return model


def _predict(
    model: PipelineModel | None,
    examples: DataFrame,
    prediction: Column,
    untrained: Column,
) -> DataFrame:
    """Add a ``predicted`` column, falling back to ``untrained`` if there is no model."""
    if model is None:
        return examples.withColumn("predicted", untrained.cast("double"))
    return model.transform(examples).withColumn("predicted", prediction)
