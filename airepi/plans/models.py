"""Learned and forecast outputs: post sentiment and next month's airport arrivals."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airepi import functions as fn

SENTIMENTS = ["negative", "neutral", "positive"]


def post_tokens(tweets_raw: DataFrame) -> DataFrame:
    """One row per distinct post: tweet_id, sentiment, tokens.

    Tokens are the normalised keywords (blanks, case and '#' ignored, empty
    ones dropped) plus one ``lang=<code>`` token. Copies of a post collapse.
    """
    keywords = F.filter(
        F.transform(F.coalesce("keywords", F.array().cast("array<string>")), lambda k: fn.normalize_keyword(k)),
        lambda k: k.isNotNull() & (k != ""),
    )
    lang = F.concat(F.lit("lang="), F.coalesce("lang", F.lit("")))
    return tweets_raw.dropDuplicates(["tweet_id"]).select(
        "tweet_id", "sentiment", F.concat(keywords, F.array(lang)).alias("tokens")
    )


def held_out(tweet_id: F.Column, folds: int = 5) -> F.Column:
    """Posts kept out of training: ``tweet_id % folds == 0``."""
    return (tweet_id % folds) == 0


def fit_sentiment(
    posts: DataFrame, num_features: int = 1 << 18, reg: float = 0.01, max_iter: int = 100
) -> PipelineModel:
    """Multinomial logistic regression of sentiment on hashed keyword and language tokens.

    ``posts`` are the labelled training posts from :func:`post_tokens`.
    Training is distributed: gradients are aggregated across partitions, one
    Spark job per optimizer iteration.
    """
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True),
            LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial"),
        ]
    )
    return pipeline.fit(posts)


def predict_sentiment(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """tweet_id and predicted sentiment label for every post."""
    indexer = model.stages[0]
    scored = model.transform(posts.withColumn("sentiment", F.coalesce("sentiment", F.lit(indexer.labels[0]))))
    labels = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return labels.transform(scored).select("tweet_id", "predicted")


def sentiment_model(tweets_raw: DataFrame) -> DataFrame:
    """Train on labelled posts outside the held-out fold and label every distinct post."""
    posts = post_tokens(tweets_raw)
    train = posts.where(F.col("sentiment").isNotNull() & ~held_out(F.col("tweet_id")))
    return predict_sentiment(fit_sentiment(train), posts)


def holdout_accuracy(predicted: DataFrame, tweets_raw: DataFrame) -> DataFrame:
    """Accuracy on held-out labelled posts beside the share of their most common label."""
    truth = tweets_raw.dropDuplicates(["tweet_id"]).where(
        F.col("sentiment").isNotNull() & held_out(F.col("tweet_id"))
    )
    scored = truth.join(predicted, "tweet_id")
    majority = scored.groupBy("sentiment").count().agg(F.max("count")).scalar()
    return scored.agg(
        F.avg((F.col("predicted") == F.col("sentiment")).cast("double")).alias("accuracy"),
        (majority / F.count(F.lit(1))).alias("majority_share"),
        F.count(F.lit(1)).alias("n"),
    )


# ---------------------------------------------------------------- arrivals forecast


def forecast_arrivals(
    arrivals: DataFrame,
    history_weeks: int = 12,
    trend_days: int = 28,
    trend_bounds: tuple[float, float] = (0.8, 1.25),
) -> DataFrame:
    """Forecast each airport's daily arrivals for the calendar month after the fact's last day.

    Seasonal-naive with a damped trend: the mean of the same weekday over the
    last ``history_weeks`` weeks (days without rows count 0), scaled by the
    ratio of the last ``trend_days`` days to the ``trend_days`` before them,
    clipped to ``trend_bounds``. The defaults had the lowest squared error in
    backtests over four months of 2021 (see :func:`forecast_backtest`); a
    wider trend range followed noise. One row per airport seen in the history
    window and day of the next month: airport_code, country_iso2, fk_date,
    weekday, forecast_arrivals.
    """
    daily = arrivals.select(
        "airport_code", "country_iso2", fn.date_of_key("fk_date").alias("day"), "nr_arrivals"
    )
    last_day = daily.agg(F.max("day")).scalar()
    start = F.add_months(F.trunc(F.col("last_day"), "month"), 1)
    with_last = daily.withColumn("last_day", last_day)
    age = F.datediff(F.col("last_day"), F.col("day"))
    window_days = history_weeks * 7
    stats = (
        with_last.where(age < max(window_days, 2 * trend_days))
        .groupBy("airport_code", "country_iso2", "last_day")
        .agg(
            *[
                (F.sum(F.when((age < window_days) & (F.dayofweek("day") == d), F.col("nr_arrivals")).otherwise(0))
                 / F.lit(float(history_weeks))).alias(f"dow{d}")
                for d in range(1, 8)
            ],
            F.sum(F.when(age < trend_days, F.col("nr_arrivals")).otherwise(0)).alias("recent"),
            F.sum(F.when((age >= trend_days) & (age < 2 * trend_days), F.col("nr_arrivals")).otherwise(0)).alias(
                "before"
            ),
        )
    )
    lo, hi = trend_bounds
    trend = F.when(F.col("before") > 0, F.least(F.lit(hi), F.greatest(F.lit(lo), F.col("recent") / F.col("before"))))
    days = stats.withColumn("trend", F.coalesce(trend, F.lit(1.0))).withColumn(
        "day", F.explode(F.sequence(start, F.last_day(start)))
    )
    weekday = F.dayofweek("day")
    base = F.coalesce(*[F.when(weekday == d, F.col(f"dow{d}")) for d in range(1, 8)])
    return days.select(
        "airport_code",
        "country_iso2",
        fn.date_key("day").alias("fk_date"),
        weekday.alias("weekday"),
        (base * F.col("trend")).alias("forecast_arrivals"),
    )


def forecast_backtest(arrivals: DataFrame, month: int, **settings) -> DataFrame:
    """Score the forecast of ``month`` (yyyyMM) made from the days before it.

    The forecast sees only fact rows before the month; its days are compared
    with the actual arrivals of the same airports (days without rows count
    0). The same forecast without the trend factor is the baseline, and
    predicting no arrivals at all a second one. One row: month, airport_days,
    absolute and root-mean-square errors of the forecast, the weekday-mean
    baseline and the zero forecast, and the mean actual arrivals. A mean-based
    forecast targets the squared error; on sparse airport-days the zero
    forecast can have the smaller absolute error.
    """
    start = month * 100 + 1
    history = arrivals.where(F.col("fk_date") < start)
    predicted = forecast_arrivals(history, **settings)
    baseline = forecast_arrivals(history, **{**settings, "trend_bounds": (1.0, 1.0)}).select(
        "airport_code", "fk_date", F.col("forecast_arrivals").alias("baseline")
    )
    actual = (
        arrivals.where((F.col("fk_date") >= start) & (F.col("fk_date") < start + 100))
        .groupBy("airport_code", "fk_date")
        .agg(F.sum("nr_arrivals").alias("actual"))
    )
    scored = predicted.join(baseline, ["airport_code", "fk_date"]).join(actual, ["airport_code", "fk_date"], "left")
    actual_value = F.coalesce("actual", F.lit(0)).cast("double")
    error = F.col("forecast_arrivals") - actual_value
    base_error = F.col("baseline") - actual_value
    return scored.agg(
        F.lit(month).alias("month"),
        F.count(F.lit(1)).alias("airport_days"),
        F.avg(F.abs(error)).alias("mae_forecast"),
        F.avg(F.abs(base_error)).alias("mae_weekday_mean"),
        F.avg(actual_value).alias("mae_zero"),
        F.sqrt(F.avg(error * error)).alias("rmse_forecast"),
        F.sqrt(F.avg(base_error * base_error)).alias("rmse_weekday_mean"),
        F.sqrt(F.avg(actual_value * actual_value)).alias("rmse_zero"),
        F.avg(actual_value).alias("actual_mean"),
    )
