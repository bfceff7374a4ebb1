"""Forecasts on the on-time flight records."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions import hhmm_to_hours, nan_to_null
from tabprep.operators import models
from tabprep.operators.encoding import MeanCodes, content_part
from tabprep.plans.flights import legs

#: What is known when the aircraft leaves the gate.
KNOWN_AT_DEPARTURE = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "Reporting_Airline", "Tail_Number", "Flight_Number_Reporting_Airline", "Origin", "Dest",
    "Distance", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepTime", "DepDelay",
]
#: Minutes of departure delay between which the chance of a late arrival may change at another rate.
_BENDS = (-5, 0, 5, 10, 15, 20, 25, 30, 40, 60)
#: Columns with many values, known by how much time their flights make up on the way.
_CODED = ["Reporting_Airline", "Tail_Number", "flight", "Origin", "Dest", "route"]
PARTS = 3


def departure_features(df: DataFrame) -> DataFrame:
    """Add the numeric features and the keys of a late-arrival forecast, none of them null.

    A missing departure delay follows from the clock times, and counts as on time without
    them.  Only columns of ``KNOWN_AT_DEPARTURE`` are read.
    """
    number = lambda c: nan_to_null(F.col(c).cast("double"))
    clock = F.pmod((hhmm_to_hours(number("DepTime")) - hhmm_to_hours(number("CRSDepTime"))) * 60 + 720, F.lit(1440.0)) - 720
    delay = F.least(F.coalesce(number("DepDelay"), clock, F.lit(0.0)), F.lit(120.0))
    hour = F.coalesce(hhmm_to_hours(number("CRSDepTime")), F.lit(12.0))
    planned = F.coalesce(number("CRSElapsedTime"), F.lit(120.0))
    return df.withColumns({
        "delay": F.greatest(delay, F.lit(-30.0)),
        **{f"delay_over_{k}".replace("-", "minus_"): F.greatest(delay - k, F.lit(0.0)) for k in _BENDS},
        "hour": hour,
        "evening": F.greatest(hour - 16, F.lit(0.0)),
        "planned": planned,
        "slack": planned - F.coalesce(number("Distance"), F.lit(0.0)) / 8,
        "weekend": (F.col("DayOfWeek") >= 6).cast("double"),
        "flight": F.concat_ws(" ", "Reporting_Airline", "Flight_Number_Reporting_Airline"),
        "route": F.concat_ws("-", "Origin", "Dest"),
    })


FEATURES = ["delay", *(f"delay_over_{k}".replace("-", "minus_") for k in _BENDS), "hour", "evening", "planned", "slack", "weekend", *(f"{c}_code" for c in _CODED)]


def late_arrival_forecast(spark, data_dir, train_month: int = 1, score_month: int = 7, late_from: float = 15):
    """Probability that each leg of one month arrives late, learned from an earlier month.

    Every leg of ``score_month`` that arrived is scored with what is known at departure.
    Carriers, aircraft, flights, airports and routes are coded by the minutes that their legs
    lost or gained on the way in the training month; new ones take the overall mean.  Training
    legs are coded without the part of the data that they belong to, as their own outcome
    would tell the model the answer.  ``prediction`` is 1 from a probability of a half.
    """
    arrived = legs(spark, data_dir).where(nan_to_null(F.col("ArrDelay")).isNotNull())
    arrived = departure_features(arrived).withColumn("late", (F.col("ArrDelay") >= late_from).cast("int"))
    train = arrived.where(F.col("Month") == train_month).withColumns({"part": content_part(KNOWN_AT_DEPARTURE, PARTS, seed=1), "lost": F.greatest(F.least(F.col("ArrDelay") - F.col("DepDelay"), F.lit(60.0)), F.lit(-60.0))})
    codes = MeanCodes(train, _CODED, "lost", "part", PARTS)
    scored_legs = codes.encode(arrived.where(F.col("Month") == score_month))
    _, scored = models.fit_and_score(codes.encode(train, leave_out_part=True), scored_legs, FEATURES, "late", LogisticRegression(maxIter=50, regParam=1e-4))
    scored = models.positive_probability(scored)
    return scored.select(
        "DayofMonth", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime", "late",
        F.col("p1").alias("probability"), (F.col("p1") >= 0.5).cast("int").alias("prediction"),
    )
