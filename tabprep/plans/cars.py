"""Used-car listings from CSV, JSON and XML files: typed union, quarantine of bad lines,
price rounding, first listing per model, Parquet staging and CSV type inference."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions import round_half_even
from tabprep.functions.numeric import INTEGER_PATTERN
from tabprep.operators import models, relational
from tabprep.operators.encoding import MeanCodes, content_part, cross_predict
from tabprep.session import load_table, new_run_dir
from tabprep.sources import files
from tabprep.sources.lines import CAR_FIELDS, CAR_FORMAT_ORDER, car_bad_lines, car_records, csv_fields

# A decimal number as CSV type inference accepts it, or NaN / Infinity.
_DOUBLE_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$"


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "car_feed_lines")


def records(spark, data_dir):
    """Every good record, repeats kept, with its source position."""
    return car_records(feed_lines(spark, data_dir))


def bad_lines(spark, data_dir):
    """Lines that are neither structure lines nor complete records."""
    return car_bad_lines(feed_lines(spark, data_dir))


def feed_etl(spark, data_dir, out_dir: str | None = None):
    """Union of the three formats, prices rounded to cents (half to even), the first
    listing of each model by format, file and line, staged as Parquet and read back.
    Bad lines are set aside in a quarantine folder beside the staged files."""
    out_dir = out_dir or new_run_dir(spark, "car_feed")
    lines = feed_lines(spark, data_dir)
    car_bad_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    rank = F.create_map(*[F.lit(x) for kv in CAR_FORMAT_ORDER.items() for x in kv])[F.col("format")]
    recs = car_records(lines).withColumn("price", round_half_even("price", 2)).withColumn("__format_rank", rank)
    first = relational.first_per_key(
        recs.select("car_model", "__format_rank", "file_name", "line_no", "year_of_manufacture", "price", "fuel"),
        ["car_model"],
        ["__format_rank", "file_name", "line_no"],
    ).select(*CAR_FIELDS)
    return files.write_parquet_and_read_back(first, f"{out_dir}/staging")


def csv_schema_inference(spark, data_dir):
    """Column types a typed CSV scan would infer from the header and data lines:
    int, bigint, double or string per column, in header order."""
    lines = feed_lines(spark, data_dir).where(F.col("format") == "csv")
    header = (
        lines.where(F.col("line_no") == 1)
        .orderBy("file_name")
        .select(csv_fields(lines).alias("names"))
        .limit(1)
    )
    data = lines.where(F.col("line_no") > 1).select(F.posexplode(csv_fields(lines)).alias("pos", "v"))
    v = F.col("v")
    stats = (
        data.where(v != "")
        .groupBy("pos")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bool_and(v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull()).alias("all_int"),
            F.bool_and(v.rlike(INTEGER_PATTERN) & v.try_cast("long").isNotNull()).alias("all_long"),
            F.bool_and(v.rlike(_DOUBLE_TEXT)).alias("all_double"),
        )
    )
    names = header.select(F.posexplode("names").alias("pos", "column"))
    inferred = (
        F.when(F.col("n").isNull(), "string")
        .when(F.col("all_int"), "int")
        .when(F.col("all_long"), "bigint")
        .when(F.col("all_double"), "double")
        .otherwise("string")
    )
    return names.join(stats, "pos", "left").select(
        (F.col("pos") + 1).cast("int").alias("position"), "column", inferred.alias("inferred_type")
    )


def _predict_prices(others: DataFrame, listings: DataFrame) -> DataFrame:
    """Price ``listings`` by what ``others`` cost: the year's level, then what model and fuel add to it.

    All effects are on the logarithm of the price, so a model that costs twice as much does so
    in every year.  Each value's effect is a mean over the other listings with that value.
    """
    years = MeanCodes(others, ["year_of_manufacture"], "log_price", "code_part", 5, strength=2.0)
    others, listings = years.encode(others, leave_out_part=True), years.encode(listings)
    others = others.withColumn("above_year", F.col("log_price") - F.col("year_of_manufacture_code"))
    effects = MeanCodes(others, ["model_key", "fuel_key"], "above_year", "code_part", 5, strength=0.5)
    features = ["year_of_manufacture_code", "model_key_code", "fuel_key_code"]
    estimator = LinearRegression(regParam=1e-3)
    _, scored = models.fit_and_predict(effects.encode(others, leave_out_part=True), effects.encode(listings), features, "log_price", estimator)
    return scored.withColumn("predicted_price", F.exp("prediction"))


def price_check(spark, data_dir, parts: int = 3, seed: int = 11):
    """Every listing with a price beside the price that similar listings suggest.

    ``deviation`` is the difference as a share of the predicted price: a listing at -0.5 costs
    half of what its model, year and fuel are worth elsewhere.  Listings fall at random into
    ``parts`` parts, copies always into the same one, and each part is priced by a model of the
    others, so no listing vouches for itself.
    """
    listings = records(spark, data_dir).where("car_model IS NOT NULL AND year_of_manufacture IS NOT NULL AND price > 0 AND price < double('Infinity')")
    listings = listings.select("line_id", *CAR_FIELDS).withColumns({
        "model_key": F.lower(F.regexp_replace("car_model", r"^\s+|\s+$", "")),
        "fuel_key": F.coalesce("fuel", F.lit("")),
        "log_price": F.log("price"),
        "part": content_part(CAR_FIELDS, parts, seed),
        "code_part": content_part(CAR_FIELDS, 5, seed + 1),
    })
    listings = files.write_parquet_and_read_back(listings, new_run_dir(spark, "car_prices") + "/listings")
    priced = cross_predict(listings, "part", parts, _predict_prices)
    return priced.select("line_id", *CAR_FIELDS, "predicted_price", ((F.col("price") - F.col("predicted_price")) / F.col("predicted_price")).alias("deviation"))
