"""On-time flight records: profiles, distributions, derived features, summaries,
samples and row numbering.

``flight_legs`` has one row per scheduled leg as read from monthly files, no row key, and
about 1% exact repeats; every statistic counts all rows, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions import clip_lower, hhmm_to_hours, nan_to_null, recode, safe_divide
from tabprep.functions.random import uniform01
from tabprep.functions.text import WEEKDAY_NAMES
from tabprep.operators import relational, sampling, stats
from tabprep.session import load_table, new_run_dir
from tabprep.sources import files

QUANTILE_COLUMNS = ["DepDelay", "ArrDelay", "TaxiOut", "AirTime"]
DELAY_CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
ROW_ORDER = ["source_file", "Month", "DayofMonth", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "CRSDepTime"]


def legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flight_legs")


def _duck_missing(col: str, typ: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if typ == "double" else f"{col} IS NULL"


# Column names and types of the on-time records, in table order (used by the SQL below).
LEG_COLUMNS = [
    ("Year", "int"), ("Month", "int"), ("DayofMonth", "int"), ("DayOfWeek", "int"),
    ("Reporting_Airline", "string"), ("Tail_Number", "string"), ("Flight_Number_Reporting_Airline", "int"),
    ("Origin", "string"), ("Dest", "string"), ("CRSDepTime", "int"), ("DepTime", "double"),
    ("DepDelay", "double"), ("TaxiOut", "double"), ("TaxiIn", "double"), ("CRSArrTime", "int"),
    ("ArrTime", "double"), ("ArrDelay", "double"), ("Cancelled", "double"), ("CancellationCode", "string"),
    ("Diverted", "double"), ("CRSElapsedTime", "double"), ("ActualElapsedTime", "double"), ("AirTime", "double"),
    ("Distance", "double"), ("CarrierDelay", "double"), ("WeatherDelay", "double"), ("NASDelay", "double"),
    ("SecurityDelay", "double"), ("LateAircraftDelay", "double"), ("source_file", "string"),
]
_NUMERIC = [c for c, t in LEG_COLUMNS if t != "string"]


def missing_counts(spark, data_dir):
    """NULL (or NaN in double columns) count of every column, zeros included."""
    return stats.missing_counts(legs(spark, data_dir))


MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {_duck_missing(c, t)}) AS missing FROM flight_legs"
    for c, t in LEG_COLUMNS
)


def missing_ratio(spark, data_dir):
    """Missing share per column, rounded half-even to 2 places, listed when above 0."""
    return stats.missing_ratio(legs(spark, data_dir))


MISSING_RATIO_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column, round_even(count(*) FILTER (WHERE {_duck_missing(c, t)}) / count(*)::DOUBLE, 2) AS missing_ratio FROM flight_legs"
    for c, t in LEG_COLUMNS
) + ") WHERE missing_ratio > 0"


def describe(spark, data_dir):
    """count, mean, sample std, min, interpolated quartiles, max of the 24 numeric columns."""
    return stats.describe(legs(spark, data_dir), _NUMERIC)


DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM flight_legs"
    for c in _NUMERIC
)


def column_profile(spark, data_dir):
    """describe statistics plus missing share, distinct count and a cardinality type."""
    return stats.profile(legs(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    (
        f"SELECT '{c}' AS column, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
        f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
        f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max, "
        if t != "string"
        else f"SELECT '{c}' AS column, count({c}) AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, "
        f"NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, "
    )
    + f"count(*) FILTER (WHERE {c} IS NULL) / count(*)::DOUBLE AS missing_percent, count(DISTINCT {c}) AS unique_val, "
    f"CASE WHEN count(DISTINCT {c}) >= 100 THEN 'Continuous' ELSE 'Categorical' END AS var_type FROM flight_legs"
    for c, t in LEG_COLUMNS
)


def carrier_delay_mean_skew(spark, data_dir):
    """Mean and bias-corrected skewness of departure delay per carrier."""
    return stats.grouped_skewness(legs(spark, data_dir), "Reporting_Airline", "DepDelay")


CARRIER_DELAY_MEAN_SKEW_SQL = """
SELECT Reporting_Airline, avg(DepDelay) AS DepDelay_mean,
       CASE WHEN count(DepDelay) < 3 THEN NULL WHEN var_pop(DepDelay) = 0 THEN 0.0 ELSE skewness(DepDelay) END AS DepDelay_skew
FROM flight_legs WHERE DepDelay IS NOT NULL GROUP BY Reporting_Airline
"""


def delay_histogram(spark, data_dir, bins: int = 25):
    """Arrival delay counts in equal-width bins between its minimum and maximum."""
    return stats.equal_width_histogram(legs(spark, data_dir), "ArrDelay", bins)


DELAY_HISTOGRAM_SQL = """
WITH s AS (SELECT min(ArrDelay) lo, max(ArrDelay) hi FROM flight_legs),
b AS (SELECT CASE WHEN (SELECT hi FROM s) = (SELECT lo FROM s) THEN 1 ELSE least(floor(25 * (f.ArrDelay - (SELECT lo FROM s)) / ((SELECT hi FROM s) - (SELECT lo FROM s)))::INT + 1, 25) END AS bin
      FROM flight_legs f WHERE f.ArrDelay IS NOT NULL),
g AS (SELECT range::INT AS bin FROM range(1, 26))
SELECT g.bin, (SELECT lo FROM s) + (g.bin - 1) * ((SELECT hi FROM s) - (SELECT lo FROM s)) / 25 AS bin_lo, (SELECT lo FROM s) + g.bin * ((SELECT hi FROM s) - (SELECT lo FROM s)) / 25 AS bin_hi,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN (SELECT bin, count(*) n FROM b GROUP BY bin) c USING (bin)
"""


def delay_box_stats(spark, data_dir):
    """Quartiles, whiskers and outlier counts of arrival delay per carrier."""
    return stats.grouped_box_stats(legs(spark, data_dir), "Reporting_Airline", "ArrDelay")


DELAY_BOX_STATS_SQL = """
WITH q AS (SELECT Reporting_Airline, quantile_cont(ArrDelay, 0.25) q1, quantile_cont(ArrDelay, 0.5) median,
                  quantile_cont(ArrDelay, 0.75) q3 FROM flight_legs WHERE ArrDelay IS NOT NULL GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) lo, q3 + 1.5 * (q3 - q1) hi FROM q)
SELECT f.Reporting_Airline, q1, median, q3, iqr,
       min(ArrDelay) FILTER (WHERE ArrDelay >= lo) AS whisker_low, max(ArrDelay) FILTER (WHERE ArrDelay <= hi) AS whisker_high,
       count(*) FILTER (WHERE ArrDelay < lo) AS outliers_low, count(*) FILTER (WHERE ArrDelay > hi) AS outliers_high
FROM flight_legs l JOIN f USING (Reporting_Airline) WHERE ArrDelay IS NOT NULL
GROUP BY f.Reporting_Airline, q1, median, q3, iqr
"""


def distance_airtime_density(spark, data_dir):
    """Counts on a grid of distance (100-mile bins) by air time (10-minute bins) by late arrival."""
    df = legs(spark, data_dir).where(F.col("Distance").isNotNull() & F.col("AirTime").isNotNull())
    late = F.when(F.col("ArrDelay") >= 15, 1).when(F.col("ArrDelay") < 15, 0)
    return df.groupBy(
        F.floor(F.col("Distance") / 100).cast("long").alias("distance_bin"),
        F.floor(F.col("AirTime") / 10).cast("long").alias("air_time_bin"),
        late.alias("late"),
    ).agg(F.count(F.lit(1)).alias("count"))


DISTANCE_AIRTIME_DENSITY_SQL = """
SELECT floor(Distance / 100)::BIGINT AS distance_bin, floor(AirTime / 10)::BIGINT AS air_time_bin,
       CASE WHEN ArrDelay >= 15 THEN 1 WHEN ArrDelay < 15 THEN 0 END AS late, count(*) AS count
FROM flight_legs WHERE Distance IS NOT NULL AND AirTime IS NOT NULL GROUP BY ALL
"""


def weekday_counts(spark, data_dir):
    """Legs and cancellations per day of week, the day number recoded to its name."""
    df = legs(spark, data_dir)
    return df.groupBy(recode("DayOfWeek", WEEKDAY_NAMES).alias("day_name")).agg(
        F.count(F.lit(1)).alias("legs"), F.count_if(F.col("Cancelled") == 1).alias("cancelled")
    )


WEEKDAY_COUNTS_SQL = """
SELECT CASE DayOfWeek WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday'
       WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' ELSE DayOfWeek::VARCHAR END AS day_name,
       count(*) AS legs, count(*) FILTER (WHERE Cancelled = 1) AS cancelled
FROM flight_legs GROUP BY 1
"""


def distinct_counts(spark, data_dir):
    """Exact distinct non-null values of every column."""
    return stats.distinct_counts(legs(spark, data_dir))


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(DISTINCT {c}) AS distinct_count FROM flight_legs" for c, _ in LEG_COLUMNS
)


def distinct_counts_approx(spark, data_dir):
    """HyperLogLog estimate of distinct non-null values of every column."""
    return stats.distinct_counts_approx(legs(spark, data_dir))


def delay_quantiles(spark, data_dir):
    """Quartiles of delay, taxi and air-time columns, interpolated and observed."""
    return stats.quantiles(legs(spark, data_dir), QUANTILE_COLUMNS).withColumn(
        "discrete", F.col("discrete").cast("double")
    )


DELAY_QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, {p} AS p, quantile_cont({c}, {p}) AS interpolated, quantile_disc({c}, {p})::DOUBLE AS discrete FROM flight_legs"
    for c in QUANTILE_COLUMNS
    for p in (0.25, 0.5, 0.75)
)


def delay_quantiles_approx(spark, data_dir):
    """Approximate median, 90th and 99th percentile of arrival delay per carrier."""
    return stats.grouped_quantiles_approx(legs(spark, data_dir), "Reporting_Airline", "ArrDelay")


def route_delay_summary(spark, data_dir):
    """Per route: legs, cancellations, mean delays and share of late arrivals."""
    df = legs(spark, data_dir)
    return df.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.avg("DepDelay").alias("mean_dep_delay"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
        safe_divide(F.count_if(F.col("ArrDelay") >= 15), F.count("ArrDelay")).alias("late_share"),
    )


ROUTE_DELAY_SUMMARY_SQL = """
SELECT Origin, Dest, count(*) AS legs, count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       avg(DepDelay) AS mean_dep_delay, avg(ArrDelay) AS mean_arr_delay,
       (count(*) FILTER (WHERE ArrDelay >= 15)) / nullif(count(ArrDelay), 0)::DOUBLE AS late_share
FROM flight_legs GROUP BY Origin, Dest
"""


def month_carrier_summary(spark, data_dir):
    """Per month and carrier: legs, cancellations, diversions, mean delays and causes."""
    df = legs(spark, data_dir)
    names = ["mean_carrier_delay", "mean_weather_delay", "mean_nas_delay", "mean_security_delay", "mean_late_aircraft_delay"]
    return df.groupBy("Month", "Reporting_Airline").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
        F.avg("DepDelay").alias("mean_dep_delay"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
        *[F.avg(c).alias(n) for c, n in zip(DELAY_CAUSES, names)],
    )


MONTH_CARRIER_SUMMARY_SQL = """
SELECT Month, Reporting_Airline, count(*) AS legs, count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE Diverted = 1) AS diverted, avg(DepDelay) AS mean_dep_delay, avg(ArrDelay) AS mean_arr_delay,
       avg(CarrierDelay) AS mean_carrier_delay, avg(WeatherDelay) AS mean_weather_delay, avg(NASDelay) AS mean_nas_delay,
       avg(SecurityDelay) AS mean_security_delay, avg(LateAircraftDelay) AS mean_late_aircraft_delay
FROM flight_legs GROUP BY Month, Reporting_Airline
"""


def with_derived_features(df: DataFrame) -> DataFrame:
    """Day name, delays clipped at 0 and log-scaled, departure hour and average speed."""
    return df.withColumns(
        {
            "day_name": recode("DayOfWeek", WEEKDAY_NAMES),
            "DepDelay": clip_lower("DepDelay"),
            "ArrDelay": clip_lower("ArrDelay"),
        }
    ).withColumns(
        {
            "logDepDelay": F.log1p("DepDelay"),
            "logArrDelay": F.log1p("ArrDelay"),
            "dep_hours": hhmm_to_hours("CRSDepTime"),
            "speed": safe_divide(F.col("Distance"), F.col("AirTime") / 60),
        }
    )


def derived_features(spark, data_dir):
    """Derived delay features for every record."""
    return with_derived_features(legs(spark, data_dir)).select(
        "Month", "DayofMonth", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "source_file",
        "day_name", "DepDelay", "ArrDelay", "logDepDelay", "logArrDelay", "dep_hours", "speed",
    )


DERIVED_FEATURES_SQL = """
WITH c AS (SELECT *, CASE WHEN DepDelay < 0 THEN 0.0 ELSE DepDelay END AS dd, CASE WHEN ArrDelay < 0 THEN 0.0 ELSE ArrDelay END AS ad
           FROM flight_legs)
SELECT Month, DayofMonth, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, source_file,
       CASE DayOfWeek WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday'
       WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' ELSE DayOfWeek::VARCHAR END AS day_name,
       dd AS DepDelay, ad AS ArrDelay, ln(1 + dd) AS logDepDelay, ln(1 + ad) AS logArrDelay,
       floor(CRSDepTime / 100) + (CRSDepTime % 100) / 60.0 AS dep_hours,
       CASE WHEN AirTime = 0 THEN NULL ELSE Distance / (AirTime / 60) END AS speed
FROM c
"""


def row_ids(spark, data_dir):
    """Dense 0-based row numbers following the stated record order."""
    df = legs(spark, data_dir).select(*ROW_ORDER)
    return relational.dense_row_ids(df, [F.col(c).asc_nulls_first() for c in ROW_ORDER]).select("row_id", *ROW_ORDER)


def file_row_counts(spark, data_dir):
    """Per monthly file: rows, distinct rows and column count, plus a whole-table row
    (source_file NULL) whose distinct count ignores the file name."""
    df = legs(spark, data_dir)
    ncols = len(df.columns)
    keys = [c for c in df.columns if c != "source_file"]
    per_row = df.groupBy(*keys, "source_file").agg(F.count(F.lit(1)).alias("__n"))
    per_file = per_row.groupBy("source_file").agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("legs")
    )
    whole = per_row.groupBy(*keys).agg(F.sum("__n").alias("__n")).agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("legs")
    ).select(F.lit(None).cast("string").alias("source_file"), "rows", "legs")
    return per_file.unionByName(whole).select(
        "source_file", F.col("rows").cast("long"), F.col("legs").cast("long"), F.lit(ncols).alias("columns")
    )


FILE_ROW_COUNTS_SQL = """
SELECT source_file, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_legs g WHERE g.source_file = f.source_file)) AS legs,
       30 AS columns FROM flight_legs f GROUP BY source_file
UNION ALL
SELECT NULL, (SELECT count(*) FROM flight_legs), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM flight_legs)), 30
"""


def sample_n(spark, data_dir, n: int = 1000, seed: int = 1):
    """Exactly n records drawn uniformly without replacement, the same on any partitioning."""
    return sampling.sample_n(legs(spark, data_dir), n, seed)


def sample_extract(spark, data_dir, fraction: float = 0.01, seed: int = 42, out_dir: str | None = None):
    """1% Bernoulli sample of the records read as text, written as CSV with a header and
    returned as read back from those files."""
    df = legs(spark, data_dir)
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    sample = sampling.bernoulli_sample(text, fraction, seed)
    out_dir = out_dir or new_run_dir(spark, "flight_sample")
    return files.write_csv_and_read_back(sample, out_dir)


def smoothed_trend(spark, data_dir, step: float = 0.25, bandwidth: float = 2.0):
    """Local linear trend of arrival delay against scheduled departure hour.

    Each record's hour is mapped to the grid points within ``bandwidth`` hours (a fixed
    fan-out of 2 * bandwidth / step + 1), weighted by the tricube kernel, and per-point
    weighted sums give a closed-form weighted least-squares line evaluated at the point
    (Cleveland 1979, fixed bandwidth, no robustness iterations).  Records are first
    reduced to per-minute sums, so the fan-out applies to at most 1,440 rows.
    """
    df = legs(spark, data_dir).where(F.col("ArrDelay").isNotNull() & F.col("CRSDepTime").isNotNull())
    per_minute = df.groupBy(hhmm_to_hours("CRSDepTime").alias("x")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("ArrDelay").alias("sy")
    )
    reach = int(round(bandwidth / step))
    idx = F.round(F.col("x") / step).cast("int")
    points = per_minute.withColumn("g", F.explode(F.sequence(idx - reach, idx + reach))).withColumn(
        "gx", F.col("g") * F.lit(step)
    ).where((F.col("gx") >= 0) & (F.col("gx") <= 24))
    d = F.col("x") - F.col("gx")
    w = F.pow(1 - F.pow(F.abs(d) / F.lit(bandwidth), 3), 3)
    points = points.where(F.abs(d) < bandwidth).withColumn("w", w)
    sums = points.groupBy("gx").agg(
        F.sum(F.col("w") * F.col("n")).alias("s0"),
        F.sum(F.col("w") * F.col("n") * d).alias("s1"),
        F.sum(F.col("w") * F.col("n") * d * d).alias("s2"),
        F.sum(F.col("w") * F.col("sy")).alias("t0"),
        F.sum(F.col("w") * F.col("sy") * d).alias("t1"),
        F.sum("n").alias("rows"),
    )
    det = F.col("s0") * F.col("s2") - F.col("s1") * F.col("s1")
    local_linear = F.try_divide(F.col("s2") * F.col("t0") - F.col("s1") * F.col("t1"), det)
    trend = F.coalesce(F.when(F.abs(det) > 1e-9, local_linear), F.try_divide(F.col("t0"), F.col("s0")))
    return sums.select(F.col("gx").alias("dep_hour"), trend.alias("trend"), F.col("s0").alias("weight"), F.col("rows").cast("long"))


def delay_report(spark, data_dir, share: float = 0.5, seed: int = 1):
    """Sample ``share`` of the records, profile them, derive delay features, and summarise
    in long form (section, key, metric, value): per carrier, per month and per route legs,
    mean clipped delays, late share and mean speed, the skewness of the raw departure delay
    per carrier, and the sample's profile per column (count, mean, deviation, quartiles,
    extremes, missing share and distinct values).  The share is the same for every month and
    at every size; exact copies of a record are drawn together."""
    df = legs(spark, data_dir)
    drawn = df.where(uniform01(df.columns, seed) < share)
    sample = with_derived_features(drawn.withColumn("raw_dep_delay", F.col("DepDelay")))

    def summary(section, keys):
        key = F.concat_ws("-", *[F.col(k).cast("string") for k in keys])
        agg = sample.groupBy(key.alias("key")).agg(
            F.count(F.lit(1)).cast("double").alias("legs"),
            F.avg("DepDelay").alias("mean_clipped_dep_delay"),
            F.avg("ArrDelay").alias("mean_clipped_arr_delay"),
            F.avg(F.when(F.col("ArrDelay") >= 15, 1.0).when(F.col("ArrDelay").isNotNull(), 0.0)).alias("late_share"),
            F.avg("speed").alias("mean_speed"),
        )
        metrics = ["legs", "mean_clipped_dep_delay", "mean_clipped_arr_delay", "late_share", "mean_speed"]
        return agg.select(
            F.lit(section).alias("section"),
            "key",
            F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])),
        )

    skew = stats.grouped_skewness(sample, "Reporting_Airline", "raw_dep_delay").select(
        F.lit("carrier").alias("section"), F.col("Reporting_Airline").alias("key"),
        F.lit("dep_delay_skew").alias("metric"), F.col("raw_dep_delay_skew").alias("value"),
    )
    profile = stats.profile(drawn)
    values = [c for c, t in profile.dtypes if c != "column" and t != "string"]
    profile = profile.select(
        F.lit("profile").alias("section"),
        F.col("column").alias("key"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in values])),
    )
    return relational.union_all_by_name(
        [summary("carrier", ["Reporting_Airline"]), summary("month", ["Month"]), summary("route", ["Origin", "Dest"]), skew, profile]
    )


def long_airtime_legs(spark, data_dir, condition: str = "AirTime > 400"):
    """Records matching a Spark SQL condition (by default air time above 400 minutes),
    with their month, carrier, flight, route, air time and distance.  The condition is
    a plain ``where`` on the scan, so Parquet statistics can skip row groups."""
    cols = ["Month", "DayofMonth", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest", "AirTime", "Distance", "source_file"]
    return legs(spark, data_dir).where(condition).select(*cols)


LONG_AIRTIME_LEGS_SQL = """
SELECT Month, DayofMonth, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, AirTime, Distance, source_file
FROM flight_legs WHERE AirTime > 400
"""


def delay_causes(spark, data_dir):
    """Summary statistics of each delay cause, and its correlation with every other one."""
    df = legs(spark, data_dir).select(*(nan_to_null(F.col(c)).alias(c) for c in DELAY_CAUSES))
    pairs = stats.correlation_long(df, DELAY_CAUSES)
    wide = pairs.groupBy(F.col("col_a").alias("cause")).agg(*(F.max(F.when(F.col("col_b") == c, F.col("corr"))).alias(f"corr_{c}") for c in DELAY_CAUSES))
    return stats.describe(df).withColumnRenamed("column", "cause").join(wide, "cause")


def _cause_sql(c: str) -> str:
    x = f"(CASE WHEN NOT isnan({c}) THEN {c} END)"
    quantiles = ", ".join(f"quantile_cont({x}, {q / 100}) AS q{q}" for q in (25, 50, 75))
    correlations = ", ".join(f"CASE WHEN '{c}' = '{d}' THEN 1.0 ELSE corr({x}, CASE WHEN NOT isnan({d}) THEN {d} END) END AS corr_{d}" for d in DELAY_CAUSES)
    return f"SELECT '{c}' AS cause, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, {quantiles}, max({x}) AS max, {correlations} FROM flight_legs"


DELAY_CAUSES_SQL = " UNION ALL ".join(map(_cause_sql, DELAY_CAUSES))


def contradictions(max_speed: float = 650.0) -> Column:
    """The reasons, in a fixed order, why an on-time record can't be right; an empty list for a sound one.

    A reason that compares values needs all of them.  Clock times are compared over midnight,
    and differences below a hundredth of a minute don't count.
    """
    x = lambda c: nan_to_null(F.col(c).cast("double"))
    differs = lambda minutes: F.abs(minutes) >= 0.01

    def clock(actual, planned, delay):
        off = F.pmod((hhmm_to_hours(x(actual)) - hhmm_to_hours(x(planned))) * 60 - x(delay), F.lit(1440.0))
        return differs(F.least(off, 1440 - off))

    reasons = {
        "departure": clock("DepTime", "CRSDepTime", "DepDelay"),
        "arrival": clock("ArrTime", "CRSArrTime", "ArrDelay"),
        "elapsed": differs(x("TaxiOut") + x("AirTime") + x("TaxiIn") - x("ActualElapsedTime")),
        "causes": differs(sum(map(x, DELAY_CAUSES[1:]), x(DELAY_CAUSES[0])) - x("ArrDelay")),
        "speed": (x("AirTime") <= 0) | (x("Distance") * 60 > max_speed * x("AirTime")),
        "no_departure": (x("Cancelled") == 0) & (x("DepTime").isNull() | x("DepDelay").isNull()),
    }
    return F.filter(F.array(*(F.when(F.coalesce(applies, F.lit(False)), name) for name, applies in reasons.items())), lambda r: r.isNotNull())


def record_quarantine(spark, data_dir, out_dir: str | None = None):
    """The records that contradict themselves, with the reasons.

    Sound and quarantined records are stored apart in ``out_dir``, as ``sound=true`` and
    ``sound=false``, by one scan.
    """
    out_dir = out_dir or new_run_dir(spark, "flight_quarantine")
    checked = legs(spark, data_dir).withColumn("reasons", contradictions())
    checked.withColumn("sound", F.size("reasons") == 0).write.mode("errorifexists").partitionBy("sound").parquet(out_dir)
    return spark.read.schema(checked.schema).parquet(f"{out_dir}/sound=false")


def _clock_sql(actual: str, planned: str, delay: str) -> str:
    minutes = lambda c: f"(floor({c} / 100) * 60 + {c} % 100)"
    off = f"({minutes(actual)} - {minutes(planned)} - {delay})"
    return f"abs({off} - 1440 * round({off} / 1440)) >= 0.01"


RECORD_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT *, list_filter([
  CASE WHEN {_clock_sql('DepTime', 'CRSDepTime', 'DepDelay')} THEN 'departure' END,
  CASE WHEN {_clock_sql('ArrTime', 'CRSArrTime', 'ArrDelay')} THEN 'arrival' END,
  CASE WHEN abs(TaxiOut + AirTime + TaxiIn - ActualElapsedTime) >= 0.01 THEN 'elapsed' END,
  CASE WHEN abs({' + '.join(DELAY_CAUSES)} - ArrDelay) >= 0.01 THEN 'causes' END,
  CASE WHEN AirTime <= 0 OR Distance / (AirTime / 60) > 650 THEN 'speed' END,
  CASE WHEN Cancelled = 0 AND (DepTime IS NULL OR DepDelay IS NULL) THEN 'no_departure' END], lambda x: x IS NOT NULL) AS reasons FROM flight_legs)
WHERE len(reasons) > 0
"""
