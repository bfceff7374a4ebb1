"""File sinks and sources: CSV, Parquet and text folders, written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: CSV options under which padding, empty text, quotes, backslashes and line breaks come back
#: unchanged; NULL is written as a control character, since an empty field is an empty text.
FAITHFUL_CSV = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "nullValue": "\u0001",
}


def write_csv_and_read_back(df: DataFrame, path: str, header: bool = True, schema=None) -> DataFrame:
    """Write ``df`` as CSV files with a header row and return the files read back with the
    types of ``schema`` (by default every column as text); all values come back unchanged."""
    df.write.mode("errorifexists").options(header=header, **FAITHFUL_CSV).csv(path)
    schema = schema or ", ".join(f"`{c}` string" for c in df.columns)
    return df.sparkSession.read.options(header=header, multiLine=True, **FAITHFUL_CSV).schema(schema).csv(path)


def write_parquet_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Stage ``df`` as Parquet files and return the staged files as a table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text_lines(df: DataFrame, path: str, template: str, *cols: str) -> DataFrame:
    """Write one formatted line per row (``format_string(template, cols...)``) to a text
    folder, one file per partition, and return the lines read back as ``value``."""
    df.select(F.format_string(template, *[F.col(c) for c in cols]).alias("value")).write.mode("errorifexists").text(path)
    return df.sparkSession.read.text(path)


def read_csv(spark, path: str, schema=None, header: bool = True, infer: bool = False, **options) -> DataFrame:
    """CSV files (a path, folder or glob) as a table.

    With ``schema`` the types are declared and no inference pass runs (the fast path for
    large scans); with ``infer`` Spark samples the values to choose types; otherwise every
    column is text.  Fields that do not parse become NULL (``PERMISSIVE`` mode).
    """
    reader = spark.read.option("header", header).option("mode", "PERMISSIVE")
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)


def read_json_lines(spark, path: str, schema) -> DataFrame:
    """JSON-lines files, one object per line, with a declared schema; bare NaN is a number."""
    return spark.read.schema(schema).option("allowNonNumericNumbers", True).json(path)


def read_xml_rows(spark, path: str, schema, row_tag: str = "row") -> DataFrame:
    """XML files whose ``row_tag`` elements are records, with a declared schema (inference
    would turn a model name such as '800' into a number)."""
    return spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False).schema(schema).load(path)


def read_text_lines(spark, path: str) -> DataFrame:
    """Text files as one row per line (``value``), blank lines kept, with the file name."""
    return spark.read.text(path).withColumn("file_name", F.col("_metadata.file_name"))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces from every string column in one projection."""
    return df.withColumns({f.name: F.trim(F.col(f.name)) for f in df.schema.fields if f.dataType.typeName() == "string"})


def read_census_files(spark, path: str) -> DataFrame:
    """Headerless census CSV files with the declared schema: strings trimmed, declared
    floats truncated to int (unparsable values are NULL)."""
    from tabprep.sources.lines import CENSUS_FIELDS

    schema = ", ".join(f"{n} {t}" for n, t in CENSUS_FIELDS)
    raw = read_csv(spark, path, schema=schema, header=False, ignoreLeadingWhiteSpace=True)
    typed = raw.withColumns({n: F.col(n).try_cast("int") for n, t in CENSUS_FIELDS if t == "float"})
    return trim_strings(typed)


def read_listing_folder(spark, folder: str) -> DataFrame:
    """Every CSV, JSON-lines and XML listing file of a folder as one typed table with the
    format and file name of each record (for a keyed "first listing" later).

    Reads ``*.csv`` (header), ``*.json`` and ``*.xml`` (``<row>`` records) with one
    declared schema and unions them by name.
    """
    from tabprep.operators.relational import union_all_by_name

    schema = "car_model string, year_of_manufacture int, price double, fuel string"
    parts = [
        read_csv(spark, f"{folder}/*.csv", schema=schema, header=True).withColumn("format", F.lit("csv")),
        read_json_lines(spark, f"{folder}/*.json", schema).withColumn("format", F.lit("json")),
        read_xml_rows(spark, f"{folder}/*.xml", schema).withColumn("format", F.lit("xml")),
    ]
    return union_all_by_name([p.withColumn("file_name", F.col("_metadata.file_name")) for p in parts])


def partition_sizes(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows per partition after an optional ``repartition``: (partition, rows)."""
    if partitions:
        df = df.repartition(partitions)
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
