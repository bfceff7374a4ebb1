"""Parsing of line-oriented feeds held as tables of text lines.

* Census lines: headerless comma-separated text with a declared schema.
* Used-car listing lines: CSV, JSON-lines and XML files, one record per line.

All parsing is column expressions (``split``, ``from_json``, ``from_xml``, ``try_cast``),
so it runs inside whole-stage code generation and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.numeric import nan_to_null, strict_int_text

# Declared census fields, in line order, with their declared types.
CENSUS_FIELDS = [
    ("age", "int"), ("workclass", "string"), ("fnlwgt", "float"), ("education", "string"),
    ("education_num", "float"), ("marital_status", "string"), ("occupation", "string"),
    ("relationship", "string"), ("race", "string"), ("sex", "string"), ("capital_gain", "float"),
    ("capital_loss", "float"), ("hours_per_week", "float"), ("native_country", "string"), ("income", "string"),
]
CENSUS_INTEGER_FIELDS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]

# Fields of a used-car listing record.
CAR_FIELDS = ["car_model", "year_of_manufacture", "price", "fuel"]
# Format order that decides which listing of a model comes first.
CAR_FORMAT_ORDER = {"csv": 1, "json": 2, "xml": 3}

# Split on commas that are outside double quotes.
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def census_fields(lines: DataFrame, value: str = "value", keep_empty: bool = False) -> DataFrame:
    """Census lines split into the 15 declared fields, trimmed and typed.

    Missing trailing fields and unparsable values are NULL; '?' is kept as a value.
    Empty (or all-space) lines are dropped unless ``keep_empty``.  Adds ``__fields``
    (the number of comma-separated fields) and ``__empty`` for auditing.
    """
    parts = F.split(F.col(value), ",", -1)
    typed = {}
    for i, (name, typ) in enumerate(CENSUS_FIELDS):
        raw = F.trim(F.try_element_at(parts, F.lit(i + 1)))
        typed[name] = raw if typ == "string" else _number(raw, typ)
    out = lines.withColumn("__empty", F.trim(F.col(value)) == "")
    if not keep_empty:
        out = out.where(~F.col("__empty"))
    return out.withColumn("__fields", F.size(parts)).withColumns(typed)


def _number(text: Column, kind: str) -> Column:
    """``text`` as a number; a cast alone would also take Java's type suffixes, as in '13d'."""
    return F.when(~text.rlike(r"[dDfF]\s*$"), text.try_cast(kind))


def census_truncate_floats(df: DataFrame) -> DataFrame:
    """Declared float fields become int by truncation toward zero (NaN and infinities: NULL)."""
    return df.withColumns(
        {n: F.col(n).try_cast("int") if t == "float" else F.col(n) for n, t in CENSUS_FIELDS if t != "string"}
    )


def _blank_to_null(c: Column) -> Column:
    """Empty, 'null' and 'NaN' values are missing."""
    return F.when(~c.isin("", "null", "NaN"), c)


def _typed_car_fields(model: Column, year: Column, price: Column, fuel: Column) -> dict[str, Column]:
    return {
        "car_model": _blank_to_null(model),
        "year_of_manufacture": strict_int_text(_blank_to_null(year)),
        "price": nan_to_null(_number(_blank_to_null(price), "double")),
        "fuel": _blank_to_null(fuel),
    }


def parse_car_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse used-car listing lines.

    Adds ``line_kind`` ('structure' for CSV headers, XML declarations and root tags,
    'record' for complete records, 'bad' otherwise) and the four typed record fields.
    CSV needs four fields (quotes removed); JSON is one object, a bare NaN allowed; XML is
    one ``<row>`` element with child elements.  Missing JSON and XML keys read as NULL.
    Lines are split by format first, so each line goes through its own parser only.
    """
    payload = F.col("payload")
    schema = ", ".join(f"{f} string" for f in CAR_FIELDS) + ", _corrupt_record string"

    csv_lines = lines.where(F.col("format") == "csv")
    parts = F.split(payload, _CSV_SPLIT, -1)
    csv_kind = (
        F.when(F.col("line_no") == 1, "structure").when(F.size(parts) == 4, "record").otherwise("bad")
    )
    csv_out = csv_lines.withColumn("line_kind", csv_kind).withColumns(
        {f"__{f}": F.regexp_replace(F.try_element_at(parts, F.lit(i + 1)), '"', "") for i, f in enumerate(CAR_FIELDS)}
    )

    json_lines = lines.where(F.col("format") == "json")
    js = F.from_json(payload, schema, {"allowNonNumericNumbers": "true", "columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"})
    json_out = json_lines.withColumn("__js", js)
    json_ok = payload.rlike(r"^\s*\{.*\}\s*$") & F.col("__js").isNotNull() & F.col("__js._corrupt_record").isNull()
    json_out = json_out.withColumn("line_kind", F.when(json_ok, "record").otherwise("bad")).withColumns(
        {f"__{f}": F.col(f"__js.{f}") for f in CAR_FIELDS}
    ).drop("__js")

    xml_lines = lines.where(F.col("format") == "xml")
    frame = payload.rlike(r"^\s*(<\?xml[^>]*\?>|<root>|</root>)\s*$")
    xs = F.from_xml(
        payload,
        schema,
        {"rowTag": "row", "columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"},
    )
    xml_out = xml_lines.withColumn("__xs", F.when(~frame, xs))
    xml_ok = payload.rlike(r"^\s*<row>.*</row>\s*$") & F.col("__xs").isNotNull() & F.col("__xs._corrupt_record").isNull()
    xml_out = xml_out.withColumn(
        "line_kind", F.when(frame, "structure").when(xml_ok, "record").otherwise("bad")
    ).withColumns({f"__{f}": F.col(f"__xs.{f}") for f in CAR_FIELDS}).drop("__xs")

    other = lines.where(~F.col("format").isin("csv", "json", "xml") | F.col("format").isNull()).withColumn(
        "line_kind", F.lit("bad")
    ).withColumns({f"__{f}": F.lit(None).cast("string") for f in CAR_FIELDS})

    out = csv_out.unionByName(json_out).unionByName(xml_out).unionByName(other)
    typed = _typed_car_fields(*[F.col(f"__{f}") for f in CAR_FIELDS])
    out = out.withColumns({k: F.when(F.col("line_kind") == "record", v) for k, v in typed.items()})
    return out.drop(*[f"__{f}" for f in CAR_FIELDS])


def car_records(lines: DataFrame) -> DataFrame:
    """Good records with their source position and typed fields."""
    return parse_car_lines(lines).where(F.col("line_kind") == "record").select(
        "line_id", "file_name", "format", "line_no", *CAR_FIELDS
    )


def car_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither structure lines nor complete records, unchanged."""
    return parse_car_lines(lines).where(F.col("line_kind") == "bad").select(
        "line_id", "file_name", "format", "line_no", "payload"
    )


def csv_fields(lines: DataFrame, payload: str = "payload") -> Column:
    """Comma-separated fields outside double quotes, with the quotes removed."""
    return F.transform(F.split(F.col(payload), _CSV_SPLIT, -1), lambda x: F.regexp_replace(x, '"', ""))
