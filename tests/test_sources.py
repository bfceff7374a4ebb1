"""Parsers of stored pages and line feeds, and file round trips."""

import csv
import json
import math
import re
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F
from tabprep.session import fresh_database
from tabprep.sources import catalog, lines

# A made-up page: a script holding markup in strings, a decoy table, an age-band table
# with a heading row per section, entities, padding, an unparsable rate, and card lists.
PAGE = """<html><head><script>var t = '<table><tr><td>x</td></tr></table>'; var l = '<li class="main">no</li>';</script></head>
<body><table class='decoy'><tr><th>Note</th><td>text</td></tr></table>
<table><thead><tr><th>Age</th><th>y1</th></tr></thead>
<tbody><tr><th colspan='3'>Men</th></tr>
<tr><th>18&ndash;24</th><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td><td>6</td><td>7</td><td>8</td><td>9</td><td>  10.5 </td></tr>
<tr><th>25–34</th><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td><td>6</td><td>7</td><td>8</td><td>9</td><td>n.p.</td></tr>
</tbody><tbody><tr><th colspan='3'>Persons</th></tr>
<tr><th>20–24</th><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td><td>6</td><td>7</td><td>8</td><td>9</td><td>7.5</td></tr>
<tr><th>75 and over</th><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td><td>6</td><td>7</td><td>8</td><td>9</td><td>3.0</td></tr>
</tbody></table>
<div class='card-body'><ul><li>a</li></ul></div>
<div class='x card-body'><ul><li>b</li><li class='other'>c</li></ul></div>
<div class='card-body'><ul>
<li class='main'>Share of adults who smoked daily: men (15.9%)</li>
<li class='main extra'>Share of adults who smoked daily: women (22.1%)</li>
<li>Share unchanged since last year</li></ul></div>
<div class='card-body'><ul>
<li>Share of adults who smoked daily aged 18–24 years (5.9%)</li>
<li>Share of adults who smoked daily aged 65 and older (20.7%)</li>
<li>Share of adults who smoked daily aged x years (1%)</li></ul></div>
</body></html>"""


def test_census_bad_line_rules(spark):
    # Made-up census lines: a good one, a short one, a word age, an empty line.
    good = "39, State-gov, 77516, Bachelors, 13, Never-married, Adm, Not-in-family, White, Male, 2174, 0, 40, US, <=55K"
    rows = [(1, "f", good), (2, "f", "39, State-gov, 77516"), (3, "f", good.replace("39", "old", 1)), (4, "f", "   "),
            (5, "f", good.replace("US", "?"))]
    df = spark.createDataFrame(rows, "line_id long, file_name string, value string")
    parsed = lines.census_truncate_floats(lines.census_fields(df))
    assert parsed.count() == 4
    ok = parsed.dropna(subset=[n for n, _ in lines.CENSUS_FIELDS])
    assert sorted(r.line_id for r in ok.collect()) == [1, 5]
    r = parsed.where("line_id = 1").collect()[0]
    assert (r.age, r.fnlwgt, r.capital_gain, r.native_country) == (39, 77516, 2174, "US")


def _expected_car(fmt, line_no, payload):
    def blank(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        s = v if isinstance(v, str) else json.dumps(v)
        return None if s in ("", "null", "NaN") else s

    def year(v):
        v = blank(v)
        return int(v.strip()) if v is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v) and abs(int(v)) < 2**31 else None

    def price(v):
        v = blank(v)
        try:
            x = float(v)
        except (TypeError, ValueError):
            return None
        return None if math.isnan(x) else x

    rec = None
    if fmt == "csv":
        if line_no == 1:
            return "structure", None
        f = next(csv.reader([payload]))
        rec = f if len(f) == 4 else None
    elif fmt == "json":
        try:
            o = json.loads(payload)
            if isinstance(o, dict):
                rec = [o.get(k) for k in lines.CAR_FIELDS]
        except ValueError:
            pass
    else:
        if re.fullmatch(r"\s*(<\?xml[^>]*\?>|<root>|</root>)\s*", payload):
            return "structure", None
        try:
            e = ET.fromstring(payload)
            if e.tag == "row":
                rec = [(e.find(k).text or "") if e.find(k) is not None else None for k in lines.CAR_FIELDS]
        except ET.ParseError:
            pass
    if rec is None:
        return "bad", None
    return "record", [blank(rec[0]), year(rec[1]), price(rec[2]), blank(rec[3])]


def test_car_lines_match_python_parsers(spark, sf001):
    src = spark.read.parquet(f"{sf001}/car_feed_lines.parquet")
    got = {r.line_id: r for r in lines.parse_car_lines(src).collect()}
    for r in src.collect():
        kind, rec = _expected_car(r.format, r.line_no, r.payload)
        g = got[r.line_id]
        assert g.line_kind == kind, r.payload
        if rec is not None:
            assert [g.car_model, g.year_of_manufacture, g.price, g.fuel] == rec, r.payload


def test_car_line_edge_cases(spark):
    # Made-up listing lines covering quoting, NaN, missing keys and cut lines.
    rows = [
        (1, "a.csv", "csv", 1, "car_model,year_of_manufacture,price,fuel"),
        (2, "a.csv", "csv", 2, '"zen, estilo",2019,"1.5",Diesel'),
        (3, "a.csv", "csv", 3, "  PAD ,2016.0,NaN,"),
        (4, "a.csv", "csv", 4, "short,2013"),
        (5, "a.json", "json", 1, '{"car_model":"800","price":NaN}'),
        (6, "a.json", "json", 2, '{"car_model":"x","year_of_manufacture":20'),
        (7, "a.xml", "xml", 1, '<?xml version="1.0" encoding="UTF-8" ?>'),
        (8, "a.xml", "xml", 2, "<row><car_model>é</car_model><year_of_manufacture>20l5</year_of_manufacture></row>"),
        (9, "a.xml", "xml", 3, "<row><car_model>cut</car_model>"),
    ]
    df = spark.createDataFrame(rows, "line_id long, file_name string, format string, line_no int, payload string")
    got = {r.line_id: r for r in lines.parse_car_lines(df).collect()}
    assert [got[i].line_kind for i in range(1, 10)] == [
        "structure", "record", "record", "bad", "record", "bad", "structure", "record", "bad",
    ]
    assert (got[2].car_model, got[2].year_of_manufacture, got[2].price) == ("zen, estilo", 2019, 1.5)
    assert (got[3].car_model, got[3].year_of_manufacture, got[3].price, got[3].fuel) == ("  PAD ", None, None, None)
    assert (got[5].car_model, got[5].price, got[5].fuel) == ("800", None, None)
    assert (got[8].car_model, got[8].year_of_manufacture) == ("é", None)


def test_stored_tables_replace_and_append(spark):
    db = fresh_database(spark, "tabprep_test_store")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, v string")
    for _ in range(2):
        out = catalog.replace_table(df, f"{db}.replaced")
    assert out.count() == 3
    catalog.append_with_types(df.withColumn("id", F.col("id").cast("string")), f"{db}.appended", "id bigint, v string")
    again = catalog.append_with_types(df, f"{db}.appended", "id bigint, v string")
    assert again.count() == 6 and dict(again.dtypes)["id"] == "bigint"

    def step(src):
        return {f"{db}.next": src.where("id = 1")}

    catalog.replace_table(df, f"{db}.staging")
    out = catalog.stage_tables(spark, [f"{db}.staging"], step, consumed=[f"{db}.staging"])
    assert out[f"{db}.next"].count() == 2
    assert not spark.catalog.tableExists(f"{db}.staging")
