"""Values that once crashed a job or changed their meaning. All are made up."""

import json

from pyspark.sql import functions as F

from supportlake.functions.jsonf import compact_json, is_json_object
from supportlake.functions.legacy import repair_staged_json
from supportlake.functions.names import name_key
from supportlake.operators.components import linked_components


def test_long_json_strings_do_not_overflow(spark):
    text = json.dumps({"a": "x" * 1_000_000})
    row = spark.createDataFrame([(text, "{'a': '" + "y" * 200_000 + "'}")], "t string, p string").select(
        compact_json("t").alias("t"), repair_staged_json("p").alias("p")).first()
    assert json.loads(row.t) == json.loads(text) and len(json.loads(row.p)["a"]) == 200_000


def test_only_whole_json_objects_count(spark):
    cases = {'{"a": 1}': True, ' {"a": {"b": [1, {"c": "}\'"}]}, "d": 2} ': True, "{'a': 1}": False, '{"a": 1} x': False,
             '{"a": 1} {"b": 2}': False, "[1]": False, "{}": True, '{"a": "\\""}': True}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", is_json_object("t")).collect()
    assert {t: ok for t, ok in rows} == cases


def test_escaped_backslashes_survive_repair(spark):
    value = {"path": "C:\\x64\\bin", "space": "a\xa0b"}
    row = spark.createDataFrame([(repr(value),)], "t string").select(repair_staged_json("t")).first()
    assert json.loads(row[0]) == value


def test_names_match_in_either_spelling_of_accents(spark):
    row = spark.createDataFrame([("Café", "cafe\u0301")], "a string, b string").select(name_key("a") == name_key("b")).first()
    assert row[0]


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in linked_components(chain).collect()} == {0}
