"""Tests for extracting an array from raw JSON text, using synthetic edge-case documents."""

import json

from pyspark.sql.functions import col

from farelake.functions.documents import extract_array_json
from tests.building import collect_sorted_rows

JSON_ARRAYS = [
    "[]",
    '[ 1e400 , "]\\"}[" , {"data": [2]} ,\n"\\\\"]',
    json.dumps([{"id": index, "note": "é\n"} for index in range(20_000)]),
    *('[{"a":' * depth + "1" + "}]" * depth for depth in (1, 8, 9, 100)),
    *("[" * depth + "]" * depth for depth in range(15, 20)),
]
DOCUMENT_TEMPLATES = [
    '{"data":@}',
    ' \n{ "d\\u0061ta" :\t@ }\n',
    '{"meta": {"data": [0]}, "kind": "data", "data": @, "more": [{"data": [1]}], "x\\"data": [3]}',
    '{"data": [0], "data": null, "data": @, "metadata": [4]}',
    '{"data": [0], "deep": ' + "[" * 40 + "]" * 40 + ', "data": @}',
]


def test_extracts_last_top_level_array_verbatim_at_any_nesting_depth(spark):
    cases = [
        (template.replace("@", array), array)
        for template in DOCUMENT_TEMPLATES
        for array in JSON_ARRAYS
    ]
    bodies_df = spark.createDataFrame(
        [(case_id, body) for case_id, (body, _) in enumerate(cases)],
        "id int, body string",
    )
    actual = collect_sorted_rows(
        bodies_df.select("id", extract_array_json(col("body"), "data").alias("content"))
    )
    assert [
        case_id for case_id, content in actual if content != cases[case_id][1]
    ] == []
