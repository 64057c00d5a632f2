"""Worked cases: one prediction per post id, nested field types, exact CSV text and output folders.

All posts are made up for the tests.
"""

import json
import re

import pytest

from tagwave import schemas, session
from tagwave.operators import classifier as clf
from tagwave.sources import files, lines, tables


def test_rows_of_one_id_pool_their_words_and_share_a_prediction(spark):
    model = spark.createDataFrame([(0, "red", 5), (1, "blue", 3)], "label int, word string, word_count bigint")
    rows = [(7, "red", 0, "x", ""), (7, "blue blue", 1, "x", ""), (8, "blue", 1, "x", ""), (9, "none", 1, "x", "")]
    docs = spark.createDataFrame(rows, "id bigint, text string, label int, topic string, user_description string")
    got = sorted((r.id, r.label, r.prediction, r.matched) for r in clf.predict(docs, model).collect())
    # Together the rows of id 7 score 5 for label 0 and 6 for label 1.
    assert got == [(7, 0, 1, True), (7, 1, 1, True), (8, 1, 1, True), (9, 1, 1, False)]


NESTED = {
    "good": {"place": {"country_code": "DE"}, "user": {"description": None}, "entities": {"hashtags": [{"text": "a"}, {"text": None}]}},
    "country": {"place": {"country_code": 5}},
    "description": {"user": {"description": ["x"]}},
    "tag text": {"entities": {"hashtags": [{"text": "a"}, {"text": 1}]}},
    "tag": {"entities": {"hashtags": ["a"]}},
    "tags": {"entities": {"hashtags": "a"}},
    "absent": {},
}


def test_nested_fields_of_a_wrong_type_mark_a_line_as_bad(spark):
    rows = [(name, json.dumps({"id": 1, "text": "t"} | fields)) for name, fields in NESTED.items()]
    got = lines.read_lines(spark.createDataFrame(rows, "name string, line string"), "name").collect()
    assert {r.name for r in got if not r.bad} == {"good", "absent"}
    assert all(r.id is None for r in got if r.bad)


def test_each_line_is_parsed_once(spark, data_dir):
    plan = lines.quarantine(tables.post_lines(spark, data_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("parse_?json", plan, re.IGNORECASE)) == 1, plan


def test_csv_keeps_every_text(spark, scratch_dir):
    texts = ["\\N", "", None, "null", '"', "a\\", " b ", "c\r\nd", ",", "\\\\N"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, text string")
    files.write_csv_report(rows, f"{scratch_dir}/csv")
    back = files.read_csv_report(spark, f"{scratch_dir}/csv", rows.schema)
    assert [r.text for r in back.orderBy("id").collect()] == [t or "" for t in texts]


def test_one_csv_file_is_read_by_many_tasks(spark, scratch_dir):
    texts = ["\\N", "", "null", '"', "a\\", " b ", "c\r\nd", ",", "\\\\N", "\\n", "\\\n", "\\\\n\n\\", "\\\\\r", '"\n"', "\n", "\r", "\u2028\x85\x0b"] * 40
    rows = spark.createDataFrame(list(enumerate(texts)), "id bigint, `a.text` string")
    files.write_csv_report(rows, f"{scratch_dir}/csv", row_per_line=True)
    limit = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1000")
    try:
        back = files.read_csv_report(spark, f"{scratch_dir}/csv", rows.schema, row_per_line=True)
        assert back.rdd.getNumPartitions() > 4
        assert [r["a.text"] for r in back.orderBy("id").collect()] == texts
    finally:
        spark.conf.set(limit, before)


def test_outputs_of_two_inputs_stay_apart(spark):
    assert session.output_dir(spark, "x", "/a") == session.output_dir(spark, "x", "/a/") != session.output_dir(spark, "x", "/b")
