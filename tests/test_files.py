"""JSON Lines, Parquet and CSV storage of posts: declared schemas and exact round trips."""

import json
import os

import pytest

from tagwave import schemas, session
from tagwave.operators import hashtags as ht
from tagwave.sources import files

# Raw post lines made up for the test: missing structs, a malformed line, tricky text.
RAW_LINES = [
    {"id": 1764000000000000001, "text": 'say "hi", then\nleave', "created_at": "Fri Mar 01 00:00:00 +0000 2024",
     "place": {"country_code": "US"}, "entities": {"hashtags": [{"text": "a"}, {"text": "A"}, {"text": "a"}]},
     "user": {"description": "x"}, "retweet_count": 1, "reply_count": 0},
    {"id": 2, "text": "no place, no user", "entities": {"hashtags": []}},
    {"id": 3, "text": "no entities", "place": None, "user": {"description": None}},
    {"id": 4, "text": "null tag text", "entities": {"hashtags": [{"text": None}, {"text": "b"}]}},
]


def write_lines(path, objs, extra=()):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.json"), "w", encoding="utf-8") as f:
        for o in objs:
            f.write(json.dumps(o, ensure_ascii=False) + "\n")
        for line in extra:
            f.write(line + "\n")


def test_json_round_trip_keeps_nulls_empties_and_all_null_columns(spark, scratch_dir):
    rows = [
        (1764000000000000001, ' lead\ttab "q" \\ ', None, "", [], None, None, None, None),
        (2, "ελληνικά ✓", "Fri Mar 01 00:00:00 +0000 2024", None, None, "", 0, 0, None),
        (3, "", None, "FR", [None, "x"], "d\nd", 5, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.CLEAN_POST)
    files.write_json_lines(df, f"{scratch_dir}/posts.json")
    back = files.read_json_lines(spark, f"{scratch_dir}/posts.json", schemas.CLEAN_POST)
    assert back.schema == schemas.CLEAN_POST
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_csv_round_trip_of_awkward_text(spark, scratch_dir):
    rows = [
        (1764000000000000001, 'a,b "c" \\ d\r\ne\tf ', "t", ""),
        (2, "  lead and trail  ", "τ", "x"),
        (3, "", "t", "multi\nline"),
    ]
    df = spark.createDataFrame(rows, schemas.LABELLED_TEXT)
    path = f"{scratch_dir}/report"
    files.write_csv_report(df, path, ["id"])
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    back = files.read_csv_report(spark, path, schemas.LABELLED_TEXT)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_reader_is_chosen_by_suffix(spark, scratch_dir):
    with pytest.raises(ValueError):
        files.read_posts(spark, f"{scratch_dir}/posts.csv", schemas.CLEAN_POST)
    df = spark.createDataFrame([(1, "t", None, None, ["a", "a"], None, None, None, None)], schemas.CLEAN_POST)
    files.write_parquet(df, f"{scratch_dir}/p.parquet")
    files.write_json_lines(df, f"{scratch_dir}/p.json")
    for path in (f"{scratch_dir}/p.parquet", f"{scratch_dir}/p.json"):
        got = ht.top_hashtags(files.read_posts(spark, path, schemas.CLEAN_POST)).collect()
        assert [(r.hashtag, r["count"]) for r in got] == [("a", 2)]
