"""Checks of raw JSON lines: invalid JSON, wrong types and stream notices."""

from tagwave.sources import lines

# Raw lines made up for the test.
LINES = [
    ("f", 1, '{"id": 1, "text": "ok", "entities": {"hashtags": [{"text": "a", "indices": [0, 2]}]}}', None),
    ("f", 2, '{"id": 2, "retweet_count": "5"}', "wrong_type"),
    ("f", 3, '{"id": 3', "invalid_json"),
    ("f", 4, '{"delete": {"status": {"id": 9}}}', "not_post"),
    ("f", 5, '{"id": 5}\r', None),
    ("f", 6, '{"id": 6} trailing', "invalid_json"),
    ("f", 7, '[{"id": 7}]', "invalid_json"),
    ("f", 8, '{"id": 8, "place": "US"}', "wrong_type"),
    ("f", 9, '{"id": 9.5}', "wrong_type"),
    ("f", 10, '{"id": null, "text": "x"}', "not_post"),
    ("f", 11, '{"id": 11, "text": 7}', "wrong_type"),
    ("f", 12, '{"id": 12, "text": "caf\\u00e9", "created_at": null}', None),
    ("f", 13, "   ", "skip"),
    ("f", 14, "", "skip"),
]


def test_reasons(spark):
    df = spark.createDataFrame([l[:3] for l in LINES], "file_name string, line_no long, line string")
    got = {r.line_no: r.reason for r in lines.quarantine(df, "file_name", "line_no").collect()}
    want = {n: reason for _, n, _, reason in LINES if reason not in (None, "skip")}
    assert got == want


def test_clean_and_permissive_reads(spark):
    df = spark.createDataFrame([l[:3] for l in LINES], "file_name string, line_no long, line string")
    clean = {r.line_no: r for r in lines.clean_lines(df, "file_name", "line_no").collect()}
    assert sorted(clean) == [1, 5, 12]
    assert clean[1].hashtags == ["a"] and clean[12].text == "café" and clean[12].created_at is None
    read = {r.line_no: r for r in lines.read_lines(df, "file_name", "line_no").collect()}
    assert 13 not in read and 14 not in read
    assert read[2].bad and read[2].id is None
    assert read[4].bad is False and read[4].id is None
    assert read[1].bad is False and read[1].id == 1
