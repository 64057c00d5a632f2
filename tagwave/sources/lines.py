"""Validated reading of raw JSON Lines posts.

Every non-blank line is parsed once into Spark's VARIANT type, which keeps the
JSON type of each value, and is checked in this order:

* ``invalid_json``: not exactly one complete JSON object, ignoring surrounding
  white space such as a trailing carriage return;
* ``wrong_type``: ``id``, ``retweet_count``, ``reply_count`` or
  ``quoted_status_id`` is not an integer or null; ``text`` or ``created_at`` is
  not a string or null; ``place``, ``user`` or ``entities`` is not an object or null;
* ``not_post``: no non-null ``id``, as in stream notices (``delete``, ``limit``).

Passing lines are flattened to the clean post fields. All of it runs as column
expressions inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space around a line.
BLANK_LINE = r"^[ \t\n\r\f\x0B]*\z"

INTEGER_FIELDS = ["id", "retweet_count", "reply_count", "quoted_status_id"]
STRING_FIELDS = ["text", "created_at"]
OBJECT_FIELDS = ["place", "user", "entities"]

# JSON path and Spark type of each clean post field.
POST_FIELDS = [
    ("id", "$.id", "bigint"),
    ("text", "$.text", "string"),
    ("created_at", "$.created_at", "string"),
    ("country_code", "$.place.country_code", "string"),
    ("hashtags", "$.entities.hashtags", "array<struct<text: string>>"),
    ("user_description", "$.user.description", "string"),
    ("retweet_count", "$.retweet_count", "bigint"),
    ("reply_count", "$.reply_count", "bigint"),
    ("quoted_status_id", "$.quoted_status_id", "bigint"),
]


def _field_type(v: Column, name: str) -> Column:
    """Variant type name of a top-level field: BIGINT, STRING, OBJECT<...>, VOID for null, NULL if absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _type_ok(v: Column) -> Column:
    checks = []
    for name in INTEGER_FIELDS:
        t = _field_type(v, name)
        checks.append(t.isNull() | t.isin("BIGINT", "VOID"))
    for name in STRING_FIELDS:
        t = _field_type(v, name)
        checks.append(t.isNull() | t.isin("STRING", "VOID"))
    for name in OBJECT_FIELDS:
        t = _field_type(v, name)
        checks.append(t.isNull() | (t == "VOID") | t.startswith("OBJECT<"))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return ok


def _nested_types_ok(v: Column) -> Column:
    """Whether the country code, the author's description and the tag texts are strings or null, and the tags a list of objects."""
    is_text = lambda value: F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))
    tags = F.try_variant_get(v, "$.entities.hashtags", "array<variant>")
    tag_ok = lambda tag: F.coalesce(
        F.schema_of_variant(tag).startswith("OBJECT<") & is_text(F.try_variant_get(tag, "$.text", "variant"))
        | (F.schema_of_variant(tag) == "VOID"),
        F.lit(True),
    )
    tags_type = F.schema_of_variant(F.try_variant_get(v, "$.entities.hashtags", "variant"))
    return (
        is_text(F.try_variant_get(v, "$.place.country_code", "variant"))
        & is_text(F.try_variant_get(v, "$.user.description", "variant"))
        & F.coalesce(tags_type.startswith("ARRAY<") | (tags_type == "VOID"), F.lit(True))
        & F.coalesce(F.forall(tags, tag_ok), F.lit(True))
    )


def check_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines with ``v`` (the parsed object or NULL) and ``reason`` (NULL when usable)."""
    line = F.col(line_col)
    body = F.trim(line, F.lit(" \t\n\r\f\x0B"))
    nonblank = lines.where(~line.rlike(BLANK_LINE))
    # The parser stops after the first value, so the line is parsed wrapped in
    # brackets: trailing text is then a syntax error or a second element.
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    # A generated column is computed once; the optimiser would repeat a plain one in every check and filter.
    parsed = nonblank.withColumn("_w", F.explode_outer(F.array(wrapped))).withColumn("v", F.variant_get(F.col("_w"), "$[0]", "variant"))
    whole = (
        body.startswith("{")
        & body.endswith("}")
        & F.col("_w").isNotNull()
        & F.variant_get(F.col("_w"), "$[1]", "variant").isNull()
    )
    reason = (
        F.when(~F.coalesce(whole, F.lit(False)), F.lit("invalid_json"))
        .when(~_type_ok(F.col("v")), F.lit("wrong_type"))
        .when(F.variant_get(F.col("v"), "$.id", "bigint").isNull(), F.lit("not_post"))
    )
    checked = parsed.withColumn("reason", reason)
    return checked.withColumn("v", F.when(F.col("reason").isNull() | (F.col("reason") != "invalid_json"), F.col("v"))).drop("_w")


def post_fields(v: Column) -> list:
    """The nine clean post fields of a type-checked object.

    Each field is extracted on its own, so an odd nested value (say a number
    where a tag list belongs) empties only that field.
    """
    out = []
    for name, path, typ in POST_FIELDS:
        value = F.try_variant_get(v, path, typ)
        if name == "hashtags":
            value = value["text"]
        out.append(value.alias(name))
    return out


def read_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Permissive read: one row per non-blank line, post fields NULL when ``bad``.

    ``bad`` marks invalid JSON and wrong field types, those of nested fields
    included; stream notices are not bad, and simply have no post fields.
    """
    checked = check_lines(lines)
    bad = F.coalesce(F.col("reason").isin("invalid_json", "wrong_type"), F.lit(False)) | ~F.coalesce(
        _nested_types_ok(F.col("v")), F.lit(True)
    )
    usable = F.when(~bad, F.col("v"))
    return checked.select(*keys, *post_fields(usable), bad.alias("bad"))


def quarantine(lines: DataFrame, *keys: str) -> DataFrame:
    """Flagged lines with their ``reason``."""
    return check_lines(lines).where(F.col("reason").isNotNull()).select(*keys, "line", "reason")


def clean_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Usable lines flattened to clean posts, keyed by ``keys``."""
    return check_lines(lines).where(F.col("reason").isNull()).select(*keys, *post_fields(F.col("v")))


def delete_notices(lines: DataFrame) -> DataFrame:
    """The different post ids that delete notices (``{"delete": {"status": {"id": ...}}}``) name."""
    v = check_lines(lines).select("v")
    named = v.where(_field_type(F.col("v"), "delete.status.id") == "BIGINT")
    return named.select(F.variant_get("v", "$.delete.status.id", "bigint").alias("id")).distinct()
