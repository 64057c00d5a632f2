"""Fragments shared by the DuckDB queries kept beside each job.

Each such query states in plain SQL what its job returns, over the same
tables (registered as views named after them); the tests compare the Spark
jobs with them.
"""

# UTC instant of a well-formed creation time 'Www Mmm dd HH:mm:ss +hhmm yyyy', else NULL.
EVENT_TS = (
    "(CASE WHEN regexp_full_match({c}, "
    "'(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    "[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}') "
    "THEN timezone('UTC', try_strptime(substr({c}, 5), '%b %d %H:%M:%S %z %Y')) END)"
)


def event_ts(col: str = "created_at") -> str:
    """SQL for the UTC event time of a creation-time column."""
    return EVENT_TS.format(c=col)


# Raw posts flattened to the clean post columns.
CLEAN_POSTS = """
SELECT id, text, created_at, place.country_code AS country_code,
       CASE WHEN entities IS NULL OR entities.hashtags IS NULL THEN NULL
            ELSE list_transform(entities.hashtags, lambda x: x.text) END AS hashtags,
       "user".description AS user_description,
       retweet_count, reply_count, quoted_status_id, received_at
FROM raw_posts
"""

# One row per non-NULL tag occurrence of a clean post, with its zero-based position.
TAG_OCCURRENCES = """
SELECT p.*, u.hashtag, u.pos - 1 AS position
FROM clean p, unnest(p.hashtags) WITH ORDINALITY AS u(hashtag, pos)
WHERE u.hashtag IS NOT NULL
"""

_M = 2**32


def _rotl(v: str, r: int) -> str:
    return f"(({v} * {2**r}) % {_M} + {v} // {2**(32 - r)})"


def murmur_sql(src: str, out: str) -> str:
    """CTE text ``out_i AS (...)``, ending in ``out`` which has all columns of ``src`` and ``h``."""
    parts = []
    parts.append(
        f"{out}_a AS (SELECT *, ((id::HUGEINT % {_M}) + {_M}) % {_M} AS mm_lo, "
        f"((((id::HUGEINT - (((id::HUGEINT % {_M}) + {_M}) % {_M})) // {_M}) % {_M}) + {_M}) % {_M} AS mm_hi FROM {src})"
    )
    cur = f"{out}_a"
    i = 0

    def add(select: str) -> None:
        nonlocal cur, i
        i += 1
        name = f"{out}_s{i}"
        parts.append(f"{name} AS (SELECT {select} FROM {cur})")
        cur = name

    add("*, 42::HUGEINT AS mm_h, 0::HUGEINT AS mm_k")
    for word in ("mm_lo", "mm_hi"):
        add(f"* REPLACE (({word} * 3432918353) % {_M} AS mm_k)")
        add(f"* REPLACE ({_rotl('mm_k', 15)} AS mm_k)")
        add(f"* REPLACE ((mm_k * 461845907) % {_M} AS mm_k)")
        add("* REPLACE (xor(mm_h, mm_k) AS mm_h)")
        add(f"* REPLACE ({_rotl('mm_h', 13)} AS mm_h)")
        add(f"* REPLACE ((mm_h * 5 + 3864292196) % {_M} AS mm_h)")
    add("* REPLACE (xor(mm_h, 8) AS mm_h)")
    add("* REPLACE (xor(mm_h, mm_h // 65536) AS mm_h)")
    add(f"* REPLACE ((mm_h * 2246822507) % {_M} AS mm_h)")
    add("* REPLACE (xor(mm_h, mm_h // 8192) AS mm_h)")
    add(f"* REPLACE ((mm_h * 3266489909) % {_M} AS mm_h)")
    add("* REPLACE (xor(mm_h, mm_h // 65536) AS mm_h)")
    parts.append(
        f"{out} AS (SELECT * EXCLUDE (mm_lo, mm_hi, mm_h, mm_k), "
        f"(CASE WHEN mm_h >= 2147483648 THEN mm_h - {_M} ELSE mm_h END)::INTEGER AS h FROM {cur})"
    )
    return ",\n".join(parts)
