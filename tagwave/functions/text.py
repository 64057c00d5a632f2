"""Word tokens of post text, as the topic classifier sees them.

Text and description are joined with a space, lower-cased with the Unicode
default mapping (final sigma becomes 'ς') and split on runs of ASCII white
space: space, tab, LF, VT, FF and CR. Non-breaking and ideographic spaces do
not split. Tokens of two code points or fewer are dropped. Punctuation, '#',
'@' and URLs stay inside tokens, so a tag that names a topic is also a feature.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of the six ASCII white-space characters.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
MIN_TOKEN_LENGTH = 3


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document_text(text: str | Column, description: str | Column | None = None) -> Column:
    """Text, one space and the description (NULL read as '')."""
    if description is None:
        return F.coalesce(_col(text), F.lit(""))
    return F.concat_ws(" ", F.coalesce(_col(text), F.lit("")), F.coalesce(_col(description), F.lit("")))


def words(text: str | Column, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Array of the kept tokens of a string, in order, repeats included."""
    parts = F.split(F.lower(_col(text)), WHITESPACE_RUN)
    return F.filter(parts, lambda w: F.length(w) >= min_length)
