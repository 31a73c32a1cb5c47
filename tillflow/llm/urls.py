"""URL parsing expressions. A null URL, or one without ``://``, yields empty components."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
)

from tillflow.llm.expressions import coalesce_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    return translate(
        regexp_extract(coalesce_empty(url), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host to ``?``, ``#`` or the end."""
    return regexp_extract(coalesce_empty(url), _URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return distinct lowercase host, path and query tokens, e.g. ``host:casino``, ``path:en``."""
    query = regexp_extract(coalesce_empty(url), _URL_PARTS_PATTERN, 3)

    def tokenize(prefix: str, text: Column) -> Column:
        words = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    token_arrays = (
        tokenize("host", extract_host(url)),
        tokenize("path", extract_path(url)),
        tokenize("query", query),
    )
    return array_distinct(concat(*token_arrays))
