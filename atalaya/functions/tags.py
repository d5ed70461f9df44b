"""Parse question tags in the `<a><b>` format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
)

TAG_PATTERN = "<([^>]+)>"


def extract_tags(tags: Column | str = "tags") -> Column:
    """Extract the non-empty names between angle brackets verbatim, keeping duplicates."""
    return regexp_extract_all(tags, lit(TAG_PATTERN))


def distinct_tags(tags: Column | str = "tags") -> Column:
    return array_distinct(extract_tags(tags))


def split_tags(tags: Column | str = "tags") -> Column:
    """Split tags on `><`. Unlike `extract_tags`, this returns one empty tag for an empty string."""
    return split(regexp_replace(tags, r"\A<|>\z", ""), "><")
