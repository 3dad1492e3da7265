"""Keyword matching and sanitization of park names for use in file paths."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# File system limit on the length of a name, in bytes.
MAX_FOLDER_NAME_LENGTH = 255

_NON_ASCII_PATTERN = r"\P{ASCII}"
# Characters that Spark percent-encodes as three bytes in partition folder names.
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
# Characters that are invalid in a regular folder name, or prefixes that Spark treats as hidden.
_INVALID_NAME_PATTERN = r"^[._]|[\x00-\x1f/:]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether `text` contains any of the keywords, ignoring case."""
    has_match = F.lit(False)
    for keyword in keywords:
        has_match = has_match | F.lower(text).contains(keyword.lower())
    return has_match


def classify_by_keywords(
    text: Column | str, rules: Mapping[str, Iterable[str]], default: str
) -> Column:
    """Return the first label in `rules` with a keyword found in `text`, otherwise `default`."""
    labels = [
        F.when(contains_any(text, keywords), label) for label, keywords in rules.items()
    ]
    return F.coalesce(*labels, F.lit(default))


def truncate_text(text: Column, limit: int, suffix: str = "...") -> Column:
    """Truncate `text` to `limit` code points, including `suffix`, if it exceeds the limit."""
    truncated = F.concat(F.substring(text, 1, limit - len(suffix)), F.lit(suffix))
    return F.when(F.length(text) > limit, truncated).otherwise(text)


def report_slug(park_name: Column | str) -> Column:
    """Build the daily report slug: map spaces to "_", é to e, ñ to n and drop apostrophes."""
    return F.translate(park_name, " éñ'", "_en")


def profile_folder_name(park_name: Column | str) -> Column:
    """Build a profile folder name: map spaces and slashes to "_" and drop apostrophes and dots."""
    return F.translate(park_name, " /'.", "__")


def safe_folder_name(
    name: Column, unicode_allowed: bool, partition_by: str | None = None
) -> Column:
    """Return `name` if it is a valid folder name, otherwise a sanitized prefix plus its MD5 hash.

    If `partition_by` is set, `name` is validated as a partition value of that column rather than
    as a regular folder name.
    """
    byte_length = F.octet_length(name)
    if partition_by:
        byte_length += (
            len(partition_by)
            + 1
            + 2 * F.regexp_count(name, F.lit(_ESCAPED_CHARS_PATTERN))
        )
    is_invalid = (byte_length > MAX_FOLDER_NAME_LENGTH) | (name == "")
    if not partition_by:
        is_invalid = is_invalid | name.rlike(_INVALID_NAME_PATTERN)
    if not unicode_allowed:
        is_invalid = is_invalid | name.rlike(_NON_ASCII_PATTERN)
    prefix = F.regexp_replace(
        F.substring(name, 1, 40), f"{_NON_ASCII_PATTERN}|{_INVALID_NAME_PATTERN}", "-"
    )
    return F.when(is_invalid, F.concat_ws("-", prefix, F.md5(name))).otherwise(name)


def backup_folder_name(park_name: Column | str) -> Column:
    """Build a park's backup folder name: map spaces and slashes to "_"."""
    return F.translate(park_name, " /", "__")
