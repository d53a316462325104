"""Text expressions with Unicode-aware whitespace handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column | str) -> Column:
    """Split text on whitespace into non-empty words, leaving punctuation attached."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def char_windows(text: Column | str, min_length: int, max_length: int) -> Column:
    """Return sliding windows of up to ``max_length`` characters, omitting those shorter than ``min_length``."""
    return F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{{min_length},{max_length}}}))."), 1
    )


def format_bullet_list(texts: Column) -> Column:
    """Format passages as a bullet list, one per line, for use as prompt context."""
    return F.concat(F.lit("- "), F.array_join(texts, "\n- "))
