"""Exact tokenisation of free text, as the word counts use it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.functions.columns import col_or_name

# Text is split into lines at '\n' and each line into tokens at every single
# space.  Splitting once at either character gives the same tokens, empty
# ones included (adjacent, leading or trailing spaces, empty lines, empty text).
TOKEN_SEPARATORS = "[\n ]"


def tokens(text: Column | str) -> Column:
    """Array of tokens; NULL text gives NULL (and so no token when exploded)."""
    return F.split(col_or_name(text), TOKEN_SEPARATORS, -1)


def exploded_tokens(text: Column | str, alias: str = "word") -> Column:
    """One row per token, byte-exact: case, punctuation, accents and emoji kept."""
    return F.explode(tokens(text)).alias(alias)
