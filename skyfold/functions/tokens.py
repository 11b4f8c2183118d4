"""Tokenizer expressions over a text column.

* ``whitespace``: maximal runs of characters other than space, tab, LF, CR, FF
  and VT (other Unicode spaces belong to words).
* ``nonword``: maximal runs of ASCII letters, digits and underscore.
* ``space``: pieces between single space characters.

Empty tokens are always dropped. Words are never altered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of each tokenizer, as Java regular expressions.
SEPARATORS = {
    "whitespace": "[ \\t\\n\\r\\f\\x0B]+",
    "nonword": "[^A-Za-z0-9_]+",
    "space": " ",
}


def tokens(text: str | Column, tokenizer: str = "whitespace") -> Column:
    """Array of the non-empty tokens of ``text``."""
    if tokenizer not in SEPARATORS:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {sorted(SEPARATORS)}")
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(col, SEPARATORS[tokenizer]), lambda t: F.length(t) > 0)


def initial_class(word: str | Column) -> Column:
    """``'a-z'``, ``'A-Z'`` or ``'other'`` by the word's first character."""
    col = F.col(word) if isinstance(word, str) else word
    return (F.when(col.rlike("^[a-z]"), "a-z").when(col.rlike("^[A-Z]"), "A-Z")
            .otherwise("other"))


def line_count(text: str | Column) -> Column:
    """Number of lines: LF characters plus one (empty lines included); 0 for a null text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.isNotNull(), F.size(F.split(col, "\n", -1))).otherwise(0)


def token_count(text: str | Column, tokenizer: str = "whitespace") -> Column:
    """Number of tokens; 0 for a null text, whatever the session says about null sizes."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.isNotNull(), F.size(tokens(col, tokenizer))).otherwise(0)
