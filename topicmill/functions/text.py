"""Column expressions for corpus lines and tokens.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside the JVM and whole-stage code generation. No Python runs per
row.

Line format: ``<id><space or tab><text>``. The space U+0020 and the tab are
the only field separators; other blanks (U+00A0, U+3000) are ordinary
characters.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters the training tokenizer splits at.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Word tokens of the file demo: runs of Unicode letters, numbers or underscore.
_WORD_RUN = r"[\p{L}\p{N}_]{2,}"


def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, derived from
    the Unicode database so that ids written in any script's digits parse."""
    src, dst = [], []
    for cp in range(128, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def _value(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def has_id_and_text(value: str | Column = "value") -> Column:
    """True when the line has at least two separator-delimited fields.

    That is, a separator is followed, anywhere later, by a character that is not one.
    """
    trimmed = F.rtrim(_value(value), F.lit(" \t"))
    return trimmed.contains(" ") | trimmed.contains("\t")


def line_head(value: str | Column = "value") -> Column:
    """The part of the line before its first space or tab."""
    return F.substring_index(F.substring_index(_value(value), " ", 1), "\t", 1)


def line_text(value: str | Column = "value") -> Column:
    """Everything after the first space or tab, unchanged (null if none)."""
    head, line = F.length(line_head(value)), _value(value)
    return F.when(head < F.length(line), F.substr(line, head + 2))


def doc_id_of(value: str | Column = "value") -> Column:
    """Parse the id of a line that has two fields; null for a bad id."""
    head, number = line_head(value), "^[+-]?[0-9]+$"
    trimmed = F.regexp_replace(head, "^[\\x00-\\x20]+|[\\x00-\\x20]+$", "")
    ascii_digits = F.translate(trimmed, _DIGITS_FROM, _DIGITS_TO)
    # Few ids need their margins cut or their digits translated.
    return F.when(head.rlike(number), head.try_cast("bigint")).when(ascii_digits.rlike(number), ascii_digits.try_cast("bigint"))


def source_of_path(path: str | Column = "path") -> Column:
    """The second '/'-separated segment of a path, e.g. ``news`` in
    ``corpus/news/dt=2026-01-02/x.txt``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.try_element_at(F.split(c, "/"), F.lit(2))


def day_of_path(path: str | Column = "path") -> Column:
    """The date of the ``dt=YYYY-MM-DD`` folder in a path."""
    c = F.col(path) if isinstance(path, str) else path
    return F.try_to_date(F.regexp_extract(c, r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})(?:/|$)", 1), "yyyy-MM-dd")


def lowered(text: str | Column = "text") -> Column:
    """The text in lower case, empty if null."""
    return F.lower(_value(text))


def split_at_whitespace(text: str | Column) -> Column:
    """The pieces of a text between runs of ASCII white space, without empty ones."""
    return F.array_remove(F.split(text, ASCII_WHITESPACE_RUN), "")


def whitespace_tokens(text: str | Column = "text") -> Column:
    """Lower-case the text and split it at runs of ASCII white space.

    Punctuation stays attached to words; no-break and ideographic spaces do
    not split. Empty pieces are dropped, order and repeats are kept.
    """
    return split_at_whitespace(lowered(text))


def single_space_tokens(text: str | Column = "text") -> Column:
    """Split at each single space, keeping case; tabs stay inside tokens."""
    return F.array_remove(F.split(_value(text), " "), "")


def word_tokens(text: str | Column = "text") -> Column:
    """Lower-case runs of two or more Unicode letters, numbers or underscores."""
    return F.regexp_extract_all(F.lower(_value(text)), F.lit(_WORD_RUN), 0)


def stopword_pieces(value: str | Column = "value") -> Column:
    """The words of one stop-word file line.

    A leading margin (blanks or control characters followed by ``|``) goes,
    then the rest is split at runs of ASCII white space.
    """
    stripped = F.regexp_replace(_value(value), "^[\\x00-\\x20]*\\|", "")
    return F.filter(F.split(stripped, ASCII_WHITESPACE_RUN), lambda t: t != F.lit(""))
