"""Text Column expressions: tokenisers, padding and detokenising.

All are chains of literal ``replace`` and ``split`` calls, which is exactly the
semantics wanted (non-overlapping, left to right) and keeps them in code
generation.  Characters are Unicode code points throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks that become tokens of their own, in the order they are processed.
MARKS = [";", "-", "$", ":", ",", ".", "?", "!", "&", "\n"]

# Stands in for a blank line while prompt marks are spaced (a private-use code point).
BLANK_LINE_STANDIN = "\ue000"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chars(text) -> Column:
    """The code points of ``text`` as an array of one-character strings (empty
    for an empty text)."""
    t = _c(text)
    return F.when(F.length(t) == 0, F.array().cast("array<string>")).otherwise(F.split(t, ""))


def corpus_tokens(text) -> Column:
    """Word tokens of a document.

    For each mark in :data:`MARKS` order: pad it with a space on both sides,
    then turn each pair of spaces into one (one left-to-right pass).  Then
    ``\\n \\n`` becomes ``\\n\\n`` and the text splits on single spaces.  Case,
    apostrophes and empty tokens stay; an empty text gives one empty token.
    """
    t = _c(text)
    for m in MARKS:
        t = F.replace(t, F.lit(m), F.lit(f" {m} "))
        t = F.replace(t, F.lit("  "), F.lit(" "))
    t = F.replace(t, F.lit("\n \n"), F.lit("\n\n"))
    return F.split(t, " ")


def space_tokens(text) -> Column:
    """The parts of a text between single spaces, empty ones included."""
    return F.split(_c(text), " ")


def line_tokens(text) -> Column:
    """The same with line breaks as spaces, blank lines (one pass, left to right) counting as one break."""
    t = F.replace(_c(text), F.lit("\n\n"), F.lit("\n"))
    return F.split(F.replace(t, F.lit("\n"), F.lit(" ")), " ")


def prompt_tokens(text) -> Column:
    """Word tokens of a prompt, the way generation reads them.

    Blank lines (``\\n\\n``, left to right) are set aside first.  Each mark,
    then the blank line, gets a space in front only (so ``a\\nb`` gives ``a``
    and ``\\nb``), followed by one pass of double space to single space.  The
    text then splits on single spaces; empty tokens stay.
    """
    t = F.replace(_c(text), F.lit("\n\n"), F.lit(BLANK_LINE_STANDIN))
    for m in MARKS + [BLANK_LINE_STANDIN]:
        t = F.replace(t, F.lit(m), F.lit(f" {m}"))
        t = F.replace(t, F.lit("  "), F.lit(" "))
    return F.transform(F.split(t, " "),
                       lambda tok: F.replace(tok, F.lit(BLANK_LINE_STANDIN), F.lit("\n\n")))


def pad_context(units, length: int) -> Column:
    """The last ``length`` units, left-padded with newline units when short."""
    padded = F.concat(F.array_repeat(F.lit("\n"), length), _c(units))
    return F.slice(padded, -length, length)


def detokenize(tokens) -> Column:
    """Join tokens with spaces, drop the space before each mark, then the space
    after each newline."""
    t = F.array_join(_c(tokens), " ")
    for m in MARKS:
        t = F.replace(t, F.lit(f" {m}"), F.lit(m))
    return F.replace(t, F.lit("\n "), F.lit("\n"))
