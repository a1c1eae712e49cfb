"""Column expressions for names, titles and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around names, codes and request text: space, tab,
# line feed, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# Characters deleted from titles before splitting into words, and the one
# character turned into a word break.
TITLE_DELETED_CHARS = ":.?,"
TITLE_BREAK_CHAR = "/"


def strip_blanks(col: Column | str) -> Column:
    """Trim surrounding white space (not only spaces, as ``F.trim`` does)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def clean_names(author: Column | str) -> Column:
    """The author list's entries, trimmed, without nulls and empty entries, in list order."""
    a = F.col(author) if isinstance(author, str) else author
    return F.filter(F.transform(a, lambda x: strip_blanks(x)), lambda x: x.isNotNull() & (x != ""))


def title_words(title: Column | str) -> Column:
    """Tokenize a title: delete ``: . ? ,``, turn ``/`` into a space, split on
    spaces, lower-case, drop empty tokens and a lone ``-``.

    Everything else stays inside words, so ``top-k``, ``(x)`` and ``&amp;`` are
    words. A null title gives null (no words).
    """
    t = F.col(title) if isinstance(title, str) else title
    # translate maps the first character ("/") to " " and deletes the others
    spaced = F.translate(t, TITLE_BREAK_CHAR + TITLE_DELETED_CHARS, " ")
    words = F.split(F.lower(spaced), " ")
    return F.filter(words, lambda w: (w != "") & (w != "-"))


def name_matches(entry: Column, name_lc: Column) -> Column:
    """Case-insensitive substring test of one author entry against a lower-cased name."""
    return F.contains(F.lower(entry), name_lc)


def any_entry_matches(author: Column | str, name_lc: Column) -> Column:
    """True when some entry of the author list contains the name (entry by entry)."""
    a = F.col(author) if isinstance(author, str) else author
    return F.coalesce(F.exists(a, lambda e: F.coalesce(name_matches(e, name_lc), F.lit(False))), F.lit(False))


def url_venue(url: Column | str) -> Column:
    """The venue folder of a ``db/<kind>/<venue>/...`` url: its third segment."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(u.startswith("db/"), F.split_part(u, F.lit("/"), F.lit(3)))
