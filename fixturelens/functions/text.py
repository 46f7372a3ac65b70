"""Text normalisation used for grouping and for closed vocabularies.

League and country names arrive in several spellings of the same value
(upper case, a trailing blank, missing accents).  Groups compare them on a
folded key: blanks trimmed, accents removed, lower case.  The accent table is
built from Unicode decomposition of the Latin letters U+00C0..U+024F and
U+1E00..U+1EFF, so it runs as one JVM-side ``translate`` instead of a Python
function; combining marks (U+0300..U+036F) are dropped.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    accented, base = [], []
    for code in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        head = decomposed[0]
        if (len(decomposed) > 1 and head.isascii() and head.isalpha()
                and all(unicodedata.combining(m) for m in decomposed[1:])):
            accented.append(ch)
            base.append(head)
    return "".join(accented), "".join(base)


ACCENTED_LETTERS, BASE_LETTERS = _accent_table()
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def strip_accents(col: Column) -> Column:
    """Replace accented Latin letters by their base letter."""
    return F.translate(col, ACCENTED_LETTERS + COMBINING_MARKS, BASE_LETTERS)


def fold_key(col: Column) -> Column:
    """Grouping key that ignores case, accents and surrounding blanks."""
    return F.lower(strip_accents(F.trim(col)))


def case_key(col: Column) -> Column:
    """Grouping key that ignores case and surrounding blanks."""
    return F.lower(F.trim(col))


def vocab_lower(col: Column) -> Column:
    """Closed vocabulary value (labels, sources, engine) trimmed, lower case."""
    return F.lower(F.trim(col))


def vocab_upper(col: Column) -> Column:
    """Result value trimmed and upper case; blanks become ''."""
    return F.upper(F.trim(col))


def non_blank(col: Column) -> Column:
    """True when the text holds anything but blanks (null counts as blank)."""
    return F.coalesce(F.trim(col) != F.lit(""), F.lit(False))
