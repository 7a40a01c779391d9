"""String rules shared by every job: Unicode trimming, ASCII-only case folding, keyword patterns,
titles and previews."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: the Unicode white space set
# (U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F, U+3000).
UNICODE_SPACES = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

# Maximal runs of Unicode letters and digits: the unit of the vocabulary index.
WORD_RUN = r"[\p{L}\p{N}]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (Spark's trim removes spaces only)."""
    return F.btrim(col_of(c), F.lit(UNICODE_SPACES))


def fold_ascii(c: Column | str) -> Column:
    """Fold only A-Z to a-z; every other character, accented capitals included, is kept."""
    return F.translate(col_of(c), UPPER_ASCII, LOWER_ASCII)


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only strings."""
    return F.coalesce(unicode_trim(c) == F.lit(""), F.lit(True))


def contains_pattern(keyword: Column | str) -> Column:
    """LIKE pattern for 'text contains keyword': % and _ stay wildcards, everything else,
    the backslash included, is literal. The keyword is folded like the text."""
    k = fold_ascii(keyword)
    return F.concat(F.lit("%"), F.replace(k, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def keyword_match(text: Column | str, keyword: str) -> Column:
    """Predicate for one literal keyword: contiguous match ignoring the case of A-Z only, with
    % and _ as wildcards. Null text never matches."""
    wild = {"%": ".*", "_": "."}
    pieces = re.split("([%_])", keyword)
    quoted = [wild.get(p) or "\\Q" + p.replace("\\E", "\\E\\\\E\\Q") + "\\E" for p in pieces if p]
    return col_of(text).rlike("(?is)" + "".join(quoted))


def title_of(text: Column | str) -> Column:
    """The loader's title: text before the first full stop, trimmed of Unicode white space."""
    return unicode_trim(F.substring_index(col_of(text), ".", 1))


def preview_of(text: Column | str, length: int = 40) -> Column:
    """The first `length` code points of the text; null stays null."""
    return F.substring(col_of(text), 1, length)


def label_of(category: Column | str, preview: Column | str) -> Column:
    """Display line of one result: '• [category] preview …', 'None' for a null or empty
    category; a null preview gives a null label."""
    cat = F.coalesce(F.nullif(col_of(category), F.lit("")), F.lit("None"))
    return F.concat(F.lit("• ["), cat, F.lit("] "), col_of(preview), F.lit(" …"))
