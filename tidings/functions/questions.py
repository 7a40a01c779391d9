"""The built-in keyword rule: the last long word of a question with trailing s removed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.text import col_of

# Word characters of the rule: Unicode letters, Unicode digits and underscore.
QUESTION_WORD = r"[\p{L}\p{N}_]+"
# A word the rule considers: four or more ASCII letters, nothing else.
LONG_ASCII_WORD = "^[a-z]{4,}$"


def question_tokens(question: Column | str) -> Column:
    """Lower-cased words of at least four ASCII letters, in order, with repeats.

    Words are maximal runs of letters, digits and underscore, so 'cafés', 'covid19',
    'snake_case' and 'area²' give no token. Null questions give null."""
    words = F.regexp_extract_all(F.lower(col_of(question)), F.lit(QUESTION_WORD), 0)
    return F.filter(words, lambda w: w.rlike(LONG_ASCII_WORD))


def rule_keyword(question: Column | str) -> Column:
    """The last token with every trailing 's' removed; null without tokens, possibly ''."""
    last = F.try_element_at(question_tokens(question), F.lit(-1))
    return F.rtrim(last, F.lit("s"))
