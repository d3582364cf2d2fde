"""Text expressions that stay inside the JVM (no Python per row).

All patterns are Java regular expressions evaluated by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: ASCII white space,
# the information separators U+001C to U+001F, NEL, no-break space, the Ogham
# space mark, U+2000 to U+200A, the line and paragraph separators, the narrow
# no-break space, the medium mathematical space and the ideographic space.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r \x1C-\x1F\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
NON_WHITESPACE_CLASS = "[^" + WHITESPACE_CLASS[1:]

# Arabic normalization table (after Larkey, Ballesteros and Connell, 2002).
# Deleted: fathatan to sukun (U+064B..U+0652), superscript alef (U+0670), tatweel (U+0640).
ARABIC_DELETE_CLASS = r"[\u064B-\u0652\u0670\u0640]"
# Letter variants: alef with madda, hamza above, hamza below and wasla become bare alef;
# alef maksura becomes ya; ta marbuta becomes ha; Arabic-Indic digits become ASCII digits.
ARABIC_FROM = "\u0622\u0623\u0625\u0671\u0649\u0629" + "\u0660\u0661\u0662\u0663\u0664\u0665\u0666\u0667\u0668\u0669"
ARABIC_TO = "\u0627\u0627\u0627\u0627\u064A\u0647" + "0123456789"
PUNCTUATION_CLASS = r"\p{P}"


def col_of(c) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove Unicode white space at both ends (Python ``str.strip()``)."""
    return F.regexp_replace(col_of(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def words(c) -> Column:
    """Maximal runs of non-white-space characters, punctuation attached, case kept."""
    return F.regexp_extract_all(col_of(c), F.lit(NON_WHITESPACE_CLASS + "+"), 0)


def word_count(c) -> Column:
    """Number of white-space separated words."""
    return F.size(words(c))


def normalize_arabic(c) -> Column:
    """Normalized headline text.

    Strips diacritics and tatweel, unifies alef, ya and ta marbuta variants,
    maps Arabic-Indic digits to ASCII, turns every punctuation character into
    a space, collapses white space runs into one space and trims.  The result
    is a fixed point: normalizing it again changes nothing.
    """
    x = F.regexp_replace(col_of(c), ARABIC_DELETE_CLASS, "")
    x = F.translate(x, ARABIC_FROM, ARABIC_TO)
    x = F.regexp_replace(x, PUNCTUATION_CLASS, " ")
    x = F.regexp_replace(x, WHITESPACE_CLASS + "+", " ")
    return F.regexp_replace(x, "^ | $", "")


def utf8_length(c) -> Column:
    """Length in Unicode code points."""
    return F.length(col_of(c))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_arabic_sql(column: str) -> str:
    """The same normalization as :func:`normalize_arabic`, as Spark SQL text.

    Used where an expression must be stored as SQL, such as a
    ``SQLTransformer`` stage saved inside a model.
    """
    x = f"regexp_replace(`{column}`, {_sql_string(ARABIC_DELETE_CLASS)}, '')"
    x = f"translate({x}, {_sql_string(ARABIC_FROM)}, {_sql_string(ARABIC_TO)})"
    x = f"regexp_replace({x}, {_sql_string(PUNCTUATION_CLASS)}, ' ')"
    x = f"regexp_replace({x}, {_sql_string(WHITESPACE_CLASS + '+')}, ' ')"
    return f"regexp_replace({x}, '^ | $', '')"
