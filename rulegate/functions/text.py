"""Text normalisation for explaining rejections.

``loose_form`` folds the differences a person would not see: compatibility
forms (full-width letters, ligatures), case, and white space at both ends.
Python's ``unicodedata`` supplies NFKC, which Spark SQL lacks, so this one
step runs as an Arrow-batched pandas UDF; callers apply it to distinct
strings only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Code points with the Unicode White_Space property.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def loose_form_text(text: str | None) -> str | None:
    """NFKC normalisation, then lower-casing, then trimming Unicode white space."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).lower().strip(UNICODE_WHITE_SPACE)


@F.pandas_udf(T.StringType())
def _loose_form_udf(texts: pd.Series) -> pd.Series:
    return texts.map(loose_form_text)


def loose_form(text: Column | str) -> Column:
    """Column form of :func:`loose_form_text`."""
    return _loose_form_udf(F.col(text) if isinstance(text, str) else text)


def code_core(code: Column | str) -> Column:
    """An organization code without surrounding white space and leading zeros."""
    c = F.col(code) if isinstance(code, str) else code
    trimmed = F.regexp_replace(c, r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", "")
    return F.regexp_replace(trimmed, "^0+", "")
