"""Text cleaning."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would only remove spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def nullify_placeholders(text: Column, *placeholders: str) -> Column:
    """Replace empty strings and placeholders (matched case-insensitively) with null."""
    placeholder_pattern = "|".join(map(re.escape, placeholders))
    return F.when(~text.rlike(rf"(?iu)\A(?:{placeholder_pattern})?\z"), text)
