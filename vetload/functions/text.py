"""String normalization and matching functions."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetload.functions.columns import ColumnOrName, any_of

# Unicode whitespace plus the separators U+001C to U+001F. U+3000 is the highest whitespace code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Null becomes an empty string."""
    return F.coalesce(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the keywords (case-insensitive, accent-sensitive)."""
    lowercased = F.lower(text)
    return any_of(lowercased.contains(keyword.lower()) for keyword in keywords)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only, leaving accented letters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def folded_code(code: ColumnOrName) -> Column:
    """Normalize a code to match a database collation that ignores case and trailing spaces."""
    return ascii_upper(F.rtrim(code))


def canonical_name(text: ColumnOrName) -> Column:
    """Strip accents from a free-text name, lowercase it and collapse whitespace. Return null if the result is empty."""
    # Spark has no built-in for canonical decomposition (NFD), so call its bundled ICU library through reflection.
    decompose_method = F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose")
    decomposed = F.reflect(*decompose_method, F.coalesce(text, F.lit("")), F.lit(False))
    lowercased = F.lower(F.regexp_replace(decomposed, r"\p{M}+", ""))
    return F.nullif(
        F.trim(F.regexp_replace(lowercased, f"[{WHITE_SPACE}]+", " ")), F.lit("")
    )
