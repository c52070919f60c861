"""Natural-key text normalisation, as whole-column Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a key: the Unicode White_Space
# characters plus the information separators U+001C to U+001F, i.e. exactly the
# characters for which Python's str.isspace() holds.  Spark's plain trim()
# removes only the ASCII space, so the set is spelled out here.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding whitespace (the WHITESPACE set); NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def norm(c: Column | str) -> Column:
    """Normalised key text: NULL as '', surrounding whitespace stripped, lower-cased.

    Spark's lower() applies the full Unicode mapping ('İ' gives 'i' + U+0307,
    a final 'Σ' gives 'ς'), the same as Python's str.lower().
    """
    return F.lower(strip_ws(F.coalesce(_col(c), F.lit(""))))


def composite_key(*parts: Column | str) -> Column:
    """Join the normalised parts with an unescaped pipe.

    Parts holding a pipe can collide, on purpose: ('a|b', 'c') and ('a', 'b|c')
    give the same key.  norm() turns NULL into '', so concat_ws never skips a
    part and an all-blank key keeps its pipes.
    """
    return F.concat_ws("|", *[norm(p) for p in parts])
