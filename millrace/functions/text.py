"""Column expressions for raw text lines: tokens, trimming, field splitting.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation on the JVM with no Python worker.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed. Vertical tab and
# no-break space are ordinary token characters.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"

# Characters U+0000 to U+0020 at either end of a field are white space.
_EDGE_CONTROL = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"


def tokens(line: Column) -> Column:
    """Array of the whitespace-separated tokens of ``line`` (empty for a blank line)."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def token_count(line: Column) -> Column:
    """Number of tokens in ``line``; 0 for blank and NULL lines."""
    return F.coalesce(F.size(tokens(line)), F.lit(0))


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(line, "\\r\\z", "")


def control_trim(value: Column) -> Column:
    """Remove characters U+0000-U+0020 from both ends (Java ``String.trim`` rule)."""
    return F.regexp_replace(value, _EDGE_CONTROL, "")


@cache
def _foldings() -> tuple[str, str, dict[str, str]]:
    """Characters that fold to one other character, these others, and those that fold to several."""
    changed = {ch: ch.casefold() for ch in map(chr, range(0x110000)) if ch.casefold() != ch}
    single = {ch: to for ch, to in changed.items() if len(to) == 1}
    return "".join(single), "".join(single.values()), {ch: to for ch, to in changed.items() if len(to) > 1}


def case_fold(text: Column) -> Column:
    """Unicode's default full case folding of each character, whatever its neighbours and the locale.

    Σ, σ and ς all give σ, and ß, ẞ and SS give ss. Nothing is normalized.
    """
    single, folded, several = _foldings()
    pairs = F.create_map(*[F.lit(part) for pair in several.items() for part in pair])
    long = F.array_join(F.transform(F.split(text, ""), lambda ch: F.coalesce(F.try_element_at(pairs, ch), ch)), "")
    return F.translate(F.when(text.rlike(f"[{''.join(several)}]"), long).otherwise(text), single, folded)


def split_fields(line: Column, sep: str) -> Column:
    """Split at every ``sep`` with no quoting, keeping empty and trailing fields."""
    return F.split(line, re.escape(sep), -1)


def field(parts: Column, position: int) -> Column:
    """1-based field of a split array; NULL when the line has fewer fields."""
    return F.get(parts, position - 1)


def before_first(line: Column, sep: str) -> Column:
    """Text before the first ``sep``, or the whole line when there is none."""
    return F.substring_index(line, sep, 1)


def after_first(line: Column, sep: str) -> Column:
    """Text after the first ``sep``, or NULL when the line holds none."""
    pos = F.instr(line, sep)
    return F.when(pos > 0, line.substr(pos + F.lit(len(sep)), F.length(line)))
