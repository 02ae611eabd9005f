"""Column expressions for building, normalising and formatting strings."""

import unicodedata
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import REVENUE

# Unicode blocks containing accented or full-width variants of basic Latin letters.
_LATIN_VARIANT_BLOCKS = (
    range(0x00C0, 0x0250),
    range(0x1E00, 0x1F00),
    range(0xFF10, 0xFF5B),
)


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the first and last name with a space, falling back to whichever is non-null."""
    return F.coalesce(
        F.concat(first_name, F.lit(" "), last_name), first_name, last_name
    )


def qualified_id(source: Column, member_id: Column) -> Column:
    """Build a `source:id` key, since member ids are only unique within a source."""
    return F.concat(source, F.lit(":"), member_id.cast("string"))


def fold_case_and_spaces(text: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces; return null if the result is empty."""
    return F.nullif(F.lower(F.regexp_replace(F.trim(text), " {2,}", " ")), F.lit(""))


def plain_words(text: Column) -> Column:
    """Normalise to lowercase words without accents or punctuation; return null if none remain."""
    ascii_map = {
        letter: base
        for block in _LATIN_VARIANT_BLOCKS
        for letter in map(chr, block)
        if not letter.isupper()
        and (base := unicodedata.normalize("NFKD", letter)[0]).isascii()
    }
    folded = F.translate(F.lower(text), "".join(ascii_map), "".join(ascii_map.values()))
    words = F.regexp_replace(
        F.regexp_replace(folded, r"\p{M}", ""), r"[^\p{L}\p{N}]+", " "
    )
    return F.nullif(F.trim(words), F.lit(""))


def format_kpi(value: Column, kind: Literal["money", "percent"]) -> Column:
    """Format a KPI as `1,234.50 $` or `5.62 %`, rounding half to even."""
    formatted = F.format_number(value.cast(REVENUE), 2)
    if kind == "money":
        return F.concat(formatted, F.lit(" $"))
    if kind == "percent":
        return F.concat(F.translate(formatted, ",", ""), F.lit(" %"))
    raise ValueError(f"Unknown kind of figure: {kind!r}")
