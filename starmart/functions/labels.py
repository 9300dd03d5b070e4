"""Label normalisation for comparisons that ignore case, accents and extra whitespace."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each precomposed Unicode character (base plus combining marks) to its base character."""
    decomposed = (
        (chr(n), unicodedata.normalize("NFD", chr(n))) for n in range(0x80, 0x10000)
    )
    return {
        composed: parts[0]
        for composed, parts in decomposed
        if parts != composed
        and all(unicodedata.category(mark)[0] == "M" for mark in parts[1:])
    }


def folded(label: str) -> Column:
    """Lowercase the label, strip precomposed and combining accents, and normalise whitespace."""
    base_letters = _build_base_letter_map()
    text = translate(
        lower(label), "".join(base_letters), "".join(base_letters.values())
    )
    return trim(regexp_replace(regexp_replace(text, r"\p{M}", ""), r"[\s\p{Z}]+", " "))
