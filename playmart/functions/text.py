"""Text expressions. "Space" means U+0020 only: tabs and other whitespace are treated as regular characters."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Translation table from accented Latin letters to their base letters.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def is_blank(text: Column | str) -> Column:
    """Return whether text is empty or only spaces, or null for null input."""
    return F.trim(text) == ""


def fold_case_and_padding(text: Column | str) -> Column:
    """Lowercase text and strip trailing spaces, matching how a case-insensitive database compares strings."""
    return F.lower(F.rtrim(text))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def normalize_name(text: Column | str) -> Column:
    """Lowercase a name, strip accents and punctuation, and sort its words. Return null if it has no words."""
    unaccented = F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    words = F.regexp_extract_all(unaccented, F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.nullif(F.array_join(F.sort_array(words), " "), F.lit(""))


def sort_words(text: Column | str) -> Column:
    """Sort the space-separated words of a string in code point order."""
    return F.array_join(F.sort_array(F.split(text, " ")), " ")


def deletion_variants(text: str) -> Column:
    """Return the column ``text`` and all its single-character deletions. Strings one edit apart share a variant."""
    return F.expr(
        f"transform(sequence(0, length({text})), i -> concat(left({text}, i), substring({text}, i + 2)))"
    )
