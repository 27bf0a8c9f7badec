"""Text expressions: lyrics tokens and the normal form used to match names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a lyrics token may keep: letters, numbers, underscore and white space. White space
# is any Unicode space or separator, plus the information separators U+001C to U+001F.
WHITE_SPACE = r"\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}"
NOT_WORD_OR_SPACE = r"(?U)[^\p{L}\p{N}_" + WHITE_SPACE + "]"
SPACE_RUN = r"(?U)[" + WHITE_SPACE + "]+"


def lyrics_tokens(text: Column) -> Column:
    """Lower-cased words of ``text`` in order, with punctuation deleted (``don't`` -> ``dont``).

    Null text gives null; empty text gives an empty array.
    """
    cleaned = F.regexp_replace(F.lower(text), NOT_WORD_OR_SPACE, "")
    return F.array_remove(F.split(cleaned, SPACE_RUN), "")


def name_key(name: Column) -> Column:
    """Name normal form for catalogue matching: surrounding U+0020 spaces trimmed, lower-cased.

    Inner spaces and the Unicode form (composed or decomposed) still matter.
    """
    return F.lower(F.trim(name))
