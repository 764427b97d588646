"""Text cleaning. Each step propagates nulls and runs in time linear in the text length."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace. Java's \s covers ASCII only, and its Unicode form misses U+001C-001F.
_SPACE_CHARACTERS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
WHITE_SPACE = f"[{_SPACE_CHARACTERS}]"
ODD_WHITE_SPACE = f"[[^ -~]&&{WHITE_SPACE}]"
_NON_SPACE_CHARACTER = f"[^{_SPACE_CHARACTERS}]"

# HTML entities used by the feed, in decoding order.
HTML_ENTITIES = {"&quot;": '"', "&amp;": "&", "&gt;": ">", "&lt;": "<"}


def squeeze_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space and trim both ends."""
    collapsible_whitespace = f"{WHITE_SPACE}(?:{WHITE_SPACE}+|(?<! ))"
    return F.trim(F.regexp_replace(text, collapsible_whitespace, " "))


def mask_links(text: Column) -> Column:
    """Replace each whole token that contains ``http://`` or ``https://`` with ``LINK``."""
    return F.when(
        text.contains("://"), _replace_tokens(text, "https?://", "LINK")
    ).otherwise(text)


def mask_mentions(text: Column) -> Column:
    """Replace everything from an ``@`` to the end of its token with ``SCREENNAME``."""
    return F.regexp_replace(text, f"@{_NON_SPACE_CHARACTER}*", "SCREENNAME")


def mark_hashtags(text: Column, marker: str = "HASHTAG") -> Column:
    """Replace each ``#`` with a marker and a space, so the tag becomes a separate token."""
    return F.replace(text, F.lit("#"), F.lit(f"{marker} "))


def decode_entities(text: Column) -> Column:
    """Decode each entity in ``HTML_ENTITIES``, padding it with a space on both sides."""
    for entity, character in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(f" {character} "))
    return text


def strip_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters without inserting spaces."""
    return F.regexp_replace(text, r"\p{Punct}", "")


def strip_digits(text: Column) -> Column:
    """Remove all Unicode decimal digits."""
    return F.regexp_replace(text, r"\p{Nd}", "")


def normalize_text(text: Column) -> Column:
    """Normalize a post into the ``sentence`` form used for both training and scoring.

    ``RT @x: re-elect #Us 45th`` becomes ``RT SCREENNAME reelect HASHTAG Us th``. Links are masked
    first because they may contain ``@`` or ``#``; punctuation is removed last because the earlier
    steps need it to detect markup.
    """
    masked_text = decode_entities(mark_hashtags(mask_mentions(mask_links(text))))
    return squeeze_whitespace(F.regexp_replace(masked_text, r"[\p{Punct}\p{Nd}]", ""))


def normalize_text_tagged(text: Column) -> Column:
    """Normalize a post using the experimental variant that tags mentions and hashtags.

    Punctuation is removed first, so links and entities are not masked or decoded:
    ``@x #Us a&amp;b`` becomes ``<SCREENNAME/> <HASHTAG/> Us aampb``.
    """
    stripped_text = squeeze_whitespace(
        F.regexp_replace(text, r"[[\p{Punct}&&[^@#]]\p{Nd}]", "")
    )
    return F.trim(
        mark_hashtags(
            _replace_tokens(stripped_text, "@", "<SCREENNAME/>"), "<HASHTAG/>"
        )
    )


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Check whether the text contains any of the words as a case-insensitive substring."""

    def matches_any_word(lower_text: Column) -> Column:
        return reduce(
            or_, (lower_text.contains(word.lower()) for word in words), F.lit(False)
        )

    # Bind the lowercased text to a lambda variable so a filter does not recompute it for each word.
    return F.exists(F.array(F.lower(text)), matches_any_word)


def _replace_tokens(text: Column, inner_pattern: str, replacement: str) -> Column:
    # Anchor matches to the start of a token to avoid quadratic time on long tokens.
    pattern = f"(?<!{_NON_SPACE_CHARACTER}){_NON_SPACE_CHARACTER}*?{inner_pattern}{_NON_SPACE_CHARACTER}*"
    return F.regexp_replace(text, pattern, replacement)
