"""Post-level style tags, read from the lower-cased text before addresses are removed.

Each tag appears at most once per post, in this order: ``TAG_EMO_POS``, ``TAG_EMO_NEG``,
``TAG_SARCASM``, ``TAG_EXCLAM_STRONG``, ``TAG_QUESTION_STRONG``, ``TAG_LAUGHTER``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.profile import Profile

# Russian laughter: a word that starts with two or more syllables of optional "а", "х"
# and optional "а"/"е" ("ахах", "хаха"), two or more "ха"/"хе" anywhere ("хехе"), or
# "х" followed by two or more "и" ("хии").  The look-behind is the word boundary of the
# first form: no letter, digit or underscore right before it.
LAUGHTER_PATTERN = r"(?iu)(?<![\p{L}\p{N}_])(а?х[ае]?){2,}|(х[ае]){2,}|хи{2,}"

POST_TAG_ORDER = (
    "TAG_EMO_POS",
    "TAG_EMO_NEG",
    "TAG_SARCASM",
    "TAG_EXCLAM_STRONG",
    "TAG_QUESTION_STRONG",
    "TAG_LAUGHTER",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def single_code_point_class(terms) -> str | None:
    """A regex character class of the terms that are exactly one code point, or None.

    Longer entries (variation-selector emoji such as a red heart, ASCII emoticons) cannot
    equal one character of the text and are left out, as character matching implies.
    """
    chars = sorted({t for t in terms if t is not None and len(t) == 1})
    if not chars:
        return None
    return "[" + "".join(f"\\x{{{ord(ch):X}}}" for ch in chars) + "]"


def has_any_char(text, terms) -> Column:
    """True when some single character of the text is one of the single-character terms."""
    cls = single_code_point_class(terms)
    if cls is None:
        return F.lit(False)
    return F.coalesce(_col(text).rlike(cls), F.lit(False))


def has_sarcasm(text, markers) -> Column:
    """A marker occurs anywhere as a substring, and the text has an exclamation mark."""
    text = _col(text)
    if not markers:
        return F.lit(False)
    any_marker = reduce(lambda a, b: a | b, [text.contains(m) for m in markers])
    return F.coalesce(any_marker & text.contains("!"), F.lit(False))


def has_strong_exclamation(text) -> Column:
    return F.coalesce(_col(text).contains("!!"), F.lit(False))


def has_strong_question(text) -> Column:
    return F.coalesce(_col(text).contains("??"), F.lit(False))


def has_laughter(text) -> Column:
    return F.coalesce(_col(text).rlike(LAUGHTER_PATTERN), F.lit(False))


def post_level_flags(lowered, profile: Profile) -> dict[str, Column]:
    """The six post-level flags by tag name, over the lower-cased text."""
    return {
        "TAG_EMO_POS": has_any_char(lowered, profile.emoji_pos),
        "TAG_EMO_NEG": has_any_char(lowered, profile.emoji_neg),
        "TAG_SARCASM": has_sarcasm(lowered, profile.sarcasm),
        "TAG_EXCLAM_STRONG": has_strong_exclamation(lowered),
        "TAG_QUESTION_STRONG": has_strong_question(lowered),
        "TAG_LAUGHTER": has_laughter(lowered),
    }


def post_level_tags(lowered, profile: Profile) -> Column:
    """Array of the post-level tags that fire, in the fixed tag order."""
    flags = post_level_flags(lowered, profile)
    return F.array_compact(F.array(*[F.when(flags[t], F.lit(t)) for t in POST_TAG_ORDER]))


def post_level_tag_string(lowered, profile: Profile) -> Column:
    """The post-level tags that fire joined by commas, in the fixed tag order; null when none."""
    flags = post_level_flags(lowered, profile)
    joined = F.concat_ws(",", *[F.when(flags[t], F.lit(t)) for t in POST_TAG_ORDER])
    return F.when(joined != "", joined)
