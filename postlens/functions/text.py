"""Column expressions for post text: missing markers, combining, cleaning, tokens.

All functions return built-in Spark expressions, so they run inside whole-stage
generated code and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "missing" in delivered post files (the usual CSV na markers).
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
)

# A web address: "http" or "www" and the longest run of non-space characters after it.
# (?U) makes \S Unicode-aware, so a no-break space ends the address.
URL_PATTERN = r"(?U)http\S+|www\S+"

# Three or more equal consecutive characters ("крууууто").
ELONGATION_PATTERN = r"(.)\1{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c, markers=MISSING_MARKERS) -> Column:
    """Null when the value is exactly one of the missing markers, else the value unchanged.

    The byte-length guard (constant time) keeps long texts out of the set lookup, which
    would otherwise hash every post body.
    """
    c = _col(c)
    longest = max(len(m.encode("utf-8")) for m in markers)
    is_marker = (F.octet_length(c) <= longest) & c.isin(*markers)
    return F.when(is_marker, F.lit(None).cast("string")).otherwise(c)


def combine_text(title, body) -> Column:
    """Title, one space, body; a missing part counts as empty and the space always stays."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit("")))


def lowercase(c) -> Column:
    """Unicode lower case of the text; every other character is kept."""
    return F.lower(_col(c).cast("string"))


def strip_urls(c) -> Column:
    """Replace each web address by one space."""
    return F.regexp_replace(_col(c), URL_PATTERN, " ")


def count_urls(c) -> Column:
    """Number of web addresses in the text."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(URL_PATTERN)), F.lit(0)).cast("int")


def keep_letters(c, letters: str) -> Column:
    """Replace every character other than the profile letters, ``#`` and space by a space."""
    return F.regexp_replace(_col(c), f"[^{letters}# ]", " ")


def clean_text(combined, letters: str) -> Column:
    """The text tokens are cut from: lower-cased, addresses removed, other characters blanked."""
    return keep_letters(strip_urls(lowercase(combined)), letters)


def token_array(cleaned, letters: str) -> Column:
    """Tokens of cleaned text in order: ``#`` signs and maximal letter runs."""
    return F.regexp_extract_all(_col(cleaned), F.lit(f"#|[{letters}]+"), 0)


def tokens_of(combined, letters: str) -> Column:
    """Tokens of a post's text: ``#`` signs and maximal letter runs after address removal.

    Blanking the other characters first (``clean_text``) gives exactly the same tokens,
    since those characters only separate tokens; skipping that rewrite of the whole text
    makes tokenising about three times cheaper.
    """
    return token_array(strip_urls(lowercase(combined)), letters)


def collapse_elongation(word) -> Column:
    """Replace every run of three or more equal characters by one such character."""
    return F.regexp_replace(_col(word), ELONGATION_PATTERN, "$1")


def code_point_length(c) -> Column:
    """Number of Unicode code points; 0 for a missing text."""
    return F.coalesce(F.char_length(_col(c)), F.lit(0)).cast("int")
