"""Cleaning, validating and concatenating text columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from nichemap.functions.columns import ColumnOrName, as_column

START_TOKEN = "[CLS]"
SEPARATOR_TOKEN = "[SEP]"
PROFILE_URL = "https://www.social.example/"

# The 29 characters that Python treats as whitespace, for use inside a regex character class.
# Java's \s and SQL's trim cover fewer.
_SPACES = r"\p{IsWhite_Space}\x1C-\x1F"

# Characters allowed in cleaned words. ASCII is listed in full because Java checks listed characters
# against a bit set but checks ranges sequentially, which takes twice as long.
_WORD_CHARACTERS = string.ascii_letters + string.digits + "가-힣"

# A keycap emoji consists of an ordinary digit, an optional variation selector and this combining mark.
_KEYCAP_MARK = "\N{COMBINING ENCLOSING KEYCAP}"
_KEYCAP_END = "\N{VARIATION SELECTOR-16}?" + _KEYCAP_MARK


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def clean_text(text: ColumnOrName) -> Column:
    """Normalise text to lowercase words of Hangul syllables and ASCII alphanumerics, separated by single spaces.

    Other characters are removed without inserting a space, so '#a#b' becomes 'ab' and a URL becomes one
    word. Keycap emoji are removed along with their digit. Null yields ''.
    """
    text = or_empty(text)
    no_keycaps = when(
        text.contains(_KEYCAP_MARK), regexp_replace(text, f"[0-9]{_KEYCAP_END}", "")
    ).otherwise(text)
    # Copying long runs of allowed characters is faster than searching for each disallowed character.
    filtered = regexp_replace(
        no_keycaps,
        f"([ {_WORD_CHARACTERS}]*+[{_SPACES}]*+)[^{_WORD_CHARACTERS}]?",
        "$1",
    )
    return lower(trim(regexp_replace(filtered, f"[^{_WORD_CHARACTERS}]+", " ")))


def is_nonempty_after_cleaning(text: ColumnOrName) -> Column:
    """Check whether `clean_text` would be non-empty. Prefer this in filters, as it stops at the first match."""
    return or_empty(text).rlike(f"[가-힣A-Za-z]|[0-9](?!{_KEYCAP_END})")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~or_empty(text).rlike(f"[^{_SPACES}]")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    # The lookbehind prevents a long run of internal whitespace from being rescanned at each position.
    return regexp_replace(text, rf"\A[{_SPACES}]+|(?<![{_SPACES}])[{_SPACES}]++\z", "")


def words(text: ColumnOrName) -> Column:
    """Split the text into words on whitespace. Null yields an empty array."""
    return array_remove(split(or_empty(text), f"[{_SPACES}]"), "")


def corrected_or_original(corrected: ColumnOrName, original: ColumnOrName) -> Column:
    """Return the corrected text, falling back to the original if the correction is null or empty."""
    return coalesce(nullif(corrected, lit("")), original)


def join_fields(*fields: ColumnOrName) -> Column:
    """Concatenate fields into one model input. Null fields are treated as '', so their separators are preserved."""
    return concat_ws(f" {SEPARATOR_TOKEN} ", *map(or_empty, fields))


def normalize_handle(entry: ColumnOrName, profile_url: str = PROFILE_URL) -> Column:
    """Remove the profile URL and slashes from a handle. Case, '@' and query strings are preserved."""
    return replace(replace(as_column(entry), lit(profile_url)), lit("/"))


def listed_lines(reply: ColumnOrName) -> Column:
    """Return the non-blank lines of a chat reply without leading dashes. A dash-only line becomes ''."""
    lines = F.filter(split(strip(reply), "\n"), lambda line: ~is_blank(line))
    return transform(lines, lambda line: strip(ltrim(line, lit("- "))))
