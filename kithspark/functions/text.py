"""Column expressions for tokenizing text and manipulating words and phrases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaced with spaces in lowercased text, in this order: opening ref tags, closing ref tags, URLs.
NOISE_PATTERNS = (
    r"<ref[^>]*>",
    r"</ref[^>]*>",
    r"(https?|ftp)://[-a-z0-9+&@#/%?=~_|!:,.;]*[-a-z0-9+&@#/%=~_|]",
)
# Letters with single internal apostrophes. Possessive quantifiers prevent a stack overflow on very long words.
WORD_PATTERN = r"[a-z]++(?:'[a-z]++)*+"


def words(text: Column) -> Column:
    """Tokenize a line into an ordered array of lowercase words, stripping ref tags and URLs.

    Any character other than ``a`` to ``z`` or an apostrophe between two letters is a delimiter.
    """
    cleaned = lowercased = F.lower(text)
    for pattern in NOISE_PATTERNS:
        cleaned = F.regexp_replace(cleaned, pattern, " ")
    may_contain_noise = text.contains("<") | text.contains("://")
    return F.regexp_extract_all(
        F.when(may_contain_noise, cleaned).otherwise(lowercased), F.lit(WORD_PATTERN), 0
    )


def lines(text: Column) -> Column:
    """Split text into lines on CR, LF or CRLF."""
    return F.split(text, r"\r\n?|\n")


def word_count(phrase: Column) -> Column:
    """Count the words in a phrase delimited by single spaces."""
    return (
        F.octet_length(phrase) - F.octet_length(F.replace(phrase, F.lit(" "))) + 1
    ).cast("long")


def last_words(phrase: Column, count: int = 1) -> Column:
    """Return the last ``count`` words of a phrase, or the whole phrase if it has fewer."""
    return F.substring_index(phrase, " ", -count)


def phrase_context(phrase: Column) -> Column:
    """Return the phrase without its last word, or an empty string for a single word."""
    return F.left(phrase, F.length(phrase) - F.length(last_words(phrase)) - 1)


def remove_char_at(word: Column, position: Column) -> Column:
    """Remove the code point at a 1-based position; position 0 leaves the word unchanged."""
    return F.concat(F.left(word, position - 1), F.substr(word, position + 1))
