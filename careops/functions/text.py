"""String normalization for IDs, codes, names and delimited lists. Trimming removes ASCII spaces only."""

# Word delimiters in a name: whitespace, and ASCII punctuation other than the apostrophe.
WORD_DELIMITER_PATTERN = r"[\p{IsWhite_Space}!-&(-/:-@\[-`{-~]"


def clean(text: str) -> str:
    """Normalize an ID or code by trimming and uppercasing it."""
    return f"upper(trim({text}))"


def title(text: str) -> str:
    """A trimmed name with one capital per word: ``mary-jane o'NEIL`` becomes ``Mary-Jane O'neil``.

    ``initcap`` only breaks words at spaces, so every word break is lent a marker that ends in one. The marker cannot be
    confused with the text, whose own exclamation marks are all followed by a marker instead of a space.
    """
    return f"replace(initcap(regexp_replace(trim({text}), r'{WORD_DELIMITER_PATTERN}', '$0! ')), '! ', '')"


def has_text(text: str) -> str:
    """Check whether the value contains a non-space character. Never returns null."""
    return f"coalesce(trim({text}) != '', false)"


def digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def part_count(text: str) -> str:
    """Count the elements of a pipe-delimited list, including empty ones. Returns null for null input."""
    return f"(octet_length({text}) - octet_length(replace({text}, '|', '')) + 1)"
