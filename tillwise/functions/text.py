"""Column expressions for normalising and matching emails, tags and other strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    substring,
    trim,
    when,
)

# All Unicode whitespace characters, plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def normalize_email(email: Column) -> Column:
    """Trim Unicode whitespace and convert to lowercase. A blank email becomes an empty string, not null."""
    # Trimming a custom character set is slow, so skip it if the email starts and ends with visible ASCII.
    first_visible, last_visible = (
        substring(email.cast("binary"), position, 1).between(b"!", b"~")
        for position in (1, -1)
    )
    return lower(
        when(first_visible & last_visible, email).otherwise(
            btrim(email, lit(WHITESPACE))
        )
    )


def normalize_buyer_email(email: Column) -> Column:
    """Normalise the email of a shop order; null if the order is anonymous."""
    return nullif(normalize_email(email), lit(""))


def is_email_address(email: Column) -> Column:
    """Check that an email contains ``@``, to rule out blanks and placeholders."""
    return email.contains("@")


def loose_key(text: Column) -> Column:
    """Trim and lowercase a string to build a match key for manually entered labels."""
    return lower(trim(text))


def join_tags(tags: Column, separator: str) -> Column:
    """Join an array of tags into one string. Null elements are skipped and a null array stays null."""
    return array_join(tags, separator)


def in_product_groups(group: Column, groups: Sequence[str]) -> Column:
    """Check whether a product group exactly matches one of ``groups``; false for null."""
    return coalesce(group.isin(list(groups)), lit(False))
