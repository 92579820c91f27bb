"""String helpers for code normalisation, email addresses and hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    instr,
    lit,
    md5,
    regexp_replace,
    split_part,
    substr,
    substring,
    trim,
    upper,
)


def normalize_code(text: Column | str) -> Column:
    """Trim spaces from a code and convert it to uppercase. Tabs and other whitespace are kept."""
    return upper(trim(text))


def looks_like_email(text: Column | str) -> Column:
    """Return whether the string has a dot anywhere after an @, or null for null input."""
    at_position = instr(text, "@")
    return (at_position > 0) & substr(text, at_position).contains(".")


def email_domain(email: Column | str) -> Column:
    """Extract the text from the first @ to the next @ or the end; empty if there is no @."""
    return split_part(email, lit("@"), lit(2))


def mask_email_local_part(email: Column | str) -> Column:
    """Replace the text before the last @ with five asterisks, unless it is empty."""
    return regexp_replace(email, r"(?s)\A.+@", "*****@")


def stable_hash(text: Column | str) -> Column:
    """Return the first 32 bits of the MD5 as a non-negative integer, reproducible in any engine."""
    return conv(substring(md5(text), 1, 8), 16, 10).cast("bigint")
