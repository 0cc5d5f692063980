"""Phone and email normalization. Invalid values become null; the order row is never dropped."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, replace, trim, upper, when

from ordermill.functions.text import matches

# The source's placeholders for a missing phone number (in upper case), and the pattern of a valid email address.
PHONE_SENTINELS = ("", "N/A", "NULL", "123456")
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}"


def clean_phone(
    phone: Column | str, sentinels: Sequence[str] = PHONE_SENTINELS
) -> Column:
    """Remove double quotes, then trim spaces. Sentinel values become null; other numbers keep their format."""
    stripped = trim(replace(phone, lit('"'), lit("")))
    return when(~upper(stripped).isin(*sentinels), stripped)


def clean_email(email: Column | str, pattern: str = EMAIL_PATTERN) -> Column:
    """Trim and lowercase an email address. Return null unless it fully matches ``pattern``."""
    normalized = lower(trim(email))
    return when(matches(normalized, pattern), normalized)
