"""Email format rules and the classification of failures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Basic rule: local part of [A-Za-z0-9._%+-], '@', domain of [A-Za-z0-9.-], '.', 2+ letters.
BASIC_EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
# Strict rule: both parts start with a letter or digit, local part at most 64 characters,
# domain before the final dot at most 63, suffix of 2 to 6 letters.
STRICT_EMAIL = r"^(?=[^@]{1,64}@)[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9][A-Za-z0-9.-]{0,62}\.[A-Za-z]{2,6}\z"
# Something after the '@', then a dot, then something.
_DOMAIN_WITH_DOT = r"@.+\..+"


def basic_valid(email: Column) -> Column:
    return email.rlike(BASIC_EMAIL)


def strict_valid(email: Column) -> Column:
    return email.rlike(STRICT_EMAIL)


def invalid_reason(email: Column) -> Column:
    """First applicable reason an email fails: Missing @, Multiple @, Missing TLD/domain, Other."""
    ats = F.size(F.split(email, "@", -1)) - 1
    after_at = F.substring_index(email, "@", -1)
    return (
        F.when(ats == 0, "Missing @")
        .when(ats > 1, "Multiple @")
        .when(~email.rlike(_DOMAIN_WITH_DOT), F.when(~after_at.contains("."), "Missing TLD").otherwise("Missing domain"))
        .otherwise("Other")
    )
