"""Masking of customer contact data for analytics.

Emails keep everything from their last ``@`` on and the first character
before it; the rest of the local part becomes ``***`` (``****`` if the address
already looked masked, so a mask never equals its input). Phone numbers keep
their last four digits; every other digit becomes ``*``. NULL stays NULL and
equal inputs give equal masks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions.columns import col_of


def mask_email(email: str | Column) -> Column:
    """First character of the local part, then ``***``, then everything from the last ``@`` on."""
    e = col_of(email)
    domain = F.when(F.instr(e, "@") > 0, F.concat(F.lit("@"), F.substring_index(e, "@", -1))).otherwise(F.lit(""))
    has_local = F.length(e) > F.length(domain)
    first = F.when(has_local, F.substring(e, 1, 1)).otherwise(F.lit(""))
    masked = F.concat(first, F.lit("***"), domain)
    return F.when(e.isNull(), F.lit(None).cast("string")).when(
        masked == e, F.concat(first, F.lit("****"), domain)).otherwise(masked)


def mask_phone(phone: str | Column) -> Column:
    """Replace every digit that has four more digits after it."""
    return F.regexp_replace(col_of(phone), r"\d(?=(?:\D*\d){4})", "*")
