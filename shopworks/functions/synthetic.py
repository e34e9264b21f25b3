"""Derived customer attributes.

The point-of-sale system knows only a customer's id and name.  Staging adds an
email, a country code and a sign-up date.  Each is a pure function of the id
(bits of its MD5), so equal ids get equal values on every run and under any
partitioning, and no per-row Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country codes assigned to customers, in ISO 3166-1 alpha-2.
COUNTRY_CODES = ["US", "GB", "DE", "FR", "NL", "ES", "IT", "CA", "AU", "JP", "BR", "IN"]

# Sign-up dates are spread over five years from this day.
SIGNUP_EPOCH = "2018-01-01"
SIGNUP_SPAN_DAYS = 5 * 365


def _hash_slice(h: Column, start: int, length: int = 8) -> Column:
    return F.conv(F.substring(h, start, length), 16, 10).cast("bigint")


def synthetic_customer_attributes(customer_id: Column | str, seed: str = "") -> dict[str, Column]:
    """Email, two-letter country code and sign-up date derived from the id.

    ``seed`` is mixed into the hash, so another seed gives another, equally
    stable, set of attributes.
    """
    cid = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    h = F.md5(F.concat(F.lit(seed), F.coalesce(cid.cast("string"), F.lit(""))))
    codes = F.array(*[F.lit(c) for c in COUNTRY_CODES])
    return {
        "customer_email": F.concat(F.lit("customer."), F.substring(h, 1, 12), F.lit("@example.com")),
        "customer_country_code": F.element_at(
            codes, (_hash_slice(h, 13) % len(COUNTRY_CODES) + 1).cast("int")
        ),
        "customer_signup_at": F.date_add(
            F.lit(SIGNUP_EPOCH).cast("date"), (_hash_slice(h, 21) % SIGNUP_SPAN_DAYS).cast("int")
        ),
    }
