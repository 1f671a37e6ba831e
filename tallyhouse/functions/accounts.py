"""Column expressions that classify accounts by number, type and currency code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

# Account types are Cyrillic letters. A Latin "A" looks the same but is not a valid type.
ACTIVE = "\N{CYRILLIC CAPITAL LETTER A}"
PASSIVE = "\N{CYRILLIC CAPITAL LETTER PE}"

# Legacy and current numeric currency codes for the rouble.
ROUBLE_CODES = ("810", "643")

LEDGER_PREFIX_LENGTH = 5
CUSTOMER_SECTION = "4"


def is_rouble(currency_code: str = "currency_code") -> Column:
    """Return whether the currency code exactly matches one of ``ROUBLE_CODES``."""
    return col(currency_code).isin(*ROUBLE_CODES)


def currency_class(currency_code: str = "currency_code") -> Column:
    """Return ``rub`` for rouble accounts and ``val`` for all others."""
    return when(is_rouble(currency_code), "rub").otherwise("val")


def is_customer_account(account_number: str = "account_number") -> Column:
    """Return whether an account belongs to a customer rather than to the bank itself."""
    return col(account_number).startswith(CUSTOMER_SECTION)


def debit_sign(char_type: str = "char_type") -> Column:
    """Return the sign of a debit's effect on the balance: 1 if active, -1 if passive, else null."""
    account_type = col(char_type)
    return when(account_type == ACTIVE, 1).when(account_type == PASSIVE, -1)


def ledger_prefix(account_number: str = "account_number") -> Column:
    """Return the account number prefix that identifies its ledger account."""
    return substring(account_number, 1, LEDGER_PREFIX_LENGTH)


def parse_ledger_number(prefix: Column) -> Column:
    """Cast a prefix to its chart of accounts number, or to null unless it is all digits."""
    return when(prefix.rlike(r"\A[0-9]+\z"), prefix.try_cast("bigint"))
