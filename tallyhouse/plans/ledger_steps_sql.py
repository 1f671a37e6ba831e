"""DuckDB reference queries for the individual mart and report steps."""

from tallyhouse.plans.common_sql import (
    MEASURES,
    MONEY_TYPE,
    POSTING_COLUMNS,
    ROUBLE_CODES,
    ACCOUNT_SIGN,
    ACCOUNT_TYPES,
    convert_amount_sql,
    days,
    legs,
    opening,
    prefix_number_sql,
    report,
    total,
    turnover,
    valid_on_sql,
)
from tallyhouse.plans.daily_marts_sql import FILL_DAILY_MARTS

_TOTAL_COLUMNS = ", ".join(f"{measure}_total" for measure in MEASURES)
_CURRENCY_SPLIT_COLUMNS = ", ".join(
    f"{measure}_rub, {measure}_val" for measure in MEASURES
)
_COVERS_JANUARY = (
    "data_actual_date <= '2018-01-01' AND data_actual_end_date >= '2018-01-31'"
)


def _account_weights_sql(day: str) -> str:
    return f"""
    SELECT account_rk, char_type, (count(*) * {ACCOUNT_SIGN})::INT AS weight FROM md_account_d a
    WHERE char_type IN {ACCOUNT_TYPES} AND {valid_on_sql(f"DATE '{day}'")} GROUP BY 1, 2"""


DATE_SLICE = f"""
SELECT {POSTING_COLUMNS} FROM ft_posting_f WHERE oper_date BETWEEN '2018-01-01' AND '2018-01-31'
"""

DISTINCT_ACCOUNTS = (
    f"WITH {legs()} SELECT DISTINCT oper_date, side, account_rk FROM legs"
)

POSTED_ACCOUNTS = """
SELECT oper_date, credit_account_rk AS account_rk FROM ft_posting_f
UNION SELECT oper_date, debet_account_rk FROM ft_posting_f
"""

LEG_TOTALS = f"""
WITH {legs()}
SELECT oper_date, side, account_rk, {total("legs.amount")} AS amount FROM legs GROUP BY ALL
"""

ALIGN_LEGS = f"WITH {turnover('0001-01-01', '9999-12-31')} SELECT * FROM totals"

RATE_INTERVAL_JOIN = f"""
SELECT b.*, coalesce(reduced_cource, 1)::DECIMAL(14,8) AS rate FROM ft_balance_f b
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = b.currency_rk AND {valid_on_sql("on_date", "r")}
"""

TO_BASE_CURRENCY = f"""
SELECT *, {convert_amount_sql("balance_out", "rate")} AS balance_out_rub FROM ({RATE_INTERVAL_JOIN})
"""

TO_MONEY = f"""
SELECT currency_rk, {total("balance_out_rub")} AS booked_rub, sum(balance_out * rate) AS exact_rub
FROM ({TO_BASE_CURRENCY}) GROUP BY 1
"""

SLICE_ROW_COUNTS = f"""
WITH {turnover("2018-01-01", "2018-03-31")}
SELECT on_date, count(*) AS row_count FROM turnover GROUP BY 1
"""

AUDIT_MESSAGE = (
    f"SELECT on_date, specification FROM ({FILL_DAILY_MARTS}) WHERE step = 'turnover'"
)

VALID_ON = f"""SELECT * FROM md_account_d a WHERE {valid_on_sql("DATE '2018-01-15'")}"""

VALID_THROUGHOUT = f"SELECT * FROM md_account_d WHERE {_COVERS_JANUARY}"

DATE_SPINE = f"""
SELECT data_actual_date, account_rk, on_date
FROM md_account_d a JOIN {days("2018-01-01", "2018-01-31")} ON {valid_on_sql("on_date")}
"""

CURRENCY_CLASS = f"""
SELECT data_actual_date, account_rk, currency_code,
       if(currency_code IN {ROUBLE_CODES}, 'rub', 'val') AS currency_class
FROM md_account_d
"""

LEDGER_PREFIX = f"""
SELECT data_actual_date, account_rk, left(account_number, 5) AS prefix,
       {prefix_number_sql("prefix")} AS ledger_account
FROM md_account_d
"""

UNION_ACCOUNT_TYPES = _account_weights_sql("2018-01-15")

NET_MOVEMENT = f"""
WITH {turnover("2018-01-15", "2018-01-15")}
SELECT account_rk, {total("debet_amount - credit_amount")} AS movement,
       {total("debet_amount_rub - credit_amount_rub")} AS movement_rub
FROM turnover GROUP BY 1
"""

DATED_LEFT_JOIN = (
    f"FROM ({UNION_ACCOUNT_TYPES}) LEFT JOIN ({NET_MOVEMENT}) USING (account_rk)"
)

SIGNED_MOVEMENT = f"""
SELECT account_rk, char_type, coalesce(movement * weight, 0)::{MONEY_TYPE} AS movement,
       coalesce(movement_rub * weight, 0)::{MONEY_TYPE} AS movement_rub
FROM ({DATED_LEFT_JOIN})
"""

PREVIOUS_DAY_JOIN = f"""
WITH {opening()}
FROM ({_account_weights_sql("2018-01-01")}) LEFT JOIN (
    SELECT account_rk, balance_out, balance_out_rub, count(*)::INT AS copies
    FROM opening GROUP BY ALL
) USING (account_rk)
"""

REPORT_PERIOD = """
SELECT DISTINCT oper_date AS report_date, (oper_date - INTERVAL 1 MONTH)::DATE AS from_date,
       oper_date - 1 AS to_date, from_date - 1 AS opening_day
FROM ft_posting_f
"""

PERIOD_OR_IDLE_JOIN = f"""
WITH {turnover("2018-01-01", "2018-03-31")}
SELECT account_rk, left(account_number, 5) AS prefix, currency_code IN {ROUBLE_CODES} AS is_rouble
FROM md_account_d
WHERE {_COVERS_JANUARY} AND (
    account_rk IN (SELECT account_rk FROM turnover WHERE on_date <= '2018-01-31')
    OR account_rk NOT IN (SELECT account_rk FROM turnover)
)
"""

CURRENCY_SPLIT_SUM = (
    f"WITH RECURSIVE {report()} SELECT prefix, {_CURRENCY_SPLIT_COLUMNS} FROM prefixes"
)

MEASURE_TOTAL = (
    f"WITH RECURSIVE {report()} SELECT prefix, {_TOTAL_COLUMNS} FROM prefixes"
)

LEDGER_JOIN = f"""
WITH RECURSIVE {report()}
SELECT prefix, ledger_account, start_date, chapter, characteristic, {_TOTAL_COLUMNS}
FROM prefixes JOIN md_ledger_account_s USING (ledger_account)
"""

LOOKUP_JOIN = """
SELECT a.*, coalesce(currency_name, '-1') AS currency_name
FROM rd_account a LEFT JOIN dict_currency USING (currency_cd)
"""

HISTORY_JOIN = (
    "SELECT * FROM rd_account LEFT JOIN rd_account_balance USING (account_rk)"
)

VERSION_JOIN = """
SELECT deal_rk, effective_from_date, product_rk, product_name
FROM rd_deal_info LEFT JOIN rd_product USING (product_rk, effective_from_date)
"""
