"""DuckDB reference queries for the balance history plans."""

from tallyhouse.plans.common_sql import days, total
from tallyhouse.plans.loading_sql import IMPORT_CURRENCY_DICTIONARY

HISTORY_WITH_LAG_LEAD = """(
    SELECT *, lag(account_out_sum) OVER in_order AS previous_out,
           lead(account_in_sum) OVER in_order AS next_in
    FROM rd_account_balance
    WINDOW in_order AS (
        PARTITION BY account_rk
        ORDER BY effective_date NULLS LAST, account_in_sum NULLS LAST, account_out_sum NULLS LAST
    )
)"""


def _balance_mart_sql(history_table: str, currency_table: str) -> str:
    return f"""
    SELECT account_rk, coalesce(currency_name, '-1') AS currency_name, department_rk,
           h.* EXCLUDE (account_rk)
    FROM rd_account LEFT JOIN {history_table} h USING (account_rk)
    LEFT JOIN {currency_table} USING (currency_cd)"""


REPAIR_OPENING = f"""
SELECT account_rk, effective_date,
       coalesce(previous_out, account_in_sum) AS corrected_account_in_sum, account_out_sum
FROM {HISTORY_WITH_LAG_LEAD}
"""

REPAIR_CLOSING = f"""
SELECT account_rk, effective_date, account_in_sum,
       coalesce(next_in, account_out_sum) AS corrected_account_out_sum
FROM {HISTORY_WITH_LAG_LEAD}
"""

REPAIR_HISTORY_IN_PLACE = f"""
SELECT * RENAME (corrected_account_in_sum AS account_in_sum) FROM ({REPAIR_OPENING})
"""

ACCOUNT_BALANCE_TURNOVER = _balance_mart_sql("rd_account_balance", "dict_currency")

REPAIR_AND_REFRESH_BALANCE_MART = _balance_mart_sql(
    f"({REPAIR_HISTORY_IN_PLACE})", f"({IMPORT_CURRENCY_DICTIONARY})"
)

BALANCE_HISTORY_BREAKS = f"""
SELECT account_rk, count(*) AS history_rows, count(*) FILTER (broken) AS breaks,
       {total("abs(previous_out - coalesce(account_in_sum, 0))", "broken")} AS total_difference,
       min(effective_date) FILTER (broken) AS first_break_date
FROM (
    SELECT *, previous_out IS NOT NULL
              AND (account_in_sum IS NULL OR account_in_sum != previous_out) AS broken
    FROM {HISTORY_WITH_LAG_LEAD}
)
GROUP BY account_rk
"""

DEPARTMENT_MONTH_END_BALANCES = f"""
WITH known AS (
    SELECT on_date AS month_end, account_rk, account_out_sum
    FROM {days("2017-10-01", "2018-03-31")} JOIN rd_account_balance ON effective_date <= on_date
    WHERE on_date = last_day(on_date) AND account_out_sum IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY on_date, account_rk ORDER BY effective_date DESC, account_out_sum DESC
    ) = 1
)
SELECT month_end, department_rk, currency_cd, count(*) AS accounts,
       {total("account_out_sum")} AS balance
FROM known JOIN (SELECT DISTINCT * FROM rd_account) USING (account_rk) GROUP BY ALL
"""
