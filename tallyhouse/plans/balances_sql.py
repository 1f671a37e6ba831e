"""DuckDB reference SQL for the balance plans, computed from one row per account and day."""

from tallyhouse.plans.common_sql import (
    MONEY_TYPE,
    ROUBLE_CODES,
    ACCOUNT_SIGN,
    ACCOUNT_TYPES,
    convert_amount_sql,
    days,
    latest_rate_sql,
    marts,
    prefix_number_sql,
    total,
    valid_on_sql,
)
from tallyhouse.plans.loans_sql import active_deals_ctes

_QUARTER_MARTS_CTES = marts("2018-03-31")

_CLASSIFIED_BALANCES_CTE = f"""
placed AS (
    FROM balances JOIN md_account_d a USING (account_rk)
    WHERE char_type IN {ACCOUNT_TYPES} AND {valid_on_sql("on_date")}
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk, on_date)
)"""

DAILY_LEDGER_BALANCES = f"""
WITH RECURSIVE {_QUARTER_MARTS_CTES}, {_CLASSIFIED_BALANCES_CTE}
SELECT on_date, left(account_number, 5) AS ledger_prefix, count(*) AS accounts,
       {total("balance_out_rub", f"currency_code IN {ROUBLE_CODES}")} AS balance_rub,
       {total("balance_out_rub", f"currency_code NOT IN {ROUBLE_CODES}")} AS balance_val,
       {total("balance_out_rub")} AS balance_total
FROM placed GROUP BY ALL
"""

AVERAGE_DAILY_BALANCE = f"""
WITH RECURSIVE {_QUARTER_MARTS_CTES}
SELECT account_rk, date_trunc('month', on_date)::DATE AS month_start, count(*) AS days,
       sum(balance_out)::DOUBLE / count(*) AS avg_balance,
       sum(balance_out_rub)::DOUBLE / count(*) AS avg_balance_rub,
       min(balance_out) AS min_balance, max(balance_out) AS max_balance,
       arg_max(balance_out, on_date) AS last_balance
FROM balances GROUP BY ALL
"""

NEGATIVE_BALANCE_SPELLS = f"""
WITH RECURSIVE {_QUARTER_MARTS_CTES}
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*) AS days,
       min(balance_out) AS lowest_balance,
       first(on_date ORDER BY balance_out, on_date) AS lowest_on,
       max(on_date) = '2018-03-31' AS ongoing
FROM (
    SELECT *, on_date - (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INT AS spell
    FROM balances WHERE balance_out < 0
)
GROUP BY account_rk, spell
"""

FX_REVALUATION = f"""
WITH RECURSIVE {marts("2018-01-31")}, {_CLASSIFIED_BALANCES_CTE}
SELECT account_rk, char_type, currency_code, balance_out, balance_out_rub AS booked_rub, rate,
       {convert_amount_sql("balance_out", "rate")} AS revalued_rub,
       (revalued_rub - booked_rub)::{MONEY_TYPE} AS difference_rub
FROM (
    SELECT *, {latest_rate_sql("p.currency_rk", "p.on_date")} AS rate FROM placed p
    WHERE on_date = '2018-01-31' AND currency_code NOT IN {ROUBLE_CODES}
)
"""

CURRENCY_POSITION = f"""
WITH RECURSIVE {_QUARTER_MARTS_CTES}, {_CLASSIFIED_BALANCES_CTE},
sides AS (
    SELECT on_date, currency_rk, {total("balance_out", f"{ACCOUNT_SIGN} = 1")} AS assets,
           {total("balance_out", f"{ACCOUNT_SIGN} = -1")} AS liabilities,
           {total(f"{ACCOUNT_SIGN} * balance_out")} AS net_position
    FROM placed WHERE currency_code NOT IN {ROUBLE_CODES} GROUP BY ALL
)
SELECT *, {convert_amount_sql("net_position", latest_rate_sql("s.currency_rk", "s.on_date"))} AS net_position_rub
FROM sides s
"""

BALANCE_AGING = f"""
WITH RECURSIVE {_QUARTER_MARTS_CTES},
levels AS (
    SELECT account_rk, on_date, greatest(coalesce(balance_out, 0), 0) AS level
    FROM (SELECT DISTINCT account_rk FROM balances) CROSS JOIN {days("2017-12-31", "2018-03-31")}
    LEFT JOIN (FROM opening UNION ALL FROM balances) USING (account_rk, on_date)
),
steps AS (
    SELECT *,
           level - coalesce(lag(level) OVER (PARTITION BY account_rk ORDER BY on_date), 0) AS step
    FROM levels
)
SELECT account_rk, on_date AS origin_date, (DATE '2018-03-31' - on_date)::INT AS age_days,
       step::{MONEY_TYPE} AS original_amount,
       least(step, sum(greatest(step, 0)) OVER (PARTITION BY account_rk ORDER BY on_date)
           + sum(least(step, 0)) OVER (PARTITION BY account_rk))::{MONEY_TYPE} AS open_amount
FROM steps QUALIFY open_amount > 0
"""


def _annual_rate_sql(rate_table: str, join_condition: str) -> str:
    return f"""(
        SELECT arg_max(annual_rate, start_date) FROM {rate_table} r
        WHERE {join_condition} AND annual_rate IS NOT NULL
          AND d.on_date BETWEEN start_date AND coalesce(end_date, '9999-12-31')
    ) AS rate"""


# Daily interest is rounded using integer arithmetic, in units of 1e-8.
INTEREST_ACCRUAL = f"""
WITH RECURSIVE {_QUARTER_MARTS_CTES}, {_CLASSIFIED_BALANCES_CTE}, {active_deals_ctes(days("2018-01-01", "2018-03-31"))},
daily AS (
    SELECT 'account' AS kind, account_rk AS entity_rk, on_date, balance_out AS base,
           false AS paused,
           {_annual_rate_sql("md_ledger_interest_d", "r.ledger_account = d.ledger_account")}
    FROM (SELECT *, {prefix_number_sql("left(account_number, 5)")} AS ledger_account FROM placed) d
    UNION ALL
    SELECT 'loan', deal_rk, on_date, coalesce(deal_sum, 0), on_holiday,
           {_annual_rate_sql("md_product_interest_d", "r.product_rk = d.product_rk")}
    FROM in_force d
),
earned AS (
    SELECT *, (base * 100000000)::HUGEINT * (rate::{MONEY_TYPE} * 100000000)::HUGEINT AS yearly,
           sign(yearly) * ((abs(yearly) + 18250000000) // 36500000000) AS units
    FROM daily
)
SELECT kind, entity_rk, date_trunc('month', on_date)::DATE AS month_start, count(*) AS days,
       count(*) FILTER (paused) AS paused_days,
       count(*) FILTER (NOT paused AND rate IS NULL) AS unrated_days,
       {total("units::DECIMAL(23,0) * 0.00000001", "NOT paused")} AS interest
FROM earned GROUP BY ALL
"""
