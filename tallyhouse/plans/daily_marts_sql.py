"""DuckDB reference queries for the daily mart plans."""

from tallyhouse.plans.common_sql import (
    MONEY_TYPE,
    ACCOUNT_SIGN,
    ACCOUNT_TYPES,
    convert_amount_sql,
    day_versions,
    days,
    marts,
    opening,
    total,
    turnover,
    valid_on_sql,
)
from tallyhouse.plans.loading_sql import loaded
from tallyhouse.sources.extracts import POSTING_EXTRACT

ACCOUNT_TURNOVER = f"WITH {turnover('2018-01-15', '2018-01-15')} SELECT * FROM turnover"

ACCOUNT_TURNOVER_RANGE = (
    f"WITH {turnover('2018-01-01', '2018-01-31')} SELECT * FROM turnover"
)

DATABASE_ROUND_TRIP = ACCOUNT_TURNOVER_RANGE

OPENING_BALANCE = f"WITH {opening()} SELECT * FROM opening"

ACCOUNT_BALANCE = f"""
WITH {turnover("2018-01-01", "2018-01-01")}, {opening()}
SELECT DATE '2018-01-01' AS on_date, account_rk,
       (coalesce(o.balance_out, 0)
           + {total(f"{ACCOUNT_SIGN} * (debet_amount - credit_amount)")})::{MONEY_TYPE} AS balance_out,
       (coalesce(o.balance_out_rub, 0)
           + {total(f"{ACCOUNT_SIGN} * (debet_amount_rub - credit_amount_rub)")})::{MONEY_TYPE}
           AS balance_out_rub
FROM md_account_d a LEFT JOIN opening o USING (account_rk) LEFT JOIN turnover USING (account_rk)
WHERE char_type IN {ACCOUNT_TYPES} AND {valid_on_sql("DATE '2018-01-01'")}
GROUP BY account_rk, char_type, o.balance_out, o.balance_out_rub
"""

ACCOUNT_BALANCE_RANGE = f"WITH RECURSIVE {marts('2018-01-31')} SELECT * FROM balances"

FILL_DAILY_MARTS = f"""
WITH RECURSIVE {marts("2018-01-31")}
SELECT *, format('Wrote {{}} for {{}}: {{}} rows', step, on_date, row_count) AS specification
FROM (
    SELECT 'turnover' AS step, on_date, count(account_rk) AS row_count
    FROM {days("2018-01-01", "2018-01-31")} LEFT JOIN turnover USING (on_date) GROUP BY ALL
    UNION ALL
    SELECT 'opening', DATE '2017-12-31', count(*) FROM opening
    UNION ALL
    SELECT 'balance', on_date, count(account_rk)
    FROM {days("2018-01-01", "2018-01-31")} LEFT JOIN balances USING (on_date) GROUP BY ALL
)
"""

DAILY_MARTS_RESUME = f"""
WITH RECURSIVE {marts("2018-01-31")}
SELECT *, if(on_date <= '2018-01-15', 1, 2) AS run_no FROM (FROM opening UNION ALL FROM balances)
"""

REPLACE_TURNOVER_SLICE = f"""
WITH {loaded(POSTING_EXTRACT)},
spliced AS (
    SELECT * FROM loaded_ft_posting_f WHERE oper_date <= '2018-01-31'
    UNION ALL BY NAME
    SELECT * FROM ft_posting_f WHERE oper_date > '2018-01-31'
),
{turnover("2018-01-01", "2018-03-31", postings="spliced")}
SELECT * FROM turnover
"""

LATE_POSTING_RESTATEMENT = f"""
WITH early_ft_posting_f AS (
    FROM ft_posting_f WHERE arrived_at IS NULL OR arrived_at < '2018-02-01'
),
early_ft_balance_f AS (FROM ft_balance_f),
early_md_account_d AS (FROM md_account_d),
early_md_exchange_rate_d AS (FROM md_exchange_rate_d)
SELECT on_date, account_rk, o.balance_out AS old_balance_out, n.balance_out AS new_balance_out,
       o.balance_out_rub AS old_balance_out_rub, n.balance_out_rub AS new_balance_out_rub
FROM (WITH RECURSIVE {marts("2018-01-31", "early_")} FROM balances) o
JOIN ({ACCOUNT_BALANCE_RANGE}) n USING (on_date, account_rk)
WHERE o.balance_out != n.balance_out OR o.balance_out_rub != n.balance_out_rub
"""

TURNOVER_POINT_IN_TIME = f"""
WITH {day_versions()}
SELECT oper_date AS on_date, account_rk, currency_code, rate,
       credit_amount, {convert_amount_sql("credit_amount", "rate")} AS credit_amount_rub,
       debet_amount, {convert_amount_sql("debet_amount", "rate")} AS debet_amount_rub
FROM (
    SELECT oper_date, account_rk, {total("amount", "side = 'C'")} AS credit_amount,
           {total("amount", "side = 'D'")} AS debet_amount
    FROM legs GROUP BY ALL
)
LEFT JOIN day_versions USING (oper_date, account_rk)
"""

TURNOVER_MISSTATEMENT = f"""
WITH {turnover("2018-01-01", "2018-03-31")},
booked AS (
    SELECT on_date, account_rk, count(*) AS copies, sum(credit_amount_rub + debet_amount_rub) AS rub
    FROM turnover GROUP BY ALL
)
SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk, count(*) AS days,
       sum(copies - 1)::BIGINT AS repeated_rows,
       {total("rub - credit_amount_rub - debet_amount_rub")} AS overstated_rub
FROM booked JOIN ({TURNOVER_POINT_IN_TIME}) USING (on_date, account_rk)
WHERE rub != credit_amount_rub + debet_amount_rub GROUP BY ALL
"""

AMBIGUOUS_ACCOUNTS = f"WITH RECURSIVE {marts('2018-01-31')} SELECT * FROM ambiguous"
