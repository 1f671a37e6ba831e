"""DuckDB reference queries for the posting plans."""

from tallyhouse.plans.common_sql import (
    MONEY_TYPE,
    POSTING_COLUMNS,
    convert_amount_sql,
    day_versions,
    days,
    latest_rate_sql,
    legs,
    positions,
    total,
    valid_on_sql,
)
from tallyhouse.plans.daily_marts_sql import TURNOVER_POINT_IN_TIME

_POSTINGS_WITH_ACCOUNT_VERSIONS = """
    ft_posting_f p
    LEFT JOIN day_versions d ON d.account_rk = debet_account_rk AND d.oper_date = p.oper_date
    LEFT JOIN day_versions c ON c.account_rk = credit_account_rk AND c.oper_date = p.oper_date
"""

DOUBLE_ENTRY_CHECK = f"""
WITH {day_versions()}
SELECT oper_date, count(*) AS postings, count(*) - count(debit - credit) AS unchecked,
       count(*) FILTER (abs(debit - credit) > 1) AS unbalanced,
       {total("debit", "credit IS NOT NULL")} AS debet_rub,
       {total("credit", "debit IS NOT NULL")} AS credit_rub
FROM (
    SELECT p.oper_date, {convert_amount_sql("debet_amount", "d.rate")} AS debit,
           {convert_amount_sql("credit_amount", "c.rate")} AS credit
    FROM {_POSTINGS_WITH_ACCOUNT_VERSIONS}
)
GROUP BY 1
"""

DUPLICATE_POSTINGS = f"""
SELECT {POSTING_COLUMNS}, count(*) AS copies, count(DISTINCT arrived_at) AS arrivals,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM ft_posting_f GROUP BY ALL HAVING count(*) >= 2
"""

REVERSAL_MATCHING = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY debet_account_rk, credit_account_rk, debet_amount, credit_amount
        ORDER BY oper_date
    ) AS pair_no
    FROM ft_posting_f
)
SELECT a.debet_account_rk AS account_a, a.credit_account_rk AS account_b,
       a.debet_amount AS amount_a, a.credit_amount AS amount_b, a.pair_no,
       a.oper_date AS a_debited_on, b.oper_date AS b_debited_on
FROM numbered a JOIN numbered b
    ON b.debet_account_rk = a.credit_account_rk AND b.credit_account_rk = a.debet_account_rk
   AND b.debet_amount = a.credit_amount AND b.credit_amount = a.debet_amount
   AND b.pair_no = a.pair_no
WHERE a.debet_account_rk < a.credit_account_rk
"""

TURNOVER_SPIKES = f"""
WITH daily AS (
    SELECT debet_account_rk AS account_rk, oper_date, {total("debet_amount")} AS paid
    FROM ft_posting_f GROUP BY ALL
)
SELECT d.account_rk, d.oper_date, d.paid AS debet_amount, count(*) AS history_days,
       {total("h.paid")} AS history_amount
FROM daily d JOIN daily h
    ON h.account_rk = d.account_rk AND h.oper_date BETWEEN d.oper_date - 28 AND d.oper_date - 1
GROUP BY 1, 2, 3
HAVING history_days >= 5 AND history_amount > 0 AND d.paid * history_days > 5 * history_amount
"""

RATE_CALENDAR = f"""
WITH {day_versions()},
calendar AS (
    SELECT c.currency_rk, on_date, count(r.currency_rk) AS matching_rates,
           CASE count(r.currency_rk) WHEN 0 THEN 'gap'
                WHEN 1 THEN if(max(reduced_cource) IS NULL, 'null_rate', 'ok')
                ELSE 'overlap' END AS status
    FROM (SELECT currency_rk FROM md_exchange_rate_d UNION SELECT currency_rk FROM md_account_d) c
    JOIN {days("2018-01-01", "2018-03-31")} ON true
    LEFT JOIN md_exchange_rate_d r ON r.currency_rk = c.currency_rk AND {valid_on_sql("on_date", "r")}
    GROUP BY 1, 2
)
SELECT *, {latest_rate_sql("c.currency_rk", "c.on_date")} AS carried_rate,
       {latest_rate_sql("c.currency_rk", "c.on_date", "data_actual_date")} AS carried_from,
       (SELECT count(*) FROM legs JOIN day_versions v USING (oper_date, account_rk)
        WHERE oper_date = c.on_date AND v.currency_rk = c.currency_rk) AS legs
FROM calendar c
"""

ACCOUNT_STATEMENT = f"""
WITH {legs(carried="oper_date, arrived_at")}, {positions()}
SELECT account_rk, row_number() OVER entries AS entry_no, oper_date, side, other_account_rk, amount,
       (opening + sign * sum(if(side = 'D', 1, -1) * coalesce(amount, 0)) OVER entries)::{MONEY_TYPE}
           AS running_balance
FROM legs LEFT JOIN positions USING (account_rk)
WHERE oper_date >= '2018-01-01'
WINDOW entries AS (
    PARTITION BY account_rk
    ORDER BY oper_date, arrived_at NULLS LAST, side, other_account_rk, amount NULLS LAST
    ROWS UNBOUNDED PRECEDING
)
"""

LEDGER_CORRESPONDENCE = f"""
WITH {day_versions()}
SELECT date_trunc('month', p.oper_date)::DATE AS month_start, d.ledger_prefix AS debet_prefix,
       c.ledger_prefix AS credit_prefix, d.currency_code AS debet_currency_code,
       count(*) AS postings, {total("p.debet_amount")} AS debet_amount
FROM {_POSTINGS_WITH_ACCOUNT_VERSIONS} GROUP BY ALL
"""

TOP_ACCOUNTS_PER_LEDGER = f"""
WITH {day_versions()},
monthly AS (
    SELECT date_trunc('month', on_date)::DATE AS month_start, ledger_prefix, t.account_rk,
           {total("credit_amount_rub + debet_amount_rub")} AS turnover_rub
    FROM ({TURNOVER_POINT_IN_TIME}) t
    JOIN day_versions v ON v.account_rk = t.account_rk AND v.oper_date = t.on_date
    WHERE t.rate IS NOT NULL GROUP BY ALL
)
SELECT month_start, ledger_prefix,
       (row_number() OVER (ledger ORDER BY turnover_rub DESC, account_rk))::INT AS place,
       account_rk, turnover_rub, (sum(turnover_rub) OVER ledger)::{MONEY_TYPE} AS ledger_turnover_rub
FROM monthly WINDOW ledger AS (PARTITION BY month_start, ledger_prefix) QUALIFY place <= 10
"""
