"""DuckDB reference queries for the payment network plans."""

from tallyhouse.plans.common_sql import customers

_CUSTOMER_PAYMENTS_CTES = f"""{customers()},
paid AS (
    SELECT debet_account_rk AS payer, credit_account_rk AS payee, oper_date, debet_amount
    FROM ft_posting_f WHERE payer IN (FROM customers) AND payee IN (FROM customers)
)"""

CIRCULAR_FLOWS = """
WITH pays AS (
    SELECT oper_date, debet_account_rk AS payer, credit_account_rk AS payee, count(*) AS n
    FROM ft_posting_f WHERE debet_account_rk != credit_account_rk GROUP BY ALL
)
SELECT a.oper_date, a.payer AS account_a, b.payer AS account_b, c.payer AS account_c,
       a.n + b.n + c.n AS postings
FROM pays a
JOIN pays b ON b.oper_date = a.oper_date AND b.payer = a.payee
JOIN pays c ON c.oper_date = a.oper_date AND c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
"""

CUSTOMER_GROUPS = f"""
WITH RECURSIVE {_CUSTOMER_PAYMENTS_CTES},
links AS MATERIALIZED (SELECT payer, payee FROM paid UNION SELECT payee, payer FROM paid),
lowest (account_rk, group_rk) USING KEY (account_rk) AS (
    SELECT account_rk, account_rk FROM customers
    UNION ALL
    SELECT payee, min(told.group_rk)
    FROM lowest told JOIN links ON payer = told.account_rk
    JOIN recurring.lowest known ON known.account_rk = payee
    WHERE told.group_rk < known.group_rk GROUP BY payee
)
SELECT *, count(*) OVER (PARTITION BY group_rk) AS group_size FROM lowest
"""

ACCOUNT_FLOW_RANK = """
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT debet_account_rk AS payer, credit_account_rk AS payee,
           count(*) / sum(count(*)) OVER (PARTITION BY debet_account_rk) AS share
    FROM ft_posting_f WHERE debet_account_rk != credit_account_rk GROUP BY 1, 2
),
nodes AS MATERIALIZED (
    SELECT account_rk, account_rk NOT IN (SELECT payer FROM shares) AS is_sink,
           count(*) OVER () AS n
    FROM (SELECT payer AS account_rk FROM shares UNION SELECT payee FROM shares)
),
scores AS (
    SELECT 0 AS step, account_rk, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, account_rk,
           0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + sum(if(is_sink, score, 0)) OVER () / n)
    FROM scores JOIN nodes USING (account_rk) LEFT JOIN (
        SELECT payee AS account_rk, sum(score * share) AS inflow
        FROM scores JOIN shares ON payer = account_rk GROUP BY payee
    ) USING (account_rk)
    WHERE step < 20
)
SELECT account_rk, score FROM scores WHERE step = 20
"""

LOAN_FUNDS_TRACING = f"""
WITH RECURSIVE {_CUSTOMER_PAYMENTS_CTES},
borrowed AS (
    SELECT account_rk, deal_start_date FROM rd_deal_info JOIN customers USING (account_rk)
    WHERE deal_start_date >= '2018-01-01'
),
reached (account_rk, reached_on) AS (
    FROM borrowed
    UNION
    SELECT payee, oper_date FROM reached JOIN paid ON payer = account_rk
    WHERE oper_date >= reached_on AND debet_amount > 0
)
SELECT account_rk, min(reached_on) AS reached_on,
       account_rk IN (SELECT account_rk FROM borrowed) AS is_borrower
FROM reached GROUP BY account_rk
"""
