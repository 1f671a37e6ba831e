"""DuckDB reference SQL for the account plans."""

from tallyhouse.plans.common_sql import (
    ROUBLE_CODES,
    legs,
    prefix_number_sql,
    valid_on_sql,
)

_VALID_VERSIONS_CTE = (
    "sound AS (FROM md_account_d WHERE data_actual_date <= data_actual_end_date)"
)
_ATTRIBUTE_COLUMNS = "account_number, char_type, currency_rk, currency_code"

ACCOUNT_SOURCE_COVERAGE = f"""
WITH {legs()}
SELECT s.account_rk, count(*) FILTER (side = 'C') AS credit_legs,
       count(*) FILTER (side = 'D') AS debet_legs,
       (SELECT count(*) FROM ft_balance_f b WHERE b.account_rk = s.account_rk) AS snapshot_rows,
       (SELECT count(*) FROM md_account_d a WHERE a.account_rk = s.account_rk) AS versions,
       min(oper_date) AS first_oper_date, max(oper_date) AS last_oper_date
FROM (
    SELECT account_rk FROM legs
    UNION SELECT account_rk FROM ft_balance_f
    UNION SELECT account_rk FROM md_account_d
) s
LEFT JOIN legs l ON l.account_rk = s.account_rk
GROUP BY s.account_rk
"""

ACCOUNT_REGISTER_AS_OF = f"""
WITH ledgers AS (
    FROM md_ledger_account_s
    WHERE start_date <= '2018-01-15' AND (end_date IS NULL OR end_date >= '2018-01-15')
    QUALIFY start_date = max(start_date) OVER (PARTITION BY ledger_account)
)
SELECT account_rk, data_actual_date, account_number, char_type,
       if(currency_code IN {ROUBLE_CODES}, 'rub', 'val') AS currency_class,
       data_actual_date <= '2018-01-01' AND data_actual_end_date >= '2018-01-31' AS covers_month,
       ledger_account, ledger_account_name
FROM md_account_d a
LEFT JOIN ledgers ON ledger_account = {prefix_number_sql("left(account_number, 5)")}
WHERE {valid_on_sql("DATE '2018-01-15'")}
"""

ACCOUNT_VERSION_AUDIT = f"""
WITH {_VALID_VERSIONS_CTE},
reached AS (
    SELECT v.*, (
        SELECT max(e.data_actual_end_date) FROM sound e
        WHERE e.account_rk = v.account_rk AND e.data_actual_date < v.data_actual_date
    ) AS reach
    FROM sound v
)
SELECT account_rk, data_actual_date, 'inverted' AS issue, data_actual_date AS from_date,
       data_actual_end_date AS to_date
FROM md_account_d WHERE data_actual_end_date < data_actual_date
UNION ALL
SELECT account_rk, data_actual_date, 'overlap', data_actual_date, least(reach, data_actual_end_date)
FROM reached WHERE data_actual_date <= reach
UNION ALL
SELECT account_rk, data_actual_date, 'gap', reach + 1, data_actual_date - 1
FROM reached WHERE data_actual_date > reach + 1
"""

ACCOUNT_VERSION_COMPACTION = f"""
WITH {_VALID_VERSIONS_CTE},
cuts AS (
    SELECT account_rk, cut, lead(cut) OVER (PARTITION BY account_rk ORDER BY cut) AS next_cut,
           row_number() OVER (PARTITION BY account_rk ORDER BY cut) AS cut_no
    FROM (
        SELECT account_rk, data_actual_date AS cut FROM sound
        UNION SELECT account_rk, data_actual_end_date + 1 FROM sound
    )
),
pieces AS (
    FROM cuts JOIN sound a USING (account_rk) WHERE {valid_on_sql("cut")}
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk, cut)
)
SELECT min(cut) AS data_actual_date, max(next_cut) - 1 AS data_actual_end_date, account_rk, {_ATTRIBUTE_COLUMNS}
FROM (
    SELECT *, cut_no - row_number() OVER (PARTITION BY account_rk, {_ATTRIBUTE_COLUMNS} ORDER BY cut) AS island
    FROM pieces
)
GROUP BY account_rk, {_ATTRIBUTE_COLUMNS}, island
"""

POSTINGS_OUTSIDE_VALIDITY = f"""
WITH {legs()}, {_VALID_VERSIONS_CTE},
stray AS (
    SELECT account_rk, oper_date, any_value(n) AS n,
           CASE WHEN count(data_actual_date) = 0 THEN 'unknown'
                WHEN bool_and(data_actual_date > oper_date) THEN 'not_yet_open'
                WHEN bool_and(data_actual_end_date < oper_date) THEN 'closed'
                ELSE 'gap' END AS reason
    FROM (SELECT account_rk, oper_date, count(*) AS n FROM legs GROUP BY ALL)
    LEFT JOIN sound a USING (account_rk)
    GROUP BY 1, 2 HAVING count(*) FILTER ({valid_on_sql("oper_date")}) = 0
)
SELECT account_rk, reason, sum(n)::BIGINT AS legs, min(oper_date) AS first_oper_date,
       max(oper_date) AS last_oper_date
FROM stray GROUP BY ALL
"""

DORMANT_ACCOUNTS = f"""
WITH {legs()}
SELECT *, (DATE '2018-03-31' - last_oper_date)::INT AS idle_days
FROM (
    SELECT account_rk, account_number, (
        SELECT max(oper_date) FROM legs l
        WHERE l.account_rk = a.account_rk AND oper_date <= '2018-03-31'
    ) AS last_oper_date
    FROM md_account_d a WHERE {valid_on_sql("DATE '2018-03-31'")}
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk)
)
WHERE idle_days IS NULL OR idle_days >= 60
"""
