"""DuckDB reference queries for the streaming plans' final output, run over the full input table."""

from tallyhouse.plans.common_sql import (
    MONEY_TYPE,
    POSTING_COLUMNS,
    customers,
    legs,
    positions,
    total,
    turnover,
)
from tallyhouse.plans.history_sql import HISTORY_WITH_LAG_LEAD
from tallyhouse.plans.loading_sql import loaded
from tallyhouse.sources.extracts import ACCOUNT_EXTRACT, POSTING_EXTRACT

STREAM_POSTING_INGEST = (
    f"WITH {loaded(POSTING_EXTRACT)} SELECT * FROM good_ft_posting_f"
)

STREAM_ACCOUNT_UPSERT = f"""
WITH {loaded(ACCOUNT_EXTRACT)}
SELECT *, (
    SELECT max(line_no) FROM good_md_account_d g
    WHERE g.account_rk = a.account_rk AND g.data_actual_date = a.data_actual_date
) AS line_no
FROM loaded_md_account_d a
"""

STREAM_POSTING_DEDUP = f"SELECT DISTINCT {POSTING_COLUMNS} FROM ft_posting_f"

STREAM_HISTORY_REPAIR = f"""
SELECT * EXCLUDE (previous_out, next_in),
       coalesce(previous_out, account_in_sum) AS corrected_account_in_sum
FROM {HISTORY_WITH_LAG_LEAD}
"""

STREAM_ACCOUNT_TURNOVER = (
    f"WITH {turnover('0001-01-01', '9999-12-31')} SELECT * FROM turnover"
)

STREAM_ACCOUNT_BALANCE = f"""
WITH {legs()}, {positions()}
SELECT account_rk, count(*) AS legs, max(oper_date) AS last_oper_date,
       (opening + sign * ({total("amount", "side = 'D'")} - {total("amount", "side = 'C'")}))
           ::{MONEY_TYPE} AS balance_out
FROM legs LEFT JOIN positions USING (account_rk)
WHERE oper_date >= '2018-01-01' GROUP BY account_rk, opening, sign
"""

STREAM_LATE_POSTINGS = """
SELECT arrival_date, count(*) AS postings, count(late_from) AS late_postings,
       (arrival_date - min(late_from))::INT AS max_delay_days, min(late_from) AS rerun_from
FROM (
    SELECT arrived_at::DATE AS arrival_date,
           if(arrival_date > oper_date, oper_date, NULL) AS late_from
    FROM ft_posting_f
)
GROUP BY arrival_date
"""

STREAM_VELOCITY_ALERTS = f"""
WITH {customers()}
SELECT debet_account_rk AS account_rk,
       time_bucket(INTERVAL 30 MINUTE, arrived_at) - to_minutes(earlier) AS window_start,
       count(*) AS postings, {total("p.debet_amount")} AS debet_amount
FROM ft_posting_f p, (VALUES (0), (30)) t(earlier)
WHERE arrived_at IS NOT NULL AND debet_account_rk IN (FROM customers)
GROUP BY 1, 2 HAVING count(*) >= 10
"""

STREAM_REVERSAL_ALERTS = """
SELECT DISTINCT x.* EXCLUDE (oper_date), y.arrived_at AS reversed_at
FROM (SELECT DISTINCT * FROM ft_posting_f) x JOIN (SELECT DISTINCT * FROM ft_posting_f) y
    ON y.debet_account_rk = x.credit_account_rk AND y.debet_amount = x.credit_amount
   AND y.credit_account_rk = x.debet_account_rk AND y.credit_amount = x.debet_amount
WHERE x.credit_account_rk != x.debet_account_rk
  AND y.arrived_at > x.arrived_at AND y.arrived_at <= x.arrived_at + INTERVAL 24 HOUR
"""
