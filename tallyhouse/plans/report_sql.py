"""DuckDB reference queries for the expected output of the trial balance plans."""

from tallyhouse.plans.common_sql import (
    MEASURES,
    MONEY_TYPE,
    ACCOUNT_SIGN,
    balances,
    legs,
    monthly_report_ctes,
    prefix_number_sql,
    report,
    total,
    turnover,
)
from tallyhouse.plans.loading_sql import LOADED_DETAIL_LAYER_CTES
from tallyhouse.tables import DETAIL_TABLES

_TOTAL_AGGREGATES = ", ".join(
    f"{total(f'{measure}_total')} AS {measure}_total" for measure in MEASURES
)
_DELTA_COLUMNS = ", ".join(
    f"(coalesce(n.{measure}_total, 0) - coalesce(o.{measure}_total, 0))::{MONEY_TYPE} AS {measure}_delta"
    for measure in MEASURES
)


def _ledger_totals_sql(table_prefix: str) -> str:
    return f"""
    WITH RECURSIVE {report(source=table_prefix)}
    SELECT ledger_account, {_TOTAL_AGGREGATES} FROM prefixes
    WHERE ledger_account IN (SELECT ledger_account FROM {table_prefix}md_ledger_account_s) GROUP BY 1"""


TRIAL_BALANCE = f"WITH RECURSIVE {report()} SELECT * FROM report"

TRIAL_BALANCE_QUARTER = f"WITH RECURSIVE {report('2018-03-31')} SELECT * FROM report"

_EXPORT_SELECT = """SELECT * REPLACE (
    nullif(chapter, '') AS chapter, nullif(characteristic, '') AS characteristic
) FROM report"""

REPORT_EXPORT = f"WITH RECURSIVE {report()} {_EXPORT_SELECT}"

REPORT_IMPORT = f"WITH RECURSIVE {report()} {_EXPORT_SELECT} UNION ALL {_EXPORT_SELECT}"

MONTH_END_CLOSE = f"WITH RECURSIVE {LOADED_DETAIL_LAYER_CTES}, {report(source='loaded_')} {_EXPORT_SELECT}"

_LOADED_TABLE_CTES = ", ".join(
    f"{table.name} AS (FROM loaded_{table.name})" for table in DETAIL_TABLES
)

# The middle WITH clause aliases January's results so the same CTEs can be redefined for February.
NEXT_MONTH_CLOSE = f"""
{MONTH_END_CLOSE} UNION ALL FROM (
    WITH {_LOADED_TABLE_CTES}, extract_lines AS (FROM next_extract_lines),
    january_turnover AS (FROM turnover),
    carried AS (FROM balances WHERE on_date = '2018-01-31')
    FROM (
        WITH RECURSIVE {LOADED_DETAIL_LAYER_CTES}, {turnover("2018-02-01", "2018-02-28", "loaded_")},
        {balances("2018-02-01", "2018-02-28", "loaded_", brought_forward="carried")},
        balance_mart AS (FROM carried UNION ALL FROM balances),
        both_months AS (FROM january_turnover UNION ALL FROM turnover),
        {monthly_report_ctes("2018-02-01", "2018-02-28", "loaded_", turnover_mart="both_months")}
        {_EXPORT_SELECT}
    )
)
"""

LEDGER_COVERAGE = f"""
SELECT count(DISTINCT prefix) AS prefixes_in_use,
       count(DISTINCT ledger_account) AS ledger_accounts_defined,
       count(DISTINCT prefix) FILTER (ledger_account IS NULL) AS prefixes_unlisted,
       count(DISTINCT ledger_account) FILTER (prefix IS NULL) AS ledger_accounts_unused
FROM (SELECT left(account_number, 5) AS prefix FROM md_account_d)
FULL JOIN md_ledger_account_s ON ledger_account = {prefix_number_sql("prefix")}
"""

TRIAL_BALANCE_ROLLUP = f"""
WITH RECURSIVE {report()},
placed AS (
    FROM prefixes JOIN md_ledger_account_s USING (ledger_account)
    QUALIFY start_date = max(start_date) OVER (PARTITION BY prefix)
)
SELECT level, characteristic, if(depth > 1, chapter, NULL) AS chapter,
       if(depth > 2, section_number, NULL) AS section_number,
       if(depth > 3, ledger1_account, NULL) AS ledger1_account,
       count(*) AS ledger_accounts, {_TOTAL_AGGREGATES}
FROM placed, (VALUES ('total', 1), ('chapter', 2), ('section', 3), ('ledger1', 4)) t(level, depth)
GROUP BY 1, 2, 3, 4, 5
"""

TRIAL_BALANCE_CHECK = f"""
WITH RECURSIVE {report()}
SELECT ledger_account, characteristic, balance_out_total,
       (balance_in_total + {ACCOUNT_SIGN} * (turn_deb_total - turn_cre_total))::{MONEY_TYPE}
           AS expected_out_total,
       (balance_out_total - expected_out_total)::{MONEY_TYPE} AS difference,
       if(difference IS NULL, 'unchecked', if(difference = 0, 'ok', 'off')) AS status
FROM (SELECT *, characteristic AS char_type FROM report)
"""

TRIAL_BALANCE_BREAKS = f"""
WITH RECURSIVE {report()}
SELECT ledger_account, char_type AS characteristic, account_rk, count(*) AS versions,
       bool_or(own_type != char_type) AS other_type,
       ({total("balance_out")} - {total("balance_in")}
           - {ACCOUNT_SIGN} * ({total("turn_deb")} - {total("turn_cre")}))::{MONEY_TYPE} AS difference
FROM covering
JOIN (SELECT DISTINCT ledger_account, characteristic AS char_type FROM md_ledger_account_s)
    ON ledger_account = {prefix_number_sql("prefix")}
GROUP BY 1, 2, 3 HAVING difference != 0
"""

REPORT_OMITTED_ACCOUNTS = f"""
WITH {legs()},
january AS (FROM legs WHERE oper_date BETWEEN '2018-01-01' AND '2018-01-31'),
covering AS (
    FROM md_account_d
    WHERE data_actual_date <= '2018-01-01' AND data_actual_end_date >= '2018-01-31'
),
listed AS (
    FROM covering
    JOIN md_ledger_account_s ON ledger_account = {prefix_number_sql("left(account_number, 5)")}
)
SELECT account_rk,
       CASE WHEN account_rk NOT IN (SELECT account_rk FROM md_account_d) THEN 'unknown_account'
            WHEN account_rk NOT IN (SELECT account_rk FROM covering) THEN 'not_valid_throughout'
            ELSE 'unlisted_ledger' END AS reason,
       (SELECT count(*) FROM january j WHERE j.account_rk = s.account_rk) AS january_legs,
       account_rk IN (SELECT account_rk FROM ft_balance_f) AS has_snapshot
FROM (SELECT account_rk FROM january UNION SELECT account_rk FROM ft_balance_f) s
WHERE account_rk NOT IN (SELECT account_rk FROM listed)
"""

REPORT_RESTATEMENT = f"""
WITH {LOADED_DETAIL_LAYER_CTES}
SELECT coalesce(o.ledger_account, n.ledger_account)::VARCHAR AS ledger_account,
       CASE WHEN o.ledger_account IS NULL THEN 'added'
            WHEN n.ledger_account IS NULL THEN 'removed' ELSE 'changed' END AS change,
       {_DELTA_COLUMNS}
FROM ({_ledger_totals_sql("")}) o
FULL JOIN ({_ledger_totals_sql("loaded_")}) n ON n.ledger_account = o.ledger_account
WHERE o IS DISTINCT FROM n
"""
