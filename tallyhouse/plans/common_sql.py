"""Accounting rules as DuckDB common table expressions (CTEs), shared by the reference SQL.

Each CTE builder returns comma-separated CTEs to place after ``WITH``. They favour simplicity, using
day-by-day recursion and correlated subqueries, and share no logic with the Spark code.
"""

from __future__ import annotations

from tallyhouse.functions.accounts import ACTIVE, PASSIVE

MONEY_TYPE = "DECIMAL(23,8)"
ROUBLE_CODES = "('810', '643')"
ACCOUNT_TYPES = f"('{ACTIVE}', '{PASSIVE}')"
ACCOUNT_SIGN = f"CASE char_type WHEN '{ACTIVE}' THEN 1 WHEN '{PASSIVE}' THEN -1 END"
POSTING_COLUMNS = (
    "oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount"
)
MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")


def convert_amount_sql(amount: str, rate: str) -> str:
    return f"round(({amount})::{MONEY_TYPE} * ({rate})::DECIMAL(14,8), 8)::{MONEY_TYPE}"


def total(amount: str, condition: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::{MONEY_TYPE}"


def valid_on_sql(day: str, alias: str = "a") -> str:
    return f"{day} BETWEEN {alias}.data_actual_date AND {alias}.data_actual_end_date"


def days(first: str, last: str) -> str:
    series = f"generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)"
    return f"(SELECT unnest({series})::DATE AS on_date)"


def prefix_number_sql(prefix: str) -> str:
    return f"CASE WHEN regexp_full_match({prefix}, '[0-9]+') THEN try_cast({prefix} AS BIGINT) END"


def latest_rate_sql(currency: str, day: str, value_col: str = "reduced_cource") -> str:
    return f"""(
        SELECT arg_max(r.{value_col}, r.data_actual_date) FROM md_exchange_rate_d r
        WHERE r.currency_rk = {currency} AND r.data_actual_date <= {day}
          AND r.reduced_cource IS NOT NULL
    )"""


def legs(postings: str = "ft_posting_f", carried: str = "oper_date") -> str:
    return f"""
legs AS (
    SELECT {carried}, 'C' AS side, credit_account_rk AS account_rk, credit_amount AS amount,
           debet_account_rk AS other_account_rk
    FROM {postings}
    UNION ALL
    SELECT {carried}, 'D', debet_account_rk, debet_amount, credit_account_rk FROM {postings}
)"""


def turnover(first: str, last: str, source: str = "", postings: str = "") -> str:
    """Build the ``turnover`` CTE from the detail tables prefixed with ``source``."""
    return f"""{legs(postings or f"{source}ft_posting_f")},
totals AS (
    SELECT oper_date AS on_date, account_rk,
           {total("amount", "side = 'C'")} AS credit_amount,
           {total("amount", "side = 'D'")} AS debet_amount
    FROM legs WHERE oper_date BETWEEN '{first}' AND '{last}' GROUP BY ALL
),
turnover AS (
    SELECT t.on_date, t.account_rk, credit_amount,
           {convert_amount_sql("credit_amount", "coalesce(reduced_cource, 1)")} AS credit_amount_rub,
           debet_amount,
           {convert_amount_sql("debet_amount", "coalesce(reduced_cource, 1)")} AS debet_amount_rub
    FROM totals t
    LEFT JOIN {source}md_account_d a ON a.account_rk = t.account_rk
    LEFT JOIN {source}md_exchange_rate_d r
        ON r.currency_rk = a.currency_rk AND {valid_on_sql("t.on_date", "r")}
)"""


def opening(source: str = "") -> str:
    return f"""
opening AS (
    SELECT DATE '2017-12-31' AS on_date, account_rk, balance_out,
           {convert_amount_sql("balance_out", "coalesce(reduced_cource, 1)")} AS balance_out_rub
    FROM {source}ft_balance_f b
    LEFT JOIN {source}md_exchange_rate_d r
        ON r.currency_rk = b.currency_rk AND {valid_on_sql("DATE '2017-12-31'", "r")}
)"""


def marts(last: str, source: str = "") -> str:
    """Build the ``turnover``, ``opening``, ``ambiguous`` and ``balances`` CTEs.

    Requires ``WITH RECURSIVE``.
    """
    first = "2018-01-01"
    return f"{turnover(first, last, source)}, {opening(source)}, {balances(first, last, source)}"


def balances(
    first: str, last: str, source: str, brought_forward: str = "opening"
) -> str:
    """Build the ``ambiguous`` and ``balances`` CTEs.

    Reads ``turnover``, ``opening`` and ``brought_forward``, which holds the closing balances of
    the day before ``first``.
    """
    return f"""
ambiguous AS (
    SELECT account_rk, 'several_openings' AS reason FROM opening GROUP BY 1 HAVING count(*) > 1
    UNION
    SELECT a.account_rk, 'conflicting_types'
    FROM {source}md_account_d a JOIN {source}md_account_d p ON p.account_rk = a.account_rk
    WHERE a.char_type = '{ACTIVE}' AND p.char_type = '{PASSIVE}'
      AND greatest(a.data_actual_date, p.data_actual_date)
          <= least(a.data_actual_end_date, p.data_actual_end_date)
),
open_days AS (
    SELECT on_date, account_rk, sum({ACCOUNT_SIGN})::INT AS weight
    FROM {days(first, last)} JOIN {source}md_account_d a ON {valid_on_sql("on_date")}
    WHERE char_type IN {ACCOUNT_TYPES} AND account_rk NOT IN (SELECT account_rk FROM ambiguous)
    GROUP BY ALL
),
movements AS MATERIALIZED (
    SELECT on_date, account_rk,
           {total("weight * (debet_amount - credit_amount)")} AS own,
           {total("weight * (debet_amount_rub - credit_amount_rub)")} AS rub
    FROM open_days LEFT JOIN turnover USING (on_date, account_rk) GROUP BY ALL
),
rolled AS (
    SELECT DATE '{first}' - 1 AS on_date, account_rk, balance_out, balance_out_rub
    FROM (SELECT DISTINCT account_rk FROM open_days) LEFT JOIN {brought_forward} USING (account_rk)
    UNION ALL
    SELECT p.on_date + 1, p.account_rk, (coalesce(balance_out, 0) + own)::{MONEY_TYPE},
           (coalesce(balance_out_rub, 0) + rub)::{MONEY_TYPE}
    FROM rolled p
    LEFT JOIN movements m ON m.account_rk = p.account_rk AND m.on_date = p.on_date + 1
    WHERE p.on_date < '{last}'
),
balances AS (SELECT * FROM rolled WHERE on_date >= '{first}' AND balance_out IS NOT NULL)"""


def report(last: str = "2018-01-31", source: str = "") -> str:
    """Build the mart CTEs, plus ``prefixes`` and ``report`` for each month up to ``last``."""
    balance_mart_cte = (
        "balance_mart AS (SELECT * FROM opening UNION ALL SELECT * FROM balances)"
    )
    return f"{marts(last, source)}, {balance_mart_cte}, {monthly_report_ctes('2018-01-01', last, source)}"


def monthly_report_ctes(
    first: str, last: str, source: str, turnover_mart: str = "turnover"
) -> str:
    """Build the ``prefixes`` and ``report`` CTEs from ``balance_mart`` and ``turnover_mart``."""
    currency_filters = (
        ("rub", "is_rouble"),
        ("val", "NOT is_rouble"),
        ("total", "true"),
    )
    amount_columns = ", ".join(
        f"{total(measure, condition)} AS {measure}_{suffix}"
        for measure in MEASURES
        for suffix, condition in currency_filters
    )
    return f"""
months AS (
    SELECT date_trunc('month', on_date)::DATE AS from_date, on_date AS to_date
    FROM {days(first, last)} WHERE on_date = last_day(on_date)
),
held AS (SELECT on_date, account_rk, sum(balance_out_rub) AS rub FROM balance_mart GROUP BY ALL),
moved AS (
    SELECT last_day(on_date) AS month_end, account_rk,
           sum(debet_amount_rub) AS turn_deb, sum(credit_amount_rub) AS turn_cre
    FROM {turnover_mart} GROUP BY ALL
),
covering AS (
    SELECT from_date, to_date, a.account_rk, left(account_number, 5) AS prefix,
           char_type AS own_type, currency_code IN {ROUBLE_CODES} AS is_rouble,
           i.rub AS balance_in, turn_deb, turn_cre, o.rub AS balance_out,
           m.account_rk IS NOT NULL OR a.account_rk NOT IN (SELECT account_rk FROM moved) AS shown
    FROM months
    JOIN {source}md_account_d a ON {valid_on_sql("from_date")} AND {valid_on_sql("to_date")}
    LEFT JOIN held i ON i.account_rk = a.account_rk AND i.on_date = from_date - 1
    LEFT JOIN held o ON o.account_rk = a.account_rk AND o.on_date = to_date
    LEFT JOIN moved m ON m.account_rk = a.account_rk AND m.month_end = to_date
),
prefixes AS (
    SELECT from_date, to_date, prefix, {prefix_number_sql("prefix")} AS ledger_account, {amount_columns}
    FROM covering GROUP BY from_date, to_date, prefix HAVING bool_or(shown)
),
report AS (
    SELECT from_date, to_date, chapter, p.ledger_account::VARCHAR AS ledger_account,
           characteristic, p.* EXCLUDE (from_date, to_date, prefix, ledger_account)
    FROM prefixes p JOIN {source}md_ledger_account_s l ON l.ledger_account = p.ledger_account
)"""


def day_versions() -> str:
    """Build ``legs`` and ``day_versions``, the version and rate per posted account and day."""
    return f"""{legs()},
chosen AS (
    SELECT d.oper_date, a.*, left(account_number, 5) AS ledger_prefix
    FROM (SELECT DISTINCT oper_date, account_rk FROM legs) d
    JOIN md_account_d a ON a.account_rk = d.account_rk AND {valid_on_sql("d.oper_date")}
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY d.oper_date, d.account_rk)
),
day_versions AS (
    SELECT c.*, CASE WHEN currency_code IN {ROUBLE_CODES} THEN 1
                     ELSE {latest_rate_sql("c.currency_rk", "c.oper_date")} END::DECIMAL(14,8) AS rate
    FROM chosen c
)"""


def positions() -> str:
    """Build the ``positions`` CTE with each known account's latest sign and opening balance."""
    return f"""
positions AS (
    SELECT a.account_rk, {ACCOUNT_SIGN} AS sign, coalesce(balance_out, 0) AS opening
    FROM md_account_d a
    LEFT JOIN ft_balance_f b ON b.account_rk = a.account_rk AND b.on_date = '2017-12-31'
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY a.account_rk)
)"""


def customers() -> str:
    return "customers AS (SELECT DISTINCT account_rk FROM md_account_d WHERE account_number ^@ '4')"
