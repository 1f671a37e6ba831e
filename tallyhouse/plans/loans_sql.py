"""DuckDB reference queries for the loan plans."""

from tallyhouse.plans.common_sql import days, total
from tallyhouse.plans.loading_sql import loaded
from tallyhouse.sources.extracts import DEAL_EXTRACT, PRODUCT_EXTRACT
from tallyhouse.tables import LOAN_HOLIDAYS, LOAN_MART

_HOLIDAYS_CTE = """
pauses AS (
    SELECT deal_rk, loan_holiday_start_date AS starts, max(loan_holiday_type_cd) AS kind,
           max(loan_holiday_fact_finish_date) AS finished_on,
           coalesce(finished_on, max(loan_holiday_finish_date)) AS ends,
           max(loan_holiday_last_possible_date) AS allowed,
           bool_or(loan_holiday_finish_flg) AS by_borrower
    FROM rd_loan_holiday WHERE deal_rk IS NOT NULL AND loan_holiday_start_date IS NOT NULL
    GROUP BY 1, 2
)"""

_TERMS_TIEBREAK_ORDER = "deal_sum DESC NULLS LAST, product_rk DESC NULLS LAST, department_rk DESC NULLS LAST"


def _loan_mart_sql(table_prefix: str) -> str:
    column_exprs = {
        **{
            column: f"h.{column}"
            for column in LOAN_HOLIDAYS.columns
            if column != "deal_rk"
        },
        "product_name": "p.product_name",
        "deal_number": "d.deal_num AS deal_number",
    }
    return f"""
    SELECT {", ".join(column_exprs.get(column, f"d.{column}") for column in LOAN_MART.columns)}
    FROM {table_prefix}rd_deal_info d
    LEFT JOIN rd_loan_holiday h USING (deal_rk, effective_from_date)
    LEFT JOIN {table_prefix}rd_product p USING (product_rk, effective_from_date)"""


def active_deals_ctes(dates_relation: str) -> str:
    return f"""{_HOLIDAYS_CTE},
in_force AS (
    SELECT on_date, d.*, EXISTS (
        FROM pauses h
        WHERE h.deal_rk = d.deal_rk AND starts <= on_date AND (ends IS NULL OR ends >= on_date)
    ) AS on_holiday
    FROM {dates_relation} JOIN rd_deal_info d
        ON on_date BETWEEN effective_from_date AND coalesce(effective_to_date, '9999-12-31')
    WHERE deal_rk IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY on_date, deal_rk ORDER BY effective_from_date DESC, {_TERMS_TIEBREAK_ORDER}
    ) = 1
)"""


LOAN_HOLIDAY_INFO = _loan_mart_sql("")

RELOAD_LOAN_MART = f"WITH {loaded(DEAL_EXTRACT)}, {loaded(PRODUCT_EXTRACT)} {_loan_mart_sql('loaded_')}"

LOAN_SOURCE_GAPS = """
SELECT effective_from_date, count(*) FILTER (kind = 'deal') AS deal_rows,
       count(*) FILTER (kind = 'holiday') AS holiday_rows,
       count(*) FILTER (kind = 'product') AS product_rows,
       count(*) FILTER (kind = 'lone deal') AS deals_without_product,
       count(*) FILTER (kind = 'lone holiday') AS holidays_without_deal
FROM (
    SELECT effective_from_date, 'deal' AS kind FROM rd_deal_info
    UNION ALL SELECT effective_from_date, 'holiday' FROM rd_loan_holiday
    UNION ALL SELECT effective_from_date, 'product' FROM rd_product
    UNION ALL SELECT effective_from_date, 'lone deal'
        FROM rd_deal_info ANTI JOIN rd_product USING (product_rk, effective_from_date)
    UNION ALL SELECT effective_from_date, 'lone holiday'
        FROM rd_loan_holiday ANTI JOIN rd_deal_info USING (deal_rk, effective_from_date)
)
GROUP BY 1
"""

LOAN_PORTFOLIO_AS_OF = f"""
WITH {active_deals_ctes(days("2018-03-15", "2018-03-15"))}
SELECT deal_rk, effective_from_date, department_rk, product_rk, (
           SELECT product_name FROM rd_product p
           WHERE p.product_rk = d.product_rk AND p.effective_from_date <= on_date
             AND (p.effective_to_date IS NULL OR p.effective_to_date >= on_date)
           ORDER BY p.effective_from_date DESC, product_name DESC NULLS LAST LIMIT 1
       ) AS product_name, deal_sum, on_holiday
FROM in_force d
"""

LOAN_HOLIDAY_EXPOSURE = f"""
WITH month_ends AS (FROM {days("2016-01-01", "2018-03-31")} WHERE on_date = last_day(on_date)),
{active_deals_ctes("month_ends")}
SELECT on_date AS month_end, department_rk, count(*) AS deals, {total("d.deal_sum")} AS deal_sum,
       count(*) FILTER (on_holiday) AS holiday_deals,
       {total("d.deal_sum", "on_holiday")} AS holiday_sum
FROM in_force d GROUP BY ALL
"""

LOAN_HOLIDAY_BREACHES = f"""
WITH {_HOLIDAYS_CTE}
SELECT deal_rk, starts AS loan_holiday_start_date, breach FROM (
    SELECT *, 'ends_before_start' AS breach FROM pauses WHERE ends < starts
    UNION ALL SELECT *, 'past_limit' FROM pauses WHERE ends > allowed
    UNION ALL SELECT *, 'unknown_deal' FROM pauses ANTI JOIN rd_deal_info USING (deal_rk)
    UNION ALL SELECT *, 'before_deal' FROM pauses h
        WHERE starts < (SELECT min(deal_start_date) FROM rd_deal_info d WHERE d.deal_rk = h.deal_rk)
    UNION ALL SELECT *, 'overlap' FROM pauses h WHERE EXISTS (
        FROM pauses e WHERE e.deal_rk = h.deal_rk AND e.starts < h.starts AND e.ends >= h.starts
    )
)
"""

LOAN_HOLIDAY_DURATIONS = f"""
WITH {_HOLIDAYS_CTE}
SELECT kind AS loan_holiday_type_cd, date_trunc('quarter', starts)::DATE AS quarter_start,
       count(*) AS holidays, count(lasted) AS finished,
       count(*) FILTER (by_borrower) AS ended_by_borrower,
       list(lasted ORDER BY lasted NULLS LAST)[(count(lasted) + 1) // 2] AS median_days,
       list(lasted ORDER BY lasted NULLS LAST)[(9 * count(lasted) + 9) // 10] AS p90_days
FROM (SELECT *, if(finished_on >= starts, finished_on - starts, NULL)::INT AS lasted FROM pauses)
GROUP BY 1, 2
"""

DEAL_CHANGES = f"""
WITH versions AS (
    FROM rd_deal_info WHERE deal_rk IS NOT NULL AND effective_from_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY deal_rk, effective_from_date ORDER BY {_TERMS_TIEBREAK_ORDER}
    ) = 1
)
SELECT n.deal_rk, n.effective_from_date, o.deal_sum AS old_deal_sum, n.deal_sum AS new_deal_sum,
       o.product_rk AS old_product_rk, n.product_rk AS new_product_rk,
       o.department_rk AS old_department_rk, n.department_rk AS new_department_rk
FROM versions n
ASOF JOIN versions o ON o.deal_rk = n.deal_rk AND n.effective_from_date > o.effective_from_date
WHERE o.deal_sum IS DISTINCT FROM n.deal_sum OR o.product_rk IS DISTINCT FROM n.product_rk
   OR o.department_rk IS DISTINCT FROM n.department_rk
"""
