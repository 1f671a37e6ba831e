"""DuckDB reference queries for the individual load steps."""

from dataclasses import replace

from tallyhouse import tables
from tallyhouse.plans.accounts_sql import ACCOUNT_VERSION_COMPACTION
from tallyhouse.plans.common_sql import POSTING_COLUMNS
from tallyhouse.plans.loading_sql import (
    LOAD_DETAIL_LAYER,
    checked,
    decode_line_sql,
    loaded,
)
from tallyhouse.sources.extracts import (
    ACCOUNT_EXTRACT,
    ALL_EXTRACTS,
    DEAL_EXTRACT,
    DETAIL_EXTRACTS,
    POSTING_EXTRACT,
    SNAPSHOT_EXTRACT,
    ExtractSpec,
)


def _text_fields_sql(extract: ExtractSpec) -> str:
    select_list = ", ".join(
        f"text_{column} AS {column}" for column in extract.table.columns
    )
    return f"WITH {loaded(extract)} SELECT line_no, {select_list} FROM text_{extract.table.name}"


def _fields(*extracts: ExtractSpec) -> str:
    unpivot_sql = " UNION ALL ".join(
        f"SELECT '{extract.file_name}' AS file_name, line_no, "
        f"unnest({extract.table.columns}) AS column_name, "
        f"unnest([{', '.join(f'text_{column}' for column in extract.table.columns)}]) AS field "
        f"FROM text_{extract.table.name}"
        for extract in extracts
    )
    return f"WITH {', '.join(map(checked, extracts))} {unpivot_sql}"


CSV_SCAN = f"""
WITH {loaded(ACCOUNT_EXTRACT)},
places AS (SELECT line_no, row_number() OVER (ORDER BY line_no) AS place FROM split_md_account_d)
SELECT place AS line_no, g.* EXCLUDE (line_no) FROM good_md_account_d g JOIN places USING (line_no)
"""

CSV_SCAN_ENCODED = " UNION ALL ".join(
    f"SELECT file_name, line_no, {decode_line_sql(extract.encoding)} AS line "
    f"FROM extract_lines WHERE file_name = '{extract.file_name}'"
    for extract in ALL_EXTRACTS
)

LOWERCASE_COLUMNS = _text_fields_sql(ACCOUNT_EXTRACT)

REPLACE_JUNK = _fields(*(replace(extract, defaults={}) for extract in DETAIL_EXTRACTS))

CONFORM_TYPES = f"WITH {loaded(SNAPSHOT_EXTRACT)} SELECT * FROM good_ft_balance_f"

FILL_DEFAULTS = _fields(*DETAIL_EXTRACTS)

NORMALIZE_CODE = r"""
SELECT data_actual_date, account_rk, currency_code,
       CASE WHEN regexp_full_match(currency_code, ' *[+-]?\d+(\.\d+)? *')
            THEN trunc(currency_code::DOUBLE)::INT::VARCHAR END AS normalized_code
FROM md_account_d
"""

DROP_DUPLICATES = f"""
WITH {loaded(POSTING_EXTRACT)}
SELECT DISTINCT ON ({POSTING_COLUMNS}) {POSTING_COLUMNS}, line_no FROM good_ft_posting_f ORDER BY line_no
"""

UPSERT = (
    f"WITH {loaded(ACCOUNT_EXTRACT)} FROM loaded_md_account_d EXCEPT FROM md_account_d"
)

CSV_APPEND = (
    f"WITH {loaded(DEAL_EXTRACT)} SELECT * EXCLUDE (line_no) FROM good_rd_deal_info"
)

FULL_REFRESH = f"SELECT * EXCLUDE (line_no) FROM ({CONFORM_TYPES})"

REPLACE_SLICE = f"""
WITH {loaded(POSTING_EXTRACT)}
SELECT {POSTING_COLUMNS} FROM ft_posting_f WHERE oper_date NOT BETWEEN '2018-01-01' AND '2018-01-31'
UNION ALL
SELECT {POSTING_COLUMNS} FROM good_ft_posting_f WHERE oper_date BETWEEN '2018-01-01' AND '2018-01-31'
"""

REWRITE_IN_PLACE = ACCOUNT_VERSION_COMPACTION

CLONE_TABLE = "SELECT * FROM rd_account_balance"

CREATE_TABLES = " UNION ALL ".join(
    f"SELECT '{table.layer}' AS layer, '{table.name}' AS table_name, count(*) AS row_count "
    f"FROM {table.name}"
    for table in (
        *tables.DETAIL_TABLES,
        *tables.UNCONSTRAINED_TABLES,
        *tables.INTEREST_TABLES,
    )
    if table not in (tables.CURRENCIES, tables.ACCRUALS)
)

RUN_LOG = f"""
SELECT 1 AS entry_no, 'start' AS step, NULL AS row_count, 'Loading md_account_d' AS specification
UNION ALL
SELECT 2, 'finish', rows_after, format(
    'Loaded {{}}: {{}} rows inserted, {{}} updated, {{}} lines rejected',
    table_name, rows_inserted, rows_updated, lines_rejected
)
FROM ({LOAD_DETAIL_LAYER}) WHERE table_name = 'md_account_d'
"""
