"""What the loading plans return, in DuckDB SQL that parses the delivered lines by itself."""

from __future__ import annotations

from tallyhouse import tables
from tallyhouse.plans.common_sql import POSTING_COLUMNS
from tallyhouse.sources import extracts
from tallyhouse.sources.extracts import ExtractSpec
from tallyhouse.tables import Field, Table

_NUMBER_PATTERN = r"[+-]?\d+(\.\d+)?"


def decode_line_sql(encoding: str) -> str:
    """``raw_line`` as text, or null if it is not valid in the encoding."""
    if encoding == "utf-8":
        return "try(decode(raw_line))"
    page = [bytes([byte]).decode(encoding, errors="replace") for byte in range(256)]
    letters = f"""list_transform(
        regexp_extract_all(hex(raw_line), '..'),
        lambda pair: chr({[ord(letter) for letter in page]}[('0x' || pair)::INT + 1])
    )"""
    return f"if(list_contains({letters}, chr(65533)), NULL, array_to_string({letters}, ''))"


def _typed(extract: ExtractSpec, column: Field) -> str:
    text = f"trim(text_{column.name}, ' ')"
    if column.name in extract.numeric_codes:
        whole = f"try_cast(split_part({text}, '.', 1) AS HUGEINT)::VARCHAR"
        return (
            f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') THEN {whole} END"
        )
    if column.type == "string":
        return f"text_{column.name}"
    if column.type == "date":
        formats = {
            r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
            r"\d\d?\.\d\d?\.\d{4}": "%d.%m.%Y",
            r"\d\d?-\d\d?-\d{4}": "%d-%m-%Y",
        }
        cases = " ".join(
            f"WHEN regexp_full_match({text}, '{shape}') THEN try_strptime({text}, '{layout}')::DATE"
            for shape, layout in formats.items()
        )
        return f"CASE {cases} END"
    shape = _NUMBER_PATTERN if column.type.startswith("decimal") else r"[+-]?\d+"
    return f"if(regexp_full_match({text}, '{shape}'), try_cast({text} AS {column.type}), NULL)"


def _text(extract: ExtractSpec, position: int, column: Field) -> str:
    place = f"list_position(names, '{column.name}')" if extract.by_name else position
    text = f"nullif(fields[{place}], '')"
    for junk in extract.junk:
        text = f"if({text} = '{junk}', '{extracts.MISSING_VALUE_PLACEHOLDER}', {text})"
    if column.name in extract.defaults:
        text = f"coalesce({text}, '{extract.defaults[column.name]}')"
    return f"{text} AS text_{column.name}"


def checked(extract: ExtractSpec) -> str:
    """``checked_<table>``: each non-empty line after the header, typed, with its ``fault``."""
    name = extract.table.name
    columns = extract.table.fields
    mark = extract.separator
    field = f'("(?:[^"]|"")*"|[^"{mark}][^{mark}]*|)'
    fits = (
        "len(fields) = len(names)"
        if extract.by_name
        else f"len(fields) >= {len(columns)}"
    )
    checks = [
        *(
            ("type", c.name, f"text_{c.name} IS NOT NULL AND {c.name} IS NULL")
            for c in columns
        ),
        *(("missing", c.name, f"{c.name} IS NULL") for c in columns if c.required),
        *(
            ("length", c.name, f"len({c.name}) > {c.max_length}")
            for c in columns
            if c.max_length
        ),
    ]
    faults = " ".join(
        f"WHEN {test} THEN ['{why}', '{column}']" for why, column, test in checks
    )
    return f"""
split_{name} AS (
    SELECT line_no, octet_length(raw_line) > 0 AS filled, {decode_line_sql(extract.encoding)} AS line,
           CASE WHEN regexp_full_match(line || '{mark}', '(?:{field}{mark})*') THEN list_transform(
               regexp_extract_all(line || '{mark}', '{field}{mark}', 1),
               lambda f: if(f ^@ '"', replace(f[2:-2], '""', '"'), f)
           ) END AS fields
    FROM extract_lines WHERE file_name = '{extract.file_name}'
),
text_{name} AS (
    SELECT line_no, {fits} AS fits,
           {", ".join(_text(extract, n, column) for n, column in enumerate(columns, 1))}
    FROM split_{name}, (
        SELECT line_no AS header_no, list_transform(fields, lambda f: lower(f)) AS names
        FROM split_{name} ORDER BY line_no LIMIT 1
    )
    WHERE filled AND line_no > header_no
),
checked_{name} AS MATERIALIZED (
    SELECT *, CASE WHEN fits IS NOT TRUE THEN ['fields', NULL] {faults} END AS fault
    FROM (
        SELECT *, {", ".join(f"{_typed(extract, c)} AS {c.name}" for c in columns)} FROM text_{name}
    )
)"""


def loaded(extract: ExtractSpec) -> str:
    """``good_<table>`` and ``loaded_<table>``: the good lines, and the table after their load."""
    table = extract.table
    name = table.name
    columns = ", ".join(table.columns)
    key = ", ".join(table.key)
    stored = f"(FROM good_{name} LIMIT 0)" if table == tables.CURRENCIES else name
    if not extract.by_name:
        result = (
            f"SELECT {columns} FROM {name} UNION ALL SELECT {columns} FROM good_{name}"
        )
    elif not table.key:
        result = f"SELECT {columns} FROM good_{name}"
    else:
        lines = f"good_{name}"
        if extract.drop_repeats:
            lines = (
                f"(SELECT {columns}, min(line_no) AS line_no FROM {lines} GROUP BY ALL)"
            )
        header = f"(SELECT arg_min(fields, line_no) FROM split_{name})"
        names = f"list_transform({header}, lambda f: lower(f))"
        merged = ", ".join(
            f"if(line_no IS NOT NULL AND '{column}' IN {names},"
            f" n.{column}, s.{column}) AS {column}"
            for column in table.columns
        )
        result = f"""
            SELECT {merged} FROM (SELECT {columns} FROM {stored}) s FULL JOIN (
                FROM {lines} QUALIFY line_no = max(line_no) OVER (PARTITION BY {key})
            ) n USING ({key})"""
    return f"""{checked(extract)},
good_{name} AS (SELECT line_no, {columns} FROM checked_{name} WHERE fault IS NULL),
loaded_{name} AS MATERIALIZED ({result})"""


def _loaded_table_sql(extract: ExtractSpec) -> str:
    return f"WITH {loaded(extract)} SELECT * FROM loaded_{extract.table.name}"


def _load_counts_sql(extract: ExtractSpec) -> str:
    table = extract.table
    name, key = table.name, ", ".join(table.key)
    stored = f"(FROM good_{name} LIMIT 0)" if table == tables.CURRENCIES else name

    def keys(operator: str) -> str:
        both = f"SELECT {key} FROM good_{name} {operator} SELECT {key} FROM {stored}"
        return f"(SELECT count(*) FROM ({both}))"

    return f"""
    SELECT '{name}' AS table_name, count(*) AS lines_read, count(fault) AS lines_rejected,
           (SELECT count(*) FROM {stored}) AS rows_before,
           {keys("EXCEPT") if key else "count(*) - count(fault)"} AS rows_inserted,
           {keys("INTERSECT") if key else "0::BIGINT"} AS rows_updated,
           (SELECT count(*) FROM loaded_{name}) AS rows_after
    FROM checked_{name}"""


def _rejects_sql(extract: ExtractSpec) -> str:
    return f"""
    SELECT '{extract.file_name}' AS file_name, line_no, fault[1] AS reason, fault[2] AS column_name
    FROM checked_{extract.table.name} WHERE fault IS NOT NULL"""


def _key_quality_sql(table: Table) -> str:
    whole_key = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
    return f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count,
           count(*) FILTER (NOT ({whole_key})) AS null_key_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table.name})) AS repeated_rows,
           (SELECT count(*) FROM (
               SELECT 1 FROM (SELECT DISTINCT * FROM {table.name}) WHERE {whole_key}
               GROUP BY {", ".join(table.key)} HAVING count(*) > 1
           )) AS conflicting_keys
    FROM {table.name}"""


def _constraint_violation_queries(table: Table) -> list[str]:
    key = ", ".join(table.key)
    counts = [
        ("not_null", f.name, f"count(*) - count({f.name})")
        for f in table.fields
        if f.required
    ]
    counts += [
        ("max_length", f.name, f"count(*) FILTER (len({f.name}) > {f.max_length})")
        for f in table.fields
        if f.max_length
    ]
    if key:
        counts.append(("unique_key", key, f"count(*) - count(DISTINCT ({key}))"))
    return [
        f"SELECT '{table.name}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
        f"{count} AS violations FROM {table.name}"
        for rule, column, count in counts
    ]


LOADED_DETAIL_LAYER_CTES = ", ".join(map(loaded, extracts.DETAIL_EXTRACTS))

LOAD_DETAIL_LAYER = f"""
WITH {LOADED_DETAIL_LAYER_CTES} {" UNION ALL ".join(map(_load_counts_sql, extracts.DETAIL_EXTRACTS))}
"""

LOAD_RECOVERY = f"""
SELECT run_no, table_name, (run_no > 1)::BIGINT AS starts,
       (run_no = 3 OR run_no = 2 AND table_name != 'ft_posting_f')::BIGINT AS finishes,
       if(finishes = 1, rows_after, rows_before) AS row_count
FROM ({LOAD_DETAIL_LAYER}), (VALUES (1), (2), (3)) runs(run_no)
"""

LOAD_POSTINGS = _loaded_table_sql(extracts.POSTING_EXTRACT)
LOAD_BALANCES = _loaded_table_sql(extracts.SNAPSHOT_EXTRACT)
LOAD_ACCOUNTS = _loaded_table_sql(extracts.ACCOUNT_EXTRACT)
LOAD_CURRENCIES = _loaded_table_sql(extracts.CURRENCY_EXTRACT)
LOAD_EXCHANGE_RATES = _loaded_table_sql(extracts.RATE_EXTRACT)
LOAD_LEDGER_ACCOUNTS = _loaded_table_sql(extracts.CHART_EXTRACT)
IMPORT_CURRENCY_DICTIONARY = _loaded_table_sql(extracts.CURRENCY_NAME_EXTRACT)
IMPORT_DEALS = _loaded_table_sql(extracts.DEAL_EXTRACT)

EXTRACT_REJECTS = f"""
WITH {", ".join(map(checked, extracts.ALL_EXTRACTS))}
{" UNION ALL ".join(map(_rejects_sql, extracts.ALL_EXTRACTS))}
"""

POSTING_DELIVERY_DIFF = f"""
WITH {loaded(extracts.POSTING_EXTRACT)}
SELECT {POSTING_COLUMNS}, count(*) FILTER (is_stored) AS stored_copies,
       count(*) FILTER (NOT is_stored) AS delivered_copies
FROM (
    SELECT {POSTING_COLUMNS}, true AS is_stored FROM ft_posting_f
    UNION ALL SELECT {POSTING_COLUMNS}, false FROM loaded_ft_posting_f
)
WHERE oper_date BETWEEN '2018-01-01' AND '2018-01-31'
GROUP BY ALL HAVING stored_copies != delivered_copies
"""

CHECK_CONSTRAINTS = " UNION ALL ".join(
    map(_key_quality_sql, tables.UNCONSTRAINED_TABLES)
)

CHECK_DETAIL_LAYER = " UNION ALL ".join(
    check
    for table in (
        tables.POSTINGS,
        tables.SNAPSHOT,
        tables.ACCOUNTS,
        tables.RATES,
        tables.CHART,
    )
    for check in _constraint_violation_queries(table)
)
