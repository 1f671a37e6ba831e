"""Table definitions: columns, types, constraints, keys and storage layout.

Column names follow the bank's source systems: ``_rk`` is a surrogate key, ``debet`` is debit and
``cource`` is an exchange rate. The layers are ``ds`` (validated detail), ``rd`` (raw data from
systems that enforce no constraints), ``dm`` (marts) and ``logs``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from tallyhouse.functions.money import MONEY_TYPE, RATE_TYPE


@dataclass(frozen=True)
class Field:
    """A column definition and the constraints enforced on it at load time."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` is enforced in the detail layer and informational elsewhere.

    ``sliced_by`` is the partition column; each partition can be overwritten independently. Files
    are sorted by ``sorted_by``, so that filters on those columns skip most of each file.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    sliced_by: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def extended(self, *fields: Field, **overrides: object) -> Table:
        """Return a copy of this table with ``fields`` appended and ``overrides`` applied."""
        return replace(self, fields=self.fields + fields, **overrides)


def money_fields(*names: str) -> tuple[Field, ...]:
    """Return a nullable money field for each name."""
    return tuple(Field(name, MONEY_TYPE) for name in names)


_EFFECTIVE_DATES = (
    Field("effective_from_date", "date"),
    Field("effective_to_date", "date"),
)

POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        Field("credit_account_rk", "bigint", required=True),
        Field("debet_account_rk", "bigint", required=True),
        *money_fields("credit_amount", "debet_amount"),
    ),
    sliced_by="oper_date",
)

# Postings from the live feed also carry their ingestion timestamp.
ARRIVED_POSTINGS = POSTINGS.extended(Field("arrived_at", "timestamp_ntz"))

SNAPSHOT = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", MONEY_TYPE),
    ),
    key=("on_date", "account_rk"),
    sliced_by="on_date",
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("account_number", "string", required=True, max_length=20),
        Field("char_type", "string", required=True, max_length=1),
        Field("currency_rk", "bigint", required=True),
        Field("currency_code", "string", required=True, max_length=3),
    ),
    key=("data_actual_date", "account_rk"),
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_code", "string", max_length=3),
        Field("code_iso_char", "string", max_length=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", RATE_TYPE),
        Field("code_iso_num", "string", max_length=3),
    ),
    key=("data_actual_date", "currency_rk"),
)

CHART = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", "string", max_length=1),
        Field("chapter_name", "string", max_length=16),
        Field("section_number", "int"),
        Field("section_name", "string", max_length=22),
        Field("subsection_name", "string", max_length=21),
        Field("ledger1_account", "int"),
        Field("ledger1_account_name", "string", max_length=47),
        Field("ledger_account", "bigint", required=True),
        Field("ledger_account_name", "string", max_length=153),
        Field("characteristic", "string", max_length=1),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
    ),
    key=("ledger_account", "start_date"),
)

# ``annual_rate`` is a fraction, and a null ``end_date`` means the period is open-ended.
_INTEREST_TERMS = (
    Field("start_date", "date", required=True),
    Field("end_date", "date"),
    Field("annual_rate", RATE_TYPE),
)

LEDGER_INTEREST = Table(
    "ds",
    "md_ledger_interest_d",
    (Field("ledger_account", "bigint", required=True), *_INTEREST_TERMS),
    key=("ledger_account", "start_date"),
)

PRODUCT_INTEREST = Table(
    "ds",
    "md_product_interest_d",
    (Field("product_rk", "bigint", required=True), *_INTEREST_TERMS),
    key=("product_rk", "start_date"),
)

DEPARTMENT_ACCOUNTS = Table(
    "rd",
    "rd_account",
    (
        Field("account_rk", "bigint"),
        Field("currency_cd", "string"),
        Field("department_rk", "bigint"),
    ),
    key=("account_rk",),
)

BALANCE_HISTORY = Table(
    "rd",
    "rd_account_balance",
    (
        Field("account_rk", "bigint"),
        Field("effective_date", "date"),
        *money_fields("account_in_sum", "account_out_sum"),
    ),
    key=("account_rk", "effective_date"),
)

CURRENCY_NAMES = Table(
    "dm",
    "dict_currency",
    (
        Field("currency_cd", "string"),
        Field("currency_name", "string"),
        *_EFFECTIVE_DATES,
    ),
    key=("currency_cd", "effective_from_date"),
)

DEALS = Table(
    "rd",
    "rd_deal_info",
    (
        Field("deal_rk", "bigint"),
        Field("deal_num", "string"),
        Field("deal_name", "string"),
        Field("deal_sum", MONEY_TYPE),
        Field("client_rk", "bigint"),
        Field("account_rk", "bigint"),
        Field("agreement_rk", "bigint"),
        Field("deal_start_date", "date"),
        Field("department_rk", "bigint"),
        Field("product_rk", "bigint"),
        Field("deal_type_cd", "string"),
        *_EFFECTIVE_DATES,
    ),
    key=("deal_rk", "effective_from_date"),
)

LOAN_HOLIDAY_FIELDS = (
    Field("loan_holiday_type_cd", "string"),
    Field("loan_holiday_start_date", "date"),
    Field("loan_holiday_finish_date", "date"),
    Field("loan_holiday_fact_finish_date", "date"),
    Field("loan_holiday_finish_flg", "boolean"),
    Field("loan_holiday_last_possible_date", "date"),
)

LOAN_HOLIDAYS = Table(
    "rd",
    "rd_loan_holiday",
    (Field("deal_rk", "bigint"), *LOAN_HOLIDAY_FIELDS, *_EFFECTIVE_DATES),
    key=("deal_rk", "effective_from_date"),
)

PRODUCTS = Table(
    "rd",
    "rd_product",
    (Field("product_rk", "bigint"), Field("product_name", "string"), *_EFFECTIVE_DATES),
    key=("product_rk", "effective_from_date"),
)

# Archived extract files, one row per line. The lowest line number in a file is its header.
EXTRACT_LINES = Table(
    "rd",
    "extract_lines",
    (
        Field("file_name", "string", required=True),
        Field("line_no", "bigint", required=True),
        Field("raw_line", "binary", required=True),
    ),
    key=("file_name", "line_no"),
)

NEXT_EXTRACT_LINES = EXTRACT_LINES.extended(name="next_extract_lines")

TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        *money_fields(
            "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"
        ),
    ),
    sliced_by="on_date",
)

BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        *money_fields("balance_out", "balance_out_rub"),
    ),
    sliced_by="on_date",
)

# ``kind`` indicates whether ``entity_rk`` is an account or a loan deal. An entity's daily rows are
# stored contiguously within each month: they are mostly repetitive, so they compress well and can
# be partially aggregated before a shuffle.
ACCRUALS = Table(
    "dm",
    "dm_interest_accrual_f",
    (
        Field("on_date", "date"),
        Field("kind", "string"),
        Field("entity_rk", "bigint"),
        Field("month_start", "date"),
        Field("base", MONEY_TYPE),
        Field("annual_rate", RATE_TYPE),
        Field("paused", "boolean"),
        Field("interest", MONEY_TYPE),
    ),
    key=("on_date", "kind", "entity_rk"),
    sliced_by="month_start",
    sorted_by=("entity_rk", "kind", "on_date"),
)

AMBIGUOUS_ACCOUNTS = Table(
    "dm",
    "dm_ambiguous_account",
    (Field("account_rk", "bigint"), Field("reason", "string")),
    key=("account_rk", "reason"),
)

# The trial balance reports each measure for rouble accounts, foreign-currency accounts and in total.
REPORT_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_PARTS = ("rub", "val", "total")

REPORT = Table(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", "date"),
        Field("to_date", "date"),
        Field("chapter", "string"),
        Field("ledger_account", "string"),
        Field("characteristic", "string"),
        *money_fields(
            *(
                f"{measure}_{part}"
                for measure in REPORT_MEASURES
                for part in REPORT_PARTS
            )
        ),
    ),
    sliced_by="to_date",
)

REPORT_COPY = REPORT.extended(name="dm_f101_round_f_v2")

LOAN_MART = Table(
    "dm",
    "loan_holiday_info",
    (
        Field("deal_rk", "bigint"),
        *_EFFECTIVE_DATES,
        Field("agreement_rk", "bigint"),
        Field("account_rk", "bigint"),
        Field("client_rk", "bigint"),
        Field("department_rk", "bigint"),
        Field("product_rk", "bigint"),
        Field("product_name", "string"),
        Field("deal_type_cd", "string"),
        Field("deal_start_date", "date"),
        Field("deal_name", "string"),
        Field("deal_number", "string"),
        Field("deal_sum", MONEY_TYPE),
        *LOAN_HOLIDAY_FIELDS,
    ),
)

BALANCE_HISTORY_MART = Table(
    "dm",
    "account_balance_turnover",
    (
        Field("account_rk", "bigint"),
        Field("currency_name", "string"),
        Field("department_rk", "bigint"),
        Field("effective_date", "date"),
        *money_fields("account_in_sum", "account_out_sum"),
    ),
)

RUN_LOG = Table(
    "logs",
    "run_log",
    (
        Field("job", "string"),
        Field("run_no", "int"),
        Field("entry_no", "int"),
        Field("time_point", "timestamp_ntz"),
        Field("step", "string"),
        Field("on_date", "date"),
        Field("row_count", "bigint"),
        Field("specification", "string"),
        Field("table_name", "string"),
    ),
    key=("job", "entry_no"),
    sliced_by="job",
)

QUARANTINE = Table(
    "logs",
    "rejected_lines",
    (
        Field("file_name", "string"),
        Field("line_no", "bigint"),
        Field("reason", "string"),
        Field("column_name", "string"),
        Field("raw_line", "binary"),
    ),
    key=("file_name", "line_no"),
    sliced_by="file_name",
)

DETAIL_TABLES = (POSTINGS, SNAPSHOT, ACCOUNTS, CURRENCIES, RATES, CHART)
UNCONSTRAINED_TABLES = (
    DEPARTMENT_ACCOUNTS,
    BALANCE_HISTORY,
    CURRENCY_NAMES,
    DEALS,
    LOAN_HOLIDAYS,
    PRODUCTS,
)
INTEREST_TABLES = (LEDGER_INTEREST, PRODUCT_INTEREST, ACCRUALS)
MART_TABLES = (
    TURNOVER,
    BALANCES,
    AMBIGUOUS_ACCOUNTS,
    REPORT,
    REPORT_COPY,
    LOAN_MART,
    BALANCE_HISTORY_MART,
)
LOG_TABLES = (RUN_LOG, QUARANTINE)
ALL_TABLES = (
    *DETAIL_TABLES,
    *UNCONSTRAINED_TABLES,
    *INTEREST_TABLES,
    *MART_TABLES,
    *LOG_TABLES,
)
