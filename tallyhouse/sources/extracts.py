"""Extract file formats, and the parsing and validation of raw lines into typed rows.

A line is rejected with the first of these reasons that applies:

``fields``   it cannot be decoded or split, or has the wrong number of fields;
``type``     a value does not match the format or range of its column's type;
``missing``  a required column is empty or absent;
``length``   a string exceeds its column's maximum length in characters.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, size, struct

from tallyhouse import tables
from tallyhouse.functions import text
from tallyhouse.tables import Field, Table

MISSING_VALUE_PLACEHOLDER = "NoV"


@dataclass(frozen=True)
class ExtractSpec:
    """The format of an extract file and its target table.

    Fields map to columns by case-insensitive header name, or by position if ``by_name`` is false.
    A field that exactly matches a ``junk`` value is replaced with ``MISSING_VALUE_PLACEHOLDER``,
    empty fields are filled from ``defaults``, and ``numeric_codes`` are formatted as integers.
    With ``drop_repeats``, a duplicate of an earlier line is dropped instead of overriding the
    lines in between.
    """

    file_name: str
    table: Table
    separator: str = ";"
    by_name: bool = True
    encoding: str = "utf-8"
    junk: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    numeric_codes: tuple[str, ...] = ()
    drop_repeats: bool = False


def build_positional_extract(
    file_name: str, table: Table, separator: str = ","
) -> ExtractSpec:
    """Build a spec that skips the header and maps the leading fields to columns by position."""
    return ExtractSpec(file_name, table, separator, by_name=False)


POSTING_EXTRACT = ExtractSpec("ft_posting_f.csv", tables.POSTINGS)
SNAPSHOT_EXTRACT = ExtractSpec("ft_balance_f.csv", tables.SNAPSHOT)
ACCOUNT_EXTRACT = ExtractSpec("md_account_d.csv", tables.ACCOUNTS)
RATE_EXTRACT = ExtractSpec("md_exchange_rate_d.csv", tables.RATES, drop_repeats=True)
CHART_EXTRACT = ExtractSpec("md_ledger_account_s.csv", tables.CHART)

# The upstream currency system writes byte 0x98 for missing values and formats codes as numbers.
CURRENCY_EXTRACT = ExtractSpec(
    "md_currency_d.csv",
    tables.CURRENCIES,
    encoding="windows-1252",
    junk=("\N{SMALL TILDE}",),
    defaults={"currency_code": "-1", "code_iso_char": MISSING_VALUE_PLACEHOLDER},
    numeric_codes=("currency_code",),
)

DEAL_EXTRACT = build_positional_extract("deal_info.csv", tables.DEALS)
PRODUCT_EXTRACT = build_positional_extract("product.csv", tables.PRODUCTS)
CURRENCY_NAME_EXTRACT = build_positional_extract(
    "dict_currency.csv", tables.CURRENCY_NAMES
)

DETAIL_EXTRACTS = (
    POSTING_EXTRACT,
    SNAPSHOT_EXTRACT,
    ACCOUNT_EXTRACT,
    CURRENCY_EXTRACT,
    RATE_EXTRACT,
    CHART_EXTRACT,
)
ALL_EXTRACTS = (*DETAIL_EXTRACTS, DEAL_EXTRACT, PRODUCT_EXTRACT, CURRENCY_NAME_EXTRACT)


@dataclass(frozen=True)
class ExtractLayout:
    """An extract spec paired with the header line of a specific file."""

    extract: ExtractSpec
    header: bytes = b""

    @cached_property
    def _names(self) -> list[str]:
        if not self.extract.by_name:
            return self.extract.table.columns
        header_line = self.header.decode(
            self.extract.encoding, errors="replace"
        ).lstrip("\N{BOM}")
        names = next(csv.reader([header_line], delimiter=self.extract.separator))
        return [name.strip().lower() for name in names]

    @property
    def absent_columns(self) -> list[str]:
        """The target table's columns that are missing from this file."""
        return [
            column for column in self.extract.table.columns if column not in self._names
        ]

    def split(self, lines_df: DataFrame) -> DataFrame:
        """Split lines into cleaned ``<column>_text`` columns; ``fits`` flags a valid field count."""
        extract = self.extract
        field_count = size("_fields")
        expected_count = len(self._names)
        is_well_formed = (
            field_count == expected_count
            if extract.by_name
            else field_count >= expected_count
        )
        text_columns = {
            f"{column.name}_text": self._cleaned(column)
            for column in extract.table.fields
        }
        return (
            lines_df.withColumn("_line", text.decode(col("raw_line"), extract.encoding))
            .withColumn("_fields", text.split_fields(col("_line"), extract.separator))
            .withColumns({"fits": is_well_formed.eqNullSafe(True), **text_columns})
            .drop("_line", "_fields")
        )

    def check(self, lines_df: DataFrame) -> DataFrame:
        """Parse and validate each ``raw_line`` without a shuffle. Supports streaming DataFrames.

        Adds the table's columns, ``reason`` and ``column_name``. The last two are null for a valid
        line, and so is ``raw_line``, because only the quarantine table needs the original bytes.
        """
        table = self.extract.table
        # The generator blocks predicate pushdown, which would repeat the parsing many times per filter.
        parsed_columns = inline(
            array(struct(*table.columns, "_fault.reason", "_fault.column_name"))
        )
        return (
            self.split(lines_df)
            .withColumns({column.name: self._typed(column) for column in table.fields})
            .withColumn("_fault", _first_validation_error(table.fields))
            .select(*lines_df.columns, parsed_columns)
            .withColumn("raw_line", expr("IF(reason IS NULL, NULL, raw_line)"))
        )

    def _cleaned(self, column: Field) -> Column:
        if column.name not in self._names:
            return lit(None).cast("string")
        value = expr(f"nullif(get(_fields, {self._names.index(column.name)}), '')")
        if self.extract.junk:
            value = text.replace_placeholders(
                value, self.extract.junk, MISSING_VALUE_PLACEHOLDER
            )
        if column.name in self.extract.defaults:
            value = coalesce(value, lit(self.extract.defaults[column.name]))
        return value

    def _typed(self, column: Field) -> Column:
        value = col(f"{column.name}_text")
        if column.name in self.extract.numeric_codes:
            return text.normalize_code(value)
        return text.parse_value(value, column.type)


def _first_validation_error(fields: tuple[Field, ...]) -> Column:
    checks = [
        *(
            ("type", f.name, f"{f.name}_text IS NOT NULL AND {f.name} IS NULL")
            for f in fields
        ),
        *(("missing", f.name, f"{f.name} IS NULL") for f in fields if f.required),
        *(
            ("length", f.name, f"length({f.name}) > {f.max_length}")
            for f in fields
            if f.max_length
        ),
    ]
    column_error_clauses = " ".join(
        f"WHEN {condition} THEN struct('{reason}' AS reason, '{name}' AS column_name)"
        for reason, name, condition in checks
    )
    malformed_line_clause = (
        "WHEN NOT fits THEN struct('fields' AS reason, NULL AS column_name)"
    )
    return expr(f"CASE {malformed_line_clause} {column_error_clauses} END")


@dataclass(frozen=True)
class ValidatedLines:
    """A file's non-empty data lines, each with its ``line_no`` and validation result."""

    layout: ExtractLayout
    lines: DataFrame

    @property
    def extract(self) -> ExtractSpec:
        return self.layout.extract

    def good(self) -> DataFrame:
        """Return ``line_no`` and the table's columns for the valid lines."""
        return self.lines.where("reason IS NULL").selectExpr(
            "line_no", *self.extract.table.columns
        )

    def bad(self) -> DataFrame:
        """Return the rejected lines in the quarantine table's schema."""
        rejected_df = self.lines.where("reason IS NOT NULL")
        quarantine_df = rejected_df.withColumn("file_name", lit(self.extract.file_name))
        return quarantine_df.selectExpr(*tables.QUARANTINE.columns)
