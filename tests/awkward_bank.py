"""Generate a small banking dataset with a high rate of edge cases.

All data is synthetic, including the corrupted extract lines. Values have low cardinality, so
ties, duplicates, overlaps and nulls occur in combination, and there is always one hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import tables
from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.functions.money import MONEY_TYPE, RATE_TYPE
from tallyhouse.sources.extracts import ALL_EXTRACTS, DETAIL_EXTRACTS, ExtractSpec
from tallyhouse.tables import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(23, 8),
    RATE_TYPE: pa.decimal128(14, 8),
}
_ROW_COUNTS = {
    tables.ARRIVED_POSTINGS: 1500,
    tables.SNAPSHOT: 36,
    tables.ACCOUNTS: 130,
    tables.RATES: 40,
    tables.CHART: 12,
    tables.DEPARTMENT_ACCOUNTS: 70,
    tables.BALANCE_HISTORY: 300,
    tables.CURRENCY_NAMES: 6,
    tables.DEALS: 150,
    tables.LOAN_HOLIDAYS: 150,
    tables.PRODUCTS: 20,
}
_INTEREST_TABLES = tables.LEDGER_INTEREST, tables.PRODUCT_INTEREST
_EXTRACTS_BY_ARCHIVE = {
    tables.EXTRACT_LINES: ALL_EXTRACTS,
    tables.NEXT_EXTRACT_LINES: DETAIL_EXTRACTS,
}
_ACCOUNT_KEYS = [-7, 0, *range(1, 37), 2**40]
_USED_KEYS = [key for key in _ACCOUNT_KEYS if key not in range(10, 16)]
_EDGE_CASE_AMOUNTS = [
    None,
    *map(Decimal, ["0", "-3", "10", "10", "0.00000001", "12345678901.12345678"]),
]
_MALFORMED_VALUES = [
    "",
    " ",
    '"',
    '""',
    '"a"b',
    'a"b',
    "1e3",
    "5.",
    "+7",
    "30.02.2018",
    "9" * 30,
    "x" * 200,
]


class _BankDataGenerator:
    def __init__(self, seed: int) -> None:
        self._random = Random(seed)

    def pick(self, *choices: object) -> object:
        return self._random.choice(choices)

    def day(self, start: int = -10, stop: int = 100, step: int = 1) -> date:
        return date(2018, 1, 1) + timedelta(self._random.randrange(start, stop, step))

    def load_day(self) -> date | None:
        return self.pick(None, *[date(2017, 12, 1)] * 5, *[self.day(-60, 90, 15)] * 2)

    def account(self) -> int:
        return self.pick(1, *[self.pick(*_USED_KEYS)] * 2)

    def amount(self) -> Decimal | None:
        return self.pick(
            *_EDGE_CASE_AMOUNTS, Decimal(self._random.randrange(10**6)) / 100
        )

    def row(self, table: Table) -> tuple:
        return getattr(self, table.name)()[: len(table.fields)]

    def ft_posting_f(self) -> tuple:
        oper_date = self.pick(self.day(), self.day(13, 17), self.day(68, 71))
        amount = self.amount()
        delay_minutes = self.pick(0, 30, 59, 130, 150, 1440, 1441, 60_000, -5)
        arrived_at = self.pick(
            None,
            *[datetime.combine(oper_date, time()) + timedelta(minutes=delay_minutes)]
            * 9,
        )
        accounts = self.account(), self.account()
        return (
            oper_date,
            *accounts,
            amount,
            self.pick(amount, self.amount()),
            arrived_at,
        )

    def ft_balance_f(self) -> tuple:
        on_date = self.pick(*[date(2017, 12, 31)] * 5, date(2017, 11, 30))
        return (
            on_date,
            self.pick(*_ACCOUNT_KEYS),
            self.pick(None, 1, 2, 3),
            self.amount(),
        )

    def md_account_d(self) -> tuple:
        account_rk = self.pick(1, *[self.pick(*_ACCOUNT_KEYS[:-4])] * 3)
        start = self.pick(self.day(), self.day(-400, -390))
        end = self.pick(
            date(2050, 12, 31), self.day(), start + timedelta(self.pick(-1, 0, 3, 20))
        )
        default_type = ACTIVE if account_rk % 2 else PASSIVE
        char_type = self.pick(
            *[default_type] * 8,
            "A",
            default_type if account_rk == 1 else self.pick(ACTIVE, PASSIVE),
        )
        account_number = self.pick(
            "40702810", "40817840", "4X702", "01131000", "1131", "+1131", "99999"
        )
        currency = self.pick(
            (1, "810"), (1, "643"), (2, "840"), (3, "036"), (4, "810"), (5, "7")
        )
        return start, end, account_rk, account_number, char_type, *currency

    def md_currency_d(self) -> tuple:
        currency_code = self.pick(
            None, "643.0", "036", "-0.5", "\N{SMALL TILDE}", "1204"
        )
        iso_code = self.pick(
            None, "\N{SMALL TILDE}", "X\N{SMALL TILDE}", "\N{EURO SIGN}é"
        )
        return (
            self.pick(1, 2, 3),
            self.day(0, 4),
            self.pick(None, self.day()),
            currency_code,
            iso_code,
        )

    def md_exchange_rate_d(self) -> tuple:
        start = self.day(-12, 90, 4)
        end = self.pick(None, *(start + timedelta(days) for days in (-1, 3, 12)))
        rate = self.pick(None, Decimal("0.5"), Decimal("57.12345678"))
        return start, end, self.pick(2, 3, 4), rate, "840"

    def md_ledger_account_s(self) -> tuple:
        hierarchy = (
            self.pick(None, "", ACTIVE, ";"),
            "c",
            self.pick(None, 1, 2),
            "s",
            "sub",
        )
        ledger = (
            self.pick(None, 407),
            "first",
            self.pick(40702, 40817, 1131, 5),
            ' a;"b" ',
        )
        validity = self.day(-30, 30, 20), self.pick(None, self.day())
        return (
            *hierarchy,
            *ledger,
            self.pick(None, ACTIVE, PASSIVE, '"', " "),
            *validity,
        )

    def md_ledger_interest_d(self) -> tuple:
        return self.pick(40702, 40817, 1131), *self._interest_terms()

    def md_product_interest_d(self) -> tuple:
        return self.pick(1, 2), *self._interest_terms()

    def rd_account(self) -> tuple:
        account_rk = self.pick(None, 2, 2, *[self.pick(*_ACCOUNT_KEYS, 1, 1, 99)] * 3)
        return (
            account_rk,
            self.pick(None, "", "810", " 810", "840"),
            self.pick(None, 1, 2),
        )

    def rd_account_balance(self) -> tuple:
        account_rk = self.pick(None, *[self.account()] * 4)
        return (
            account_rk,
            self.pick(self.load_day(), self.day(-120)),
            self.amount(),
            self.amount(),
        )

    def dict_currency(self) -> tuple:
        return (
            self.pick(None, "810", "840"),
            self.pick(None, "a", 'b, "c"'),
            self.day(),
            None,
        )

    def rd_deal_info(self) -> tuple:
        foreign_keys = 5, self.pick(None, *_ACCOUNT_KEYS), 6
        terms = self.load_day(), self.pick(None, 1, 2), self.pick(None, 1, 2, 9)
        deal_type = self.pick(None, "a")
        validity = (self.load_day(), self.pick(None, self.day()))
        return (
            self._deal(),
            "n",
            ' "x", y',
            self.amount(),
            *foreign_keys,
            *terms,
            deal_type,
            *validity,
        )

    def rd_loan_holiday(self) -> tuple:
        *dates, last_possible_date = (
            self.pick(None, *[self.day(-60, 90, 6)] * 3) for _ in range(4)
        )
        terms = self.pick(None, "FULL", "full"), *dates, self.pick(None, True, False)
        return (
            self.pick(99, *[self._deal()] * 9),
            *terms,
            last_possible_date,
            self.load_day(),
            self.day(),
        )

    def rd_product(self) -> tuple:
        name = self.pick(None, "z", "я", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}")
        return self.pick(None, 1, 2), name, self.load_day(), self.pick(None, self.day())

    def _interest_terms(self) -> tuple:
        start = self.day(-20, 90, 5)
        end = self.pick(None, *(start + timedelta(days) for days in (-1, 0, 9, 30)))
        return (
            start,
            end,
            self.pick(None, *map(Decimal, ["0", "0.0725", "-0.01", "0.12345678"])),
        )

    def _deal(self) -> int | None:
        return self.pick(None, 1, 1, 1, *[self._random.randrange(2, 25)] * 4)

    def lines(self, extract: ExtractSpec) -> Iterator[bytes]:
        """Yield the header and data lines of an extract file, some of them malformed.

        If columns are matched by name, they are shuffled and an extra one is added. Tables with a
        key also omit their first optional column.
        """
        table = extract.table
        columns = table.columns
        if extract.by_name:
            omitted_columns = [
                field.name for field in table.fields if table.key and not field.required
            ][:1]
            columns = [
                name for name in [*columns, "note"] if name not in omitted_columns
            ]
            self._random.shuffle(columns)
        yield extract.separator.join(name.title() for name in columns).encode()
        for _ in range(400 if table == tables.POSTINGS else 60):
            row = dict(zip(table.columns, self.row(table), strict=True))
            fields = [
                self._written(row.get(name), extract.separator) for name in columns
            ]
            if self._random.random() < 0.25:
                fields[self._random.randrange(len(fields))] = self.pick(
                    *_MALFORMED_VALUES
                )
            fields = self.pick(*[fields] * 20, fields[:-1], [*fields, "more"], [])
            line = extract.separator.join(fields).encode(extract.encoding)
            yield self.pick(*[line] * 30, line + b"\x81")

    def _written(self, value: object, separator: str) -> str:
        if isinstance(value, date):
            unpadded = f"{value.day}-{value.month}-{value.year} "
            return self.pick(f"{value}", f" {value:%d.%m.%Y}", unpadded)
        text = (
            ""
            if value is None
            else f"{value:f}" if isinstance(value, Decimal) else str(value)
        )
        quoted = '"' + text.replace('"', '""') + '"'
        return (
            quoted
            if separator in text or '"' in text
            else self.pick(text, text, quoted)
        )


def write_dataset(output_dir: Path, rows_by_table: dict[Table, list[tuple]]) -> None:
    """Write every source table as Parquet; tables missing from ``rows_by_table`` are empty."""
    for table in (*_ROW_COUNTS, *_EXTRACTS_BY_ARCHIVE, *_INTEREST_TABLES):
        schema = pa.schema(
            [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
        )
        records = [
            dict(zip(table.columns, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        arrow_table = pa.Table.from_pylist(records, schema)
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    generator = _BankDataGenerator(seed)
    rows_by_table = {}
    for table, row_count in _ROW_COUNTS.items():
        rows = [generator.row(table) for _ in range(row_count)]
        if table.layer == "ds" and table.key:
            key_indices = [table.columns.index(column) for column in table.key]
            rows = list(
                {
                    tuple(row[index] for index in key_indices): row for row in rows
                }.values()
            )
        rows_by_table[table] = rows
    for archive, extracts in _EXTRACTS_BY_ARCHIVE.items():
        rows_by_table[archive] = [
            (extract.file_name, 3 * index - 4, line)
            for extract in extracts
            for index, line in enumerate(generator.lines(extract))
        ][::-1]
    for table in _INTEREST_TABLES:
        rows = [generator.row(table) for _ in range(18)]
        rows_by_table[table] = list({row[:2]: row for row in rows}.values())
    write_dataset(output_dir, rows_by_table)
