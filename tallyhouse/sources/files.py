"""Read and write delimited files on any file system that Spark supports.

A path is either a single file or a directory of part files. Part files are ordered by name and
each starts with the same header, which is how Spark itself writes a large CSV file.
"""

from __future__ import annotations

from dataclasses import dataclass
from fnmatch import fnmatch
from posixpath import basename

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, length
from pyspark.sql.types import DecimalType

from tallyhouse.sources.extracts import ValidatedLines, ExtractSpec, ExtractLayout
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.paths import path_exists
from tallyhouse.sources.scratch import materialize

LINE_END = "\r\n"

_SPLIT_KEY_COLUMNS = ["_part", "_split_start"]


@dataclass(frozen=True)
class ValidatedFile(ValidatedLines):
    """A file's validated lines, with the line counts collected while reading it."""

    lines_read: int
    lines_rejected: int


class HeaderMismatchError(ValueError):
    """Raised when part files have different headers, which makes the column mapping unreliable."""


def read_extract(spark: SparkSession, path: str, extract: ExtractSpec) -> ValidatedFile:
    """Read, parse and validate a file in parallel, and assign line numbers.

    The text is scanned and parsed once, then materialized to a scratch table. Numbering avoids a
    sort by adding each line's position within its input split to the line counts of earlier splits.
    Raises ``HeaderMismatchError`` if a part file's header is missing or differs from the others.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    raw_df = _read_raw_lines(spark, path)
    header_row = raw_df.where("_split_start = 0").head() if extract.by_name else None
    layout = ExtractLayout(extract, bytes(header_row.raw_line) if header_row else b"")
    validated_df = materialize(
        layout.check(raw_df.withColumn("_filled", length("raw_line") > 0))
    )

    split_stats = _collect_split_stats(validated_df)
    _validate_headers_match(
        path, [split for split in split_stats if split["_split_start"] == 0]
    )
    lines_df = (
        validated_df.join(_compute_line_offsets(spark, split_stats), _SPLIT_KEY_COLUMNS)
        .where("_filled AND _row_id >= _first_body_id")
        .withColumn("line_no", expr("_row_id - _first_body_id + _first_line_no"))
    )
    return ValidatedFile(
        layout,
        lines_df,
        lines_read=sum(split.filled for split in split_stats),
        lines_rejected=sum(split.rejected for split in split_stats),
    )


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's raw bytes and position. Spark's text source does not decode the bytes."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_name AS _part",
        "_metadata.file_block_start AS _split_start",
        "monotonically_increasing_id() AS _row_id",
        "CAST(value AS binary) AS raw_line",
    )
    strip_cr_sql = "substring(raw_line, 1, length(raw_line) - 1)"
    return lines_df.withColumn(
        "raw_line", expr(f"IF(endswith(raw_line, X'0D'), {strip_cr_sql}, raw_line)")
    )


def _collect_split_stats(validated_df: DataFrame) -> list[Row]:
    """Collect line counts for each input split, excluding each part file's header."""

    def count_data_lines_sql(condition: str) -> str:
        return f"count_if({condition}) - int(_split_start = 0 AND min_by({condition}, _row_id))"

    stats_df = validated_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        expr("min(_row_id) + int(_split_start = 0) AS first_body_id"),
        expr("min_by(nvl2(raw_line, xxhash64(raw_line), NULL), _row_id) AS first_line"),
        expr(f"{count_data_lines_sql('true')} AS lines"),
        expr(f"{count_data_lines_sql('_filled')} AS filled"),
        expr(f"{count_data_lines_sql('_filled AND reason IS NOT NULL')} AS rejected"),
    )
    # Sort by file name length first so that part-100000 comes after part-99999.
    return sorted(stats_df.collect(), key=lambda split: (len(split["_part"]), split))


def _validate_headers_match(path: str, first_splits: list[Row]) -> None:
    """Raise ``HeaderMismatchError`` unless all part files start with the same header.

    A null hash means the first line parsed as a valid data row, so that part file has no header.
    """
    for split in first_splits[1:]:
        if split.first_line is None or split.first_line != first_splits[0].first_line:
            first_part_name = first_splits[0]["_part"]
            raise HeaderMismatchError(
                f"in {path}, {split['_part']} lacks the header of {first_part_name}"
            )


def _compute_line_offsets(spark: SparkSession, split_stats: list[Row]) -> DataFrame:
    offsets, line_no = [], 2
    for split in split_stats:
        offsets.append(
            (split["_part"], split["_split_start"], split.first_body_id, line_no)
        )
        line_no += split.lines
    schema = "_part string, _split_start bigint, _first_body_id bigint, _first_line_no bigint"
    return create_dataframe(spark, offsets, schema)


def write_delimited(df: DataFrame, path: str, separator: str = ";") -> None:
    """Write UTF-8 CSV with a header and CRLF line endings, overwriting any previous export.

    Nulls become empty fields, whitespace is preserved and decimals never use scientific notation.
    Raises ``FileExistsError`` if the path contains anything other than an export's part files.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        existing_files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
        if not all(fnmatch(basename(file), "part-*.csv") for file in existing_files):
            raise FileExistsError(f"{path} is not an earlier export")
    formatted_decimals = {
        column.name: expr(
            f"format_number({column.name}, '0.{'#' * column.dataType.scale}')"
        )
        for column in df.schema
        if isinstance(column.dataType, DecimalType) and column.dataType.scale
    }
    df.withColumns(formatted_decimals).write.csv(
        path,
        mode="overwrite",
        sep=separator,
        header=True,
        escape='"',
        lineSep=LINE_END,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
