"""Read extracts that are archived as a table of raw lines rather than a directory of files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from tallyhouse.operators.concurrency import run_concurrently
from tallyhouse.sources.extracts import ValidatedLines, ExtractSpec, ExtractLayout
from tallyhouse.sources.files import LINE_END

# monotonically_increasing_id stores the row index within each partition in the lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


class ExtractArchive:
    """Reader for the given extracts in a table of ``file_name``, ``line_no`` and ``raw_line``.

    The constructor collects each file's header. A file missing from the table is treated as empty.
    """

    def __init__(self, lines_df: DataFrame, extracts: Sequence[ExtractSpec]) -> None:
        self._extracts = extracts
        self._lines = lines_df.where(
            col("file_name").isin([e.file_name for e in extracts])
        )
        self._header_no = dict(
            self._lines.groupBy("file_name").agg(F.min("line_no")).collect()
        )
        candidates_df = self._lines.where(
            col("line_no").isin(list(self._header_no.values()))
        )
        self._headers = {
            line.file_name: bytes(line.raw_line)
            for line in candidates_df.collect()
            if line.line_no == self._header_no[line.file_name]
        }

    def layout(self, extract: ExtractSpec) -> ExtractLayout:
        return ExtractLayout(extract, self._headers.get(extract.file_name, b""))

    def body(self, extract: ExtractSpec) -> DataFrame:
        """Return the file's lines, excluding the header."""
        after_header = col("line_no") > self._header_no.get(extract.file_name, 0)
        return self._lines.where((col("file_name") == extract.file_name) & after_header)

    def checked(self, extract: ExtractSpec) -> ValidatedLines:
        """Parse and validate a file without unpacking it, preserving the archive's line numbers."""
        layout = self.layout(extract)
        non_empty_df = self.body(extract).where("length(raw_line) > 0")
        return ValidatedLines(
            layout, layout.check(non_empty_df.select("line_no", "raw_line"))
        )

    def unpack(self, output_dir: str) -> None:
        """Write the extracts to a new ``output_dir`` in parallel, each as ordered part files.

        Files missing from the table are skipped.
        """

        def unpack_file(extract: ExtractSpec) -> None:
            header = lit(self.layout(extract).header + LINE_END.encode())
            is_first_row = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
            line = when(is_first_row, concat(header, "raw_line")).otherwise(
                col("raw_line")
            )
            sorted_df = self.body(extract).orderBy("line_no")
            sorted_df.select(line.cast("string")).write.text(
                f"{output_dir}/{extract.file_name}", lineSep=LINE_END
            )

        archived_extracts = [
            extract for extract in self._extracts if extract.file_name in self._headers
        ]
        run_concurrently(self._lines.sparkSession, unpack_file, archived_extracts)
