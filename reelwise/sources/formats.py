"""File formats with read and write options for lossless round trips."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when

from reelwise.operators.ordering import row_index_in_partition


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    source: str
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def read(self, spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
        return spark.read.load(
            paths, format=self.source, schema=schema, **self.read_options
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory."""
        df.write.save(path, format=self.source, **self.write_options)


PARQUET = FileFormat("parquet")

JSON_LINES = FileFormat("json", {"mode": "FAILFAST"}, {"ignoreNullFields": False})

_RECORD_END = "\r\n"


class _Rfc4180(FileFormat):
    """RFC 4180 CSV: quotes escaped by doubling, a header in each file and CRLF line endings.

    With CRLF, Spark's CSV writer rewrites line breaks inside values, so records are serialized
    here and written as text. Rows are rebalanced because the output files are not splittable.
    """

    def write(self, df: DataFrame, path: str) -> None:
        header = ",".join(df.columns)
        record = concat_ws(",", *[_csv_field(name, dtype) for name, dtype in df.dtypes])
        prefix = when(row_index_in_partition() == 0, header + _RECORD_END).otherwise("")
        # Spark writes a file for the first partition even if it is empty, so give it a header.
        header_only = df.sparkSession.range(0, 1, numPartitions=1).select(lit(header))
        lines = header_only.union(df.hint("rebalance").select(concat(prefix, record)))
        lines.write.option("maxRecordsPerFile", 0).text(path, lineSep=_RECORD_END)


def _csv_field(name: str, dtype: str) -> Column:
    text = col(name).cast("string")
    if dtype == "string":
        text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(text, lit(""))


_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": _RECORD_END,
    "encoding": "UTF-8",
}
CSV = FileFormat(
    "csv",
    # Unquoted empty fields are null. A unique nullValue sentinel preserves "" as an empty string.
    {**_CSV_DIALECT, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex},
    {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
)

# For values containing line breaks. Files are read in parallel but are not splittable.
# Without charToEscapeQuoteEscaping, the reader treats NUL as an escape character and drops it.
MULTILINE_CSV = _Rfc4180(
    "csv", {**CSV.read_options, "multiLine": True, "charToEscapeQuoteEscaping": '"'}
)
