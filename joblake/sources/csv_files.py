"""CSV I/O for the landing zone and dashboards: UTF-8, a header row, doubled quotes and literal backslashes."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_csv
from pyspark.sql.types import StructType

from joblake.operators.frames import eval_once
from joblake.schemas import LANDING_HEADERS, text_schema

# Field values treated as null (exact, case-sensitive match).
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark stores the raw record in this column when its field count does not match the schema.
_READ_OPTIONS = _DIALECT | {"columnNameOfCorruptRecord": "_uneven"}


def write_csv(df: DataFrame, path: str) -> None:
    """Create or overwrite a CSV dataset. Nulls become empty fields, and an empty dataset still gets a header."""
    df.write.mode("overwrite").options(**_DIALECT).csv(
        path, header=True, encoding="UTF-8", lineSep="\n"
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files or directories, allowing multiline fields."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .csv(paths, header=True, multiLine=True)
    )


def read_landing_set(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Read landing files as string columns, adding `file_path` and `rejected_record`."""
    records = read_csv(spark, paths, f"{text_schema(table)}, _uneven string")
    return _normalize_records(
        records.selectExpr("*", "_metadata.file_path"), LANDING_HEADERS[table]
    )


def parse_landing_records(records: DataFrame, table: str) -> DataFrame:
    """Parse raw CSV records for `table` into string columns plus `rejected_record`, skipping headers and empty rows."""
    data_rows = records.filter(
        f"file_name = '{table}.csv' AND record_no <> 0 AND csv_text <> ''"
    )
    fields = from_csv(
        "csv_text", f"{text_schema(table)}, _uneven string", _READ_OPTIONS
    )
    parsed = data_rows.withColumn("cells", eval_once(fields)).select(
        "record_id", "cells.*", "crawl_date"
    )
    return _normalize_records(parsed, LANDING_HEADERS[table])


def _missing_to_null(column: str) -> Column:
    markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return expr(f"if({column} IN ({markers_sql}), NULL, {column})")


def _normalize_records(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert null markers to null. Set `rejected_record` to the raw text if there are too many fields, else null."""
    normalized_columns = {column: _missing_to_null(column) for column in columns}
    delimiter_count_sql = """length(regexp_replace(_uneven, '"[^"]*+"?|[^,"]++', ''))"""
    rejected_record = expr(
        f"if({delimiter_count_sql} >= {len(normalized_columns)}, _uneven, NULL)"
    )
    return records.withColumns(
        normalized_columns | {"rejected_record": rejected_record}
    ).drop("_uneven")
