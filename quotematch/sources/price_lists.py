"""Parse CSV price lists into a DataFrame of raw cell values.

Spark's CSV reader applies one header to a whole directory and treats empty and missing cells alike.
Column names and order vary by supplier, so each file is parsed using its own header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.session import cpu_partition_count
from quotematch.sources.files import get_provenance_columns

CATALOG_COLUMNS = ("name", "part_number", "category", "supplier_id", "price", "origin")

# A quote is special only at the start of a cell, so inch marks inside a name need no escaping.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def _cells(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, rf'\A"({_QUOTED_TEXT_PATTERN})"', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _get_column_positions(header: Column) -> Column:
    """Return each catalog column's index in the header, using the last occurrence of a duplicate name."""
    header_names = F.transform(_cells(header), _unquote_cell)
    return F.transform(
        F.lit(list(CATALOG_COLUMNS)),
        lambda column: F.array_max(
            F.transform(header_names, lambda name, i: F.when(name == column, i))
        ),
    )


def read_catalog_csv(files_df: DataFrame) -> DataFrame:
    """Parse each `(file_id, content)` into one row per CSV record, numbered from 1 after the header.

    A cell is null if its column is missing from the header or the record is too short. Files that
    are not valid UTF-8 produce no rows. Only record splitting runs per file; records are then
    repartitioned so that one very large file does not cause a straggler task.
    """
    text = F.try_validate_utf8(F.col("content").cast("string"))
    file_columns = ["file_id", *get_provenance_columns(files_df)]
    split_df = files_df.select(
        *file_columns,
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("records"),
    )
    records_df = (
        split_df.withColumn("positions", _get_column_positions(F.get("records", 0)))
        .select(
            *file_columns,
            "positions",
            F.posexplode_outer("records").alias("row_no", "record"),
        )
        .where(F.col("row_no") > 0)
        .repartition(cpu_partition_count(files_df.sparkSession), "file_id", "row_no")
        .withColumn("cells", _cells(F.col("record")))
    )
    positions = F.col("positions")
    return records_df.select(
        *file_columns,
        "row_no",
        *(
            _unquote_cell(F.get("cells", positions[index])).alias(column)
            for index, column in enumerate(CATALOG_COLUMNS)
        ),
        positions[CATALOG_COLUMNS.index("origin")].isNotNull().alias("has_origin"),
    )
