"""Input tables stored in a single directory, each as `<name>.parquet`."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotematch.schemas import Table
from quotematch.sources.filesystem import HadoopPath

_SPLIT_BYTES = 128 << 20


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: Table, repartition_by: str | None = None
) -> DataFrame:
    """Read one input table with its declared schema.

    Set `repartition_by` to a column name when rows are expensive to process. A table too small to
    give every core an input split is then hash-partitioned on that column; larger ones are unchanged.
    """
    path = table_path(folder, table)
    df = spark.read.schema(table.ddl).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        repartition_by
        and HadoopPath(spark, path).total_bytes() < parallelism * _SPLIT_BYTES
    ):
        return df.repartition(parallelism, F.xxhash64(repartition_by))
    return df


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select, order and cast columns to match the schema of `table`, filling missing ones with null."""
    input_columns = set(df.columns)
    cast_exprs = [
        f"CAST({field.name if field.name in input_columns else 'NULL'} "
        f"AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(table.ddl)
    ]
    return df.selectExpr(*cast_exprs)


def create_literal_df(spark: SparkSession, records: list[dict], ddl: str) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so the optimizer knows its size."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
