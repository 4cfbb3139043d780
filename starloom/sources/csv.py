"""CSV scan with a header, quoted line breaks, doubled quotes and the usual null tokens.

Fields are read as text and cast by header name afterwards: an explicit reader
schema would bind by position. Spark splits large files between tasks, except with
``multi_line``, which texts with quoted line breaks need: then each file is one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.sources.tables import bind_by_name
from starloom.specs import ORDER_COL

# Field values read as null, as pandas' CSV reader does by default.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

SCHEME = r"^([\w+.-]+:)/+"
ROW_BITS = 33  # Spark numbers the rows of a partition in the low 33 bits of its ids
FILE_BITS = 44  # a file's rows are numbered below 2^44, as a file of 16 TB has fewer


def null_tokens_to_null(df: DataFrame) -> DataFrame:
    return df.select([
        F.when(F.col(c).isin(NULL_TOKENS), F.lit(None)).otherwise(F.col(c)).alias(c)
        for c in df.columns
    ])


def with_file_order(df: DataFrame) -> DataFrame:
    """Number the rows by file path, then by place in the file, however Spark splits the files.

    A row's number is the offset of its split plus the rows read before it in its partition.
    These are fewer than the split's bytes, as a split of full size fills a partition; only a
    file's last split may share one. So numbers ascend with gaps and depend on the splits,
    but their order doesn't.
    """
    # Spark writes the same path with one slash or three after the scheme.
    files = [(re.sub(SCHEME, r"\1/", path), rank) for rank, path in enumerate(sorted(df.inputFiles()))]
    ranks = df.sparkSession.createDataFrame(files, "_path string, _rank bigint")
    before = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    placed = df.select("*", F.regexp_replace("_metadata.file_path", SCHEME, "$1/").alias("_path"),
                       (F.col("_metadata.file_block_start") + before).alias("_row"))
    rank = F.coalesce("_rank", F.raise_error(F.concat(F.lit("file not listed: "), "_path")).cast("bigint"))
    return (placed.join(F.broadcast(ranks), "_path", "left")  # a row per file
            .withColumn(ORDER_COL, F.shiftleft(rank, FILE_BITS) + F.col("_row")).drop("_path", "_rank", "_row"))


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool = True,
    encoding: str = "UTF-8",
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV with a header into ``schema``: text first, null tokens, then cast by name.

    Malformed rows fail the read (``FAILFAST``) rather than being padded or dropped.
    Row endings are detected. In files whose rows end in LF, line breaks inside quoted
    fields are kept exactly (CR LF included); in files whose rows end in CR LF they
    are read as LF unless ``line_sep`` names the row ending.

    Files without the order column ``row_pos`` get it from the order of their rows.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = (
        reader.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    table = null_tokens_to_null(raw)
    if ORDER_COL in schema.fieldNames() and ORDER_COL not in raw.columns:
        table = with_file_order(table)
    return bind_by_name(table, schema)
