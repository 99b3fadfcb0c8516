"""Read and parse manually maintained CSV files with an explicit schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from macropanel.functions.parsing import (
    parse_boolean,
    parse_date,
    parse_integer,
    parse_number,
)

# Matches up to the next unquoted line ending. Blank lines do not match and are skipped.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n)|")++'

# Quotes are escaped by doubling them, and backslashes are treated literally.
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_misshapen"}

_STRICT_PARSERS = {
    LongType: parse_integer,
    DoubleType: parse_number,
    BooleanType: parse_boolean,
    DateType: parse_date,
}


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `file_id`, `file_name` and `content` of each CSV file under `path` for `parse_csv_files`."""
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_name",
        "value AS content",
    )


def parse_csv_files(files: DataFrame, schema: str) -> DataFrame:
    """Parse each file's `content` into one row per record, applying `schema` by position.

    Skips the header line, including any byte-order mark, and reads empty fields as null. A record
    with the wrong field count or a value invalid for its type is flagged in `problem` without
    affecting other records. The output retains the other file columns, `record_no` and the raw `record`.

    Splitting is cheap but parsing is expensive, so records are repartitioned between the two
    steps to keep one large file from becoming a straggler task.
    """
    fields = StructType.fromDDL(schema).fields
    string_schema = ", ".join(f"_{i} string" for i in range(len(fields)))
    raw_values = [F.col("_texts")[f"_{i}"] for i in range(len(fields))]
    parsed_values = {
        field.name: _parse_field(raw_value, field)
        for raw_value, field in zip(raw_values, fields, strict=True)
    }
    parse_error = F.when(
        F.col("_texts._misshapen").isNotNull(), "wrong number of fields"
    )
    for raw_value, (name, parsed_value) in zip(
        raw_values, parsed_values.items(), strict=True
    ):
        parse_error = parse_error.when(
            raw_value.isNotNull() & parsed_value.isNull(), f"unfit {name}"
        )

    records = F.posexplode(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "record")
    file_columns = files.drop("content").columns
    return (
        files.select(*file_columns, records)
        .filter("record_no > 0")
        .repartition(*file_columns, "record_no")
        .withColumn(
            "_texts",
            F.from_csv("record", f"{string_schema}, _misshapen string", _CSV_OPTIONS),
        )
        .withColumns({**parsed_values, "problem": parse_error})
        .drop("_texts")
    )


def _parse_field(raw_value: Column, field: StructField) -> Column:
    parser = _STRICT_PARSERS.get(type(field.dataType))
    return parser(raw_value) if parser else raw_value.try_cast(field.dataType)
