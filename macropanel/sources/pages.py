"""Read and parse landed response pages from the statistics API.

A fetch is one attempt to retrieve a page. A valid body is the JSON array `[header, [entry, ...]]`, but
fetches can also return error pages, truncated responses and duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from macropanel.functions.names import exclude_names
from macropanel.operators import join_skewed
from macropanel.runtime import Store, materialize, spread

PAGE_KEY = ("run_id", "request_id", "page_no")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}

# Matches the opening bracket, a header without nested values, and the comma before the next array.
_FLAT_HEADER_PATTERN = (
    r'\A[ \t\r\n]*+\[(\s*+\{(?:"[^"\\]*+"|[^"{}\[\]]++)*+\}\s*+),(?=\s*+\[)'
)
_END_SENTINEL = "end of body"

_FILE_PATH_PATTERN = r"([^/]+)/([0-9]+)/([0-9]+)-([0-9]+)\.json\z"


def parse_fetches(fetches: DataFrame, entry_schema: str) -> DataFrame:
    """Replace `body` with `is_good`, the header's `page_count` and `entries` parsed using `entry_schema`.

    A fetch is successful (`is_good`) if it has HTTP status 200 and well-formed JSON. `entries` is
    null unless the body's second element is an array.

    Spark arrays cannot mix element types, so a standard body is rewritten as a JSON object and
    parsed in a single pass. Other bodies fall back to VARIANT, which is slower but accepts any
    structure. Both paths check for an appended sentinel because Spark ignores trailing text after a value.
    """
    body = F.when(F.col("http_status") == 200, F.col("body"))
    object_json = F.concat(
        F.regexp_replace(body, _FLAT_HEADER_PATTERN, '{"header":$1,"rest":[['),
        F.lit(",null]}"),
    )
    schema = f"header struct<pages: bigint>, rest array<array<array<{entry_schema}>>>, unread string"
    is_valid_struct = F.expr("array_size(_usual.rest) <=> 2 AND _usual.unread IS NULL")
    parsed_variant = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_valid_variant = F.try_variant_get("_other", "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )

    def extract_field(struct_expr: str, variant_path: str, data_type: str) -> Column:
        return F.when(is_valid_struct, F.expr(struct_expr)).when(
            is_valid_variant, F.try_variant_get("_other", variant_path, data_type)
        )

    return (
        fetches.withColumn(
            "_usual", F.from_json(object_json, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("_other", F.when(~is_valid_struct, parsed_variant))
        .select(
            *exclude_names(fetches.columns, ["body"]),
            (is_valid_struct | is_valid_variant).alias("is_good"),
            extract_field("_usual.header.pages", "$[0][0].pages", "bigint").alias(
                "page_count"
            ),
            extract_field(
                "_usual.rest[0][0]", "$[0][1]", f"array<{entry_schema}>"
            ).alias("entries"),
        )
    )


def successful_fetch_id() -> Column:
    """Return `fetch_id` for a successful parsed fetch, otherwise null. The lowest ID per page takes precedence."""
    return F.when(F.col("is_good"), F.col("fetch_id"))


def get_attempted_pages(
    fetches: DataFrame, entry_schema: str, store: Store = materialize
) -> DataFrame:
    """Return one row per attempted page, with the `fetch_id` and `entries` of its first successful fetch.

    Both are null if no fetch succeeded. Bodies are parsed map-side and the declared entry fields
    are materialized, so the result is cheap to reread. To avoid shuffling entries, the few pages
    without exactly one successful fetch are identified from the key and ID columns alone.
    """
    parsed = parse_fetches(spread(fetches, "fetch_id"), entry_schema)
    attempts = store(
        parsed.select(*PAGE_KEY, successful_fetch_id().alias("fetch_id"), "entries")
    )
    page_stats = attempts.groupBy(*PAGE_KEY).agg(
        F.min("fetch_id").alias("first_id"), F.count("fetch_id").alias("good")
    )
    failed_or_duplicated = store(page_stats.filter("good != 1"))
    successful = join_skewed(
        attempts.filter("fetch_id IS NOT NULL"), failed_or_duplicated, PAGE_KEY, "left"
    )
    deduplicated = successful.filter("first_id IS NULL OR fetch_id = first_id").select(
        *attempts.columns
    )
    return deduplicated.unionByName(
        failed_or_duplicated.filter("good = 0").select(*PAGE_KEY),
        allowMissingColumns=True,
    )


def read_page_files(
    spark: SparkSession, folder: str, reader: DataStreamReader | None = None
) -> DataFrame:
    """Read one fetch per response file at `<folder>/<run_id>/<request_id>/<page_no>-<fetch_id>.json`.

    Returns a streaming DataFrame if a stream `reader` is provided.
    """
    files = (reader or spark.read).text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    run_id, request_id, page_no, fetch_id = (
        F.regexp_extract("_metadata.file_path", _FILE_PATH_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    return files.filter(F.col("_metadata.file_path").rlike(_FILE_PATH_PATTERN)).select(
        fetch_id.cast("bigint").alias("fetch_id"),
        run_id.alias("run_id"),
        request_id.cast("bigint").alias("request_id"),
        page_no.cast("int").alias("page_no"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )
