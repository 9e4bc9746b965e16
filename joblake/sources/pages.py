"""Readers and parsers for saved job board JSON: the job group taxonomy and search result pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from joblake.operators.dedup import first_by_key
from joblake.operators.frames import eval_once
from joblake.operators.joins import join_dimension
from joblake.schemas import INPUT_SCHEMAS

# Number of postings on a full page. A shorter page marks the end of the results.
PAGE_SIZE = 50

TAXONOMY_ENTRY_SCHEMA = "struct<attributes: struct<groupJobFunctionId: string, groupJobFunctionName: string>>"

# Source field names, in the same order as the crawled_postings columns job_id through job_function.
RAW_POSTING_SCHEMA = """struct<
    jobId: string, jobTitle: string, createdOn: string, approvedOn: string, expiredOn: string, address: string,
    jobDescription: string, jobRequirement: string, salaryMax: string, salaryMin: string, salaryCurrency: string,
    companyId: string, companyName: string, jobUrl: string,
    workingLocations: array<struct<workingLocationId: string, cityName: string>>,
    skills: array<struct<skillId: string, skillName: string>>,
    benefits: array<struct<benefitId: string, benefitNameVI: string, benefitName: string, benefitValue: string>>,
    industriesV3: array<struct<industryV3Id: string, industryV3Name: string>>,
    jobFunctionsV3: struct<jobFunctionV3Id: string, jobFunctionV3Name: string>>"""

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Spark reformats numbers other than plain integers when reading them as strings (25000000.0 becomes '2.5E7'),
# so quote them before parsing. The second pattern skips string literals to avoid matching inside them.
_FRACTION = r"(?:-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|-0)(?=\s*+[,}])"
_UP_TO_FRACTION = (
    rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+{_FRACTION}))*+:\s*+)({_FRACTION})'
)


def _parse_data_array(
    documents: DataFrame, column: str, element_schema: str
) -> DataFrame:
    """Parse `{"data": [...]}` JSON into a `data` column, which is null unless the text is exactly one such object.

    `from_json` stops after the first value and ignores trailing content. To detect truncated or trailing input,
    the text is wrapped in an envelope whose final sentinel field is only parsed if the document is well formed.
    """
    text = col(column)
    quoted = when(
        text.rlike(rf":\s*+{_FRACTION}"),
        regexp_replace(text, _UP_TO_FRACTION, '$1"$2"'),
    ).otherwise(text)
    envelope = concat(lit('{"documents":['), quoted, lit('],"closed":true}'))
    schema = f"documents array<struct<data: array<{element_schema}>>>, closed boolean, broken string"
    data = expr("""
        CASE WHEN _json.closed AND _json.broken IS NULL AND size(_json.documents) = 1 AND _json.documents[0] IS NOT NULL
             THEN coalesce(_json.documents[0].data, array()) END""")
    parsed = documents.withColumn(
        "_json", eval_once(from_json(envelope, schema, _STRICT_JSON))
    )
    return parsed.withColumn("data", data).drop("_json")


def read_taxonomy_files(spark: SparkSession, path: str) -> DataFrame:
    """Read taxonomy JSON files for `job_groups`. File path order determines precedence."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_id", "value AS json_text"
    )


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Read search pages from files laid out as `crawl_date=<day>/group_id=<id>/<page_id>-<page_no>.json`."""
    schema = "value string, crawl_date date, group_id string"
    files = spark.read.schema(schema).text(
        root, wholetext=True, pathGlobFilter="*.json"
    )

    def extract_from_file_name(group_index: int) -> Column:
        return regexp_extract(
            "_metadata.file_name", r"\A([0-9]+)-([0-9]+)\.json\z", group_index
        )

    return files.select(
        extract_from_file_name(1).cast("bigint").alias("page_id"),
        "crawl_date",
        "group_id",
        extract_from_file_name(2).cast("int").alias("page_no"),
        col("value").alias("response_text"),
    )


def job_groups(taxonomy: DataFrame) -> DataFrame:
    """Return the groups to crawl, with string IDs. Drop null, empty and '0' IDs and keep the first entry per ID."""
    entries = _parse_data_array(
        taxonomy, "json_text", TAXONOMY_ENTRY_SCHEMA
    ).selectExpr("file_id", "posexplode(data)")
    groups = entries.selectExpr(
        "col.attributes.groupJobFunctionId AS group_job_function_id",
        "col.attributes.groupJobFunctionName AS group_job_function_name",
        "file_id",
        "pos",
    ).filter("group_job_function_id NOT IN ('', '0')")
    return first_by_key(groups, ["group_job_function_id"], ["file_id", "pos"]).drop(
        "file_id", "pos"
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add a `postings` array using the crawled_postings field names. The array is null for malformed pages."""
    schema = StructType.fromDDL(INPUT_SCHEMAS["crawled_postings"])
    posting_schema = StructType(
        [
            f
            for f in schema
            if f.name not in ("item_id", "crawl_date", "group_job_function")
        ]
    )
    parsed = _parse_data_array(pages, "response_text", RAW_POSTING_SCHEMA)
    return parsed.withColumn(
        "postings", col("data").cast(ArrayType(posting_schema))
    ).drop("data")


def page_entries(parsed: DataFrame, groups: DataFrame) -> DataFrame:
    """Explode pages of known groups into postings. A malformed page yields one placeholder with `readable` false."""
    group_dim = groups.selectExpr("group_job_function_id AS group_id", "*")
    joined = join_dimension(
        parsed.selectExpr("*", "postings IS NOT NULL AS readable"),
        group_dim,
        "group_id",
        "left",
    )
    postings_sql = (
        "if(group_job_function_id IS NULL, array(), coalesce(postings, array(NULL)))"
    )
    exploded = joined.selectExpr(
        "*", f"posexplode({postings_sql}) AS (item_no, posting)"
    )
    entries = exploded.selectExpr(
        "page_id", "item_no", "crawl_date", "posting.*", *groups.columns, "readable"
    )
    array_columns = ("working_locations", "skills", "benefits", "industries")
    return entries.withColumns(
        {name: expr(f"coalesce({name}, array())") for name in array_columns}
    )


def page_postings(entries: DataFrame) -> DataFrame:
    """Return one row per posting on parseable pages of known groups, with its position (`item_no`) and group."""
    return entries.filter("readable").drop("readable")


def as_crawled_items(postings: DataFrame) -> DataFrame:
    """Convert `page_postings` output to the crawled_postings layout. `item_id` sorts by page, then position."""
    group_cols = ["group_job_function_id", "group_job_function_name"]
    df = postings.withColumns(
        {
            "item_id": struct("page_id", "item_no"),
            "group_job_function": struct(*group_cols),
        }
    )
    return df.drop("page_id", "item_no", *group_cols)
