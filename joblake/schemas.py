"""Names and explicit schemas for tables and files. Readers in this package never use schema inference."""

from typing import NamedTuple


class Dimension(NamedTuple):
    """A dimension table referenced by postings, with a key column and a name column."""

    table: str
    kind: str

    @property
    def key(self) -> str:
        return f"{self.kind}_id"

    @property
    def name(self) -> str:
        return f"{self.kind}_name"


COMPANIES = Dimension("companies", "company")
CITIES = Dimension("cities", "city")
SKILLS = Dimension("skills", "skill")
BENEFITS = Dimension("benefits", "benefit")
INDUSTRIES = Dimension("industries", "industry")
JOB_FUNCTIONS = Dimension("job_functions", "job_function")
JOB_GROUPS = Dimension("group_job_functions", "group_job_function")

DIMENSIONS = (
    COMPANIES,
    CITIES,
    SKILLS,
    BENEFITS,
    INDUSTRIES,
    JOB_FUNCTIONS,
    JOB_GROUPS,
)

# Dimensions referenced directly by a foreign key on the posting.
DIRECT_DIMENSIONS = (COMPANIES, JOB_FUNCTIONS, JOB_GROUPS, INDUSTRIES)

# Maps each many-to-many bridge table to the dimension it links postings to.
LINKS = {"job_skills": SKILLS, "job_benefits": BENEFITS, "job_cities": CITIES}

# Small dimensions whose history shares the bronze_lookups input table, distinguished by lookup_kind.
LOOKUPS = (CITIES, BENEFITS, INDUSTRIES, JOB_FUNCTIONS, JOB_GROUPS)

# Maps column names to CSV header names for each dataset in a daily crawl.
LANDING_HEADERS = {
    "job_postings": {
        "job_id": "job_id",
        "title": "title",
        "job_description": "jobDescription",
        "job_requirement": "jobRequirement",
        "salary_max": "salaryMax",
        "salary_min": "salaryMin",
        "salary_currency": "salaryCurrency",
        "company_id": "companyId",
        "job_url": "job_url",
        "job_function_id": "jobFunctionId",
        "group_job_function_id": "groupJobFunctionId",
        "industry_id": "industryId",
    },
    "job_timelife": {
        "job_id": "job_id",
        "created_on_date_key": "createdOnDateKey",
        "approved_on_date_key": "approvedOnDateKey",
        "expired_on_date_key": "expiredOnDateKey",
    },
    "companies": {
        "company_id": "companyId",
        "company_name": "companyName",
        "address": "address",
    },
    "cities": {"city_id": "cityId", "city_name": "cityName"},
    "api_city_mapping": {"api_city_id": "apiCityId", "city_id": "cityId"},
    "skills": {"skill_id": "skillId", "skill_name": "skillName"},
    "benefits": {
        "benefit_id": "benefitId",
        "benefit_name": "benefitName",
        "benefit_value": "benefitValue",
    },
    "industries": {"industry_id": "industryId", "industry_name": "industryName"},
    "job_functions": {
        "job_function_id": "jobFunctionId",
        "job_function_name": "jobFunctionName",
    },
    "group_job_functions": {
        "group_job_function_id": "groupJobFunctionId",
        "group_job_function_name": "groupJobFunctionName",
    },
    "job_skills": {"job_id": "jobId", "skill_id": "skillId"},
    "job_benefits": {"job_id": "jobId", "benefit_id": "benefitId"},
    "job_cities": {"job_id": "jobId", "city_id": "cityId"},
}

# The twelve tables of the bronze and silver layers. The city mapping is landed but never loaded.
LAYER_TABLES = tuple(name for name in LANDING_HEADERS if name != "api_city_mapping")


def text_schema(table: str) -> str:
    """Return the DDL schema of a landing dataset, with every column typed as string."""
    return ", ".join(f"{column} string" for column in LANDING_HEADERS[table])


def bronze_schema(table: str) -> str:
    """Return the DDL schema of a bronze table. Bridge tables omit `row_id` because append order is irrelevant."""
    return f"{'' if table in LINKS else 'row_id bigint, '}{text_schema(table)}, load_date date"


# Schemas of the Parquet tables in an input directory, each stored as <name>.parquet.
INPUT_SCHEMAS = {
    "group_taxonomy": "file_id bigint, json_text string",
    "search_pages": "page_id bigint, crawl_date date, group_id string, page_no int, response_text string",
    "crawled_postings": """
        item_id bigint, crawl_date date, job_id string, title string,
        created_on string, approved_on string, expired_on string, address string,
        job_description string, job_requirement string,
        salary_max string, salary_min string, salary_currency string,
        company_id string, company_name string, job_url string,
        working_locations array<struct<working_location_id: string, city_name: string>>,
        skills array<struct<skill_id: string, skill_name: string>>,
        benefits array<struct<
            benefit_id: string, benefit_name_vi: string, benefit_name: string, benefit_value: string>>,
        industries array<struct<industry_id: string, industry_name: string>>,
        job_function struct<job_function_id: string, job_function_name: string>,
        group_job_function struct<group_job_function_id: string, group_job_function_name: string>
    """,
    "landing_records": "record_id bigint, crawl_date date, file_name string, record_no bigint, csv_text string",
    "bronze_job_postings": bronze_schema("job_postings"),
    "bronze_job_timelife": bronze_schema("job_timelife"),
    "bronze_companies": bronze_schema("companies"),
    "bronze_skills": bronze_schema("skills"),
    "bronze_lookups": (
        "row_id bigint, lookup_kind string, entry_id string, entry_name string, benefit_value string, load_date date"
    ),
    "bronze_job_skills": bronze_schema("job_skills"),
    "bronze_job_benefits": bronze_schema("job_benefits"),
    "bronze_job_cities": bronze_schema("job_cities"),
    "bronze_arrivals": "arrival_id bigint, table_name string, row_id bigint, arrived_at timestamp_ntz, load_date date",
}

# The input tables that make up the bronze history, excluding the loader's arrival log.
HISTORY_INPUTS = tuple(
    name
    for name in INPUT_SCHEMAS
    if name.startswith("bronze_") and name != "bronze_arrivals"
)
