"""Small input tables covering edge cases. All names and texts are synthetic, and some are intentionally malformed."""

import csv
import io
import json
import random
import unicodedata
from datetime import date, datetime, timedelta

from joblake.schemas import LANDING_HEADERS

# Covers gaps of 14 and 15 days, a year boundary, and loads 60 and 61 days before the latest load.
LOAD_DATES = [
    date(2025, 9, 1) + timedelta(days)
    for days in (0, 14, 29, 30, 99, 100, 121, 122, 160)
]
CRAWL_DATES = [date(2026, 2, 8), date(2026, 3, 2)]

JOB_IDS = [
    *range(1, 130),
    0,
    -5,
    65_535,
    65_536,
    2**53 + 1,
    2**53 + 2,
    2**63 - 1,
    -(2**63),
]
INVALID_IDS = [
    None,
    "",
    " ",
    "x",
    "3.5",
    "3d",
    "inf",
    "NaN",
    "0x1F",
    "9" * 21,
    "9223372036854775808",
    "1e",
    "-",
    "١",
]
NAMES = [
    *(
        None,
        "",
        " ",
        "???",
        "NA",
        "SQL",
        " sql\xa0",
        "<b>SQL</b>++",
        "Power BI",
        "power",
        "BI",
        "a a",
        "C_3",
    ),
    *(
        "Kế Toán",
        unicodedata.normalize("NFD", "Kế Toán"),
        'Two\r\n"lines", C:\\',
        "日本語 🔥",
        "ｚ",
        "𝒜",
    ),
]
TITLES = [
    None,
    "",
    "!!",
    "Sales Director",
    "PHÓ GIÁM ĐỐC",
    "Team Lead",
    "team-lead",
    "Nhân viên",
    "International",
]
TEXTS = [None, "", "SQL, Power BI; a a a <i\n>kế toán</i> <> 5 < 6", "nosql power"]
TEXTS += ["&lt;b&gt;A&amp;amp;B<br>c\r\n&nbsp;"]
SALARIES = [
    None,
    "",
    "0",
    "-1",
    "249.99",
    "250",
    " 1.2e3 ",
    "1,500",
    "Thỏa thuận",
    "1e999",
]
SALARIES += ["1000000", "1000001", "3e10"]
CURRENCIES = [None, "USD", "USD", "USD", "VND", "vNd", " VND", "JPY"]
DATE_KEYS = [
    None,
    "0",
    "20250931",
    "2025-11-03",
    "20251103.0",
    "20241231",
    "20250831",
    "20271230",
    "20271231",
]
TIMESTAMPS = [
    None,
    "",
    "2026-02-05T23:30:00+07:00",
    "2026-3-1T01:00:00Z",
    "2025-12-31",
    "2026-02-30",
    "2026-03-05 10:00:00",
]

_JSON_SCALAR_FIELDS = {
    "job_id": "jobId",
    "title": "jobTitle",
    "created_on": "createdOn",
    "approved_on": "approvedOn",
    "expired_on": "expiredOn",
    "address": "address",
    "job_description": "jobDescription",
    "job_requirement": "jobRequirement",
    "salary_max": "salaryMax",
    "salary_min": "salaryMin",
    "salary_currency": "salaryCurrency",
    "company_id": "companyId",
    "company_name": "companyName",
    "job_url": "jobUrl",
}
_JSON_ARRAY_FIELDS = {
    "working_locations": ("workingLocations", ("workingLocationId", "cityName")),
    "skills": ("skills", ("skillId", "skillName")),
    "benefits": (
        "benefits",
        ("benefitId", "benefitNameVI", "benefitName", "benefitValue"),
    ),
    "industries": ("industriesV3", ("industryV3Id", "industryV3Name")),
}


class _RandomDataGenerator(random.Random):
    def bronze_id(self, ids):
        if self.random() < 0.08:
            return self.choice(INVALID_IDS)
        return self.choice(
            ["{}", "{}", "{}", " {} ", "{:+}", "{:022}", "{}.0", "{}0e-1"]
        ).format(self.choice(ids))

    def crawl_id(self, ids):
        if self.random() < 0.1:
            return self.choice([*INVALID_IDS, "7.0"])
        return self.choice(["{}", "{}", "\t{}\xa0", "{:+}", "{:03}"]).format(
            self.choice(ids)
        )

    def job(self):
        """Return a bronze job ID, skewed so that one hot key accounts for about a third of the rows."""
        return self.bronze_id([7] if self.random() < 0.33 else JOB_IDS)

    def salary(self):
        return (
            self.choice(SALARIES)
            if self.random() < 0.4
            else str(self.randrange(3, 30) * 100)
        )

    def date_key(self):
        day = date(2025, 9, 1) + timedelta(
            self.choice([0, 1, 60, 61, 90, 91, 121, 122, 150])
        )
        return self.choice(DATE_KEYS) if self.random() < 0.2 else f"{day:%Y%m%d}"

    def history(self, row_count, row_factory):
        return [
            {"row_id": i * 3, "load_date": self.choice(LOAD_DATES)} | row_factory()
            for i in range(row_count)
        ]

    def posting(self):
        return {
            "job_id": self.job(),
            "title": self.choice(TITLES),
            "job_description": self.choice(TEXTS),
            "job_requirement": self.choice(TEXTS),
            "salary_max": self.salary(),
            "salary_min": self.salary(),
            "salary_currency": self.choice(CURRENCIES),
            "company_id": self.bronze_id([1] * 20 + list(range(30))),
            "job_url": self.choice([None, "https://jobs.example/1"]),
            "job_function_id": self.bronze_id(range(6)),
            "group_job_function_id": self.bronze_id([1, 1, 1, 1, 2, 9]),
            "industry_id": self.bronze_id(range(6)),
        }

    def elements(self, id_field, *name_fields):
        def make_element():
            return {id_field: self.crawl_id(range(6))} | {
                field: self.choice(NAMES) for field in name_fields
            }

        entries = [
            None if self.random() < 0.1 else make_element()
            for _ in range(self.randrange(5))
        ]
        return None if self.random() < 0.1 else entries

    def category(self, kind):
        entry = {
            f"{kind}_id": self.crawl_id(range(4)),
            f"{kind}_name": self.choice(NAMES),
        }
        return None if self.random() < 0.1 else entry

    def item(self):
        return self.posting() | {
            "job_id": self.crawl_id([*JOB_IDS[-20:], 500, 501]),
            "company_id": self.crawl_id(range(6)),
            **{column: self.choice(NAMES) for column in ("company_name", "address")},
            **{
                column: self.choice(TIMESTAMPS)
                for column in ("created_on", "approved_on", "expired_on")
            },
            "working_locations": self.elements("working_location_id", "city_name"),
            "skills": self.elements("skill_id", "skill_name"),
            "benefits": self.elements(
                "benefit_id", "benefit_name_vi", "benefit_name", "benefit_value"
            ),
            "industries": self.elements("industry_id", "industry_name"),
            "job_function": self.category("job_function"),
            "group_job_function": self.category("group_job_function"),
        }

    def page(self, size):
        def to_api_posting(item):
            posting = {
                field: item[column] for column, field in _JSON_SCALAR_FIELDS.items()
            } | {"unknown": {"a": [1.5]}}
            for column, (field, nested_fields) in _JSON_ARRAY_FIELDS.items():
                posting[field] = item[column] and [
                    entry and dict(zip(nested_fields, entry.values()))
                    for entry in item[column]
                ]
            if item["job_function"]:
                nested_fields = ("jobFunctionV3Id", "jobFunctionV3Name")
                posting["jobFunctionsV3"] = dict(
                    zip(nested_fields, item["job_function"].values())
                )
            return posting

        payload = {"data": [to_api_posting(self.item()) for _ in range(size)]}
        return json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def csv_record(self, column_count):
        cells = [
            self.choice([*NAMES, "None", "none", '"', ",", "#1", "7"])
            for _ in range(column_count + self.randint(-1, 1))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(cells)
        return buffer.getvalue().removesuffix("\r\n")


def _generate_search_pages(generator):
    full_page = generator.page(50)
    responses = [
        ("1", 0, full_page),
        ("1", 1, full_page[:-1]),
        ("1", 1, generator.page(9)),
        ("2", 0, generator.page(20)),
        ("2", 1, None),
    ]
    responses += [
        ("misc", 0, generator.page(3)),
        ("98", 0, generator.page(2)),
        ("3", 0, '{"meta": {}}'),
        ("4", 0, generator.page(50)),
    ]
    pages = [
        (crawl_date, *response) for crawl_date in CRAWL_DATES for response in responses
    ] + [(date(2026, 3, 3), "1", 0, "<html>busy</html>")]
    columns = ("page_id", "crawl_date", "group_id", "page_no", "response_text")
    return [dict(zip(columns, (page_id, *page))) for page_id, page in enumerate(pages)]


def _generate_landing_records(generator):
    records = []
    for crawl_date, missing_table in zip(
        [*CRAWL_DATES, date(2026, 3, 3)], [None, "api_city_mapping", "job_cities"]
    ):
        for table, header in LANDING_HEADERS.items():
            data_lines = (
                []
                if table == "industries"
                else ["", *(generator.csv_record(len(header)) for _ in range(25))]
            )
            lines = (
                []
                if table == missing_table
                else [",".join(header.values()), *data_lines]
            )
            records += [
                (crawl_date, f"{table}.csv", *line) for line in enumerate(lines)
            ]
    records.append((date(2026, 3, 4), "notes.txt", 0, "no landing file"))
    columns = ("record_id", "crawl_date", "file_name", "record_no", "csv_text")
    return [
        dict(zip(columns, (record_id, *record)))
        for record_id, record in enumerate(records)
    ]


def generate_edge_case_tables(seed=1):
    """Return all input tables as lists of row dicts, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    groups = [
        (1, "Sales"),
        ("2", None),
        ("1", "Repeat"),
        (0, "All"),
        ("", "Blank"),
        (None, "Draft"),
        ("misc", "Other"),
    ]
    taxonomy_entries = [
        {"attributes": {"groupJobFunctionId": group_id, "groupJobFunctionName": name}}
        for group_id, name in groups
    ]
    lookup_kinds = [
        "city",
        "city",
        "city",
        "benefit",
        "industry",
        "job_function",
        "group_job_function",
        "City",
    ]

    def dimension_row_factory(kind, ids, names):
        return lambda: {
            f"{kind}_id": generator.bronze_id(ids),
            f"{kind}_name": generator.choice(names),
        }

    def bridge_row_factory(kind, ids):
        return lambda: {
            "job_id": generator.choice([generator.job(), generator.job(), "900"]),
            f"{kind}_id": generator.bronze_id(ids),
        }

    def make_job_dates_row():
        date_keys = {
            column: generator.date_key()
            for column in ("created_on_date_key", "expired_on_date_key")
        }
        return {
            "job_id": "900" if generator.random() < 0.02 else generator.job()
        } | date_keys

    def make_lookup_row():
        entry = dimension_row_factory("entry", range(5), NAMES)()
        return entry | {
            "lookup_kind": generator.choice(lookup_kinds),
            "benefit_value": generator.choice(TEXTS),
        }

    def make_arrival_row(arrival_id):
        load_date = generator.choice(LOAD_DATES)
        arrived_at = datetime(
            load_date.year, load_date.month, load_date.day
        ) + timedelta(generator.choice([0, 0, 1, 90]), generator.choice([-1, 0]))
        table_name = generator.choice(["bronze_skills", "Bronze_Skills", "never timed"])
        has_timestamp = table_name != "never timed" and arrival_id % 7
        return {
            "arrival_id": arrival_id,
            "table_name": table_name,
            "arrived_at": arrived_at if has_timestamp else None,
            "load_date": load_date,
        }

    return {
        "group_taxonomy": [
            {
                "file_id": 2,
                "json_text": json.dumps(
                    {"data": [{"attributes": {"groupJobFunctionId": 1}}]}
                ),
            },
            {
                "file_id": 1,
                "json_text": json.dumps(
                    {"data": [*taxonomy_entries, {"type": "bare"}, None]}, indent=2
                ),
            },
            {
                "file_id": 0,
                "json_text": '{"data": [{"attributes": {"groupJobFunctionId": 98}}',
            },
        ],
        "search_pages": _generate_search_pages(generator),
        "crawled_postings": [
            generator.item()
            | {"item_id": item_id, "crawl_date": generator.choice(CRAWL_DATES)}
            for item_id in range(120)
        ],
        "landing_records": _generate_landing_records(generator),
        "bronze_job_postings": generator.history(700, generator.posting),
        "bronze_job_timelife": generator.history(550, make_job_dates_row),
        "bronze_companies": generator.history(
            50, dimension_row_factory("company", range(25), NAMES)
        ),
        "bronze_skills": generator.history(
            90, dimension_row_factory("skill", range(24), NAMES)
        ),
        "bronze_lookups": generator.history(200, make_lookup_row),
        "bronze_job_skills": generator.history(
            2400, bridge_row_factory("skill", [1, 1, 1, *range(26)])
        ),
        "bronze_job_benefits": generator.history(
            300, bridge_row_factory("benefit", range(6))
        ),
        "bronze_job_cities": generator.history(
            400, bridge_row_factory("city", range(6))
        ),
        "bronze_arrivals": [make_arrival_row(arrival_id) for arrival_id in range(200)],
    }
