"""Test the JSON page and CSV readers. The malformed documents and records are synthetic."""

import csv
import json
import random
from datetime import date

from joblake.operators.frames import create_local_df
from joblake.schemas import INPUT_SCHEMAS
from joblake.sources import csv_files, pages
from tests.support import assert_same_rows

DAY = date(2026, 3, 9)


def parse_postings(spark, payloads):
    rows = [(page_id, DAY, "1", 0, payload) for page_id, payload in enumerate(payloads)]
    parsed_df = pages.parse_pages(
        create_local_df(spark, rows, INPUT_SCHEMAS["search_pages"])
    )
    return [row.postings for row in parsed_df.orderBy("page_id").collect()]


def test_page_must_be_single_json_object_matching_schema(spark):
    valid = '{"data": [{"jobId": 1}]}'
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid[:-2],
        valid + "}",
        valid + " x",
        valid + valid,
    ]
    invalid += [
        valid + ',"a":1',
        valid.replace('"', "'"),
        '{"data": {}}',
        '{"data": [7]}',
        '{"data": [{"skills": "a"}]}',
    ]
    assert dict(zip(invalid, parse_postings(spark, invalid))) == dict.fromkeys(invalid)
    assert parse_postings(
        spark, ["{}", '{"data": null}', ' {"data": [],\n"closed": 1}\n']
    ) == [[], [], []]


def test_preserves_numeric_literals_verbatim(spark):
    literals = [
        "25000000.0",
        "1.50",
        "1e3",
        "-2.5E-1",
        "-0",
        "7",
        "123456789012345678901234567890",
    ]
    postings = ", ".join(
        f'{{"jobTitle": "a\\":1.50, \\\\", "salaryMax" : {number}}}'
        for number in literals
    )
    (parsed,) = parse_postings(
        spark, [f'{{"scores": [1.5], "data": [{postings}], "took": 0.10}}']
    )
    assert [(posting.title, posting.salary_max) for posting in parsed] == [
        ('a":1.50, \\', text) for text in literals
    ]


def test_parses_large_page_with_floats_without_truncation(spark):
    postings = [{"jobTitle": '"é' * 50_000}] * 5 + [{"jobId": 1}] * 9000
    (parsed,) = parse_postings(spark, [json.dumps({"data": postings, "took": 0.5})])
    assert len(parsed) == 9005 and len(parsed[0].title) == 100_000


def test_reads_pages_and_taxonomy_from_files(spark, tmp_path):
    partition_dir = tmp_path / "pages" / f"crawl_date={DAY}" / "group_id=07"
    partition_dir.mkdir(parents=True)
    (partition_dir / "12-0.json").write_text('{\n"data": []\n}')
    (tmp_path / "groups.json").write_text(
        json.dumps({"data": [{"attributes": {"groupJobFunctionId": 7}}]}, indent=2)
    )

    assert pages.read_page_files(spark, str(tmp_path / "pages")).collect() == [
        (12, DAY, "07", 0, '{\n"data": []\n}')
    ]
    assert pages.job_groups(
        pages.read_taxonomy_files(spark, str(tmp_path / "groups.json"))
    ).collect() == [("7", None)]


def generate_edge_case_rows(count):
    rng = random.Random(1)
    tokens = [",", '"', "\\", "\n", "\r", "\r\n", " ", "\xa0", "#", "a", "ế🔥"]
    return [
        (str(n), *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in "ab"))
        for n in range(count)
    ]


def test_csv_round_trips_through_spark_and_python_readers(spark, tmp_path):
    rows = [*generate_edge_case_rows(2000), ("null", None, None)]
    schema = "id string, a string, b string"
    csv_files.write_csv(create_local_df(spark, rows, schema), str(tmp_path))

    assert_same_rows(csv_files.read_csv(spark, str(tmp_path), schema), rows)
    records = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *data = csv.reader(csv_file)
        assert header == ["id", "a", "b"]
        records += data
    assert_same_rows(records, [[cell or "" for cell in row] for row in rows])


def test_record_parser_uses_same_csv_dialect_as_file_reader(spark):
    rows = generate_edge_case_rows(2000)
    texts = [
        ",".join('"' + cell.replace('"', '""') + '"' for cell in row) for row in rows
    ]
    records = [
        (record_id, DAY, "companies.csv", 1, text)
        for record_id, text in enumerate(texts)
    ]
    parsed_df = csv_files.parse_landing_records(
        create_local_df(spark, records, INPUT_SCHEMAS["landing_records"]), "companies"
    )
    assert_same_rows(
        parsed_df.filter("rejected_record IS NULL").select(
            "company_id", "company_name", "address"
        ),
        rows,
    )


def test_pads_missing_fields_and_rejects_records_with_extra_fields(spark, tmp_path):
    lines = [
        "skillId,skillName",
        "1",
        '2,"NA"',
        "3,none",
        "4, NA",
        '5,"a,b",',
        '"6,a,b"',
        "",
        "7,a,b",
    ]
    (tmp_path / "skills.csv").write_text("\r\n".join(lines), newline="")
    records = [
        (line_number, DAY, "skills.csv", line_number, line)
        for line_number, line in enumerate(lines)
    ]

    for parsed_df in (
        csv_files.read_landing_set(spark, [str(tmp_path / "skills.csv")], "skills"),
        csv_files.parse_landing_records(
            create_local_df(spark, records, INPUT_SCHEMAS["landing_records"]), "skills"
        ),
    ):
        rows = parsed_df.select("skill_id", "skill_name", "rejected_record").collect()
        accepted = [
            ("1", None),
            ("2", None),
            ("3", "none"),
            ("4", " NA"),
            ("6,a,b", None),
        ]
        assert_same_rows([row[:2] for row in rows if not row.rejected_record], accepted)
        assert sorted(row.rejected_record for row in rows if row.rejected_record) == [
            '5,"a,b",',
            "7,a,b",
        ]
