"""Test column functions with fixed examples and against Python reference implementations on random strings."""

import html
import random
import re
import unicodedata
from datetime import date
from fractions import Fraction

from pyspark.sql.functions import lit

from joblake.functions import dates, levels, numbers, salary, text
from joblake.operators.frames import create_local_df
from tests.support import evaluate_column_function


def assert_function_outputs(spark, function, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def generate_random_strings(tokens, count=3000, max_tokens=9):
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    }


def test_to_id_parses_whole_numbers_in_decimal_and_scientific_notation(spark):
    variants_of_12 = [
        "12",
        " 12 ",
        "012",
        "+12",
        "12.",
        "12.0",
        "1.20e1",
        "1200E-2",
        ".12e2",
    ]
    variants_of_12 += ["12." + "0" * 60, "0" * 60 + "12"]
    invalid = [
        None,
        "",
        "x",
        "12.5",
        "12d",
        "inf",
        "0x1F",
        "1_0",
        "1,2",
        "12\n",
        ".",
        "1e",
        "1e30",
        "1e-30",
        "0.5",
    ]
    assert_function_outputs(
        spark,
        numbers.to_id,
        dict.fromkeys(variants_of_12, 12)
        | dict.fromkeys(invalid)
        | {"-0.0": 0, "0e99": 0},
    )


def test_to_id_preserves_precision(spark):
    cases = {
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "12." + "0" * 40 + "1": None,
        "0." + "9" * 40: None,
        "0." + "0" * 40 + "7e41": 7,
        "1e-999999999": None,
    }
    assert_function_outputs(spark, numbers.to_id, cases)


def test_to_id_matches_exact_arithmetic(spark):
    def reference_to_id(raw):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", raw):
            return None
        value = Fraction(raw.strip())
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    texts = generate_random_strings(
        ["0", "00000", "1", "92233", "7", ".", ".", "e1", "e-2", "-", " "], 8000
    )
    assert_function_outputs(
        spark,
        numbers.to_id,
        {raw: reference_to_id(raw) for raw in texts if not re.search(r"e-?\d{4}", raw)},
    )


def test_to_integer_allows_whitespace_but_rejects_decimals(spark):
    cases = {"007": 7, "\t-7\xa0\n": -7, "+7": 7, "9223372036854775807": 2**63 - 1}
    assert_function_outputs(
        spark,
        numbers.to_integer,
        cases
        | dict.fromkeys([None, "", "7.0", "1e3", "7 7", "٧", "9223372036854775808"]),
    )


def test_to_amount_accepts_only_finite_decimals(spark):
    cases = {" 1.2e3 ": 1200.0, "-1": -1.0, ".5": 0.5}
    assert_function_outputs(
        spark,
        numbers.to_amount,
        cases | dict.fromkeys([None, "", "1,500", "1d", "NaN", "Infinity", "1e999"]),
    )


def test_salaries_are_normalized_by_currency_label_then_magnitude(spark):
    cases = {
        ("25000000", "vNd"): (1000.0, "USD"),
        ("25000", " VND"): (25000.0, " VND"),
        ("1000000", "USD"): (1000000.0, "USD"),
        ("50000000", None): (2000.0, None),
        ("50000000000", "VND"): (80.0, "USD"),
        ("negotiable", "JPY"): (0.0, "JPY"),
    }
    df = create_local_df(spark, cases, "amount string, salary_currency string")
    assert df.select(
        salary.normalize_salary_usd("amount"), salary.normalize_currency_label()
    ).collect() == list(cases.values())


def test_iso_to_date_key_ignores_time_zones(spark, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    cases = {
        "2026-03-05T23:59:59-11:00": 20260305,
        "2026-3-5": 20260305,
        "2024-02-29Tx": 20240229,
    }
    invalid = [
        None,
        "",
        "2026-02-30",
        "2026-03-05 10:00:00",
        " 2026-03-05",
        "26-03-05",
        "0000-01-01",
        "2026-03-05\n",
    ]
    assert_function_outputs(
        spark, dates.iso_to_date_key, cases | dict.fromkeys(invalid)
    )


def test_date_key_to_date_requires_exactly_eight_digits(spark):
    invalid = [
        None,
        "2025113",
        "20251345",
        "20260229",
        "20251103.0",
        " 20251103",
        "00000101",
    ]
    assert_function_outputs(
        spark,
        dates.date_key_to_date,
        {"20251103": date(2025, 11, 3)} | dict.fromkeys(invalid),
    )


def test_clean_html_unescapes_once_and_strips_tags(spark):
    cases = {
        None: None,
        "": "",
        "a<br>b": "ab",
        "&amp;amp; &lt;b&gt;x &zzz; &amp &#150; &#x1F4CC;": "&amp; x &zzz; & – 📌",
        "<a\nb>c\r\n\r\nd&nbsp;": "<a b>c d",
        "&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";": "A \ufffd",
    }
    assert_function_outputs(spark, text.clean_html, cases)


def test_clean_html_matches_python_reference(spark):
    def reference_clean_html(markup):
        remaining, cleaned = html.unescape(markup), ""
        while remaining:
            tag_end = remaining.find(">")
            is_tag = (
                remaining[0] == "<" and tag_end > 0 and "\n" not in remaining[:tag_end]
            )
            cleaned, remaining = (
                (cleaned, remaining[tag_end + 1 :])
                if is_tag
                else (cleaned + remaining[0], remaining[1:])
            )
        return " ".join(re.split("[\r\n]+", cleaned)).strip()

    tokens = [
        "<",
        ">",
        "\n",
        "\r",
        "a",
        "ế",
        " ",
        "\xa0",
        "\u2028",
        "&lt;",
        "&gt",
        "&amp;",
        "$1",
        "\\",
    ]
    assert_function_outputs(
        spark,
        text.clean_html,
        {
            markup: reference_clean_html(markup)
            for markup in generate_random_strings(tokens)
        },
    )


def test_clean_html_drops_control_character_references_but_keeps_literals(spark):
    char_ref_cases = dict.fromkeys(
        ["a&#1;b", "a&#11;b", "a&#x1f;b", "a&#x7f;b", "a&#xFDD0;b", "a&#xFFFF;b"], "ab"
    )
    assert_function_outputs(
        spark,
        text.clean_html,
        char_ref_cases
        | {"a\x01&#9;\x7fb": "a\x01\t\x7fb", "a\x01b": "a\x01b", "&#x80;": "€"},
    )


def test_clean_text_normalizes_to_lowercase_words(spark):
    decomposed = unicodedata.normalize("NFD", "Kế Toán")
    cases = {
        None: "",
        "<b>Kế Toán</b>++": "kế toán",
        decomposed: "ke toa n",
        "a<i\n>b <> c_1²": "a b c_1²",
        "🔥": "",
    }
    assert_function_outputs(spark, text.clean_text, cases)


def test_clean_text_matches_python_reference(spark):
    def reference_clean_text(remaining):
        cleaned = ""
        while remaining:
            tag_end = remaining.find(">")
            step = tag_end + 1 if remaining[0] == "<" and tag_end > 1 else 1
            cleaned = cleaned + (
                remaining[0] if remaining[0].isalnum() or remaining[0] == "_" else " "
            )
            remaining = remaining[step:]
        return " ".join(cleaned.split()).lower()

    tokens = [
        "<",
        ">",
        "\n",
        "A",
        "Ế",
        "e\u0301",
        " ",
        "\xa0",
        "_",
        "7",
        "$1",
        "\\",
        "𝒜",
        "語",
    ]
    assert_function_outputs(
        spark,
        text.clean_text,
        {raw: reference_clean_text(raw) for raw in generate_random_strings(tokens)},
    )


def test_long_runs_of_unclosed_tags_are_cleaned_without_truncation(spark):
    markup = "<a " * 200_000
    assert evaluate_column_function(spark, text.clean_html, [markup]) == [
        markup.strip()
    ]
    assert evaluate_column_function(spark, text.clean_text, [markup]) == [
        ("a " * 200_000).strip()
    ]


def test_classify_returns_first_matching_level(spark):
    cases = {
        "sales director": "C-Level",
        "doctor": "C-Level",
        "vice president": "President",
        "phó giám đốc": "Deputy Director",
        "senior manager": "Manager",
        "international sales": "Intern",
        "nhân viên": "Staff",
        None: "Staff",
    }
    keyword_cases = {
        keyword: level
        for level, keywords in levels.LEVEL_KEYWORDS.items()
        for keyword in keywords
    }
    assert_function_outputs(spark, levels.classify, cases | keyword_cases)


def test_classify_accepts_custom_keyword_rules(spark):
    rules = {"It's": ["o'b", "50%"], "Path": ["c:\\"]}
    cases = {"o'brien": "It's", "50 %": "none", "c:\\x": "Path"}
    assert_function_outputs(
        spark, lambda column: levels.classify(column, rules, "none"), cases
    )


def test_first_non_empty_falls_back_for_null_and_empty_strings(spark):
    assert_function_outputs(
        spark,
        lambda column: text.first_non_empty(column, lit("other")),
        {None: "other", "": "other", " ": " "},
    )
