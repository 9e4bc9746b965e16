"""Classify job titles into seniority levels by keyword."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

KeywordRules = Mapping[str, Sequence[str]]

# English and Vietnamese title keywords per level, most senior level first. Keywords match as substrings, so the
# English "director" is classified as C-Level because it contains "cto". Published metrics depend on this behaviour.
LEVEL_KEYWORDS: KeywordRules = {
    "C-Level": (
        "ceo",
        "cfo",
        "cto",
        "chief executive officer",
        "chief financial officer",
        "chief technology officer",
        "giám đốc điều hành",
        "giám đốc tài chính",
        "giám đốc công nghệ",
    ),
    "President": ("president", "chủ tịch"),
    "Deputy Director": ("phó giám đốc",),
    "Director": ("giám đốc",),
    "Deputy Manager": ("deputy manager", "phó phòng"),
    "Manager": ("head of", "manager", "trưởng phòng", "quản lý", "trưởng ban"),
    "Lead": ("lead", "trưởng nhóm", "supervisor", "giám sát"),
    "Senior": ("senior", "cao cấp", "partner"),
    "Specialist": ("specialist", "chuyên viên"),
    "Executive": ("executive",),
    "Professional": (
        "architect",
        "kiến trúc sư",
        "engineer",
        "kỹ sư",
        "bác sĩ",
        "lawyer",
        "luật sư",
        "accountant",
        "kế toán",
    ),
    "Junior": ("junior", "mới ra trường"),
    "Intern": ("intern", "thực tập", "trainee"),
}
DEFAULT_LEVEL = "Staff"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def classify(
    column: str, rules: KeywordRules = LEVEL_KEYWORDS, default: str = DEFAULT_LEVEL
) -> Column:
    """Return the first label with a keyword contained in `column`, or `default` for nulls and unmatched values."""
    when_clauses = " ".join(
        f"WHEN contains({column}, {_quote_sql_string(keyword)}) THEN {_quote_sql_string(label)}"
        for label, keywords in rules.items()
        for keyword in keywords
    )
    return (
        expr(f"CASE {when_clauses} ELSE {_quote_sql_string(default)} END")
        if when_clauses
        else lit(default)
    )
