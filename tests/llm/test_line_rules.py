from joblake.llm import queries
from joblake.llm.line_rules import clean_lines
from tests.llm import brute_force
from tests.llm.support import (
    make_documents,
    clashing_columns_preserved,
    generate_text,
    read_parquet_rows,
    sorted_tuples,
    with_clashing_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_brute_force_on_edge_cases(spark):
    half_repeated = " ".join([*map(str, range(30)), *["a"] * 30])
    texts = [
        None,
        "",
        " \n \n",
        "a b",
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx\r\nx",
        "😀 #<é>\x0b|",
    ]
    texts += [
        half_repeated,
        half_repeated + " a",
        generate_text(1, 150_000),
        "line one.\n" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a b")]
    docs = with_clashing_columns(make_documents(spark, rows)).selectExpr(
        "*", "'replaced' AS N_WORDS"
    )
    result = clean_lines(docs).collect()

    assert sorted_tuples(row[:2] for row in result) == sorted_tuples(
        rows
    ) and clashing_columns_preserved(result)
    for row in result:
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force.text_counts(
            row.text
        )
        assert not (row.base_failed and row.kept)


def test_removes_low_quality_lines_and_preserves_prose(spark):
    prose = [
        generate_text(1, 200),
        "",
        'She said: "Enough!"',
        generate_text(2, 14).rstrip("."),
        generate_text(3, 60) + " Privacy policy.",
    ]
    navigation = [
        "Home | News | Contact us.",
        "Shop > Shoes > Boots",
        "Sign in",
        "12 comments",
    ]
    boilerplate = ["All rights reserved.", "This site uses cookies."]
    punctuation = ["A heading", "BUY!! IT!! NOW!!", "so### very$$$ cheap***."]
    text = "\n".join([*navigation, prose[0], *boilerplate, *prose[1:], *punctuation])
    row = clean_lines(make_documents(spark, [(1, text)])).first()

    assert row.clean_text == "\n".join(prose) and row.kept
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (4, 2, 3)
    assert row.lost_chars == len(
        "".join(navigation + boilerplate + punctuation).replace(" ", "")
    )


def test_rejects_documents_with_over_thirty_percent_of_chars_removed(spark):
    sentence = " ".join(f"{i:02}." for i in range(70))
    docs = make_documents(
        spark,
        [
            (removed_chars, f"{sentence}\n{'x' * removed_chars}")
            for removed_chars in (90, 91)
        ],
    )
    assert dict(clean_lines(docs).select("doc_id", "kept").collect()) == {
        90: True,
        91: False,
    }


def test_report_matches_brute_force_counts_and_quality_labels(spark, sample_dir):
    report = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_dir).collect()
    }
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        assert tuple(
            report[doc_id][name] for name in COUNT_COLUMNS
        ) == brute_force.text_counts(text)
    labels = read_parquet_rows(sample_dir, "labels", "doc_id", "quality")
    correct = [
        report[doc_id].kept == bool(quality)
        for doc_id, quality in labels
        if not report[doc_id].base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)
