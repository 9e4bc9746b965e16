"""Small test corpora. All texts are synthetic."""

import hashlib
import os
import random

import pyarrow.parquet as pq

from joblake.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' intermediate columns, plus one that looks like a nested field.
CLASHING_COLUMNS = (
    "row",
    "row_text",
    "doc_order",
    "start",
    "names",
    "lines",
    "size",
    "host",
    "cut",
    "tokens",
    "a.b",
)


def vocabulary_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def make_documents(spark, rows):
    """Create a DataFrame of (doc_id, text) rows with at most three partitions."""
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def clashing_columns_preserved(rows):
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def read_parquet_rows(data_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def generate_text(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "su", "tor", "an", "ß", "el", "ri"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


def repetitive_corpus():
    """Build a corpus of exact duplicates, near-duplicates, shared passages, repetitive texts and edge-case rows."""
    rng = random.Random(1)
    passage = generate_text("passage", 45)
    original = generate_text("original", 300)
    rows = [(i, generate_text(i, rng.randint(1, 120))) for i in range(30)]
    rows += [
        (100 + i, f"{generate_text(-i, i)}\n{passage}\t{generate_text(-i - 50, 25)} ")
        for i in range(40)
    ]
    for i in range(12):
        words = original.split()
        words[rng.randrange(300)] = words[rng.randrange(300)] = "edited"
        rows.append((200 - i, " ".join(words)))
    rows += [
        (300, original),
        (301, original),
        (-5, original[200:900]),
        (302, original.replace(" ", " \n ")),
    ]
    rows += [
        (310, "ab " * 700),
        (311, "z" * 100),
        (312, "z" * 101),
        (313, "go " * 20),
        (314, "oh " * 21),
    ]
    rows += [
        (
            320,
            generate_text("long", 12_000)
            + " "
            + passage
            + " "
            + generate_text("long", 2_000),
        )
    ]
    rows += [(321, " ".join(rng.choices("ab", k=4000))), (322, "😀é" * 60)]
    rows += [
        (330, None),
        (331, ""),
        (332, " \n"),
        (None, passage),
        (None, None),
        (None, generate_text("alone", 40)),
    ]
    rows += [(340, generate_text("twice", 50))] * 3 + [
        (341, generate_text("shared id", 50)),
        (341, generate_text("shared id", 60)),
    ]
    return rows
