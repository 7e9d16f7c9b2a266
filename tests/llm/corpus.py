"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa

from tests.support import collect_tuples

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])


def generate_words(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def generate_text(seed, num_words, syllables=SYLLABLES):
    """Generate ``num_words`` words of text, with 8 words per sentence and 40 per line."""
    words = generate_words(seed, num_words, syllables)
    separators = (
        ".\n" if pos % 40 == 0 else ". " if pos % 8 == 0 else " "
        for pos in range(1, num_words + 1)
    )
    return (
        "".join(word + sep for word, sep in zip(words, separators, strict=True)).rstrip(
            ". \n"
        )
        + "."
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(words, width=5):
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


# Null and duplicate ids and texts, a duplicate row, texts without words or letters, non-Latin scripts, and a long text.
EDGE_CASE_ROWS = [
    (None, generate_text("unnamed", 30)),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "123 !!! \x00 \U0001f600"),
    (9005, generate_text("twice", 30)),
    (9005, generate_text("twice", 30)),
    (9006, generate_text("one text", 30)),
    (9006, generate_text("another text", 30)),
    (9007, "İstanbul ΣΟΦΟΣ straße\u00a0ohne\u2003Ende 漢字。"),
    (-9008, generate_text("long", 30_000)),
]


def make_documents_df(spark, rows, num_partitions=3):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal names, need quoting, or have a non-comparable type."""
    extra_cols = (
        f"'extra' AS `{name}`"
        for name in (*names, "a.b", "key", "count", "col", "size", "label", "row")
    )
    return df.selectExpr("*", *extra_cols, "map(1, 2) AS attributes")


def assert_preserves_extra_columns(result):
    assert set(
        collect_tuples(result, "`a.b`", "key", "count", "col", "size", "label", "row")
    ) == {("extra",) * 7}
    assert len({name.lower() for name in result.columns}) == len(result.columns)
