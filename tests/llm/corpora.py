"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "é",
    "vo",
    "ni",
    "das",
    "que",
    "ü",
    "bra",
    "X",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  Words",
    "  padded, it's 'quoted' \n\n and\r\nbroken  ",
    "no\N{NO-BREAK SPACE}break\N{IDEOGRAPHIC SPACE} and\x1c \x85 odd\N{LINE SEPARATOR} spaces",
    "\x00nul \N{REPLACEMENT CHARACTER} \N{LOWER ONE EIGHTH BLOCK}mark <s> <|endoftext|> <0x41>",
    "日本語の文章には空白がありません。それでも全文を読みます。",
    "😀🧑‍🚀 𐍈 e\N{COMBINING ACUTE ACCENT} İstanbul ÉCOLE 12345 3.14!!",
    "a" * 3_000,
]

# Names that the operators use for intermediate columns, plus some that need quoting.
COLLIDING_COLUMN_NAMES = """_fields _carried_0 _row _head _strip anchor block blocks bucket bytes closed copies declared draw
    hash leader news piece pool position record root rows stays text_hash verdicts a.b `tick""".split()


def make_random_text(num_words: int, seed: int) -> str:
    """Generate text from random words to avoid accidental duplicate passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows covering nulls in both columns, duplicate rows, duplicate ids and a very long text."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, make_random_text(40_000, 1), make_random_text(60, 2)]
        )
    )
    null_id_rows = [
        (None, make_random_text(60, 2)),
        (None, make_random_text(25, 4)),
        (None, None),
    ]
    return [
        *rows,
        rows[-1],
        (3, make_random_text(30, 3)),
        *null_id_rows,
        (-(2**63), "x"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def add_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with intermediate columns and ``output_columns``. Each holds its own name."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*COLLIDING_COLUMN_NAMES, *output_columns)
        ),
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES
    )
