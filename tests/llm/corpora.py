"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id variant row count size score kept content name spans n_words start position bucket part".split()
SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, special characters, and duplicate rows and ids."""
    base_text = random_text(1, 120)
    long_text = random_text(2, 60_000)
    colliding_texts = (
        f"{random_text(1, 30)} 8493",
        "clean 87491",
    )  # These collide under Spark's 32-bit ``hash``
    texts = [
        *(
            None,
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "ONE",
            "one two",
            "One  two\n",
            "a b c d",
            "a b c d e",
        ),
        *(
            base_text,
            base_text,
            base_text.upper(),
            base_text.replace(" ", "\t\n "),
            apply_random_edits(base_text, 1, 2),
            apply_random_edits(base_text, 2, 30),
        ),
        *(
            long_text,
            apply_random_edits(long_text, 3, 50),
            "x" * 50_000,
            "x" * 49_999 + "y",
            "la " * 3_000,
            "la " * 20,
            "la di " * 40,
        ),
        *(
            "É é İ ß 😀 a\u00a0b c\u2028d \x00 e\x00 e \x1c\x85 \ufeff e\u0301 ΟΔΟΣ <|endoftext|> it's 12",
            "é É İ ß",
        ),
        "same line\n\nsame line\n \n \nsame line\r\nother",
    ]
    rows = [
        (doc_id, text, ("web", "Web", "", None, "é")[doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        *[(40, random_text(4, 60), "web")] * 3,
        *(
            (41, random_text(5, 60), "web"),
            (41, random_text(6, 70), None),
            (42, random_text(6, 70), "web"),
        ),
        *(
            (None, base_text, "web"),
            (None, random_text(7, 30), "web"),
            (None, None, None),
        ),
        *((doc_id, text, "web") for doc_id in (43, None) for text in colliding_texts),
        *(
            (-(2**63), random_text(8, 20), "web"),
            (2**62 + 1, random_text(8, 20), "web"),
            (2**62, random_text(8, 20), "web"),
        ),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, for order-independent comparison."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, (df.select(*columns) if columns else df).collect()))
