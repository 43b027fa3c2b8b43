"""Small test corpora. All text is synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.functions.literals import literal_rows
from tests.support import sample_dir

SYLLABLES = "ka lo mi tur ne sha vo ré ße qui dan ol".split()

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "ids score digest Keep_Id place frequent document node cell words start shingle unwanted size"
    " shard slot block bucket spans text_sha256 text_hash n_tokens row name"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", ".", ".\n"]) for word in words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60)),
    (1, generate_text(1, 60)),
    (2, generate_text(2, 40)),
    (2, generate_text(3, 40)),
    (None, generate_text(4, 30)),
    (None, generate_text(1, 60)),
    (None, None),
    (3, None),
    (4, ""),
    (5, " \t\r\n\x0b\x0c"),
    (6, "one"),
    (7, "ONE"),
    (
        8,
        "É\u00a0é 漢字\u3000😀\u0000 e\u0301 \u0301x İß\x1c'll  it's ΟΔΟΣ. <|endoftext|> 1,234.5 ",
    ),
    (9, generate_text(5, 30_000)),
    (10, "z" * 20_000),
    (-(2**63), generate_text(6, 20)),
    (2**63 - 1, generate_text(6, 20)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows and add ``CONFLICTING_COLUMNS``."""
    docs = literal_rows(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_ids_and_texts(docs: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` pairs, asserting that the other columns are unchanged."""
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = docs.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return [row[:2] for row in rows]


def run_duckdb_query(query: str, scale: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir(scale)}/{name}.parquet").create_view(
                name
            )
        return connection.sql(query).fetchall()
