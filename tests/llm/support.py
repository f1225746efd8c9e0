"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re

import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "_added __added text_hash start end words window hash block blocks key shard salt bytes first "
    "regions anchor row n_removed removed_spans kept_bytes kept rejected_by n_words findings "
    "labels score n_tokens ids fingerprint component_id item item_id items part at is_first n_rows"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two words here \n",
    "É ß İ 😀 \x00 ▁ 漢字",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate multiline text from random syllables, so that repeated phrases are unlikely."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si tö vé wu the and of".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in random_words
    ).strip()


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    return list(enumerate(EDGE_CASE_TEXTS, first_id))


def documents(spark, rows):
    """Build a documents DataFrame with an extra column for each name in `CONFLICTING_COLUMNS`."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", *extra_columns)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def normalize_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
