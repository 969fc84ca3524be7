"""Helpers for building small synthetic corpora with edge-case rows and conflicting column names."""

import random

import duckdb
from pyspark.sql.functions import lit

from hearthline.sources.literals import create_local_dataframe
from tests.support import assert_same_rows, collect_tuples

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "best block copies count digest draw edits is_surplus judgement label length n_tokens posteriors rate row rules "
    "salt score set_id shard size slot start sums text_hash word words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two WORDS ",
    "nul\0inside \x7f \x7f <|endoftext|>",
    "no break  space　 \u0085 here",
    "İstanbul STRAßE ǅ K",
    "汉字没有空格。还有一句，很短",
    "🙂🙃 é 1234567890 !!!",
    "x" * 5000,
]


def corpus(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from ``rows`` and add every column in ``CLASHING_COLUMNS``."""
    return create_local_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, lit("clash"))
    )


def make_numbered_corpus(spark, texts):
    """Create a :func:`corpus` from ``texts`` with sequential IDs starting at 0."""
    return corpus(spark, list(enumerate(texts)))


def random_words(seed, count, syllables="ba ko ti ne ru sa mi lo pe du ga vi"):
    """Generate ``count`` random words from ``syllables``."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(seed, count, **kwargs):
    """Generate a synthetic text of ``count`` words."""
    return " ".join(random_words(seed, count, **kwargs))


def collect_by_id(df):
    """Collect the rows of ``df`` into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def assert_matches_sql(df, data_dir, sql, **tables):
    """Assert that ``df`` matches the DuckDB result of ``sql``, comparing only the columns that the query returns."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        for name, table in tables.items():
            connection.register(name, table)
        result = connection.execute(sql)
        assert_same_rows(
            collect_tuples(df, *[column[0] for column in result.description]),
            result.fetchall(),
        )
