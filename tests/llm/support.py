"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta vü we xo zy an en in on th st".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def generate_prose(seed, n_words):
    """Generate random words of one to four syllables, which compress about as well as real prose."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_documents():
    """Return records covering null, blank and long texts, unusual characters, null ids, and duplicate ids and rows."""
    shared_text = generate_prose("shared", 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, shared_text),
        (4, shared_text),
        (4, generate_prose("same id", 70)),
        (None, shared_text),
        (None, generate_prose("no id", 55)),
        (None, None),
        (-5, "Ünï\u00a0cödé ▁ 😀\x00 \u2028 İ\x1c\x85 " + shared_text.upper()),
        (2**62, shared_text.replace(" ", "\n", 9) + "\n"),
        (6, "x" * 70_000),
        (7, generate_prose("long", 30_000)),
        (8, "one"),
    ]


def documents(spark, records, num_partitions=3):
    return make_df(spark, DOCUMENT_SCHEMA, records).repartition(num_partitions)


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with the operators' output or intermediate columns."""
    default_names = (
        "key",
        "_key",
        "_fact__key",
        "row",
        "shard",
        "count",
        "size",
        "odd.name",
    )
    return df.selectExpr(
        "*",
        *[f"'extra' AS `{name}`" for name in dict.fromkeys([*default_names, *names])],
    )


def run_reference_sql(sql, docs):
    """Run a reference SQL query in DuckDB against a DataFrame of documents and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(sql).to_arrow_table()
