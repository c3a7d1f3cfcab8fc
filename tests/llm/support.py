"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa

from stumpline.sources.datasets import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Function words and syllables for three synthetic languages.
LANGUAGES = {
    "en": ("the of and to in is", "th er on an re he ing ed st ly"),
    "de": ("der die und in den von", "sch ung ei ch ge keit ä ü be tz"),
    "es": ("de la que el en los", "ción os ñ ado ue ll mente ra do í"),
}

# Edge-case inputs that could break a text operator.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 -- ?!",
    "  padded\twords \n\n twice\n twice\n",
    "no break é İstanbul ΟΔΟΣ 漢字かな 🙂‍↔ \x00 \x1c\x85",
    "we're <|endoftext|>done<|startoftext|> 'll",
    "x" * 30_000,
    "again and " * 30_000,
]


def generate_prose(seed, num_words=120, lang="en"):
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(f"{seed} {lang}")
    function_words, syllables = (part.split() for part in LANGUAGES[lang])
    fragments, separator = [], ".\n"
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(function_words) if rng.random() < 0.3 else word
        word = word.capitalize() if "." in separator else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        fragments.append(word + separator)
    return "".join(fragments).strip()


def generate_low_quality_text(seed, num_words=120):
    """Generate prose and corrupt it in one of three ways, selected by the seed."""
    words = generate_prose(seed, num_words).split()
    variants = [
        [w + "###" for w in words],
        [w.upper() + "!!" for w in words],
        words[:3] * 40,
    ]
    return " ".join(variants[seed % 3])


def make_corpus(spark, rows):
    """Create a documents DataFrame from tuples of id, text and optional language and source."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def make_corpus_from_texts(spark, texts):
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return make_corpus(spark, enumerate(texts))


def collect_by_doc_id(df):
    """Collect a DataFrame into a dict of rows keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def run_duckdb_query(query, **tables):
    """Run a DuckDB query over the given DataFrames and return the sorted rows."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return sorted(
            tuple(row.values()) for row in pa.table(connection.sql(query)).to_pylist()
        )
