"""Small synthetic corpora for tests."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firsttry.operators.reshape import create_small_df

SYLLABLES = {
    "north": "ka ri sto hel vun dri mak tor",
    "south": "lu mé ça pio nez qua bel iño",
    "east": "zy wo gx chu jia fen xio wyz",
}
VOCABULARIES = {
    language: [
        "".join(parts) for n in (2, 3) for parts in product(syllables.split(), repeat=n)
    ]
    for language, syllables in SYLLABLES.items()
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!! ???",
    "12 34",
    "\x00",
    "one",
    "😀 𝔘𝔫𝔦 中文 İ ß",
    "x" * 70_000,
]

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "rank",
    "digest",
    "bucket",
    "copies",
    "words",
    "found",
    "_salt",
    "a.b c",
)


def generate_text(n_words: int, seed: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARIES[language], k=n_words)
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def replace_words(text: str, positions) -> str:
    words = text.split(" ")
    return " ".join(
        f"other{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_corpus(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return create_small_df(spark, rows, schema).repartition(3)


def with_colliding_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.collect()
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def collect_by_doc_id(result_df: DataFrame) -> dict:
    return {row.doc_id: row for row in result_df.collect()}
