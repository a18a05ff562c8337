"""From raw documents to token files: identify, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the schema of
``docs``, including any extra columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py --data tables --output tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from firsttry.llm.decontamination import drop_contaminated
from firsttry.llm.jaccard_join import drop_near_duplicates
from firsttry.llm.language import fit_language_model, filter_known_languages
from firsttry.llm.mixing import Mix, assign_cyclic_weights
from firsttry.llm.queries import SOURCE_WEIGHTS, read_table, compute_token_digests
from firsttry.session import default_settings
from firsttry.sources.scratch import materialize

# Output directory for token files. If unset, the files only last until the application exits.
TOKEN_FOLDER_CONF = "spark.firsttry.tokenFolder"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is mostly in an unknown language."""
    return filter_known_languages(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping the first of each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. Upsampled documents keep their ID."""
    return Mix.plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).take(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files and return each row's location, token count and checksum."""
    return compute_token_digests(docs, spark.conf.get(TOKEN_FOLDER_CONF, None))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="holds the documents and benchmark tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token files"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with default_settings(spark, {TOKEN_FOLDER_CONF: options.output}):
        totals = (
            run(spark, options.data)
            .selectExpr("count(*)", "nvl(sum(n_tokens), 0)")
            .first()
        )
        print(
            f"{totals[0]} documents, {totals[1]} tokens in {spark.conf.get(TOKEN_FOLDER_CONF)}"
        )


if __name__ == "__main__":
    main()
