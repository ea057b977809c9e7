"""Corpus preprocessing pipeline: language and quality filtering, deduplication, decontamination, tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables.
Every stage except the last filters ``docs`` and leaves its columns unchanged. Rows with null or duplicate
ids are evaluated on their own text, and empty input produces empty output. To run it as a job::

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.plans import load_tokenizer, read_table
from tillhouse.llm.quality import apply_quality_rules, learn_quality_rules
from tillhouse.llm.similarity import JaccardJoin
from tillhouse.sources.scratch import materialize_steps

# A single known language must account for about half of a document's words.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in a language labelled in ``lang``.

    If no document has a ``lang`` label, there is no training data and all rows are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return (
        identify_languages(_pack_rows(docs), model)
        .filter(f"score >= {MIN_LANGUAGE_SCORE}")
        .select("document.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive, or fails a rule learned from ``labels``."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(_pack_rows(docs), rules).filter("kept").select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one row with the lowest id per group."""
    return JaccardJoin(docs).deduplicated()


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Encoding is lossless; null text yields no tokens."""
    encoded_df = load_tokenizer(spark).encode(docs).drop("text", "token_offsets")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet for the next to read.

    Each output is deleted once the next is written, so scratch space holds at most two copies of the corpus.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)


def main() -> None:
    """Run the pipeline and write its token ids as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus of documents into token ids for training."
    )
    parser.add_argument(
        "corpus_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.corpus_dir).write.parquet(args.output_dir)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so operator output columns cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))


if __name__ == "__main__":
    main()
