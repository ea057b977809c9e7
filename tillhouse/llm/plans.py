"""Entry points that run each operator with production settings, given ``(spark, corpus_dir)``.

``corpus_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace

from tillhouse.functions.columns import named_columns
from tillhouse.llm import archive_reader, urls
from tillhouse.llm.archive_writer import write_packages
from tillhouse.llm.bpe import Tokenizer
from tillhouse.llm.context_tree import ContextTreeModel
from tillhouse.llm.decontamination import find_overlaps
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.quality import apply_quality_rules, learn_quality_rules
from tillhouse.llm.scoring import score_texts
from tillhouse.llm.segmentation import learn_lexicon
from tillhouse.llm.similarity import JaccardJoin
from tillhouse.llm.unigram import UnigramModel
from tillhouse.sources.scratch import materialize, scratch_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Tokenizer.from_file(spark, f"{vocab_dir}/{VOCABULARY_FILE}")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify the languages of every document, holding out a third of the documents from training."""
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", _is_in_fold(1, of=3)
    )
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL, deriving the lexicon from page text and labels from unwanted words in the host."""
    pages = read_table(spark, corpus_dir, "pages")
    lexicon = learn_lexicon(
        pages, regexp_replace("html", "<[^<>]*+>", " "), urls.UNWANTED_WORDS
    )
    classifier = urls.learn_url_classifier(pages, lexicon, urls.has_unwanted_host())
    classified_df = urls.classify_urls(pages, classifier, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "host_words", "block_probability"
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    decoded_df = load_tokenizer(spark, tokenizer_dir).round_trip(
        read_table(spark, corpus_dir, "documents")
    )
    summary_cols = named_columns(
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return decoded_df.select("doc_id", *summary_cols)


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the most restrictive of their terms."""
    return scan_licenses(read_table(spark, corpus_dir, "documents"))


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    overlaps = find_overlaps(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    summary_cols = named_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256)",
        contaminated="n_hit > 0",
    )
    return overlaps.select("doc_id", "n_words", "n_hit", *summary_cols)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's basic statistics, whether it is kept, and the first learned rule it violates."""
    docs = read_table(spark, corpus_dir, "documents")
    evaluated_df = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, corpus_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rule"
    )


def archive_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages, read the packages back, and summarize each page's record."""
    archive_dir = scratch_path(spark)
    write_packages(read_table(spark, corpus_dir, "pages"), archive_dir)
    records = archive_reader.read_records(
        archive_reader.list_packages(spark, archive_dir)
    )
    payload_cols = named_columns(
        payload_bytes="bigint(length(payload))", payload_digest="sha1(payload)"
    )
    summary_df = materialize(
        records.select(
            "record_id", "record_type", "refers_to", "page_id", *payload_cols
        )
    )
    return archive_reader.resolve_revisits(
        summary_df, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree weighting and word unigrams, with a 10% holdout."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _is_in_fold(0, of=10)
    unigram_model = UnigramModel(docs.filter(~held_out))
    tree_model = ContextTreeModel(docs.filter(~held_out))
    score_cols = named_columns(
        n_tokens="words.length",
        n_known="words.known",
        train_tokens=f"{unigram_model.total}L",
        base_score="words.log10_p",
        score="tree.log10_p",
        bits_per_byte="tree.bits_per_key",
    )
    return score_texts(docs, {"words": unigram_model, "tree": tree_model}).select(
        "doc_id", held_out.alias("held_out"), *score_cols
    )


def similarity_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates and its number of similar documents."""
    return JaccardJoin(read_table(spark, corpus_dir, "documents")).classes()


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the id's CRC32, which is reproducible across engines. Null ids are in no fold."""
    return expr(f"crc32(CAST(doc_id AS STRING)) % {of} <=> {fold}")
