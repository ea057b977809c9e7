"""Test the corpus pipeline on sample data with injected bad documents, and each stage on edge-case and empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows
from tillhouse.llm import plans

FILTERS = dict(corpus_pipeline.STAGES[:-1])


def test_drops_injected_bad_documents_and_keeps_clean_ones(spark, sample, tmp_path):
    good_quality_ids = {
        label["doc_id"] for label in sample("labels") if label["quality"]
    }
    source_docs = [
        doc
        for doc in sample("documents")
        if doc["doc_id"] in good_quality_ids and doc["n_chars"] > 2000
    ]
    # Reversing the word order preserves a text's quality but removes its overlap with other texts.
    reversed_texts = (
        "\n".join(" ".join(line.split()[::-1]) for line in doc["text"].split("\n"))
        for doc in source_docs
    )
    *clean_texts, text_to_garble, text_to_contaminate = list(
        {text[:1500]: text for text in reversed_texts}.values()
    )[:12]
    bad_texts = [
        clean_texts[0],
        clean_texts[1] + " one more",
        "это другой язык " + " ".join(f"слово{n}" for n in range(60)),
    ]
    bad_texts += [
        text_to_garble.replace(" ", "#$% "),
        f"{text_to_contaminate} {sample('benchmark')[0]['text']}",
        None,
    ]
    injected_docs = [
        {"doc_id": 10**6 + n, "text": text}
        for n, text in enumerate(clean_texts + bad_texts)
    ]
    for name in ("documents", "labels", "benchmark"):
        rows = sample(name) + (injected_docs if name == "documents" else [])
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_rows = collect_sorted_rows(
        plans.load_tokenizer(spark).decode(encoded_df), "doc_id", "decoded"
    )
    assert [
        text.decode() for doc_id, text in decoded_rows if doc_id >= 10**6
    ] == clean_texts
    assert (
        len({text for _, text in decoded_rows})
        == len(decoded_rows)
        > 0.6 * len(sample("documents"))
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [("language", 4), ("quality", 1), ("near_duplicates", 6), ("decontamination", 10)],
)
def test_filter_preserves_schema_and_values_of_edge_case_rows(
    spark, sample_dir, name, kept
):
    ids = [None, None, -1, -1, -2, -3, -3, -4, -5, -6]
    docs = documents(spark, [*EDGE_CASE_TEXTS, LONG_TEXT], ids).withColumn(
        "lang", when(col("doc_id") < -1, "xx")
    )
    result_df = FILTERS[name](spark, docs, sample_dir)
    rows = collect_sorted_rows(result_df)
    assert (
        result_df.dtypes == docs.dtypes
        and set(rows) <= set(collect_sorted_rows(docs))
        and len(rows) == kept
    )


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark, sample_dir):
    docs = documents(spark, ["some words"]).withColumn("lang", lit(None).cast("string"))
    assert FILTERS["language"](spark, docs, sample_dir).count() == 1


def test_encoding_keeps_every_row(spark, sample_dir):
    encoded_df = corpus_pipeline.encode_tokens(
        spark, documents(spark, [None, "", "a", "a"], [None, 1, 2, 2]), sample_dir
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "n_tokens", "score") == [
        (n, int(n == 2), "extra") for n in (None, 1, 2, 2)
    ]


def test_empty_input_produces_empty_output(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
