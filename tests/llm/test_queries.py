"""Test the predefined corpus queries and the pipeline on stored tables and synthetic data."""

import html
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, sin, transform
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import collect_multiset, make_text, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.rows import column, make_df, collect_by_key
from tillwatch.llm import queries, statements
from tillwatch.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark, medium_dir):
    return collect_by_key(
        queries.read_corpus_table(spark, medium_dir, "documents"), "doc_id"
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.ngram_jaccard_join, statements.SIMILARITY_GROUPS_SQL),
        (queries.line_dedup, statements.LINES_KEPT_SQL),
    ],
    ids=["groups", "lines"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        assert_same_rows(query(spark, medium_dir), conn.sql(sql).to_arrow_table())


def test_decontamination_flags_all_verbatim_matches_with_few_false_positives(
    spark, medium_dir, docs
):
    items = [
        row.text
        for row in queries.read_corpus_table(spark, medium_dir, "benchmark").collect()
    ]
    verbatim_ids = {
        doc_id
        for doc_id, doc in docs.items()
        if any(item in doc["text"] for item in items)
    }
    contaminated = collect_by_key(
        queries.benchmark_decontamination(spark, medium_dir).filter("contaminated"),
        "doc_id",
    )
    assert (
        verbatim_ids
        and verbatim_ids <= contaminated.keys()
        and len(contaminated) <= 1.1 * len(verbatim_ids)
    )


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir, docs):
    rows = collect_by_key(queries.language_id(spark, medium_dir), "doc_id")
    held_out = [doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 5 == 0]
    assert sorted(held_out) == sorted(
        doc_id for doc_id, row in rows.items() if row["held_out"]
    )
    assert sum(
        rows[doc_id]["lang_pred"] == docs[doc_id]["lang"] for doc_id in held_out
    ) >= 0.98 * len(held_out)


def test_html_extraction_returns_article_text(spark, medium_dir):
    extracted = collect_by_key(queries.html_extraction(spark, medium_dir), "page_id")
    for page_id, page in collect_by_key(
        queries.read_corpus_table(spark, medium_dir, "pages"), "page_id"
    ).items():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        assert extracted[page_id] == {
            "page_id": page_id,
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }


def test_shards_include_size_and_checksum_of_every_document(spark, medium_dir, docs):
    encoded = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    )
    assert (
        collect_multiset(
            queries.balanced_shards(spark, medium_dir).select(
                "doc_id", "size", "text_crc32"
            )
        )
        == expected
    )


def test_packing_uses_near_optimal_sequence_count(spark, medium_dir, docs):
    pieces = queries.best_fit_packing(spark, medium_dir).collect()
    assert {piece.doc_id for piece in pieces} == docs.keys()
    assert (
        len({piece.sequence_id for piece in pieces})
        <= 1.01 * sum(piece.length for piece in pieces) / 2048 + 1
    )


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (queries.url_filter, "pages", "page_id"),
        (queries.embedding_near_dedup, "embeddings", "vec_id"),
        (queries.passage_dedup, "documents", "doc_id"),
    ],
)
def test_query_returns_every_row_once(spark, small_dir, query, table, key):
    input_df = queries.read_corpus_table(spark, small_dir, table)
    assert (
        collect_by_key(query(spark, small_dir), key).keys()
        == collect_by_key(input_df, key).keys()
    )


def test_links_synthetic_near_duplicate_embeddings(spark, small_dir, folder):
    original_df = queries.read_corpus_table(spark, small_dir, "embeddings")
    perturbed = transform(
        "embedding", lambda value, index: value * (1 + 0.1 * sin(index))
    ).cast("array<float>")
    input_df = original_df.union(
        original_df.withColumns({"vec_id": -1 - col("vec_id"), "embedding": perturbed})
    ).orderBy("vec_id")
    input_df.write.parquet(f"{folder}/embeddings.parquet")
    vectors, labels = (
        np.array(column(input_df, name, "vec_id")) for name in ("embedding", "label")
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    link_counts = ((vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    assert (
        column(queries.embedding_near_dedup(spark, folder), "n_links", "vec_id")
        == link_counts.tolist()
        and link_counts.all()
    )


def test_packed_piece_checksums_match_reference_token_ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = dict(
        queries.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for piece in queries.best_fit_packing(spark, small_dir).collect():
        ids = np.array(
            [*tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids, 0],
            "<u4",
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )


def test_each_pipeline_stage_produces_expected_output(spark, folder):
    benchmark_item = make_text(30, "item")
    boilerplate = make_text(8, "notice")
    original = make_text(200, "original")
    texts = {n: make_text(60, n, ("en", "de")[n % 2]) for n in range(20)}
    texts |= {
        20: None,
        22: "1 2 3",
        24: original,
        26: f"{original} more",
        28: f"{make_text(40, 28)} {benchmark_item}",
    }
    texts |= {n: f"{boilerplate}\n{make_text(50, n)}" for n in (30, 32, 34)}
    rows = [(n, text, ("en", "de")[n % 2]) for n, text in texts.items()]
    rows += [
        rows[0],
        (None, make_text(60, "no id"), None),
        (36, make_text(30_000, "long"), "en"),
    ]
    make_df(spark, "item_id long, text string", [(1, benchmark_item)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )

    docs, dropped_ids_by_stage = (
        with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, rows), "score", "n_lines", "matches"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids_by_stage.append(
            sorted(
                doc_id
                for (doc_id,) in (
                    collect_multiset(docs.select("doc_id"))
                    - collect_multiset(output_df.select("doc_id"))
                )
            )
        )
        docs = output_df
    assert dropped_ids_by_stage == [[20, 22], [], [0, 26], [28]]
    assert docs.filter(col("text").contains(boilerplate)).select(
        "doc_id"
    ).collect() == [(34,)]
    assert docs.filter("n_chars = length(text)").count() == docs.count()
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert collect_multiset(
        packed_df.filter("piece = 0").select("doc_id")
    ) == collect_multiset(docs.select("doc_id"))


def test_pipeline_handles_empty_corpus(spark, folder):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "item_id long, text string", []).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []


def test_keeps_unlabelled_corpus_and_drops_documents_emptied_by_dedup(
    spark, folder, caplog
):
    texts = [None, "1 2 3", make_text(30, "alone"), *[make_text(30, "copied")] * 3]
    docs = corpus_pipeline.keep_known_languages(
        spark, make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))), folder
    )
    assert (
        sorted(collect_by_key(docs, "doc_id")) == [2, 3, 4, 5]
        and "no document has a lang" in caplog.text
    )
    assert sorted(
        collect_by_key(
            corpus_pipeline.remove_boilerplate_lines(spark, docs, folder), "doc_id"
        )
    ) == [2, 5]
