"""Test that packed sequences preserve token IDs and that the packer matches a reference best-fit algorithm."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_documents_df,
    make_text,
    with_conflicting_columns,
)
from tests.support.rows import make_df, collect_by_key
from tillwatch.llm import packing
from tillwatch.llm.kernels.tokens import Encoder
from tillwatch.llm.packing import (
    BestFitPacker,
    PackingSettings,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tillwatch.llm.queries import tokenizer_path

SMALL_SETTINGS = PackingSettings(capacity=64, open_bins=16, stream_pieces=300)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000asé7!.'😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


def read_tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_file(request.param)), Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == expected


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 4))
def test_packer_selects_best_fit_bin_and_closes_fullest(lengths, max_open_bins):
    packer = BestFitPacker(20, max_open_bins)
    free_space_by_bin = {}
    bins_opened = 0
    for length in lengths:
        bin_id, offset = packer.place(length)
        if candidates := [
            space for space in free_space_by_bin.values() if space >= length
        ]:
            assert 20 - offset == min(candidates) == free_space_by_bin.pop(bin_id)
        else:
            assert (bin_id, offset) == (bins_opened, 0)
            bins_opened += 1
            if len(free_space_by_bin) == max_open_bins:
                del free_space_by_bin[
                    min(reversed(free_space_by_bin), key=free_space_by_bin.get)
                ]
        if offset + length < 20:
            free_space_by_bin[bin_id] = 20 - offset - length


@pytest.mark.usefixtures("small_batches")
def test_sequences_unpack_to_original_token_ids(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(read_tokenizer_file("byte_bpe_50k.json"))
    texts = [make_text(rng.randint(1, 30), n) for n in range(300)]
    texts += [None, "", "!", " a" * 63, " a" * 64, " a" * 127, make_text(4000, 0, "ru")]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, texts), "length"),
        tokenizer_path(),
        SMALL_SETTINGS,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces, "offset", "stream"), SMALL_SETTINGS
    )
    assert_conflicting_columns_preserved(packed_df)

    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id")
    unpacked = [[] for _ in texts]
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(unpacked[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        ids = np.frombuffer(sequences[piece.sequence_id]["ids"], "<u4")
        unpacked[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert unpacked == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    token_counts = [row["n_tokens"] for row in sequences.values()]
    assert max(token_counts) == 64 and sum(token_counts) == sum(
        map(len, unpacked)
    ) >= 0.9 * 64 * len(token_counts)


def test_packs_all_duplicate_rows_regardless_of_partitioning(spark):
    docs = make_df(
        spark, DOCS_SCHEMA, [(1, "a b"), (1, "a b"), (None, None), (2**60 + 1, "a")]
    )
    placements = [
        collect_multiset(
            pack_pieces(tokenize_into_pieces(df, tokenizer_path())).select(
                "doc_id", "sequence_id", "offset"
            )
        )
        for df in (docs.coalesce(1), docs.repartition(2))
    ]
    assert (
        placements
        == [Counter([(1, 0, 0), (1, 0, 3), (2**60 + 1, 0, 6), (None, 0, 8)])] * 2
    )
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents_df(spark, []), tokenizer_path())
        ).collect()
        == []
    )


def test_heavily_duplicated_piece_does_not_skew_streams(spark, monkeypatch):
    stream_sizes = []
    original_clustered = packing.clustered

    def record_stream_sizes(df, *args):
        stream_sizes.extend(size for _, size in df.groupBy("stream").count().collect())
        return original_clustered(df, *args)

    monkeypatch.setattr(packing, "clustered", record_stream_sizes)
    pieces = make_df(
        spark,
        "doc_id long, piece int, length long",
        [(None, 0, 4)] * 900 + [(n, 0, 4) for n in range(100)],
    )
    packed_rows = pack_pieces(
        pieces, PackingSettings(capacity=16, stream_pieces=100)
    ).collect()
    assert len(stream_sizes) == 10 and max(stream_sizes) < 150
    assert (
        len(packed_rows)
        == len({(row.sequence_id, row.offset) for row in packed_rows})
        == 1000
    )
    assert {row.offset for row in packed_rows} == {0, 4, 8, 12}
    assert len({row.sequence_id for row in packed_rows}) <= 260
