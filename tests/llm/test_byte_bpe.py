"""Test the BPE transducer against tiktoken, and the streaming decoder against Python's UTF-8 decoder."""

import hashlib
import os
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_executed_plan,
    make_text,
    with_conflicting_columns,
)
from tests.support.rows import make_df, collect_by_key
from tillwatch.llm import queries
from tillwatch.llm.byte_bpe import SPLIT_PATTERN, BpeSettings, ByteBpe
from tillwatch.llm.kernels.pieces import RegexSplitter
from tillwatch.llm.kernels.transducer import Decoder, Encoder, Merges, parse_ranks

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'LL \t\r\n\n  x\u00a0\u2003y\x1c\x1f\x85 \0",
    "<|endoftext|> 1234567 ½ Ⅻ",
    "日本語のテキスト 👩\u200d👩\u200d👧 e\u0301 \U0010ffff",
    "".join(f"{chr(point)}'s " for point in range(0x323A0, 0x323C0)),
    "=" * 5000 + "a" * 5001 + " " * 300,
    "ab" * 20_000,
]


def unpack_token_ids(packed_ids):
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed_ids)]


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def ranks(request):
    return parse_ranks(
        Path(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken").read_text()
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(0)
    joined_tokens = b"".join(
        rng.choices([token for token in ranks if token.isalpha()], k=20_000)
    ).decode()
    texts = [
        *EDGE_CASE_TEXTS,
        joined_tokens,
        *(make_text(20_000, 1, lang) for lang in ("en", "de", "ru")),
    ]
    tokenizer = ByteBpe(spark, ranks, BpeSettings(max_moves=5000))
    rows = (
        tokenizer.decode(tokenizer.encode(make_documents_df(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = make_tiktoken_encoding(ranks).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert [unpack_token_ids(row["ids"]) for row in rows] == expected
    assert [(row["n_tokens"], row["decoded"]) for row in rows] == [
        (len(ids), text or "") for ids, text in zip(expected, texts)
    ]


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    all_chars = "".join(
        chr(point) for point in range(0x110000) if not 0xD800 <= point < 0xE000
    )
    expected = bytes(
        make_tiktoken_encoding(BYTE_RANKS, pattern).encode_ordinary(all_chars)
    ).decode()
    assert not set(RegexSplitter(pattern).pieces(all_chars)) ^ set(expected)


@pytest.mark.parametrize("seed", range(20))
def test_short_pieces_match_tiktoken_with_overlapping_merges(seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    while len(ranks) < 256 + 12:
        tokens = make_tiktoken_encoding(ranks, ".+").decode_tokens_bytes(
            make_tiktoken_encoding(ranks, ".+").encode("".join(rng.choices("ab", k=30)))
        )
        pos = rng.randrange(len(tokens) - 1)
        ranks[tokens[pos] + tokens[pos + 1]] = len(ranks)
    ranks[b"cacb"] = len(ranks)
    pieces = [
        "cacb",
        "acacb",
        *("".join(letters) for n in range(11) for letters in product("ab", repeat=n)),
    ]
    pieces += ["".join(rng.choices("ab", k=200)) for _ in range(20)]
    ids, offsets = Encoder(Merges(ranks), max_moves=500).encode(pieces)
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == list(
        map(make_tiktoken_encoding(ranks, ".+").encode_ordinary, pieces)
    )


def test_encoder_emits_tokens_with_bounded_lookahead(ranks):
    merges = Merges(ranks)
    for piece in (
        b"a" * 5000,
        b"-" * 5000,
        make_text(2000, 0).replace(" ", "").encode(),
    ):
        encoder = Encoder(merges, 100_000)
        state = 0
        buffer_sizes = [0]
        for byte in piece:
            state, emitted = encoder.read(state, [byte])
            buffer_sizes.append(
                buffer_sizes[-1]
                + 1
                - sum(len(merges.tokens[token]) for token in emitted)
            )
        assert max(buffer_sizes) <= 200


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf1\xf4\xf5"
        )
    ),
    st.integers(0, 9),
)
def test_streaming_decoder_replaces_invalid_utf8_like_python(ids, split_index):
    decoder = Decoder({rank: token for token, rank in BYTE_RANKS.items()})
    state, head = decoder.read(b"", ids[:split_index])
    state, tail = decoder.read(state, ids[split_index:])
    assert head + tail + decoder.finish(state) == bytes(ids).decode(errors="replace")


def test_handles_malformed_ids_and_invalid_utf8(spark):
    tokenizer = ByteBpe(spark, BYTE_RANKS)
    ids = [
        None,
        b"",
        struct.pack("<3I", 0xC3, 999, 0x61) + b"x",
        struct.pack("<I", 0xE2),
    ]
    decoded_df = tokenizer.decode(
        make_df(spark, "n long, ids binary", list(enumerate(ids)))
    ).orderBy("n")
    assert [row["decoded"] for row in decoded_df.collect()] == [
        "",
        "",
        "\ufffd\ufffda",
        "\ufffd",
    ]
    # Synthetic input: the byte 0xFF is not valid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        tokenizer.decode(tokenizer.encode(invalid_df)).select("decoded").first()[0]
        == "a\ufffd"
    )


def test_preserves_rows_and_columns_without_shuffle(spark):
    tokenizer = ByteBpe(spark, BYTE_RANKS)
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [(None, "é"), (1, "x"), (1, "x")]),
        "ids",
        "n_tokens",
        "decoded",
    )
    result_df = tokenizer.decode(tokenizer.encode(docs))
    assert [(row["doc_id"], row["n_tokens"]) for row in result_df.collect()] == [
        (None, 2),
        (1, 1),
        (1, 1),
    ]
    assert_conflicting_columns_preserved(result_df)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and tokenizer.round_trip(docs).collect() == result_df.collect()
    )
    assert (
        tokenizer.decode(tokenizer.encode(make_documents_df(spark, []))).collect() == []
    )


def test_rejects_invalid_merge_ranks(spark):
    with pytest.raises(ValueError, match="all 256 bytes"):
        Merges({b"a": 0})
    with pytest.raises(ValueError, match="no order of merges"):
        Merges(BYTE_RANKS | {b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="max_tokens"):
        ByteBpe(spark, BYTE_RANKS, BpeSettings(max_tokens=255))


@pytest.mark.parametrize("ranks", ["byte_bpe_50k"], indirect=True)
def test_round_trip_query_hashes_match_tiktoken_ids_and_original_text(
    spark, medium_dir, ranks
):
    actual = collect_by_key(queries.byte_bpe_round_trip(spark, medium_dir), "doc_id")
    reference = make_tiktoken_encoding(ranks)
    for doc_id, doc in collect_by_key(
        queries.read_corpus_table(spark, medium_dir, "documents"), "doc_id"
    ).items():
        ids = reference.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        assert [*actual.pop(doc_id).values()] == [
            doc_id,
            len(ids),
            *(hashlib.sha256(p).hexdigest() for p in payloads),
        ]
    assert not actual
