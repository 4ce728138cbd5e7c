from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tapehouse.llm.piece_model import AhoCorasickAutomaton, PieceModel
from tapehouse.llm.queries import sentencepiece_round_trip
from tapehouse.llm.tokenizer import DEFAULT_MODEL, Tokenizer
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def serialized() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(serialized) -> PieceModel:
    return PieceModel(serialized)


@pytest.fixture(scope="module")
def library(serialized) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=serialized)


def encode_texts(model: PieceModel, texts: list[str]) -> pa.ListArray:
    return model.encode(pa.array(texts, pa.binary()))


def make_random_model(model_type: int, rng: random.Random, alphabet: str) -> bytes:
    """Build a serialized SentencePiece model with random pieces and scores. BPE models get many tied scores."""
    proto = ModelProto()
    proto.trainer_spec.model_type = model_type
    proto.normalizer_spec.remove_extra_whitespaces = rng.random() < 0.5
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    multichar_pieces = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(80)
    )
    for piece in dict.fromkeys([*"ab▁", "▁a", *multichar_pieces]):
        proto.pieces.add(
            piece=piece,
            score=-rng.randint(1, 9 if model_type == TrainerSpec.BPE else 4_000) / 64,
        )
    return proto.SerializeToString()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=5), min_size=1),
    st.text("abc", max_size=30),
)
def test_output_links_list_all_pieces_ending_at_each_position(pieces, text):
    automaton = AhoCorasickAutomaton(dict.fromkeys(pieces, 0.0))
    state = 0
    for end, char in enumerate(text, start=1):
        match = state = automaton.advance(state, char)
        matched_pieces = set()
        while match:
            matched_pieces.add(automaton.piece[match])
            match = automaton.output[match]
        assert matched_pieces - {None} == {
            piece for piece in pieces if text[:end].endswith(piece)
        }


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("alphabet", ["ab", "ab▁"])
def test_random_model_token_ids_match_sentencepiece(kind, alphabet):
    rng = random.Random(kind)
    for _ in range(20):
        model_bytes = make_random_model(kind, rng, alphabet)
        texts = [
            "".join(rng.choices("aaabbb  ?", k=rng.randint(0, 40))) for _ in range(60)
        ]
        expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
        assert encode_texts(PieceModel(model_bytes), texts).to_pylist() == expected


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.text(" -=.*e\n", max_size=60)
        | st.sampled_from(["<s>", "<0x41>", "tion"])
    ).map("".join)
)
def test_arbitrary_text_encoding_matches_sentencepiece_and_round_trips(
    model, library, text
):
    text_without_markers = text.replace("▁", "")
    assert encode_texts(model, [text_without_markers]).to_pylist() == [
        library.encode(text_without_markers)
    ]
    assert model.decode(encode_texts(model, [text, f"▁{text} ▁"])).to_pylist() == [
        text,
        f"▁{text} ▁",
    ]


def test_sample_data_token_ids_match_sentencepiece(spark, data_root, library):
    data_dir = str(data_root / "sf0.01")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: (len(token_ids := library.encode(text)), token_ids, text, True)
        for doc_id, text in rows
    }
    assert {
        row.doc_id: row[1:]
        for row in sentencepiece_round_trip(spark, data_dir).collect()
    } == expected


def test_edge_case_rows_round_trip_losslessly(spark):
    rows = make_edge_case_rows()
    tokenizer = Tokenizer(spark)
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected = sort_rows((doc_id, text or "") for doc_id, text, _ in rows)
    assert (
        sort_rows(
            tokenizer.round_trip(docs_df)
            .filter("lossless")
            .select("doc_id", "decoded")
            .collect()
        )
        == expected
    )
    assert (
        sort_rows(
            docs_df.select(
                "doc_id", tokenizer.decode(tokenizer.encode("text"))
            ).collect()
        )
        == expected
    )
    assert tokenizer.round_trip(create_documents_df(spark, [])).collect() == []


def test_decode_handles_null_special_and_invalid_token_ids(model, library):
    word_ids = library.encode("word")
    incomplete_utf8_id = library.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, incomplete_utf8_id],
        [*word_ids, None],
        [*word_ids, 99_999],
    ]
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == ["", "", "word", "word\ufffd", "word ⁇ ", "word ⁇ "]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(make_random_model(TrainerSpec.WORD, random.Random(0), "ab"))
