import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from hygrolake.llm import queries
from hygrolake.llm.piece_codec import PieceModel, decode, encode
from tests.llm.samples import (
    count_value_combinations,
    create_documents_df,
    create_df,
    keeps_other_columns,
    edge_case_rows,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


def edge_case_texts(processor):
    """Generate synthetic texts mixing subword tokens, whitespace, special tokens and out-of-vocabulary characters."""
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "▁",
        "\n",
        "\t",
        "\x00",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "🦒",
        "�",
        "\U0010ffff",
        "é",
        "1",
    ]
    fragments = fragments * 40 + [
        processor.id_to_piece(rng.randrange(259, 32000)) for _ in range(2000)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts += [
        " " * count + suffix
        for count in [*range(40), 255, 256, 1000]
        for suffix in ("", "the")
    ]
    return [
        *texts,
        "a" * 20_000,
        "ing" * 3000,
        "".join(rng.choices("etaoinshr", k=20_000)),
        "日本語" * 2000,
    ]


def test_encode_and_decode_match_sentencepiece(spark, model, library):
    rows = [*enumerate(edge_case_texts(library)), *edge_case_rows()]
    round_trip_rows = decode(
        encode(create_documents_df(spark, rows), model), model
    ).collect()

    assert len(round_trip_rows) == len(rows) and all(
        map(keeps_other_columns, round_trip_rows)
    )
    for row in round_trip_rows:
        assert row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == library.decode(row.ids)


def test_packed_ids_round_trip_without_bos_and_eos(spark, model, library):
    round_trip_df = decode(
        encode(
            create_documents_df(spark, edge_case_rows()),
            model,
            framed=False,
            packed=True,
        ),
        model,
    )
    for row in round_trip_df.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_decoding_random_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    candidate_ids = [
        *[0, 1, 2, 259, 28705, 3 + 0x20, 3 + 0xC3, 3 + 0xA9, 3 + 0xE2] * 30,
        *range(3, 500),
    ]
    rows = [(rng.choices(candidate_ids, k=rng.randrange(8)),) for _ in range(5000)]
    for ids, text in decode(
        create_df(spark, rows, ids=pa.list_(pa.int32())), model
    ).collect():
        assert text == library.decode(ids)


def test_decode_handles_null_and_out_of_range_ids(spark, model, library):
    ids_df = create_df(
        spark,
        [(None,), ([None],), ([-5],), ([32000],), ([],)],
        ids=pa.list_(pa.int64()),
    )
    assert count_value_combinations(decode(ids_df, model), "decoded") == {
        (None,): 1,
        (library.decode([0]),): 3,
        ("",): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_encode_handles_empty_input_and_null_text(spark, model, rows):
    round_trip_df = decode(encode(create_documents_df(spark, rows), model), model)
    assert round_trip_df.select("ids", "decoded").collect() == [([1, 2], "")] * len(
        rows
    )


def test_query_matches_sentencepiece(spark, corpus_dir, corpus_texts, library):
    expected = Counter()
    for doc_id, text in corpus_texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        checksums = [
            sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), library.decode(ids).encode())
        ]
        expected[doc_id, len(ids), *checksums] += 1
    assert (
        count_value_combinations(queries.piece_round_trip(spark, corpus_dir), "*")
        == expected
    )
