import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablekeep.llm import bpe, queries, word_memo
from tablekeep.llm.documents import tokenizer_file
from tablekeep.sources.literals import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    to_multiset,
    documents,
    edge_case_rows,
    sha256,
    read_table_rows,
    write_tables,
)

TOKENIZER_FILES = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]


def expected_report(rows) -> list[tuple]:
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    encoded = (
        (doc_id, reference_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    )
    return [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference_tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]


def test_sample_matches_reference_tokenizer(spark, sample):
    assert to_multiset(queries.bpe_encode_decode(spark, sample)) == to_multiset(
        expected_report(read_table_rows(sample))
    )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "only null"]
)
def test_edge_cases_match_reference_tokenizer(spark, tmp_path, rows):
    assert to_multiset(
        queries.bpe_encode_decode(spark, write_tables(spark, tmp_path, rows))
    ) == to_multiset(expected_report(rows))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_random_texts_match_reference_tokenizer_even_when_cache_is_full(
    monkeypatch, name
):
    monkeypatch.setattr(word_memo, "SLOT_BITS", 9)
    path, rng = tokenizer_file(name), random.Random(1)
    reference_tokenizer = Tokenizer.from_file(path)
    encoder = bpe.Encoder(path)
    decoder = bpe.Decoder(path)
    fragments = [
        *sorted(set("".join(EDGE_CASE_TEXTS[1:]))),
        *" \n'" * 15,
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
        "aaa",
    ]
    for _ in range(4):
        fragments += [
            chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)]))
            for _ in range(30)
        ]
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
        ]
        expected_ids = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected_ids
        truncated_ids = [ids[1:] for ids in expected_ids]
        assert decoder.decode(
            pa.array(truncated_ids)
        ).to_pylist() == reference_tokenizer.decode_batch(
            truncated_ids, skip_special_tokens=False
        )


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_file(queries.BYTE_TOKENIZER)
    rows = edge_case_rows()
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), path), path)
    assert to_multiset(decoded_df.select("doc_id", "decoded_text")) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = literal_rows(
        spark, [(None,), ([],), ([-1, 0, None, 999_999, 1],)], "token_ids array<int>"
    )
    decoded_df = bpe.decode(df, tokenizer_file(queries.WORD_TOKENIZER))
    assert to_multiset(decoded_df.select("decoded_text")) == to_multiset(
        [("",), ("",), ('! "',)]
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(tokenizer_file(queries.BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        bpe.Encoder(str(tmp_path / "prefixed.json"))


def test_preserves_other_columns(spark):
    path = tokenizer_file(queries.WORD_TOKENIZER)
    output_columns = ["token_ids", "decoded_text"]
    assert_preserves_other_columns(
        spark, lambda df: bpe.decode(bpe.encode(df, path), path), output_columns
    )
    assert_preserves_other_columns(
        spark, lambda df: bpe.round_trip(df, path), output_columns
    )
