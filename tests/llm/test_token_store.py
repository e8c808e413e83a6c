import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tablekeep.llm import queries, token_store, word_memo
from tablekeep.llm.documents import tokenizer_file
from tablekeep.llm.grammar import MIN_PAIR_COUNT, Grammar, _frequent_pairs
from tablekeep.llm.token_store import read_documents, read_range, write_tokens
from tests.helpers import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    document_order,
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
    write_tables,
)


def expected_token_stream(rows) -> list[tuple]:
    """Return each document's ID, start offset in the token stream and token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    start = 0
    encoded_docs = []
    for doc_id, text in sorted(rows, key=document_order):
        encoded_docs.append(
            (
                doc_id,
                start,
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            )
        )
        start += len(encoded_docs[-1][2])
    return encoded_docs


def expected_report(rows) -> list[tuple]:
    return [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_token_stream(rows)
    ]


def test_sample_round_trip_matches_reference_tokenizer(spark, sample):
    assert to_multiset(queries.token_shards(spark, sample)) == to_multiset(
        expected_report(read_table_rows(sample))
    )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "only null"]
)
def test_edge_case_documents_round_trip(spark, tmp_path, rows):
    assert to_multiset(
        queries.token_shards(spark, write_tables(spark, tmp_path, rows))
    ) == to_multiset(expected_report(rows))


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_cached_and_batched_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(word_memo, "SLOT_BITS", 9)
    monkeypatch.setattr(word_memo, "WORDS_PER_STEP", 700)
    path, rng = tokenizer_file(name), random.Random(2)
    tokenizer = Tokenizer.from_file(path)
    memo = token_store._LibraryEncoder(path).memo
    fragments = [
        *sorted(set("".join(EDGE_CASE_TEXTS[1:]))),
        *" \n'.,a\0" * 15,
        "'s",
        "<|endoftext|>",
        " fourteenletter",
    ]
    for fragment_limit in (1, 3, 30, 30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
            for _ in range(1500)
        ]
        expected_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert memo.encode(pa.array(texts)).to_pylist() == expected_ids


def test_reads_token_ranges_across_shards_and_partitions(spark, output):
    rows = [(i * 7 % 101, generate_text(i, 80)) for i in range(101)]
    path = tokenizer_file(queries.BYTE_TOKENIZER)
    docs_df = documents(spark, rows).withColumns(
        {name: lit("other") for name in ("part", "start", "doc_order")}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(docs_df, output, path, end_id=2, shard_text_bytes=2000)
    shards_df = spark.read.parquet(output)
    assert shards_df.count() > shards_df.select("part").distinct().count() > 1
    assert to_multiset(read_documents(spark, output)) == to_multiset(
        expected_token_stream(rows)
    )
    ids = [token for _, _, tokens in expected_token_stream(rows) for token in tokens]
    for start, stop in [(0, 1), (777, 9000), (len(ids) - 3, len(ids) + 5), (50, 50)]:
        chunks = sorted(read_range(spark, output, start, stop).collect())
        assert [token for chunk in chunks for token in chunk.token_ids] == ids[
            start:stop
        ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs_df, output, path, end_id=2)


@pytest.mark.parametrize("alphabet", [1, 2, 5, 250, 65_530, 200_000])
@pytest.mark.parametrize("length", [0, 1, 9, 5000])
def test_grammar_round_trips_and_extracts_arbitrary_ranges(alphabet, length):
    rng = np.random.default_rng(length)
    ids = rng.integers(alphabet, size=(40, 3))[rng.integers(40, size=length)].ravel()
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert grammar.expand().tolist() == ids.tolist()
    for start, stop in np.sort(rng.integers(len(ids) + 2, size=(30, 2))):
        assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("alphabet", [2, 30, 3_000])
def test_compression_continues_until_all_pairs_are_below_min_count(alphabet):
    rng = np.random.default_rng(alphabet)
    ids = np.concatenate(
        [rng.zipf(1.3, 60_000) % alphabet, np.tile(rng.integers(alphabet, size=500), 4)]
    )
    grammar = Grammar.compress(ids)
    pair_counts = Counter()
    next_allowed_start = Counter()
    for i, pair in enumerate(pairwise(grammar.sequence.tolist())):
        if i >= next_allowed_start[pair]:
            pair_counts[pair], next_allowed_start[pair] = pair_counts[pair] + 1, i + 2
    assert max(pair_counts.values()) < MIN_PAIR_COUNT
    assert not len(Grammar.compress(grammar.sequence).rules)
    assert np.array_equal(grammar.expand(), ids)


def test_pair_counts_match_when_pairs_are_too_wide_to_pack_with_positions():
    sequence = np.random.default_rng(0).integers(9, size=300).astype(np.uint32)
    packed, unpacked = (
        _frequent_pairs(sequence, np.arange(299), num_symbols)
        for num_symbols in (9, 2**31)
    )
    assert (packed[1].tolist(), sorted(packed[2])) == (
        unpacked[1].tolist(),
        sorted(unpacked[2]),
    )


def test_shards_combine_documents_across_batches():
    batches = [
        pa.record_batch({"text": ["x" * size for size in sizes]})
        for sizes in ([3], [3, 3], [1, 25], [2])
    ]
    assert [
        len(shard) for shard in token_store._rebatch_into_shards(iter(batches), 10)
    ] == [4, 1, 1]


def test_nested_rules_compress_repetitive_input():
    grammar = Grammar.compress(np.tile([5, 6, 7, 8, 9], 4096))
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 100
    assert grammar.rule_lengths.max() > 1000


def test_symbols_are_serialized_with_minimum_bit_width():
    assert len(Grammar.compress(np.arange(80_000)).to_bytes()) == 16 + 80_000 * 17 // 8
