"""Small synthetic test corpora, including deliberately unusual and malformed texts."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tablekeep.sources.literals import literal_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "!!! 123 ###",
    "  It's two  spaces,\r\n\r\nisn't it?   We'LL see.\t",
    "no\u00a0break \u2003em \u0085next\u3000wide \x1cfile \u180emongol \u200bzero\u2028line",
    "Été naïve e\u0301 \u0301alone İstanbul ΟΔΥΣΣΕΥΣ Straße ǅ ﬁ ① Ⅷ ½",
    "漢字と仮名のテキスト、空白なし。한국어 العربية 🙂👩\u200d👩\u200d👧 \U000e0001\U0010ffff",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <s> </s> <unk> <0x41> ▁ a▁▁b </w>",
    "nul\x00byte \x7f\ufffd\ufeff",
    "a" * 1001,
    " " * 777 + "x" + "=" * 500 + "\n" * 300,
    "ab" * 700 + " 1234567890" * 30,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate pronounceable words with a skewed frequency distribution and occasional line breaks."""
    rng = random.Random(seed)
    syllables = "the an in er re on at st ing ou ly ble é ción sch".split()

    def make_word(word_id: int) -> str:
        return "".join(random.Random(word_id).choices(syllables, k=1 + word_id % 4))

    vocab = [
        make_word(word_id) for word_id in range(min(vocab_size, 4 * num_words + 50))
    ]
    sampled_words = (
        vocab[int(len(vocab) * rng.random() ** 2)] for _ in range(num_words)
    )
    return "".join(
        word + rng.choice(" " * 15 + "\n") for word in sampled_words
    ).rstrip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case and very long texts, a duplicate row, and reused, null, negative and huge IDs."""
    duplicate_row = (50, generate_text(1, 60))
    id_edge_cases = [
        (51, generate_text(2, 40)),
        (51, generate_text(3, 40)),
        (None, generate_text(1, 60)),
        (None, None),
        (-7, generate_text(4, 30)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        *id_edge_cases,
        (2**62, generate_text(5, 30)),
        (60, generate_text(6, 150_000)),
    ]


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    return literal_rows(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def write_tables(spark: SparkSession, input_dir, rows, benchmark=(), labels=()) -> str:
    """Write the input tables and return their directory. Each document row is (doc_id, text[, lang])."""
    document_rows = [
        (doc_id, text, lang[0] if lang else None, None, text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    tables = {
        "documents": (
            document_rows,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "benchmark": (benchmark, "item_id bigint, text string"),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
    }
    for table_name, (table_rows, ddl) in tables.items():
        pq.write_table(
            literal_rows(spark, table_rows, ddl).toArrow(),
            f"{input_dir}/{table_name}.parquet",
        )
    return str(input_dir)


def read_table_rows(
    input_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{input_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(
        map(repr, map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def document_order(row: tuple) -> tuple[int, int]:
    """Return a sort key that orders by ID (nulls last), then by the signed hash of the text."""
    digest = xxhash.xxh64((row[1] or "").encode(), seed=42).digest()
    return 2**63 - 1 if row[0] is None else row[0], int.from_bytes(digest, signed=True)


def assert_preserves_other_columns(
    spark: SparkSession, operator, output_columns: list[str]
) -> None:
    """Assert that `operator` overwrites `output_columns` but preserves input columns named like its internal ones."""
    internal_columns = "doc_order text_hash words at start mask simhash spans shingles count value lang label `a.b`".split()
    passthrough_columns = [
        name for name in internal_columns if name not in output_columns
    ]
    base_df = documents(
        spark,
        [
            (1, generate_text(1, 50)),
            (2, generate_text(2, 50) + " " + generate_text(1, 50)),
            (3, None),
        ],
    )
    extra_columns = {
        name.strip("`"): create_map(lit(name), lit(None).cast("int"))
        for name in [*passthrough_columns, *output_columns]
    }
    result_df = operator(base_df.withColumns(extra_columns))
    assert len(result_df.columns) == len(set(result_df.columns))
    assert to_multiset(result_df.select("doc_id", *output_columns)) == to_multiset(
        operator(base_df).select("doc_id", *output_columns)
    )
    assert all(
        list(row) == [{name: None} for name in passthrough_columns]
        for row in result_df.select(*passthrough_columns).collect()
    )


def uses_python_execution(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow|ExistingRDD",
            rows._jdf.queryExecution().sparkPlan().toString(),
        )
    )
