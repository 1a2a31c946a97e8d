"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
import re
import struct
import zlib
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, timestamp_seconds
from tokenizers import Tokenizer

from roomclime.llm.tokenizing import tokenizer_path
from tests.support import make_dataframe, collect_sorted_rows

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    address before block copies digest doc found kept line n_bytes n_removed n_tokens n_words node
    over_limit part range score shard size spans start trains contaminated
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two\twords\n",
    "nul\x00inside \x00 and\x1fcontrols",
    "no\xa0break and　wide \x85spaces \xa0  ",
    "Ünïcödé ΟΔΟΣ İstanbul 漢字 \N{SEEDLING}\N{SEEDLING} é ́ a≠b",
    "it's we'LL 'tis don't.'s a.b,c 3.14 x2y",
    "a <|endoftext|> b  <|endoftext|>c\n\n<|endoftext|><|startoftext|> <|ENDOFTEXT|>",
    "x" * 3000,
    "ab " * 700,
    "line\nline\n \nline\r\n\nline",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs that the tokenizers library produces for the full text."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def token_checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of random synthetic words."""
    separators = [" "] * 20 + [". ", ". ", ", ", ".\n", "  "]
    return "".join(
        f"w{rng.randrange(vocabulary):x}é{rng.choice(separators)}"
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace up to ``n_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def generate_corpus_with_duplicates(seed: int = 0, n_docs: int = 120) -> Rows:
    """Generate a corpus with exact duplicates, near-duplicates, shared passages and edge cases.

    Document IDs are unique and unordered.
    """
    rng = random.Random(seed)
    passages = [
        generate_text(rng, size) for size in (8, 19, 20, 21, 45, 56, 60, 90, 150)
    ]
    texts = [generate_text(rng, 300)]
    while len(texts) < n_docs:
        draw = rng.random()
        if draw < 0.15:
            texts.append(
                replace_random_words(
                    rng, rng.choice(texts), rng.choice([0, 1, 1, 3, 9])
                )
            )
        else:
            shared = rng.choices(passages, k=rng.choice([0, 1, 2]))
            unique = [generate_text(rng, rng.choice([0, 3, 40, 200])) for _ in range(2)]
            texts.append("".join(rng.sample(shared + unique, len(shared) + 2)))
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 400, vocabulary=2),
        generate_text(rng, 20_000) + passages[-1],
    ]
    return list(zip(rng.sample(range(-1000, 10**12), len(texts)), texts))


def read_sample_rows(data_dir: str, table_name: str = "documents") -> Rows:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return collect_sorted_rows(table, table.column_names[0], "text")


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_dataframe(spark, rows, "doc_id bigint, text string").repartition(2)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus a null, a timestamp and a map column."""
    extra_columns = {
        "a.b": lit(None).cast("string"),
        "seen": timestamp_seconds(lit(0)),
        "tags": create_map(lit("k"), lit(1)),
    }
    return docs_df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS} | extra_columns
    )


def assert_passed_through(result_df: DataFrame, *output_cols: str) -> None:
    """Assert that each extra column appears once and is unchanged unless in ``output_cols``."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {*CONFLICTING_COLUMNS, "a.b", "seen", "tags"} <= set(result_df.columns)
    for row in result_df.collect():
        assert {name for name in CONFLICTING_COLUMNS if row[name] != name} == set(
            output_cols
        ) & set(CONFLICTING_COLUMNS)
        assert (row["a.b"], row["seen"].timestamp(), row["tags"]) == (None, 0, {"k": 1})


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))
