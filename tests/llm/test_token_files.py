import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from roomclime.llm import queries
from roomclime.llm.queries import BYTE_TOKENIZER
from roomclime.llm.token_files import read_token_files, write_token_files
from roomclime.llm.tokenizing import tokenizer_path
from tests.llm import corpora
from tests.llm.corpora import token_checksum, create_documents_df, reference_token_ids
from tests.support import make_dataframe, collect_sorted_rows


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "tokens 100% [é]")


def write(docs, folder: str, **options) -> list[Path]:
    manifest = write_token_files(
        docs, tokenizer_path(BYTE_TOKENIZER), 0, folder, **options
    )
    return [Path(folder, name) for (name,) in collect_sorted_rows(manifest, "file")]


def read_documents_by_id(spark, folder: str, *doc_ids) -> list[tuple]:
    doc_ids_df = make_dataframe(
        spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint"
    )
    return collect_sorted_rows(read_token_files(spark, folder, doc_ids_df))


def expected_documents(rows) -> list[tuple]:
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(rows):
        ids = [*reference_token_ids(BYTE_TOKENIZER, text), 0]
        expected.append((doc_id, start, len(ids), token_checksum(ids), ids))
        start += len(ids)
    return expected


def test_round_trips_via_full_scan_id_lookup_and_standard_zstd_reader(spark, folder):
    rows = corpora.generate_corpus_with_duplicates(n_docs=60)
    rows += [rows[0], rows[0], (None, "no id")]
    files = write(create_documents_df(spark, rows), folder, text_bytes_per_file=20_000)
    expected = expected_documents(rows)
    assert (
        len(files) > 3
        and collect_sorted_rows(read_token_files(spark, folder)) == expected
    )

    requested_ids = {doc_id for doc_id, _ in rows[:-1:7]}
    actual = read_documents_by_id(
        spark, folder, *requested_ids, rows[0][0], 5, None, -(10**15), 10**15
    )
    assert actual == [row for row in expected if row[0] in requested_ids]

    ids = [token for *_, doc_tokens in expected for token in doc_tokens]
    compressed = b"".join(path.read_bytes() for path in files)
    reader = zstandard.ZstdDecompressor().stream_reader(
        compressed, read_across_frames=True
    )
    assert reader.read() == struct.pack(f"<{len(ids)}H", *ids)


def test_corrupt_frame_fails_only_reads_that_access_it(spark, folder):
    rows = [(1, "the first document"), (2, "the second document")]
    (path,) = write(create_documents_df(spark, rows), folder)
    # Simulate corruption: flip one bit in the first frame, and later truncate the file.
    compressed = bytearray(path.read_bytes())
    compressed[10] ^= 1
    path.write_bytes(compressed)
    assert read_documents_by_id(spark, folder, 2) == expected_documents(rows)[1:]
    with pytest.raises(PythonException, match=f"frame 0 of ids/{path.name}"):
        read_token_files(spark, folder).collect()
    path.write_bytes(compressed[:-3])
    with pytest.raises(PythonException, match="does not end in a seek table"):
        read_token_files(spark, folder).collect()


def test_ignores_files_from_failed_attempts_and_refuses_to_overwrite(spark, folder):
    docs = corpora.with_conflicting_columns(create_documents_df(spark, [(1, None)]))
    (path,) = write(docs, folder)
    path.with_name("00000000-lost.zst").write_bytes(path.read_bytes())
    with pytest.raises(FileExistsError):
        write(docs, folder)
    assert collect_sorted_rows(read_token_files(spark, folder)) == [
        (1, 0, 1, token_checksum([0]), [0])
    ]


def test_handles_empty_input(spark, folder):
    assert write(create_documents_df(spark, []), folder) == []
    assert (
        collect_sorted_rows(read_token_files(spark, folder))
        == read_documents_by_id(spark, folder, 1)
        == []
    )


def test_query_round_trips_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        row[:4] for row in expected_documents(corpora.read_sample_rows(data_dir))
    ]
    assert (
        collect_sorted_rows(queries.token_file_round_trip(spark, data_dir)) == expected
    )
