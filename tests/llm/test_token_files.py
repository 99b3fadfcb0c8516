"""Round-trip tests for Elias-Fano sequences and token files."""

import io
import math
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.llm import jobs
from macropanel.llm.elias_fano import EliasFano
from macropanel.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_prose, unpack_ids
from tests.support.tables import assert_same_rows


def _stored(values) -> bytes:
    stream = io.BytesIO()
    EliasFano.of(np.array(values, np.uint64)).write(stream)
    return stream.getvalue()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), min_size=1).map(sorted))
def test_sorted_values_round_trip(values):
    assert (
        EliasFano.read(io.BytesIO(_stored(values))).select(0, len(values)).tolist()
        == values
    )


def test_elias_fano_supports_random_access_in_near_optimal_space():
    values = np.cumsum(np.random.default_rng(0).geometric(1 / 1500, 3_000) - 1)
    serialized = _stored(values)
    sequence = EliasFano.read(io.BytesIO(serialized))
    assert [
        sequence.select(index, index + 1)[0] for index in range(len(values))
    ] == values.tolist()
    assert sequence.select(255, 1025).tolist() == values[255:1025].tolist()
    assert 8 * len(serialized) / len(values) < math.log2(values[-1] / len(values)) + 2.2


def test_rejects_descending_values_out_of_range_indices_and_truncated_bytes():
    with pytest.raises(ValueError, match="ascending"):
        _stored([2, 1])
    with pytest.raises(IndexError):
        EliasFano.of(np.arange(3)).select(3, 4)
    with pytest.raises(ValueError):
        EliasFano.read(io.BytesIO(_stored([1, 900])[:-1]))


def test_edge_case_rows_round_trip_sorted_by_id_and_text(
    spark, odd_docs, bpe_path, library_ids, tmp_path
):
    output_dir = str(tmp_path / "token files")
    write_token_files(odd_docs, output_dir, bpe_path, docs_per_shard=3)
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    ordered = sorted(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
    )
    assert [(row.doc_id, unpack_ids(row.ids)) for row in rows] == [
        (n, [*library_ids(text), 0]) for n, text in ordered
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert len(list(tmp_path.glob("*/*.ids"))) > 1


def test_output_files_are_independent_of_partitioning(spark, bpe_path, tmp_path):
    docs = documents(spark, [(7 * i, make_prose(20, i)) for i in range(200)])
    contents = []
    for name, df in {"one": docs.coalesce(1), "many": docs.repartition(5)}.items():
        write_token_files(df, str(tmp_path / name), bpe_path, docs_per_shard=40)
        contents.append(
            {file.name: file.read_bytes() for file in (tmp_path / name).glob("0*")}
        )
    assert contents[0] == contents[1] != {}


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_shard_is_flat_array_with_random_access(
    spark, bpe_path, library_ids, tmp_path, end_id, id_type
):
    rows = [(-(2**63), "first"), (0, "the second one"), (2**63 - 1, "third")]
    write_token_files(
        documents(spark, rows), str(tmp_path / "out"), bpe_path, end_id=end_id
    )
    shard = Shard(str(tmp_path / "out"), 0)
    expected = [[*library_ids(text), end_id] for _, text in rows]
    assert [ids.tolist() for ids in shard] == expected
    assert shard.doc_ids(0, 3).tolist() == [doc_id for doc_id, _ in rows]
    assert np.memmap(tmp_path / "out/000000.ids", id_type, "r").tolist() == sum(
        expected, []
    )


def test_empty_corpus_output_is_readable_and_never_overwritten(
    spark, no_docs, bpe_path, tmp_path
):
    write_token_files(no_docs, str(tmp_path / "out"), bpe_path)
    assert read_token_files(spark, str(tmp_path / "out")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(tmp_path / "out"), bpe_path)


def test_job_stores_ids_matching_library_on_sample_data(
    spark, sample_dir, sample_texts, library_ids
):
    expected, start = [], 0
    for doc_id, text in sample_texts.items():
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(jobs.stored_token_ids(spark, sample_dir), expected)
