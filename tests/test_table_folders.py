"""Streaming jobs give the same rows for a table in one file and for one in a folder of many files."""

import os
from collections import Counter

import pytest

from tessera.plans import messages, stream_windows, streams

STREAMED = ["sentences", "number_stream", "quotes", "student_messages"]
JOBS = [
    stream_windows.running_sum, stream_windows.chained_running_sum, stream_windows.count_window_cumulative_sum,
    stream_windows.token_count_windows, stream_windows.windowed_word_count, stream_windows.sliding_avg_with_global,
    streams.running_word_count, streams.word_count_counter_table, streams.word_count_upsert_hash,
    streams.filtered_the_count, streams.request_the_sum_from_state, streams.word_lookup_cells,
    streams.lookup_counter_total, streams.stream_tap_passthrough, streams.drop_replayed_messages,
    streams.symbol_count_max_fold, streams.symbol_count_state_query, streams.windowed_square_cube_join,
    messages.student_messages_parse, messages.student_messages_sql_insert, messages.student_documents_index]


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    folder = tmp_path_factory.mktemp("tables")
    for name in os.listdir(source):
        if name[:-len(".parquet")] in STREAMED:
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{folder}/{name}")
        else:
            os.symlink(f"{source}/{name}", folder / name)
    return source, str(folder)


def rows(df):
    return Counter(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_same_rows(spark, split_tables, job):
    one_file, many_files = split_tables
    found = rows(job(spark, many_files))
    assert found and found == rows(job(spark, one_file))
