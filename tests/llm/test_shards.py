import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import spark_partition_id

from roomclime.llm.shards import Shards, with_running_total
from roomclime.llm.tasks import SHARD_BYTES_CONF
from roomclime.session import session_settings
from tests.llm.corpora import create_documents_df
from tests.support import make_dataframe, collect_sorted_rows


def describe_shards(docs, shard_bytes: int) -> list[tuple]:
    def describe_shard(shard_id, table):
        size = pc.sum(pc.binary_length(table["text"])).as_py()
        return pa.table(
            {
                "shard": [shard_id],
                "size": [size],
                "ids": [str(table["doc_id"].to_pylist())],
            }
        )

    return collect_sorted_rows(
        Shards.of(docs, shard_bytes).map(
            describe_shard, "shard long, size long, ids string"
        )
    )


def test_shards_are_ordered_by_id_regardless_of_partitioning(spark):
    docs = create_documents_df(spark, [(i**3, f"{i:084d}") for i in range(-50, 50)])
    shards = describe_shards(docs, 1000)
    assert shards == describe_shards(docs.repartition(5, "text"), 1000)
    assert (
        ", ".join(ids[1:-1] for *_, ids in shards)
        == str([n**3 for n in range(-50, 50)])[1:-1]
    )
    assert len(shards) > 8


def test_skewed_id_is_split_across_shards(spark):
    rows = [(None if i % 3 else i, f"{i:084d}") for i in range(3000)]
    assert (
        max(
            size
            for _, size, _ in describe_shards(create_documents_df(spark, rows), 20_000)
        )
        < 40_000
    )


def test_running_total_carries_across_key_ranges(spark, as_if_huge):
    df = make_dataframe(
        spark, [(key, key % 7) for key in range(100)], "key bigint, amount bigint"
    )
    result, total = with_running_total(df, "key", "amount")
    expected = [
        (key, sum(prev_key % 7 for prev_key in range(key))) for key in range(101)
    ]
    assert [*collect_sorted_rows(result, "key", "before"), (100, total)] == expected


def test_session_config_controls_shard_size(spark):
    docs = create_documents_df(spark, [(i, "x" * 84) for i in range(100)])
    with session_settings(spark, {SHARD_BYTES_CONF: "2600"}):
        shards = Shards.of(docs)
    assert (shards.count, Shards.of(docs).count) == (4, 1)
    shard_ids = shards.map(
        lambda shard_id, _: pa.table({"shard": [shard_id]}), "shard long"
    )
    assert collect_sorted_rows(shard_ids.select("shard", spark_partition_id())) == [
        (n, n) for n in range(4)
    ]
