import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from stockloom.llm import queries, splitters
from stockloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_records, stored, collect_sorted_tuples


def shard_sizes(records):
    """Return each shard's size in bytes, after asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in records:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_hot_key_is_split_and_small_groups_are_colocated(spark):
    rows = [(doc_id, "hot " * 20) for doc_id in range(2000)]
    rows += [
        (doc_id, generate_text(doc_id // 2, doc_id // 2 % 30 + 3))
        for doc_id in range(2000, 6000)
    ]
    docs_df = documents(spark, rows)
    records = collect_records(assign_shards(docs_df, 8))
    sizes = shard_sizes(records)
    assert [sizes[shard] for shard in range(8)] == pytest.approx(
        [sizes.total() / 8] * 8, rel=0.02
    )
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in records}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "hot " * 20
    ]
    repartitioned_rows = collect_sorted_tuples(
        assign_shards(docs_df.repartition(7), 8), "doc_id", "shard", "slot"
    )
    assert repartitioned_rows == sorted(
        (row["doc_id"], row["shard"], row["slot"]) for row in records
    )


def test_oversized_ranges_from_undersampling_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(splitters, "_SAMPLES_PER_RANGE", 6)
    key_sizes = splitters.aggregate_key_sizes(
        spark.range(20_000), splitters.sort_key(col("id"), lit(0)), col("id")
    )
    ranges, sizes = splitters.compute_balanced_ranges(key_sizes, range_size=2_000_000)
    assert (
        len(ranges) > 100
        and sizes.max() <= 3_000_000
        and sizes.sum() == sum(range(20_000))
    )


def test_ranges_stay_balanced_when_count_exceeds_per_sample_limit(spark, monkeypatch):
    monkeypatch.setattr(splitters, "RANGES_PER_SAMPLE", 12)
    key_sizes = splitters.aggregate_key_sizes(
        spark.range(20_000), splitters.sort_key(col("id"), lit(0)), lit(10)
    )
    ranges, sizes = splitters.compute_balanced_ranges(key_sizes, range_size=2000)
    assert 90 < len(ranges) < 115 and sizes.max() <= 3000 and sizes.sum() == 200_000


def test_shards_match_global_sort_reference(spark):
    rows = [
        (doc_id, generate_text(doc_id % 450, doc_id % 450 % 30 + 1))
        for doc_id in range(900)
    ]
    text_hashes = {
        text: int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
        for _, text in rows
    }
    rows.sort(key=lambda row: (text_hashes[row[1]], row[0]))
    byte_offsets = list(accumulate((len(text) + 8 for _, text in rows), initial=0))

    def find_nearest_boundary(target_offset: float) -> int:
        split_penalty = 0.01 * byte_offsets[-1] / 6
        return min(
            range(1, len(rows)),
            key=lambda i: abs(byte_offsets[i] - target_offset)
            + split_penalty * (rows[i][1] == rows[i - 1][1]),
        )

    boundaries = [
        0,
        *(find_nearest_boundary(byte_offsets[-1] * shard / 6) for shard in range(1, 6)),
        len(rows),
    ]
    expected = [
        (rows[i][0], shard, i - boundaries[shard])
        for shard in range(6)
        for i in range(boundaries[shard], boundaries[shard + 1])
    ]
    assert collect_sorted_tuples(
        assign_shards(documents(spark, rows), 6), "doc_id", "shard", "slot"
    ) == sorted(expected)


@pytest.mark.parametrize("shards", [1, 5, 50])
def test_edge_case_rows(spark, shards):
    records = collect_records(
        assign_shards(documents(spark, make_edge_case_rows(), clashing=True), shards)
    )
    expected = Counter(
        (doc_id, text, len((text or "").encode()) + 8)
        for doc_id, text in make_edge_case_rows()
    )
    assert (
        Counter((row["doc_id"], row["text"], row["size"]) for row in records)
        == expected
    )
    assert set(shard_sizes(records)) <= set(range(shards))
    assert_other_columns_preserved(records, "size", "shard", "slot")


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_written_shards_contain_every_document(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(60)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
        )
        == rows
    )


def test_query_balances_to_within_one_document(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"].encode() for row in stored(sample_data, "documents")
    }
    records = collect_records(queries.balanced_shards(spark, sample_data))
    digests = sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in records)
    assert digests == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = shard_sizes(records)
    max_doc_size = max(row["size"] for row in records)
    assert [sizes[shard] for shard in range(24)] == pytest.approx(
        [sizes.total() / 24] * 24, abs=max_doc_size
    )
