"""Tests for CSV export ingestion and lake maintenance. All export lines, including malformed ones, are synthetic."""

import csv
import random

import pytest
from pyspark.sql.functions import col, transform

from footfall.functions.csv_text import parse_strict_long, split_fields, unquote
from footfall.jobs import compaction, export_import, index_restore
from footfall.operators import skew
from footfall.plans import ingest
from footfall.schemas import CART, INDEX_DOCUMENT_SCHEMA, VIEW
from footfall.sources.files import read_export_files
from footfall.sources.lake import (
    OVERFLOW_PARTITION,
    lake_writer,
    read_lake,
    stream_lake,
    write_lake,
)
from footfall.sources.search_index import open_index
from footfall.sources.tables import FolderTable
from footfall.streaming.runtime import DRAIN, start
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.samples import MIN_LONG, make_edge_case_events, event, make_df, write_tables


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(5)
    lines = [
        "".join(rng.choices('ab,,"" é', k=rng.randint(1, 12))) for _ in range(3000)
    ]
    lines.append('1,"' + 'x""' * 20_000 + '",2')
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, fields in lines_df.select(
        "line", transform(split_fields(col("line")), unquote)
    ).collect():
        assert fields == next(csv.reader([line])), line


def test_parse_strict_long_accepts_only_ascii_integers(spark):
    cases = {"7": 7, "+7": 7, "-007": -7, str(MIN_LONG): MIN_LONG}
    cases |= dict.fromkeys([None, "", " 7", "7\n", "7.0", "1e3", "-", "٧", str(2**63)])
    texts = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_rows_equal(
        texts.select("text", parse_strict_long(col("text"))), cases.items()
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "512"})
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    csv_body = "".join(f"{time},1,AddToCart,10\r\n" for time in range(100))
    (exports_dir / "a.csv").write_text(
        f"\ufeffTimestamp,VisitorId,Event,ItemId\r\n{csv_body}", encoding="utf-8"
    )
    (exports_dir / "b.csv").write_text(
        'item_id,note,event_type,user_id,timestamp\n2,"x, y",VIEW,3,4\n2,,wishlist,3,4\n'
    )
    (exports_dir / "c.csv").write_text("timestamp,event,sku\n1,view,2\n")

    rejected_files = FolderTable(
        spark, f"{tmp_path}/unusable", export_import.REJECTED_EXPORT_SCHEMA
    )
    events = export_import.import_exports(
        *read_export_files(spark, str(exports_dir)),
        f"{tmp_path}/events",
        rejected_files,
    )
    assert_rows_equal(
        events, [(1, 10, CART, time) for time in range(100)] + [(3, 2, VIEW, 4)]
    )
    [(file, missing_columns)] = rejected_files.read().collect()
    assert file.endswith("c.csv") and missing_columns == "user_id,item_id"


def test_merge_into_lake_is_idempotent(spark, tmp_path):
    lake_path = f"{tmp_path}/lake"
    write_lake(
        make_df(
            spark,
            [
                event(1, 5, client="kept"),
                event(None, None, item=None),
                event(2, 5, "VIEW"),
            ],
        ),
        lake_path,
    )
    export_rows = [event(1, 5), event(None, None, item=None), event(2, 5), event(2, 5)]
    exported = make_df(spark, export_rows).drop("session_id", "landed_at")
    assert_rows_equal(
        export_import.merge_into_lake(exported, lake_path),
        [(VIEW, 2, 2, 2, 4), ("VIEW", 1, 0, 0, 1)],
    )
    assert_rows_equal(
        export_import.merge_into_lake(exported, lake_path),
        [(VIEW, 4, 0, 4, 4), ("VIEW", 1, 0, 0, 1)],
    )


def test_compaction_preserves_all_rows_and_source_lake(spark, tmp_path):
    source_path = f"{tmp_path}/old"
    target_path = f"{tmp_path}/new"
    rows = [
        (user, item, event_type or None, *rest)
        for user, item, event_type, *rest in make_edge_case_events()
    ]
    write_lake(make_df(spark, rows).repartition(5), source_path)
    report = compaction.compact_lake(spark, source_path, target_path).collect()

    assert_rows_equal(read_lake(spark, target_path), rows)
    assert_rows_equal(read_lake(spark, source_path), rows)
    assert {(row.files_before, row.files_after) for row in report} == {(5, 1)}
    for partition in report:
        partition_rows = [row for row in rows if row[2] == partition.event_type]
        times = [row[3] for row in partition_rows if row[3] is not None]
        assert partition[1:5] == (
            len(partition_rows),
            len({row[0] for row in partition_rows} - {None}),
            min(times),
            max(times),
        )


def test_event_types_unsafe_for_partition_paths_are_preserved(spark, tmp_path):
    event_types = [
        VIEW,
        None,
        "x" * 6000,
        "%" * 80,
        "ü" * 130,
        "a\0b",
        "a/b=c%2F",
        "..",
        "*",
        "a._COPYING_",
    ]
    rows = [
        event(1, 0, event_type)
        for event_type in [
            *event_types,
            "__HIVE_DEFAULT_PARTITION__",
            OVERFLOW_PARTITION,
        ]
    ]
    write_lake(make_df(spark, rows), f"{tmp_path}/old")
    report = compaction.compact_lake(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert_rows_equal(
        report.select("event_type", "events"), [(row[2], 1) for row in rows]
    )

    writer = lake_writer(stream_lake(spark, f"{tmp_path}/new"), f"{tmp_path}/copy")
    start(spark, writer, f"{tmp_path}/state", DRAIN).awaitTermination()
    copied_events = read_lake(spark, f"{tmp_path}/copy")
    assert_rows_equal(copied_events, rows)
    assert_rows_equal(copied_events.filter(col("event_type") == VIEW), rows[:1])


def test_event_types_within_length_limit_get_their_own_partition(spark, tmp_path):
    within_limit = [
        "x" * 244,
        "ü" * 122,
        "%" * 81 + "x",
        "ends_",
        *[chr(code) * 81 for code in range(1, 128)],
    ]
    too_long = [
        "x" * 245,
        "%" * 81 + "xx",
        *[character * 82 for character in "\x01\x1f\"#'*/:=?[\\]^{\x7f"],
    ]
    write_lake(
        make_df(
            spark, [event(1, 0, event_type) for event_type in within_limit + too_long]
        ),
        f"{tmp_path}/lake",
    )
    raw_df = spark.read.schema("user_id long, event_type string").parquet(
        f"{tmp_path}/lake"
    )
    assert_rows_equal(
        raw_df,
        [
            (1, event_type)
            for event_type in within_limit + [OVERFLOW_PARTITION] * len(too_long)
        ],
    )


def test_large_partition_of_identical_rows_is_compacted_in_parallel(spark, tmp_path):
    write_lake(make_df(spark, [event(1, 5)] * 4000).repartition(16), f"{tmp_path}/old")
    [report] = compaction.compact_lake(
        spark, f"{tmp_path}/old", f"{tmp_path}/new", 1, min_file_rows=1000
    ).collect()
    assert report.events == 4000 and 1 < report.files_after <= 4


def test_compaction_detects_corrupted_row(spark, tmp_path, monkeypatch):
    def write_with_swapped_ids(events, path):
        write_lake(
            events.withColumns({"user_id": col("item_id"), "item_id": col("user_id")}),
            path,
        )

    write_lake(make_df(spark, [event(None, 5, item=1)]), f"{tmp_path}/old")
    monkeypatch.setattr(compaction, "write_lake", write_with_swapped_ids)
    with pytest.raises(compaction.CompactionError):
        compaction.compact_lake(spark, f"{tmp_path}/old", f"{tmp_path}/new")


def test_index_restore_shuffles_each_event_once(
    spark, tmp_path, configure, shuffled_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    lake_rows = [event(i % 50, i) for i in range(9000)]
    documents = [
        (f"doc-{i}", *row[:5]) for i, row in enumerate(lake_rows[:3000] + lake_rows[:5])
    ]
    data_dir = write_tables(tmp_path, lake_events=lake_rows, index_documents=documents)
    assert_matches_sql(
        ingest.restore_search_index(spark, data_dir),
        ingest.RESTORE_SEARCH_INDEX_SQL,
        data_dir,
    )
    assert shuffled_rows() < 1.1 * (len(lake_rows) + 2 * len(documents))


def test_index_restore_retains_previously_restored_documents(spark, tmp_path):
    lake_rows = [event(1, 0)] * (skew.EXPANSION_BLOCK + 5) + [event(2, 0)]
    first_index = open_index(spark, f"{tmp_path}/first")
    quarantine = FolderTable(spark, f"{tmp_path}/aside", INDEX_DOCUMENT_SCHEMA)
    index_restore.restore_index(
        make_df(spark, lake_rows),
        make_df(spark, [], INDEX_DOCUMENT_SCHEMA),
        first_index,
        quarantine,
    )
    documents = collect_rows(first_index.read())
    assert len({row[0] for row in documents}) == len(lake_rows)
    data_dir = write_tables(
        tmp_path, lake_events=[*lake_rows, event(2, 0)], index_documents=documents
    )
    assert_rows_equal(
        ingest.restore_search_index(spark, data_dir),
        [*documents, (None, *event(2, 0)[:5])],
    )
