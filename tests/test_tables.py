from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from candlemill.schemas import BAR_KEY, VERSION_KEY
from candlemill.sources.layouts import HOT_BARS, REJECTED_RECORDS
from candlemill.sources.tables import Warehouse
from tests.building import at, make_bar, day, make_df
from tests.comparing import assert_same_rows, list_data_files
from tests.stopping import Stopped, stop_after

MONDAY = day("2025-03-10")
TUESDAY = day("2025-03-11")
STORED_BARS = [
    make_bar(1, "2025-03-10 15:00"),
    make_bar(2, "2025-03-11 15:00"),
    make_bar(3, "2025-03-11 15:00", "BBB"),
]
STATEMENT_METHODS = ("_insert", "_drop", "_set_properties", "_define_view")


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(HOT_BARS).create()
    table.append(make_df(spark, STORED_BARS))
    return table


def test_create_is_idempotent(table):
    assert_same_rows(table.create().read(), STORED_BARS)
    assert table.days() == [MONDAY, TUESDAY]


def test_append_matches_columns_by_name_and_returns_appended_rows(spark, table):
    df = make_df(spark, STORED_BARS[:1])
    assert_same_rows(table.append(df.select(df.columns[::-1])), STORED_BARS[:1])
    assert_same_rows(table.read([MONDAY]), STORED_BARS[:1] * 2)


def test_files_are_sorted_by_symbol_and_timestamp(spark, table):
    table.append(
        make_df(
            spark,
            [make_bar(n, f"2025-03-10 15:{59 - n}", f"S{n % 7}") for n in range(50)],
        )
    )
    for file in list_data_files(table):
        arrow_table = pq.ParquetFile(file).read().select(["symbol", "timestamp"])
        assert arrow_table == arrow_table.sort_by(
            [("symbol", "ascending"), ("timestamp", "ascending")]
        )


def test_upsert_replaces_all_matching_rows_and_preserves_other_partitions(spark, table):
    table.append(make_df(spark, [make_bar(4, "2025-03-11 15:00")]))
    monday_files = list_data_files(table, MONDAY)
    new_bars = [
        make_bar(0, "2025-03-11 15:00", price=7.0),
        make_bar(9, "2025-03-12 15:00"),
    ]
    assert table.upsert(make_df(spark, new_bars), BAR_KEY) == [
        TUESDAY,
        day("2025-03-12"),
    ]
    assert_same_rows(table.read(), [STORED_BARS[0], STORED_BARS[2], *new_bars])
    assert list_data_files(table, MONDAY) == monday_files


def test_replace_with_empty_dataframe_drops_partition(spark, table):
    table.replace(make_df(spark, []), [TUESDAY])
    assert table.days() == [MONDAY]
    assert not list_data_files(table, TUESDAY)


def test_merge_loads_compacts_only_days_over_load_limit(spark, table):
    for _ in range(2):
        table.append(make_df(spark, STORED_BARS[:1]))
    tuesday_files = list_data_files(table, TUESDAY)
    table.merge_loads(max_per_day=2)
    assert_same_rows(table.read(), STORED_BARS + STORED_BARS[:1] * 2)
    assert len(list_data_files(table, MONDAY)) == 1
    assert list_data_files(table, TUESDAY) == tuesday_files


def test_unstored_returns_rows_missing_from_table(spark, table):
    new_bar = make_bar(4, "2025-03-11 15:00")
    assert_same_rows(
        table.unstored(make_df(spark, [*STORED_BARS, new_bar]), VERSION_KEY), [new_bar]
    )


@pytest.mark.parametrize(
    "layout", [HOT_BARS, REJECTED_RECORDS], ids=["dated", "undated"]
)
@pytest.mark.parametrize("steps", range(1, 8))
def test_rewrite_is_atomic_when_interrupted(spark, warehouse, layout, steps):
    table = warehouse.table(layout).create()
    table.append(make_df(spark, STORED_BARS))
    view = table.expose()
    with pytest.raises(Stopped), stop_after(steps, STATEMENT_METHODS):
        table.rewrite(lambda df: df.withColumn("seq", -F.col("seq")), label="negated")

    is_committed = table.last_rewrite() == "negated"
    expected = (
        [(-seq, *rest) for seq, *rest in STORED_BARS] if is_committed else STORED_BARS
    )
    assert_same_rows(table.read(), expected)
    assert spark.sql(f"SELECT count(*), abs(sum(seq)) FROM {view}").first() == (3, 6)

    table.rewrite(lambda df: df)
    assert_same_rows(table.read(), expected)
    assert sum(
        pq.read_metadata(file).num_rows for file in list_data_files(table)
    ) == len(STORED_BARS)


def test_read_returns_latest_revision_before_and_after_compaction(spark, warehouse):
    table = warehouse.table(
        replace(HOT_BARS, revised_by=BAR_KEY, void="seq < 0")
    ).create()
    revisions = [
        make_bar(0, "2025-03-11 15:00", price=7.0),
        make_bar(-1, "2025-03-11 15:00", "BBB"),
    ]
    table.append_once(make_df(spark, STORED_BARS), "first")
    for _ in range(2):
        table.append_once(make_df(spark, revisions), "second")
        assert_same_rows(table.read(), [STORED_BARS[0], revisions[0]])
        table.merge_loads(max_per_day=1)
    assert spark.table(table.name).count() == 2


def test_rewrite_preserves_concurrent_appends_without_duplicates(spark, table):
    late_bar = make_bar(4, "2025-03-11 16:00")

    def append_and_filter(df):
        table.append(make_df(spark, [late_bar]))
        return df.filter("seq <> 2")

    table.rewrite(append_and_filter, [TUESDAY])
    assert_same_rows(table.read(), [STORED_BARS[0], STORED_BARS[2], late_bar])


def test_create_rejects_non_empty_location(spark, tmp_path):
    unrelated_file = Path(tmp_path, HOT_BARS.name, "keep.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    with pytest.raises(PySparkException, match="LOCATION_ALREADY_EXISTS"):
        Warehouse(spark, "occupied", str(tmp_path)).table(HOT_BARS).create()
    assert unrelated_file.exists()


def test_warehouse_rejects_invalid_identifiers(spark):
    with pytest.raises(ValueError, match="not a valid"):
        Warehouse(spark, "two words").table(HOT_BARS)
