"""Partition count scales with row count, regardless of storage layout or skew across sites."""

from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_multiset,
    make_sheet_row,
    write_tables,
)
from tidecheck.operators.cleaning import melt
from tidecheck.operators.dealing import partition_by_site
from tidecheck.plans.profiling import columns
from tidecheck.session import limit_partition_size, using_settings


def test_partition_size_is_bounded_even_for_skewed_site(spark):
    key_exprs = (
        "if(id % 3 = 0, NULL, id % 500) AS site_id",
        "'water' AS habitat",
        "id AS row_no",
    )
    df = spark.range(30_000, numPartitions=1).selectExpr(*key_exprs)
    small_sites_df, large_sites_df = partition_by_site(df, 1000)
    assert_same_rows(
        to_multiset(small_sites_df) + to_multiset(large_sites_df), to_multiset(df)
    )
    assert set(to_multiset(large_sites_df.select("site_id"))) == {(None,)}
    for subset_df in (small_sites_df, large_sites_df):
        assert (
            max(to_multiset(subset_df.select(F.spark_partition_id())).values()) < 2000
        )


def test_limit_partition_size_scales_partition_count_and_restores_config(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    initial_conf = {
        partitions_key: "8",
        max_bytes_key: "1GB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with using_settings(spark, initial_conf):
        with limit_partition_size(spark, 50_000_000):
            assert [int(spark.conf.get(name)) for name in initial_conf] == [
                1000,
                8 << 20,
                16 << 10,
            ]
        assert {name: spark.conf.get(name) for name in initial_conf} == initial_conf


def test_column_completeness_is_exact_with_small_partitions(
    spark, tmp_path, monkeypatch
):
    depths = [*map(str, range(90)), " 7", "NA", "", None]
    rows = [
        make_sheet_row(
            n,
            n % 200 if n % 3 else 0,
            depth=depths[n % len(depths)],
            notes="x" * (n % 5),
        )
        for n in range(6000)
    ]
    catalog_rows = [(1, "water", "sampling", "depth", "xsd:integer", "optional", None)]
    data_dir = write_tables(tmp_path, sampling_rows=rows, schema_catalog=catalog_rows)
    partition_sizes = []

    def melt_spy(df, tab):
        partition_sizes.extend(to_multiset(df.select(F.spark_partition_id())).values())
        return melt(df, tab)

    monkeypatch.setattr(columns, "melt", melt_spy)
    monkeypatch.setattr(columns, "_CELLS_PER_TASK", 5000, raising=False)
    result_df = columns.column_completeness(spark, data_dir)
    assert (
        assert_matches_reference_sql(
            result_df, "column_completeness", data_dir
        ).num_rows
        == 200
    )
    assert max(partition_sizes) < 500
