"""Check approximate aggregates, audit samples and fuzzy-match suggestions against exact results."""

import random
import statistics
import string
from bisect import bisect_left, bisect_right
from collections import defaultdict

from tests.support import (
    assert_same_rows,
    to_multiset,
    cleaned,
    edit_distance,
    read_tables,
    run_duckdb_sql,
    make_sheet_row,
    write_tables,
)
from tidecheck.layout import STANDARD_CELL_COLUMNS
from tidecheck.plans.profiling.columns import (
    approx_column_cardinality,
    approx_frequent_bad_values,
)
from tidecheck.plans.profiling.measurements import (
    QUANTILES,
    approx_measurement_quantiles,
)
from tidecheck.plans.profiling.samples import draw_audit_sample, suggest_orphan_parents
from tidecheck.sql_statements import build_statement


def make_ph_rows(texts):
    return [make_sheet_row(row_no, ph=text) for row_no, text in enumerate(texts)]


def test_cardinalities_are_within_five_percent(spark, medium_dir):
    exact_counts_sql = f"""
        SELECT sheet, column_name, count(*), count(DISTINCT value)
        FROM ({build_statement("clean_cells")}) WHERE value IS NOT NULL GROUP BY ALL
    """
    actual = sorted(approx_column_cardinality(spark, medium_dir).collect())
    for row, (*expected_fields, exact) in zip(
        actual,
        sorted(to_multiset(run_duckdb_sql(exact_counts_sql, medium_dir))),
        strict=True,
    ):
        assert list(row[:3]) == expected_fields
        assert abs(row.approx_distinct - exact) <= max(2, 0.05 * exact)


def test_quantile_rank_error_is_within_a_tenth_of_a_percent(spark, tmp_path):
    rng = random.Random(0)
    values = [
        rng.choice((-999.0, rng.gauss(8, 1), rng.gauss(8, 1))) for _ in range(60_000)
    ]
    rows = make_ph_rows([*map(" {}\t".format, values), "NaN", "7,5", None])
    data_dir = write_tables(tmp_path, measured_rows=rows)
    (row,) = approx_measurement_quantiles(spark, data_dir).collect()
    assert row[:3] == ("water", "ph", len(values))
    values.sort()
    for name, quantile in QUANTILES.items():
        min_rank = bisect_left(values, row[name]) + 1
        max_rank = bisect_right(values, row[name])
        assert min_rank <= max_rank
        assert min_rank - 60 <= quantile * len(values) <= max_rank + 60


def test_frequent_bad_values_are_detected_despite_long_tail(spark, tmp_path):
    texts = (
        ["often"] * 5000
        + ["Often"] * 1000
        + ["rare"] * 400
        + [f"x{n}" for n in range(40_000)]
    )
    random.Random(0).shuffle(texts)
    data_dir = write_tables(
        tmp_path,
        measured_rows=make_ph_rows([*texts, "7", None]),
        schema_catalog=[(1, "water", "measured", "ph", "xsd:float")],
    )
    rows_by_value = {
        row.value: row for row in approx_frequent_bad_values(spark, data_dir).collect()
    }
    assert rows_by_value.keys() == {"often", "Often"}
    for text, row in rows_by_value.items():
        assert row.column_findings == len(texts)
        assert abs(row.approx_count - texts.count(text)) <= 0.001 * len(texts)


def test_audit_sample_is_complete_unbiased_and_deterministic(
    spark, medium_dir, tmp_path
):
    rows = read_tables(medium_dir)["sampling_rows"]
    row_nos_by_sheet = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["row_no"]):
        if any(cleaned(row[name]) for name in STANDARD_CELL_COLUMNS["sampling"]):
            row_nos_by_sheet[row["site_id"], row["habitat"]].append(row["row_no"])

    sample = sorted(draw_audit_sample(spark, medium_dir).collect())
    relative_positions = []
    for key, row_nos in row_nos_by_sheet.items():
        sheet_sample, size = [row for row in sample if row[:2] == key], len(row_nos)
        assert [row.draw_no for row in sheet_sample] == list(range(1, min(5, size) + 1))
        assert [row.row_no for row in sheet_sample] == sorted(
            {row.row_no for row in sheet_sample}
        )
        assert {(row.sheet_rows, row.weight) for row in sheet_sample} == {
            (size, size / len(sheet_sample))
        }
        relative_positions += [
            (row_nos.index(row.row_no) + 0.5) / size for row in sheet_sample
        ]
    assert len(relative_positions) == len(sample)
    assert (
        abs(statistics.mean(relative_positions) - 0.5)
        <= 1.2 / len(relative_positions) ** 0.5
    )

    reordered_dir = write_tables(tmp_path, sampling_rows=rows[::-1])
    assert sorted(draw_audit_sample(spark, reordered_dir).collect()) == sample
    assert sorted(draw_audit_sample(spark, reordered_dir, seed=1).collect()) != sample


def test_orphan_suggestions_match_brute_force_comparison(
    spark, mixed_tables, mixed_dir
):
    def get_sample_keys(table_name):
        return {
            (row["site_id"], row["habitat"], sample_id)
            for row in mixed_tables[table_name]
            if (sample_id := cleaned(row["source_mat_id"]))
        }

    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    parent_keys = get_sample_keys("sampling_rows")
    expected = []
    for *sheet_key, orphan_id in get_sample_keys("measured_rows") - parent_keys:
        distances = {
            parent_id: edit_distance(
                orphan_id.translate(ascii_lower), parent_id.translate(ascii_lower)
            )
            for *parent_sheet_key, parent_id in parent_keys
            if parent_sheet_key == sheet_key
        }
        min_distance = min(distances.values(), default=2)
        nearest = sorted(
            parent_id
            for parent_id, distance in distances.items()
            if distance == min_distance <= 1
        )
        suggestion = (nearest[0], min_distance) if nearest else (None, None)
        expected.append((*sheet_key, orphan_id, *suggestion, len(nearest)))
    assert {row[4] for row in expected} == {0, 1, None}
    assert_same_rows(to_multiset(suggest_orphan_parents(spark, mixed_dir)), expected)
