"""Evaluate the learned models on held-out data."""

import re
import statistics
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    run_duckdb_sql,
    make_sheet_row,
    write_tables,
)
from tidecheck.plans.learning.ph import PREDICTORS, learn_ph_estimates
from tidecheck.plans.learning.rewrites import (
    apply_rewrites,
    learn_repair_rewrites,
    learn_rewrites,
    propose_repairs,
    learn_rewrites_from_log,
)
from tidecheck.plans.learning.triage import FINDING_KEY, learn_finding_triage
from tidecheck.plans.preparation.catalog import read_schemas
from tidecheck.sources.tables import read_table


def test_ph_estimates_match_numpy_least_squares(spark, tmp_path):
    rng = np.random.default_rng(0)
    readings = rng.uniform((0, 20, 4), (30, 38, 12), (300, 3))
    ph = 7 + readings @ (0.01, 0.02, -0.03) + rng.normal(0, 0.05, 300)
    invalid_ph = [None, "-999", "7,9"]
    rows = [
        make_sheet_row(n, ph=text, **dict(zip(PREDICTORS, map(str, reading))))
        for n, (text, reading) in enumerate(
            zip([*map(str, ph[:297]), *invalid_ph], readings)
        )
    ]
    rows += [dict(rows[n], row_no=300 + n, temperature="99") for n in (0, 297)]
    # In the sediment rows, salinity and temperature are collinear, so there is no unique fit.
    rows += [
        dict(row, habitat="sediment", salinity=row["temperature"]) for row in rows[:298]
    ]

    design_matrix = np.column_stack([np.ones(300), readings])
    expected = design_matrix[297:] @ np.linalg.lstsq(design_matrix[:297], ph[:297])[0]
    estimates_df = learn_ph_estimates(spark, write_tables(tmp_path, measured_rows=rows))
    sediment, *water = sorted(estimates_df.collect())
    assert [row.estimated_ph for row in water] == pytest.approx(expected, abs=1e-10)
    assert [(row.value, row.training_rows) for row in water] == [
        (text, 297) for text in invalid_ph
    ]
    assert (sediment.estimated_ph, sediment.training_rows) == (None, 297)


def test_triage_beats_per_rule_baseline_on_held_out_findings(spark, large_dir):
    labels_sql = f"SELECT {', '.join(FINDING_KEY)}, bool_or(dismissed) FROM finding_log GROUP BY ALL"
    train_labels, test_labels = defaultdict(list), {}
    for *key, label in to_multiset(run_duckdb_sql(labels_sql, large_dir)):
        if key[1] >= datetime(2025, 7, 1):
            test_labels[tuple(key)] = label
        elif label is not None:
            train_labels[key[-1]].append(label)
    base_rates = {
        rule: statistics.fmean(labels) for rule, labels in train_labels.items()
    }

    scores = {
        row[:-1]: row[-1] for row in to_multiset(learn_finding_triage(spark, large_dir))
    }
    assert scores.keys() == test_labels.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    labeled = {key: label for key, label in test_labels.items() if label is not None}
    mse = statistics.fmean((scores[key] - label) ** 2 for key, label in labeled.items())
    assert mse < statistics.fmean(
        (base_rates[key[-1]] - label) ** 2 for key, label in labeled.items()
    )


@pytest.mark.parametrize(
    ("past_verdict", "score"), [(None, 0.5), (True, 1.0), (False, 0.0)]
)
def test_triage_has_no_label_leakage(spark, tmp_path, past_verdict, score):
    verdicts_by_month = {6: past_verdict, 7: True, 8: False, 9: None}
    log_rows = [
        dict(
            site_id=1,
            run_at=datetime(2025, month, 1),
            rule_name="rule",
            dismissed=verdict,
        )
        for month, verdict in verdicts_by_month.items()
    ]
    scored_df = learn_finding_triage(
        spark, write_tables(tmp_path, finding_log=log_rows * 2)
    )
    assert [row.dismiss_probability for row in scored_df.collect()] == [score] * 3


def test_rewrites_generalize_to_unseen_values(spark):
    dates = ("2022-08-14", "2022-09-09", "2025-05-13")
    examples = {
        "number": [
            *((f"{n},84", f"{n}.84") for n in (7, 8, 9)),
            *((f"{n} m", f"{n}") for n in (2, 3, 4)),
            *((f"{n}m", f"{n}") for n in (3, 4)),
        ],
        "date": [("/".join(reversed(day.split("-"))), day) for day in dates],
        "name": [
            ("reef, ada", "Ada Reef"),
            ("kelp, bo", "Bo Kelp"),
            ("cove, cy", "Cy Cove"),
        ],
        "braces": [("{1}", "{}1"), ("{2}", "{}2"), ("{3}", "{}3"), ("none", "{0}")],
        "guesswork": [("570", "58"), ("20", "3"), ("31", "4"), ("5", "6")],
    }
    expected = [
        ("number", "100,25", "100.25"),
        ("number", "5 m", "5"),
        ("date", "01/02/2003", "2003-02-01"),
        ("name", "éstuary, di", "Di Éstuary"),
        ("braces", "{44}", "{}44"),
        ("braces", "none", "{0}"),
    ]
    unmatched = [("number", "5m"), ("number", None), ("date", "1,5")]
    unmatched += [("guesswork", "99"), ("guesswork", "570")]
    rows = [(scope, *pair) for scope, pairs in examples.items() for pair in pairs]
    rewrites_df = learn_rewrites(
        create_df(spark, rows, "scope string, value string, repair string")
    )
    values_df = create_df(spark, expected + unmatched, "scope string, value string")
    actual_df = apply_rewrites(values_df, rewrites_df).select(
        "scope", "value", "repair"
    )
    assert_same_rows(to_multiset(actual_df), expected)


def test_proposes_only_rewrites_that_make_the_cell_valid(spark, tmp_path):
    depths = [" 12,25", "99,5", "deep", "3"]
    data_dir = write_tables(
        tmp_path,
        finding_log=[
            dict(sheet="wm", column_name="ph", value=f"{n},5", repair=f"{n}.5")
            for n in (6, 7, 8)
        ],
        schema_catalog=[
            (1, "water", "measured", "ph", "xsd:double"),
            (2, "water", "sampling", "depth", "xsd:float"),
        ],
        observatory_rows=[make_sheet_row(1, tot_depth_water_col="50")],
        sampling_rows=[
            make_sheet_row(row_no, depth=text) for row_no, text in enumerate(depths)
        ],
    )
    proposals_df = learn_repair_rewrites(spark, data_dir).select(
        "row_no", "repair", "template"
    )
    assert_same_rows(to_multiset(proposals_df), [(0, "12.25", "{1}.{2}")])


def test_strips_unit_only_if_previously_stripped_from_same_column(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        finding_log=[
            dict(sheet="ws", column_name="depth", value=f"{n} m", repair=n)
            for n in "678"
        ],
        schema_catalog=[
            (1, "water", "measured", "temperature", "xsd:float"),
            (2, "water", "sampling", "depth", "xsd:float"),
        ],
        sampling_rows=[
            make_sheet_row(n, depth=text)
            for n, text in enumerate(["5 m", "2 km", "50 cm", "30 ft"])
        ],
        measured_rows=[
            make_sheet_row(1, temperature="68 F"),
            make_sheet_row(2, temperature="9 m"),
        ],
    )
    proposals_df = learn_repair_rewrites(spark, data_dir).select(
        "column_name", "value", "repair"
    )
    assert_same_rows(to_multiset(proposals_df), [("depth", "5 m", "5")])


def test_rewrites_predict_repairs_in_later_runs(spark, large_dir):
    log_df = read_table(spark, large_dir, "finding_log")
    schemas = read_schemas(spark, large_dir)
    run_times = sorted(
        row.run_at for row in log_df.select("run_at").distinct().collect()
    )
    train_df = log_df.filter(log_df.run_at < run_times[len(run_times) // 2])
    test_df = log_df.filter("repair != ''").join(
        train_df, ["column_name", "value"], "left_anti"
    )
    cells_df = test_df.selectExpr(
        "sheet", "column_name", "value", "repair AS logged"
    ).distinct()
    proposals = propose_repairs(
        cells_df, learn_rewrites_from_log(train_df, schemas), schemas
    ).collect()
    assert len(proposals) >= 100
    assert statistics.mean(row.repair == row.logged for row in proposals) >= 0.9
    # Some logged repairs wrongly swap day and month (e.g. 2023-25-08), so accept either order.
    swapped_dates = (
        re.sub(r"-(\d\d)-(\d\d)$", r"-\2-\1", row.logged) for row in proposals
    )
    matches = (
        row.repair in (row.logged, swapped)
        for row, swapped in zip(proposals, swapped_dates)
    )
    assert statistics.mean(matches) >= 0.99


def test_distinguishes_decimal_comma_from_thousands_separator(spark, tmp_path):
    logged = [("ws", "depth", f"{n},5") for n in "678"] + [
        ("wm", "ph", f"{n},125") for n in "678"
    ]
    data_dir = write_tables(
        tmp_path,
        finding_log=[
            dict(
                sheet=sheet,
                column_name=name,
                value=value,
                repair=value.replace(",", "."),
            )
            for sheet, name, value in logged
        ],
        schema_catalog=[
            (1, "water", "measured", "ph", "xsd:float"),
            (2, "water", "measured", "cell_count", "xsd:float"),
            (3, "water", "sampling", "depth", "xsd:float"),
        ],
        sampling_rows=[
            make_sheet_row(1, depth="6,5"),
            make_sheet_row(2, depth="1,200"),
        ],
        measured_rows=[
            make_sheet_row(1, cell_count="12,000", ph="7,250"),
            make_sheet_row(2, cell_count="0,125"),
        ],
    )
    proposals_df = learn_repair_rewrites(spark, data_dir).select("value", "repair")
    assert_same_rows(
        to_multiset(proposals_df),
        [("6,5", "6.5"), ("7,250", "7.250"), ("0,125", "0.125")],
    )
