"""Test job outputs and return values against hand-computed results. All data is synthetic."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, to_multiset, make_sheet_row, write_tables
from tidecheck.cli import main
from tidecheck.jobs import JOBS
from tidecheck.plans.authorities.fetching import (
    get_response_store,
    get_responses_folder,
)
from tidecheck.plans.validation.rulebook import ENVIRONMENT_URI_PREFIX
from tidecheck.sources.editions import get_current_edition
from tidecheck.sources.text_formats import read_site_csv
from tidecheck.sources.whole_files import site_folder

SAMPLE = dict(collection_date="2021-06-08", size_frac_up="3", replicate="1")
SAMPLE_ID = "SAMPLE_Bay_210608_3um_1"
REPORT_HEADER = (
    "Diagnosis,LogsheetType,LogsheetTab,Column,Row,Value,ExtendedDiagnosis,FilePath,DataType,"
    "Requirement"
)
EXPECTED_CONFIG_REJECTIONS = [
    (3, "invalid threshold"),
    (3, "no habitat"),
    (4, "invalid threshold"),
]


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def site(site_id, threshold="2022-01-01", water="on"):
    return dict(site_id=site_id, threshold_date=threshold, water_logsheet_url=water)


def make_sampling_csv(*depths) -> str:
    header = "source_mat_id,collection_date,size_frac_up,replicate,depth,env_material\n"
    return header + "".join(
        f"{SAMPLE_ID},2021-06-08,3,1,{d},sea [ENVO:7]\n" for d in depths
    )


def make_site_pushes(site_id, sampling, measured="source_mat_id\n"):
    sheets = dict(sampling=sampling, measured=measured)
    sheets["observatory"] = "wa_id,tot_depth_water_col\nBay,50\n"
    return [(site_id, f"water_{tab}.csv", day(1), text) for tab, text in sheets.items()]


def assign_file_ids(pushes):
    return [(file_id, *push) for file_id, push in enumerate(pushes)]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables or data directory; return its rows and an edition getter."""

    def run_job(job, data_dir=None, **tables):
        data_dir = data_dir or write_tables(tmp_path / "data", **tables)
        rows = to_multiset(JOBS[job](spark, data_dir, tmp_path / "out"))
        return rows, lambda: get_current_edition(spark, tmp_path / "out", job)

    return run_job


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Sites 1 and 2 push valid files, 3 to 5 are invalid, 6 to 9 have only table rows or no data."""
    pushes = (
        make_site_pushes(1, make_sampling_csv(60, 10))
        + make_site_pushes(2, make_sampling_csv())
        + make_site_pushes(4, 'a\n"open')
    )
    person = dict(sampl_person="Ada Reef", sampl_person_orcid="line\nbreak")
    return write_tables(
        tmp_path_factory.mktemp("network"),
        sheet_files=assign_file_ids([*pushes, (5, "notes.txt", day(1), "")]),
        site_settings=[*map(site, (1, 2, 6, 8)), site(3, "soon", ""), site(4, None)],
        observatory_rows=[
            make_sheet_row(1, n, wa_id="Bay", tot_depth_water_col="50")
            for n in (1, 6, 9)
        ],
        sampling_rows=[
            make_sheet_row(
                n, 6, source_mat_id=SAMPLE_ID, depth=depth, **SAMPLE, **person
            )
            for n, depth in [(4, "70"), (5, "7")]
        ],
    )


@pytest.mark.parametrize("job", ["quality_control_files", "load_site_datasets"])
def test_lists_all_site_rejection_reasons(spark, run, network, job):
    tabs = ("measured", "observatory", "sampling")
    missing_files = [
        (n, f"water_{tab}.csv: not delivered") for n in (6, 8) for tab in tabs
    ]
    expected = [
        *EXPECTED_CONFIG_REJECTIONS,
        (4, "water_sampling.csv: open quote"),
        (5, "no settings"),
    ]
    assert_same_rows(
        to_multiset(run(job, network)[1]().read("rejected_sites")),
        expected + missing_files,
    )
    assert_same_rows(
        to_multiset(JOBS["list_rejected_sites"](spark, network)),
        expected + missing_files,
    )


def test_run_on_row_tables_writes_report_and_rejections(spark, run, network):
    edition = run("quality_control_run", network)[1]()
    rejected = to_multiset(edition.read("rejected_sites"))
    assert_same_rows(rejected, [*EXPECTED_CONFIG_REJECTIONS, (9, "no settings")])
    report_df = read_site_csv(spark, edition.path("report"), 6)
    assert_same_rows(
        to_multiset(report_df[["diagnosis", "row_no", "value"]]),
        [("illegal depth", "4", "70")],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [("scan_sheet_files", "unreadable"), ("triage_sheet_files", "quarantine")],
)
def test_malformed_files_are_quarantined(run, network, job, table):
    actual_df = (
        run(job, network)[1]().read(table).select("file_id", "site_id", "status")
    )
    assert_same_rows(
        to_multiset(actual_df), [(6, 4, "open quote"), (9, 5, "no header")]
    )


def test_writes_three_report_files_per_validated_site(run, network, tmp_path):
    rows, get_edition = run("deliver_site_reports", network)
    counts = [(1, "files", 3, 1, 0), (2, "files", 0, 0, 0), (6, "tables", 1, 1, 1)]
    assert_same_rows(rows, [(*row[:2], REPORT_HEADER, *row[2:]) for row in counts])
    other_rejections = [
        (4, "water_sampling.csv: open quote"),
        (8, "no rows in its chosen sheets"),
    ]
    other_rejections += [(5, "no settings"), (9, "no settings")]
    assert_same_rows(
        to_multiset(get_edition().read("rejected_sites")),
        EXPECTED_CONFIG_REJECTIONS + other_rejections,
    )

    job_dir = tmp_path / "out" / "deliver_site_reports"
    edition_dir = job_dir / (job_dir / "CURRENT").read_text().strip()
    flagged_dir, clean_dir = (
        edition_dir / site_folder(n) / "data-quality-control" for n in (1, 2)
    )
    assert sorted(path.name for path in clean_dir.iterdir()) == [
        "dqc.csv",
        "logfile",
        "report.csv",
    ]
    assert (clean_dir / "report.csv").read_text() == REPORT_HEADER + "\n"
    assert (clean_dir / "logfile").read_text() == ""
    (entry,) = csv.DictReader((flagged_dir / "report.csv").read_text().splitlines())
    assert [entry[name] for name in ("Column", "Row", "Value")] == ["depth", "1", "60"]


def test_writes_folder_per_validated_site_with_report_referencing_sheet_rows(
    run, network
):
    rows, get_edition = run("deliver_site_folders", network)
    records = {
        (site_id, path[10:], record_no): rest
        for site_id, _, path, record_no, *rest in rows
    }
    assert len(records) == rows.total()
    reported_keys = [key for key, (_, reported) in records.items() if reported]
    filtered, transformed = (
        f"{stage}/water_sampling.csv" for stage in ("filtered", "transformed")
    )
    assert sorted(reported_keys) == [(1, filtered, 1), (6, filtered, 4)]
    assert records[1, transformed, 2] == [
        f"{SAMPLE_ID}|2021-06-08|3|1|10|{ENVIRONMENT_URI_PREFIX}7",
        0,
    ]
    assert [records[6, filtered, record_no][0] for record_no in (1, 2, 3)] == [
        "|" * 24
    ] * 3
    assert records[6, filtered, 4][0] == records[6, transformed, 1][0]

    tabs = ("measured", "observatory", "sampling")
    stages = ("filtered", "transformed")
    expected = [
        f"data-quality-control/{name}" for name in ("dqc.csv", "logfile", "report.csv")
    ]
    expected += [
        f"logsheets/{stage}/water_{tab}.csv" for stage in stages for tab in tabs
    ]
    for folder in (
        Path(get_edition().path(site_folder(site_id))) for site_id in (1, 2, 6)
    ):
        files = (path for path in folder.rglob("*") if path.is_file())
        assert sorted(str(path.relative_to(folder)) for path in files) == expected


def test_sample_id_correction_preserves_referential_integrity(run):
    ids = [
        ("a", "1"),
        ("a", "1"),
        ("b", "2"),
        ("b", "3"),
        ("c", "4"),
        (None, "4"),
        ("d", "05"),
    ]
    ids += [(None, "6"), (SAMPLE_ID[:-1] + "7", "7")]
    rows, get_edition = run(
        "correct_sample_ids",
        observatory_rows=[make_sheet_row(1, wa_id="Bay")],
        sampling_rows=[
            make_sheet_row(n, source_mat_id=old_id, **SAMPLE | {"replicate": replicate})
            for n, (old_id, replicate) in enumerate(ids)
        ],
        measured_rows=[
            make_sheet_row(n, source_mat_id=old_id, ph="8")
            for n, old_id in enumerate("ab ")
        ],
    )
    statuses = (
        ["corrected"] * 2 + ["shared"] * 2 + ["taken"] * 2 + ["no target", "corrected"]
    )
    expected = [("wm", 0, "moved"), *(("ws", *entry) for entry in enumerate(statuses))]
    assert sorted(row[1:4] for row in rows) == expected
    samples_df = (
        get_edition().read("corrected/sampling").select("row_no", "source_mat_id")
    )
    corrected_ids = {0: SAMPLE_ID, 1: SAMPLE_ID, 7: SAMPLE_ID[:-1] + "6"}
    assert_same_rows(
        to_multiset(samples_df),
        [(n, corrected_ids.get(n, old_id)) for n, (old_id, _) in enumerate(ids)],
    )
    measured_df = (
        get_edition().read("corrected/measured").select("row_no", "source_mat_id", "ph")
    )
    assert_same_rows(
        to_multiset(measured_df), [(0, SAMPLE_ID, "8"), (1, "b", "8"), (2, None, "8")]
    )


def test_job_commands_accept_id_prefix(spark, network, tmp_path):
    main(
        f"validate_logsheets --data {network} --output {tmp_path} --id-prefix NET".split(),
        spark,
    )
    findings_df = get_current_edition(spark, tmp_path, "validate_logsheets").read(
        "findings"
    )
    assert (
        findings_df.filter("extended_diagnosis LIKE '%^NET_Bay_210608%'").count() == 2
    )


def test_empty_report_is_written_with_header(spark, run):
    path = run("violation_report")[1]().path("report")
    (file,) = Path(path).glob("*.csv")
    assert file.read_text().strip().split(",") == read_site_csv(spark, path, 1).columns
    assert "diagnosis" in file.read_text()


def test_transformed_files_preserve_headers_and_apply_repairs(run):
    sampling = "env_material,,env_material,collection_date\n"
    sampling += ",NA\na [ENVO:1], x ,b [ENVO:2]\n,,,2030-01-01"
    files = assign_file_ids(make_site_pushes(1, sampling, measured=" ph\n"))
    rows, _ = run("transformed_sheet_files", sheet_files=files, site_settings=[site(1)])
    expected = {
        "measured": [(0, 1, " ph", None)],
        "observatory": [(1, 1, "wa_id", "Bay"), (1, 2, "tot_depth_water_col", "50")],
        "sampling": [
            (1, 1, "env_material", ENVIRONMENT_URI_PREFIX + "1"),
            (1, 2, None, "x"),
            (1, 3, "env_material", "b [ENVO:2]"),
            (1, 4, "collection_date", None),
        ],
    }
    format_path = "logsheets/transformed/water_{}.csv".format
    assert_same_rows(
        rows,
        [
            (1, f"w{t[0]}", format_path(t), *row)
            for t in expected
            for row in expected[t]
        ],
    )


def test_backfill_records_run_for_every_push(run):
    pushes = [
        (1, name, day(2), text)
        for _, name, _, text in make_site_pushes(1, make_sampling_csv(60, 70, 5))
    ]
    revisions = [
        (1, make_sampling_csv()),
        (3, '"'),
        (4, '"'),
        (4, make_sampling_csv(5, 70, 80)),
        (6, make_sampling_csv()),
    ]
    revisions.append((5, revisions[3][1]))
    pushes += [(1, "water_sampling.csv", day(n), text) for n, text in revisions]
    pushes += [
        (1, "sediment_sampling.csv", day(9), "a"),
        *make_site_pushes(3, make_sampling_csv(60)),
    ]
    tables = dict(
        sheet_files=assign_file_ids(pushes), site_settings=[site(1), site(3, "soon")]
    )
    rows, get_edition = run("backfill_push_runs", **tables)
    expected = [
        ("sheet absent", None, None, None, None),
        ("checked", 2, 3, 2, 0),
        ("sheet unreadable", None, None, None, None),
        ("checked", 2, 3, 1, 1),
        ("checked", 2, 3, 0, 0),
        ("checked", 0, 0, 0, 2),
    ]
    assert_same_rows(rows, [(1, day(n), *row) for n, row in enumerate(expected, 1)])
    history_df = (
        get_edition().read("history").filter("rule_name = 'depth' AND day(run_at) = 4")
    )
    assert_same_rows(
        to_multiset(history_df.select("site_id", "row_no")), [(1, 2), (1, 3)]
    )


def test_columns_are_created_renamed_and_dropped(run):
    column_names = ["depth", "Ph", "ph", "notes"]
    rows, get_edition = run(
        "conform_sheet_columns",
        sheet_files=assign_file_ids(
            make_site_pushes(1, "\xa0DEPTH,depth ,ph,extra\n 5 ,6,NA,x\n,6,,x\n5\n")
        ),
        site_settings=[site(1)],
        schema_catalog=[
            (n, "water", "sampling", name) for n, name in enumerate(column_names)
        ],
    )
    cells = [("depth", "\xa0DEPTH", "5"), ("Ph", None, None), ("ph", "ph", None)]
    cells.append(("notes", None, None))
    assert_same_rows(
        rows, [(1, "ws", row_no, *cell) for row_no in (1, 3) for cell in cells]
    )
    output_table = pq.read_table(get_edition().path("sheets/ws"))
    assert sorted(output_table.column_names) == sorted(
        ["site_id", "row_no", *column_names]
    )
    assert output_table["depth"].to_pylist() == ["5", "5"]
    changes_df = get_edition().read("column_changes").filter("sheet = 'ws'")
    assert_same_rows(
        to_multiset(changes_df.select("change", "column_name", "source_name")),
        [
            ("renamed", "depth", "\xa0DEPTH"),
            ("created", "Ph", None),
            ("created", "notes", None),
        ]
        + [("dropped", None, "depth "), ("dropped", None, "extra")],
    )


def test_recorded_responses_are_stored_idempotently_and_used_in_validation(
    spark, run, tmp_path
):
    old_timestamp = datetime(2024, 1, 1)
    make_page = "<title>Taxon ({})</title>".format
    name = {"given-names": {"value": "Ada"}, "family-name": {"value": "Reef"}}
    taxon_entries = [("1", "Alga"), ("1", "Kelp"), ("2", "Alga"), ("3", "Alga")]
    person = dict(sampl_person="A. Reef", sampl_person_orcid="p")
    data_dir = write_tables(
        tmp_path / "data",
        sampling_rows=[
            make_sheet_row(n, tax_id=tax_id, scientific_name=entered_name, **person)
            for n, (tax_id, entered_name) in enumerate(taxon_entries)
        ],
        taxon_pages=[
            ("1", day(2), text) for text in (make_page("Alga"), make_page("Aa"), None)
        ]
        + [
            ("1", day(1), make_page("Kelp")),
            ("2", old_timestamp, make_page("Alga")),
            ("2", day(1), make_page("Other")),
        ],
        person_responses=[
            ("p", day(1), 200, None, json.dumps({"person": {"name": name}})),
            ("p", day(2), 301, "q"),
        ],
    )
    for _ in range(2):
        rows, get_edition = run("refresh_names_and_revalidate", data_dir)
        assert rows == {
            ("taxon", "1", 2, "named", day(2), "Alga", 1): 1,
            ("taxon", "3", 1, "no answer", None, None, 0): 1,
            ("person", "p", 4, "unusable", day(2), None, 0): 1,
        }
    responses_df = get_response_store(
        get_responses_folder(spark, tmp_path / "out")
    ).read()
    expected = [("1", None, None, make_page("Alga")), ("p", 301, "q", None)]
    assert_same_rows(
        to_multiset(responses_df.select("lookup_id", "status", "moved_to", "body")),
        expected,
    )
    assert to_multiset(get_edition().read("unresolved_ids").select("lookup_id")) == {
        ("3",): 1,
        ("p",): 1,
    }
    findings_df = (
        get_edition().read("findings").filter("column_name = 'scientific_name'")
    )
    assert_same_rows(to_multiset(findings_df.select("value")), [("Kelp",)])


def test_unknown_types_are_listed(run):
    catalog = [
        (1, "water", "sampling", "a", "xsd:depth"),
        (2, "water", "sampling", "b", "range"),
    ]
    unknown_types_df = run("check_schema", schema_catalog=catalog)[1]().read(
        "unknown_types"
    )
    assert [row.entry_no for row in unknown_types_df.collect()] == [1]


def test_released_samples_have_repairs_applied(run):
    cells = dict(source_mat_id=SAMPLE_ID, env_material="sea [ENVO:7]", **SAMPLE)
    _, get_edition = run(
        "quarantine_flagged_samples",
        observatory_rows=[make_sheet_row(1, wa_id="Bay", tot_depth_water_col="50")],
        sampling_rows=[
            make_sheet_row(1, depth=" 5 ", **cells),
            make_sheet_row(2, depth="51", **cells),
        ],
    )
    released_df = (
        get_edition()
        .read("sampling/shelf=released")
        .select("row_no", "depth", "env_material")
    )
    assert_same_rows(to_multiset(released_df), [(1, "5", ENVIRONMENT_URI_PREFIX + "7")])


def logged(run_day, row_no, repair=None, column="depth", sheet="ws"):
    cell_key = dict(site_id=1, sheet=sheet, row_no=row_no, column_name=column)
    return dict(
        cell_key, run_at=day(run_day), rule_name="own", rule_seq=1, repair=repair
    )


def test_findings_are_split_into_repairable_and_manual(run):
    log = [logged(1, 1, "5"), logged(1, 2, ""), logged(1, 3), logged(1, 3)]
    findings_df = run("split_repairable", finding_log=log)[1]().read("findings")
    expected = [(1, "repairable"), (2, "manual"), (3, "manual"), (3, "manual")]
    assert_same_rows(to_multiset(findings_df.select("row_no", "handling")), expected)


def test_findings_are_tracked_across_runs(spark, tmp_path):
    runs = {1: [1, 2], 2: [2, 3, 3], 3: [1, 2]}
    data_dir = write_tables(
        tmp_path, finding_log=[logged(n, row) for n in runs for row in runs[n]]
    )
    lifetimes_df = JOBS["finding_lifetimes"](spark, data_dir)
    assert_same_rows(
        to_multiset(
            lifetimes_df.select(
                "row_no", "episode", "opened_at", "closed_at", "runs_open"
            )
        ),
        [(1, 1, day(1), day(2), 1), (1, 2, day(3), None, 1)]
        + [(2, 1, day(1), None, 3), (3, 1, day(2), day(3), 1)],
    )
    changes_df = JOBS["diff_last_runs"](spark, data_dir).select("row_no", "status")
    assert_same_rows(to_multiset(changes_df), [(1, "new"), (2, "open"), (3, "fixed")])


def test_audit_reports_outcome_of_each_repair(spark, tmp_path):
    log = [logged(1, row_no, "5") for row_no in (1, 2, 3)]
    log += [logged(1, 4, "5", column="Depth"), logged(1, 5, "5", sheet="xs")]
    rows = [
        make_sheet_row(1, depth=" 5"),
        make_sheet_row(2, depth="5,0"),
        make_sheet_row(3, depth="NA"),
    ]
    data_dir = write_tables(tmp_path, finding_log=log, sampling_rows=rows)
    audit_df = JOBS["audit_repairs"](spark, data_dir)
    outcomes = [
        "unchanged",
        "changed",
        "unknown row",
        "unknown column",
        "unknown sheet",
    ]
    assert_same_rows(
        to_multiset(audit_df.select("row_no", "outcome")), list(enumerate(outcomes, 1))
    )


def test_sites_are_scored_by_clean_row_ratio(spark, network):
    expected = [(n, 1, 0, 0, 1000, 1, None) for n in (1, 9)] + [
        (6, 3, 1, 1, 666, 3, "depth")
    ]
    assert_same_rows(
        to_multiset(JOBS["site_quality_scorecard"](spark, network)), expected
    )


def test_publishes_latest_record_per_sample_with_typed_columns(spark, tmp_path):
    latest_values = dict(
        collection_date="2021-06-08", depth="5 m", failure="1", size_frac="0.2 - 3"
    )
    data_dir = write_tables(
        tmp_path,
        sampling_rows=[
            make_sheet_row(1, source_mat_id="a"),
            make_sheet_row(2, source_mat_id=" a", **latest_values),
        ],
        measured_rows=[
            make_sheet_row(n, source_mat_id="a", ph=f"{n}e0") for n in (7, 8)
        ],
        observatory_rows=[make_sheet_row(1, latitude="51.5")],
    )
    expected_sample = (
        1,
        "water",
        "a",
        date(2021, 6, 8),
        None,
        True,
        0.2,
        3.0,
        None,
        51.5,
        None,
    )
    actual = to_multiset(JOBS["publish_typed_samples"](spark, data_dir))
    assert_same_rows(actual, [(*expected_sample, 2, 8.0, None, None, None)])
