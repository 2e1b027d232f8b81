"""End-to-end quality control tests on a small site with known findings and on multiple sites."""

import csv
import json
from pathlib import Path

import pytest

from tests.support import assert_same_rows, to_multiset, run_duckdb_sql, write_tables
from tidecheck.cli import main
from tidecheck.layout import TABS, union_all
from tidecheck.operators.cleaning import melt
from tidecheck.operators.reporting import REPORT_HEADER
from tidecheck.plans.control.files import quality_control_files
from tidecheck.plans.control.folders import control_repositories, control_site
from tidecheck.plans.control.tables import quality_control_run
from tidecheck.plans.validation.rulebook import (
    ENVIRONMENT_URI_PREFIX,
    ORGANIZATION_URI_PREFIX,
    logsheet_rules,
)
from tidecheck.sources.authority_client import AuthorityResponse
from tidecheck.sources.editions import get_current_edition
from tidecheck.sql_statements import build_statement

# Synthetic test data: the site, people and IDs are fictional.
SHEET_FILES = {
    "water_observatory.csv": """\
wa_id,tot_depth_water_col,contact_name,contact_orcid,organization_edmoid,env_broad_biome,env_local
Bay Wa,50,A. Reef,0000-0000-0000-0001,12; 007,biome [ENVO:00000447],harbour
""",
    "water_sampling.csv": """\
source_mat_id,collection_date,depth,size_frac_up,replicate,samp_store_date,ship_date,\
tax_id,scientific_name,sampl_person,sampl_person_orcid,env_material
BAY_Bay_Wa_210608_3um_1,2021-06-08, 10 ,3.0,1,2021-06-08,2021-06-09,\
101,marine metagenome,Ada Reef,0000-0000-0000-0001,NA
BAY_Bay_Wa_220101_3um_1,2022-01-01,70,3.0,1,,,,,,,
BAY_Bay_Wa_210708_0.2um_1,2021-07-08,60,0.2,1,2021-07-10,2021-07-09,\
101,soil metagenome,,0000-0000-0000-0001,water [ENVO:00002149]
wrong,2021-08-08,50,3,2,,,,,Bo Kelp,0000-0000-0000-0002,
,2021-09-08,20,3,1,,,,,,,
""",
    "water_measured.csv": """\
source_mat_id,biomass,chem_administration,ph
BAY_Bay_Wa_210608_3um_1,algae 1.5E-3,CHEBI:12345 2021-06-08,
BAY_Bay_Wa_220101_3um_1,bad,,8.0
orphan,bad,,8.0
BAY_Bay_Wa_210708_0.2um_1,algae,CHEBI:1 2021-07-08,acid
""",
}
CATALOG_CSV = """\
Comment,LogsheetType,LogsheetTab,LogsheetColumnTitle,DataTypeOut,Requirement,BaseURI
,"Water, Sediment",sampling; measured,source_mat_id,xsd:string,Mandatory,
"replaced
below",water,measured,ph,xsd:string,mandatory,
,water,measured, ph ,XD:FLOAT,mandatory,
"""
EXPECTED_FINDINGS = [
    ("observatory", 1, "contact_name", "orcid error"),
    ("observatory", 1, "env_local", "envo term error"),
    ("sampling", 3, "depth", "illegal depth"),
    ("sampling", 3, "ship_date", "date order error"),
    ("sampling", 3, "scientific_name", "scientific name error"),
    ("sampling", 3, "sampl_person_orcid", "orcid error"),
    ("sampling", 4, "source_mat_id", "source_mat_id error"),
    ("sampling", 5, "source_mat_id", "source_mat_id error"),
    ("sampling", 5, "source_mat_id", "missing value"),
    ("measured", 4, "biomass", "pattern mismatch"),
    ("measured", 4, "chem_administration", "pattern mismatch"),
    ("measured", 4, "ph", "datatype mismatch"),
]


@pytest.fixture
def site(tmp_path):
    raw_dir = tmp_path / "network" / "bay" / "logsheets" / "raw"
    raw_dir.mkdir(parents=True)
    for name, content in SHEET_FILES.items():
        (raw_dir / name).write_text(content)
    (tmp_path / "catalog.csv").write_text(CATALOG_CSV)
    return str(raw_dir), str(tmp_path / "catalog.csv")


def read_output_rows(folder, pattern):
    rows = []
    for path in Path(folder).glob(pattern):
        with open(path, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_control_site_end_to_end(spark, site, tmp_path):
    def stub_client(authority, lookup_id):
        name = {"given-names": {"value": "Ada"}, "family-name": {"value": "Reef"}}
        return {
            "101": AuthorityResponse(200, "<title>Taxon (marine metagenome)</title>"),
            "0000-0000-0000-0001": AuthorityResponse(
                200, json.dumps({"person": {"name": name}})
            ),
        }.get(lookup_id, AuthorityResponse(404))

    output_dir = tmp_path / "out"
    rules = logsheet_rules(id_prefix="BAY")
    report_df = control_site(
        spark, *site, "2022-01-01", ["water"], output_dir, stub_client, rules
    )
    findings_df = report_df.select("logsheet_tab", "row_no", "column_name", "diagnosis")
    assert_same_rows(to_multiset(findings_df), EXPECTED_FINDINGS)

    edition = get_current_edition(spark, output_dir, "control_site")
    assert len(read_output_rows(edition.folder.path, "findings.csv")) == 15
    report_rows = read_output_rows(edition.folder.path, "report.csv")
    assert len(report_rows) == 12 and list(report_rows[0]) == REPORT_HEADER
    unresolved = edition.read("unresolved_person_ids").collect()
    assert [row.lookup_id for row in unresolved] == ["0000-0000-0000-0002"]

    def read_sheets(stage):
        return (
            read_output_rows(edition.path(f"logsheets/{stage}"), f"water_{tab}.csv")
            for tab in TABS
        )

    measured, _, samples = read_sheets("filtered")
    assert [row["depth"] for row in samples] == [" 10 ", "", "60", "50", "20"]
    assert [any(row.values()) for row in measured] == [True, False, False, True]

    measured, (observatory,), samples = read_sheets("transformed")
    assert [row["ph"] for row in measured] == ["", "acid"]
    assert [row["depth"] for row in samples] == ["10", "60", "50", "20"]
    assert [row["env_material"] for row in samples] == [
        "",
        ENVIRONMENT_URI_PREFIX + "00002149",
        "",
        "",
    ]
    assert (
        observatory["organization_edmoid"]
        == f"{ORGANIZATION_URI_PREFIX}12;{ORGANIZATION_URI_PREFIX}7"
    )
    assert observatory["env_local"] == "harbour"


def test_cli_rejects_site_with_missing_sheets(spark, site, tmp_path, capsys):
    raw_dir, catalog_path = site
    options = f"--raw {raw_dir} --catalog {catalog_path} --threshold 2022-01-01 --output {tmp_path}/out"
    with pytest.raises(SystemExit, match="1"):
        main(f"site {options} --habitat water sediment".split(), spark)
    assert "sediment_sampling.csv: not delivered" in capsys.readouterr().err
    with pytest.raises(FileNotFoundError):
        get_current_edition(spark, tmp_path / "out", "control_site")


def test_cli_passes_options_to_job(spark, small_dir, tmp_path, capsys):
    main(
        f"draw_audit_sample --data {small_dir} --output {tmp_path} --size 2".split(),
        spark,
    )
    sample_df = spark.read.parquet(capsys.readouterr().out.split()[-1])
    assert {row.draw_no for row in sample_df.collect()} == {1, 2}


def test_repositories_are_matched_to_sites(spark, site, tmp_path):
    common_settings = dict(water_logsheet_url="on", threshold_date="2022-01-01")
    sites = [
        dict(site_id=7, repository="network/bay", **common_settings),
        dict(site_id=8, repository="network/cove", **common_settings),
        dict(site_id=9),
    ]
    data_dir = write_tables(tmp_path / "data", site_settings=sites)
    report_df = control_repositories(spark, data_dir, str(tmp_path), tmp_path / "out")
    assert_same_rows(
        to_multiset(
            report_df.filter("rule_name = 'depth'").select("site_id", "row_no")
        ),
        [(7, 3)],
    )
    edition = get_current_edition(spark, tmp_path / "out", "control_repositories")
    expected = [(8, f"water_{tab}.csv: not delivered") for tab in TABS]
    expected += [(9, "invalid threshold"), (9, "no habitat")]
    assert_same_rows(to_multiset(edition.read("rejected_sites")), expected)


def test_transformed_tables_contain_filtered_values_with_repairs_applied(
    spark, mixed_dir, tmp_path
):
    quality_control_run(spark, mixed_dir, tmp_path)
    edition = get_current_edition(spark, tmp_path, "quality_control_run")
    cells_df = union_all(melt(edition.read(f"transformed/{tab}"), tab) for tab in TABS)
    expected_sql = f"""
        WITH kept AS ({build_statement("filtered_cells")}),
             cells AS ({build_statement("clean_cells", raw_cells="kept")}),
             findings AS ({build_statement("validate_logsheets", raw_cells="kept")})
        SELECT site_id, sheet, row_no, column_name, coalesce(repair, cells.value)
        FROM cells
        LEFT JOIN (FROM findings WHERE repair <> '') USING (site_id, sheet, row_no, column_name)
    """
    assert_same_rows(
        to_multiset(cells_df), to_multiset(run_duckdb_sql(expected_sql, mixed_dir))
    )


def test_output_files_contain_every_field_of_pushed_files(spark, mixed_dir, tmp_path):
    quality_control_files(spark, mixed_dir, tmp_path)
    edition = get_current_edition(spark, tmp_path, "quality_control_files")

    def iter_output_fields(stage):
        for path in Path(edition.path("sites")).glob(f"*/*/logsheets/{stage}/*.csv"):
            site_id, (habitat, tab) = path.parents[2].name, path.stem.split("_")
            with open(path, newline="", encoding="utf-8") as file:
                header, *records = csv.reader(file)
            names = [
                name if header.index(name) == n else "" for n, name in enumerate(header)
            ]
            for record_no, record in enumerate(records, start=1):
                for name, field in zip(names, record, strict=True):
                    yield int(site_id), habitat[0] + tab[
                        0
                    ], record_no, name or None, field

    ctes = f"""
        WITH current AS ({build_statement("dataset_files")}),
             pushed AS (FROM ({build_statement("pushed_cells")}) SEMI JOIN current USING (file_id)),
             kept AS ({build_statement("filtered_cells", raw_cells="pushed")}),
             cells AS ({build_statement("clean_cells", raw_cells="kept")}),
             findings AS ({build_statement("validate_logsheets", raw_cells="kept")})
    """
    filtered_sql = "SELECT site_id, sheet, row_no, column_name, raw FROM kept"
    transformed_sql = """
        SELECT site_id, sheet, dense_rank() OVER (PARTITION BY site_id, sheet ORDER BY row_no),
               column_name, coalesce(repair, cells.value, '')
        FROM cells
        LEFT JOIN (FROM findings WHERE repair <> '') USING (site_id, sheet, row_no, column_name)
    """
    assert_same_rows(
        iter_output_fields("filtered"),
        to_multiset(run_duckdb_sql(ctes + filtered_sql, mixed_dir)),
    )
    assert_same_rows(
        iter_output_fields("transformed"),
        to_multiset(run_duckdb_sql(ctes + transformed_sql, mixed_dir)),
    )
