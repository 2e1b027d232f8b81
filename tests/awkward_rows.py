"""Generate schema-valid edge-case rows for every input table.

All data is synthetic, and most of it is deliberately malformed. Sites, ids and timestamps have low
cardinality so that ties, duplicates and key collisions are common.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import make_sheet_row
from tidecheck.layout import FILE_NAMES, HABITATS, SHEETS, STANDARD_CELL_COLUMNS

SITE_IDS = (-3, 9001, 9002, 9003, 9004, 9005, 9006, 2**40)
TIMESTAMPS = [
    datetime(2025, m, 1) + timedelta(microseconds=n)
    for m in (2, 7, 10)
    for n in (-1, 0, 1)
]
THRESHOLD_DATES = ("2025-04-01",) * 3 + (
    "2024-02-29",
    "9999-12-31",
    " 2025-04-01",
    None,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
PADDING_STRINGS = (
    *" \t\n\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}",
    "\r\n",
)
MISSING_VALUES = (None, "", " ", "nan", "NA", "ΝΑ", "\xa0NA\t")
EDGE_CASE_STRINGS = (
    'NaN|N/A|null|say "hi"|"|""|a,b|a\\|x\ny|x\r\ny|x\ry|#|é|🦐|~'.split("|")
)
DATES = (
    "2024-02-29 2023-02-29 2025-04-01 2025-03-31 2025-04-01T10:00 2025-6-8 0000-01-01 0001-01-01 "
    "1582-10-10 9999-12-31 01/04/2025 2025 ２０２５-04-01"
).split()
NUMBERS = "7 -2.5 .5 5. +1e1 1e999 3.0 3.00 50 1,5 1d 0x1p3 inf -0 ٣".split()
PERSON_NAMES = (
    "Ada Reef",
    "ada reef",
    "Ada  Reef",
    "Bé Kelp",
    "Be\N{COMBINING ACUTE ACCENT} Kelp",
)
PERSON_IDS = (
    *(f"0000-0000-0000-00{suffix}" for suffix in ("01", "1X", "1x", "02")),
    "p5",
    "p6",
)
TAXON_IDS = ("101", "0101", "102", "103", "104")
ONTOLOGY_TERMS = (
    "mud [ENVO:0042]|a [ENVO_01];\xa0b [ENVO:02]|a [ENVO:01] b [ENVO:02]|a [ENVO:01];|[ENVO:1]|"
    "a [ENVO:01]; mud|a [envo:01]|a [ENVO:01|a,\nb [ENVO:7] ; $1 [ENVO:7]|a [ENVO:1] x;b [ENVO:2]"
).split("|")
URIS = (
    "https://protocols.example.org/sop/a|HTTPS://Protocols.example.org/SOP/|urn:x|a:|1a:b|a:b\xa0c"
).split("|")

TYPICAL_VALUES = {
    "source_mat_id": (
        "SAMPLE_A_B_240229_3um_1 sample_a_b_240229_3um_1 SAMPLE_A_B_240229_meio_1 "
        "SAMPLE___um_ S1 S2"
    ).split(),
    "samp_start": (
        "2021-06-08T10:30 2021-06-08T23:59Z 2021-06-08T10:30+23:59 2021-06-08T10:30-0200 "
        "2021-06-08T24:00 2021-06-31T10:30 2021-06-08T10:30:00 2021-06-08T10:30+02"
    ).split(),
    "replicate": ("1", "2"),
    "comm_samp": ("meio", "Meio", "blank", "micro; meio"),
    "size_frac": "0.2 - 3|9-10|3-3|-5-3|1e-3-2|+1-1e999|1\xa0-\t2|1–2|1-".split("|"),
    "tax_id": TAXON_IDS,
    "scientific_name": ("Alga (one)", "Alga & <two>", "Alga &lt;"),
    "failure": ("TRUE", "false", "1", "0.0", "y", "falſe"),
    "biomass": (
        *"a 1.5E-3,x; b 2,a 1; x,a 1e-3,a\nb\x1c٣;,a 1|2".split(","),
        "a 1; " * 900 + "b",
    ),
    "chem_administration": (
        "CHEBI:12345 2021-99-99",
        "CHEBI:1234 2021-06-08",
        "CHEBI:12345\xa02021-06-08;CHEBI:12345 2021-06-08",
        "CHEBI:12345 2021-06-08; " * 900,
    ),
    "so_id": ("A B", "A  B"),
    "wa_id": ("A B", "$1.*"),
    "organization_edmoid": (
        "12; 007",
        "+0;-0;-007",
        "12;",
        "12,13",
        "1_0",
        "9" * 30,
        "100;000",
    ),
    **dict.fromkeys(("protocol_uri", "region_uri"), URIS),
    **dict.fromkeys(
        ("sampl_person", "store_person", "other_person", "contact_name"), PERSON_NAMES
    ),
    "notes": EDGE_CASE_STRINGS,
}

CATALOG_ENTRIES = (
    ("w/s", "sampling", "Depth", "xsd:boolean", "mandatory", None),
    ("water", "measured sampling", "site_id", "xsd:integer", None, None),
    ("water", "observatory", "it's `a.b`", "xsd:date", "mandatory", None),
    ("sediment", "sampling", "replicate", "mystery", "\x1cOPTIONAL", "x"),
    ("water", "observatory", "region_uri", "xsd:anyURI", "optional", " URN:"),
    (None, "sampling", "notes", "xsd:integer", "mandatory", None),
    ("water", "sampling", " ", "xsd:integer", "mandatory", ""),
)

TAXON_PAGES = (
    "<title>Taxon record (Alga (one))</title><title>(second)</title>",
    '<TITLE lang="en">\n(Alga &amp; &lt;two&gt;)\n</TITLE>',
    "<title>(Alga &amp;lt;)</title>",
    "<titles>(no)</titles><title>( spaced )</title>",
    *"<title>()</title>|<title>) (</title>|<title>(cut off)|<title>a</title>(outside)|".split(
        "|"
    ),
    None,
)


def _person_record_json(given_name, family_name):
    name = {"given-names": {"value": given_name}, "family-name": {"value": family_name}}
    return json.dumps({"person": {"name": name}})


PERSON_RECORDS = (
    *(_person_record_json(*name.rsplit(" ", 1)) for name in PERSON_NAMES),
    *(
        _person_record_json(*name)
        for name in (("", ""), ("Ada", None), ("Ada", 7), ({"x": 1}, "Reef"))
    ),
    _person_record_json("Cut", "Off")[:-1],
    _person_record_json("With", "Tail") + "}",
    _person_record_json("Two", "Values") + " {}",
    f"[{_person_record_json('In', 'Array')}]",
    _person_record_json("Single", "Quotes").replace('"', "'"),
    "",
    None,
)

MALFORMED_FILES = (
    None,
    "",
    " \t\r\n\n",
    BYTE_ORDER_MARK,
    'a\n"x""',
    "a,b\n1,2,3",
    'a\n1,2\n"open',
)
EDGE_CASE_FILES = (
    'a|""\n""\n|,\n,\n|a,b\n"x"y"z,w"\n|a,b\r\n1\r2,3\r|a\n \n" "\n\t|a,a,\n1,2,3'
).split("|")


def _random_cell(rng, column):
    if column in TYPICAL_VALUES:
        typical = TYPICAL_VALUES[column]
    elif column.endswith("_orcid"):
        typical = PERSON_IDS
    else:
        typical = (
            DATES
            if "date" in column
            else ONTOLOGY_TERMS if column.startswith("env_") else NUMBERS
        )
    text = rng.choice(
        rng.choices((typical, MISSING_VALUES, EDGE_CASE_STRINGS), (15, 4, 1))[0]
    )
    should_pad = text and rng.random() < 0.15
    return (
        rng.choice(PADDING_STRINGS) + text + rng.choice(PADDING_STRINGS)
        if should_pad
        else text
    )


def _random_cells(rng, columns):
    is_blank = rng.random() < 0.1
    return [
        rng.choice(MISSING_VALUES) if is_blank else _random_cell(rng, column)
        for column in columns
    ]


def _random_sheet_rows(rng, tab, max_rows):
    rows = []
    for site_id in SITE_IDS:
        for habitat in HABITATS:
            cells = _random_cells(rng, STANDARD_CELL_COLUMNS[tab])
            for row_no in rng.sample(range(1, max_rows + 3), rng.randint(0, max_rows)):
                cells = (
                    cells
                    if rng.random() < 0.1
                    else _random_cells(rng, STANDARD_CELL_COLUMNS[tab])
                )
                cells_by_column = dict(zip(STANDARD_CELL_COLUMNS[tab], cells))
                rows.append(
                    make_sheet_row(
                        row_no,
                        site_id,
                        habitat,
                        rng.choice(TIMESTAMPS),
                        **cells_by_column,
                    )
                )
    return rows


def _random_csv_content(rng, tab):
    def format_field(field):
        needs_quotes = field.startswith('"') or any(char in field for char in ",\r\n")
        return (
            '"' + field.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.1
            else field
        )

    header = [column for column in STANDARD_CELL_COLUMNS[tab] if rng.random() < 0.9]
    extra_columns = ["", "Depth", " depth", "site_id", "it's `a.b`", *header[:2]]
    header += rng.sample(extra_columns, rng.randint(0, 3))
    rng.shuffle(header)
    lines = [",".join(map(format_field, header))]
    for _ in range(rng.randint(0, 12)):
        fields = _random_cells(rng, header)[: rng.choice((None, None, None, 3))]
        lines.append(",".join(format_field(field or "") for field in fields))
        lines += [" \t"] * (rng.random() < 0.1)
    newline = rng.choice(("\n", "\r\n"))
    return (
        rng.choice(("", BYTE_ORDER_MARK, newline))
        + newline.join(lines)
        + rng.choice(("", newline))
    )


def _random_sheet_files(rng):
    uploads = [
        (SITE_IDS[0], "water_sampling.csv", text)
        for text in (*MALFORMED_FILES, *EDGE_CASE_FILES)
    ]
    uploads.append((SITE_IDS[1], "Water_Sampling.csv", "a\n1"))
    for site_id in SITE_IDS[1:]:
        for alias, (_, tab) in SHEETS.items():
            versions = [_random_csv_content(rng, tab) for _ in range(2)]
            uploads += [
                (site_id, FILE_NAMES[alias], text)
                for text in rng.choices(versions, k=3)
            ]
    return [
        (900_000 + n, site_id, file_name, rng.choice(TIMESTAMPS), text)
        for n, (site_id, file_name, text) in enumerate(uploads)
    ]


def _random_finding(rng):
    texts = ("a", "b", "c", "d", "7", *MISSING_VALUES, *EDGE_CASE_STRINGS)
    return dict(
        site_id=rng.choice(SITE_IDS[:4]),
        run_at=rng.choice(TIMESTAMPS),
        sheet=rng.choice(("ws", "wm", "wm", "sm", "so", "WS", "s", "wsx", "")),
        row_no=rng.choice((None, 1, 2, 3, 99)),
        column_name=rng.choice(
            ("ph", "depth", "source_mat_id", "latitude", "Ph", "row_no", "")
        ),
        rule_name=rng.choice(("first", "second")),
        rule_seq=rng.choice((1, 2)),
        diagnosis=rng.choice(EDGE_CASE_STRINGS),
        value=rng.choice(texts),
        extended_diagnosis=rng.choice(texts),
        repair=rng.choice(texts),
        dismissed=rng.choice((True, False, None)),
    )


def generate_edge_case_tables(seed):
    """Generate rows for all ten tables, using sites and ids absent from the regular test data."""
    rng = random.Random(seed)
    findings = [_random_finding(rng) for _ in range(1500)]
    return {
        "sampling_rows": _random_sheet_rows(rng, "sampling", 60),
        "measured_rows": _random_sheet_rows(rng, "measured", 60),
        "observatory_rows": _random_sheet_rows(rng, "observatory", 6),
        "sheet_files": _random_sheet_files(rng),
        "site_settings": [
            dict(
                site_id=site_id,
                water_logsheet_url=rng.choice(("on", "on", " ", "")),
                sediment_logsheet_url=rng.choice(("on", "on", None)),
                threshold_date=threshold,
            )
            for site_id, threshold in zip(SITE_IDS, THRESHOLD_DATES)
        ],
        "schema_catalog": [
            (900 + n, *entry) for n, entry in enumerate(CATALOG_ENTRIES)
        ],
        "taxon_pages": [
            (tax_id, rng.choice(TIMESTAMPS), html)
            for n, html in enumerate(TAXON_PAGES)
            for tax_id in (f"only{n}", *rng.choices(TAXON_IDS[:-1], k=2))
        ],
        "person_responses": [
            (
                orcid,
                rng.choice(TIMESTAMPS),
                status,
                rng.choice((None, "", *PERSON_IDS)),
                body,
            )
            for n, body in enumerate(PERSON_RECORDS)
            for orcid, status in (
                (f"only{n}", 200),
                (rng.choice(PERSON_IDS[:-1]), 200),
                (rng.choice(PERSON_IDS[:-1]), rng.choice((301, 301, 404, None))),
            )
        ],
        "finding_log": findings + findings[:100],
        "retyped_rows": _random_sheet_rows(rng, "sampling", 10),
    }
