"""Definitions of the network's 19 named validation rules, in nine groups."""

from dataclasses import replace
from functools import partial

from tidecheck.functions.quoting import literal
from tidecheck.functions.text import fill_template, null_to_empty, replace_matches
from tidecheck.functions.uri_lists import integers_to_uris, terms_to_uris
from tidecheck.operators import rules
from tidecheck.operators.rules import CellRule, NameRule, Rule
from tidecheck.plans.authorities.keys import PERSON_PAIRS, TAXON_PAIR

# Required formats of the two list columns in the measured sheets. Only the last biomass item is
# validated. Possessive quantifiers prevent excessive backtracking or stack overflow on long cells.
BIOMASS_PATTERN = r".+\s\d++\.?\d*+E?[-|+]?\d*+;?\s*"
CHEMICAL_PATTERN = r"(CHEBI:\d{5}\s+\d{4}-\d{2}-\d{2};?\s*)++"

# A sample's chain of custody, as (later date, earlier date) column pairs.
CUSTODY_DATE_PAIRS = (
    ("ship_date", "samp_store_date"),
    ("ship_date_seq", "ship_date"),
    ("arr_date_hq", "ship_date"),
    ("arr_date_seq", "arr_date_hq"),
    ("arr_date_seq", "ship_date_seq"),
)
CUSTODY_DATE_COLUMNS = sorted(
    {column for pair in CUSTODY_DATE_PAIRS for column in pair}
)

# Allowed community values for sediment samples.
COMMUNITIES = ("micro", "meio", "macro", "blank")

# Sample id format for each habitat.
DEFAULT_ID_PREFIX = "SAMPLE"
SEDIMENT_ID_TEMPLATE = "{prefix}_{so_id}_{day}_{comm_samp}_{replicate}"
WATER_ID_TEMPLATE = "{prefix}_{wa_id}_{day}_{size_frac_up}um_{replicate}"

# URI prefixes for marine organisations and environment ontology terms.
ORGANIZATION_URI_PREFIX = "https://edmo.seadatanet.org/report/"
ENVIRONMENT_URI_PREFIX = "http://purl.obolibrary.org/obo/ENVO_"

# The columns that hold environment terms, by tab.
TERM_COLUMNS = {
    "observatory": ("env_broad_biome", "env_local"),
    "sampling": ("env_material",),
}

# Text used in findings: each diagnosis, followed by its message templates.
DEPTH_DIAGNOSIS = "illegal depth"
ID_DIAGNOSIS = "source_mat_id error"
WRONG_ID_MESSAGE = "source_mat_id should match ^{expected}$"
MISSING_ID_MESSAGE = "source_mat_id is missing"
TAXON_DIAGNOSIS = "scientific name error"
WRONG_TAXON_MESSAGE = "scientific_name should be {name}"
PERSON_DIAGNOSIS = "orcid error"
WRONG_PERSON_MESSAGE = "orcid {id} corresponds to person name {name}"
MISSING_PERSON_MESSAGE = "no person name was provided for this orcid"
ORGANIZATION_DIAGNOSIS = "organization edmoid error"
ORGANIZATION_MESSAGE = "organization edmoid should be a list of URIs"
TERM_DIAGNOSIS = "envo term error"
TERM_MESSAGE = "envo term should be a list of URIs"


def pattern_rules() -> list[CellRule]:
    """Build the format rules for the biomass and chemical administration columns."""
    biomass_hint = "a list like 'algae 1.5E-3'"
    chemical_hint = "a list like 'CHEBI:12345 2021-06-08'"
    return [
        rules.must_match("measured", "biomass", BIOMASS_PATTERN, biomass_hint),
        rules.must_match(
            "measured", "chem_administration", CHEMICAL_PATTERN, chemical_hint
        ),
    ]


def date_order_rules(strict: bool = False) -> list[CellRule]:
    """Build the rules that require custody dates to be in chronological order."""
    return [rules.must_follow("sampling", *pair, strict) for pair in CUSTODY_DATE_PAIRS]


def community_rules() -> list[CellRule]:
    """Build the rule that restricts sediment samples to the allowed communities."""
    return [
        rules.must_be_one_of(
            "sampling", "comm_samp", COMMUNITIES, habitats=("sediment",)
        )
    ]


def depth_rules(as_text: bool = False) -> list[CellRule]:
    """Build the rule that sample depth must not exceed the water column depth."""
    water_depth_column = "tot_depth_water_col"
    return [
        rules.must_not_exceed(
            "sampling", "depth", water_depth_column, DEPTH_DIAGNOSIS, as_text
        )
    ]


def sample_id_rules(id_prefix: str = DEFAULT_ID_PREFIX) -> list[CellRule]:
    """Build the rules that require each sample id to be present and match the expected id."""
    id_column = "source_mat_id"
    expected_id = expected_sample_id_sql(id_prefix)
    is_missing = rules.is_missing_cell(id_column)
    missing_rule = CellRule(
        id_column,
        "sampling",
        id_column,
        is_missing,
        ID_DIAGNOSIS,
        literal(MISSING_ID_MESSAGE),
    )
    mismatch_rule = replace(
        missing_rule,
        fails=f"{rules.HAS_OBSERVATORY} AND source_mat_id != {expected_id}",
        message=fill_template(WRONG_ID_MESSAGE, expected=expected_id),
        observatory_cells=("so_id", "wa_id"),
    )
    return [missing_rule, mismatch_rule]


def expected_sample_id_sql(prefix: str) -> str:
    """Return SQL for the expected id of a cleaned sampling row and its observatory.

    Null components become empty strings.
    """
    components = {
        "prefix": literal(prefix),
        "so_id": f"replace({rules.observatory_field('so_id')}, ' ', '_')",
        "wa_id": f"replace({rules.observatory_field('wa_id')}, ' ', '_')",
        "day": "replace(substr(collection_date, 3, 8), '-')",
        "comm_samp": "comm_samp",
        "size_frac_up": replace_matches("size_frac_up", r"\.0\z", ""),
        "replicate": "replicate",
    }
    render = partial(
        fill_template,
        **{name: null_to_empty(expr) for name, expr in components.items()},
    )
    return f"if(habitat = 'sediment', {render(SEDIMENT_ID_TEMPLATE)}, {render(WATER_ID_TEMPLATE)})"


def taxon_rules() -> list[Rule]:
    """Build the rules that a taxon's id and name appear together and match the taxonomy."""
    rule_name = "tax_id_versus_scientific_name"
    return [
        NameRule(rule_name, TAXON_PAIR, TAXON_DIAGNOSIS, WRONG_TAXON_MESSAGE),
        *rules.must_be_present_together(
            rule_name, "sampling", "tax_id", "scientific_name"
        ),
    ]


def person_rules() -> list[Rule]:
    """Build the rules that require each person id to have a name that matches the registry."""
    mismatch_rules = [
        NameRule(p.id_column, p, PERSON_DIAGNOSIS, WRONG_PERSON_MESSAGE)
        for p in PERSON_PAIRS
    ]
    missing_rules = [
        rules.must_have_dependency(
            p.tab, p.id_column, p.name_column, PERSON_DIAGNOSIS, MISSING_PERSON_MESSAGE
        )
        for p in PERSON_PAIRS
    ]
    return [*mismatch_rules, *missing_rules]


def organization_rules() -> list[CellRule]:
    """Build the rule that flags organisation ids for replacement with their URIs."""
    to_uris = partial(integers_to_uris, prefix=ORGANIZATION_URI_PREFIX)
    diagnosis_and_message = (ORGANIZATION_DIAGNOSIS, ORGANIZATION_MESSAGE)
    return [
        rules.must_be_rewritten(
            "observatory", "organization_edmoid", to_uris, *diagnosis_and_message
        )
    ]


def environment_uris(terms: str) -> str:
    """Return SQL that converts a cleaned list of ENVO terms to URIs, or null if any is invalid."""
    return terms_to_uris(terms, "ENVO", ENVIRONMENT_URI_PREFIX)


def environment_rules() -> list[CellRule]:
    """Build the rules that flag labelled environment terms for replacement with their URIs."""
    return [
        rules.must_be_rewritten(
            tab, column, environment_uris, TERM_DIAGNOSIS, TERM_MESSAGE
        )
        for tab, columns in TERM_COLUMNS.items()
        for column in columns
    ]


def logsheet_rules(id_prefix: str = DEFAULT_ID_PREFIX) -> list[Rule]:
    """Return all named rules. Each is scoped to its habitats, so the list works for any site."""
    return [
        *pattern_rules(),
        *date_order_rules(),
        *depth_rules(),
        *sample_id_rules(id_prefix),
        *taxon_rules(),
        *person_rules(),
        *organization_rules(),
        *environment_rules(),
        *community_rules(),
    ]
