"""Extraction of normalised sample features from manually entered rows.

A sample is one replicate of one fraction (a sediment community or a filter size) taken on one day.
Each of the three appears in its own cell and again in the sample id, so a row may have several
candidate values for it.
"""

from pyspark.sql import DataFrame

from tidecheck.functions.datatypes import to_date
from tidecheck.functions.quoting import literal
from tidecheck.functions.text import (
    empty_to_null,
    first_match,
    regex_literal,
    replace_matches,
)
from tidecheck.layout import ROW_KEY
from tidecheck.operators.cleaning import clean_rows
from tidecheck.operators.picking import with_column_no_inline
from tidecheck.plans.validation.rulebook import COMMUNITIES

SOURCE_COLUMNS = (
    "source_mat_id collection_date samp_start samp_store_date depth replicate comm_samp "
    "size_frac size_frac_up sampl_person"
).split()

# Captures the day, fraction and replicate that end a sample id, tolerating typos and separators.
_ID_SUFFIX_PATTERN = (
    r"(?<!\d)([0-9][0-9o]{3,7}+)[_ -]*+([a-z]++|[0-9][0-9.,]*+)[_ uµm-]*+([0-9]++)\D*+$"
)

# Maps each date pattern to the replacement that reorders its groups as year, month, day.
_DATE_FORMATS = {
    "^([0-9]{4})-(1[3-9]|[23][0-9])-([0-9]{1,2})": "$1-$3-$2",
    "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})": "$1-$2-$3",
    "^([0-9]{4})([0-9]{2})([0-9]{2})(?![0-9])": "$1-$2-$3",
    "^([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4})": "$3-$2-$1",
}

# The epoch of spreadsheet serial dates.
_SERIAL_EPOCH = "1899-12-30"

# When candidate days conflict, one is trusted if the sample was stored within the usual delay after
# it. A day is implausible if storage precedes it or follows it by more than the maximum delay.
_USUAL_DAYS_TO_STORAGE = 14
_MOST_DAYS_TO_STORAGE = 366


def _parse_date(text: str) -> str:
    """Parse a date written year first, day first, as eight digits or as a spreadsheet serial."""
    when_clauses = (
        f"WHEN {text} RLIKE {regex_literal(pattern)} THEN "
        f"try_cast({replace_matches(text, pattern + '(?s).*', replacement)} AS date)"
        for pattern, replacement in _DATE_FORMATS.items()
    )
    serial = f"date_add({literal(_SERIAL_EPOCH)}, int({first_match(text, '^[0-9]{5}(?![0-9])')}))"
    return f"coalesce({to_date(text)}, CASE {' '.join(when_clauses)} ELSE {serial} END)"


def _parse_quantity(text: str) -> str:
    """Parse a cell's leading number, accepting either decimal mark and ignoring any unit."""
    digits = replace_matches(text, "(?s)^[+]?([0-9]+)(?:[.,]+([0-9]+))?.*", "$1.$2")
    return f"if({text} RLIKE '^[+]?[0-9]', try_cast({digits} AS double), NULL)"


def _parse_fraction(text: str) -> str:
    """Parse a filter size (water), or the only known community within one typo (sediment)."""
    word = first_match(f"lower({text})", r"^\P{L}*+(\p{L}{3,6})\P{L}*$", 1)
    known = literal(COMMUNITIES)
    is_anagram = "array_sort(split(name, '')) = array_sort(split(word, ''))"
    fuzzy_matches = (
        f"filter({known}, name -> levenshtein(name, word) = 1 OR {is_anagram})"
    )
    unique_match = f"transform(array({fuzzy_matches}), names -> if(size(names) = 1, names[0], NULL))[0]"
    community = f"transform(array({word}), word -> if(array_contains({known}, word), word, {unique_match}))"
    return f"if(habitat = 'sediment', {community}[0], string({_parse_quantity(text)}))"


def _normalize_replicate(text: str) -> str:
    return empty_to_null(
        replace_matches(f"lower({text})", r"^(rep\D*)?0*|[.,]0+$|[^\p{L}\p{N}]", "")
    )


def _normalize_person_name(name: str) -> str:
    """Keep the first initial and the last name's consonants, since accents vary on vowels."""
    given_name_first = replace_matches(f"lower({name})", r"^([^,]++),\s*(.+)$", "$2 $1")
    return replace_matches(
        given_name_first, r"(?<=^.).*\s|(?<!^)[^b-df-hj-np-tv-xz]", ""
    )


def _readings(*values: str) -> str:
    return f"array_distinct(array_compact(array({', '.join(values)})))"


def extract_sample_features(rows: DataFrame) -> DataFrame:
    """Extract matching features from raw sampling rows, falling back to the id for missing values.

    ``days``, ``fractions`` and ``replicates`` hold the candidate values, the last two with the
    cell's own value first, and ``day`` is the best candidate day. A day is ``confirmed`` if two
    cells agree on it. It is the ``sure_day`` if it is confirmed, is the only one that fits the
    storage date, or is not contradicted by anything in the row. ``part`` combines the fraction and
    replicate, and ``sure_part`` is the same but null if the id contradicts it.
    """
    id_suffix = replace_matches(
        "lower(source_mat_id)", rf"(?s)^(?:.*?{_ID_SUFFIX_PATTERN})?.*", "$1 $2 $3"
    )
    six_digits = first_match("replace(id_parts[0], 'o', '0')", "^[0-9]{6}$")
    day_in_id = (
        f"try_cast({replace_matches(six_digits, '(..)(..)(..)', '20$1-$2-$3')} AS date)"
    )
    days_in_cells = f"{_parse_date('collection_date')}, {_parse_date('samp_start')}"
    upper_size = _parse_quantity(first_match("size_frac", r"^[^-]++-\s*+([^-]++)$", 1))

    def is_stored_within(day: str, max_days: int) -> str:
        return f"datediff(stored, {day}) BETWEEN 0 AND {max_days}"

    def single_or_null(values: str) -> str:
        return f"if(size({values}) = 1, {values}[0], NULL)"

    is_plausible = (
        f"({is_stored_within('get(days, 0)', _MOST_DAYS_TO_STORAGE)}) IS NOT FALSE"
    )
    derived_columns = {
        "id_parts": f"nullif(split({id_suffix}, ' '), array('', '', ''))",
        "id_fraction": _parse_fraction("id_parts[1]"),
        "id_number": _normalize_replicate("id_parts[2]"),
        "fraction": _parse_fraction(
            "if(habitat = 'sediment', comm_samp, size_frac_up)"
        ),
        "number": _normalize_replicate("replicate"),
        "in_range": f"if(habitat = 'water', string({upper_size}), NULL)",
        "fractions": _readings("fraction", "id_fraction", "in_range"),
        "replicates": _readings("number", "id_number"),
        "part": "get(fractions, 0) || '_' || get(replicates, 0)",
        "stored": _parse_date("samp_store_date"),
        "told": f"array_compact(array({days_in_cells}, {day_in_id}))",
        "days": "array_distinct(told)",
        "confirmed": "get(filter(days, day -> size(told) - size(array_remove(told, day)) > 1), 0)",
        "likely": f"filter(days, day -> {is_stored_within('day', _USUAL_DAYS_TO_STORAGE)})",
        "unopposed": f"if({is_plausible}, {single_or_null('days')}, NULL)",
        "sure_day": f"coalesce(confirmed, {single_or_null('likely')}, unopposed)",
    }
    features = clean_rows(rows.select(*ROW_KEY, *SOURCE_COLUMNS))
    for name, expr in derived_columns.items():
        features = with_column_no_inline(features, name, expr)
    normalized_id = replace_matches("lower(source_mat_id)", r"[^\p{L}\p{N}]", "")
    return features.selectExpr(
        *ROW_KEY,
        "source_mat_id",
        f"if(source_mat_id RLIKE '[0-9]', replace({normalized_id}, 'µ', 'u'), NULL) AS bare_id",
        "concat(id_parts[0], '_', id_fraction, '_', id_number) AS label",
        *"days confirmed sure_day fractions replicates part stored".split(),
        "coalesce(sure_day, get(days, 0)) AS day",
        "fraction AS fraction_cell",
        "number AS replicate_cell",
        "if(fraction != id_fraction OR number != id_number, NULL, part) AS sure_part",
        f"{first_match('samp_start', '[0-9]{2}:[0-9]{2}')} AS time",
        f"{_parse_quantity('depth')} AS depth",
        f"{_normalize_person_name('sampl_person')} AS person",
    )
