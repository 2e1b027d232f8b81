"""Test SQL string expressions on hand-picked values and against Python reference implementations."""

import csv
import io
import itertools
import random
import re
import sys
from datetime import date

import pytest

from tests.awkward_rows import BYTE_ORDER_MARK
from tests.support import cleaned, evaluate_expression
from tidecheck.functions import csv_text, datatypes
from tidecheck.functions.answers import extract_name_from_html, extract_name_from_json
from tidecheck.functions.datatypes import BUILT_IN_TYPES
from tidecheck.functions.quoting import literal
from tidecheck.functions.text import WHITE_SPACE, clean_cell, is_missing, is_full_match
from tidecheck.functions.uri_lists import integers_to_uris, terms_to_uris
from tidecheck.plans.validation.rulebook import BIOMASS_PATTERN, CHEMICAL_PATTERN


def enumerate_strings(alphabet, max_length):
    products = (
        itertools.product(alphabet, repeat=length) for length in range(max_length + 1)
    )
    return ["".join(chars) for chars in itertools.chain(*products)]


def test_whitespace_set_matches_python_strip():
    assert set(WHITE_SPACE) == {
        chr(n) for n in range(sys.maxunicode) if not chr(n).strip()
    }


def test_cleaning_matches_python_reference(spark):
    values = ("", "nan", "NA", "ΝΑ", "NaN", "na", "N/A", "a b", *"xéà~\x7f\x00🦐")
    paddings = ("", "\N{ZERO WIDTH SPACE}", *WHITE_SPACE)
    texts = [
        text
        for value in values
        for padding in paddings
        for text in (padding + value, value + padding)
    ]
    assert evaluate_expression(spark, clean_cell("text"), [*texts, None]) == [
        *map(cleaned, texts),
        None,
    ]
    assert evaluate_expression(spark, is_missing("text"), texts) == [
        not cleaned(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("data_type", "passing", "failing"),
    [
        ("xsd:float", "1|-2.5|.5|5.|1e3|1e999", "1,5|1d|0x1p3|NaN|1\n|٣"),
        ("xsd:integer", "7|007|-7|" + "9" * 40, "7.0|1_0|seven|1e3"),
        ("xsd:boolean", "true|FALSE|0", "y|2|0.0|falſe"),
        (
            "xsd:date",
            "2021-06-08|2020-02-29",
            "2021-02-30|2021-6-8|2021|2021-06-08T10:00",
        ),
        (
            "xsd:datetime",
            "2021-06-08T10:30|2021-06-08T10:30Z|2021-06-08T10:30+02:00|2021-06-08T10:30-2359",
            "2021-06-08T10:30:00|2021-06-08T24:00|2021-06-08|2021-06-08T10:30+02",
        ),
        ("xsd:anyuri", "https://example.org/A1|urn:x", "A1|a:|https://example.org/a b"),
        ("range", "1-2|0.2 - 3|9-10", "5|3-3|4-1|-5-3|1e-3-2|1-nan|1-inf"),
        ("xsd:list", "a|a;b|a;;b", "a,b|a;1,5"),
    ],
)
def test_built_in_type_validation(spark, data_type, passing, failing):
    texts = f"{passing}|{failing}".split("|")
    is_valid = evaluate_expression(spark, BUILT_IN_TYPES[data_type]("text"), texts)
    assert list(itertools.compress(texts, is_valid)) == passing.split("|")


def test_date_parsing_accepts_only_valid_calendar_dates(spark):
    def to_iso_date_or_none(year, month, day):
        try:
            return date(year, month, day).isoformat()
        except ValueError:
            return None

    candidates = [(year, 2, 29) for year in range(10_000)]
    candidates += itertools.product(
        (0, 1, 1582, 2023, 2024, 9999), range(14), range(33)
    )
    texts = [f"{year:04}-{month:02}-{day:02}" for year, month, day in candidates]
    expected = [to_iso_date_or_none(*candidate) for candidate in candidates]
    assert (
        evaluate_expression(spark, f"string({datatypes.to_date('text')})", texts)
        == expected
    )
    assert evaluate_expression(spark, datatypes.is_date("text"), texts) == [
        bool(day) for day in expected
    ]


@pytest.mark.parametrize(
    "text", ["2025-4-1", "20250401", "2025-02-30", "2025-04-01\n", None]
)
def test_date_literal_requires_valid_yyyy_mm_dd(text):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        datatypes.to_date_literal(text)


def test_registry_id_accepts_only_the_correct_check_digit(spark):
    rng = random.Random(0)
    texts, expected = [], []
    for _ in range(100):
        digits, total = f"{rng.randrange(10**15):015}", 0
        for digit in digits:
            total = (total + int(digit)) * 2
        for check_value, check_char in enumerate("0123456789Xx"):
            texts.append("-".join(re.findall("....", digits + check_char)))
            expected.append(check_value == (12 - total % 11) % 11)
    assert [
        bool(ok)
        for ok in evaluate_expression(spark, datatypes.is_registry_id("text"), texts)
    ] == expected


def test_possessive_biomass_pattern_matches_backtracking_equivalent(spark):
    texts = enumerate_strings("a 1.E-;", 6)
    reference_pattern = re.compile(r".+\s+\d+\.?\d*E?[-|+]?\d*;?\s*")
    actual = evaluate_expression(spark, is_full_match("text", BIOMASS_PATTERN), texts)
    assert actual == [bool(reference_pattern.fullmatch(text)) for text in texts]


def test_regex_expressions_handle_very_long_cells(spark):
    chemical_expr = is_full_match("text", CHEMICAL_PATTERN)
    biomass_expr = is_full_match("text", BIOMASS_PATTERN)
    items = "CHEBI:12345 2021-06-08; " * 50_000
    assert evaluate_expression(spark, chemical_expr, [items, items + "x"]) == [
        True,
        False,
    ]
    assert evaluate_expression(spark, biomass_expr, ["a " + "1" * 10**6 + "x"]) == [
        False
    ]
    terms = ";".join(["mud [T:1]"] * 50_000)
    assert evaluate_expression(spark, terms_to_uris("text", "T", "P"), [terms]) == [
        ";".join(["P1"] * 50_000)
    ]


def test_integers_to_uris_requires_all_items_to_be_integers(spark):
    cases = {
        "12; 007": "$P12;$P7",
        "+0;-0;-010": "$P0;$P0;$P-10",
        "9" * 30: "$P" + "9" * 30,
    }
    cases |= dict.fromkeys(["12;", ";12", "12,13", "12.0", "1_0", "1 2", "$P12"])
    assert evaluate_expression(spark, integers_to_uris("text", "$P"), cases) == list(
        cases.values()
    )


def test_terms_to_uris_requires_all_items_to_end_in_a_term(spark):
    cases = {"a [ENVO_01] ; b [ENVO:02]": "P01;P02", "[ENVO:1] b [ENVO:2]": "P2"}
    cases |= dict.fromkeys(
        ["a [ENVO:01]; mud", "a [ENVO:01];", "ENVO:04", "12345", "a [ENVO:01"]
    )
    assert evaluate_expression(
        spark, terms_to_uris("text", "ENVO", "P"), cases
    ) == list(cases.values())


def test_extract_name_from_html(spark):
    cases = {
        '<TITLE lang="en">\nTaxon (A (b) c)\n</title><title>(other)</title>': "A (b) c",
        "<title>(&lt;a&gt; &amp;lt; &#39;b&quot; &nbsp;)</title>": "<a> &lt; 'b\" &nbsp;",
        **dict.fromkeys(
            ["<title>(cut off)", "<title>()</title>", "<title>a</title>(b)", None]
        ),
    }
    assert evaluate_expression(spark, extract_name_from_html("text"), cases) == list(
        cases.values()
    )


def test_extract_name_from_json_requires_valid_json_and_string_names(spark):
    # A synthetic registry record, followed by deliberately corrupted copies.
    record = '{"person":{"name":{"given-names":{"value":"A\\tb "},"family-name":{"value":"C"}}}}'
    valid = [record, f" {record}\n", record.replace("{", '{"x":1,"x":2,', 1)]
    invalid = [
        record[:-1],
        record + "}",
        record + "x",
        record + ',"a":1',
        record * 2,
        f"[{record}]",
        None,
        "",
    ]
    invalid += [
        record.replace('"C"', replacement)
        for replacement in ("7", "null", "true", '["C"]', "'C'")
    ]
    invalid += [
        record.replace("{", prefix, 1)
        for prefix in ('{"x":NaN,', '{"x":01,', '{"x":"\n",')
    ]
    actual = evaluate_expression(spark, extract_name_from_json("text"), valid + invalid)
    assert actual == ["A\tb  C"] * len(valid) + [None] * len(invalid)


def test_sql_literals_round_trip_special_characters(spark):
    texts = [
        "it's",
        "a\\b\\",
        "${env:HOME}",
        "\\101",
        "a\nb",
        '"',
        "%\\_",
        "é🦐",
        "'' OR true",
    ]
    assert evaluate_expression(spark, literal(texts), [""]) == [texts]


def reference_parse_csv(content):
    """Parse CSV text with a simple state machine and return its status and records."""
    remaining = content.removeprefix(BYTE_ORDER_MARK) + "\r\n"
    records = []
    fields = []
    field = ""
    line = ""
    state = "start"
    while remaining:
        token = next(
            (pair for pair in ('""', "\r\n") if remaining.startswith(pair)),
            remaining[0],
        )
        token = '"' if token == '""' and state != "quoted" else token
        remaining = remaining[len(token) :]
        if state == "quoted":
            field += {'"': "", '""': '"'}.get(token, token)
            state = "plain" if token == '"' else state
        elif token in ("\n", "\r\n"):
            records += [[*fields, field]] if line.strip(" \t") else []
            fields, field, line, state = [], "", "", "start"
            continue
        elif token == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif token == '"' and state == "start":
            state = "quoted"
        else:
            field, state = field + token, "plain"
        line += token
    if state == "quoted":
        return "open quote", None
    if not records:
        return "no header", None
    return (
        ("surplus fields", None)
        if max(map(len, records)) > len(records[0])
        else ("ok", records)
    )


def test_csv_parsing_matches_reference_parser_on_all_short_inputs(spark):
    texts = enumerate_strings('a," \r\n', 6) + [
        BYTE_ORDER_MARK + text for text in enumerate_strings('a,"\n', 3)
    ]
    header_expr = csv_text.split_fields(csv_text.extract_header_record("text"))
    status_expr = csv_text.file_status("text", f"size({header_expr})")
    records_expr = f"transform({csv_text.split_records('text')}, r -> {csv_text.split_fields('r')})"
    short_count_expr = csv_text.count_short_records("text", f"size({header_expr})")
    actual = evaluate_expression(
        spark, f"struct({status_expr}, {records_expr}, {short_count_expr})", texts
    )
    for text, (status, records, short_count) in zip(texts, actual):
        expected = reference_parse_csv(text)
        assert (status, records if status == "ok" else None) == expected, repr(text)
        if status == "ok":
            assert short_count == sum(
                len(record) < len(records[0]) for record in records
            ), repr(text)


def test_joined_fields_round_trip_through_python_csv_reader(spark):
    texts = enumerate_strings('a," \r\n|', 4)
    lines = evaluate_expression(
        spark, csv_text.join_fields("split(text, '[|]')"), texts
    )
    records = csv.reader(io.StringIO("\n".join(lines), newline=""))
    assert list(records) == [text.split("|") for text in texts]
