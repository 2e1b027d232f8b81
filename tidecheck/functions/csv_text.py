"""SQL expressions for parsing and serializing CSV text stored in a column.

Spark's CSV reader expects all files to share a header, but every pushed file has its own, so the
text is parsed with regexes instead. The patterns never backtrack into a field: matching takes
linear time and constant stack space regardless of file size.

A field that starts with a quote may contain commas, line breaks and doubled quotes; any other quote
is literal. Lines end in LF or CRLF. A BOM and lines containing only spaces and tabs are skipped.
"""

from tidecheck.functions.quoting import literal
from tidecheck.functions.text import null_to_empty, replace_matches

STATUS_OK = "ok"

_QUOTED_TEXT = r'(?>[^"]*(?:""[^"]*)*+)'
_FIELD = rf'(?>(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE_END = r"(?:\r?\n|\z)"
_FILE_START = r"\A\x{FEFF}?+"
_BLANK_LINES = rf"(?:[ \t]*+{_LINE_END})*+"
_NEXT_RECORD = rf"(?>{_FILE_START}|\G){_BLANK_LINES}(?!\z)({_RECORD}){_LINE_END}"


def extract_header_record(content: str) -> str:
    """Extract the first record of a file as raw text."""
    return f"regexp_extract({content}, {literal(f'{_FILE_START}{_BLANK_LINES}({_RECORD})')}, 1)"


def split_records(content: str) -> str:
    """Split a well-formed file into raw records, starting with the header."""
    return f"regexp_extract_all({content}, {literal(_NEXT_RECORD)}, 1)"


def count_records(content: str) -> str:
    """Count the complete records in the content, including the header."""
    return f"regexp_count({content}, {literal(_NEXT_RECORD)})"


def extract_first_line(content: str) -> str:
    """Extract text through the first unquoted line ending; empty if a quote is never closed."""
    return f"regexp_extract({content}, {literal(rf'\A{_RECORD}{_LINE_END}')}, 0)"


def ends_in_quotes(content: str) -> str:
    """Check whether the content ends inside a quoted field."""
    return f"NOT ({content}) RLIKE {literal(rf'{_FILE_START}(?:{_RECORD}{_LINE_END})*+\z')}"


def split_fields(record: str) -> str:
    """Split a record into fields and unquote them."""
    next_field_pattern = literal(rf"\G,({_FIELD})")
    quoted_field_pattern = literal(rf'(?s)\A"({_QUOTED_TEXT})"(.*)')
    return f"""
        if(NOT contains({record}, '"'), split({record}, ','), transform(
            regexp_extract_all(',' || {record}, {next_field_pattern}, 1),
            field -> if(NOT startswith(field, '"'), field, concat(
                replace(regexp_extract(field, {quoted_field_pattern}, 1), '""', '"'),
                regexp_extract(field, {quoted_field_pattern}, 2)
            ))
        ))
    """


def _pattern_with_count(prefix: str, count_expr: str, suffix: str) -> str:
    """Build a regex whose repetition count comes from a SQL expression."""
    return f"concat({literal(prefix)}, {count_expr}, {literal(suffix)})"


def count_short_records(content: str, header_field_count: str) -> str:
    """Count the records in a well-formed file that have fewer fields than the header."""
    next_short_record_pattern = _pattern_with_count(
        rf"(?>{_FILE_START}|\G)(?:{_BLANK_LINES}{_FIELD}(?:,{_FIELD}){{",
        f"{header_field_count} - 1",
        rf"}}+{_LINE_END})*+{_BLANK_LINES}(?!\z){_RECORD}{_LINE_END}",
    )
    return f"regexp_count({content}, {next_short_record_pattern})"


def file_status(content: str, header_field_count: str) -> str:
    """``ok``, or why a file is unreadable: ``no header``, ``open quote`` or ``surplus fields``."""
    blank_file_pattern = literal(rf"{_FILE_START}{_BLANK_LINES}\z")
    valid_file_pattern = _pattern_with_count(
        rf"{_FILE_START}(?:{_FIELD}(?:,{_FIELD}){{0,",
        f"{header_field_count} - 1",
        rf"}}+{_LINE_END})*+\z",
    )
    return f"""
        CASE WHEN {null_to_empty(content)} RLIKE {blank_file_pattern} THEN 'no header'
             WHEN {content} RLIKE {valid_file_pattern} THEN {literal(STATUS_OK)}
             WHEN {ends_in_quotes(content)} THEN 'open quote'
             ELSE 'surplus fields' END
    """


def join_fields(fields: str) -> str:
    """Serialize fields as a CSV record with minimal quoting. Nulls become empty fields."""
    needs_quoting_pattern = literal(r'[",\r\n\x{FEFF}]')
    record = f"""
        array_join(transform({fields}, field -> if(
            field RLIKE {needs_quoting_pattern}, concat('"', replace(field, '"', '""'), '"'), field
        )), ',', '')
    """
    # Quote a single blank field, or it would be skipped as a blank line and shift later rows up.
    return replace_matches(record, r"\A([ \t]*+)\z", '"$1"')
