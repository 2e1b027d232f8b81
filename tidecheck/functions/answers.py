"""SQL expressions that extract the canonical name from a stored authority response."""

from tidecheck.functions.quoting import literal
from tidecheck.functions.text import empty_to_null, fill_template

_FIRST_TITLE = r"(?is)\A(?>.*?<title(?:\s[^>]*+)?>)(.*?)</title(?:\s[^>]*+)?>"
_OUTER_PARENTHESES = r"(?s)\A[^(]*+\((.*)\)"

# Decode the ampersand last so that "&amp;lt;" is not double-decoded.
_HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}

_ENVELOPE_SCHEMA = """
    items array<struct<
        person: struct<name: struct<
            `given-names`: struct<value: variant>, `family-name`: struct<value: variant>
        >>,
        seal: variant
    >>,
    broken string
"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def extract_name_from_html(html: str) -> str:
    """Extract the text inside the outer parentheses of a page's first title, or null if absent."""
    title = f"regexp_extract({html}, {literal(_FIRST_TITLE)}, 1)"
    name = f"regexp_extract({title}, {literal(_OUTER_PARENTHESES)}, 1)"
    for entity, character in _HTML_ENTITIES.items():
        name = f"replace({name}, {literal(entity)}, {literal(character)})"
    return empty_to_null(name)


def extract_name_from_json(body: str) -> str:
    """Extract the given and family name from a JSON person record; null unless both are strings.

    Spark stops parsing after the first JSON value and would ignore malformed trailing content. To
    detect this, the body is wrapped in an array between two sentinels (the ``seal`` fields). They
    end up with exactly one element between them only if the body is a single JSON value.
    """
    sentinel = f"string(xxhash64({body}))"
    envelope = fill_template(
        '{{"items": [{{"seal": "{seal}"}}, {body}, {{"seal": "{seal}"}}]}}',
        body=body,
        seal=sentinel,
    )
    parsed = f"from_json({envelope}, {literal(_ENVELOPE_SCHEMA)}, {literal(_STRICT_JSON_OPTIONS)})"
    given_name = "sent.items[1].person.name.`given-names`.value"
    family_name = "sent.items[1].person.name.`family-name`.value"
    return f"""
        transform(array({parsed}), sent -> if(
            sent.broken IS NULL AND size(sent.items) = 3
                AND string(sent.items[0].seal) = {sentinel} AND string(sent.items[2].seal) = {sentinel}
                AND schema_of_variant({given_name}) = 'STRING'
                AND schema_of_variant({family_name}) = 'STRING',
            concat(string({given_name}), ' ', string({family_name})),
            NULL
        ))[0]
    """
