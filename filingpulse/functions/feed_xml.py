"""Parse XML documents from the filing feed."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTRY_SCHEMA = (
    "struct<title:array<string>, link:array<struct<_href:string>>, summary:array<string>,"
    " updated:array<string>, id:array<string>>"
)
_DOCUMENT_SCHEMA = (
    f"feed array<struct<entry:array<{_ENTRY_SCHEMA}>>>, _text string, _other array<string>,"
    " _corrupt string"
)
_XML_OPTIONS = {
    "valueTag": "_text",
    "wildcardColName": "_other",
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreNamespace": "true",
}

# Patterns for the XML prolog (everything before the root element).
_DECLARATION = r"\A\x{FEFF}?((?:<\?xml\s[^>]*>)?)"
_COMMENT_OR_PI = r"<!--.*?-->|<\?.*?\?>"
_QUOTED = "\"[^\"]*+\"|'[^']*+'"
_INTERNAL_SUBSET = rf"\[(?>{_COMMENT_OR_PI}|{_QUOTED}|[^\]])*+\]"
_BEFORE_DOCTYPE = rf"(?>\s|\x{{FEFF}}|{_COMMENT_OR_PI})*+"
_DOCTYPE = (
    rf"(?s)\A({_BEFORE_DOCTYPE})(<!DOCTYPE(?>{_QUOTED}|{_INTERNAL_SUBSET}|[^>])*+>)"
)
# Match only short entities that reference no other entity, so they are always safe to expand.
_PLAIN_ENTITY = r"""<!ENTITY\s+([\w.-]+)\s+(["'])((?:(?!\2)[^&%]|&(?:#\w+|amp|lt|gt|quot|apos);){0,256})\2"""


def _strip_doctype(xml: Column) -> Column:
    """Remove the DOCTYPE and expand its plain entities. External entities are never fetched."""

    def expand_entity(text: Column, declaration: Column) -> Column:
        name, value = (
            F.regexp_extract(declaration, _PLAIN_ENTITY, group) for group in (1, 3)
        )
        return F.replace(text, F.concat(F.lit("&"), name, F.lit(";")), value)

    entities = F.regexp_extract_all(
        F.regexp_extract(xml, _DOCTYPE, 2), F.lit(_PLAIN_ENTITY), 0
    )
    expanded = F.aggregate(
        entities, F.regexp_replace(xml, _DOCTYPE, "$1"), expand_entity
    )
    return F.when(xml.contains("<!DOCTYPE"), expanded).otherwise(xml)


def parse_feed(xml: Column) -> Column:
    """Parse the entries of a well-formed document with a ``feed`` root; otherwise return null.

    Each entry has ``title``, ``link``, ``summary``, ``updated`` and ``id`` fields, decoded and
    trimmed, or null if the child element is missing. Nested markup is preserved as text.
    ``from_xml`` ignores the root element's name and any trailing content, so the document is
    wrapped in an outer element to expose both. Elements are matched by local name.
    """
    with_open_tag = F.regexp_replace(
        _strip_doctype(xml), _DECLARATION, "$1<poll-answer>"
    )
    wrapped = F.concat(with_open_tag, F.lit("</poll-answer>"))

    def flatten_entry(entry: Column) -> Column:
        text_fields = (
            F.get(entry[tag], 0).alias(tag)
            for tag in ("title", "summary", "updated", "id")
        )
        return F.struct(*text_fields, F.get(entry["link"], 0)["_href"].alias("link"))

    def extract_entries(document: Column) -> Column:
        is_feed = (
            document["_corrupt"].isNull()
            & document["_text"].isNull()
            & document["_other"].isNull()
            & (F.size(document["feed"]) == 1)
        )
        entries = F.transform(F.get(document["feed"], 0)["entry"], flatten_entry)
        return F.when(is_feed, F.coalesce(entries, F.array()))

    return F.transform(
        F.array(F.from_xml(wrapped, _DOCUMENT_SCHEMA, _XML_OPTIONS)), extract_entries
    )[0]


def title_pattern(form: str) -> str:
    """Build a regex for ``FORM - NAME (CIK) (ROLE)`` that captures the name (greedy) and CIK."""
    return rf"(?s)\A{re.escape(form)} - (.*) \(([0-9]+)\) \(.*\)\z"


def accession_number(entry_id: Column) -> Column:
    """The value of an id of the form ``accession-number=VALUE``, else empty or null."""
    return F.regexp_extract(entry_id, r"(?s)\Aaccession-number=(.+)", 1)


def extract_item_codes(summary: Column) -> Column:
    """Extract the item codes from a summary, in order of appearance."""
    return F.regexp_extract_all(summary, F.lit(r"Item ([0-9]\.[0-9]{2})"), 1)
