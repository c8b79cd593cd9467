"""What an HTML page says: its visible text, and the language that its markup declares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, and elements whose content is not the page's own text; one that is never closed reaches to the end.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
_TAG = r"<[/!?a-zA-Z][^<>]*>"
_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", " "), ("&amp;", "&"))


def visible_text(html: Column) -> Column:
    """The text between the tags, without scripts, styles, navigation and footers. Null stays null."""
    text = F.regexp_replace(F.regexp_replace(html, _HIDDEN, " "), _TAG, " ")
    for entity, character in _ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def declared_language(html: Column) -> Column:
    """The language in the ``lang`` attribute of the root element, without its region; null if there is none."""
    found = F.regexp_extract(html, r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([a-z]+)""", 1)
    return F.lower(F.nullif(found, F.lit("")))
