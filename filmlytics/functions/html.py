"""Regular-expression readers for the few HTML elements the crawl needs.

Spark's ``xpath`` needs well-formed XML and fails on ordinary HTML (a bare
``<br>``), so elements are matched by Java regular expressions instead.  A
class attribute must equal the wanted class exactly, in single or double
quotes, wherever it stands among the tag's other attributes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _class_attr(cls: str) -> str:
    c = re.escape(cls)
    return rf"""\sclass\s*=\s*(?:"{c}"|'{c}')"""


def open_tags(body: Column, tag: str, cls: str) -> Column:
    """Array of the opening tags ``<tag ...>`` whose class is exactly ``cls``."""
    pattern = rf"(?i)<{tag}\b[^>]*>"
    tags = F.regexp_extract_all(body, F.lit(pattern), 0)
    return F.filter(tags, lambda t: t.rlike(_class_attr(cls)))


def element_texts(body: Column, tag: str, cls: str) -> Column:
    """Array of the inner texts of every ``<tag class="cls">...</tag>``, in order."""
    pattern = rf"(?s)<(?i:{tag})\b[^>]*?{_class_attr(cls)}[^>]*>(.*?)</(?i:{tag})\s*>"
    return F.regexp_extract_all(body, F.lit(pattern), 1)


def first_element_text(body: Column, tag: str, cls: str) -> Column:
    """Inner text of the first ``<tag class="cls">``; NULL when there is none."""
    return F.try_element_at(element_texts(body, tag, cls), F.lit(1))


def has_element(body: Column, tag: str, cls: str) -> Column:
    pattern = rf"(?s)<(?i:{tag})\b[^>]*?{_class_attr(cls)}[^>]*>"
    return body.rlike(pattern)


def attribute(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` in one opening tag, NULL when absent."""
    pattern = rf"""\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)')"""
    dq = F.regexp_extract(tag, pattern, 1)
    sq = F.regexp_extract(tag, pattern, 2)
    present = tag.rlike(pattern)
    return F.when(present, F.when(dq != "", dq).otherwise(sq))


def li_first_bold(list_html: Column, cls: str) -> Column:
    """Text of the first ``<b>`` of every ``<li class="cls">`` in a list, in order."""
    pattern = (
        rf"(?s)<(?i:li)\b[^>]*?{_class_attr(cls)}[^>]*>"
        r"(?:(?!</(?i:li)\s*>).)*?<(?i:b)\b[^>]*>(.*?)</(?i:b)\s*>"
    )
    return F.regexp_extract_all(list_html, F.lit(pattern), 1)
