"""Parsing scientific-paper XML into the fields the paper jobs need.

No built-in expression can do this job: ``xpath`` fails the whole query
on one malformed document or on a DOCTYPE whose DTD is absent, returns nulls
for element nodes, and cannot keep given names and surnames of the same
contributor together.  So each document is parsed once, inside the task, by
the standard library's ElementTree, in Arrow batches; everything after this
step is ordinary Spark.

The parse is strict XML 1.0: only the five predefined entities and numeric
character references resolve, no external DTD is read, and truncated text
fails.  A failure is reported (``ok`` false, ``error`` set), never raised.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

# Ship this module's functions to Python workers by value, so executors need
# only pandas and the standard library, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTRIB = StructType([
    StructField("position", IntegerType()),
    StructField("contrib_type", StringType()),
    StructField("name", StringType()),
])

PAPER = StructType([
    StructField("ok", BooleanType()),
    StructField("error", StringType()),
    StructField("article_id", StringType()),
    StructField("contribs", ArrayType(CONTRIB)),
])

NAMES = StructType([
    StructField("authors", ArrayType(StringType())),
    StructField("cited", ArrayType(StringType())),
])


def text_content(element: ET.Element) -> str:
    """All descendant text of an element, inline markup dropped."""
    return "".join(element.itertext())


def display_name(element: ET.Element, given: str, surname: str) -> str:
    """The given names and the surname found at two paths, with a space between; missing parts are ''."""
    return " ".join("".join(text_content(e) for e in element.findall(path)) for path in (given, surname))


def parse_paper(content: str | None) -> dict:
    """Identifier text and contributors of one paper, or the parse error.

    * ``article_id``: the text of every ``article-id`` element at any depth,
      in document order, joined with no separator ('' when there is none);
    * ``contribs``: every ``contrib`` element at any depth in start-tag order,
      with its ``contrib-type`` and display name: the text of its
      ``name/given-names`` children, a space, and the text of its
      ``name/surname`` children, missing parts being ''.
    """
    if content is None:
        return {"ok": False, "error": "no content", "article_id": None, "contribs": None}
    try:
        root = ET.fromstring(content.encode("utf-8"))
    except ET.ParseError as exc:
        return {"ok": False, "error": str(exc) or "malformed XML", "article_id": None, "contribs": None}
    article_id = "".join(text_content(e) for e in root.iter("article-id"))
    contribs = []
    for position, contrib in enumerate(root.iter("contrib")):
        contribs.append({"position": position, "contrib_type": contrib.get("contrib-type"),
                         "name": display_name(contrib, "name/given-names", "name/surname")})
    return {"ok": True, "error": None, "article_id": article_id, "contribs": contribs}


@F.pandas_udf(PAPER)
def parse_papers_udf(content: pd.Series) -> pd.DataFrame:
    """Arrow-batched ``parse_paper`` over a column of XML documents."""
    return pd.DataFrame([parse_paper(c) for c in content], columns=PAPER.names)


def parse_names(content: str | None) -> dict:
    """The names of a paper's contributors and of the people in its reference list.

    Both are null for a paper that fails to parse.  A cited name is any
    ``name`` element inside a ``ref`` element, at any depth.  Names are as
    written, in document order, repeats included.
    """
    try:
        root = ET.fromstring((content or "").encode("utf-8"))
    except ET.ParseError:
        return {"authors": None, "cited": None}
    return {"authors": [display_name(c, "name/given-names", "name/surname") for c in root.iter("contrib")],
            "cited": [display_name(n, "given-names", "surname") for r in root.iter("ref") for n in r.iter("name")]}


@F.pandas_udf(NAMES)
def parse_names_udf(content: pd.Series) -> pd.DataFrame:
    """Arrow-batched ``parse_names`` over a column of XML documents."""
    return pd.DataFrame([parse_names(c) for c in content], columns=NAMES.names)


def body_text(content: str | None) -> str | None:
    """The text inside a paper's ``body`` elements, a space at every tag; null when the paper fails to parse."""
    try:
        root = ET.fromstring((content or "").encode("utf-8"))
    except ET.ParseError:
        return None
    pieces, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if element.tag == "body":  # a body inside this one is part of its text
            pieces.append(" ".join(element.itertext()))
        else:
            waiting.extend(reversed(element))
    return " ".join(pieces)


@F.pandas_udf(StringType())
def body_text_udf(content: pd.Series) -> pd.Series:
    """Arrow-batched ``body_text`` over a column of XML documents."""
    return content.map(body_text)


# The optimizer copies a deterministic function into every filter on its result,
# and would parse each file once per copy.
parse_papers_udf = parse_papers_udf.asNondeterministic()
parse_names_udf = parse_names_udf.asNondeterministic()
body_text_udf = body_text_udf.asNondeterministic()
