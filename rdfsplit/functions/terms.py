"""Column expressions for N-Triples and N-Quads terms.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.

Term forms as stored in DataFrames:

* IRI: the text between the angle brackets, without them.
* Blank node: ``_:`` and its label.
* Literal: the whole token, quotes, escapes and ``@lang`` or ``^^<type>``
  included, exactly as written (a raw tab becomes the escape ``\\t``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Term grammar in Java regex syntax. Quantifiers are possessive so that a
# literal of several hundred kilobytes is matched without backtracking.
IRI = r'<[^\s<>"]*+>'
IRI_BODY = r'<([^\s<>"]*+)>'
# A dot ends a blank node's label when white space, a comment or nothing follows.
BLANK = r'_:(?:[^\s<>".]|\.++(?=[^\s<>"#]))++'
LITERAL = r'"(?:[^"\\]++|\\.)*+"(?:\^\^' + IRI + r'|@[A-Za-z]++(?:-[A-Za-z0-9]++)*+)?'

# A statement: subject, predicate, object, an optional fourth (graph) term
# that is ignored, the final dot and an optional comment. Groups: 1 subject
# IRI, 2 subject blank node, 3 predicate, 4 object IRI, 5 object blank node or
# literal, 6 the final dot. The catch-all branch makes every line match, with
# all groups empty when it is not a statement.
_STATEMENT = (
    r"\s*+(?:" + IRI_BODY + r"|(" + BLANK + r"))"
    r"\s*+" + IRI_BODY +
    r"\s*+(?:" + IRI_BODY + r"|(" + BLANK + r"|" + LITERAL + r"))"
    r"\s*+(?:(?:" + IRI + r"|" + BLANK + r")\s*+)?"
    r"(\.)\s*+(?:#.*+)?"
)
STATEMENT_LINE = r"(?s)^(?:" + _STATEMENT + r"|.*+)\z"

# A quad line as written by the export: four terms and a dot. Groups: 1/2
# subject, 3 predicate, 4/5 object, 6 graph IRI, 7 the final dot.
_QUAD = (
    r"\s*+(?:" + IRI_BODY + r"|(" + BLANK + r"))"
    r"\s*+" + IRI_BODY +
    r"\s*+(?:" + IRI_BODY + r"|(" + BLANK + r"|" + LITERAL + r"))"
    r"\s*+" + IRI_BODY +
    r"\s*+(\.)\s*+(?:#.*+)?"
)
QUAD_LINE = r"(?s)^(?:" + _QUAD + r"|.*+)\z"

# A quad line as an old export wrote it: a whole IRI or literal as object may be
# followed by a stray ".>", and a blank node as object may stand in brackets
# with a dot. Groups as above, with 4 for such a blank node and 5/6 for others.
_FAULTY_QUAD = (
    r"\s*+(?:" + IRI_BODY + r"|(" + BLANK + r"))"
    r"\s*+" + IRI_BODY +
    r"\s*+(?:<(" + BLANK + r")\s*+\.>|(?:" + IRI_BODY + r"|(" + LITERAL + r"))(?:\s*+\.>)?+|(" + BLANK + r"))"
    r"\s*+" + IRI_BODY +
    r"\s*+(\.)\s*+(?:#.*+)?"
)
FAULTY_QUAD_LINE = r"(?s)^(?:" + _FAULTY_QUAD + r"|.*+)\z"

# The graph term of an exported line: the last <...> before the final dot.
GRAPH_OF_LINE = r'<([^<>]*+)>\s*+\.\s*+\z'

# White space trimmed before deciding that a line is empty or a comment.
BLANK_CHARS = " \t\r"


def is_skippable(value: Column) -> Column:
    """True for lines that hold no record: empty, white space or a comment."""
    stripped = F.ltrim(value, F.lit(BLANK_CHARS))
    return (stripped == F.lit("")) | stripped.startswith("#")


def pack_statement(value: Column) -> Column:
    """One regex pass over a line: ``.s p o`` for a statement, two spaces otherwise.

    Subject and predicate never contain spaces, so the packed text splits
    back into the three terms on its first two spaces.
    """
    return F.regexp_replace(value, F.lit(STATEMENT_LINE), F.lit("$6$1$2 $3 $4$5"))


def packed_ok(packed: Column) -> Column:
    return packed.startswith(".")


def unpack_statement(packed: Column) -> list[Column]:
    """``subject, predicate, object`` columns of a packed statement."""
    parts = F.split(F.substring(packed, 2, 1 << 30), " ", 3)
    obj = F.replace(F.get(parts, 2), F.lit("\t"), F.lit("\\t"))
    return [F.get(parts, 0).alias("subject"), F.get(parts, 1).alias("predicate"), obj.alias("object")]


def parse_quad(line: Column) -> Column:
    """Struct ``(ok, subject, predicate, object, graph)`` of an N-Quads line."""
    packed = F.regexp_replace(line, F.lit(QUAD_LINE), F.lit("$7$1$2 $3 $6 $4$5"))
    ok = packed.startswith(".")
    parts = F.split(F.substring(packed, 2, 1 << 30), " ", 4)
    return F.struct(
        ok.alias("ok"),
        F.when(ok, F.get(parts, 0)).alias("subject"),
        F.when(ok, F.get(parts, 1)).alias("predicate"),
        F.when(ok, F.get(parts, 3)).alias("object"),
        F.when(ok, F.get(parts, 2)).alias("graph"),
    )


def repaired_quad_line(line: Column) -> Column:
    """The line as a valid N-Quads line, or null when its terms cannot be told apart.

    Undoes the stray dot and bracket that an old export put after objects;
    terms are copied as they are. A repaired line is its own repair.
    """
    packed = F.regexp_replace(line, F.lit(FAULTY_QUAD_LINE), F.lit("$9$1$2 $3 $8 $4$5$6$7"))
    parts = F.split(F.substring(packed, 2, 1 << 30), " ", 4)
    subject, predicate, graph, obj = (F.get(parts, i) for i in range(4))
    return F.when(
        packed.startswith("."), F.concat_ws(" ", render(subject), _bracketed(predicate), render(obj), _bracketed(graph), F.lit("."))
    )


def graph_of_line(line: Column) -> Column:
    """The graph IRI of an exported line, or null when there is none."""
    g = F.regexp_extract(line, GRAPH_OF_LINE, 1)
    return F.when(line.rlike(GRAPH_OF_LINE), g)


def last_segment_after_slashes(iri: Column) -> Column:
    """Text after the last ``/`` or ``\\`` of an IRI."""
    return F.substring_index(F.substring_index(iri, "/", -1), "\\", -1)


def tag(predicate: Column, marker: str) -> Column:
    """``Patient`` when the predicate ends in the marker segment, else ``Ordinary``."""
    return F.when(last_segment_after_slashes(predicate) == F.lit(marker), F.lit("Patient")).otherwise(
        F.lit("Ordinary")
    )


def is_literal(term: Column) -> Column:
    return term.startswith('"')


def is_blank(term: Column) -> Column:
    return term.startswith("_:")


def render(term: Column) -> Column:
    """A term as written in N-Triples: IRIs in brackets, others verbatim."""
    return F.when(is_literal(term) | is_blank(term), term).otherwise(F.concat(F.lit("<"), term, F.lit(">")))


def _bracketed(iri: Column) -> Column:
    """A term that is always an IRI, such as a predicate, whatever its first characters."""
    return F.concat(F.lit("<"), iri, F.lit(">"))


def ntriples_line(subject: Column, predicate: Column, obj: Column) -> Column:
    return F.concat_ws(" ", render(subject), _bracketed(predicate), render(obj), F.lit("."))


def nquads_line(subject: Column, predicate: Column, obj: Column, graph: Column) -> Column:
    return F.concat_ws(" ", render(subject), _bracketed(predicate), render(obj), render(graph), F.lit("."))


def entity_file_name(graph: Column) -> Column:
    """Last non-empty ``/`` segment of a root IRI, plus ``.nq``."""
    trimmed = F.rtrim(graph, F.lit("/"))
    return F.concat(F.substring_index(trimmed, "/", -1), F.lit(".nq"))


# The part of a literal token after its closing quote.
LITERAL_SUFFIX = r'(?s)^"(?:[^"\\]++|\\.)*+"(.*+)\z'


def literal_text(term: Column) -> Column:
    """The text between a literal's quotes, escapes kept as written; other terms unchanged."""
    return F.when(is_literal(term), F.regexp_extract(term, r'(?s)^"((?:[^"\\]++|\\.)*+)"', 1)).otherwise(term)


def literal_kind(obj: Column) -> Column:
    """``typed``, ``lang`` or ``plain`` for a literal token."""
    suffix = F.regexp_extract(obj, LITERAL_SUFFIX, 1)
    return F.when(suffix.startswith("^^"), F.lit("typed")).when(suffix.startswith("@"), F.lit("lang")).otherwise(
        F.lit("plain")
    )


def literal_qualifier(obj: Column) -> Column:
    """Datatype IRI without brackets, language tag as written, or null."""
    suffix = F.regexp_extract(obj, LITERAL_SUFFIX, 1)
    datatype = F.regexp_extract(suffix, r"^\^\^<(.*)>$", 1)
    return F.when(suffix.startswith("^^"), datatype).when(suffix.startswith("@"), F.substring(suffix, 2, 1 << 30))
