"""Column expressions that standardize names, types and addresses.

Every function here takes and returns a ``Column`` and compiles to built-in
Spark expressions, so it runs inside whole-stage code generation. Patterns
carry ``(?U)`` so that word boundaries, digits and white space follow
Unicode rather than ASCII (``piña café`` must keep its accents).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal-form words removed from names before matching, as whole words and in
# this order; "\.?" makes a trailing dot part of the word. Every normalized
# name depends on this list, so changing it changes all matches.
LEGAL_TERMS = [
    r"Inc\.?", r"Corp\.?", "Corporation", "LLC", "LLP", "LLLP", "PLLC", "LC",
    r"Co\.?", "Company", "Incorporated", "Limited", r"Ltd\.?", "PLC",
    r"P\.L\.C\.?", "LTD", r"L\.P\.?", "LP", "GP", "PC", r"P\.C\.?", "PA",
    r"P\.A\.?", r"PROF\.? CORP\.?", "Professional Corporation", "GmbH", "AG",
    "KG", "OHG", "UG", "BV", r"N\.V\.?", "NV", r"PTE\.? LTD\.?",
    r"SDN\.? BHD\.?", r"PTY\.? LTD\.?", "The", "A", "An", "SRL",
    r"S\.R\.L\.?", "SA", r"S\.A\.?", "Corporación", r"Ltda\.?", "Limitada",
    "Sociedad", r"S\.E\.?",
]

# Stop words removed after the legal terms (English and Spanish articles).
COMMON_WORDS = ["the", "de", "del", "la", "los", "las", "el", "y", "and", "of"]

LEGAL_TERMS_RE = r"(?iU)\b(" + "|".join(LEGAL_TERMS) + r")\b"
COMMON_WORDS_RE = r"(?iU)\b(" + "|".join(COMMON_WORDS) + r")\b"

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
STRIP_RE = r"(?U)^" + _WS + r"+|" + _WS + r"+$"
PARENS_RE = r"\([^)]*\)"
NOT_WORD_RE = r"(?U)[^\p{L}\p{N}_\s\x{1C}-\x{1F}]"
WS_RUN_RE = r"(?U)" + _WS + r"+"
POSTAL_RE = r"(?U)\b(\d{5})\b"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (no-break space too)."""
    return F.regexp_replace(c, STRIP_RE, "")


def blank_to_null(c: Column) -> Column:
    """Strip a text value and turn what is left into null when it is empty."""
    s = strip_ws(c)
    return F.when(s != "", s)


def non_empty(c: Column) -> Column:
    """The value itself when it is neither null nor '', otherwise null."""
    return F.when(c != "", c)


def normalize_name(c: Column) -> Column:
    """Standardize a business name for matching.

    Lower case; drop each '(' through the next ')'; drop legal-form words, then
    stop words; drop every character that is not a letter, digit, underscore or
    white space; collapse white space and strip. Null or '' gives ''.
    Removals insert nothing, so 'Bar-B-Q' becomes 'barbq'. Accents stay.
    """
    s = F.lower(c)
    s = F.regexp_replace(s, PARENS_RE, "")
    s = F.regexp_replace(s, LEGAL_TERMS_RE, "")
    s = F.regexp_replace(s, COMMON_WORDS_RE, "")
    s = F.regexp_replace(s, NOT_WORD_RE, "")
    s = F.trim(F.regexp_replace(s, WS_RUN_RE, " "))
    return F.when(c.isNull() | (c == ""), F.lit("")).otherwise(s)


def name_tokens(norm: Column) -> Column:
    """Distinct words of a normalized name; '' has none."""
    return F.array_distinct(F.filter(F.split(norm, " "), lambda t: t != ""))


def sort_tokens(norm: Column) -> Column:
    """Words of a normalized name sorted by code point, repeats kept."""
    return F.array_join(
        F.array_sort(F.filter(F.split(norm, " "), lambda t: t != "")), " ")


def split_types(c: Column) -> Column:
    """Split a comma list, strip each piece and drop empty pieces.

    Case, order and repeats are kept: 'Cafe, ,Bar,Cafe' gives [Cafe, Bar, Cafe].
    """
    return F.filter(F.transform(F.split(F.coalesce(c, F.lit("")), ","), strip_ws),
                    lambda t: t != "")


def collect_types(main_type: Column, all_types: Column) -> Column:
    """Lower-cased, de-duplicated, sorted set of a listing's types."""
    merged = F.concat(F.array(main_type), F.coalesce(all_types, F.array()))
    lowered = F.transform(merged, lambda t: F.lower(t))
    kept = F.filter(lowered, lambda t: t.isNotNull() & (t != ""))
    return F.array_sort(F.array_distinct(kept))


def assemble_address(addr: Column) -> Column:
    """Join address1, address2, city and zip with ', ', skipping null and ''."""
    parts = [non_empty(addr.getField(f)) for f in ("address1", "address2", "city", "zip")]
    return F.when(addr.isNull(), F.lit("")).otherwise(F.concat_ws(", ", *parts))


def postal_from_address(address: Column) -> Column:
    """First standalone run of exactly five digits, else ''."""
    return F.coalesce(F.regexp_extract(address, POSTAL_RE, 1), F.lit(""))


def city_from_address(address: Column) -> Column:
    """City part of an assembled address.

    Comma parts are stripped and empty ones dropped. With two or more parts
    and a last part ending in five digits the city is the next-to-last part,
    otherwise the last. Digits are then removed and the result stripped.
    """
    parts = F.filter(F.transform(F.split(F.coalesce(address, F.lit("")), ","), strip_ws),
                     lambda t: t != "")
    n = F.size(parts)
    last = F.element_at(parts, -1)
    pick = F.when((n >= 2) & last.rlike(r"(?U)\d{5}$"), F.element_at(parts, -2)).otherwise(last)
    city = strip_ws(F.regexp_replace(pick, r"(?U)\d+", ""))
    return F.when(n == 0, F.lit("")).otherwise(city)


def agent_name(agent: Column) -> Column:
    """Resident agent's name: an individual's name parts, else the organization."""
    ind = agent.getField("individualName")
    person = F.concat_ws(" ", *[non_empty(ind.getField(f))
                                for f in ("firstName", "middleName", "lastName", "surName")])
    org = agent.getField("organizationName")
    return (F.when(agent.isNull(), F.lit(""))
            .when(F.coalesce(agent.getField("isIndividual"), F.lit(False)) & ind.isNotNull(), person)
            .when(org.isNotNull(), F.coalesce(org.getField("name"), F.lit("")))
            .otherwise(F.lit("")))


def agent_address(agent: Column) -> Column:
    """Resident agent's address1 and address2 joined by a space, stripped."""
    street = agent.getField("streetAddress")
    joined = F.concat_ws(" ", non_empty(street.getField("address1")),
                         non_empty(street.getField("address2")))
    return (F.when(agent.isNull() | street.isNull(), F.lit(""))
            .otherwise(strip_ws(joined)))


def number_text(c: Column) -> Column:
    """A registration number as decimal text; '' when null or 0."""
    return F.when(c.isNull() | (c == 0), F.lit("")).otherwise(c.cast("string"))


def document_link(index: Column, prefix: str) -> Column:
    """Link to an entity's incorporation document; '' without an index."""
    return F.when(index.isNull() | (index == ""), F.lit("")).otherwise(
        F.concat(F.lit(prefix), index))


def double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, '18.0' style; 'nan',
    'inf' and '-inf' for the special values."""
    return (F.when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .otherwise(x.cast("string")))
