"""Expressions for extracting the occupation and seniority level from a job title."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title keywords for each seniority level.
SENIORITY_WORDS = {
    "entry": ("graduate", "trainee", "intern", "apprentice"),
    "junior": ("junior", "jr"),
    "senior": ("senior", "sr"),
    "lead": ("lead",),
    "principal": ("principal", "staff"),
}

# "Lead" is not a seniority level before these words; "staff" is a level only for these roles.
LEAD_EXCLUSION_WORDS = ("gen", "generation", "generator", "qualification", "abatement")
STAFF_LEVEL_ROLES = (
    "engineer",
    "developer",
    "scientist",
    "designer",
    "architect",
    "researcher",
    "product",
)

# These can also be occupations ("Team Lead"), so as suffixes they count only after a delimiter.
_AMBIGUOUS_LEVELS = (*SENIORITY_WORDS["lead"], *SENIORITY_WORDS["principal"])
_UNAMBIGUOUS_LEVELS = "|".join(
    word
    for keywords in SENIORITY_WORDS.values()
    for word in keywords
    if word not in _AMBIGUOUS_LEVELS
)
_LEADING_LEVEL = (
    rf"({_UNAMBIGUOUS_LEVELS}|principal|lead(?! (?:{'|'.join(LEAD_EXCLUSION_WORDS)})\b)"
    rf"|staff(?=.*\b(?:{'|'.join(STAFF_LEVEL_ROLES)})))\.? "
)
_TRAILING_LEVEL = (
    rf"((?<=[ ,(])(?:{_UNAMBIGUOUS_LEVELS})|(?<=[,(]|[,(] | [-–—/] )(?:{'|'.join(_AMBIGUOUS_LEVELS)}))"
    r"\.?(?:\z| ?[,()\[|]| [-–—/] )"
)
_QUALIFIER = r'(?sU)(?<=\w|\s)(?:[,(\["|:\n]|\s[-–—/]\s).*'
_LEVEL_MARKERS = rf"\A(?:{_LEADING_LEVEL}|staff )++| (?:i{{1,3}}|iv|\d|(?:{_UNAMBIGUOUS_LEVELS})\.?)\z"

# Roles too generic on their own. The text after the comma is a specialization, not a qualifier.
GENERIC_ROLES = (
    "manager",
    "director",
    "head",
    "vp",
    "specialist",
    "coordinator",
    "associate",
)
_ROLE_THEN_FIELD = (
    rf"(?U)\A\s*+((?:(?:{_UNAMBIGUOUS_LEVELS}|principal|lead)\.?\s++)*+)({'|'.join(GENERIC_ROLES)})\s*+,"
    rf"\s*+(?!(?:{_UNAMBIGUOUS_LEVELS}|{'|'.join(_AMBIGUOUS_LEVELS)})\b)"
    r"(\w[\w &'-]*?)\s*(?=[,(\[|:]| [-–—/] |\z)"
)


def seniority(title: Column) -> Column:
    """Extract the seniority level, preferring a leading keyword to a trailing one; null if none."""
    normalized = F.trim(F.regexp_replace(F.lower(title), r"(?U)\s++", " "))
    leading_keyword = F.nullif(
        F.regexp_extract(normalized, rf"(?U)\A{_LEADING_LEVEL}\w", 1), F.lit("")
    )
    keyword = F.coalesce(
        leading_keyword, F.regexp_extract(normalized, _TRAILING_LEVEL, 1)
    )
    map_entries = (
        f"{word}:{level}"
        for level, keywords in SENIORITY_WORDS.items()
        for word in keywords
    )
    return F.try_element_at(F.str_to_map(F.lit(",".join(map_entries))), keyword)


def occupation(title: Column) -> Column:
    """A title in lower case without level or qualifiers: "Sr. Welder II, Nights" gives "welder"."""
    reordered = F.regexp_replace(F.lower(title), _ROLE_THEN_FIELD, "$1$3 $2")
    base_title = F.regexp_replace(reordered, _QUALIFIER, "")
    normalized = F.trim(F.regexp_replace(base_title, r"(?U)[^\w+#&.'-]++", " "))
    return F.regexp_replace(normalized, _LEVEL_MARKERS, "")
