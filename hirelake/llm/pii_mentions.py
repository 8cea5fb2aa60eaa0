"""Finding personal data of known formats, and strings that might be more, in SQL functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.storage.scratch import materialize

IDENTIFIER = "identifier"

# The formats. Possessive repeats and look-behinds change no match, but keep the time linear and
# the stack flat on texts with very long runs of letters or digits.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Letters and digits, perhaps joined by signs, with a digit, "@", "_" or a joining dot among them.
# Without "@" or "_", a short one is a number or an abbreviation, such as "2024", "5pm" or "e.g".
_MIN_IDENTIFIER_CHARS = 6
_DOTTED = (
    r"(?=\p{L}++(?:[/+-]\p{L}++)*+\.\p{L})[\p{L}./+-]" + f"{{{_MIN_IDENTIFIER_CHARS}}}"
)
_IDENTIFIER_LIKE = (
    r"(?<![\p{L}0-9._@/+-])(?=[\p{L}./+-]*+[0-9@_]"
    f"|{_DOTTED})"
    r"@?[\p{L}0-9]++(?:(?:[._@/+-]|(?<=[0-9]) (?=[0-9]))[\p{L}0-9]++)*+"
)
_CONTEXT_CHARS = 80


def tokenize_words(text: Column) -> Column:
    """The runs of letters in lower case, which is the form in which contexts are compared."""
    return F.array_remove(F.split(F.lower(text), r"\P{L}++"), "")


def find_mentions(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A ``row`` number with each document's ``doc_id``, and the mentions in those rows.

    A mention is a valid match of a format, or an identifier-like string that overlaps none. It has
    its ``kind``, ``value``, ``start`` and ``end`` in code points, and the nearest two words
    ``before`` and ``after`` it. Only mentions are shuffled, and only a document's own meet.
    """
    patterns = FORMATS | {IDENTIFIER: _IDENTIFIER_LIKE}
    text = F.when(F.col("text").rlike(r"[0-9@_]|\.\p{L}"), F.col("text")).otherwise("")
    row = F.monotonically_increasing_id().alias("row")
    pieces = documents.select(row, "doc_id", text.alias("text")).withColumns(
        {f"{kind}_gaps": F.split("text", pattern) for kind, pattern in patterns.items()}
    )
    every_match = F.concat(
        *(_find_matches(kind, pattern) for kind, pattern in patterns.items())
    )
    matches = materialize(
        pieces.select(
            "row", "doc_id", F.posexplode_outer(every_match).alias("place", "match")
        )
    ).select("row", "doc_id", "place", "match.*")

    in_order = Window.partitionBy("row", "kind").orderBy("place")
    by_start = Window.partitionBy("row").orderBy("start")
    backwards = Window.partitionBy("row").orderBy(F.desc("start"))
    formatted = F.col("kind") != IDENTIFIER
    covered = (
        F.max(F.when(formatted, F.col("end"))).over(by_start) > F.col("start")
    ) | (F.min(F.when(formatted, F.col("start"))).over(backwards) < F.col("end"))
    mentions = (
        matches.filter(F.isnotnull("place"))
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(in_order))
        .filter(_is_valid_match(F.col("kind"), F.col("value")))
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("wanted", formatted | ~F.coalesce(covered, F.lit(False)))
        .filter("wanted")
        .select("row", "kind", "value", "start", "end", "before", "after")
    )
    return matches.filter(F.zeroifnull("place") == 0).select(
        "row", "doc_id"
    ), materialize(mentions)


def _find_matches(kind: str, pattern: str) -> Column:
    """The leftmost matches that do not overlap, each with the length of the gap before it."""
    gaps = F.col(f"{kind}_gaps")
    between_gaps = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(pattern), 0).alias("value"),
        F.slice(gaps, 1, F.size(gaps) - 1).alias("left"),
        F.slice(gaps, 2, F.size(gaps)).alias("right"),
    )

    def described(match: Column) -> Column:
        before = F.reverse(
            tokenize_words(F.right(match["left"], F.lit(_CONTEXT_CHARS)))
        )
        after = tokenize_words(F.left(match["right"], F.lit(_CONTEXT_CHARS)))
        return F.struct(
            F.lit(kind).alias("kind"),
            match["value"].alias("value"),
            F.length(match["left"]).alias("gap"),
            F.reverse(F.slice(before, 1, 2)).alias("before"),
            F.slice(after, 1, 2).alias("after"),
        )

    return F.transform(between_gaps, described)


def _is_valid_match(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)
    return (
        F.when(kind == "ip", octets)
        .when(
            kind == "card",
            F.when(F.length(digits).between(16, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(
            kind == IDENTIFIER,
            (F.length(value) >= _MIN_IDENTIFIER_CHARS) | value.rlike("[@_]"),
        )
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def term(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (place % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0), term
    )
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0
