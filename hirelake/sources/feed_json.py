"""JSON parsing for job board response bodies of any size.

Bodies are streamed through Spark's JSON reader with its limits disabled, keeping only the requested
fields. Exceeding a non-configurable limit raises an error instead of marking the body invalid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import with_pushdown_barrier

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
    "columnNameOfCorruptRecord": "refused",
}

_FLOAT_ID_PATTERN = (
    r'id"(\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)
_OVERLONG_KEY_PATTERN = r'[{,]\s*+"(?:[^"\\]|\\.){50001,}+"\s*+:'
_NOT_UTF8_MESSAGE = (
    "this JVM would garble accents in JSON; start it with LC_ALL=C.UTF-8 or use Java 21"
)


def quote_float_ids(body: Column | str) -> Column:
    """Quote ids that have a fraction or exponent to avoid floating-point precision loss."""
    return F.regexp_replace(body, _FLOAT_ID_PATTERN, 'id"$1"$2"')


def with_parsed_feed(df: DataFrame, body: Column, job_schema: str) -> DataFrame:
    """Add a ``feed`` struct of ``jobs``, null unless the body is a single valid feed object.

    Duplicate keys in an object resolve to the last value. Spark only supports this through the
    runtime setting ``spark.sql.variant.allowDuplicateKeys``, so this enables it for the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    jobs_ddl = f"jobs: array<{job_schema}>,"

    def deduplicate_keys(text: Column) -> Column:
        return F.to_json(
            F.from_json(text, "variant", _STRICT_JSON_OPTIONS | {"mode": "FAILFAST"})
        )

    def parse_body(text: Column) -> Column:
        # The reader rejects a bad value even if a duplicate key overrides it, so deduplicate and retry.
        fallback = F.when(
            _read(text, "").isNotNull(), _read(deduplicate_keys(text), jobs_ddl)
        )
        key_length_error = F.raise_error("a JSON field name is too long to be read")
        parsed = F.coalesce(
            _read(text, jobs_ddl),
            fallback.when(text.rlike(_OVERLONG_KEY_PATTERN), key_length_error),
        )
        return F.when(
            _has_charset_mismatch(text), F.raise_error(_NOT_UTF8_MESSAGE)
        ).otherwise(parsed)

    return with_pushdown_barrier(
        df, {"feed": F.transform(F.array(body), parse_body)[0]}
    )


def _read(text: Column, fields_ddl: str) -> Column:
    """Parse a single JSON object, using a sentinel to reject trailing content that Spark ignores."""
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"parts":['), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    schema = f"parts array<struct<{fields_ddl} seal: string>>, refused string"

    def extract_payload(parsed: Column) -> Column:
        is_valid = parsed["refused"].isNull() & (
            F.get(parsed["parts"], 1)["seal"] == sentinel
        )
        return F.when(is_valid, F.get(parsed["parts"], 0))

    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_payload
    )[0]


def _has_charset_mismatch(text: Column) -> Column:
    """Check whether the executor JVM's default charset, used for variants, could corrupt ``text``."""
    charset_probe = F.when(text.isNotNull(), '"é"')
    return (F.parse_json(charset_probe).cast("string") != "é") & text.rlike(
        r"[^\x00-\x7F]|\\u"
    )
