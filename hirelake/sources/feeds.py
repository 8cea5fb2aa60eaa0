"""Validate saved job board responses and flatten their jobs into postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import job_json
from hirelake.functions.parsing import parse_date, parse_id
from hirelake.operators.frames import with_pushdown_barrier, get_latest_records
from hirelake.schema import POSTING_COLUMNS
from hirelake.sources import feed_json

OK = "ok"
EMPTY = "empty"
FAILURE_OUTCOMES = ("no_answer", "http_error", "invalid")
MIN_HTTP_ERROR_STATUS = 400
RESPONSE_ORDER = ("fetched_at", "response_id")
LISTING_COLUMNS = ("response_id", "job_position", "board_id", "fetched_at")

# Job fields to load. The parser skips all others, such as long descriptions.
_JOB_SCHEMA = (
    "struct<id: string, internal_job_id: string, absolute_url: string, title: string,"
    " updated_at: string, departments: variant, offices: variant>"
)
_EMPTY_STRUCT_SCHEMA = "struct<>"
_VARIANT_MAP_SCHEMA = "map<string, variant>"
_USABLE_RESPONSE_COLUMNS = ("response_id", "board_id", "fetched_at", "jobs")


def is_ok() -> Column:
    """Return a predicate matching loadable responses that list at least one job."""
    return F.col("outcome") == OK


def parse_responses(responses: DataFrame, job_schema: str = _JOB_SCHEMA) -> DataFrame:
    """Replace each body, of any size, with its ``outcome`` and ``jobs`` parsed as ``job_schema``."""
    is_http_success = F.col("http_status") < MIN_HTTP_ERROR_STATUS
    body = (
        feed_json.quote_float_ids("body_text")
        if job_schema == _JOB_SCHEMA
        else F.col("body_text")
    )
    parsed_responses = feed_json.with_parsed_feed(
        responses, F.when(is_http_success, body), job_schema
    )
    outcome = (
        F.when(F.isnull("http_status"), "no_answer")
        .when(~is_http_success, "http_error")
        .when(F.isnull("feed") | F.exists("feed.jobs", F.isnull), "invalid")
        .when(F.array_size("feed.jobs") > 0, OK)
        .otherwise(EMPTY)
    )
    new_cols = {"jobs": F.when(is_ok(), F.col("feed.jobs"))}
    return (
        with_pushdown_barrier(parsed_responses, {"outcome": outcome})
        .withColumns(new_cols)
        .drop("body_text", "feed")
    )


def get_response_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response's metadata, outcome and job count, keeping duplicates."""
    return get_parsed_outcomes(parse_responses(responses, _EMPTY_STRUCT_SCHEMA))


def get_parsed_outcomes(parsed_responses: DataFrame) -> DataFrame:
    """Return the same result as ``get_response_outcomes`` from the output of ``parse_responses``."""
    job_count = F.when(
        F.col("outcome").isin(OK, EMPTY), F.zeroifnull(F.array_size("jobs"))
    )
    output_cols = ("response_id", "board_id", "fetched_at", "landed_at", "outcome")
    return parsed_responses.select(*output_cols, job_count.alias("jobs_listed"))


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return response outcomes deduplicated by ``response_id``."""
    return get_response_outcomes(responses).dropDuplicates(["response_id"])


def get_latest_usable_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the latest usable parsed response per board, ignoring failed and empty responses.

    Raw bodies are never shuffled. Each task shuffles the loaded fields of one response per board.
    """
    return get_latest_records(
        parsed_responses.filter(is_ok()).select(*_USABLE_RESPONSE_COLUMNS),
        ["board_id"],
        RESPONSE_ORDER,
    )


def extract_listed_jobs(
    responses: DataFrame, boards: DataFrame | None = None
) -> DataFrame:
    """Parse raw responses and apply ``extract_postings`` to the distinct usable ones."""
    return extract_postings(
        _filter_usable_responses(parse_responses(responses)), boards
    )


def extract_postings(
    usable_responses: DataFrame, boards: DataFrame | None = None
) -> DataFrame:
    """Flatten parsed responses into one bronze row per job, with its listing metadata.

    The company comes from the board and defaults to '' if the board is unknown or ``boards`` is
    omitted. The open date is the job's last update date, the only date that a board provides.
    """
    if boards is None:
        usable_responses = usable_responses.withColumn("company_name", F.lit(""))
    else:
        usable_responses = usable_responses.join(
            boards.select("board_id", "company_name"), "board_id", "left"
        )
    job = F.col("job")
    text_cols = {
        "absolute_url": job["absolute_url"],
        "title": job["title"],
        "department": job_json.first_department(job["departments"]),
        "location": job_json.first_location(job["offices"]),
        "company_name": F.col("company_name"),
    }
    posting_cols = {
        name: F.coalesce(value, F.lit("")) for name, value in text_cols.items()
    } | {
        "job_id": parse_id(job["id"]),
        "internal_job_id": parse_id(job["internal_job_id"]),
        "open_date": parse_date(job["updated_at"]),
        "close_date": F.lit(None).cast("date"),
    }
    return (
        _explode_jobs(usable_responses)
        .withColumns(posting_cols)
        .select(*LISTING_COLUMNS, *POSTING_COLUMNS)
    )


def extract_job_labels(usable_responses: DataFrame) -> DataFrame:
    """Extract every department and office location of each job in the parsed responses."""
    entries_by_kind = F.create_map(
        F.lit("department"), "job.departments", F.lit("location"), "job.offices"
    )
    entry = F.col("entry")
    label = F.when(
        F.col("label_kind") == "department", job_json.department_name(entry)
    ).otherwise(job_json.office_location(entry))
    return (
        _explode_jobs(usable_responses)
        .withColumn("job_id", parse_id(F.col("job.id")))
        .select("*", F.explode(entries_by_kind).alias("label_kind", "entries"))
        .select(
            "*",
            F.posexplode(job_json.label_entries(F.col("entries"))).alias(
                "place", "entry"
            ),
        )
        .select(
            "response_id",
            "job_position",
            "label_kind",
            (F.col("place") + 1).alias("label_position"),
            "job_id",
            F.coalesce(label, F.lit("")).alias("label"),
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report top-level job fields and their JSON types, with first and last seen timestamps."""

    def infer_field_types(job: Column) -> Column:
        """Return each field's name and type, keeping the last occurrence of a duplicate key."""
        names = F.reverse(F.map_keys(job))
        types = F.transform(F.reverse(F.map_values(job)), job_json.json_type)
        fields = F.arrays_zip(names.alias("field_name"), types.alias("json_type"))
        return F.filter(
            fields,
            lambda field, index: F.array_position(names, field.field_name) == index + 1,
        )

    # Reduce values to their types before deduplicating to avoid shuffling long strings.
    job_schemas = parse_responses(responses, _VARIANT_MAP_SCHEMA).withColumn(
        "jobs", F.transform("jobs", infer_field_types)
    )
    return (
        _explode_jobs(_filter_usable_responses(job_schemas))
        .select("board_id", "fetched_at", F.inline("job"))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("board_id").alias("board_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _filter_usable_responses(parsed_responses: DataFrame) -> DataFrame:
    return (
        parsed_responses.filter(is_ok())
        .select(*_USABLE_RESPONSE_COLUMNS)
        .dropDuplicates(["response_id"])
    )


def _explode_jobs(usable_responses: DataFrame) -> DataFrame:
    jobs = usable_responses.select(
        "*", F.posexplode("jobs").alias("job_position", "job")
    ).drop("jobs")
    return jobs.withColumn("job_position", F.col("job_position") + 1)
