"""Per-key state transitions for streams whose state cannot be expressed as an aggregation.

Each transition takes the grouping key, its new rows as pandas chunks and its ``GroupState``, and
yields only the changes. Timestamps are microseconds since the epoch.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

from hirelake.session import runs_on_executors

HOUR_MICROSECONDS = 3_600_000_000

_RESPONSE_FIELDS = "fetched: bigint, response_id: bigint"
_ROLE_FIELDS = "fingerprint: string, department: string, location: string"

ROLES_STATE_SCHEMA = (
    f"last struct<{_RESPONSE_FIELDS}>, listed array<struct<{_ROLE_FIELDS}>>"
)
ROLE_CHANGES_SCHEMA = (
    "fingerprint string, department string, location string, change bigint"
)
BURSTS_STATE_SCHEMA = (
    "bursts array<struct<first: bigint, last: bigint, failures: bigint>>"
)
BURST_CHANGES_SCHEMA = "board_id bigint, first bigint, last bigint, failures bigint"
CLOSURES_STATE_SCHEMA = f"heard array<struct<{_RESPONSE_FIELDS}>>, seen array<struct<job: bigint, {_RESPONSE_FIELDS}>>"
CLOSURE_CHANGES_SCHEMA = (
    "board_id bigint, job_id bigint, last_seen bigint, missed bigint, closed boolean"
)


@runs_on_executors
def latest_listings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter each Arrow batch to the latest response per board to reduce shuffle size."""
    for listings in map(pa.table, batches):
        for name in ("fetched", "response_id"):
            max_per_board = listings.group_by("board_id", use_threads=False).aggregate(
                [(name, "max")]
            )
            join_keys = ["board_id", name], ["board_id", f"{name}_max"]
            listings = listings.join(
                max_per_board, *join_keys, "left semi", use_threads=False
            )
        yield from listings.to_batches()


@runs_on_executors
def revise_roles(
    board: tuple, portions: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store the roles in a board's latest response and yield additions (+1) and removals (-1)."""
    latest_response, stored_roles = state.get if state.exists else ((), ())
    latest_response = tuple(latest_response)
    previous_roles = set(map(tuple, stored_roles))
    roles = set(previous_roles)
    for pdf in portions:
        for row in _rows(pdf):
            if row[:2] > latest_response:
                latest_response, roles = row[:2], set()
            if row[:2] == latest_response:
                roles.add(row[2:])
    state.update((latest_response, list(roles)))
    yield _to_pandas_df(
        [(*role, 1 if role in roles else -1) for role in previous_roles ^ roles],
        ROLE_CHANGES_SCHEMA,
    )


@runs_on_executors
def hourly_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate failures by board and hour to reduce shuffle size.

    Failures within the same clock hour always belong to the same burst.
    """
    for batch in batches:
        by_hour = pa.table(batch).group_by(["board_id", "hour"], use_threads=False)
        spans = by_hour.aggregate(
            [("fetched", "min"), ("fetched", "max"), ("fetched", "count")]
        )
        spans = spans.select(
            ["board_id", "fetched_min", "fetched_max", "fetched_count"]
        )
        yield from spans.rename_columns(
            ["board_id", "first", "last", "failures"]
        ).to_batches()


@runs_on_executors
def revise_bursts(
    board: tuple, portions: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge failure spans into bursts, retracting superseded bursts with a failure count of 0."""
    previous_bursts = bursts = list(map(tuple, state.get[0])) if state.exists else []
    for pdf in portions:
        spans, bursts = sorted([*bursts, *_rows(pdf)]), []
        for start, end, failures in spans:
            if bursts and start <= bursts[-1][1] + HOUR_MICROSECONDS:
                start, previous_end, previous_failures = bursts.pop()
                end, failures = max(end, previous_end), failures + previous_failures
            bursts.append((start, end, failures))
    state.update((bursts,))
    retractions = [
        (start, end, 0) for start, end, _ in set(previous_bursts) - set(bursts)
    ]
    changes = [*retractions, *set(bursts) - set(previous_bursts)]
    yield _to_pandas_df([(*board, *burst) for burst in changes], BURST_CHANGES_SCHEMA)


@runs_on_executors
def revise_closures(
    board: tuple, portions: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Track usable responses and when each job was last seen, and yield closure changes."""
    stored_responses, stored_sightings = state.get if state.exists else ((), ())
    responses = set(map(tuple, stored_responses))
    last_seen = {
        job_id: (fetched_at, response_id)
        for job_id, fetched_at, response_id in stored_sightings
    }
    previous = _closures(sorted(responses), last_seen)
    for pdf in portions:
        for fetched_at, response_id, job_ids in _rows(pdf):
            responses.add((fetched_at, response_id))
            last_seen |= {
                job_id: max(last_seen.get(job_id, ()), (fetched_at, response_id))
                for job_id in job_ids.tolist()
            }
    state.update(
        (
            sorted(responses),
            [(job_id, *sighting) for job_id, sighting in last_seen.items()],
        )
    )

    current = _closures(sorted(responses), last_seen)
    upserts = [
        (*board, job_id, *timestamps, True)
        for job_id, timestamps in current.items() - previous.items()
    ]
    retractions = [
        (*board, job_id, *previous[job_id], False)
        for job_id in previous.keys() - current.keys()
    ]
    yield _to_pandas_df(upserts + retractions, CLOSURE_CHANGES_SCHEMA)


def _closures(
    responses: list[tuple], last_seen: dict[int, tuple]
) -> dict[int, tuple[int, int]]:
    """Map each job absent from the latest response to its last-seen and first-missing times."""
    closed_jobs = (
        (job_id, sighting)
        for job_id, sighting in last_seen.items()
        if sighting < responses[-1]
    )
    return {
        job_id: (sighting[0], responses[bisect_right(responses, sighting)][0])
        for job_id, sighting in closed_jobs
    }


def _to_pandas_df(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(
        rows, columns=[column.split()[0] for column in schema.split(",")]
    )


def _rows(pdf: pd.DataFrame) -> Iterator[tuple]:
    """Iterate over rows as tuples, excluding the grouping key in the first column."""
    return zip(*(pdf[name].tolist() for name in pdf.columns[1:]), strict=True)
