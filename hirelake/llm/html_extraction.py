"""Extract the main text of web pages using per-host wrapper induction.

Each page is parsed once, map-side, and only its compressed tree of visible blocks is shuffled. A
host's pages are hash-partitioned into cohorts of a few dozen for alignment, so no task holds more
than one cohort at a time. Cohorts are processed in two passes. The first emits text hashes, whose
support Spark counts across the whole host. The second uses those counts to extract the text.
"""

import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.batches import apply_text_udf
from hirelake.llm.dom import Block, parse_page
from hirelake.llm.wrappers import extract_articles, compute_page_keys
from hirelake.operators.joins import find_hot_keys, lookup_join

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PAGES_PER_SALT = 200
_COHORT_PAGES, _COHORT_BYTES = 24, 4 << 20
_PAGE_KEYS_SCHEMA = pa.schema(
    [
        pa.field(name, pa.int64(), nullable=False)
        for name in ("site", "group", "article")
    ]
    + [pa.field("keys", pa.list_(pa.int64())), pa.field("n_new", pa.int32())]
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each ``(page_id, url, html)`` row.

    The text is the article's blocks in page order, joined by single spaces. It is empty if there is
    no article or the HTML is null. Pages are never truncated, and malformed markup is parsed on a
    best-effort basis. Rows without a host are treated as one site. If a site has only one distinct
    page, extraction falls back to markup and text length heuristics. Null ids and duplicate rows
    are preserved, empty input yields an empty result, and other columns are ignored regardless of
    their names.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1))
    with_host = pages.select("page_id", "url", "html", host.alias("host"))
    n_salts = F.greatest(F.lit(1), F.floor(F.col("key_rows") / _PAGES_PER_SALT))
    page_hash = F.xxhash64("page_id", "url", "html")
    trees = lookup_join(with_host, find_hot_keys(with_host, ["host"]), ["host"]).select(
        F.xxhash64("host", F.pmod(page_hash, n_salts)).alias("group"),
        page_hash.alias("draw"),
        apply_text_udf(_parse_and_serialize_trees, "binary", "html").alias("tree"),
        "page_id",
        "url",
        F.xxhash64("host").alias("site"),
    )
    trees = trees.repartition("group")
    output_schema = pages.select("page_id", "url", F.lit("").alias("text")).schema
    # Both passes reuse one shuffle of the trees; joining on the partition key avoids another.
    with_counts = trees.join(_count_key_support(trees).hint("merge"), "group", "left")
    return with_counts.sortWithinPartitions("group", "draw").mapInArrow(
        _extract, output_schema
    )


def _count_key_support(trees: DataFrame) -> DataFrame:
    """Return each ``group``'s keys that occur in multiple articles on its host, with the counts."""
    schema = from_arrow_schema(_PAGE_KEYS_SCHEMA)
    pages = trees.sortWithinPartitions("group", "draw").mapInArrow(
        _emit_page_keys, schema
    )
    # Repartition by every column so that both branches below reuse the same exchange.
    pages = pages.repartition(*pages.columns)
    counts = (
        pages.select("site", "article", F.explode_outer("keys").alias("key"))
        .groupBy("site", "key")
        .agg(F.count_distinct("article").alias("count"))
        .where(F.col("count") > 1)
    )
    group_keys = pages.select(
        "site", "group", F.explode_outer(F.slice("keys", 1, "n_new")).alias("key")
    )
    key_counts = lookup_join(group_keys, counts, ["site", "key"], "inner")
    return key_counts.groupBy("group").agg(
        F.collect_list(F.struct("key", "count")).alias("counts")
    )


def _parse_and_serialize_trees(pages: list[str]) -> pa.Array:
    def to_tuple(block: Block) -> tuple:
        return (*block[:-1], [to_tuple(child) for child in block.children])

    compress = zstandard.ZstdCompressor().compress
    return pa.array(
        [compress(pickle.dumps(to_tuple(parse_page(html)))) for html in pages],
        pa.binary(),
    )


def _emit_page_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's ``article`` and ``keys``. The first ``n_new`` keys are new to its group."""
    for (site, group), rows in groupby(_rows(batches), itemgetter("site", "group")):
        seen = set()
        for cohort in _split_into_cohorts(rows):
            records = []
            for article, keys in compute_page_keys(_deserialize_trees(cohort)):
                new_keys = keys - seen
                values = (
                    site,
                    group,
                    article,
                    [*new_keys, *keys - new_keys],
                    len(new_keys),
                )
                records.append(dict(zip(_PAGE_KEYS_SCHEMA.names, values, strict=True)))
                seen |= new_keys
            yield pa.RecordBatch.from_pylist(records, _PAGE_KEYS_SCHEMA)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(
        _rows(batches, "page_id", "url", "counts"), itemgetter("site", "group")
    ):
        for cohort in _split_into_cohorts(rows):
            counts = {
                entry["key"]: entry["count"]
                for entry in cohort[0]["counts"].as_py() or ()
            }
            columns = {
                name: pa.array([row[name] for row in cohort])
                for name in ("page_id", "url")
            }
            texts = extract_articles(_deserialize_trees(cohort), counts)
            yield pa.record_batch(columns | {"text": texts})


def _rows(batches: Iterator[pa.RecordBatch], *passthrough_cols: str) -> Iterator[dict]:
    for batch in batches:
        columns = {name: batch[name].to_pylist() for name in ("site", "group", "tree")}
        columns |= {name: batch[name] for name in passthrough_cols}
        for row in zip(*columns.values(), strict=True):
            yield dict(zip(columns, row, strict=True))


def _deserialize_trees(cohort: list[dict]) -> list[Block]:
    def from_tuple(fields: tuple) -> Block:
        return Block(*fields[:-1], [from_tuple(child) for child in fields[-1]])

    decompress = zstandard.ZstdDecompressor().decompress
    return [from_tuple(pickle.loads(decompress(row["tree"]))) for row in cohort]


def _split_into_cohorts(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Split rows into cohorts, buffering two at a time so the last cohort is not undersized."""
    buffer = []
    for row in rows:
        buffer.append(row)
        too_large = sum(len(page["tree"]) for page in buffer) > 2 * _COHORT_BYTES
        if len(buffer) == 2 * _COHORT_PAGES or too_large and len(buffer) > 1:
            yield buffer[: len(buffer) // 2]
            buffer = buffer[len(buffer) // 2 :]
    yield buffer
