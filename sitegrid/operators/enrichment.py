"""Stage C: batched enrichment of inventory sites through a caller-supplied profile service.

The service is any Python callable ``fn(records) -> results`` taking a list of site
records (dicts of the input columns) and returning one result dict per record with
``billboard_id``, ``status`` and ``profile``, ``error`` or ``message``. It runs on executors,
one call per batch, with retries; a batch that still fails yields one ``error`` result per
input record, with the record attached, and the job continues. So does a record the service
leaves out of its answer.

Batch numbering is exact and consecutive per file, yet never sorts a whole file in one
task: rows are ranked inside fixed ``row_no`` blocks and shifted by the row counts of the
earlier blocks of their file.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import sitegrid
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitegrid.functions.frames import set_columns
from sitegrid.session import ship_package
from sitegrid.sources import journal

BATCH_SIZE = 10
RETRIES = 3
PARALLEL_CALLS = 8
RANK_BLOCK = 4096
RESULTS_TOGETHER = 1000  # rows handed on at a time
SKIP_MESSAGE = "Already exists in database"
FAILED_BATCH_PREFIX = "Batch failed after retries: "
NO_ANSWER = "No result returned"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("billboard_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("input", T.StringType()),
    ]
)

_RESULT_TYPES = pa.schema(
    [("file_id", pa.int64()), ("batch_id", pa.int32()), ("position", pa.int32())]
    + [(name, pa.string()) for name in RESULT_SCHEMA.fieldNames()[3:]]
)

ProfileService = Callable[[list[dict]], list[dict]]


def skip_existing(inventory: DataFrame, store: DataFrame) -> DataFrame:
    """Adds ``skipped``: true when the id equals a stored profile id (nulls never skip)."""
    ids = store.select(F.col("_id").alias("_sid")).distinct()
    j = inventory.join(ids, inventory["billboard_id"] == ids["_sid"], "left")
    return set_columns(j, {"skipped": "_sid IS NOT NULL"}).drop("_sid")


def skipped_results(flagged: DataFrame) -> DataFrame:
    """One 'skipped' result per distinct stored id, counting its input rows."""
    s = flagged.filter(F.col("skipped"))
    g = s.groupBy("file_id", "billboard_id").agg(F.count(F.lit(1)).alias("skipped_rows"))
    return g.select(
        "file_id",
        "billboard_id",
        F.lit("skipped").alias("status"),
        F.lit(SKIP_MESSAGE).alias("message"),
        "skipped_rows",
    )


def consecutive_rank(df: DataFrame, group: str, order: str, block: int = RANK_BLOCK) -> DataFrame:
    """Adds ``_rank``: the 1-based position of each row within ``group`` ordered by ``order``.

    ``order`` must be a non-negative integer unique within a group. Rows are counted per
    (group, block of ``order``); a small window over those counts gives each block's offset,
    and a window over one block (at most ``block`` rows) gives the local position.
    """
    blk = F.floor(F.col(order) / F.lit(block))
    keyed = set_columns(df, {"_blk": blk})
    counts = keyed.groupBy(group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    j = keyed.join(offsets, [group, "_blk"], "inner")
    local = F.row_number().over(Window.partitionBy(group, "_blk").orderBy(order))
    return set_columns(j, {"_rank": F.col("_off") + local}).drop("_blk", "_off")


def assign_batches(todo: DataFrame, size: int = BATCH_SIZE, order: str = "row_no") -> DataFrame:
    """Per file, consecutive chunks of ``size`` rows in ``order``; batch_id and position from 1."""
    ranked = consecutive_rank(todo, "file_id", order)
    r0 = F.col("_rank") - 1
    out = set_columns(
        ranked,
        {
            "batch_id": (F.floor(r0 / size) + 1).cast("int"),
            "position": (r0 % size + 1).cast("int"),
        },
    )
    return out.drop("_rank")


def batch_payloads(batched: DataFrame, columns: list[str]) -> DataFrame:
    """One request body per batch: ``{"batch_id": n, "billboards": [records in order]}``."""
    rec = F.struct(*[F.col(c) for c in columns])
    g = batched.groupBy("file_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.array_sort(F.collect_list(F.struct("position", rec.alias("r")))).alias("_items"),
    )
    body = F.struct(F.col("batch_id"), F.transform("_items", lambda i: i["r"]).alias("billboards"))
    return g.select("file_id", "batch_id", "n_sites", F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))


def _plain(value):
    return None if isinstance(value, float) and value != value else value


def _call_with_retries(fn: ProfileService, records: list[dict], retries: int, delay_s: float):
    last = None
    for attempt in range(1, retries + 1):
        try:
            out = fn(records)
            if not isinstance(out, list) or not all(isinstance(x, dict) for x in out):
                raise ValueError("Invalid response shape")
            return out, None
        except Exception as exc:
            last = exc
            if attempt < retries and delay_s > 0:
                time.sleep(delay_s)
    return None, last


def _batches(parts: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The batches of a partition that is sorted by file and batch, one after the other."""
    sites = chain.from_iterable(part.to_pylist() for part in parts)
    return (list(batch) for _, batch in groupby(sites, itemgetter("file_id", "batch_id")))


def _batch_call(fn: ProfileService, keep: list[str], retries: int, retry_delay_s: float) -> Callable[[list[dict]], list[dict]]:
    """Sends one batch to the service and turns the answer into result rows."""
    sent = [c for c in keep if c not in ("batch_id", "position")]

    def call(sites: list[dict]) -> list[dict]:
        records = [{c: _plain(site[c]) for c in sent} for site in sites]
        results, err = _call_with_retries(fn, records, retries, retry_delay_s)
        batch = {"file_id": sites[0]["file_id"], "batch_id": sites[0]["batch_id"]}
        reason = FAILED_BATCH_PREFIX + str(err) if results is None else NO_ANSWER
        pos_of = {rec.get("billboard_id"): site["position"] for site, rec in zip(sites, records)}
        rows = []
        for res in results or []:
            bid = res.get("billboard_id")
            profile = res.get("profile")
            rows.append(
                batch
                | {
                    "position": pos_of.get(bid),
                    "billboard_id": bid,
                    "status": res.get("status"),
                    "profile": profile if profile is None or isinstance(profile, str) else json.dumps(profile),
                    "error": res.get("error"),
                    "message": res.get("message"),
                    "input": json.dumps(res["input"], default=str) if res.get("input") is not None else None,
                }
            )
        answered = {row["billboard_id"] for row in rows}
        for site, rec in zip(sites, records):
            if rec.get("billboard_id") not in answered:
                rows.append(
                    batch
                    | {
                        "position": site["position"],
                        "billboard_id": rec.get("billboard_id"),
                        "status": "error",
                        "profile": None,
                        "error": reason,
                        "message": None,
                        "input": json.dumps(rec, default=str),
                    }
                )
        return rows

    return call


def _sent_columns(columns: list[str]) -> list[str]:
    return ["file_id", "batch_id", "position", *[c for c in columns if c not in ("file_id", "batch_id", "position")]]


def _dealt(batched: DataFrame, keep: list[str], parallel: int) -> DataFrame:
    """Whole batches dealt over ``parallel`` tasks, each of which has them one after the other."""
    dealt = batched.select(*keep).repartition(parallel, "file_id", "batch_id")
    return dealt.sortWithinPartitions("file_id", "batch_id", "position")


def enrich_batches(
    batched: DataFrame,
    fn: ProfileService,
    columns: list[str],
    retries: int = RETRIES,
    retry_delay_s: float = 0.0,
    parallel: int = PARALLEL_CALLS,
) -> DataFrame:
    """Results of calling ``fn`` once per (file, batch), as rows of :data:`RESULT_SCHEMA`.

    Runs on executors. The batches are dealt over ``parallel`` tasks, which is also the most
    calls at a time; a task holds one batch and some results, so its memory does not grow with the data.
    """
    keep = _sent_columns(columns)
    ship_package(batched.sparkSession, sitegrid)
    call = _batch_call(fn, keep, retries, retry_delay_s)

    def answer(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = chain.from_iterable(map(call, _batches(parts)))
        while rows := list(islice(results, RESULTS_TOGETHER)):
            yield pa.RecordBatch.from_pylist(rows, schema=_RESULT_TYPES)

    return _dealt(batched, keep, parallel).mapInArrow(answer, RESULT_SCHEMA)


def store_batches(
    batched: DataFrame,
    fn: ProfileService,
    columns: list[str],
    folder: str,
    parallel: int = PARALLEL_CALLS,
    retries: int = RETRIES,
    retry_delay_s: float = 0.0,
) -> None:
    """Call ``fn`` once per (file, batch) and add each batch's results to the journal in ``folder`` as soon as it ends.

    One job sends all batches, ``parallel`` at a time. Whatever stops it costs only the calls
    under way: ``pending_sites`` tells what is left, and a task that is started again sends
    only what its earlier attempts had not stored. Read the results with ``journal.read``.
    """
    keep = _sent_columns(columns)
    ship_package(batched.sparkSession, sitegrid)
    call = _batch_call(fn, keep, retries, retry_delay_s)
    target = journal.full_path(batched.sparkSession, folder)
    run = uuid.uuid4().hex

    def send(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log = journal.TaskLog(target, run)
        for sites in _batches(parts):
            key = (sites[0]["file_id"], sites[0]["batch_id"])
            if key not in log.stored:
                log.add(key, call(sites))
        yield from ()

    _dealt(batched, keep, parallel).mapInArrow(send, "file_id bigint").write.format("noop").mode("overwrite").save()


def pending_sites(batched: DataFrame, results: DataFrame) -> DataFrame:
    """Batched rows whose site has no result yet.

    Sites are compared, not batch numbers: those shift once finished profiles are stored.
    """
    done = results.select("file_id", "billboard_id").distinct()
    return batched.join(done, ["file_id", "billboard_id"], "left_anti")
