"""Continuous forms of the pipeline jobs on Structured Streaming.

Each function starts a streaming query over an already-defined source and
returns it. ``available_now=True`` processes everything present and stops,
which is how a scheduled run catches up; a later start with the same
checkpoint resumes after the last committed micro-batch.

* :func:`bronze_stream` flattens stored replies into the NDJSON landing
  folder through Spark's file sink, which commits each micro-batch's files
  exactly once; rejected replies go to a second file sink.
* :func:`silver_stream` loads each micro-batch of landed rows into Silver
  with the batch load (only keys that Silver lacks as it stands, first value
  wins). No watermark is set: an unseen key is accepted however late.
* :func:`gold_stream` and :func:`run_summary_stream` keep mergeable
  aggregate state in the state store and write only the groups a
  micro-batch touched to an :class:`~skyfold.streaming.sinks.UpdateLog`.
* :func:`outage_stream` reports stretches of failed fetches as they end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyfold.operators import gold as G
from skyfold.operators import payload as PL
from skyfold.operators import runs as R
from skyfold.plans import jobs as J
from skyfold.schemas import gold_columns
from skyfold.sources import bronze as B
from skyfold.sources.store import AppendTable, join_path
from skyfold.streaming.sinks import UpdateLog, batch_load_id, batch_prefix, query_id

RUN_LOCATION_KEYS = ("requested_at", "location_id")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def landed_rows(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None,
                streamed: bool = False) -> DataFrame:
    """Streaming scan of the NDJSON landing folder with the Bronze schema.

    Files are taken oldest first; ``extracted_date`` comes from the folder.
    ``streamed`` reads what :func:`bronze_stream` landed instead of what batch
    jobs did.
    """
    reader = (
        spark.readStream.schema(B.line_schema())
        .option("pathGlobFilter", B.ROW_FILE_GLOB)
        .option("columnNameOfCorruptRecord", B.line_schema().fieldNames()[-1])
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return B.typed_rows(reader.json(B.landing_path(landing_root, streamed)))


def bronze_stream(responses: DataFrame, landing_root: str, rejected_path: str, checkpoint: str,
                  available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Flatten a stream of stored replies into Bronze; quarantine the rest.

    Returns the Bronze query and the quarantine query, each with its own
    checkpoint under ``checkpoint``.
    """
    decoded = PL.decode(responses)
    rows = PL.bronze_rows(decoded)
    landing = (
        rows.writeStream.format("json")
        .partitionBy(B.PARTITION)
        .options(**B.LINE_FORMAT)
        .option("checkpointLocation", join_path(checkpoint, "bronze"))
        .option("path", B.landing_path(landing_root, streamed=True))
    )
    quarantine = (
        PL.rejected(decoded).writeStream.format("parquet")
        .option("checkpointLocation", join_path(checkpoint, "rejected"))
        .option("path", rejected_path)
    )
    return _trigger(landing, available_now).start(), _trigger(quarantine, available_now).start()


def silver_stream(batches: DataFrame, table: AppendTable, checkpoint: str, dedupe_batch: bool = True,
                  available_now: bool = True) -> StreamingQuery:
    """Load each micro-batch of landed rows into the Silver ``table``.

    A micro-batch that is run again after a failure finds its load already
    committed and appends nothing.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        query = query_id(batch)
        if table.loads(batch_prefix(query, batch_id)):
            return
        batch.persist()
        try:
            J.load_silver(table, batch, dedupe_batch=dedupe_batch, load_id=batch_load_id(query, batch_id))
        finally:
            batch.unpersist()

    writer = batches.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def gold_stream(history: DataFrame, log: UpdateLog, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Keep daily metrics per place and day up to date from a stream of Silver rows.

    The state store holds exact partial sums, counts and extremes per group;
    each micro-batch emits the groups it changed, finalized with the same
    rounding as a full refresh and stamped with the batch's instant.
    """
    state = G.rollup_state(G.with_day(history), G.DAY_KEYS)

    def publish(updated: DataFrame, batch_id: int) -> None:
        log.write(G.finalize(updated, G.DAY_KEYS), batch_id)

    writer = (
        state.writeStream.outputMode("update").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def gold_table(log: UpdateLog) -> DataFrame:
    """Current Gold of a :func:`gold_stream`: the latest row of every place and day."""
    return log.read(gold_columns())


def run_summary_stream(responses: DataFrame, log: UpdateLog, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep per-run and location fetch state up to date from a stream of replies."""
    state = PL.run_location_state(PL.decode(responses))

    def publish(updated: DataFrame, batch_id: int) -> None:
        log.write(updated, batch_id)

    writer = (
        state.writeStream.outputMode("update").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def run_summary_table(log: UpdateLog) -> DataFrame:
    """Per-run summary from the latest state of every run and location."""
    per_location = log.read([*RUN_LOCATION_KEYS, "responses", "ok", "rows"])
    return PL.summarize_runs(per_location)


def outage_stream(attempts: DataFrame, responses: DataFrame, path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append each fetch outage to the Parquet folder ``path`` once it can no longer grow."""
    outages = R.fetch_outages(attempts, responses)
    writer = outages.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer.option("path", path), available_now).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``available_now`` to finish, raising their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
