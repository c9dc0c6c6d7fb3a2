"""Market tables maintained while resale and agent-record files keep arriving.

Resale and agent-record files are read as one stream (the two sources are
unioned), so a single checkpoint orders all updates. The stream counts rows
by month and price, or by month and registration. The years a batch touched are then
worked out from all counts of those years, which keeps exact medians
and distinct agent counts correct when rows of old months arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanlens.functions.periods import parse_month_abbrev, parse_year_month
from urbanlens.operators import market as M
from urbanlens.session import run_dir
from urbanlens.sources.tables import AGENT_RECORDS, RESALE_FLATS, stream_feed, table_path as feed_path
from urbanlens.streaming import incremental as I

COUNTED = ["kind", "month", "resale_price", "salesperson_reg_num"]
RESALE_SCHEMA = "month date, total_resales long, median_price double, mean_price double"
PARTICIPATION_SCHEMA = RESALE_SCHEMA + (
    ", agent_engagements long, active_agents long, engagements_per_resale double, side_representation_rate double"
    ", side_representation_rate_capped double, engagements_per_agent double")
ACTIVITY_SCHEMA = "month date, salesperson_reg_num string, engagements long"
REFRESH_BYTES = 512 << 20
LANDING_BYTES = 512 << 20


def _resale_events(resales: DataFrame) -> DataFrame:
    return resales.select(F.lit("resale").alias("kind"), parse_year_month("month").alias("month"),
                          "resale_price", F.lit(None).cast("string").alias("salesperson_reg_num"))


def _agent_events(agents: DataFrame) -> DataFrame:
    rec = M.flat_resale_records(agents)
    return rec.select(F.lit("agent").alias("kind"), "month", F.lit(None).cast("double").alias("resale_price"),
                      "salesperson_reg_num")


def _counts(events: DataFrame) -> DataFrame:
    """The running number of events of each kind by month and price or registration."""
    return events.where(F.col("month").isNotNull()).groupBy(*COUNTED).agg(F.count(F.lit(1)).alias("_c"))


def _stored(spark: SparkSession, state_dir: str, kind: str, years: list[int]) -> DataFrame:
    return I.latest_totals(spark, state_dir, "counts", COUNTED, years).where(F.col("kind") == kind)


def participation_handler(state_dir: str):
    """foreachBatch handler keeping monthly participation current."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        years = I.append_totals(changed, state_dir, "counts", batch_id)
        if years:
            txn = M.summary_from_counts(_stored(spark, state_dir, "resale", years), ["month"])
            eng = M.engagements_from_counts(_stored(spark, state_dir, "agent", years))
            I.overwrite_years(M.participation(txn, eng), state_dir, "monthly_participation")

    return handle


def _participation_stream(spark: SparkSession, resale_path: str, agent_path: str,
                          max_files: int | None, max_bytes: int | None = None) -> DataFrame:
    resales = stream_feed(spark, resale_path, RESALE_FLATS, max_files, max_bytes=max_bytes)
    agents = stream_feed(spark, agent_path, AGENT_RECORDS, max_files, max_bytes=max_bytes)
    return _counts(_resale_events(resales).unionByName(_agent_events(agents)))


def run_participation(spark: SparkSession, resale_path: str, agent_path: str, state_dir: str,
                      max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Process every resale and agent-record file available now; return the table.

    Paths ending in ``.csv`` hold headed CSV files. Run it again when more files arrive: the checkpoint skips
    files already processed, and the years touched by new rows are recomputed and merged. Every batch
    does that once, so for many small files limit batches by ``max_bytes`` rather than ``max_files``.
    """
    stream = _participation_stream(spark, resale_path, agent_path, max_files, max_bytes)
    I.run_available(stream, state_dir, participation_handler(state_dir))
    return I.read_table(spark, state_dir, "monthly_participation", PARTICIPATION_SCHEMA)


def start_participation(spark: SparkSession, resale_path: str, agent_path: str, state_dir: str,
                        every: str = "1 minute") -> StreamingQuery:
    """Keep monthly participation current continuously, checking for files ``every``."""
    stream = _participation_stream(spark, resale_path, agent_path, None)
    return (stream.writeStream.outputMode("update").foreachBatch(participation_handler(state_dir))
            .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(processingTime=every).start())


def stream_monthly_participation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly participation maintained over the resale and agent-record streams."""
    return run_participation(spark, feed_path(spark, root, "resale_flats"), feed_path(spark, root, "agent_records"),
                             run_dir(spark, "stream_monthly_participation"))


def market_monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh of the stored monthly participation table from the files present now."""
    return run_participation(spark, feed_path(spark, root, "resale_flats"), feed_path(spark, root, "agent_records"),
                             run_dir(spark, "market_monthly_refresh"), max_bytes=REFRESH_BYTES)


def resale_handler(state_dir: str):
    """foreachBatch handler keeping monthly resale counts and prices current."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        years = I.append_totals(changed, state_dir, "counts", batch_id)
        if years:
            counts = _stored(changed.sparkSession, state_dir, "resale", years)
            I.overwrite_years(M.summary_from_counts(counts, ["month"]), state_dir, "resale_monthly")

    return handle


def run_resale_monthly(spark: SparkSession, resale_path: str, state_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Monthly resale count, exact median and mean over all resale files so far."""
    stream = _counts(_resale_events(stream_feed(spark, resale_path, RESALE_FLATS, max_files)))
    I.run_available(stream, state_dir, resale_handler(state_dir))
    return I.read_table(spark, state_dir, "resale_monthly", RESALE_SCHEMA)


def stream_resale_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly resale summary maintained over the resale stream."""
    return run_resale_monthly(spark, feed_path(spark, root, "resale_flats"), run_dir(spark, "stream_resale_monthly"))


def activity_handler(state_dir: str):
    """foreachBatch handler keeping per-agent monthly engagement counts current."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        years = I.append_totals(changed, state_dir, "counts", batch_id)
        if years:
            counts = _stored(changed.sparkSession, state_dir, "agent", years)
            I.overwrite_years(counts.select("month", "salesperson_reg_num", F.col("_c").alias("engagements")),
                              state_dir, "agent_activity")

    return handle


def run_agent_activity(spark: SparkSession, agent_path: str, state_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Engagements per (month, agent) over all agent-record files so far."""
    events = _agent_events(stream_feed(spark, agent_path, AGENT_RECORDS, max_files))
    I.run_available(_counts(events.where(F.col("salesperson_reg_num").isNotNull())), state_dir, activity_handler(state_dir))
    return I.read_table(spark, state_dir, "agent_activity", ACTIVITY_SCHEMA)


def stream_agent_activity(spark: SparkSession, root: str) -> DataFrame:
    """Running engagement counts per agent and month over the agent-record stream."""
    return run_agent_activity(spark, feed_path(spark, root, "agent_records"), run_dir(spark, "stream_agent_activity"))


def land_agent_records(spark: SparkSession, csv_path: str, state_dir: str, max_files: int | None = None,
                       line_breaks: bool = True) -> tuple[DataFrame, DataFrame]:
    """Add the agent records of all CSV files that have arrived at ``csv_path`` to one stored table.

    Returns the typed records and the rows without a readable month, every cell of these as given. In typed
    records, ``month`` takes the place of transaction_date. Empty cells are null. Each file is taken in once:
    the table and its list of finished files are those of Spark's own file sink, so a stop loses or
    repeats no row. Call it again when more files have arrived.

    A batch takes in ``max_files``, or else about ``LANDING_BYTES``. Spark gives each task several whole files
    of its batch, so what one task reads and sorts doesn't grow with the files that are waiting.
    """
    month = parse_month_abbrev("transaction_date")
    names = AGENT_RECORDS.fieldNames()
    given = stream_feed(spark, csv_path, AGENT_RECORDS, max_files, line_breaks, None if max_files else LANDING_BYTES)
    kind = F.when(month.isNotNull(), "typed").otherwise("unreadable")
    (given.select(month.alias("month"), kind.alias("kind"), *names).writeStream.format("parquet").partitionBy("kind")
     .option("checkpointLocation", f"{state_dir}/checkpoint").option("path", f"{state_dir}/agent_records")
     .trigger(availableNow=True).start().awaitTermination())
    stored = I.read_if_present(spark, f"{state_dir}/agent_records")
    if stored is None:
        stored = spark.createDataFrame([], "month date, kind string, " + ", ".join(f"{c} string" for c in names))
    typed = stored.where("kind = 'typed'").select("month", *[c for c in names if c != "transaction_date"])
    return typed, stored.where("kind = 'unreadable'").select(*names)
