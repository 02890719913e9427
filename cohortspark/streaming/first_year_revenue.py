"""Keep per-client first-year billed revenue current as shipment and balance rows arrive.

Shipments and balances stream in (in warehouse load order, late rows
included); companies is a static table.  A late shipment can move a client's
anchor earlier and so change which shipments fall in its first year, and a
balance can arrive before or after its shipment, so no per-row rule can be
finalised early.  Each micro-batch therefore:

1. appends its new rows to two landing tables (shipments, balances);
2. finds the clients the batch touches: clients of new shipments, and
   clients of shipments that new balances refer to;
3. recomputes only those clients' totals from the landing tables with the
   same batch operators as the cohort job (anchor, first-year window,
   balance join, fully billed sums);
4. upserts them by client: it appends one row per touched client to the
   result log, tagged with the batch id (a client that no longer has a
   first-year balance gets a row with ``present`` false).  The current table
   is the latest row of each client, read with :func:`current_totals`.

Nothing is overwritten or deleted.  Of each batch only one finished attempt
counts, so a batch replayed after a stop or a crash in the middle of a write
neither loses a row nor adds one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortspark.operators import cohort as C
from cohortspark.sources.tables import SCHEMAS
from cohortspark.streaming.landing import append_batch, read_batches

RESULT_SCHEMA = T.StructType(
    [T.StructField("client_id", T.LongType()), T.StructField("balance_rows", T.LongType())]
    + [T.StructField(c, T.DecimalType(24, 2)) for c in ("net_revenue", "revenue", "cost")]
    + [T.StructField("present", T.BooleanType())])
RESULT_COLUMNS = RESULT_SCHEMA.fieldNames()[:-1]


def client_totals(companies: DataFrame, shipments: DataFrame, balances: DataFrame, clients: DataFrame,
                  start: str = C.COHORT_START) -> DataFrame:
    """First-year billing totals of the given clients only (the batch job restricted by a semi join)."""
    ships = shipments.join(clients, "client_id", "left_semi")
    anchors = C.cohort_anchors(companies, ships, start)
    fy = C.first_year_shipments(anchors, ships)
    return C.first_year_billing(fy, balances).select(*RESULT_COLUMNS)


def _process(companies_path: str, state: str, result_path: str, start: str):
    ship_path, bal_path = f"{state}/shipments", f"{state}/balances"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_ships = batch.where(F.col("_kind") == "shipment").select("s.*")
        new_bals = batch.where(F.col("_kind") == "balance").select("b.*")
        append_batch(new_ships, ship_path, batch_id)
        append_batch(new_bals, bal_path, batch_id)
        ships = read_batches(spark, ship_path, SCHEMAS["shipments"]).drop("_batch_id")
        bals = read_batches(spark, bal_path, SCHEMAS["balances"]).drop("_batch_id")
        touched = new_ships.select("client_id").unionByName(
            new_bals.select("shipment_id").join(ships.select("shipment_id", "client_id"), "shipment_id")
            .select("client_id")).distinct()
        companies = spark.read.schema(SCHEMAS["companies"]).parquet(companies_path)
        fresh = client_totals(companies, ships, bals, touched, start).withColumn("present", F.lit(True))
        gone = touched.join(fresh.select("client_id"), "client_id", "left_anti").select(
            "client_id", *[F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in RESULT_COLUMNS[1:]],
            F.lit(False).alias("present"))
        append_batch(fresh.unionByName(gone), result_path, batch_id)

    return run


def current_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The upserted table: each client's latest row, clients without first-year billing left out."""
    log = read_batches(spark, result_path, RESULT_SCHEMA)
    latest = log.groupBy("client_id").agg(F.max_by(F.struct(*RESULT_COLUMNS[1:], "present"), "_batch_id").alias("r"))
    return latest.where(F.col("r.present")).select("client_id", *[F.col(f"r.{c}").alias(c) for c in RESULT_COLUMNS[1:]])


def start_first_year_revenue(spark: SparkSession, shipments_source: str, balances_source: str,
                             companies_path: str, state: str, result_path: str, checkpoint: str,
                             start: str = C.COHORT_START, max_files: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the job over Parquet files landing in the two source folders."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    ships = reader.schema(SCHEMAS["shipments"]).parquet(shipments_source)
    bals = reader.schema(SCHEMAS["balances"]).parquet(balances_source)
    s_struct = F.struct(*[F.col(c) for c in SCHEMAS["shipments"].fieldNames()]).alias("s")
    b_struct = F.struct(*[F.col(c) for c in SCHEMAS["balances"].fieldNames()]).alias("b")
    empty_b = F.lit(None).cast(SCHEMAS["balances"]).alias("b")
    empty_s = F.lit(None).cast(SCHEMAS["shipments"]).alias("s")
    both = ships.select(F.lit("shipment").alias("_kind"), s_struct, empty_b).unionByName(
        bals.select(F.lit("balance").alias("_kind"), empty_s, b_struct))
    writer = both.writeStream.foreachBatch(_process(companies_path, state, result_path, start)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
