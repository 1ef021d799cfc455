"""Structured Streaming versions of the store's continuous jobs.

Each job reads a folder of Parquet files as a stream (files in arrival
order), joins the static store tables, and writes through ``foreachBatch``
into folders named by batch id. Spark's checkpoint keeps the source
progress; because a batch always rewrites its own folders, a batch that is
run again after a stop leaves the same data, so nothing is counted or
admitted twice. ``run_available`` processes everything that has arrived and
stops, so the same call resumes a stopped job. As every batch also reads the
static tables, all files that wait make one batch unless a limit is given.

* ``stream_vat_by_quarter``: every batch keeps its lines that no earlier batch
  had and adds their VAT to the last report, which it writes as a new version.
* ``stream_price_history``: per-product state (last price, last applied
  change) in ``applyInPandasWithState``; each batch's changes of a product
  are applied in request-id order and a change older than the last applied
  one is 'late'.
* ``stream_admit_sale_lines``: sale order is event order, and lines arrive
  long after later-dated ones, so a line can only be admitted once no
  earlier line can still come. Lines wait in a pending table until the
  watermark (latest sale seen minus ``lateness``) or the end of input passes
  them; due lines are admitted in sale order by the batch admission, from the
  stock the previous batch left, which is kept as a versioned state table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.columns import ts_lit
from shopfloor.functions.tasks import price_change_fold, price_change_state
from shopfloor.operators import admission, tax
from shopfloor.operators.tax import LINE_KEY
from shopfloor.plans.outputs import materializer, path_exists
from shopfloor.sources.tables import SCHEMAS, Store


def read_stream(spark: SparkSession, source_dir: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A store table arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_available(writer) -> None:
    """Start ``writer`` (a ``DataStreamWriter``), process all input present
    now, and wait for it to stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _versions(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Batch ids of the complete ``prefix=<id>`` subfolders of ``folder``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix + "=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


# --- quarterly VAT --------------------------------------------------------------

def stream_vat_by_quarter(spark: SparkSession, source_dir: str, data_dir: str,
                          checkpoint: str, output: str, files_per_batch: int | None = None) -> None:
    """Keep the quarterly VAT report current as receipt lines arrive in
    ``source_dir``; static tables come from ``data_dir``. Each batch writes
    its new lines as ``output/lines/batch=<batch id>`` and the full report as
    ``output/v=<batch id>``."""
    s = Store(spark, data_dir)
    vat = tax.product_vat(s.products, s.categories, s.vat_rates)

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new, kept = batch.select(*LINE_KEY), f"{output}/lines/batch={batch_id}"
        earlier = [i for i in _versions(session, f"{output}/lines", "batch") if i < batch_id]
        if earlier:
            new = new.join(session.read.parquet(*[f"{output}/lines/batch={i}" for i in earlier]), LINE_KEY, "left_anti")
        new.write.mode("overwrite").parquet(kept)
        report = tax.vat_by_quarter(s.receipts, session.read.schema(new.schema).parquet(kept), vat)
        if reports := [i for i in _versions(session, output, "v") if i < batch_id]:
            report = (report.unionByName(session.read.parquet(f"{output}/v={reports[-1]}")).groupBy("year", "quarter")
                      .agg(F.sum("vat_total").cast(tax.VAT_TOTAL).alias("vat_total")))
        report.coalesce(1).write.mode("overwrite").parquet(f"{output}/v={batch_id}")

    lines = read_stream(spark, source_dir, "receipt_lines", files_per_batch)
    run_available(lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))


def latest_report(spark: SparkSession, output: str) -> DataFrame:
    versions = _versions(spark, output, "v")
    if not versions:
        raise FileNotFoundError(f"no report written under {output}")
    return spark.read.parquet(f"{output}/v={versions[-1]}")


# --- price changes ---------------------------------------------------------------

PRICE_OUTPUT = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("logged_until", T.TimestampNTZType()),
    T.StructField("logged_price", T.DecimalType(12, 2)),
])
PRICE_STATE = T.StructType([
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("last_at", T.TimestampNTZType()),
    T.StructField("last_id", T.LongType()),
    T.StructField("last_key", T.TimestampNTZType()),
])


def _price_calls(requests: DataFrame, s: Store) -> DataFrame:
    """The 'set_price' calls among ``requests`` with the product's current price and whether the history key is already taken."""
    known = s.products.select(F.col("barcode").alias("product_id"),
                              F.col("current_price").cast("decimal(12,2)").alias("current_price"),
                              F.lit(True).alias("known"))
    taken = (s.price_history.select("product_id", F.col("valid_until").alias("until"))
             .distinct().withColumn("taken", F.lit(True)))
    return (requests.filter(F.col("action") == "set_price")
            .select("request_id", "requested_at", "product_id", "amount")
            .withColumn("until", F.col("requested_at") - F.expr("INTERVAL 1 DAY"))
            .join(known, "product_id", "left")
            .join(taken, ["product_id", "until"], "left")
            .select("request_id", "requested_at", "product_id", "amount", "until",
                    "current_price", F.coalesce("known", F.lit(False)).alias("known"),
                    F.coalesce("taken", F.lit(False)).alias("taken")))


def _publish_prices(spark: SparkSession, output: str, statuses: DataFrame, batch_id: int) -> None:
    path = f"{output}/status/batch={batch_id}"
    statuses.write.mode("overwrite").parquet(path)
    done = spark.read.parquet(path)
    (done.filter(F.col("logged_until").isNotNull())
     .select("product_id", F.col("logged_until").alias("valid_until"),
             F.col("logged_price").alias("price"))
     .write.mode("overwrite").parquet(f"{output}/price_history/batch={batch_id}"))


def stream_price_history(spark: SparkSession, source_dir: str, data_dir: str,
                         checkpoint: str, output: str, files_per_batch: int | None = None,
                         hold: bool = False) -> None:
    """Apply 'set_price' calls arriving in ``source_dir`` with state per
    product. Writes each batch's statuses to ``output/status/batch=<id>`` and
    its logged rows to ``output/price_history/batch=<id>``.

    A product's calls are applied in request-id order within each batch, so
    the result equals "every call in request-id order" when calls arrive in
    id order. With ``hold`` the calls are only parked
    (``output/pending/batch=<id>``) and :func:`finish_price_history` applies
    them all at the end of input, which is exact for any arrival order.
    """
    s = Store(spark, data_dir)
    requests = read_stream(spark, source_dir, "requests", files_per_batch)
    if hold:
        def park(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{output}/pending/batch={batch_id}")

        run_available(_price_calls(requests, s).writeStream.foreachBatch(park)
                      .option("checkpointLocation", checkpoint))
        return
    results = _price_calls(requests.filter("action = 'set_price'").dropDuplicates(["request_id"]), s).groupBy("product_id").applyInPandasWithState(
        price_change_state, PRICE_OUTPUT, PRICE_STATE, "append", "NoTimeout")
    run_available(results.writeStream.outputMode("append")
                  .foreachBatch(lambda batch, batch_id: _publish_prices(spark, output, batch,
                                                                        batch_id))
                  .option("checkpointLocation", checkpoint))


def finish_price_history(spark: SparkSession, output: str) -> None:
    """End of input for a held price stream: apply every parked call per
    product in request-id order (calls parked twice count once). Done once;
    a repeated call changes nothing.

    The calls are sorted by product and request id and folded over Arrow
    batches with one state per product, so a product's calls are streamed
    through one task, never held together in memory.
    """
    if path_exists(spark, f"{output}/status/batch={FINAL_BATCH}/_SUCCESS"):
        return
    ids = _versions(spark, f"{output}/pending", "batch")
    if not ids:
        return
    parked = (spark.read.parquet(*[f"{output}/pending/batch={i}" for i in ids])
              .dropDuplicates(["request_id"]))
    statuses = (parked.repartition("product_id")
                .sortWithinPartitions("product_id", "request_id")
                .mapInPandas(price_change_fold, PRICE_OUTPUT))
    _publish_prices(spark, output, statuses, FINAL_BATCH)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All complete ``batch=<id>`` folders under ``folder`` as one table."""
    ids = _versions(spark, folder, "batch")
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/batch={i}" for i in ids])


# --- stock admission ----------------------------------------------------------------

STATUS_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.LongType()), T.StructField("line", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("quantity", T.DecimalType(12, 3)),
    T.StructField("status", T.StringType()),
])
PENDING_SCHEMA = T.StructType([
    *SCHEMAS["receipt_lines"].fields,
    T.StructField("ordered_at", T.TimestampNTZType()),
])
FINAL_BATCH = 1 << 40


class StreamAdmission:
    """Streaming stock admission over the folder layout:

    ``state/v=<id>``  stock per product after batch ``id`` (products table);
    ``mark/v=<id>``   one row: latest sale time seen, admitted-up-to time;
    ``pending/batch=<id>`` lines that arrived in batch ``id``, those of unknown
    receipts without a sale time;
    ``status/batch=<id>``  statuses decided in batch ``id``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str,
                 lateness: dt.timedelta | None = None, max_rounds: int | None = None):
        self.spark, self.root, self.lateness = spark, root.rstrip("/"), lateness
        self.store = Store(spark, data_dir)
        self.max_rounds = max_rounds

    def _previous(self, batch_id: int):
        """Stock and marks left by the latest complete batch before this one.
        Marks are written every batch; stock only when lines were admitted."""
        marks = [i for i in _versions(self.spark, f"{self.root}/mark", "v") if i < batch_id]
        states = [i for i in _versions(self.spark, f"{self.root}/state", "v") if i < batch_id]
        seen = upto = None
        if marks:
            mark = self.spark.read.parquet(f"{self.root}/mark/v={marks[-1]}").first()
            seen, upto = mark["seen"], mark["upto"]
        stock = (self.spark.read.parquet(f"{self.root}/state/v={states[-1]}") if states
                 else self.store.products)
        return stock, seen, upto

    def _mark(self, batch_id: int, seen, upto) -> None:
        from shopfloor.plans.outputs import write

        mark = self.spark.createDataFrame([(seen, upto)], "seen timestamp_ntz, upto timestamp_ntz")
        write(mark.coalesce(1), f"{self.root}/mark/v={batch_id}")

    def _admit(self, batch_id: int, due: DataFrame, unknown: DataFrame,
               stock: DataFrame) -> None:
        """Decide the due lines of known receipts against ``stock`` and tag
        lines of unknown receipts (they use no stock), skipping lines already
        decided in earlier batches; one status folder per batch."""
        from shopfloor.plans.outputs import write

        earlier = [i for i in _versions(self.spark, f"{self.root}/status", "batch") if i < batch_id]

        def fresh(lines: DataFrame) -> DataFrame:
            if earlier:
                decided = self.spark.read.schema(STATUS_SCHEMA).parquet(*[f"{self.root}/status/batch={i}" for i in earlier])
                lines = lines.join(decided.select(*LINE_KEY), LINE_KEY, "left_anti")
            return lines.dropDuplicates(LINE_KEY)

        orphans = fresh(unknown.select(*LINE_KEY)).select(
            "receipt_id", "line", "product_id", "quantity", F.lit("unknown_receipt").alias("status"))

        def keep(statuses: DataFrame) -> DataFrame:
            return self.spark.read.parquet(write(statuses, f"{self.root}/status/batch={batch_id}"))

        if not due.isEmpty():
            lines = admission.with_stock(fresh(due.select(*LINE_KEY, "ordered_at")).withColumn("_receipt", F.lit(True)), stock)
            result = admission.decide_sale_lines(
                lines, stock, max_rounds=self.max_rounds,
                materialize=materializer(self.spark, f"{self.root}/work/batch={batch_id}"),
                keep=lambda df: keep(df.unionByName(orphans)))
            write(result.products, f"{self.root}/state/v={batch_id}")
        elif not unknown.isEmpty():
            keep(orphans)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: park its lines, then admit the lines now due."""
        from shopfloor.plans.outputs import write

        stock, seen, upto = self._previous(batch_id)
        rec = self.store.receipts.select(F.col("id").alias("receipt_id"), "ordered_at")
        arrived = batch.select(*LINE_KEY).join(rec, "receipt_id", "left")
        this_batch = self.spark.read.schema(PENDING_SCHEMA).parquet(
            write(arrived, f"{self.root}/pending/batch={batch_id}"))
        newest = this_batch.agg(F.max("ordered_at")).first()[0]
        seen = max([t for t in (seen, newest) if t is not None], default=None)
        new_upto = upto
        if self.lateness is not None and seen is not None:
            new_upto = max([t for t in (upto, seen - self.lateness) if t is not None])
        pending = read_batches(self.spark, f"{self.root}/pending", PENDING_SCHEMA)
        if new_upto is None:
            due_known = pending.limit(0)
        elif upto is None:
            due_known = pending.filter(F.col("ordered_at") <= ts_lit(new_upto))
        else:
            due_known = pending.filter((F.col("ordered_at") <= ts_lit(new_upto))
                                       & (F.col("ordered_at") > ts_lit(upto)))
        # Lines that arrive behind the admitted-up-to time are taken in the next
        # admission, against the stock left then.
        late = (this_batch.limit(0) if upto is None
                else this_batch.filter(F.col("ordered_at") <= ts_lit(upto)))
        unknown = this_batch.filter(F.col("ordered_at").isNull())
        self._admit(batch_id, due_known.unionByName(late), unknown, stock)
        self._mark(batch_id, seen, new_upto)

    def finish(self) -> None:
        """End of input: admit every line still pending. Done once; a repeated
        call changes nothing."""
        if path_exists(self.spark, f"{self.root}/mark/v={FINAL_BATCH}/_SUCCESS"):
            return
        stock, seen, upto = self._previous(FINAL_BATCH)
        pending = read_batches(self.spark, f"{self.root}/pending", PENDING_SCHEMA)
        due = pending.filter(F.col("ordered_at").isNotNull() if upto is None else F.col("ordered_at") > ts_lit(upto))
        self._admit(FINAL_BATCH, due, due.limit(0), stock)
        self._mark(FINAL_BATCH, seen, seen)

    def statuses(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/status", STATUS_SCHEMA)


def stream_admit_sale_lines(spark: SparkSession, source_dir: str, data_dir: str, root: str,
                            lateness: dt.timedelta | None = None, files_per_batch: int | None = None,
                            finish: bool = True) -> StreamAdmission:
    """Admit receipt lines arriving in ``source_dir`` against shelf stock in
    sale order. With ``lateness`` set, lines older than the latest sale seen
    minus ``lateness`` are admitted as batches arrive; the rest wait for
    ``finish``, which marks the end of input. Returns the job handle."""
    job = StreamAdmission(spark, data_dir, root, lateness)
    lines = read_stream(spark, source_dir, "receipt_lines", files_per_batch)
    run_available(lines.writeStream.foreachBatch(job.process)
                  .option("checkpointLocation", f"{root}/checkpoint"))
    if finish:
        job.finish()
    return job
