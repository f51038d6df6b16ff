"""Migrating contracts and contract attachments continuously, as source rows arrive.

The source table arrives as files in a folder (an export that keeps
appending); Structured Streaming reads it in micro-batches, and each batch
runs the same translation as the batch stage against the static targets of
the earlier stages.

Exactly-once loading rests on two rules inside ``foreachBatch``:

* each micro-batch writes only its own folder ``batch=<id>`` of the sink and
  overwrites it, so a batch replayed after a failure replaces its own
  earlier, possibly partial, output instead of adding to it;
* rows whose key was already loaded (or reported) by an earlier batch are
  skipped by an anti-join on the sink, so a row that arrives twice in
  different batches loads once.

New ids continue after the highest id of the target table and of the earlier
batches, so they are unique.  Contracts that the target already holds are
skipped like those of an earlier batch.  No watermark is used: a row whose ``write_date`` is older than rows
already seen is still loaded, because lateness says nothing about validity
here.  The sink itself is the deduplication state, so the streaming state
store stays empty however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.functions.columns import base64_mime
from keyshift.operators.keys import build_id_map, remap
from keyshift.operators.load import assign_ids
from keyshift.operators.shape import filter_attachments, filter_company
from keyshift.plans import stages as st
from keyshift.plans.target import TARGET_SCHEMAS
from keyshift.plans.runner import REJECT_SCHEMA
from keyshift.session import materialize
from keyshift.sources.schemas import SOURCE_SCHEMAS


def _earlier(spark: SparkSession, folder: str, schema, batch_id: int) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote under ``folder`` (empty at first)."""
    try:
        df = spark.read.schema(schema.add("batch", "long")).option("basePath", folder).parquet(folder)
        return df.filter(F.col("batch") < F.lit(batch_id)).drop("batch")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _schema_copy(schema):
    from pyspark.sql.types import StructType

    return StructType.fromJson(schema.jsonValue())


def _highest(*tables: DataFrame) -> int:
    return max(df.agg(F.max("id")).first()[0] or 0 for df in tables)


def read_source_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A source table arriving as Parquet files under ``folder``, oldest file first.

    A batch takes all files that are there, or up to ``files_per_batch``.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_contracts(
    spark: SparkSession,
    contracts: DataFrame,
    source: dict[str, DataFrame],
    target: dict[str, DataFrame],
    sink: str,
    checkpoint: str,
    cfg: st.MigrationConfig | None = None,
) -> DataFrame:
    """Load streaming contracts into ``sink`` until the available input is consumed.

    ``contracts`` is a streaming DataFrame of source contract rows;
    ``source`` and ``target`` hold the static tables the translation reads.
    Returns the sink's rows (contract columns).  Restarting with the same
    ``checkpoint`` resumes where the last run stopped.
    """
    cfg = cfg or st.MigrationConfig()
    schema = TARGET_SCHEMAS["hr_contract"]

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = st.contract_load_rows({**source, "hr_contract": batch.dropDuplicates(["id"])}, target, cfg)
        earlier = _earlier(spark, sink, _schema_copy(schema), batch_id)
        done = earlier.select("old_id").unionByName(target["hr_contract"].select("old_id")).select(
            F.col("old_id").alias("_done"))
        fresh = rows.join(done, rows["old_id"] == done["_done"], "left_anti")
        numbered = assign_ids(fresh, ["old_id"], ["old_id"], start=_highest(earlier, target["hr_contract"]))
        out = numbered.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    query = (
        contracts.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{sink}/batch=*")


def stream_contract_attachments(
    spark: SparkSession,
    attachments: DataFrame,
    source: dict[str, DataFrame],
    target: dict[str, DataFrame],
    sink: str,
    rejects: str,
    checkpoint: str,
    cfg: st.MigrationConfig | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Carry streaming contract attachments into ``sink``; report problems into ``rejects``.

    Each attachment is treated as the batch stage treats it: an unreadable
    file is reported as 'missing_file', a missing contract as 'no_contract',
    and readable ones load with wrapped base64 content.  An attachment id
    already loaded or reported by an earlier batch is skipped, so copies
    arriving later load (or are reported) once.  Returns (loaded, reported).
    """
    cfg = cfg or st.MigrationConfig()
    out_schema = _schema_copy(TARGET_SCHEMAS["ir_attachment"])
    contracts = filter_company(source["hr_contract"], cfg.company_id).select(F.col("id").alias("_contract"))
    files = source["filestore"].select(F.col("store_fname").alias("_file"))
    content = source["filestore"].select(F.col("store_fname").alias("_cfile"), "content")
    contract_ids = build_id_map(target["hr_contract"], include_archived=True)

    def load(batch: DataFrame, batch_id: int) -> None:
        atts = filter_attachments(batch.dropDuplicates(["id"]), cfg.contract_model)
        scope = atts.join(contracts, atts["res_id"] == contracts["_contract"], "left_semi").select(
            F.col("id").alias("attachment_id"), "res_id", "name", "store_fname"
        )
        seen = _earlier(spark, sink, _schema_copy(out_schema), batch_id).select(
            F.col("old_id").alias("_seen"))
        seen = seen.unionByName(
            _earlier(spark, rejects, _schema_copy(REJECT_SCHEMA), batch_id).select(
                F.col("source_id").alias("_seen"))
        )
        scope = scope.join(seen, scope["attachment_id"] == seen["_seen"], "left_anti")
        checked = scope.join(files, scope["store_fname"] == files["_file"], "left")
        checked = remap(checked, "res_id", contract_ids, "reject", out_col="_new_res_id",
                        error_value="no_contract")
        reason = F.when(F.col("_file").isNull(), F.lit("missing_file")).otherwise(F.col("error"))
        # Classified once for both folders and the numbering.
        checked = materialize(checked.withColumn("_reason", reason), "classified")
        bad = checked.filter(F.col("_reason").isNotNull())
        st.reject_rows(bad, "migrate_contract_attachments", "ir_attachment", F.col("attachment_id"),
                       F.col("_reason")).write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}")
        good = checked.filter(F.col("_reason").isNull())
        earlier = _earlier(spark, sink, _schema_copy(out_schema), batch_id)
        numbered = assign_ids(good, ["res_id", "attachment_id"], ["attachment_id"],
                              start=_highest(earlier, target["ir_attachment"]))
        out = numbered.join(content, numbered["store_fname"] == content["_cfile"]).select(
            "id", F.col("_new_res_id").alias("res_id"), F.lit(cfg.contract_model).alias("res_model"),
            "name", base64_mime(F.col("content")).alias("datas"), F.col("attachment_id").alias("old_id"),
        )
        out.select(*[F.col(f.name).cast(f.dataType) for f in out_schema.fields]).write.mode(
            "overwrite").parquet(f"{sink}/batch={batch_id}")

    query = (
        attachments.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    loaded = spark.read.schema(out_schema).parquet(f"{sink}/batch=*")
    reported = spark.read.schema(REJECT_SCHEMA).parquet(f"{rejects}/batch=*")
    return loaded, reported
