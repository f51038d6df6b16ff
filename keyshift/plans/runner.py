"""Running a migration into a target folder, stage by stage.

``MigrationRun`` runs stages in dependency order against a target held as
Parquet snapshots under ``target_root``:

* every table a stage writes becomes a new snapshot folder
  ``<table>/v<seq>-<id>``, and the next stage reads it back, so each stage's
  plan starts from materialized data rather than from the whole lineage;
* the reported rows of all stages are one table, ``rejects``, and their outcome
  counts another, ``report``, both kept as snapshots too;
* after each stage, a new version of the ``manifest`` records the current
  snapshots, the counts, the stages done and where a load stopped.  A later
  process that opens the folder goes on from the last version;
* a failing stage raises before anything of it becomes current, leaving every
  earlier snapshot intact, and a load that stops at a refused row ends the run;
* rerunning an appending stage replaces the rows it created before (the
  table restarts from its seed rows), so reruns never duplicate rows or
  change ids.

Nothing is overwritten in place: snapshots are only ever added.  One process at
a time may write to a target; a second one fails as it records its stage.  A
process that died while it recorded one leaves an unfinished version, which
later ones pass over.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.plans import stages as st
from keyshift.plans.compare import changed_rows
from keyshift.plans.target import SEED_IDS, TARGET_SCHEMAS, TARGET_TABLES, fresh_target
from keyshift.session import new_folder
from keyshift.sources.tables import load_source

REJECT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])
REPORT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("rows", T.LongType()),
])

MANIFEST_SCHEMA = """
    current map<string, string>, counts array<struct<stage: string, outcome: string, rows: bigint>>,
    stopped map<string, bigint>, history array<string>"""

# Tables whose rows other rows refer to by source id.
ENTITIES = ("hr_job", "hr_department", "hr_employee", "hr_contract")

# Stages whose results later stages read, for choosing what a rerun repeats.
DEPENDENTS: dict[str, tuple[str, ...]] = {
    "migrate_jobs": ("migrate_employees", "migrate_contracts"),
    "migrate_departments": ("migrate_employees", "relink_departments", "migrate_contracts"),
    "migrate_employees": (
        "relink_departments", "relink_employees", "migrate_emergency_contacts",
        "migrate_employee_references", "migrate_employee_photos", "migrate_employee_documents",
        "migrate_contracts",
    ),
    "migrate_contracts": ("migrate_contract_attachments",),
}


def default_target_root(spark: SparkSession) -> str:
    """A fresh folder for a target, under the cluster's shared checkpoint folder."""
    return new_folder(spark, "targets")


class MigrationRun:
    """One migration into ``target_root`` from ``source`` tables.

    A folder that already holds a target is opened as its last stage left it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: dict[str, DataFrame],
        target_root: str | None = None,
        cfg: st.MigrationConfig | None = None,
    ):
        self.spark = spark
        self.root = (target_root or default_target_root(spark)).rstrip("/")
        self.source = source
        self.cfg = cfg or st.MigrationConfig()
        self.seeds = fresh_target(spark)
        # Rows that a table restarts from when its load runs again.
        self.seed_ids = dict(SEED_IDS)
        self.version = 0
        self.current: dict[str, str] = {}
        self.counts: dict[str, dict[str, int]] = {}
        self.stopped_at: dict[str, int] = {}
        self.history: list[str] = []
        if target_root is not None:
            self._reopen()

    # ---------------------------------------------------------------- storage

    def _last_version(self) -> Row | None:
        """The manifest's last finished version."""
        schema = f"{MANIFEST_SCHEMA}, version int"
        try:
            return self.spark.read.schema(schema).json(f"{self.root}/manifest").orderBy(F.desc("version")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _reopen(self) -> None:
        """Take up the state that the manifest's last version holds, if there is one."""
        last = self._last_version()
        if last is not None:
            self.version = last.version
            self.current, self.stopped_at, self.history = dict(last.current), dict(last.stopped), list(last.history)
            for r in last.counts:
                self.counts.setdefault(r.stage, {})[r.outcome] = r.rows

    def _count_rows(self) -> list[tuple[str, str, int]]:
        stages = dict.fromkeys((*st.STAGE_ORDER, *self.counts))
        return [(s, o, n) for s in stages for o, n in self.counts.get(s, {}).items()]

    def _record(self) -> None:
        """Write the manifest's next version, after any that was left unfinished."""
        row = (self.current, self._count_rows(), self.stopped_at, self.history)
        content = self.spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1)
        opened = self.version
        while True:
            self.version += 1
            try:
                content.write.json(f"{self.root}/manifest/version={self.version:06d}")
                return
            except AnalysisException as e:
                if e.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                last = self._last_version()
                if last is not None and last.version > opened:
                    self.version = opened
                    raise

    def _write(self, df: DataFrame, table: str) -> str:
        # A process that died may have left a snapshot of this version behind.
        path = f"{self.root}/{table}/v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return path

    def table(self, name: str) -> DataFrame:
        """The current snapshot of one target table (its seed rows until a stage writes it)."""
        if name not in self.current:
            return self.seeds[name]
        return self.spark.read.schema(TARGET_SCHEMAS[name]).parquet(self.current[name])

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in TARGET_TABLES}

    # ---------------------------------------------------------------- running

    def run_stage(self, name: str, stage: Callable | None = None, resume: bool = False) -> st.StageResult:
        """Run one stage on the current target and make its snapshots current.

        ``stage`` is the function of a stage that isn't one of the thirteen.

        An appending stage starts from its table's seed rows, replacing what
        an earlier run of it created; a resumed load keeps the rows loaded
        before it stopped, and adds to their counts.  With ``catch_up`` in the
        configuration, rows loaded before keep their ids and take current values.
        """
        cfg = replace(self.cfg, resume=(resume or self.cfg.resume) and name in st.RESUMABLE)
        target = self.tables()
        appended = st.APPENDS.get(name)
        if appended is not None and not cfg.resume and not cfg.catch_up:
            target[appended] = target[appended].filter(F.col("id").isin(*self.seed_ids.get(appended, ())))
        result = (stage or st.STAGES[name])(self.source, target, cfg)
        written = {t: self._write(df, t) for t, df in result.tables.items()}
        if result.rejects is not None or name in self.history and "rejects" in self.current:
            rejects = self.rejects().filter(F.col("stage") != name)
            if result.rejects is not None:
                rejects = rejects.unionByName(result.rejects.distinct())
            written["rejects"] = self._write(rejects, "rejects")
        counts = {r.outcome: r.rows for r in result.outcomes().collect()}
        if cfg.resume:
            for kind, n in self.counts.get(name, {}).items():
                if kind not in ("selected", "dropped", "rejected"):
                    counts[kind] = counts.get(kind, 0) + n
        self.current |= written
        self.counts[name] = counts
        self.stopped_at.pop(name, None)
        if result.stopped_at is not None:
            self.stopped_at[name] = result.stopped_at
        self.history.append(name)
        self._record()
        return result

    def run(self, stages: Iterable[str] = st.STAGE_ORDER, resume: bool = False) -> MigrationRun:
        """Run ``stages`` in order, up to a load that stops at a refused row.

        With ``resume``, stages that an earlier run completed are left out and a
        load that stopped goes on after its last row.
        """
        for name in stages:
            stopped = name in self.stopped_at
            if resume and name in self.history and not stopped:
                continue
            self.run_stage(name, resume=resume and stopped)
            if name in self.stopped_at:
                break
        counts = self.spark.createDataFrame(self._count_rows(), REPORT_SCHEMA)
        self.current["report"] = self._write(counts.coalesce(1), "report")
        self._record()
        return self

    def rerun(self, stages: Iterable[str]) -> MigrationRun:
        """Run ``stages`` again, then every stage that reads their results, in order."""
        wanted = set(stages)
        grew = True
        while grew:
            extra = {d for s in wanted for d in DEPENDENTS.get(s, ())} - wanted
            grew = bool(extra)
            wanted |= extra
        return self.run([s for s in st.STAGE_ORDER if s in wanted])

    # ---------------------------------------------------------------- reports

    def sizes(self) -> DataFrame:
        """``(target_table, rows)`` for every target table, seed rows included."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(t).alias("target_table"), "rows"
            )
            for t in TARGET_TABLES
        ]
        return reduce(DataFrame.unionByName, parts)

    def report(self) -> DataFrame:
        """Outcome counts of the latest run of every stage, zero counts omitted."""
        return self.spark.createDataFrame([r for r in self._count_rows() if r[2]], REPORT_SCHEMA)

    def rejects(self) -> DataFrame:
        """Every row reported instead of loaded: stage, source table, source key, reason."""
        if "rejects" not in self.current:
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        return self.spark.read.schema(REJECT_SCHEMA).parquet(self.current["rejects"])


def open_run(spark: SparkSession, source_dir: str, target_root: str | None = None) -> MigrationRun:
    return MigrationRun(spark, load_source(spark, source_dir), target_root)


# ---------------------------------------------------------------------- jobs

def full_hr_migration(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Run all thirteen stages into a fresh target; return each target table's size."""
    return open_run(spark, source_dir, target_root).run().sizes()


def stage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per stage and outcome for one whole migration run."""
    return open_run(spark, source_dir).run().report()


def reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source row a whole run reported instead of loading, without personal data."""
    return open_run(spark, source_dir).run().rejects()


def reconcile(run: MigrationRun) -> DataFrame:
    """Per appending stage: selected, loaded, dropped, rejected, rows added and balance."""
    rep = run.report()
    wide = (
        rep.groupBy("stage")
        .pivot("outcome", ["selected", "loaded", "dropped", "rejected"])
        .agg(F.sum("rows"))
    )
    added = reduce(DataFrame.unionByName, [
        run.table(t).filter(~F.col("id").isin(*SEED_IDS.get(t, (-1,))))
        .agg(F.count(F.lit(1)).alias("target_rows"))
        .select(F.lit(s).alias("stage"), "target_rows")
        for s, t in st.APPENDS.items()
    ])
    j = added.join(wide, "stage", "left")
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("selected", "loaded", "dropped", "rejected")}
    j = j.withColumns(cols)
    return j.select(
        "stage", "selected", "loaded", "dropped", "rejected", F.col("target_rows").cast("long"),
        (F.col("selected") == F.col("loaded") + F.col("dropped") + F.col("rejected")).alias("balanced"),
    )


def reconcile_migration_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check, for every stage that creates rows, that scope = loaded + dropped + rejected."""
    return reconcile(open_run(spark, source_dir).run())


def rerun_stage_idempotent(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full run, then the loading stages and their dependents again: sizes stay the same."""
    run = open_run(spark, source_dir).run()
    run.rerun(["migrate_jobs", "migrate_departments", "migrate_employees", "migrate_contracts"])
    parts = []
    for t in TARGET_TABLES:
        df = run.table(t)
        distinct = (
            F.count_distinct(F.col("old_id")) if t in ENTITIES else F.lit(None)
        ).cast("long")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), distinct.alias("distinct_old_ids"))
                     .select(F.lit(t).alias("target_table"), "rows", "distinct_old_ids"))
    return reduce(DataFrame.unionByName, parts)


def catch_up(run: MigrationRun, source: dict[str, DataFrame]) -> DataFrame:
    """Bring the target of an earlier run up to date with ``source``, all tables in order.

    Rows loaded before keep their ids and take current values, links and photos
    included; others are added after them, so also the rows whose owner or
    contract came late.  Rows that left the source stay.  Catching up again
    changes nothing.  Returns, per target table, its rows before and after, how
    many were added, and how many earlier ones differ now.
    """
    before = run.tables()
    run.source, run.cfg = source, replace(run.cfg, catch_up=True)
    run.run()
    parts = []
    for t in TARGET_TABLES:
        rows_before = before[t].agg(F.count(F.lit(1))).scalar()
        rows_after = run.table(t).agg(F.count(F.lit(1))).scalar()
        parts.append(changed_rows(before[t], run.table(t)).agg(F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("changed")).select(
            F.lit(t).alias("target_table"), rows_before.alias("rows_before"), "added", "changed", rows_after.alias("rows_after")
        ))
    return reduce(DataFrame.unionByName, parts)


# The runs of a migration that is done step by step, each with its stages.
SEPARATE_RUNS: tuple[tuple[str, ...], ...] = (
    ("migrate_company", "migrate_company_partner", "migrate_jobs", "migrate_departments"),
    ("migrate_employees",),
    ("relink_departments", "relink_employees"),
    ("migrate_emergency_contacts", "migrate_employee_references"),
    ("migrate_employee_photos",),
    ("migrate_employee_documents",),
    ("migrate_contracts",),
    ("migrate_contract_attachments",),
)


def migrate_in_separate_runs(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Migrate step by step, each run opening the lasting target by its location alone.

    Per run and table that it writes: the rows before and after, and how many of
    them are new or differ from before.
    """
    root = target_root or default_target_root(spark)
    parts = []
    for number, stages in enumerate(SEPARATE_RUNS, 1):
        before = open_run(spark, source_dir, root).tables()
        run = open_run(spark, source_dir, root)
        written = dict.fromkeys(t for name in stages for t in run.run_stage(name).tables)
        for t in written:
            rows_before, changed = (df.agg(F.count(F.lit(1))).scalar() for df in (before[t], changed_rows(before[t], run.table(t))))
            parts.append(run.table(t).agg(F.count(F.lit(1)).alias("rows_after")).select(
                F.lit(number).alias("run"), F.lit(t).alias("target_table"), rows_before.alias("rows_before"), "rows_after",
                changed.alias("changed"),
            ))
    return reduce(DataFrame.unionByName, parts)


ORG_SETUP = ("migrate_company", "migrate_company_partner", "migrate_jobs", "migrate_departments")


def migrate_org_setup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company and partner updates, then job and department loads, as one job.

    Returns each of the four tables written with its size after the job and
    the rows the job changed.  A missing source partner fails the job before
    any table is loaded.
    """
    source = load_source(spark, source_dir)
    cfg = st.MigrationConfig()
    partner = source["res_partner"].filter(F.col("id") == F.lit(cfg.source_partner_id))
    if partner.limit(1).count() == 0:
        raise st.StageFailed("migrate_org_setup: source partner 1 does not exist")
    run = MigrationRun(spark, source, cfg=cfg).run(ORG_SETUP)
    tables = {"migrate_company": "res_company", "migrate_company_partner": "res_partner",
              "migrate_jobs": "hr_job", "migrate_departments": "hr_department"}
    loaded = run.report().filter(F.col("outcome") == "loaded").select(
        F.col("stage").alias("_stage"), F.col("rows").alias("changed")
    )
    names = spark.createDataFrame(list(tables.items()), "_stage string, target_table string")
    sizes = run.sizes().join(names, "target_table")
    return sizes.join(loaded, "_stage", "left").select(
        "target_table", "rows", F.coalesce("changed", F.lit(0)).cast("long").alias("changed")
    )


def migrate_employee_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load emergency contacts and referees of migrated employees in one job, with counts.

    Per target table: loaded (rows added), dropped (named rows whose employee
    was not migrated) and unnamed (rows skipped for a NULL name).
    """
    run = open_run(spark, source_dir).run(("migrate_jobs", "migrate_departments", "migrate_employees"))
    rows = []
    for stage in ("migrate_emergency_contacts", "migrate_employee_references"):
        result = run.run_stage(stage)
        loaded, dropped = (F.lit(run.counts[stage][kind]).cast("long") for kind in ("loaded", "dropped"))
        rows.append(result.extra["unnamed"].agg(F.count(F.lit(1)).alias("unnamed")).select(
            F.lit(st.APPENDS[stage]).alias("target_table"), loaded.alias("loaded"),
            dropped.alias("dropped"), "unnamed",
        ))
    return reduce(DataFrame.unionByName, rows)
