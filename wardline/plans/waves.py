"""Before-and-after views of a wave of newly landed visits, and the incremental
KPI refresh that applies a wave without recomputing untouched patients."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.rates import half_up_rate
from wardline.operators.enrich import enrich_visits
from wardline.operators.kpi import KPI_KEYS, kpi_aggregates, readmission_kpis
from wardline.operators.readmission import FLAG_COLUMNS, FLAG_INPUTS, flag_readmissions, readmission_flags
from wardline.operators.versions import latest_per_key
from wardline.plans.silver import diagnosis_dimension, hospital_dimension, patient_dimension, rebuild_fact
from wardline.schemas import typed_visits
from wardline.session import checkpoint_dir, store
from wardline.sources.landing import FEED_COLUMNS
from wardline.sources.tables import Feeds

# Landing day that splits the landed visits into two waves.
DEFAULT_CUT = "2025-01-01"


def _before(feeds: Feeds, cut: str) -> Feeds:
    """The feeds with only visit lines of files landing before ``cut``."""
    return feeds.visits_where(F.col("landing_day") < F.to_date(F.lit(cut)))


def _same(a: DataFrame, b: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return cond


def kpi_change_between_waves(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """KPI rows before and after the wave landing from ``cut``, side by side."""
    feeds = Feeds.read(spark, folder)
    before = readmission_kpis(readmission_flags(rebuild_fact(_before(feeds, cut), FLAG_INPUTS))).alias("b")
    after = readmission_kpis(readmission_flags(rebuild_fact(feeds, FLAG_INPUTS))).alias("a")
    joined = before.join(after, _same(before, after, KPI_KEYS), "full")
    keys = [F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in KPI_KEYS]
    return joined.select(
        *keys,
        F.coalesce(F.col("b.total_visits"), F.lit(0)).cast("long").alias("visits_before"),
        F.coalesce(F.col("a.total_visits"), F.lit(0)).cast("long").alias("visits_after"),
        F.col("b.readmission_rate").alias("rate_before"),
        F.col("a.readmission_rate").alias("rate_after"),
        (F.coalesce(F.col("a.total_readmissions"), F.lit(0)) - F.coalesce(F.col("b.total_readmissions"), F.lit(0)))
        .cast("long")
        .alias("readmissions_delta"),
    )


def late_visit_reflag(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Visits whose flag or gap changed once the wave from ``cut`` arrived."""
    feeds = Feeds.read(spark, folder)
    cols = ["visit_id", "patient_id", "is_readmission_30d", "days_since_last_visit"]
    before = readmission_flags(rebuild_fact(_before(feeds, cut), FLAG_INPUTS)).where(F.col("visit_id").isNotNull()).select(*cols)
    after = readmission_flags(rebuild_fact(feeds, FLAG_INPUTS)).where(F.col("visit_id").isNotNull()).select(*cols)
    j = before.alias("b").join(after.alias("a"), "visit_id")
    changed = (F.col("b.is_readmission_30d") != F.col("a.is_readmission_30d")) | ~F.col("b.days_since_last_visit").eqNullSafe(
        F.col("a.days_since_last_visit")
    )
    return j.where(changed).select(
        "visit_id",
        F.col("a.patient_id").alias("patient_id"),
        F.col("b.is_readmission_30d").alias("flag_before"),
        F.col("a.is_readmission_30d").alias("flag_after"),
        F.col("b.days_since_last_visit").alias("gap_before"),
        F.col("a.days_since_last_visit").alias("gap_after"),
    )


def _costed_kpis(flags: DataFrame) -> DataFrame:
    """KPI aggregates kept additive: counts, sums and the number of costed visits."""
    return flags.groupBy(*KPI_KEYS).agg(*kpi_aggregates())


def _finish(agg: DataFrame, stamp: Column) -> DataFrame:
    return agg.where(F.col("total_visits") > 0).select(
        *KPI_KEYS,
        "total_visits",
        "total_readmissions",
        half_up_rate("total_readmissions", "total_visits").alias("readmission_rate"),
        F.when(F.col("_costed") > 0, F.col("total_cost")).alias("total_cost"),
        F.when(F.col("_costed") > 0, F.col("total_cost").cast("double") / F.col("_costed")).alias("avg_cost"),
        stamp.alias("gold_load_timestamp"),
    )


def _of_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Rows of ``df`` whose patient (NULL included) is in ``patients``."""
    return df.join(patients, df["patient_id"].eqNullSafe(patients["patient_id"]), "left_semi")


_ADDITIVE = ["total_visits", "total_readmissions", "total_cost", "_costed"]


def _summed(parts: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("decimal(28,2)" if c == "total_cost" else "long").alias(c) for c in _ADDITIVE]
    return parts.groupBy(*KPI_KEYS).agg(*sums)


def apply_wave(
    fact: DataFrame, flags: DataFrame, kpi: DataFrame, wave_visits: DataFrame, target: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fact, flags and additive KPIs after newly landed, typed and enriched visits.

    The fact takes the wave by visit id (latest wins, NULL ids inserted). Only
    patients with a row in the wave, or whose replaced row belonged to them,
    are sequenced again. Their old flags are subtracted from the KPI groups
    they were in and their new ones added; groups left with no visits disappear.

    Only the rows of these patients and groups are written, to folders under
    ``target``. The results read all other rows from where they are stored, so
    the next wave can be applied to them.
    """
    wave = store(wave_visits, "visits", f"{target}/visits")
    ids = wave.where(F.col("visit_id").isNotNull()).select("visit_id").distinct()
    replaced = fact.join(ids, "visit_id", "left_semi")
    new_fact = fact.join(ids, "visit_id", "left_anti").unionByName(wave)

    touched = replaced.select("patient_id").unionByName(wave.select("patient_id")).distinct()
    touched = store(touched, "patients", f"{target}/patients")
    resequenced = flag_readmissions(_of_patients(new_fact, touched)).select(*flags.columns)
    resequenced = store(resequenced, "flags", f"{target}/flags")
    untouched = flags.join(touched, _same(flags, touched, ["patient_id"]), "left_anti")

    minus = _costed_kpis(_of_patients(flags, touched)).select(*KPI_KEYS, *[(-F.col(c)).alias(c) for c in _ADDITIVE])
    change = store(_summed(minus.unionByName(_costed_kpis(resequenced))), "kpi-changes", f"{target}/kpi-changes")
    affected = kpi.join(change, _same(kpi, change, KPI_KEYS), "left_semi").select(*KPI_KEYS, *_ADDITIVE)
    groups = store(_summed(affected.unionByName(change)).where("total_visits > 0"), "kpis", f"{target}/kpis")
    others = kpi.join(change, _same(kpi, change, KPI_KEYS), "left_anti").select(*KPI_KEYS, *_ADDITIVE)
    return new_fact, untouched.unionByName(resequenced), others.unionByName(groups)


def incremental_kpi_refresh(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """KPIs after applying the wave landing from ``cut`` incrementally to stored wave-one tables.

    Wave one's fact, flags and additive KPI aggregates are stored in the
    session's checkpoint folder; ``apply_wave`` then adds what wave two changes.
    """
    feeds = Feeds.read(spark, folder)
    base = f"{checkpoint_dir(spark)}/incremental-kpi-{uuid.uuid4().hex}"
    fact = store(rebuild_fact(_before(feeds, cut), FLAG_INPUTS), "fact", f"{base}/first/visits")
    flags = store(flag_readmissions(fact).select(*FLAG_COLUMNS), "flags", f"{base}/first/flags")
    kpi = store(_costed_kpis(flags), "kpis", f"{base}/first/kpis")

    wave = feeds.accepted("visit").where(F.col("landing_day") >= F.to_date(F.lit(cut)))
    latest = latest_per_key(wave, "visit_id", values=FEED_COLUMNS["visit"])
    enriched = enrich_visits(
        typed_visits(latest), patient_dimension(feeds), hospital_dimension(feeds), diagnosis_dimension(feeds)
    )
    _, _, kpi = apply_wave(fact, flags, kpi, enriched.select(*FLAG_INPUTS), f"{base}/second")
    return _finish(kpi, F.current_timestamp())
