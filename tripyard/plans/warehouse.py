"""The modelled warehouse: raw tables in, staging views, core tables and marts out.

:class:`Warehouse` reads the raw tables of one data folder and builds each model as a
lazy plan; ``publish_*`` methods store them under the ``staging`` and ``core`` schemas
in the shared folder.  Jobs in :mod:`tripyard.plans.jobs` call these.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import quality
from tripyard.plans import facts as facts_mod
from tripyard.plans import marts, staging
from tripyard.session import configure, ensure_checkpoint_dir, fresh_dir, shared_dir
from tripyard.sinks.files import materialize, publish_view, schema_location
from tripyard.sources.files import read_table


class PublicationBlocked(RuntimeError):
    """An error-severity data check failed, so the model was not published."""


def folder_tag(data_dir: str) -> str:
    """Short stable tag of a data folder, so two folders never share published tables."""
    return hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:8]


class Warehouse:
    """Models over the raw trip tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, core: str | None = None, stage: str | None = None):
        self.spark = configure(spark)
        ensure_checkpoint_dir(spark)
        self.data_dir = data_dir
        tag = folder_tag(data_dir)
        self.root = shared_dir(spark, "warehouse")
        self.core = schema_location(spark, self.root, core or f"core_{tag}")
        self.stage = stage or f"staging_{tag}"

    # raw tables
    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # staging models
    def stage_green(self) -> DataFrame:
        return staging.stage_trips(self.raw("green_trips"), "green")

    def stage_yellow(self) -> DataFrame:
        return staging.stage_trips(self.raw("yellow_trips"), "yellow")

    def stage_fhv(self) -> DataFrame:
        return staging.stage_fhv(self.raw("fhv_trips"))

    def zones(self) -> DataFrame:
        return staging.zone_dimension(self.raw("taxi_zones"))

    # core models
    def trip_facts(self, green: DataFrame | None = None, yellow: DataFrame | None = None) -> DataFrame:
        return facts_mod.trip_facts(
            green if green is not None else self.stage_green(),
            yellow if yellow is not None else self.stage_yellow(),
            self.zones(),
        )

    def fhv_facts(self, fhv: DataFrame | None = None) -> DataFrame:
        return facts_mod.fhv_facts(fhv if fhv is not None else self.stage_fhv(), self.zones())

    # publication
    def table_name(self, model: str) -> str:
        return f"{self.core}.{model}"

    def publish_core(self, model: str, df: DataFrame) -> DataFrame:
        return materialize(df, model, "table", "core", self.core, self.stage)

    def publish_staging(self, model: str, df: DataFrame) -> DataFrame:
        return materialize(df, model, "view", "staging", self.core, self.stage)

    def publish_revenue_mart(self, mart: DataFrame) -> DataFrame:
        """Publish the monthly zone revenue mart unless its error check fails.

        The mart is checkpointed first (it is small: zones x months x services), so the
        check and the write read the same rows without recomputing the facts.
        """
        stored = mart.checkpoint(eager=True)
        failures = quality.count_null(stored, "revenue_monthly_total_amount")
        if failures > 0:
            raise PublicationBlocked(f"revenue_monthly_total_amount is null in {failures} rows")
        return self.publish_core("monthly_zone_revenue", stored)

    def quality_report(self, green: DataFrame | None = None, mart: DataFrame | None = None) -> DataFrame:
        green = green if green is not None else self._written(self.stage_green())
        if mart is None:
            mart = marts.monthly_zone_revenue(self.trip_facts(green=green))
        return quality.staging_report(green, self.raw("taxi_zones"), mart)

    def _written(self, staged: DataFrame) -> DataFrame:
        path = fresh_dir(self.spark, "staged")
        staged.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def build(self, as_of: str | None = None) -> DataFrame:
        """Build every model in dependency order and report each published model's rows.

        Staged trips are written to the shared folder, as they feed the facts, the checks and
        the counts, so the dedupe runs once per service even if an executor is lost.  The marts are only published when the
        error-severity checks pass.
        """
        spark = self.spark
        report: list[tuple[str, str, str, int]] = []
        green = self._written(self.stage_green())
        yellow = self._written(self.stage_yellow())
        fhv = self.stage_fhv()
        for model, df in (("stage_green_trips", green), ("stage_yellow_trips", yellow), ("stage_fhv_trips", fhv)):
            view = self.publish_staging(model, df)
            report.append((model, "staging", "view", view.count()))
        zones = self.publish_core("zone_dimension", self.zones())
        report.append(("zone_dimension", "core", "table", zones.count()))
        facts = self.publish_core("trip_facts", facts_mod.trip_facts(green, yellow, zones))
        report.append(("trip_facts", "core", "table", facts.count()))
        fhv_facts = self.publish_core("fhv_trip_facts", facts_mod.fhv_facts(fhv, zones))
        report.append(("fhv_trip_facts", "core", "table", fhv_facts.count()))

        checks = quality.staging_report(green, self.raw("taxi_zones"), marts.monthly_zone_revenue(facts))
        blocking = checks.where(F.col("status") == "fail").count()
        if blocking:
            raise PublicationBlocked("an error-severity check failed; marts were not published")

        revenue = self.publish_revenue_mart(marts.monthly_zone_revenue(facts))
        report.append(("monthly_zone_revenue", "core", "table", revenue.count()))
        for model, df in (
            ("quarterly_revenue_growth", marts.quarterly_revenue_growth(facts)),
            ("monthly_fare_percentiles", marts.monthly_fare_percentiles(facts)),
            ("fhv_route_duration_p90", marts.route_duration_p90(fhv_facts)),
        ):
            table = self.publish_core(model, df)
            report.append((model, "core", "table", table.count()))
        recent = self.spark.table(publish_view(marts.recent_trips(facts, as_of=as_of), self.core, "recent_trips"))
        report.append(("recent_trips", "core", "view", recent.count()))
        return spark.createDataFrame(report, "model string, layer string, kind string, rows bigint")
