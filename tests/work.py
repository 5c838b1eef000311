"""Collect job metrics from the Spark event log, using a dedicated session in a separate process."""

import json
import multiprocessing
from collections import defaultdict
from collections.abc import Callable, Mapping
from concurrent.futures import ProcessPoolExecutor
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from reelfit.session import build_session

Scenario = Callable[[SparkSession, Path], None]


@dataclass
class ScenarioMetrics:
    """A scenario's Spark job count, shuffle bytes written, and per-task scan and shuffle row counts by stage ID."""

    n_jobs: int = 0
    bytes_shuffled: int = 0
    scanned: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))
    shuffled: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))

    @property
    def rows_scanned(self) -> int:
        """Total number of rows read from Parquet files."""
        return sum(map(sum, self.scanned.values()))

    @property
    def rows_shuffled(self) -> int:
        """Total number of rows read from shuffles."""
        return sum(map(sum, self.shuffled.values()))


def measure(
    scenarios: Mapping[str, Scenario], folder: Path
) -> dict[str, ScenarioMetrics]:
    """Run the scenarios sequentially, each with its own directory, and return their metrics by name."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(_run_scenarios, scenarios, folder).result()
    (event_log,) = (folder / "events").glob("local-*")
    metrics_by_scenario = {}
    metrics = ScenarioMetrics()
    scan_stage_ids = set()
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            if name := event["Properties"].get("scenario.next"):
                metrics = metrics_by_scenario[name] = ScenarioMetrics(n_jobs=-1)
            metrics.n_jobs += 1
        elif event["Event"] == "SparkListenerStageSubmitted":
            if any(
                rdd["Name"] == "FileScanRDD" for rdd in event["Stage Info"]["RDD Info"]
            ):
                scan_stage_ids.add(event["Stage Info"]["Stage ID"])
        elif event["Event"] == "SparkListenerTaskEnd" and (
            task_metrics := event.get("Task Metrics")
        ):
            if event["Stage ID"] in scan_stage_ids:
                metrics.scanned[event["Stage ID"]].append(
                    task_metrics["Input Metrics"]["Records Read"]
                )
            metrics.shuffled[event["Stage ID"]].append(
                task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
            metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
    return metrics_by_scenario


def _run_scenarios(scenarios: Mapping[str, Scenario], folder: Path) -> None:
    (folder / "events").mkdir()
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": (folder / "events").as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.checkpoint.dir": str(folder / "scratch"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
    }
    spark = build_session("local[4]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    for name, scenario in scenarios.items():
        # Run a tagged job to mark where this scenario starts in the event log.
        spark.sparkContext.setLocalProperty("scenario.next", name)
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty("scenario.next", None)
        scenario(spark.newSession(), folder / name)
    spark.stop()
