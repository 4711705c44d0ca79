"""Replay stored logs as streams."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions import clock
from pedalgrid.operators.skew import repartition_if_small, choose_partition_count
from pedalgrid.session import setting
from pedalgrid.sources import tables
from pedalgrid.sources.folders import FileSystem, run_concurrently, materialize
from pedalgrid.sources.topics import read_folder_stream
from pedalgrid.streaming.service import Service


class Replay:
    """Splits logs into aligned, equal-length time periods and feeds them to ``streams`` one period at a time.

    Replayed data is retained in the service's ``folder``. A later replay into the same folder is incremental: the
    service resumes with only the rows added to the logs since then.
    """

    def __init__(self, folder: str, *logs: DataFrame, periods: int = 2, by: str = "ts"):
        spark = logs[0].sparkSession
        self._files = FileSystem(spark, folder)
        self._held = self._files.claim(folder, "_held")
        self._played = [f"{folder}/replayed/{index}" for index in range(len(logs))]
        self._waiting = list(range(periods))
        self._tasks = choose_partition_count(*logs)

        logs = list(map(self._unplayed, logs, self._played))
        start, end = tables.get_time_range(
            reduce(DataFrame.union, (log.select(F.col(by).alias("ts")) for log in logs))
        )
        period_micros = (end - start) // periods + 1
        self._last_period_from = start + (periods - 1) * period_micros
        period = F.call_function(
            "div", clock.to_epoch_micros(by) - start, F.lit(period_micros)
        )
        writers = [
            repartition_if_small(log, by)
            .withColumn("period", period)
            .write.partitionBy("period")
            for log in logs
        ]
        run_concurrently(
            *(
                partial(writer.parquet, f"{self._held}/{index}")
                for index, writer in enumerate(writers)
            )
        )
        self.streams = [
            read_folder_stream(spark, replay_dir, log.schema)
            for replay_dir, log in zip(self._played, logs)
        ]

    @classmethod
    def of_tables(
        cls, service: Service, data_dir: str, *table_names: str, **options
    ) -> "Replay":
        return cls(
            service.folder,
            *(tables.read(service.spark, data_dir, name) for name in table_names),
            **options,
        )

    def play_next(self, service: Service) -> None:
        """Move each log's next period into its stream's source directory and run the service on it."""
        period = self._waiting.pop(0)
        for index, replay_dir in enumerate(self._played):
            if self._files.exists(
                staging_dir := f"{self._held}/{index}/period={period}"
            ):
                self._files.move(staging_dir, self._files.claim(replay_dir, "period"))
        self.catch_up(service)

    def catch_up(self, service: Service) -> None:
        """Run the service on all data currently available in the streams."""
        with setting(service.spark, "spark.sql.shuffle.partitions", str(self._tasks)):
            service.catch_up(*self.streams)

    def run(self, service: Service) -> None:
        """Replay the remaining periods, stopping and resuming the service between them, then flush the service."""
        service.last_batch_from = self._last_period_from
        while self._waiting:
            self.play_next(service)
        service.finish()
        self._files.discard(self._held)

    def _unplayed(self, log: DataFrame, folder: str) -> DataFrame:
        paths = self._files.glob(f"{folder}/*")
        return (
            materialize(
                log.exceptAll(log.sparkSession.read.schema(log.schema).parquet(*paths))
            )
            if paths
            else log
        )


def replay(service: Service, data_dir: str, *table_names: str, **options) -> None:
    """Replay the given tables through a service to completion."""
    Replay.of_tables(service, data_dir, *table_names, **options).run(service)
