"""Streaming jobs that enrich or score rows using state fitted before the stream starts.

Micro-batches use the same code as full tables, so results do not depend on batch boundaries.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame

from slotcast.models.settings import FULL_BUDGET, SINGLE_MODEL, Budget, TreeSettings
from slotcast.operators.encoding import build_smoothed_encoding
from slotcast.operators.imputation import Imputer, typical_values
from slotcast.operators.key_sets import GEO, GEO_SLOT, OVERALL
from slotcast.operators.key_statistics import KeyStatistics
from slotcast.operators.lags import PreviousDayHistory
from slotcast.operators.lookups import Enrichment, enrich
from slotcast.operators.readings import prepare_readings
from slotcast.plans.forecaster import Forecaster
from slotcast.session import run_concurrently
from slotcast.sources.batches import BatchTable
from slotcast.sources.folders import Folder
from slotcast.streaming.job import StreamJob


class _RowwiseServingJob(StreamJob):
    """Append one output row per input row. Fitted state is stored in ``<folder>/fitted``."""

    @property
    def _output(self) -> BatchTable:
        return BatchTable(self.folder / "output")

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Compute the output rows for a batch of input rows."""

    def plan(self, stream: DataFrame) -> DataFrame:
        if not (self.folder / "fitted").exists():
            raise FileNotFoundError(
                f"nothing is fitted in {self.folder.path}; call fit first"
            )
        return stream

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self._output.append(self.transform(batch_df), batch_no)

    def result(self) -> DataFrame:
        return self._output.read().drop("batch_no")


class FeatureServing(_RowwiseServingJob):
    """Enrich rows with imputed temperature, smoothed cell encodings and previous-day demand."""

    KEY_SETS = (GEO, GEO_SLOT, OVERALL)
    COLUMNS = ("row_id", "slot", "temperature", "geo_mean", "geo_slot_mean", "lag_0")

    def fit(self, train_df: DataFrame) -> FeatureServing:
        """Fit and save the statistics, unless a previous run already saved them."""
        train_df = prepare_readings(train_df)

        def fit_and_save(output_dir: Folder) -> None:
            fit_tasks = [
                lambda: Imputer.from_values(
                    typical_values(train_df, ["temperature"]), output_dir / "fills"
                ),
                lambda: KeyStatistics.fit(
                    train_df, self.KEY_SETS, folder=output_dir / "encodings"
                ),
                lambda: PreviousDayHistory.fit(
                    train_df, output_dir / "previous_day", rolling=False
                ),
            ]
            run_concurrently(output_dir.spark, fit_tasks)

        (self.folder / "fitted").publish(fit_and_save)
        return self

    @cached_property
    def _enrichments(self) -> list[Enrichment]:
        fitted_dir = (self.folder / "fitted").content()
        return [
            Imputer(fitted_dir / "fills").fixed_defaults(),
            build_smoothed_encoding(
                KeyStatistics(fitted_dir / "encodings", self.KEY_SETS)
            ),
            PreviousDayHistory(fitted_dir / "previous_day").lags(),
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        return enrich(prepare_readings(df), *self._enrichments).select(*self.COLUMNS)


class ModelServing(_RowwiseServingJob):
    """Score incoming rows with a saved `Forecaster`, producing ``log_score`` and ``demand``."""

    def fit(
        self,
        train_df: DataFrame,
        settings: TreeSettings = SINGLE_MODEL,
        budget: Budget = FULL_BUDGET,
        tune_rounds: bool = True,
    ) -> ModelServing:
        """Train and save the forecaster, unless a previous run already saved it."""
        fitted_dir = self.folder / "fitted"
        fits_dir = self.folder / "fits"
        Forecaster.train(train_df, fitted_dir, settings, budget, tune_rounds, fits_dir)
        return self

    @cached_property
    def forecaster(self) -> Forecaster:
        return Forecaster(self.folder / "fitted")

    def transform(self, df: DataFrame) -> DataFrame:
        return self.forecaster.score(df)
