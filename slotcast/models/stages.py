"""Resumable boosted-tree training with checkpointing and early stopping.

The root folder holds one subfolder per fit, named by a digest of the training data and of the
settings that affect its trees. A restart therefore finds its own checkpoints, and changed data
never reuses stale ones. Jobs that need the same rounds train them only once, even with different
stopping rules or round limits, provided those limits are whole numbers of forests.

    <fit>/round-00100/trees/         trees of rounds 1 to 100
    <fit>/round-00100/stage.json     their errors and the location of the residuals
    <fit>/round-00200/...
    <fit>/residuals-<id>/            each block's residuals as of the latest checkpoint

Checkpoints are published atomically. Each training stage starts from the previous checkpoint's
stored residuals, even if the fit was not interrupted, which also truncates the cached rows' lineage.
"""

from __future__ import annotations

import logging
import threading
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame

from slotcast.models import trees
from slotcast.models.boosting import Booster, TrainingData
from slotcast.models.settings import TreeSettings
from slotcast.models.stopping import PatienceRule, StoppingRule, should_stop
from slotcast.models.trees import TreeEnsemble
from slotcast.session import run_concurrently
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import create_scratch_folder

FORESTS_PER_STAGE = 5
# Each running fit caches its training data, so fits beyond this limit have to wait.
MAX_CONCURRENT_FITS = 10

_CHECKPOINT_PREFIX = "round-"
_FIT_SEMAPHORE = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)
_log = logging.getLogger("slotcast")


def fit(
    rows: TrainingData,
    settings: TreeSettings,
    fits: Folder | None = None,
    rule: StoppingRule | None = None,
    pause_after: int | None = None,
) -> Booster:
    """Start or resume a fit under the folder ``fits``. A finished fit is not retrained.

    Without validation rows, train exactly ``settings.max_rounds`` rounds. With them, stop early
    by ``rule`` (default: the settings' patience) and keep the rounds that the rule selects.
    With ``pause_after``, return all saved rounds at the first checkpoint that reaches that round.
    A fit that hit its round limit resumes under a higher one if both are whole numbers of forests.
    """
    if rule and not rows.n_held_out:
        raise ValueError("a stopping rule needs held-out rows")
    if rows.n_held_out and not rule:
        rule = PatienceRule(settings.patience)
    fits = fits or create_scratch_folder(rows.frame.sparkSession, "fits")
    fit_key = (
        rows.digest,
        rows.features,
        rows.n_partitions,
        _strip_stopping_settings(settings),
    )
    folder = fits.child_for("fit", fit_key)
    with folder.lock, _FIT_SEMAPHORE:
        manager = _CheckpointManager(
            rows, settings, rule, folder, _list_checkpoints(folder)
        )
        while not manager.is_finished() and manager.rounds < (
            pause_after or settings.max_rounds
        ):
            manager.add_stage()
        return manager.booster()


def _strip_stopping_settings(settings: TreeSettings) -> TreeSettings:
    """Zero out settings that do not affect trees. ``max_rounds`` does if it truncates a forest."""
    truncates_forest = settings.max_rounds % settings.forest_rounds
    return replace(
        settings, patience=0, max_rounds=settings.max_rounds if truncates_forest else 0
    )


@dataclass
class _Checkpoint:
    """The saved rounds of one training stage, ending at ``last_round``. Trees are loaded lazily.

    Only the latest checkpoint keeps its trees in memory (``grown``), to limit heap use in long fits.
    """

    folder: Folder
    last_round: int
    grown: TreeEnsemble | None = None

    @cached_property
    def facts(self) -> dict:
        return self.folder.read_json("stage.json")

    def model(self) -> TreeEnsemble:
        return self.grown or TreeEnsemble.load(self.folder / "trees")


def _list_checkpoints(folder: Folder) -> list[_Checkpoint]:
    names = (name for name in folder.names() if name.startswith(_CHECKPOINT_PREFIX))
    checkpoints = (
        _Checkpoint(
            (folder / name).content(), int(name.removeprefix(_CHECKPOINT_PREFIX))
        )
        for name in names
    )
    return sorted(checkpoints, key=lambda checkpoint: checkpoint.last_round)


@dataclass(frozen=True)
class _CheckpointManager:
    rows: TrainingData
    settings: TreeSettings
    rule: StoppingRule | None
    folder: Folder
    stages: list[_Checkpoint] = field(default_factory=list)

    @property
    def rounds(self) -> int:
        """The number of saved rounds, capped because a fit with a higher limit may have saved more."""
        return (
            min(self.stages[-1].last_round, self.settings.max_rounds)
            if self.stages
            else 0
        )

    @property
    def errors(self) -> list[float]:
        return [error for stage in self.stages for error in stage.facts["errors"]][
            : self.rounds
        ]

    def is_finished(self) -> bool:
        return self._ends(self.rounds, self.errors)

    def add_stage(self) -> None:
        """Boost up to `FORESTS_PER_STAGE` forests in sequence, then save a checkpoint."""
        residuals_df = self._residuals().read_table() if self.stages else None
        rounds = self.rounds
        previous_errors = self.errors
        forests = []
        val_errors = []
        binned = self.rows.binned(self.settings.max_bins)
        train_errors = []
        with binned.blocks(residuals_df) as dataset, ExitStack() as caches:
            caches.enter_context(dataset.cached())
            for _ in range(FORESTS_PER_STAGE):
                forest = trees.grow(dataset, self.settings, rounds, self.rows.n_groves)
                dataset = dataset.after(forest.trees, forest.treeWeights)
                # Computing the errors materializes the new cache before the old one is released.
                with caches.pop_all():
                    squared_errors = caches.enter_context(
                        dataset.cached()
                    ).squared_errors()
                train_errors += [
                    total / self.rows.n_rows for total, _ in squared_errors
                ]
                if self.rule:
                    val_errors += [
                        total / self.rows.n_held_out for _, total in squared_errors
                    ]
                forests.append(forest)
                rounds += forest.getNumTrees
                if self._ends(rounds, previous_errors + val_errors):
                    break
            metadata = {"errors": val_errors, "fit_errors": train_errors}
            self._save(trees.join(forests), rounds, metadata, dataset.residuals())

    def booster(self) -> Booster:
        val_errors, n_rounds = self.errors, self.rounds
        stopped_by = "limit" if self.is_finished() else "pause"
        if self.rule and self.is_finished():
            n_rounds = self.rule.kept_rounds(val_errors)
            stopped_by = (
                self.rule.name if should_stop(self.rule, val_errors) else stopped_by
            )
            val_errors = val_errors[: n_rounds + self.rule.waits]
        n_stages = 1 + sum(stage.last_round < n_rounds for stage in self.stages)
        models = run_concurrently(
            self.folder.spark, [stage.model for stage in self.stages[:n_stages]]
        )
        model = trees.join(models, n_rounds)
        train_errors = [
            error
            for stage in self.stages
            for error in stage.facts.get("fit_errors", ())
        ]
        # A checkpoint saved without training errors would misalign those of later checkpoints.
        is_complete = len(train_errors) == self.stages[-1].last_round
        errors_by_digest = (
            {self.rows.digest: train_errors[:n_rounds]} if is_complete else {}
        )
        return Booster(
            model,
            self.rows.features,
            self.rows.start,
            val_errors,
            stopped_by,
            errors_by_digest,
        )

    def _ends(self, rounds: int, errors: list[float]) -> bool:
        return rounds >= self.settings.max_rounds or should_stop(self.rule, errors)

    def _residuals(self) -> Folder:
        return self.folder / self.stages[-1].facts["residuals"]

    def _save(
        self, model: TreeEnsemble, last_round: int, metadata: dict, residuals: DataFrame
    ) -> None:
        residuals_folder = self.folder.new_child("residuals")

        def write_checkpoint(staging: Folder) -> None:
            model.save(staging / "trees")
            residuals_folder.write_table(residuals)
            staging.write_json(
                "stage.json", {**metadata, "residuals": residuals_folder.name}
            )

        published = (self.folder / f"{_CHECKPOINT_PREFIX}{last_round:05}").publish(
            write_checkpoint
        )
        if self.stages:
            self._residuals().discard()
            self.stages[-1].grown = None
        self.stages.append(_Checkpoint(published, last_round, model))
        _log.info("saved round %d of %s", last_round, self.folder.name)
