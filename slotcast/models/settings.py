"""Hyperparameters and training budgets for the boosted-tree models."""

from __future__ import annotations

from dataclasses import dataclass, replace

from slotcast.functions.clock import SLOTS_PER_DAY

# Maximum depth to which a tree is grown.
MAX_TREE_DEPTH = 30
# Rows per block, the batch that a task routes through its trees at a time.
PARTITION_ROWS = 100_000
FOREST_STEP = 0.4


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of one squared-error boosted-tree model.

    ``share`` is the subsampling rate for both rows and features. The default ``max_bins`` is the
    smallest value that lets a split separate any two time slots.

    On a cluster, passes over the data dominate the cost of boosting, and a round with a small
    learning rate barely changes the residuals. Rounds are therefore grown in parallel, as a forest,
    as long as their learning rates sum to at most ``forest_step``. With 0, boosting is sequential:
    every tree is fitted to the residuals left by the previous one.
    """

    learning_rate: float
    share: float
    min_leaf_rows: int
    max_depth: int = MAX_TREE_DEPTH
    max_leaves: int = 2**MAX_TREE_DEPTH
    max_rounds: int = 5000
    patience: int = 150
    seed: int = 42
    max_bins: int = SLOTS_PER_DAY
    forest_step: float = FOREST_STEP

    @property
    def forest_rounds(self) -> int:
        return max(1, int(round(self.forest_step / self.learning_rate, 6)))

    @property
    def depth(self) -> int:
        """The depth limit for level-wise growth under both ``max_depth`` and ``max_leaves``."""
        return min(self.max_depth, self.max_leaves.bit_length() - 1)


# The two models used by the cross-validation schemes.
FOLD_MODELS = {
    "a": TreeSettings(0.04, 0.75, 15, max_leaves=255, max_rounds=3000, patience=100),
    "b": TreeSettings(0.04, 0.75, 15, max_depth=8, max_rounds=3000, patience=100),
}

# The three models used by the holdout scheme, which validates on the last day.
HOLDOUT_MODELS = {
    "a": TreeSettings(0.01, 0.8, 10, max_leaves=255),
    "b": TreeSettings(0.01, 0.8, 5, max_depth=8),
    "c": TreeSettings(0.02, 0.9, 15, max_depth=10, max_leaves=127, seed=43),
}
SINGLE_MODEL = HOLDOUT_MODELS["b"]
# For fits without validation data, which cannot stop early and need a fixed number of rounds.
FIXED_LENGTH_MODEL = replace(FOLD_MODELS["b"], max_rounds=150)


@dataclass(frozen=True)
class Budget:
    """Round limits and block size for training.

    By default each model uses its own ``max_rounds``. Rows are sampled by ID, so neither
    ``partition_rows`` nor the cluster size affects the trees.
    See `TreeSettings` for ``forest_step``. For short trial runs, ``stride`` raises the learning
    rate so that one round makes as much progress as ``stride`` normal rounds.
    """

    round_limit: int | None = None
    min_refit_rounds: int = 200
    partition_rows: int = PARTITION_ROWS
    forest_step: float = FOREST_STEP
    stride: int = 1

    def limit(self, settings: TreeSettings) -> TreeSettings:
        round_limit = self.round_limit or settings.max_rounds
        return self._for(settings, min(settings.max_rounds, round_limit))

    def refit(self, settings: TreeSettings, best_rounds: int) -> TreeSettings:
        """Return settings to refit on all rows, which support 30% more rounds than history alone."""
        return self._for(settings, max(self.min_refit_rounds, best_rounds * 13 // 10))

    def _for(self, settings: TreeSettings, rounds: int) -> TreeSettings:
        if self.stride != 1:
            rate = 1 - (1 - settings.learning_rate) ** self.stride
            settings = replace(settings, learning_rate=rate)
        return replace(settings, max_rounds=rounds, forest_step=self.forest_step)


FULL_BUDGET = Budget()
# Without label leakage, the last day's validation error keeps improving marginally for thousands of
# rounds. This limit gets within about 5% of the early-stopping result at a tenth of the cost.
MODERATE_BUDGET = Budget(round_limit=400)
