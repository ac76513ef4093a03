"""Validated settings of the training and recommendation job."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RecommenderConfig:
    """Settings of one train-and-recommend run.

    Defaults: five recommendations per user, rank 10, 10 iterations,
    regularization 0.1, 20% of pairs held out, seed 42, model saved.
    """

    top_n: int = 5
    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    nonnegative: bool = True
    test_ratio: float = 0.2
    seed: int = 42
    save_model: bool = True

    def __post_init__(self) -> None:
        if self.top_n <= 0:
            raise ValueError(f"top_n must be positive, got {self.top_n}")
        if not 0.0 < self.test_ratio < 1.0:
            raise ValueError(f"test_ratio must be strictly between 0 and 1, got {self.test_ratio}")
        if self.rank <= 0 or self.max_iter <= 0:
            raise ValueError("rank and max_iter must be positive")
        if self.reg_param < 0:
            raise ValueError("reg_param must not be negative")
