"""A sparse rule ensemble (RuleFit) classifier, evaluated as Spark column expressions.

Boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Lasso logistic regression then fits the rule weights, shrinking most to zero (Friedman
and Popescu, "Predictive learning via rule ensembles", 2008).
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

_MAX_THRESHOLDS = 255
_MIN_LEAF_SIZE = 3
_SHRINKAGE = 0.2


@dataclass(frozen=True)
class Condition:
    """A predicate that compares one column to a threshold."""

    column: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.column} {'>' if self.above else '<='} {self.threshold:.4g}"

    def expression(self) -> Column:
        """Return the predicate as a Spark expression."""
        value = col(self.column)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are the intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        rules = (" and ".join(map(str, rule)) for rule in self.weights)
        lines = map("{:+.2f} if {}".format, self.weights.values(), rules)
        return "\n".join([f"{self.intercept:+.2f}", *lines])

    def probability(self) -> Column:
        """Return the probability of label 1. A rule with a null input does not match."""
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            predicate = reduce(
                operator.and_, (condition.expression() for condition in rule)
            )
            terms.append(when(predicate, weight).otherwise(0.0))
        return 1 / (1 + exp(-reduce(operator.add, terms)))


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 0.5,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to labels between 0 and 1.

    ``l1_penalty`` is the regularization strength, in log-likelihood per unit of weight. Longer
    rules are penalized slightly more, to favor the shorter of two similar rules. With no training
    rows, the model predicts a probability of 0.5.
    """
    candidates = _generate_boosted_rules(features, labels, num_trees, max_depth, seed)
    unique_rules = {}
    for rule, mask in sorted(candidates, key=lambda candidate: len(candidate[0])):
        unique_rules.setdefault(np.packbits(mask).tobytes(), (rule, mask))
    rules = [rule for rule, _ in unique_rules.values()]
    design = np.column_stack(
        [np.ones(len(labels), bool), *(m for _, m in unique_rules.values())]
    )
    penalties = np.array([0, *(l1_penalty * (0.9 + 0.1 * len(rule)) for rule in rules)])
    intercept, *weights = lasso_logistic(design, labels, penalties).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimize the logistic loss plus ``penalties @ abs(weights)`` for a boolean design matrix.

    Each Newton step is solved by coordinate descent. Duplicate rows are aggregated first, and a
    small ridge term keeps unpenalized weights finite when all labels are identical.
    """
    packed = np.packbits(design, axis=1)
    _, unique_indices, inverse = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    rows = design[unique_indices].astype(float)
    counts = np.bincount(inverse)
    label_sums = np.bincount(inverse, labels)
    weights, ridge = np.zeros(len(penalties)), 1e-3
    for _ in range(50):
        probs = _logistic(rows @ weights)
        gradient = rows.T @ (counts * probs - label_sums) + ridge * weights
        hessian = (rows.T * (counts * np.maximum(probs * (1 - probs), 1e-4))) @ rows
        hessian += ridge * np.eye(len(weights))
        prev_weights = weights.copy()
        for _ in range(10):
            for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
                rho = weights[j] * hessian[j, j] - gradient[j]
                new_weight = (
                    np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
                )
                new_weight = min(
                    max(new_weight, prev_weights[j] - 1), prev_weights[j] + 1
                )
                gradient += hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
        if np.abs(weights - prev_weights).max() < 1e-4:
            break
    return weights


def _generate_boosted_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Fit gradient-boosted trees and yield each non-root node's decision path and row mask."""
    rng = np.random.default_rng(seed)
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], features[name]) for name in features
    }
    log_odds = np.zeros(len(labels))
    for _ in range(num_trees):
        probs = _logistic(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, mask = nodes.pop()
            split = None
            if len(path) < max_depth:
                node_bins = {name: bins[name][mask] for name in sampled_features}
                split = _find_best_split(node_bins, residuals[mask], hessians[mask])
            if split is None:
                log_odds[mask] += (
                    _SHRINKAGE * residuals[mask].sum() / (hessians[mask].sum() + 1)
                )
                continue
            name, split_bin = split
            for above in (False, True):
                condition = Condition(name, above, float(thresholds[name][split_bin]))
                nodes.append(
                    ((*path, condition), mask & ((bins[name] > split_bin) == above))
                )
                yield nodes[-1]


def _find_best_split(
    bins: Mapping[str, np.ndarray], residuals: np.ndarray, hessians: np.ndarray
) -> tuple[str, int] | None:
    """Return the best split's feature and last left-hand bin, or None if none reduces the loss."""
    best_split = None
    best_gain = residuals.sum() ** 2 / (hessians.sum() + 1) + 1e-3
    for name, values in bins.items():
        left_count, left_resid, left_hess = (
            np.bincount(values, weights, 1).cumsum()
            for weights in (None, residuals, hessians)
        )
        gain = left_resid**2 / (left_hess + 1) + (
            left_resid[-1] - left_resid
        ) ** 2 / (left_hess[-1] - left_hess + 1)
        gain[np.minimum(left_count, len(values) - left_count) < _MIN_LEAF_SIZE] = 0
        if gain.max() > best_gain:
            tied_bins = np.flatnonzero(gain == gain.max())
            best_split = (name, tied_bins[len(tied_bins) // 2])
            best_gain = gain.max()
    return best_split


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent distinct values, at evenly spaced ranks and the widest gaps."""
    distinct = np.unique(values)
    rank_indices = np.arange(0, len(distinct) - 1, 1 + len(distinct) // _MAX_THRESHOLDS)
    indices = np.union1d(rank_indices, np.argsort(np.diff(distinct))[-_MAX_THRESHOLDS:])
    return (distinct[indices] + distinct[indices + 1]) / 2


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
