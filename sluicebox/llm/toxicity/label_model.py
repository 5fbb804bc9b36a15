"""A generative label model that converts the votes of voters (labelling functions) to soft labels.

Given the true label, the votes follow a forest in which each voter depends on at most one other
(Chow and Liu, 1968), so correlated voters are not double-counted. The forest and its conditional
probability tables are fitted by expectation maximisation on the counts of distinct vote patterns.

Known labels are optional, but they anchor all rows with the same vote pattern. No forest fits real
voters exactly, and the many unlabelled rows could otherwise cause the model to mislabel an entire
group, such as a language that only one voter covers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
CONVERGENCE_TOLERANCE = 1e-7
# A prior of one pseudo-observation per table: voters fire rarely for label 0 and often for label 1.
PRIOR_VOTE_PROBS = np.array([[0.999, 0.001], [0.7, 0.3]])
# Pseudo-count given to the model's prediction when blending it with a vote pattern's known labels.
MODEL_LABELS = 2


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``firing[label, voter, parent vote]`` is the probability that the voter fires.
    ``rates[label, voter]`` is that probability marginalized over the parent: the false positive
    rate for label 0 and recall for label 1. ``dependence`` is the pairwise mutual information of
    voters given the label. A voter that depends on no other is its own parent.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    rates: np.ndarray
    dependence: np.ndarray

    def posterior(
        self, votes: np.ndarray, label_counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the probability of label 1 for each row of binary votes.

        ``label_counts[label]`` is the number of rows with those votes known to have that label.
        """
        fire_probs = self.firing[
            :, np.arange(len(self.parents)), votes[:, self.parents]
        ]
        log_lik_neg, log_lik_pos = np.log(
            np.where(votes, fire_probs, 1 - fire_probs)
        ).sum(axis=2)
        model_probs = 1 / (
            1 + np.exp(log_lik_neg - log_lik_pos) * (1 - self.prior) / self.prior
        )
        if label_counts is None:
            return model_probs
        return (label_counts[1] + MODEL_LABELS * model_probs) / (
            label_counts.sum(axis=0) + MODEL_LABELS
        )


def fit_label_model(
    votes: np.ndarray, label_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> LabelModel:
    """Fit to distinct ``votes`` patterns, given their per-label and unlabelled row counts."""
    posteriors = 1 - 0.5 ** votes.sum(axis=1)
    # The first pass assumes independent voters, so their agreement is attributed to the label first.
    # The second adds a dependency only if the Bayesian information criterion justifies its two
    # parameters.
    num_rows = label_counts.sum() + unlabelled_counts.sum() + 2
    for min_dependence in (np.inf, np.log(num_rows) / num_rows):
        for _ in range(MAX_ITERATIONS):
            weights = label_counts + unlabelled_counts * np.array(
                [1 - posteriors, posteriors]
            )
            model = _estimate_parameters(votes, weights, min_dependence)
            prev_posteriors = posteriors
            posteriors = model.posterior(votes, label_counts)
            if (
                np.abs(posteriors - prev_posteriors).max(initial=0)
                < CONVERGENCE_TOLERANCE
            ):
                break
    return model


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, min_dependence: float
) -> LabelModel:
    """Run the M-step: estimate the model from rows weighted by ``weights[label]`` per label."""
    voters = np.arange(votes.shape[1])
    one_hot = np.eye(2)[votes].reshape(len(votes), 2 * len(voters))
    # joint_counts[label, i, a, j, b] counts the rows in which voter i votes a and voter j votes b.
    joint_counts = np.stack(
        [one_hot.T @ (one_hot * weight[:, None]) for weight in weights]
    )
    joint_counts = joint_counts.reshape(2, len(voters), 2, len(voters), 2)
    joint_counts += np.einsum("ya,yb->yab", PRIOR_VOTE_PROBS, PRIOR_VOTE_PROBS)[
        :, None, :, None, :
    ]

    totals = weights.sum(axis=1) + 1
    marginal_counts = joint_counts[:, :, :, 0].sum(axis=3)
    expected_counts = np.einsum(
        "yia,yjb,y->yiajb", marginal_counts, marginal_counts, 1 / totals
    )
    dependence = (joint_counts * np.log(joint_counts / expected_counts)).sum(
        axis=(0, 2, 4)
    ) / totals.sum()
    parents = _maximum_spanning_tree(dependence)
    parents = np.where(dependence[voters, parents] > min_dependence, parents, voters)

    rates = marginal_counts[:, :, 1] / totals[:, None]
    contingency_tables = joint_counts.transpose(0, 1, 3, 2, 4)[:, voters, parents]
    fire_probs = contingency_tables[:, :, 1] / contingency_tables.sum(axis=2)
    fire_probs[:, parents == voters] = rates[:, parents == voters, None]
    return LabelModel(totals[1] / totals.sum(), parents, fire_probs, rates, dependence)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
