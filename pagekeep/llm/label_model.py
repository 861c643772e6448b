"""A generative model of noisy, correlated labeling functions (based on Ratner et al., "Data Programming", 2016).

A latent label is drawn first. Each labeling function (LF) then fires with a probability conditioned on the label and on
the vote of one other LF, its parent. The parents form a Chow-Liu tree (Chow and Liu, 1968), so a redundant LF adds
little evidence. The model is fitted by EM to counts of distinct vote patterns, of which there are at most 3 * 2^n for
n LFs, regardless of the row count.
"""

from dataclasses import dataclass

import numpy as np

# Weak priors, each with a pseudocount of a few rows. They also break the symmetry between the two classes.
_PRIOR_POSITIVE_RATE = 0.1
_PRIOR_FIRING_RATES = np.array([0.01, 0.3])
_PRIOR_PSEUDOCOUNT = 2

# Weaker dependencies are indistinguishable from latent label errors, and modelling them would preserve those errors.
_MIN_SHARED_ENTROPY = 0.1

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LabelModel:
    share: float  # class prior, P(label = 1)
    parents: np.ndarray  # parent index of each LF; -1 for none
    firing: np.ndarray  # firing probability, indexed by [label, parent vote, LF]
    accuracies: np.ndarray  # precision of each LF, P(label = 1 | LF fires)
    dependencies: (
        np.ndarray
    )  # pairwise mutual information between LFs, conditional on the label

    def posterior(
        self, votes: np.ndarray, lf_weights: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Return P(label = 1) for each row of binary votes. `lf_weights` scales each LF's log-likelihood."""
        firing_probs = self.firing[
            :, _parent_votes(votes, self.parents), np.arange(len(self.parents))
        ]
        loglik_neg, loglik_pos = (
            lf_weights * np.log(np.where(votes, firing_probs, 1 - firing_probs))
        ).sum(axis=2)
        return np.exp(
            -np.logaddexp(
                0, np.log((1 - self.share) / self.share) + loglik_neg - loglik_pos
            )
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> LabelModel:
    """Fit the model to the patterns in `votes`, weighted by `counts`. `known_labels` is NaN for unlabeled patterns.

    With a poor initialization, EM can mistake a group of correlated LFs for the label, or explain the label away with
    dependencies. To avoid this, first fit an independent model that downweights redundant LFs, then add dependencies.
    """
    initial_weights = _redundancy_weights(votes, counts)
    posteriors = 1 - 0.5 ** (votes @ initial_weights)
    for learn_dependencies, lf_weights in ((False, initial_weights), (True, 1.0)):
        for _ in range(_MAX_ITERATIONS):
            soft_labels = np.where(np.isnan(known_labels), posteriors, known_labels)
            model = _m_step(
                votes,
                counts * np.stack([1 - soft_labels, soft_labels]),
                learn_dependencies,
            )
            prev_posteriors = posteriors
            posteriors = model.posterior(votes, lf_weights)
            if (
                np.abs(posteriors - prev_posteriors).max(initial=0)
                < _CONVERGENCE_TOLERANCE
            ):
                break
    return model


def _redundancy_weights(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weight each LF by 1 / (sum of its squared correlations with all LFs), so three identical LFs get 1/3 each."""
    centred = votes - counts @ votes / max(counts.sum(), 1)
    covariances = (centred.T * counts) @ centred + 1e-9 * np.eye(votes.shape[1])
    return 1 / (
        covariances**2 / np.outer(covariances.diagonal(), covariances.diagonal())
    ).sum(axis=1)


def _m_step(
    votes: np.ndarray, weights: np.ndarray, learn_dependencies: bool
) -> LabelModel:
    """Re-estimate the model from `weights`, the expected row counts indexed by [label, pattern]."""
    class_counts = weights.sum(axis=1)
    fire_counts = weights @ votes
    dependencies = sum(
        _weighted_mutual_information(votes, class_weights) for class_weights in weights
    ) / (class_counts.sum() + 1)
    entropies = dependencies.diagonal()
    edge_mask = learn_dependencies & (
        dependencies >= _MIN_SHARED_ENTROPY * np.minimum.outer(entropies, entropies)
    )
    # A parent adds two parameters, so its gain must exceed the Bayesian information criterion (BIC) penalty.
    parents = _maximum_spanning_tree(
        dependencies * edge_mask,
        least=np.log(class_counts.sum() + 1) / (class_counts.sum() + 1),
    )

    base_rates = (fire_counts + _PRIOR_PSEUDOCOUNT * _PRIOR_FIRING_RATES[:, None]) / (
        class_counts[:, None] + _PRIOR_PSEUDOCOUNT
    )
    parent_masks = [_parent_votes(votes, parents) == vote for vote in (0, 1)]
    firing_probs = [
        (weights @ (votes * mask) + _PRIOR_PSEUDOCOUNT * base_rates)
        / (weights @ mask + _PRIOR_PSEUDOCOUNT)
        for mask in parent_masks
    ]
    positive_rate = (class_counts[1] + _PRIOR_PSEUDOCOUNT * _PRIOR_POSITIVE_RATE) / (
        class_counts.sum() + _PRIOR_PSEUDOCOUNT
    )
    precisions = (fire_counts[1] + positive_rate) / (fire_counts.sum(axis=0) + 1)
    return LabelModel(
        positive_rate, parents, np.stack(firing_probs, axis=1), precisions, dependencies
    )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)


def _weighted_mutual_information(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the pairwise mutual information between LFs, multiplied by the total weight."""
    mutual_info = np.zeros((votes.shape[1],) * 2)
    for left in (votes, 1 - votes):
        for right in (votes, 1 - votes):
            joint_counts = (left.T * weights) @ right + 1e-12
            expected_counts = (
                np.outer(weights @ left, weights @ right) / (weights.sum() + 1e-12)
                + 1e-12
            )
            mutual_info += joint_counts * np.log(joint_counts / expected_counts)
    return mutual_info


def _maximum_spanning_tree(edge_weights: np.ndarray, least: float) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, or -1 if that edge's weight is at most `least`."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = (
            parent if edge_weights[parent, child] > least else -1
        ), True
    return parents
