"""Weak supervision from labeler votes, without ground truth (after Ratner et al., NeurIPS 2016).

Each labeler that does not abstain is assumed to be correct with a fixed probability (its
reliability), independently of the others. The label model and the classifier are both fitted on
deduplicated rows weighted by count, which keeps their inputs small.
"""

import numpy as np

# Labelers are assumed to be better than chance; the cap stops one from overruling all the others.
RELIABILITY_RANGE = (0.6, 0.95)
# Strength of the prior on reliabilities, as a pseudo-count of votes.
PRIOR_VOTES = 50
MAX_STEPS = 500


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds; the inverse of :func:`sigmoid`."""
    return np.log(probabilities / (1 - probabilities))


def posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability of a positive label for each row of votes."""
    return sigmoid(votes @ log_odds(reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate labeler reliabilities by expectation-maximisation over the latent true labels."""
    reliabilities = prior
    n_votes = counts @ (votes != 0)
    for _ in range(MAX_STEPS):
        p_positive = posteriors(votes, reliabilities)
        n_correct = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        updated = ((n_correct + PRIOR_VOTES * prior) / (n_votes + PRIOR_VOTES)).clip(
            *RELIABILITY_RANGE
        )
        if np.abs(updated - reliabilities).max() < 1e-9:
            break
        reliabilities = updated
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on soft labels, with L2 regularisation towards ``prior_mean``.

    Steps use a fixed bound on the Hessian (Böhning and Lindsay, 1988), so none can overshoot.
    """
    hessian_bound = features.T @ (features * weights[:, None]) / 4 + np.eye(
        len(prior_mean)
    )
    inverse_bound = np.linalg.inv(hessian_bound)
    coefficients = prior_mean
    for _ in range(MAX_STEPS):
        residuals = weights * (sigmoid(features @ coefficients) - targets)
        coefficients = coefficients - inverse_bound @ (
            features.T @ residuals + coefficients - prior_mean
        )
    return coefficients


def fit_hashed_logistic(
    feature_indices: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    n_features: int,
    bias: float,
) -> np.ndarray:
    """Like :func:`fit_logistic`, but for rows of hashed feature indices and with a fixed bias.

    Coefficients are regularised towards zero, and that of feature 0 is fixed at zero. The Hessian
    bound is diagonal.
    """
    row_width = feature_indices.shape[1]
    coefficients = np.zeros(n_features)
    hessian_bound = (
        np.bincount(feature_indices.ravel(), weights.repeat(row_width), n_features)
        * row_width
        / 4
        + 1
    )
    for _ in range(MAX_STEPS):
        residuals = weights * (
            sigmoid(bias + coefficients[feature_indices].sum(axis=1)) - targets
        )
        gradient = (
            np.bincount(
                feature_indices.ravel(), residuals.repeat(row_width), n_features
            )
            + coefficients
        )
        coefficients[1:] -= (gradient / hessian_bound)[1:]
    return coefficients
