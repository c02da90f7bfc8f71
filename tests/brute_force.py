"""NumPy reference implementations of model fitting and metrics that share no code with the library."""

import numpy as np


def build_design_matrix(features, input_cols, fill_values=None) -> np.ndarray:
    """Impute nulls in the input columns (with column means by default) and append an intercept column."""
    values = features[list(input_cols)].astype(float)
    imputed = values.fillna(
        values.mean().fillna(0) if fill_values is None else fill_values
    )
    return np.column_stack([imputed.to_numpy(), np.ones(len(imputed))])


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sigmoid(logits):
    return 0.5 * (1 + np.tanh(np.asarray(logits, dtype=float) / 2))


def balanced_log_loss(probabilities: np.ndarray, target) -> float:
    """Return the macro-averaged log loss. Probability columns must be in ascending class order."""
    classes, class_indices = np.unique(target, return_inverse=True)
    losses = -np.log(
        np.maximum(probabilities[np.arange(len(class_indices)), class_indices], 1e-300)
    )
    return float(
        np.mean([losses[class_indices == i].mean() for i in range(len(classes))])
    )


def newton_fit(design_matrix: np.ndarray, target, max_iter: int = 100) -> np.ndarray:
    """Return class-balanced, unpenalised logistic regression coefficients, one column per class (the first is zero)."""
    classes, class_indices = np.unique(target, return_inverse=True)
    weights = 1 / (len(classes) * np.bincount(class_indices)[class_indices])
    one_hot = np.eye(len(classes))[class_indices]
    scale = np.maximum(np.abs(design_matrix).mean(axis=0), 1e-12)
    scaled = design_matrix / scale
    coefficients = np.zeros((design_matrix.shape[1], len(classes)))
    for _ in range(max_iter):
        probs = softmax(scaled @ coefficients)
        free_probs = probs[:, 1:]
        gradient = scaled.T @ (weights[:, None] * (free_probs - one_hot[:, 1:]))
        curvature = np.einsum(
            "nk,kl->nkl", free_probs, np.eye(free_probs.shape[1])
        ) - np.einsum("nk,nl->nkl", free_probs, free_probs)
        hessian = np.einsum(
            "ni,nj,nkl->ikjl",
            scaled * weights[:, None],
            scaled,
            curvature,
            optimize=True,
        )
        step = np.linalg.lstsq(
            hessian.reshape(gradient.size, -1), gradient.ravel(), rcond=1e-14
        )[0]
        step = np.column_stack([np.zeros(len(gradient)), step.reshape(gradient.shape)])
        loss = balanced_log_loss(probs, target)
        while (
            balanced_log_loss(softmax(scaled @ (coefficients - step)), target)
            > loss + 1e-14
        ):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-11:
            break
    return coefficients / scale[:, None]


def pairwise_auc(actual, scores) -> float | None:
    """Compute ROC AUC by brute force as the fraction of correctly ranked positive-negative pairs."""
    actual = np.asarray(actual, dtype=bool)
    scores = np.asarray(scores)
    if actual.all() or not actual.any():
        return None
    return float(
        (np.sign(scores[actual][:, None] - scores[~actual][None, :]).mean() + 1) / 2
    )


def confusion_metrics(actual, predicted, scores) -> dict:
    actual = np.asarray(actual, dtype=bool)
    predicted = np.asarray(predicted, dtype=bool)
    tp = int((actual & predicted).sum())
    fp = int((~actual & predicted).sum())
    fn = int((actual & ~predicted).sum())
    tn = int((~actual & ~predicted).sum())
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "precision": tp / max(tp + fp, 1),
        "recall": tp / max(tp + fn, 1),
        "f1_score": 2 * tp / max(2 * tp + fp + fn, 1),
        "roc_auc": pairwise_auc(actual, scores),
    }


def log_loss(true_class_probs) -> float:
    return float(-np.log(np.maximum(true_class_probs, 1e-15)).mean())
