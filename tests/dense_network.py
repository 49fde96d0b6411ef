"""Dense, double-precision reference implementation of the network, used to verify the sparse implementation."""

import numpy as np


def predict_probabilities(tensors, inputs):
    logits = (
        np.maximum(inputs @ tensors["w1"].T + tensors["b1"].T, 0) @ tensors["w2"].T
        + tensors["b2"].T
    )
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def apply_gradient_step(tensors, inputs, targets, learning_rate):
    """Run one gradient descent step on the mean cross-entropy. Return the updated tensors and the pre-update loss."""
    hidden = np.maximum(inputs @ tensors["w1"].T + tensors["b1"].T, 0)
    probs = predict_probabilities(tensors, inputs)
    d_logits = (probs - np.eye(probs.shape[1])[targets]) / len(targets)
    d_hidden = d_logits @ tensors["w2"] * (hidden > 0)
    grads = {
        "w1": d_hidden.T @ inputs,
        "b1": d_hidden.sum(0)[:, None],
        "w2": d_logits.T @ hidden,
        "b2": d_logits.sum(0)[:, None],
    }
    loss = -np.log(probs[range(len(targets)), targets].clip(min=1e-15)).mean()
    return {
        name: tensor - learning_rate * grads[name] for name, tensor in tensors.items()
    }, loss
